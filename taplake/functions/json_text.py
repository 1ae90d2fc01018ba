"""Strict reading of JSON text: API replies, page files and queue messages all go through here."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    lit,
    ltrim,
    schema_of_variant,
    size,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from taplake.schema import BOOLEAN, BRONZE, DOUBLE, LONG, TEXT

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WHITE_SPACE = " \t\n\r\f\v"

# The types that a field can be adopted with, and the variant types of the JSON values that each accepts.
_VARIANT_TYPES = {
    BOOLEAN: "BOOLEAN",
    TEXT: "STRING",
    LONG: "BIGINT",
    DOUBLE: "BIGINT|DECIMAL|DOUBLE",
}

QUARANTINE_STATUSES = ("blank", "malformed", "not_array")


def evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive `value` a single time, however often `use` mentions it."""
    return transform(array(value), use)[0]


def _parse_wrapped_json(text: Column, kind: DataType) -> Column:
    """Parse `[text,null]`, which has two elements only if the whole of `text` is one JSON value.

    On its own, `from_json` stops after the first value and would accept whatever follows it.
    """
    return from_json(
        concat(lit("["), text, lit(",null]")), ArrayType(kind), _STRICT_JSON_OPTIONS
    )


def parse_json(text: Column, kind: DataType) -> Column:
    """The value in `text`, or null if it is malformed or has another shape than `kind`.

    Inside an object a wrongly typed field becomes null by itself, and a text field takes the text
    of whatever value it is given.
    """
    return evaluate_once(
        _parse_wrapped_json(text, kind),
        lambda values: when(size(values) == 2, get(values, 0)),
    )


def is_well_formed(text: Column) -> Column:
    """Whether `text` is exactly one JSON value. Never null."""
    return array_size(_parse_wrapped_json(text, TEXT)).eqNullSafe(2)


def _first_non_whitespace_char(text: Column) -> Column:
    return substring(ltrim(text, lit(_WHITE_SPACE)), 1, 1)


def array_length(text: Column) -> Column:
    """The number of top-level elements; null unless `text` is a well-formed array."""
    return array_size(parse_json(text, ArrayType(TEXT)))


def parse_page_records(text: Column, schema: StructType = BRONZE) -> Column:
    """The records of a sound page; null unless `text` is an array of objects."""
    return evaluate_once(
        parse_json(text, ArrayType(schema)),
        lambda records: when(
            forall(records, lambda record: record.isNotNull()), records
        ),
    )


def parse_file_records(
    text: Column, if_broken: Column | None = None, schema: StructType = BRONZE
) -> Column:
    """The records that the load takes from a file, whatever state it is in.

    An array of objects gives its elements, a lone object itself and a blank file nothing. Any other
    text gives the array `if_broken`: by default one null record, so that the damage shows up in the
    day's missing ids.
    """

    def sound(opening: Column) -> Column:
        lone = F.filter(
            array(parse_json(text, schema)), lambda record: record.isNotNull()
        )
        return (
            when(opening == "", array())
            .when(
                opening == "{",
                evaluate_once(lone, lambda records: when(size(records) == 1, records)),
            )
            .otherwise(parse_page_records(text, schema))
        )

    return coalesce(
        evaluate_once(_first_non_whitespace_char(text), sound),
        array(lit(None)) if if_broken is None else if_broken,
    )


def classify_page(text: Column, length: Column) -> Column:
    """Classify a file, given its `array_length`. Only files that are no array are parsed again."""
    return (
        when(length > 0, "ok")
        .when(length == 0, "empty_array")
        .when(_first_non_whitespace_char(text) == "", "blank")
        .when(is_well_formed(text), "not_array")
        .otherwise("malformed")
    )


def json_type(value: Column) -> Column:
    """The JSON type of a variant value, as it was written."""
    return evaluate_once(
        substring(to_json(value), 1, 1),
        lambda opening: when(value.isNull() | (opening == "n"), "null")
        .when(opening == "{", "object")
        .when(opening == "[", "array")
        .when(opening.isin("t", "f"), "boolean")
        .when((opening == '"') & (schema_of_variant(value) == "STRING"), "string")
        .otherwise("number"),
    )


def is_json_compatible(kind: DataType) -> bool:
    return (
        is_json_compatible(kind.elementType)
        if isinstance(kind, ArrayType)
        else kind in _VARIANT_TYPES
    )


def _matches_variant_type(value: Column, kind: DataType) -> Column:
    if isinstance(kind, ArrayType):
        return forall(
            value.try_cast("array<variant>"),
            lambda element: _matches_variant_type(element, kind.elementType),
        )
    return schema_of_variant(value).rlike(f"^({_VARIANT_TYPES[kind]})")


def strict_cast_variant(value: Column, kind: DataType) -> Column:
    """A variant value as `kind` if it was written as that, and so was each of its elements; else null."""
    return when(_matches_variant_type(value, kind), value.try_cast(kind))
