"""Text predicates, normalization and tokenization."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    translate,
    trim,
)


def is_missing(col_name: str) -> Column:
    """Return whether the column is null or empty. Whitespace-only values are not considered missing."""
    return col(col_name).isNull() | (col(col_name) == "")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def collapse_spaces(text: Column | str) -> Column:
    """Collapse consecutive spaces and trim leading and trailing spaces."""
    return trim(regexp_replace(text, " {2,}", " "))


def extract_digits(text: Column | str) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def words(text: Column | str) -> Column:
    """Split `text` into lowercase alphanumeric tokens. Null input returns an empty array."""
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams (three code points each) in `text`."""

    def build_trigrams(chars: Column) -> Column:
        ngrams = transform(
            chars, lambda char, i: concat(char, get(chars, i + 1), get(chars, i + 2))
        )
        return array_distinct(F.filter(ngrams, lambda ngram: ngram.isNotNull()))

    return transform(array(split(text, "")), build_trigrams)[0]
