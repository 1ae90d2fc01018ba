"""Parse, serialize and validate page files, held as one `file_text` row per feed, day and page number."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    collect_set,
    concat,
    count,
    explode,
    first,
    format_string,
    inline,
    lit,
    map_entries,
    posexplode,
    raise_error,
    schema_of_variant,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StructType, VariantType

from taplake.functions.json_text import (
    QUARANTINE_STATUSES,
    array_length,
    parse_file_records,
    json_type,
    classify_page,
    parse_json,
    strict_cast_variant,
)
from taplake.schema import (
    BRONZE,
    BRONZE_FIELDS,
    COORDINATES,
    EMPTY_SCHEMA,
    PAGE_KEY,
    columns,
)

CorruptFileMode = Literal["keep", "skip", "fail"]


def to_records(
    pages: DataFrame,
    corrupt_file_mode: CorruptFileMode = "keep",
    added: StructType = EMPTY_SCHEMA,
) -> DataFrame:
    """Explode each file into records with a 1-based `page_position` and the file's `landed_at`, if present.

    A non-blank file that cannot be parsed as records is kept as one all-null record, is skipped, or fails
    the job with its page key in the error. An `added` field is null unless it strictly matches its declared type.
    """
    error_message = format_string(
        "broken page file: feed %s, %s, page %s",
        *[col(name).cast("string") for name in PAGE_KEY]
    )
    on_corrupt = {"keep": None, "skip": array(), "fail": raise_error(error_message)}[
        corrupt_file_mode
    ]
    page_cols = [*PAGE_KEY, *{"landed_at"}.intersection(pages.columns)]
    records = parse_file_records(
        col("file_text"),
        on_corrupt,
        columns(BRONZE, **dict.fromkeys(added.names, VariantType())),
    )
    exploded = pages.select(*page_cols, posexplode(records).alias("at", "record"))
    flattened = exploded.select(
        *page_cols, (col("at") + 1).alias("page_position"), "record.*"
    )
    return flattened.withColumns(
        {
            field.name: strict_cast_variant(col(field.name), field.dataType)
            for field in added
        }
    )


def from_records(records: DataFrame) -> DataFrame:
    """Serialize the most recently landed version of each page as a JSON array, ordered by `page_position`.

    Each group collects a single version of one page, so the API page size bounds it. JSON does not
    support NaN or infinity, so non-finite coordinates become null.
    """
    version_key = [*PAGE_KEY, "landed_at"]
    latest_versions = records.groupBy(*PAGE_KEY).agg(
        F.max("landed_at").alias("landed_at")
    )
    finite_coordinates = {
        name: when(F.abs(name) < float("inf"), col(name)) for name in COORDINATES
    }
    record_json = to_json(struct(*BRONZE_FIELDS), {"ignoreNullFields": "false"}).alias(
        "record"
    )
    sorted_records = sort_array(collect_set(struct("page_position", "record")))
    return (
        records.join(latest_versions, version_key, "left_semi")
        .withColumns(finite_coordinates)
        .select(*PAGE_KEY, "page_position", record_json)
        .groupBy(*PAGE_KEY)
        .agg(
            concat(
                lit("[\n"), array_join(sorted_records["record"], ",\n"), lit("\n]\n")
            ).alias("file_text")
        )
    )


def validate_pages(pages: DataFrame) -> DataFrame:
    """Add each file's `record_count`, validation `verdict` and `quarantined` flag."""
    text = col("file_text")
    return (
        pages.withColumn("record_count", array_length(text))
        .withColumn("verdict", classify_page(text, col("record_count")))
        .withColumn("quarantined", col("verdict").isin(*QUARANTINE_STATUSES))
    )


def detect_schema_drift(pages: DataFrame) -> DataFrame:
    """Count records per day, field and JSON type, and check each combination against the declared schema."""
    elements = explode(parse_json(col("file_text"), ArrayType(VariantType())))
    fields = try_variant_get("element", "$", "map<string,variant>")

    # Nearly all records share a few schemas, so count by schema and inspect only one sample record of each.
    schema_counts = (
        pages.select("source_date", elements.alias("element"))
        .groupBy("source_date", schema_of_variant("element"))
        .agg(count("*").alias("count"), first("element").alias("element"))
        .withColumn(
            "shape",
            map_entries(transform_values(fields, lambda _, value: json_type(value))),
        )
    )
    missing_fields = transform(
        array_except(lit(BRONZE_FIELDS), col("shape.key")),
        lambda name: struct(name.alias("key"), lit("absent").alias("value")),
    )
    field_name = col("field_name")
    actual_type = col("json_type")
    expected_type = when(field_name.isin(*COORDINATES), "number").otherwise("string")
    finding = (
        when(~field_name.isin(*BRONZE_FIELDS), "unknown_field")
        .when(actual_type == "absent", "absent")
        .when((actual_type == "null") | (actual_type == expected_type), "ok")
        .otherwise("wrong_type")
    )
    return (
        schema_counts.select(
            "source_date",
            "count",
            inline(concat("shape", missing_fields)).alias("field_name", "json_type"),
        )
        .groupBy("source_date", "field_name", "json_type")
        .agg(F.sum("count").alias("records"))
        .withColumn("finding", finding)
    )
