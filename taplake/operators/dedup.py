"""Deduplication by key, with audit metrics and conflict reporting for duplicate records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    max_by,
    struct,
    when,
)

from taplake.schema import BRONZE_FIELDS, LANDING_ORDER

DEDUP_KEYS = ["source_date", "id"]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest `order_cols` values for each key, along with any `extra_aggs`.

    Null is treated as a regular key value. Partial aggregation reduces each partition before the
    shuffle, so skewed keys add no extra cost.
    """
    values = struct(*[name for name in df.columns if name not in keys])
    grouped = df.groupBy(*keys).agg(
        max_by(values, struct(*order_cols)).alias("_latest"), *extra_aggs
    )
    output_cols = [
        col(name) if name in keys else col("_latest")[name].alias(name)
        for name in df.columns
    ]
    return grouped.select(*output_cols, *grouped.columns[len(keys) + 1 :])


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Return the most recently landed record per id and day, with the original record count in `copies`.

    Null ids within a day are treated as one id. Records read directly from files have no `landed_at`
    and are ordered by feed position alone, which keeps reloads deterministic.
    """
    order_cols = [name for name in LANDING_ORDER if name in records.columns]
    # Put id first because the aggregation sorts by key and source_date has low cardinality.
    return latest_per_key(
        records, ["id", "source_date"], order_cols, count("*").alias("copies")
    )


def load_audit(records: DataFrame) -> DataFrame:
    """Count the records that `deduplicate_records` reads, keeps and removes per day."""
    is_null_id = col("id").isNull()
    return (
        records.groupBy(*DEDUP_KEYS)
        .count()
        .groupBy("source_date")
        .agg(
            F.sum("count").alias("records_read"),
            count("*").alias("records_kept"),
            F.sum(col("count") - 1).alias("duplicates_removed"),
            F.sum(when(is_null_id, col("count")).otherwise(0)).alias("null_id_records"),
            count_if(~is_null_id & (col("count") > 1)).alias("repeated_ids"),
        )
    )


def conflicts(records: DataFrame) -> DataFrame:
    """Find ids with conflicting duplicates within a day and list the fields that differ."""
    fields = [name for name in BRONZE_FIELDS if name != "id"]
    versions = (
        records.filter(col("id").isNotNull()).groupBy(*DEDUP_KEYS, *fields).count()
    )

    def has_conflict(column: str) -> Column:
        return (F.min(column) != F.max(column)) | count(column).between(
            1, count("*") - 1
        )

    differing_fields = array_compact(
        array(*[when(has_conflict(name), name) for name in fields])
    )
    return (
        versions.groupBy(*DEDUP_KEYS)
        .agg(
            F.sum("count").alias("records"),
            count("*").alias("versions"),
            differing_fields.alias("differing_fields"),
        )
        .filter(col("versions") > 1)
    )
