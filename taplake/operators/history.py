"""Change detection between consecutive snapshots.

Each date with rows is a snapshot; missing dates are skipped. Rows with a null id cannot be tracked
and are excluded. An id has at most one row per day, so window partitions by id are bounded by the
date range, and each operator shuffles the history once.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    nullif,
    row_number,
    struct,
    when,
)

from taplake.functions.text import is_missing
from taplake.operators.calendar import with_snapshot_order
from taplake.operators.dedup import latest_per_key
from taplake.operators.records import filter_not_null
from taplake.schema import ATTRIBUTES

SUMMARY_FIELDS = ["name_brewery", "type_brewery", "name_state"]


def get_latest_listings(snapshots: DataFrame, *fields: str) -> DataFrame:
    """Return the given fields from the latest row for each id."""
    listings = filter_not_null(snapshots, "id_brewery").select(
        "id_brewery", "source_date", *fields
    )
    return latest_per_key(listings, ["id_brewery"], ["source_date"]).drop("source_date")


def _history_window() -> WindowSpec:
    return Window.partitionBy("id_brewery").orderBy("source_date")


def _previous_value(column: str) -> Column:
    return lag(column).over(_history_window())


def _next_value(column: str) -> Column:
    return lead(column).over(_history_window())


def _sightings(snapshots: DataFrame) -> DataFrame:
    """Return rows with a non-null id, adding snapshot order and presence flags for adjacent snapshots.

    `stayed` is true if the id is in the previous snapshot, and `stays` if it is in the next one.
    """
    snapshot_number = col("snapshot_number")
    return with_snapshot_order(
        filter_not_null(snapshots, "id_brewery"), snapshots
    ).withColumns(
        {
            "stayed": _previous_value("snapshot_number").eqNullSafe(
                snapshot_number - 1
            ),
            "stays": _next_value("snapshot_number").eqNullSafe(snapshot_number + 1),
        }
    )


def _is_distinct_from(column: str, other: Column) -> Column:
    """Test for null-safe inequality: null equals null, and NaN equals NaN."""
    return ~col(column).eqNullSafe(other)


def _is_removed_in_next_snapshot() -> Column:
    return ~col("stays") & col("next_date").isNotNull()


def find_added_listings(snapshots: DataFrame) -> DataFrame:
    """Return listings absent from the previous snapshot; `first_time` flags ids not in any earlier snapshot."""
    return (
        _sightings(snapshots)
        .withColumn("first_time", _previous_value("source_date").isNull())
        .filter(~col("stayed") & col("previous_date").isNotNull())
        .select(
            "source_date", "id_brewery", "previous_date", *SUMMARY_FIELDS, "first_time"
        )
    )


def find_removed_listings(snapshots: DataFrame) -> DataFrame:
    """Return listings removed in each snapshot, with their last known values and reappearance date, if any."""
    return (
        _sightings(snapshots)
        .withColumn("returned_on", _next_value("source_date"))
        .filter(_is_removed_in_next_snapshot())
        .select(
            col("next_date").alias("source_date"),
            "id_brewery",
            col("source_date").alias("last_seen"),
            *SUMMARY_FIELDS,
            "returned_on",
        )
    )


def _pair_consecutive_types(snapshots: DataFrame) -> DataFrame:
    return (
        _sightings(snapshots)
        .withColumn("old_type", _previous_value("type_brewery"))
        .filter("stayed")
        .select(
            "source_date",
            "id_brewery",
            "previous_date",
            "old_type",
            col("type_brewery").alias("new_type"),
        )
    )


def find_type_changes(snapshots: DataFrame) -> DataFrame:
    """Return listings whose type changed since the previous snapshot, including changes to or from null."""
    return _pair_consecutive_types(snapshots).filter(
        _is_distinct_from("new_type", col("old_type"))
    )


def count_type_transitions(snapshots: DataFrame) -> DataFrame:
    """Count type transitions between consecutive snapshots, including self-transitions."""
    return (
        _pair_consecutive_types(snapshots)
        .groupBy("old_type", "new_type")
        .agg(
            count("*").alias("transitions"),
            count_distinct("id_brewery").alias("breweries"),
        )
        .withColumn(
            "share",
            col("transitions")
            / F.sum("transitions").over(Window.partitionBy("old_type")),
        )
    )


def _find_version_boundaries(snapshots: DataFrame) -> DataFrame:
    """Return rows that start a version (`opens`: added or changed) or whose id is not in the next snapshot."""
    values = struct(*ATTRIBUTES)
    return (
        _sightings(snapshots)
        .withColumn("old", lag(values).over(_history_window()))
        .withColumn("opens", ~col("stayed") | (values != col("old")))
        .filter(col("opens") | ~col("stays"))
    )


def build_change_feed(snapshots: DataFrame) -> DataFrame:
    """Build a CDC feed of inserts, updates and deletes. Replaying it up to a date reconstructs that snapshot."""

    def build_event(date_col: str, change_type: str, changed_cols: Column) -> Column:
        return struct(
            col(date_col).alias("day"),
            lit(change_type).alias("change_type"),
            changed_cols.alias("changed_columns"),
        )

    empty_array = array().cast("array<string>")
    updated_cols = array_compact(
        array(
            *[
                when(_is_distinct_from(name, col(f"old.{name}")), name)
                for name in ATTRIBUTES
            ]
        )
    )
    upsert_event = when(
        ~col("stayed"), build_event("source_date", "insert", empty_array)
    )
    upsert_event = upsert_event.when(
        col("opens"), build_event("source_date", "update", updated_cols)
    )
    delete_event = when(
        _is_removed_in_next_snapshot(), build_event("next_date", "delete", empty_array)
    )
    is_upsert = col("change_type") != "delete"
    return (
        _find_version_boundaries(snapshots)
        .select(
            "id_brewery",
            *ATTRIBUTES,
            inline(array_compact(array(upsert_event, delete_event))),
        )
        .select(
            col("day").alias("source_date"),
            "id_brewery",
            "change_type",
            "changed_columns",
            *[when(is_upsert, col(name)).alias(name) for name in ATTRIBUTES],
        )
    )


def versions(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, with one row per run of consecutive snapshots in which a listing is unchanged.

    `valid_to` is exclusive, and null for versions still current in the latest snapshot.
    """
    # A version ends at the next boundary: either a new version starts or the listing is removed.
    valid_to = (
        when(~col("stays"), col("next_date"))
        .when(_next_value("opens"), _next_value("source_date"))
        .otherwise(_next_value("next_date"))
    )
    return (
        _find_version_boundaries(snapshots)
        .withColumn("valid_to", valid_to)
        .filter("opens")
        .select(
            "id_brewery",
            row_number().over(_history_window()).alias("version_number"),
            col("source_date").alias("valid_from"),
            "valid_to",
            *ATTRIBUTES,
        )
    )


def compute_lifespans(snapshots: DataFrame) -> DataFrame:
    """Compute each id's first and last dates, number of continuous listing periods, and current listing status."""
    gap_length = coalesce(
        col("snapshot_number") - _previous_value("snapshot_number") - 1, lit(0)
    )
    return (
        _sightings(snapshots)
        .withColumn("absence", gap_length.cast("long"))
        .groupBy("id_brewery")
        .agg(
            F.min("source_date").alias("first_seen"),
            F.max("source_date").alias("last_seen"),
            count("*").alias("snapshots_seen"),
            count_if(~col("stayed")).alias("spells"),
            F.max("absence").alias("longest_absence"),
            min_by("type_brewery", "source_date").alias("first_type"),
            max_by("type_brewery", "source_date").alias("last_type"),
            bool_or(isnull("next_date")).alias("still_listed"),
        )
    )


def compute_state_churn(snapshots: DataFrame) -> DataFrame:
    """Break down the change in each state's listing count between snapshots into additions, removals and moves."""
    churn_counts = (
        _sightings(snapshots)
        .withColumns(
            {
                "came": col("stayed")
                & _is_distinct_from("name_state", _previous_value("name_state")),
                "goes": col("stays")
                & _is_distinct_from("name_state", _next_value("name_state")),
            }
        )
        .groupBy("source_date", "previous_date", "next_date", "name_state")
        .agg(
            count("*").alias("listed"),
            count_if(~col("stayed")).alias("added"),
            count_if(~col("stays")).alias("removed"),
            count_if("came").alias("moved_in"),
            count_if("goes").alias("moved_out"),
        )
    )
    metrics = [
        "opening_count",
        "added",
        "removed",
        "moved_in",
        "moved_out",
        "closing_count",
    ]

    def build_metrics(day: Column, **source_cols: str) -> Column:
        values = [
            (
                col(source_cols[name]) if name in source_cols else lit(0).cast("long")
            ).alias(name)
            for name in metrics
        ]
        return struct(day.alias("day"), *values)

    # Each snapshot provides the closing count for its own date and the opening count for the next snapshot.
    closing_date = when(col("previous_date").isNotNull(), col("source_date"))
    closing = build_metrics(
        closing_date, closing_count="listed", added="added", moved_in="moved_in"
    )
    opening = build_metrics(
        col("next_date"),
        opening_count="listed",
        removed="removed",
        moved_out="moved_out",
    )
    return (
        churn_counts.select("name_state", inline(array(closing, opening)))
        .filter(col("day").isNotNull())
        .groupBy(col("day").alias("source_date"), "name_state")
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )


def forward_fill(snapshots: DataFrame, fields: list[str] = SUMMARY_FIELDS) -> DataFrame:
    """Fill null or empty `fields` with the listing's last known value. Rows with a null id are left unchanged."""
    null_id_partition_key = when(isnull("id_brewery"), col("source_date"))
    fill_window = Window.partitionBy("id_brewery", null_id_partition_key).orderBy(
        "source_date"
    )
    fill_window = fill_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_known = {
        f"known_{name}": last(nullif(name, lit("")), ignorenulls=True).over(fill_window)
        for name in fields
    }
    filled_count = sum(
        (is_missing(name) & isnotnull(f"known_{name}")).cast("int") for name in fields
    )
    return snapshots.withColumns(last_known).select(
        "source_date",
        "id_brewery",
        *[coalesce(f"known_{name}", name).alias(name) for name in fields],
        filled_count.alias("values_filled"),
    )
