"""Operators for tables with one row per day.

The size of these tables is bounded by the date range rather than the data volume, so they are safe
to sort in a single task, broadcast and collect.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    when,
)


def date_ordered_window() -> WindowSpec:
    """Return a single-partition window over a daily table, ordered by date."""
    return Window.partitionBy(lit(0)).orderBy("source_date")


def collect_distinct_dates(df: DataFrame, column: str = "source_date") -> list[date]:
    """Collect the distinct non-null dates in a column as a sorted list."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


def with_snapshot_order(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the `snapshot_number`, `previous_date` and `next_date` for each row's `source_date`.

    Days without a snapshot are skipped, so the previous snapshot may be more than one day earlier.
    """
    calendar = (
        snapshots.select("source_date")
        .distinct()
        .select(
            "source_date",
            row_number().over(date_ordered_window()).alias("snapshot_number"),
            lag("source_date").over(date_ordered_window()).alias("previous_date"),
            lead("source_date").over(date_ordered_window()).alias("next_date"),
        )
    )
    return df.join(broadcast(calendar), "source_date")


def fill_missing_days(daily_df: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Add a row for each missing day in the date range, with 0 in `count_cols` and null in the other columns."""
    gap_end = coalesce(
        date_sub(lead("source_date").over(date_ordered_window()), 1), "source_date"
    )
    date_spine = daily_df.withColumn(
        "_days", sequence("source_date", gap_end)
    ).withColumn("_day", explode("_days"))
    is_original_row = col("_day") == col("source_date")
    value_cols = [
        when(is_original_row, col(name))
        .otherwise(lit(0 if name in count_cols else None))
        .alias(name)
        for name in daily_df.columns
        if name != "source_date"
    ]
    return date_spine.select(col("_day").alias("source_date"), *value_cols)
