"""Order-dependent operators for event logs with skewed keys.

A plain window sends all events for a key to one task. These operators split each key's events into
short time buckets, process the buckets in parallel, and then pass only one or two rows per bucket
through a window over the key. No task processes more than a few seconds of a key's events, or more
summary rows than the number of seconds those events span.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    lag,
    lead,
    lit,
    struct,
    unix_micros,
    when,
)

from taplake.functions.dates import time_bucket

SLICE_SECONDS = 10

_MAX_TIE_BREAK = 2**63 - 1
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_order: tuple[str, str],
    forward: bool = False,
    left_tie_break: str | None = None,
) -> DataFrame:
    """As-of join each left row to a right row with the same key, added as the `match` struct.

    `right_order` names the right side's timestamp and integer tie-break columns. The match is the last
    right row at or before `left_time` (with `forward`, the first at or after it), or null if none exists.
    With `left_tie_break`, right rows with an equal timestamp match only if their tie-break is at most that
    column's value (with `forward`, at least). Both sides are unioned and sorted, avoiding a pairwise join.
    """

    def apply_direction(value: Column) -> Column:
        return bitwise_not(value) if forward else value

    def build_time_keys(time_col: str) -> list[Column]:
        return [
            apply_direction(time_bucket(time_col, SLICE_SECONDS)).alias("_slice"),
            apply_direction(unix_micros(time_col)).alias("_at"),
        ]

    right_time, tie_break = right_order
    candidate = struct(
        apply_direction(unix_micros(right_time)).alias("at"),
        apply_direction(col(tie_break)).alias("tie_break"),
        struct(*[name for name in right.columns if name not in keys]).alias("row"),
    )
    left_tie_key = (
        apply_direction(col(left_tie_break)) if left_tie_break else lit(_MAX_TIE_BREAK)
    )
    left_events = left.select(
        "*",
        *build_time_keys(left_time),
        left_tie_key.alias("_turn"),
        lit(True).alias("_probe"),
    )
    right_events = right.select(
        *keys,
        *build_time_keys(right_time),
        apply_direction(col(tie_break)).alias("_turn"),
        candidate.alias("_mark"),
    )
    events = left_events.unionByName(right_events, allowMissingColumns=True)

    # Seed each bucket with the last right row from preceding buckets. Its null timestamp sorts first.
    preceding_window = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*_PRECEDING_FRAME)
    )
    seed_rows = (
        events.groupBy(*keys, "_slice")
        .agg(F.max("_mark").alias("_last"), F.max("_probe").alias("_probed"))
        .withColumn("_mark", F.max("_last").over(preceding_window))
        .filter(col("_probed") & col("_mark").isNotNull())
        .select(*keys, "_slice", "_mark")
    )
    bucket_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_at", "_turn", "_probe")
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    return (
        events.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn("_mark", F.max("_mark").over(bucket_window))
        .filter("_probe")
        .select(*left.columns, col("_mark.row").alias("match"))
    )


def with_previous(
    events: DataFrame, keys: Sequence[str], order_cols: tuple[str, str], value_col: str
) -> DataFrame:
    """Add `previous`, the lag of `value_col` within each key, or null for the key's first event.

    `value_col` must not contain nulls. `order_cols` names the timestamp and tie-break columns.
    """
    bucket = time_bucket(order_cols[0], SLICE_SECONDS)
    bucket_window = Window.partitionBy(*keys, bucket).orderBy(*order_cols)
    lagged = events.withColumns(
        {
            "previous": lag(value_col).over(bucket_window),
            "_next": lead(value_col).over(bucket_window),
        }
    )

    # Only the first and last events of each bucket go into the cross-bucket window partition.
    is_interior = col("previous").isNotNull() & col("_next").isNotNull()
    boundary_window = Window.partitionBy(*keys, when(is_interior, bucket)).orderBy(
        *order_cols
    )
    return lagged.withColumn(
        "previous", coalesce("previous", lag(value_col).over(boundary_window))
    ).drop("_next")


def find_first_peak(
    events: DataFrame, keys: Sequence[str], order_cols: tuple[str, str], delta_col: str
) -> DataFrame:
    """Find the first maximum of the running sum of `delta_col` for each key.

    Returns the maximum (`peak`), the timestamp and tie-break of the first event to reach it
    (`peak_at`, `peak_by`), and the final sum (`final`).
    """
    time_col, tie_break = order_cols
    bucketed = events.withColumn("_slice", time_bucket(time_col, SLICE_SECONDS))
    bucket_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_cols)
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    bucket_summaries = (
        bucketed.withColumn("_depth", -F.sum(delta_col).over(bucket_window))
        .groupBy(*keys, "_slice")
        .agg(
            F.sum(delta_col).alias("_net"),
            F.min(struct("_depth", *order_cols)).alias("_top"),
        )
    )
    preceding_window = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*_PRECEDING_FRAME)
    )
    preceding_sum = coalesce(F.sum("_net").over(preceding_window), lit(0))
    return (
        bucket_summaries.withColumn("_depth", col("_top._depth") - preceding_sum)
        .groupBy(*keys)
        .agg(
            F.min(struct("_depth", col("_top").alias("event"))).alias("_top"),
            F.sum("_net").alias("final"),
        )
        .select(
            *keys,
            (-col("_top._depth")).alias("peak"),
            col("_top.event")[time_col].alias("peak_at"),
            col("_top.event")[tie_break].alias("peak_by"),
            "final",
        )
    )
