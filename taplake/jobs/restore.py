"""Restore the layers of a lake from a dataset's exported tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from taplake.lake import Lake
from taplake.operators.calendar import collect_distinct_dates
from taplake.operators.records import enrich

ROWS_PER_TASK = 500_000
SMALL_FILE_ROWS = 5_000

_LEAST_SPLITS = "spark.sql.files.minPartitionNum"


@contextmanager
def _limit_split_size(spark: SparkSession, rows: int) -> Iterator[None]:
    """Limit input splits to about `ROWS_PER_TASK` rows, unless the session already sets a minimum partition count.

    Each task sorts its rows by date before writing, so a full-size split of highly compressed files would spill.
    """
    num_tasks = ceil(rows / ROWS_PER_TASK)
    needs_override = (
        num_tasks > spark.sparkContext.defaultParallelism
        and spark.conf.get(_LEAST_SPLITS, None) is None
    )
    if needs_override:
        spark.conf.set(_LEAST_SPLITS, num_tasks)
    try:
        yield
    finally:
        if needs_override:
            spark.conf.unset(_LEAST_SPLITS)


def _would_write_small_files(snapshots: DataFrame, rows: int) -> bool:
    """Return whether writing by date without a shuffle would produce many small files."""
    partition_dates = snapshots.select(spark_partition_id(), "source_date").distinct()
    num_files, num_days = partition_dates.agg(
        count("*"), count_distinct("source_date")
    ).first()
    return num_files > num_days + rows / SMALL_FILE_ROWS


def restore_bronze(lake: Lake, files: DataFrame) -> list[date]:
    """Restore each exported `file_text` to its page file. Returns all dates in bronze afterwards."""
    lake.bronze.write(files)
    return lake.bronze.days()


def restore_silver(lake: Lake, snapshots: DataFrame) -> list[date]:
    """Restore each snapshot to its silver partition. Returns all dates in silver afterwards.

    Silver is unsorted, so rows are shuffled only when needed to avoid many small files.
    """
    row_count = snapshots.count()
    with _limit_split_size(lake.spark, row_count):
        if _would_write_small_files(snapshots, row_count):
            snapshots = snapshots.hint("rebalance", "source_date")
        lake.silver.replace_days(
            snapshots.withColumn("source_date", col("source_date").cast("string"))
        )
    return lake.silver.days()


def restore_gold(lake: Lake, snapshots: DataFrame) -> list[date]:
    """Restore each snapshot to gold, preserving its original load timestamp. Returns the restored dates."""
    days = collect_distinct_dates(snapshots)
    lake.gold.replace_days(snapshots, days, derive=enrich)
    return days
