"""Combine run starts and page reports into a single stream of ledger entries."""

from collections.abc import Iterator
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros

from taplake.functions.dates import plus_seconds
from taplake.runtime import create_small_df
from taplake.schema import (
    DATE,
    INT,
    LONG,
    PAGE_REPORT,
    RUN_START,
    TEXT,
    TIMESTAMP,
    columns,
)
from taplake.sources import files
from taplake.streaming.job import StreamJob

ENTRY = columns(
    kind=TEXT,
    entry_id=LONG,
    feed_id=LONG,
    job_date=DATE,
    at=TIMESTAMP,
    total_pages=INT,
    page_number=INT,
    status=TEXT,
)
START, REPORT, TICK = "start", "report", "tick"


def to_entries(starts: DataFrame, reports: DataFrame) -> DataFrame:
    """Union run starts and page reports, both batch or both streaming, into the `ENTRY` schema."""
    start_entries = starts.withColumnsRenamed(
        {"job_id": "entry_id", "created_at": "at"}
    ).withColumn("kind", lit(START))
    report_entries = reports.withColumnsRenamed(
        {"event_id": "entry_id", "event_time": "at"}
    ).withColumn("kind", lit(REPORT))
    return start_entries.unionByName(report_entries, allowMissingColumns=True).select(
        ENTRY.names
    )


def select_run_starts(entries: DataFrame) -> DataFrame:
    return (
        entries.filter(col("kind") == START)
        .withColumnsRenamed({"entry_id": "job_id", "at": "created_at"})
        .select(RUN_START.names)
    )


def select_page_reports(entries: DataFrame) -> DataFrame:
    return (
        entries.filter(col("kind") == REPORT)
        .withColumnsRenamed({"entry_id": "event_id", "at": "event_time"})
        .select(PAGE_REPORT.names)
    )


def tick(spark: SparkSession, event_time: datetime) -> DataFrame:
    """Create a heartbeat entry that advances event time, so deadlines expire even when all feeds are idle."""
    return create_small_df(
        spark, [(TICK, event_time)], columns(kind=TEXT, at=TIMESTAMP)
    )


def stream_entries(
    spark: SparkSession, input_dir: str, **options: str | int
) -> DataFrame:
    """Stream entries from a directory. `options` are passed to Spark's file source, e.g. maxBytesPerTrigger."""
    return (
        spark.readStream.schema(ENTRY)
        .options(maxFileAge=files.MAX_FILE_AGE, **options)
        .parquet(input_dir)
    )


def split_by_time(
    df: DataFrame, time_column: str, num_splits: int
) -> Iterator[DataFrame]:
    """Split `df` into consecutive time ranges with similar row counts. Yield nothing if it is empty."""
    micros = unix_micros(time_column)
    (quantiles,) = df.agg(
        percentile_approx(micros, [i / num_splits for i in range(num_splits)], 100)
    ).first()
    for start, end in pairwise(
        [None, *sorted(set(quantiles[1:])), None] if quantiles else []
    ):
        chunk = df if start is None else df.filter(micros >= start)
        yield chunk if end is None else chunk.filter(micros < end)


def replay(
    entries: DataFrame, job: StreamJob, num_batches: int = 2, then_wait_seconds: int = 0
) -> None:
    """Replay a stored ledger in event-time order, restarting the job from its checkpoint for each batch.

    After the last entry, event time advances by `then_wait_seconds`.
    """
    if then_wait_seconds:
        end_time_df = entries.agg(
            plus_seconds(F.max("at"), then_wait_seconds + 1).alias("at")
        ).dropna()
        entries = entries.unionByName(
            end_time_df.withColumn("kind", lit(TICK)), allowMissingColumns=True
        )
    input_dir = f"{job.root}/inbox"
    for batch in split_by_time(entries, "at", num_batches):
        batch.select(ENTRY.names).write.parquet(input_dir, mode="append")
        job.drain(stream_entries(job.spark, input_dir))
