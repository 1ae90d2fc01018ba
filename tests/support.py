"""Test helpers for building small DataFrames and comparing results."""

import math
from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from taplake.schema import LANDED_FILE, LANDED_RECORD, PAGE_REPORT, RUN_START, SNAPSHOT
from taplake.sources.datasets import TABLES
from tests.odd_data import midnight

DAY = date(2026, 3, 10)
NEXT_DAY = DAY + timedelta(1)


def at(seconds: float):
    return midnight(DAY) + timedelta(seconds=seconds)


def make_df(
    spark: SparkSession, schema: StructType, rows: list[dict], **defaults
) -> DataFrame:
    """Build a DataFrame from partial rows, filling missing columns from `defaults` or with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist([defaults | row for row in rows], to_arrow_schema(schema)),
        schema,
    )


def make_snapshots(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(
        spark,
        SNAPSHOT,
        rows,
        source_date=DAY,
        processing_date=DAY,
        processing_timestamp=at(0),
    )


def landed(spark: SparkSession, rows: list[dict]) -> DataFrame:
    numbered_rows = [
        {"page_position": position} | row for position, row in enumerate(rows, 1)
    ]
    return make_df(
        spark,
        LANDED_RECORD,
        numbered_rows,
        feed_id=1,
        source_date=DAY,
        page_number=1,
        landed_at=at(0),
    )


def make_page_files(spark: SparkSession, rows: list[dict]) -> DataFrame:
    numbered_rows = [{"page_number": page} | row for page, row in enumerate(rows, 1)]
    return make_df(
        spark, LANDED_FILE, numbered_rows, feed_id=1, source_date=DAY, landed_at=at(0)
    )


def starts(spark: SparkSession, *rows: tuple[int, float, int]) -> DataFrame:
    """Build run starts for one feed and date from (job id, seconds after midnight, total pages) tuples."""
    runs = [
        {"job_id": job_id, "created_at": at(seconds), "total_pages": pages}
        for job_id, seconds, pages in rows
    ]
    return make_df(spark, RUN_START, runs, feed_id=1, job_date=DAY)


def reports(spark: SparkSession, *rows: tuple[float, int, str]) -> DataFrame:
    """Build page reports for one feed and date from (seconds, page, status) tuples, assigning ids in input order."""
    events = [
        {
            "event_id": event_id,
            "event_time": at(seconds),
            "page_number": page,
            "status": status,
        }
        for event_id, (seconds, page, status) in enumerate(rows)
    ]
    return make_df(spark, PAGE_REPORT, events, feed_id=1, job_date=DAY)


def _to_comparable(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, dict):
        return tuple(map(_to_comparable, value.values()))
    return tuple(map(_to_comparable, value)) if isinstance(value, list) else value


def rows(result: DataFrame | pa.Table, *names: str) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        _to_comparable(row)
        for row in (table.select(names) if names else table).to_pylist()
    ]


def bag(result: DataFrame | pa.Table, *names: str) -> Counter:
    """Collect the rows as a multiset of tuples for order-independent comparison."""
    return Counter(rows(result, *names))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def to_local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def read_stored_files(uri: str, pattern: str = "*.parquet") -> dict[str, bytes]:
    root = to_local_path(uri)
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob(pattern)
        if path.is_file()
    }


def get_physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def drain_with_crash(job, stream) -> None:
    original_process = job._process

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("stopped before the commit")

    job._process = process_then_fail
    with pytest.raises(StreamingQueryException, match="stopped before the commit"):
        job.drain(stream)
    del job._process
    job.drain(stream)
