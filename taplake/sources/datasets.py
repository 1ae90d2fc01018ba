"""Dataset readers. A dataset is a folder with one Parquet table (a file or a folder) per record type."""

from pyspark.sql import DataFrame, SparkSession

from taplake.schema import (
    API_RESPONSE,
    EXTRACT_REQUEST,
    LANDED_FILE,
    LANDED_RECORD,
    LOAD_TRIGGER,
    META_REPLY,
    PAGE_REPLY,
    PAGE_REPORT,
    RUN_START,
    SNAPSHOT,
)
from taplake.sources import files

TABLES = {
    "brewery_snapshots": SNAPSHOT,
    "raw_listings": LANDED_RECORD,
    "bronze_files": LANDED_FILE,
    "meta_replies": META_REPLY,
    "page_replies": PAGE_REPLY,
    "extraction_jobs": RUN_START,
    "page_events": PAGE_REPORT,
    "extract_requests": EXTRACT_REQUEST,
    "load_triggers": LOAD_TRIGGER,
    "api_answers": API_RESPONSE,
}

BYTES_PER_BATCH = 64 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = TABLES[name]
    return (
        spark.read.schema(schema)
        .parquet(f"{data_dir}/{name}.parquet")
        .select(schema.names)
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily snapshots as they appear in the silver layer."""
    return read_table(spark, data_dir, "brewery_snapshots")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table's files as a stream. File order is not guaranteed."""
    schema = TABLES[name]
    path = f"{data_dir}/{name}.parquet"
    if files.is_file(spark, path):
        # The file stream source requires a folder or a glob, so use a glob that matches only this file.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=files.MAX_FILE_AGE
    )
    return reader.parquet(path).select(schema.names)
