"""Individual load steps, transformations and filters, each applied in isolation to demonstrate its behavior."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from taplake.functions.dates import RunDate
from taplake.operators import records
from taplake.schema import PAGE_KEY
from taplake.sources.datasets import read_history, read_table

_KEY = ["source_date", "id_brewery"]


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw listing columns to their silver names."""
    return records.standardize(read_table(spark, data_dir, "raw_listings"))


def lineage_columns(
    spark: SparkSession,
    data_dir: str,
    processed_at: datetime = datetime(2026, 2, 1, 9, tzinfo=timezone.utc),
) -> DataFrame:
    """Return each raw listing's lineage columns for a load at `processed_at`."""
    lineage_df = records.with_lineage(
        read_table(spark, data_dir, "raw_listings"), processed_at
    )
    return lineage_df.select(
        *PAGE_KEY, "page_position", "id", "processing_date", "processing_timestamp"
    )


def full_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each listing's address fields into a single string."""
    return records.with_full_address(read_history(spark, data_dir)).select(
        *_KEY, "full_address"
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month and day from each listing's source date."""
    return records.with_date_parts(read_history(spark, data_dir)).select(
        *_KEY, "year", "month", "day"
    )


def has_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag listings that have both a latitude and a longitude."""
    return records.with_presence_flags(read_history(spark, data_dir)).select(
        *_KEY, "has_coordinates"
    )


def has_contact_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag listings that have a phone number or a website."""
    return records.with_presence_flags(read_history(spark, data_dir)).select(
        *_KEY, "has_contact_info"
    )


def day_filter(
    spark: SparkSession, data_dir: str, run_date: RunDate = "2025-12-29"
) -> DataFrame:
    """Return the snapshot for `run_date`."""
    return records.filter_by_dates(read_history(spark, data_dir), [run_date])


def lookback_filter(
    spark: SparkSession, data_dir: str, run_date: RunDate = "2026-01-03"
) -> DataFrame:
    """Return all snapshots starting seven days before `run_date`."""
    return records.filter_by_lookback(read_history(spark, data_dir), run_date)


def null_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshot rows with a null id."""
    return records.filter_null(read_history(spark, data_dir), "id_brewery")


def blank_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshot rows with a null or empty name."""
    return records.filter_null_or_empty(read_history(spark, data_dir), "name_brewery")
