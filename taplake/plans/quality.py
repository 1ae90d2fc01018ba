"""Data quality checks and profiling for the daily snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from taplake.functions.dates import RunDate
from taplake.jobs import checks
from taplake.operators import quality
from taplake.plans.coverage import register_history_as_gold
from taplake.sources.datasets import read_history


def gold_acceptance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each calendar day was loaded and has a quality score of at least 0.9."""
    return checks.run_acceptance_checks_all_days(
        spark, register_history_as_gold(spark, data_dir).name
    )


def gold_validation_report(
    spark: SparkSession, data_dir: str, run_date: RunDate = "2025-12-29"
) -> DataFrame:
    """Report statistics, missing values, types and top states for `run_date`, plus history with a 7-day lookback."""
    return checks.validate_day(
        spark, register_history_as_gold(spark, data_dir).name, run_date
    ).report


def load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct ids per calendar day; `passed` is true if the day has at least one row."""
    daily = quality.check_acceptance_by_day(read_history(spark, data_dir))
    return daily.select(
        "source_date",
        "record_count",
        "unique_breweries",
        col("data_loaded").alias("passed"),
    )


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's quality score: 1 - (missing ids + missing names) / row count."""
    return quality.compute_quality_scores(read_history(spark, data_dir))


def snapshot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct breweries, types and states per snapshot."""
    return quality.snapshot_stats(read_history(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing ids, names, types and states per snapshot; warn if missing ids plus names exceed 10% of rows."""
    return quality.null_profile(read_history(spark, data_dir))


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and percentage of each brewery type per snapshot."""
    return quality.type_distribution(read_history(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states by brewery count in each snapshot."""
    return quality.top_states(read_history(spark, data_dir))


def daily_history(
    spark: SparkSession, data_dir: str, run_date: RunDate = "2026-01-03"
) -> DataFrame:
    """Count rows and distinct breweries per day, starting seven days before `run_date`."""
    return quality.summarize_recent_history(read_history(spark, data_dir), run_date)


def snapshot_calendar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing snapshots, load delays and row count changes per calendar day."""
    return quality.check_snapshot_calendar(read_history(spark, data_dir))


def coordinate_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per day and country by coordinate validity, since non-null coordinates can still be invalid."""
    return quality.check_coordinate_validity(read_history(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, empty and distinct counts and the maximum length for each column in each snapshot."""
    return quality.profile_columns(read_history(spark, data_dir))
