"""Jobs that load daily partitions through silver into gold and keep gold consistent across reloads."""

from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, isnotnull, isnull, lit

from taplake.functions.dates import RunDate
from taplake.jobs import daily
from taplake.jobs.load import load_days, load_records
from taplake.jobs.migrate import migrate_add_fields
from taplake.jobs.restore import restore_bronze, restore_gold, restore_silver
from taplake.jobs.summaries import CurrentDirectory
from taplake.jobs.transform import TransformReport, transform_days
from taplake.jobs.watch import torn_reads
from taplake.lake import Lake
from taplake.operators.calendar import collect_distinct_dates
from taplake.operators.quality import compute_daily_counts
from taplake.operators.records import filter_not_null, filter_by_dates
from taplake.runtime import materialize, generate_scratch_path, create_small_df
from taplake.schema import DATE, LONG, RECORD_FIELDS, columns
from taplake.sources.datasets import read_history, read_table


def _create_lake_with_history(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark, "history")
    restore_gold(lake, read_history(spark, data_dir))
    return lake


def _capture_baseline_counts(lake: Lake) -> DataFrame:
    return materialize(
        lake.gold.row_counts().withColumnRenamed("gold_rows", "rows_before")
    )


def _compare_row_counts(before: DataFrame, lake: Lake) -> DataFrame:
    after = lake.gold.row_counts().withColumnRenamed("gold_rows", "rows_after")
    return before.join(after, "source_date", "full").fillna(0)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze page files for every date and return the silver table."""
    lake = Lake.scratch(spark, "load")
    days = restore_bronze(lake, read_table(spark, data_dir, "bronze_files"))
    load_days(spark, days, lake.bronze.root, lake.silver.root)
    return lake.silver.read()


def silver_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each landed date's silver partition with deduplicated records and read them back."""
    lake = Lake.scratch(spark, "load")
    records = read_table(spark, data_dir, "raw_listings")
    load_records(records, collect_distinct_dates(records), lake.silver.root)
    return lake.silver.read().select("source_date", *RECORD_FIELDS)


def silver_parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshots to silver, partitioned by date, and read those partitions back."""
    lake = Lake.scratch(spark, "silver")
    return lake.silver.read(restore_silver(lake, read_history(spark, data_dir)))


def _transform_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[Lake, list[TransformReport]]:
    lake = Lake.scratch(spark, "transform")
    days = restore_silver(lake, read_history(spark, data_dir))
    return lake, transform_days(spark, days, lake.silver.root, lake.gold.name)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform every silver partition and return the gold table."""
    lake, _ = _transform_snapshots(spark, data_dir)
    return lake.gold.read()


def transform_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform every silver partition and return input, output and null-ID row counts per date."""
    _, reports = _transform_snapshots(spark, data_dir)
    return create_small_df(
        spark,
        map(astuple, reports),
        columns(source_date=DATE, rows_in=LONG, rows_out=LONG, null_ids=LONG),
    )


def gold_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the gold table, load the history into it, and scan it."""
    return _create_lake_with_history(spark, data_dir).gold.read()


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and transform each landed date on top of the history, and return counts for every gold partition."""
    lake = _create_lake_with_history(spark, data_dir)
    reports = daily.run_days(
        lake, restore_bronze(lake, read_table(spark, data_dir, "bronze_files"))
    )
    read_counts = [
        (report.load.source_date, report.load.records_read) for report in reports
    ]
    count_cols = ["record_count", "null_ids", "unique_breweries"]
    return (
        create_small_df(
            spark, read_counts, columns(source_date=DATE, records_read=LONG)
        )
        .join(compute_daily_counts(lake.gold.read()), "source_date", "full")
        .fillna(0, count_cols)
        .select(
            "source_date",
            isnotnull("records_read").alias("loaded"),
            "records_read",
            *count_cols
        )
        .withColumnRenamed("record_count", "gold_rows")
    )


def gold_partition_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the gold partitions for the landed dates, and compare row counts and IDs before and after."""
    lake = _create_lake_with_history(spark, data_dir)
    records = read_table(spark, data_dir, "raw_listings")
    days = collect_distinct_dates(records)

    def read_ids(flag_col: str) -> DataFrame:
        reloaded = filter_not_null(
            filter_by_dates(lake.gold.read(), days), "id_brewery"
        )
        return reloaded.select("source_date", "id_brewery", lit(True).alias(flag_col))

    rows_before = _capture_baseline_counts(lake)
    ids_before = materialize(read_ids("before"))
    daily.refine(lake, records, days)
    id_changes = (
        ids_before.join(read_ids("after"), ["source_date", "id_brewery"], "full")
        .groupBy("source_date")
        .agg(
            count_if(isnull("before")).alias("ids_added"),
            count_if(isnull("after")).alias("ids_dropped"),
        )
    )
    return (
        _compare_row_counts(rows_before, lake)
        .join(id_changes, "source_date", "left")
        .fillna(0)
    )


def gold_partition_delete(
    spark: SparkSession, data_dir: str, run_date: RunDate = "2025-12-18"
) -> DataFrame:
    """Delete one gold partition and return row counts per date before and after."""
    lake = _create_lake_with_history(spark, data_dir)
    before = _capture_baseline_counts(lake)
    lake.gold.delete_days([run_date])
    return _compare_row_counts(before, lake)


def concurrent_day_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a duplicate trigger by reloading each landed date in two concurrent runs while reading gold.

    Returns row counts per date before and after, plus `torn_reads`: the number of reads whose IDs matched
    neither the pre-reload nor the post-reload set.
    """
    lake = _create_lake_with_history(spark, data_dir)
    records = read_table(spark, data_dir, "raw_listings")
    before = _capture_baseline_counts(lake)
    days = collect_distinct_dates(records)
    torn_reads_by_day = torn_reads(
        lake.gold,
        days,
        [partial(daily.refine, lake, records, [day]) for day in sorted(days * 2)],
    )
    torn_read_counts = create_small_df(
        spark, torn_reads_by_day.items(), columns(source_date=DATE, torn_reads=LONG)
    )
    return (
        _compare_row_counts(before, lake)
        .join(torn_read_counts, "source_date", "left")
        .fillna(0)
    )


def gold_schema_migration(
    spark: SparkSession,
    data_dir: str,
    fields: str = "verified boolean, tags array<string>",
) -> DataFrame:
    """Add new API fields to the schema, backfill dates that have page files, and return the fields for all gold rows."""
    lake = _create_lake_with_history(spark, data_dir)
    pages = read_table(spark, data_dir, "bronze_files")
    lake.gold.create_views()
    migrate_add_fields(lake, fields, collect_distinct_dates(pages), pages)
    return lake.gold.read().select(
        "source_date", "id_brewery", "name_brewery", *lake.added_fields().names
    )


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill only the landed dates that are missing or stale in gold."""
    lake = _create_lake_with_history(spark, data_dir)
    backfill_report = daily.backfill(lake, read_table(spark, data_dir, "raw_listings"))
    return backfill_report.join(lake.gold.row_counts(), "source_date", "left").fillna(
        0, ["gold_rows"]
    )


def quality_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each landed date's data quality and publish to gold only those scoring at least 0.9."""
    lake = Lake.scratch(spark, "publish")
    scores = daily.publish_valid_days(lake, read_table(spark, data_dir, "raw_listings"))
    return scores.join(lake.gold.row_counts(), "source_date", "left").fillna(
        0, ["gold_rows"]
    )


def current_directory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the directory from the history, upsert the landed records, and return the latest record per ID."""
    directory = CurrentDirectory(spark, generate_scratch_path(spark, "directory"))
    directory.merge_snapshots(read_history(spark, data_dir))
    directory.merge_landed(read_table(spark, data_dir, "raw_listings"))
    return directory.read()
