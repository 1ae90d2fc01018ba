"""Data quality jobs: post-load acceptance checks, validation, and quarantine of invalid files and records."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from taplake.functions.dates import RunDate, parse_run_date
from taplake.operators import quality
from taplake.operators.pages import validate_pages
from taplake.operators.records import filter_by_dates
from taplake.runtime import materialize
from taplake.schema import LANDED_RECORD, LONG, PAGE_KEY, TEXT, columns
from taplake.sources import files
from taplake.sources.bronze import page_path
from taplake.sources.gold import GoldTable
from taplake.sources.tables import DatePartitionedTable

log = logging.getLogger(__name__)

QUARANTINED_RECORD_SCHEMA = columns(LANDED_RECORD, reason=TEXT, copies=LONG)


@dataclass(frozen=True)
class AcceptanceReport:
    """Results of all acceptance checks, reported separately so one failure does not mask another."""

    source_date: date
    table_exists: bool
    data_loaded: bool = False
    quality_passed: bool = False
    table_rows: int = 0
    record_count: int = 0
    unique_breweries: int = 0
    null_ids: int = 0
    null_names: int = 0
    quality_score: float = 0.0

    @property
    def passed(self) -> bool:
        return self.table_exists and self.data_loaded and self.quality_passed


def run_acceptance_checks(
    spark: SparkSession, gold_table: str, run_date: RunDate
) -> AcceptanceReport:
    """Check after a load that the table exists, the day has rows and its quality score is at least 0.9."""
    day = parse_run_date(run_date)
    gold = GoldTable(spark, gold_table)
    if not gold.exists():
        return AcceptanceReport(day, table_exists=False)
    gold_df = gold.read()
    return AcceptanceReport(
        day,
        table_exists=True,
        table_rows=gold_df.count(),
        **quality.check_acceptance(gold_df, day).first().asDict()
    )


def run_acceptance_checks_all_days(spark: SparkSession, gold_table: str) -> DataFrame:
    """Return the `run_acceptance_checks` metrics and results for every calendar day in the table's date range."""
    return quality.check_acceptance_by_day(GoldTable(spark, gold_table).read())


@dataclass(frozen=True)
class ValidationReport:
    """Validation result: `passed` is true if the day has rows. Missing ids and names only set `warning`."""

    report: DataFrame
    passed: bool
    warning: bool = False


def validate_day(
    spark: SparkSession, gold_table: str, run_date: RunDate
) -> ValidationReport:
    """Profile one day: summary statistics, missing values, brewery types, top states and the preceding week."""
    day = parse_run_date(run_date)
    gold_df = GoldTable(spark, gold_table).read()
    profile = quality.null_profile(filter_by_dates(gold_df, [day])).first()
    if profile is None:
        log.error("%s has no rows for %s", gold_table, day)
        return ValidationReport(quality.build_stats_section(gold_df, day), passed=False)
    if profile["warning"]:
        log.warning(
            "%s: %d ids and %d names are missing",
            day,
            profile["null_ids"],
            profile["null_names"],
        )
    return ValidationReport(
        quality.build_validation_report(gold_df, day),
        passed=True,
        warning=profile["warning"],
    )


def quarantine_files(pages_df: DataFrame, quarantine_dir: str) -> DataFrame:
    """Copy corrupt page files unchanged to `<quarantine_dir>/<verdict>/` and return validation results for all files."""
    # Keep the text of corrupt files only, so each file is parsed once and the checkpoint stays small.
    validated_df = materialize(
        validate_pages(pages_df).withColumn(
            "file_text", when(col("quarantined"), col("file_text"))
        )
    )
    path = concat_ws("/", "verdict", page_path())
    files.write_files(
        validated_df.filter("quarantined").select(
            path.alias("path"), col("file_text").alias("text")
        ),
        quarantine_dir,
    )
    return validated_df.select(*PAGE_KEY, "verdict", "record_count", "quarantined")


def quarantine_records(
    records: DataFrame, run_dates: list[date], quarantine_dir: str
) -> DataFrame:
    """Quarantine and return landed records for `run_dates` that lack an id or name, with all columns and a reason."""
    table = DatePartitionedTable(
        records.sparkSession, quarantine_dir, QUARANTINED_RECORD_SCHEMA
    )
    table.replace(
        quality.find_records_missing_required_fields(
            filter_by_dates(records, run_dates)
        ),
        run_dates,
    )
    return table.read(run_dates)
