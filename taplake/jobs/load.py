"""Load job: bronze to silver."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import StructType

from taplake.functions.dates import RunDate, parse_run_dates
from taplake.operators.dedup import deduplicate_records
from taplake.operators.pages import CorruptFileMode
from taplake.operators.records import filter_by_dates, standardize, with_lineage
from taplake.schema import EMPTY_SCHEMA
from taplake.sources.bronze import BronzeLayer
from taplake.sources.silver import SilverLayer

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    source_date: date
    records_read: int
    records_kept: int

    @property
    def duplicates_removed(self) -> int:
        return self.records_read - self.records_kept


def load_day(
    spark: SparkSession,
    run_date: RunDate,
    bronze_dir: str,
    silver_dir: str,
    processed_at: datetime | None = None,
) -> LoadReport:
    """Overwrite a day's silver partition from its page files: deduplicate by id, rename columns and add lineage."""
    return load_days(spark, [run_date], bronze_dir, silver_dir, processed_at)[0]


def load_days(
    spark: SparkSession,
    run_dates: Iterable[RunDate],
    bronze_dir: str,
    silver_dir: str,
    processed_at: datetime | None = None,
    broken_files: CorruptFileMode = "keep",
    added: StructType = EMPTY_SCHEMA,
) -> list[LoadReport]:
    """Like `load_day`, for several days in one pass and with any `added` fields. Raises if a bronze day is missing."""
    days = parse_run_dates(run_dates)
    records = BronzeLayer(spark, bronze_dir).records(days, broken_files, added)
    return load_records(records, days, silver_dir, processed_at, added)


def _write_with_counts(
    deduplicated: DataFrame, days: list[date], silver: SilverLayer
) -> dict[date, tuple]:
    """Write to silver and return the counts of records read and kept per day, scanning the input only once."""
    metrics = [
        coalesce(F.sum("copies"), lit(0)).alias("read"),
        count("*").alias("kept"),
    ]
    if len(days) == 1:
        observation = Observation()
        silver.replace_days(deduplicated.observe(observation, *metrics), days)
        return {days[0]: (observation.get["read"], observation.get["kept"])}
    # Observations cannot be grouped. Without the rebalance hint, every task would write a small file for every date.
    deduplicated = deduplicated.persist()
    try:
        silver.replace_days(deduplicated.hint("rebalance", "source_date"), days)
        daily_counts = deduplicated.groupBy(col("source_date").cast("date")).agg(
            *metrics
        )
        return {
            day: (records_read, records_kept)
            for day, records_read, records_kept in daily_counts.collect()
        }
    finally:
        deduplicated.unpersist()


def load_records(
    records: DataFrame,
    run_dates: Iterable[RunDate],
    silver_dir: str,
    processed_at: datetime | None = None,
    added: StructType = EMPTY_SCHEMA,
) -> list[LoadReport]:
    """Overwrite the silver partitions for `run_dates` from the landed `records` of those dates."""
    days = parse_run_dates(run_dates)
    if not days:
        return []
    silver = SilverLayer(records.sparkSession, silver_dir, added)
    deduplicated = with_lineage(
        standardize(deduplicate_records(filter_by_dates(records, days))), processed_at
    )
    counts = _write_with_counts(deduplicated, days, silver)
    reports = [LoadReport(day, *counts.get(day, (0, 0))) for day in days]
    for report in reports:
        log.info("%s, %d duplicates removed", report, report.duplicates_removed)
    return reports
