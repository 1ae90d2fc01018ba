"""Transform job: silver to gold."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from taplake.functions.dates import RunDate, parse_run_dates
from taplake.operators.records import enrich
from taplake.sources.gold import GoldTable
from taplake.sources.silver import SilverLayer

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TransformReport:
    source_date: date
    rows_in: int
    rows_out: int
    null_ids: int


def transform_day(
    spark: SparkSession, run_date: RunDate, silver_dir: str, gold_table: str
) -> TransformReport:
    """Overwrite a day in gold with its enriched silver rows. No rows are dropped; null ids only log a warning."""
    return transform_days(spark, [run_date], silver_dir, gold_table)[0]


def transform_days(
    spark: SparkSession, run_dates: Iterable[RunDate], silver_dir: str, gold_table: str
) -> list[TransformReport]:
    """Like `transform_day`, for several days in one write. Raises if a day was never loaded into silver.

    The load reserves its position in gold's write order before reading silver. When transforms run concurrently,
    gold therefore keeps the output of one that read the latest silver data, regardless of which finishes last.
    """
    days = parse_run_dates(run_dates)
    gold = GoldTable(spark, gold_table)
    gold.require()
    if not days:
        return []
    load = gold.claim(days)
    added_fields = gold.added_fields()
    audits = gold.replace_days(
        SilverLayer(spark, silver_dir, added_fields).read(days),
        days,
        load,
        derive=enrich,
    )
    rows_written = gold.rows_written(load)
    reports = [
        TransformReport(day, audit.rows, rows_written.get(day, 0), audit.null_ids)
        for day, audit in audits.items()
    ]
    for report in reports:
        log.info("%s", report)
    if null_id_dates := [
        str(report.source_date) for report in reports if report.null_ids
    ]:
        log.warning("rows without a brewery id on %s", ", ".join(null_id_dates))
    return reports
