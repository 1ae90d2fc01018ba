"""Daily load and transform orchestration, including backfills and runs gated on completion or quality."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from taplake.functions.dates import RunDate, parse_run_dates
from taplake.jobs.load import LoadReport, load_records
from taplake.jobs.transform import TransformReport, transform_days
from taplake.lake import Lake
from taplake.operators import ledger
from taplake.operators.calendar import collect_distinct_dates
from taplake.operators.joins import lookup_join
from taplake.operators.pages import to_records
from taplake.operators.paging import is_planned_page
from taplake.operators.quality import compute_quality_scores
from taplake.operators.records import filter_by_dates, standardize
from taplake.runtime import materialize


@dataclass(frozen=True)
class DayReport:
    load: LoadReport
    transform: TransformReport


def refine(
    lake: Lake,
    records: DataFrame,
    run_dates: Iterable[RunDate],
    processed_at: datetime | None = None,
) -> list[DayReport]:
    """Load landed `records` for the given dates into silver, then transform them into gold.

    Gold is written only after the load succeeds. Both steps overwrite entire date partitions, so an
    interrupted run is safe to retry. Concurrent runs for the same date are safe, even across processes:
    each writes to its own directories, readers always see one complete version, and both layers
    converge on the output of the most recently started run.
    """
    days = parse_run_dates(run_dates)
    lake.gold.require()
    silver = lake.silver
    load_reports = load_records(records, days, silver.root, processed_at, silver.added)
    transform_reports = transform_days(lake.spark, days, silver.root, lake.gold.name)
    return [DayReport(*pair) for pair in zip(load_reports, transform_reports)]


def run_days(
    lake: Lake, run_dates: Iterable[RunDate], processed_at: datetime | None = None
) -> list[DayReport]:
    """Run the daily load and transform on all bronze page files for the given dates."""
    days = parse_run_dates(run_dates)
    return refine(
        lake, lake.bronze.records(days, added=lake.added_fields()), days, processed_at
    )


def ready_runs(lake: Lake, days: Iterable[date] | None = None) -> DataFrame:
    """Return the current runs that are marked ready in the ledger."""
    return ledger.current_runs(lake.ledger.starts.read(days)).join(
        lake.ledger.ready.read(days), "job_id", "left_semi"
    )


def run_ready_days(
    lake: Lake, run_dates: Iterable[RunDate], processed_at: datetime | None = None
) -> list[DayReport]:
    """Run the daily load and transform only on pages from completed (ready) runs.

    A ready run has written all of its pages, so stale files from earlier runs can only have higher page
    numbers. These are filtered out before parsing. Dates without a ready run are left unchanged.
    """
    runs_df = materialize(
        ready_runs(lake, parse_run_dates(run_dates)).withColumnRenamed(
            "job_date", "source_date"
        )
    )
    days = collect_distinct_dates(runs_df)
    pages_df = lookup_join(
        lake.bronze.pages(days), runs_df, ["feed_id", "source_date"]
    ).filter(is_planned_page())
    return refine(
        lake, to_records(pages_df, added=lake.added_fields()), days, processed_at
    )


def backfill(
    lake: Lake, records: DataFrame, processed_at: datetime | None = None
) -> DataFrame:
    """Load and transform landed dates that are missing from gold or stale due to late-arriving records.

    Returns each landed date's status in the `finding` column. Progress is derived from gold, so a
    restarted backfill skips completed dates.
    """
    landed_df = materialize(
        records.groupBy("source_date").agg(F.max("landed_at").alias("last_landed_at"))
    )
    gold_df = filter_by_dates(lake.gold.read(), collect_distinct_dates(landed_df))
    loaded_df = gold_df.groupBy("source_date").agg(
        F.max("processing_timestamp").alias("loaded_at")
    )
    status = (
        when(isnull("loaded_at"), "missing")
        .when(col("last_landed_at") > col("loaded_at"), "stale")
        .otherwise("current")
    )
    status_df = materialize(
        landed_df.join(loaded_df, "source_date", "left").withColumn("finding", status)
    )
    refine(
        lake,
        records,
        collect_distinct_dates(status_df.filter(col("finding") != "current")),
        processed_at,
    )
    return status_df


def publish_valid_days(
    lake: Lake, records: DataFrame, processed_at: datetime | None = None
) -> DataFrame:
    """Load and transform landed dates that meet the quality threshold, and return the scores for all dates.

    Scores are computed before deduplication, which would collapse each day's missing ids into one row.
    """
    scores_df = materialize(
        compute_quality_scores(standardize(records)).withColumnRenamed(
            "passed", "published"
        )
    )
    refine(
        lake,
        records,
        collect_distinct_dates(scores_df.filter("published")),
        processed_at,
    )
    return scores_df
