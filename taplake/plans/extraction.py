"""API-to-bronze extraction queries. The API is simulated with the dataset's recorded responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from taplake.jobs.daily import ready_runs, run_ready_days
from taplake.jobs.extract import Extractor, extract_subset
from taplake.lake import Lake
from taplake.operators import ledger, paging
from taplake.operators.calendar import collect_distinct_dates
from taplake.operators.joins import lookup_join
from taplake.runtime import generate_scratch_path, create_small_df
from taplake.schema import DATE, LONG, PAGE_KEY, columns
from taplake.sources.api import RecordedApi, ReplayedApi, scan_pages
from taplake.sources.datasets import read_table


def _read_replies(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "meta_replies"), read_table(
        spark, data_dir, "page_replies"
    )


def _extract_all_feed_days(
    spark: SparkSession, data_dir: str
) -> tuple[Extractor, list[date]]:
    api = RecordedApi(*_read_replies(spark, data_dir))
    extractor = Extractor(Lake.scratch(spark, "extraction"), api)
    return extractor, extractor.extract(
        api.meta_replies.select(paging.FEED_DAY).distinct()
    )


def page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages to fetch for each record total reported by the API."""
    return paging.build_page_plan(
        paging.get_valid_totals(read_table(spark, data_dir, "meta_replies"))
    )


def paged_api_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the API as a table, returning the payload or error for every page with a recorded response."""
    api = ReplayedApi(*_read_replies(spark, data_dir))
    return scan_pages(api, api.page_replies.select(PAGE_KEY).distinct())


def live_api_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every feed-day, handling rejected requests and changing totals.

    Returns each feed-day's outcome and the status of each page in its latest run. A feed-day with no pages,
    such as one that never returned a total, has one row with a null page number.
    """
    api = ReplayedApi(*_read_replies(spark, data_dir))
    extractor = Extractor(Lake.scratch(spark, "live"), api)
    days = collect_distinct_dates(api.meta_replies)
    outcomes = extractor.extract_until_settled(api.meta_replies)
    pages = (
        extractor.page_report(days)
        .drop("stored_reply_id")
        .join(extractor.attempts_made(days), PAGE_KEY, "left")
    )
    outcomes_without_pages = outcomes.join(pages, paging.FEED_DAY, "left_anti")
    return lookup_join(pages, outcomes, paging.FEED_DAY).unionByName(
        outcomes_without_pages, allowMissingColumns=True
    )


def failed_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every feed-day and return the ledger's failed metadata and page requests with their errors."""
    extractor, _ = _extract_all_feed_days(spark, data_dir)
    return extractor.failed_requests()


def extract_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every feed-day and report each planned page's status from the ledger and bronze files."""
    extractor, days = _extract_all_feed_days(spark, data_dir)
    return extractor.page_report(days)


def extract_by_type(
    spark: SparkSession, data_dir: str, brewery_type: str | None = "micro"
) -> DataFrame:
    """Extract breweries of the given type."""
    replies = read_table(spark, data_dir, "page_replies")
    return extract_subset(
        replies, "by_type", brewery_type, generate_scratch_path(spark, "extracts")
    )


def extract_by_state(
    spark: SparkSession, data_dir: str, state: str | None = "Caldrivane"
) -> DataFrame:
    """Extract breweries in the given state."""
    replies = read_table(spark, data_dir, "page_replies")
    return extract_subset(
        replies, "by_state", state, generate_scratch_path(spark, "extracts")
    )


def extraction_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed's reported total against the records received."""
    return paging.reconcile(*_read_replies(spark, data_dir))


def api_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (extract, check readiness, load, transform, create views) and return one row per date."""
    extractor, days = _extract_all_feed_days(spark, data_dir)
    lake = extractor.lake
    reports = run_ready_days(lake, days)
    lake.gold.create_views()

    run_counts = (
        ledger.current_runs(lake.ledger.starts.read())
        .groupBy("job_date")
        .agg(count("*").alias("runs"))
    )
    ready_counts = (
        ready_runs(lake)
        .groupBy("job_date")
        .agg(count("*").alias("ready_runs"), F.sum("total_pages").alias("pages_loaded"))
    )
    read_counts = [
        (report.load.source_date, report.load.records_read) for report in reports
    ]
    return (
        run_counts.join(ready_counts, "job_date", "left")
        .withColumnRenamed("job_date", "source_date")
        .join(
            create_small_df(
                spark, read_counts, columns(source_date=DATE, records_read=LONG)
            ),
            "source_date",
            "left",
        )
        .join(lake.gold.row_counts(), "source_date", "left")
        .fillna(0)
    )
