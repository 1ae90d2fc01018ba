"""Queries over the stored extraction ledger."""

from pyspark.sql import DataFrame, SparkSession

from taplake.operators import ledger
from taplake.sources.datasets import read_table


def read_ledger_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the dataset's run starts and page reports."""
    return read_table(spark, data_dir, "extraction_jobs"), read_table(
        spark, data_dir, "page_events"
    )


def ledger_current_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each report to the run active at its event time and classify whether it is still valid."""
    return ledger.classify_reports(*read_ledger_tables(spark, data_dir))


def ledger_page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, first report time and last status change for each reported page of a current run."""
    run_starts, reports = read_ledger_tables(spark, data_dir)
    return ledger.summarize_page_status(
        ledger.get_reports_for_runs(ledger.current_runs(run_starts), reports)
    )


def ledger_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reported, completed, failed and outstanding pages for each current run."""
    return ledger.progress(*read_ledger_tables(spark, data_dir))


def completion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when each current run first completed, and whether it is still complete."""
    return ledger.gate(*read_ledger_tables(spark, data_dir))


def pages_to_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing or failed pages of each current run."""
    return ledger.get_pages_to_retry(*read_ledger_tables(spark, data_dir))


def stale_bronze_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze files that do not belong to the current run for their date."""
    return ledger.find_stale_files(
        read_table(spark, data_dir, "bronze_files"),
        read_table(spark, data_dir, "extraction_jobs"),
    )


def feed_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reliability metrics per feed: restarts, failed fetches and recoveries."""
    return ledger.compute_feed_reliability(*read_ledger_tables(spark, data_dir))


def page_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily median and tail latency from run start to page completion."""
    return ledger.compute_latency_quantiles(*read_ledger_tables(spark, data_dir))
