"""Run each streaming job until it has consumed the dataset's tables, then return its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from taplake.lake import Lake
from taplake.operators.ledger import DEADLINE_SECONDS
from taplake.plans.bronze import create_bronze_layer
from taplake.plans.ledger import read_ledger_tables
from taplake.runtime import generate_scratch_path
from taplake.schema import RECORD_FIELDS
from taplake.sources.api import ArchivedApi
from taplake.sources.datasets import read_table, stream_table
from taplake.sources.landing import LandedTable
from taplake.streaming.entries import split_by_time, replay, to_entries
from taplake.streaming.listings import LiveCoverage, SilverLoader, TypeChanges
from taplake.streaming.monitors import (
    FailureBursts,
    ReportRates,
    RequestMatcher,
    requests_and_reports,
)
from taplake.streaming.queues import LoadLauncher, RequestDispatcher
from taplake.streaming.runs import (
    CompletionGate,
    GatedLoader,
    LedgerDocuments,
    StallAlerts,
)
from taplake.streaming.service import QueueService


def _landing(spark: SparkSession, data_dir: str) -> LandedTable:
    return LandedTable(read_table(spark, data_dir, "raw_listings"))


def extract_request_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extract request with the action it was routed to, or the reason it was not routed."""
    dispatcher = RequestDispatcher(spark, generate_scratch_path(spark, "dispatch"))
    actions = dispatcher.drain(
        stream_table(spark, data_dir, "extract_requests")
    ).actions()
    return actions.select("message_id", "feed_id", "action", "page_number")


def triggered_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dates requested on the load trigger queue and return the outcomes."""
    lake = Lake.scratch(spark, "launcher")
    launcher = LoadLauncher(lake, _landing(spark, data_dir), f"{lake.root}/launcher")
    return launcher.drain(stream_table(spark, data_dir, "load_triggers")).outcomes()


def queue_to_gold_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from the request queue to gold and summarize completed runs and loads per feed and day."""
    lake = Lake.scratch(spark, "service")
    service = QueueService(
        lake, ArchivedApi(read_table(spark, data_dir, "api_answers"))
    )
    for batch in split_by_time(
        read_table(spark, data_dir, "extract_requests"), "published_at", 2
    ):
        batch.write.parquet(f"{lake.root}/extract_requests.parquet", mode="append")
        service.drain(stream_table(spark, lake.root, "extract_requests"))
    runs = service.extractor.run_summary()
    counts = lake.gold.row_counts().withColumnRenamed("gold_rows", "day_gold_rows")
    return (
        runs.join(counts, "source_date", "left")
        .select(*runs.columns, "day_gold_rows")
        .fillna(0, ["day_gold_rows"])
    )


def completion_gate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one day-ready message for each run that completed all its pages."""
    gate = CompletionGate(spark, generate_scratch_path(spark, "gate"))
    replay(to_entries(*read_ledger_tables(spark, data_dir)), gate)
    return gate.ready_messages()


def gated_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed records for each day's ready feeds into gold as their runs complete, and return daily counts."""
    lake = Lake.scratch(spark, "gated")
    loader = GatedLoader(
        lake, _landing(spark, data_dir), f"{lake.root}/gate", all_pages=True
    )
    replay(to_entries(*read_ledger_tables(spark, data_dir)), loader)
    return loader.loaded_days()


def stalled_runs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each run still incomplete after ten minutes. All deadlines expire when the replay ends."""
    monitor = StallAlerts(spark, generate_scratch_path(spark, "stalls"))
    replay(
        to_entries(*read_ledger_tables(spark, data_dir)),
        monitor,
        then_wait_seconds=DEADLINE_SECONDS,
    )
    return monitor.alerts()


def ledger_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ledger entries into one document per feed and day."""
    entries = to_entries(
        stream_table(spark, data_dir, "extraction_jobs"),
        stream_table(spark, data_dir, "page_events"),
    )
    return (
        LedgerDocuments(spark, generate_scratch_path(spark, "documents"))
        .drain(entries)
        .documents()
    )


def report_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page report counts and failure rates over five-minute tumbling windows."""
    job = ReportRates(spark, generate_scratch_path(spark, "rates"))
    return job.drain(stream_table(spark, data_dir, "page_events")).rates()


def failure_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each feed's failed fetches into outages."""
    job = FailureBursts(spark, generate_scratch_path(spark, "bursts"))
    return job.drain(stream_table(spark, data_dir, "page_events")).bursts()


def request_report_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each page request to its first matching report within ten minutes, if any."""
    events = requests_and_reports(
        stream_table(spark, data_dir, "extract_requests"),
        stream_table(spark, data_dir, "page_events"),
    )
    return (
        RequestMatcher(spark, generate_scratch_path(spark, "answers"))
        .drain(events)
        .answers()
    )


def bronze_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze page files into silver, deduplicating by date and id."""
    root = generate_scratch_path(spark, "silver")
    loader = SilverLoader(spark, root, f"{root}/silver").drain(
        create_bronze_layer(spark, data_dir).stream_pages()
    )
    return loader.silver().select(col("source_date").cast("date"), *RECORD_FIELDS)


def coverage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily coverage by brewery type from the latest landed record for each id."""
    job = LiveCoverage(spark, generate_scratch_path(spark, "coverage"))
    return job.drain(stream_table(spark, data_dir, "raw_listings")).totals()


def type_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in each brewery's type since the last snapshot it appeared in."""
    job = TypeChanges(spark, generate_scratch_path(spark, "types"))
    return job.drain(stream_table(spark, data_dir, "brewery_snapshots")).changes()
