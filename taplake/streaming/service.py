"""End-to-end streaming pipeline from the request queue through bronze and the ledger to the launcher and gold."""

from collections.abc import Iterable
from datetime import date
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from taplake.functions.dates import utc_date
from taplake.lake import Lake
from taplake.operators import ledger, paging
from taplake.operators.calendar import collect_distinct_dates
from taplake.operators.dedup import latest_per_key
from taplake.operators.joins import lookup_join
from taplake.operators.pages import to_records
from taplake.operators.timeline import as_of_join
from taplake.runtime import materialize
from taplake.schema import (
    COMPLETED,
    DATE,
    FAILED,
    INT,
    LOAD_TRIGGER,
    LONG,
    EMPTY_SCHEMA,
    PAGE_KEY,
    PAGE_REPORT,
    READY_MESSAGE,
    TEXT,
    TIMESTAMP,
    columns,
)
from taplake.sources import files
from taplake.sources.api import ApiClient
from taplake.sources.tables import DailyAppendLog, DailyStateTable
from taplake.streaming.queues import LoadLauncher, RequestDispatcher

_MESSAGE_ORDER = ("published_at", "message_id")
_REQUEST_SCHEMA = columns(
    feed_id=LONG, source_date=DATE, published_at=TIMESTAMP, message_id=LONG
)
_RUN_START_RENAMES = {
    "message_id": "job_id",
    "source_date": "job_date",
    "published_at": "created_at",
}
_PAGE_REPORT_RENAMES = {
    "message_id": "event_id",
    "source_date": "job_date",
    "published_at": "event_time",
}
_COMPLETION_RENAMES = {
    "message_id": "fired_by",
    "source_date": "job_date",
    "published_at": "fired_at",
}


class QueueExtractor(RequestDispatcher):
    """Processes queue messages as if sequentially, ordered by time and id, each for its publish date.

    A plan request with a parseable total starts a run and fetches all its pages; a fetch request gets one page
    of the active run. Each completed run fires one load trigger. Every API response is logged with its
    message, so a run's pages can be loaded as of its trigger time even after bronze has newer versions.
    A batch replayed after a restart reuses its logged responses, as the API may have changed since.

    The completion check stores only the initial failures and refetches of runs that have not fired. A batch
    therefore reads no previously fetched pages, and a late-arriving refetch still counts at its event time.

    A bad response never fails the stream. A total above `max_pages` starts a run that fetches nothing and
    never fires, and is listed in `failed_requests`.
    """

    PLAN = columns(_REQUEST_SCHEMA, total_pages=INT, error=TEXT)
    FETCH = columns(
        _REQUEST_SCHEMA,
        job_id=LONG,
        total_pages=INT,
        page_number=INT,
        status=TEXT,
        error=TEXT,
        payload=TEXT,
    )
    SETBACK = columns(PAGE_REPORT, job_id=LONG, total_pages=INT)

    def __init__(
        self, lake: Lake, api: ApiClient, root: str, max_pages: int = paging.MAX_PAGES
    ) -> None:
        super().__init__(lake.spark, root)
        self._lake = lake
        self._api = api
        self._max_pages = max_pages
        self._triggers = f"{root}/triggers"
        self._plans = DailyAppendLog(
            lake.spark, f"{root}/plans", self.PLAN, "source_date"
        )
        self._fetches = DailyAppendLog(
            lake.spark, f"{root}/fetches", self.FETCH, "source_date"
        )
        self._fired = DailyAppendLog(
            lake.spark,
            f"{root}/fired",
            columns(READY_MESSAGE, fired_by=LONG),
            "job_date",
        )
        self._setbacks = DailyStateTable(
            lake.spark, f"{root}/setbacks", self.SETBACK, "job_date"
        )

    def triggers(self) -> DataFrame:
        """Return the stream of day-ready messages. A message resent after a restart keeps its id."""
        files.make_folder(self.spark, self._triggers)
        return (
            self.spark.readStream.schema(LOAD_TRIGGER)
            .option("maxFileAge", files.MAX_FILE_AGE)
            .parquet(self._triggers)
        )

    def failed_requests(self) -> DataFrame:
        """Return failed API requests with their `error`. Requests for a total have a null page number."""
        failed_plans = self._plans.read().filter(isnotnull("error")).drop("total_pages")
        failed_pages = (
            self._fetches.read()
            .filter(isnotnull("error"))
            .select(*_REQUEST_SCHEMA.names, "page_number", "error")
        )
        return failed_pages.unionByName(failed_plans, allowMissingColumns=True)

    def days(self) -> list[date]:
        """Return the days for which a run has fired a load trigger."""
        return self._fired.days()

    def records(
        self, days: Iterable[date], *, added: StructType = EMPTY_SCHEMA
    ) -> DataFrame:
        """Return the records of each feed-day's last fired run, as of its trigger time."""
        days = list(days)
        latest_triggers = latest_per_key(
            self._fired.read(days), ledger.FEED_DAY_KEY, ["fired_at", "fired_by"]
        )
        fetched = lookup_join(
            self._fetches.read(days),
            latest_triggers.select("job_id", "fired_at", "fired_by"),
            ["job_id"],
        )
        at_or_before_trigger = struct(*_MESSAGE_ORDER) <= struct(
            col("fired_at").alias(_MESSAGE_ORDER[0]),
            col("fired_by").alias(_MESSAGE_ORDER[1]),
        )
        return to_records(
            self._newest_pages(fetched.filter(at_or_before_trigger)), added=added
        )

    def run_summary(self) -> DataFrame:
        """Return the run count, fired run count, last trigger time and records loaded for each feed-day with a run."""
        run_counts = (
            self._runs().groupBy(*paging.FEED_DAY).agg(count("*").alias("runs"))
        )
        grouped_triggers = self._fired.read().groupBy(
            "feed_id", col("job_date").alias("source_date")
        )
        trigger_stats = grouped_triggers.agg(
            count("*").alias("fired_runs"), F.max("fired_at").alias("last_fired_at")
        )
        record_counts = (
            self.records(self.days())
            .groupBy(*paging.FEED_DAY)
            .agg(count("*").alias("records_loaded"))
        )
        load_stats = trigger_stats.join(record_counts, paging.FEED_DAY, "left").fillna(
            0, ["records_loaded"]
        )
        return run_counts.join(load_stats, paging.FEED_DAY, "left").fillna(
            0, ["fired_runs"]
        )

    def _runs(self, days: list[date] | None = None) -> DataFrame:
        started_runs = self._plans.with_batches(days).filter(isnotnull("total_pages"))
        return started_runs.withColumn("job_id", col("message_id")).drop("error")

    @staticmethod
    def _newest_pages(fetches: DataFrame) -> DataFrame:
        completed_pages = fetches.filter(col("status") == COMPLETED).select(
            *PAGE_KEY, *_MESSAGE_ORDER, "payload"
        )
        return latest_per_key(
            completed_pages, PAGE_KEY, _MESSAGE_ORDER
        ).withColumnRenamed("payload", "file_text")

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        super()._process(batch, batch_id)
        requests = self._routed.batch(batch_id).withColumn(
            "source_date", utc_date("published_at")
        )
        plans = requests.filter(col("action") == "plan").select(_REQUEST_SCHEMA.names)
        self._plans.write_once(
            lambda: paging.with_total(self._api.totals(plans), self._max_pages),
            batch_id,
        )

        runs = self._runs(collect_distinct_dates(requests))
        if days := collect_distinct_dates(runs):
            started_runs = runs.filter(col("batch") == batch_id).drop("batch")
            self._lake.ledger.starts.append(
                started_runs.drop("job_id").withColumnsRenamed(_RUN_START_RENAMES)
            )
            pages_to_fetch = paging.explode_page_numbers(started_runs).unionByName(
                self._refetches(requests, runs)
            )
            fired_runs = self._gate(
                started_runs,
                self._fetch(pages_to_fetch, days, batch_id),
                days,
                batch_id,
            )
            self._lake.ledger.ready.append(fired_runs)
            ledger.to_load_triggers(fired_runs).write.parquet(
                self._triggers, mode="append"
            )

    @staticmethod
    def _refetches(requests: DataFrame, runs: DataFrame) -> DataFrame:
        fetch_requests = requests.filter(col("action") == "fetch").select(
            *_REQUEST_SCHEMA.names, "page_number"
        )
        joined = as_of_join(
            fetch_requests,
            runs,
            paging.FEED_DAY,
            _MESSAGE_ORDER[0],
            _MESSAGE_ORDER,
            left_tie_break=_MESSAGE_ORDER[1],
        )
        return joined.select(
            *fetch_requests.columns, "match.job_id", "match.total_pages"
        ).filter(paging.is_planned_page())

    def _fetch(self, pages: DataFrame, days: list[date], batch_id: int) -> DataFrame:
        self._fetches.write_once(
            lambda: paging.with_outcome(self._api.pages(materialize(pages))), batch_id
        )
        fetched = self._fetches.batch(days, batch_id)
        self._lake.bronze.write(self._newest_pages(fetched))
        reports = fetched.withColumn(
            "message_id", xxhash64("message_id", "page_number")
        )
        self._lake.ledger.reports.append(
            reports.withColumnsRenamed(_PAGE_REPORT_RENAMES)
        )
        return fetched

    def _gate(
        self,
        started_runs: DataFrame,
        fetched: DataFrame,
        days: list[date],
        batch_id: int,
    ) -> DataFrame:
        """Log and return the runs that fire in this batch, whether completed on the first attempt or by refetches."""

        def to_retry_events(pages: DataFrame) -> DataFrame:
            return pages.withColumnsRenamed(_PAGE_REPORT_RENAMES).select(
                self.SETBACK.names
            )

        is_initial_fetch = col("message_id") == col("job_id")
        completed_pages = fetched.filter(is_initial_fetch & ledger.is_completed())
        missing_pages = paging.explode_page_numbers(started_runs).join(
            completed_pages, ["job_id", "page_number"], "left_anti"
        )
        failures = to_retry_events(missing_pages.withColumn("status", lit(FAILED)))
        pending_events = materialize(
            self._setbacks.read(days, before=batch_id).unionByName(failures)
        )
        pending_runs = pending_events.select("job_id").distinct()
        refetches = lookup_join(
            to_retry_events(fetched.filter(~is_initial_fetch)),
            pending_runs,
            ["job_id"],
            "left_semi",
        )
        retry_events = pending_events.unionByName(refetches)

        completed_first_attempt = started_runs.join(
            pending_runs, "job_id", "left_anti"
        ).filter(col("total_pages") > 0)
        completions = completed_first_attempt.withColumnsRenamed(
            _COMPLETION_RENAMES
        ).unionByName(ledger.find_recovered_runs(retry_events))
        self._fired.write_once(lambda: completions, batch_id)
        fired_runs = self._fired.batch(days, batch_id)
        self._setbacks.write(
            lookup_join(
                retry_events, fired_runs.select("job_id"), ["job_id"], "left_anti"
            ),
            days,
            batch_id,
        )
        return fired_runs


class QueueService:
    """Runs the extractor and the downstream launcher to process a request stream into gold."""

    def __init__(
        self, lake: Lake, api: ApiClient, max_pages: int = paging.MAX_PAGES
    ) -> None:
        lake.gold.require()
        self.extractor = QueueExtractor(
            lake, api, f"{lake.root}/streams/extractor", max_pages
        )
        self.launcher = LoadLauncher(
            lake, self.extractor, f"{lake.root}/streams/launcher"
        )

    def start(self, requests: DataFrame, every: str) -> list[StreamingQuery]:
        """Start both streaming queries with `every` as the trigger interval."""
        return [
            self.extractor.start(requests, every),
            self.launcher.start(self.extractor.triggers(), every),
        ]

    def drain(self, requests: DataFrame) -> Self:
        """Process all available requests through to gold, then stop."""
        self.extractor.drain(requests)
        self.launcher.drain(self.extractor.triggers())
        return self
