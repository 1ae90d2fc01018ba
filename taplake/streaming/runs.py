"""Track extraction runs from a stream of run starts and page reports.

These jobs consume the incremental progress that `taplake.streaming.tracker` computes from its state, so a batch
does not reprocess earlier entries. They also append every entry to a date-partitioned log. The log is read only
for feed-days whose history a late entry has changed, which are then recomputed with the batch ledger operators.
"""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    flatten,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    timestamp_micros,
)

from taplake.functions.dates import plus_seconds
from taplake.jobs.daily import refine
from taplake.lake import Lake
from taplake.operators import ledger
from taplake.operators.calendar import collect_distinct_dates
from taplake.operators.dedup import latest_per_key
from taplake.operators.joins import lookup_join
from taplake.operators.paging import is_planned_page
from taplake.operators.quality import compute_daily_counts
from taplake.runtime import materialize
from taplake.schema import (
    BOOLEAN,
    DATE,
    INT,
    LONG,
    PAGE_REPORT,
    READY_MESSAGE,
    RUN_START,
    TIMESTAMP,
    columns,
)
from taplake.sources.landing import LandingSource
from taplake.sources.tables import BatchTable, DailyAppendLog, VersionedTable
from taplake.streaming.entries import ENTRY, select_page_reports, select_run_starts
from taplake.streaming.job import StreamJob
from taplake.streaming.tracker import PAGE_STATUSES, PROGRESS, Tracker

_FEEDS_PER_FILTER = 1000


@dataclass(frozen=True)
class _MicroBatch:
    """A micro-batch's entries, the resulting progress updates, and one row of progress flags per date."""

    batch_id: int
    entries: DataFrame
    progress: DataFrame
    calendar: list[Row]

    def days(self, flag: str | None = None) -> list[date]:
        return [row.job_date for row in self.calendar if flag is None or row[flag]]

    def feed_days(self, flag: str) -> DataFrame:
        return self.progress.filter(flag).select(ledger.FEED_DAY_KEY).distinct()


class _LedgerJob(StreamJob):
    """Base class for jobs that track run progress and persist every entry, including late arrivals."""

    def __init__(
        self, spark: SparkSession, root: str, tracker: Tracker = Tracker()
    ) -> None:
        super().__init__(spark, root)
        self._tracker = tracker
        self._entries = DailyAppendLog(
            spark, f"{root}/entries", ENTRY, "job_date", sorted_by=["feed_id"]
        )
        self._arrivals = VersionedTable(
            spark, f"{root}/arrivals", columns(entry=ENTRY, progress=PROGRESS)
        )

    def late_entries(self) -> DataFrame:
        """Return entries that first arrived after a newer entry for the same feed-day, ignoring redeliveries."""
        entries = self._entries.with_batches()
        preceding_window = (
            Window.partitionBy(*ledger.FEED_DAY_KEY)
            .orderBy("batch")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        max_event_times = entries.groupBy(*ledger.FEED_DAY_KEY, "batch").agg(
            F.max("at").alias("newest")
        )
        max_event_times = max_event_times.select(
            *ledger.FEED_DAY_KEY,
            "batch",
            F.max("newest").over(preceding_window).alias("reached"),
        )
        first_arrivals = entries.groupBy(*ENTRY.names).agg(
            F.min("batch").alias("batch")
        )
        joined = lookup_join(
            first_arrivals, max_event_times, [*ledger.FEED_DAY_KEY, "batch"]
        )
        return joined.filter(col("at") < col("reached")).select(ENTRY.names)

    def _transform(self, stream: DataFrame) -> DataFrame:
        progress = self._tracker.follow(stream).select(
            struct(*PROGRESS.names).alias("progress")
        )
        return stream.select(struct(*ENTRY.names).alias("entry")).unionByName(
            progress, allowMissingColumns=True
        )

    def _receive(self, batch: DataFrame, batch_id: int) -> _MicroBatch:
        """Stage the batch so state is updated only once, then append its starts and reports to the entry log."""
        self._arrivals.write(batch, batch_id)
        staged = self._arrivals.read(before=batch_id + 1)
        entries, progress = (
            staged.filter(isnotnull(column)).select(f"{column}.*")
            for column in staged.columns
        )
        self._entries.write(entries.filter(isnotnull("job_date")), batch_id)
        progress = progress.withColumn("turned", size("turns") > 0)
        flags = [F.max(flag).alias(flag) for flag in ("late", "recheck", "turned")]
        return _MicroBatch(
            batch_id,
            entries,
            progress,
            progress.groupBy("job_date").agg(*flags).collect(),
        )

    def _history(
        self, feed_days: DataFrame, days: list[date]
    ) -> tuple[DataFrame, DataFrame]:
        """Return all logged run starts and page reports for `feed_days`, reading only the `days` partitions."""
        entry_log = self._entries.read(days)
        feed_ids = [
            feed_id
            for (feed_id,) in feed_days.select("feed_id")
            .distinct()
            .take(_FEEDS_PER_FILTER + 1)
        ]
        if len(feed_ids) <= _FEEDS_PER_FILTER:
            # The log is sorted by feed, so predicate pushdown can skip most data for other feeds.
            entry_log = entry_log.filter(col("feed_id").isin(feed_ids))
        entries = materialize(
            lookup_join(
                entry_log,
                feed_days.select(ledger.FEED_DAY_KEY),
                ledger.FEED_DAY_KEY,
                "left_semi",
            )
        )
        return select_run_starts(entries), select_page_reports(entries)


class CompletionGate(_LedgerJob):
    """Emits one ready message per run, the first time all its pages are complete. There is no timeout.

    Late entries are applied at their event time, so they can still complete a run. They cannot retract
    a message that was already emitted; use `late_entries` to investigate those cases.
    """

    def __init__(
        self, spark: SparkSession, root: str, tracker: Tracker = Tracker()
    ) -> None:
        super().__init__(spark, root, tracker)
        self._ready = DailyAppendLog(spark, f"{root}/ready", READY_MESSAGE, "job_date")
        self._turns = DailyAppendLog(
            spark, f"{root}/turns", columns(PAGE_REPORT, job_id=LONG), "job_date"
        )
        self._rechecked = DailyAppendLog(
            spark, f"{root}/rechecked", columns(feed_id=LONG, job_date=DATE), "job_date"
        )

    def ready_messages(self) -> DataFrame:
        return self._ready.read()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        self._announce(self._receive(batch, batch_id))

    def _announce(self, micro_batch: _MicroBatch) -> None:
        messages = micro_batch.progress.filter(isnotnull("fired_at")).select(
            READY_MESSAGE.names
        )
        recheck_keys = micro_batch.feed_days("recheck")
        recheck_days = micro_batch.days("recheck")
        if recheck_days:
            self._rechecked.write(recheck_keys, micro_batch.batch_id)
        if transition_days := micro_batch.days("turned"):
            messages = messages.unionByName(self._fired_across_blocks(micro_batch))
            # Block status transitions recorded before a recheck may be incorrect.
            stale_keys = micro_batch.feed_days("turned").join(
                self._rechecked.read(transition_days), ledger.FEED_DAY_KEY, "left_semi"
            )
            recheck_keys = recheck_keys.unionByName(stale_keys)
            recheck_days = collect_distinct_dates(recheck_keys, "job_date")
        if recheck_days:
            recomputed = ledger.build_day_ready_messages(
                ledger.get_reports_for_all_runs(
                    *self._history(recheck_keys, recheck_days)
                )
            )
            messages = messages.join(
                recheck_keys, ledger.FEED_DAY_KEY, "left_anti"
            ).unionByName(recomputed)
        if days := {*transition_days, *recheck_days}:
            messages = messages.join(
                self._ready.earlier(days, micro_batch.batch_id), "job_id", "left_anti"
            )
        self._ready.write(messages, micro_batch.batch_id)

    def _fired_across_blocks(self, micro_batch: _MicroBatch) -> DataFrame:
        """Build ready messages for multi-block runs by treating each block as a page in the completion check."""
        changed_blocks = micro_batch.progress.filter("turned")
        transitions = changed_blocks.select(
            *ledger.FEED_DAY_KEY,
            "job_id",
            col("block").alias("page_number"),
            inline("turns"),
        )
        self._turns.write(
            transitions.withColumn("event_time", timestamp_micros("micros")),
            micro_batch.batch_id,
        )
        runs = changed_blocks.select("job_id", "total_pages").distinct()
        block_counts = runs.withColumn(
            "total_pages", self._tracker.block_of("total_pages") + 1
        )
        messages = ledger.build_day_ready_messages(
            lookup_join(
                self._turns.read(micro_batch.days("turned")), block_counts, ["job_id"]
            )
        )
        return messages.drop("total_pages").join(runs, "job_id")

    def _announced(self, micro_batch: _MicroBatch) -> DataFrame:
        return self._ready.batch(micro_batch.days(), micro_batch.batch_id)


class GatedLoader(CompletionGate):
    """Reloads a date from all its ready feeds whenever one of its runs completes.

    The ready message and the load share a micro-batch, so a failure between them retries both. Pages beyond the
    end of a feed's latest completed run are left over from an earlier run, and are skipped unless `all_pages` is set.
    """

    def __init__(
        self, lake: Lake, landing: LandingSource, root: str, all_pages: bool = False
    ) -> None:
        super().__init__(lake.spark, root)
        self._lake = lake
        self._landing = landing
        self._all_pages = all_pages

    def loaded_days(self) -> DataFrame:
        """Return the ready feed, gold row and unique brewery counts for each date with a ready feed."""
        feed_counts = (
            self._ready_feeds()
            .groupBy("source_date")
            .agg(count("*").alias("ready_feeds"))
        )
        return (
            feed_counts.join(
                compute_daily_counts(self._lake.gold.read()), "source_date", "left"
            )
            .select(
                "source_date",
                "ready_feeds",
                col("record_count").alias("gold_rows"),
                "unique_breweries",
            )
            .fillna(0)
        )

    def _ready_feeds(self, days: list[date] | None = None) -> DataFrame:
        """Return each ready feed-day with the `total_pages` of its latest completed run."""
        latest_messages = latest_per_key(
            self._ready.read(days), ledger.FEED_DAY_KEY, ["fired_at", "job_id"]
        )
        return latest_messages.select(
            "feed_id", col("job_date").alias("source_date"), "total_pages"
        )

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        micro_batch = self._receive(batch, batch_id)
        self._announce(micro_batch)
        if days := collect_distinct_dates(self._announced(micro_batch), "job_date"):
            landed_days = set(days).intersection(self._landing.days())
            landed_records = self._landing.records(
                landed_days, added=self._lake.added_fields()
            )
            ready_records = lookup_join(
                landed_records, self._ready_feeds(days), ["feed_id", "source_date"]
            )
            refine(
                self._lake,
                (
                    ready_records
                    if self._all_pages
                    else ready_records.filter(is_planned_page())
                ),
                days,
            )


class StallAlerts(CompletionGate):
    """Extends `CompletionGate` to emit one alert for each run that is not complete by its deadline.

    The clock is the maximum event time across all feeds, including heartbeat ticks. A run is evaluated once,
    as soon as its start has arrived and the clock has passed its deadline. Reports that arrive afterwards
    do not retract an alert; `late_entries` lists those that were out of order.
    """

    ALERT = columns(
        job_id=LONG,
        feed_id=LONG,
        job_date=DATE,
        deadline=TIMESTAMP,
        total_pages=INT,
        pages_completed=LONG,
    )
    _PENDING = columns(
        RUN_START,
        pages_completed=LONG,
        settled_at=TIMESTAMP,
        late=BOOLEAN,
        clock=TIMESTAMP,
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seconds: int = ledger.DEADLINE_SECONDS,
        tracker: Tracker = Tracker(),
    ) -> None:
        super().__init__(spark, root, replace(tracker, deadline_seconds=seconds))
        self._pending = VersionedTable(spark, f"{root}/pending", self._PENDING)
        self._alerts = BatchTable(spark, f"{root}/alerts", self.ALERT)

    def alerts(self) -> DataFrame:
        return self._alerts.read()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        micro_batch = self._receive(batch, batch_id)
        deadline_seconds = self._tracker.deadline_seconds
        self._announce(micro_batch)
        pending = self._pending.read(before=batch_id)
        max_event_time = (
            pending.select("clock")
            .union(micro_batch.entries.select("at"))
            .agg(F.max("clock").alias("clock"))
        )
        runs = self._advanced(pending, micro_batch).withColumn(
            "deadline", plus_seconds("created_at", deadline_seconds)
        )
        runs = materialize(
            runs.withColumn("due", col("deadline") < max_event_time.scalar())
        )

        stalled_runs = runs.filter(
            "due AND NOT late AND (settled_at IS NULL OR settled_at > deadline)"
        )
        runs_to_recheck = runs.filter("due AND late")
        if days := collect_distinct_dates(runs_to_recheck, "job_date"):
            recomputed = ledger.find_stalled_runs(
                *self._history(runs_to_recheck, days), deadline_seconds
            )
            stalled_runs = stalled_runs.select(self.ALERT.names).unionByName(
                recomputed.join(runs_to_recheck, "job_id", "left_semi")
            )
        self._alerts.write(stalled_runs, batch_id)
        self._pending.write(
            runs.filter("NOT due").unionByName(
                max_event_time, allowMissingColumns=True
            ),
            batch_id,
        )

    def _advanced(self, pending: DataFrame, micro_batch: _MicroBatch) -> DataFrame:
        """Return pending and new runs with their completed page counts and when they completed or were superseded."""
        new_runs = micro_batch.progress.filter("started").select(ledger.RUN_COLUMNS)
        late_keys = micro_batch.feed_days("late")
        if days := micro_batch.days("late"):
            existing_starts = select_run_starts(
                self._entries.earlier(days, micro_batch.batch_id)
            )
            candidate_starts = select_run_starts(micro_batch.entries).join(
                late_keys, ledger.FEED_DAY_KEY, "left_semi"
            )
            new_runs = new_runs.unionByName(
                candidate_starts.join(existing_starts, "job_id", "left_anti")
            )
        for updates in (
            new_runs,
            micro_batch.progress.selectExpr(
                "job_id", "gained_in_time AS pages_completed", "ended_at AS settled_at"
            ),
            self._announced(micro_batch).selectExpr("job_id", "fired_at AS settled_at"),
        ):
            pending = pending.unionByName(updates, allowMissingColumns=True)
        runs = pending.groupBy("job_id").agg(
            *[F.max(name).alias(name) for name in (*ledger.RUN_COLUMNS[1:], "late")],
            coalesce(F.sum("pages_completed"), lit(0)).alias("pages_completed"),
            F.min("settled_at").alias("settled_at"),
        )
        flagged_runs = runs.join(
            late_keys.withColumn("now", lit(True)), ledger.FEED_DAY_KEY, "left"
        )
        return flagged_runs.filter(isnotnull("created_at")).withColumn(
            "late", coalesce("now", "late", lit(False))
        )


class LedgerDocuments(_LedgerJob):
    """Maintains one document per feed-day, tolerating out-of-order and duplicate entries.

    Documents for large runs are stored as one row per block of pages, and only changed blocks are upserted.
    """

    DOCUMENT = columns(
        feed_id=LONG,
        job_date=DATE,
        job_id=LONG,
        total_pages=INT,
        created_at=TIMESTAMP,
        last_update=TIMESTAMP,
        page_statuses=PAGE_STATUSES,
    )

    def __init__(
        self, spark: SparkSession, root: str, tracker: Tracker = Tracker()
    ) -> None:
        super().__init__(spark, root, replace(tracker, with_statuses=True))
        storage_schema = columns(self.DOCUMENT, block=INT)
        self._documents = BatchTable(
            spark,
            f"{root}/documents",
            storage_schema,
            keys=[*ledger.FEED_DAY_KEY, "block"],
        )

    def documents(self) -> DataFrame:
        statuses = sort_array(flatten(collect_list("page_statuses"))).alias(
            "page_statuses"
        )
        runs = (
            self._documents.read()
            .groupBy(*ledger.RUN_COLUMNS)
            .agg(F.max("last_update").alias("last_update"), statuses)
        )
        return latest_per_key(runs, ledger.FEED_DAY_KEY, ledger.START_ORDER).select(
            self.DOCUMENT.names
        )

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        micro_batch = self._receive(batch, batch_id)
        upserts = micro_batch.progress.filter(isnotnull("page_statuses")).select(
            self._documents.schema.names
        )
        if days := micro_batch.days("late"):
            late_keys = micro_batch.feed_days("late")
            recomputed = self._in_blocks(
                ledger.documents(*self._history(late_keys, days))
            )
            upserts = upserts.join(
                late_keys, ledger.FEED_DAY_KEY, "left_anti"
            ).unionByName(recomputed)
        self._documents.write(upserts, batch_id)

    def _in_blocks(self, documents: DataFrame) -> DataFrame:
        pages = documents.withColumn("page", explode_outer("page_statuses"))
        blocks = pages.groupBy(
            *ledger.RUN_COLUMNS,
            "last_update",
            self._tracker.block_of("page.page_number").alias("block"),
        )
        return blocks.agg(collect_list("page").alias("page_statuses"))
