"""Extraction job: ingest API pages into bronze and record each step in the ledger."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from taplake.functions.dates import RunDate, parse_run_date
from taplake.functions.json_text import array_length
from taplake.lake import Lake
from taplake.operators import ledger, paging
from taplake.operators.calendar import collect_distinct_dates
from taplake.operators.dedup import latest_per_key
from taplake.operators.joins import lookup_join
from taplake.runtime import materialize, create_small_df
from taplake.schema import BRONZE, COMPLETED, INT, PAGE, PAGE_KEY, columns
from taplake.sources import files
from taplake.sources.api import ApiClient
from taplake.sources.tables import DatePartitionedTable

EXTRACT_SCHEMA = columns(PAGE, columns(page_position=INT), BRONZE)
MAX_ATTEMPTS = 5
MAX_RUNS = 5

_REPLY_TO_REPORT_COLUMNS = {
    "reply_id": "event_id",
    "source_date": "job_date",
    "replied_at": "event_time",
}
_FILTER_FIELDS = {"by_type": "brewery_type", "by_state": "state"}


def _rename_to_source_date(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("job_date", "source_date")


def _with_outcome(
    feed_days: DataFrame, missing_pages: DataFrame, attempts: int
) -> DataFrame:
    """Add each feed-day's missing page counts and its `outcome`, which is null while requests are still pending."""
    counts = {"pages_lacking": F.count("*"), "pages_due": count_if("due")}
    per_feed_day = missing_pages.groupBy(*paging.FEED_DAY).agg(
        *[value.alias(name) for name, value in counts.items()]
    )
    outcome = (
        when(col("outrun"), "total_keeps_changing")
        .when((col("pages_due") > 0) | col("misses").between(1, attempts - 1), None)
        .when(col("runs") == 0, paging.NO_TOTAL)
        .when(col("error") == paging.TOO_MANY_PAGES, paging.TOO_MANY_PAGES)
        .when(col("pages_lacking") > 0, "pages_lacking")
        .when(col("misses") > 0, "total_unconfirmed")
        .otherwise("settled")
    )
    return (
        feed_days.join(per_feed_day, paging.FEED_DAY, "left")
        .fillna(0, list(counts))
        .withColumn("outcome", outcome)
    )


@dataclass(frozen=True)
class Extractor:
    """Extracts feeds from `api` into `lake`. Every method is safe to rerun after an interruption.

    A feed that reports more than `max_pages` pages, or returns no total, fails without blocking the other feeds.
    """

    lake: Lake
    api: ApiClient
    max_pages: int = paging.MAX_PAGES

    def extract(self, feed_days: DataFrame) -> list[date]:
        """Start a run for each feed_id and source_date, and fetch all its pages once. Returns the dates started."""
        totals = self._totals(feed_days.select(paging.FEED_DAY)).filter(
            isnotnull("total_pages")
        )
        days = collect_distinct_dates(totals)
        self._fetch(paging.explode_page_numbers(self._start(totals)))
        self._announce(days)
        return days

    def extract_page(self, feed_id: int, run_date: RunDate, page_number: int) -> None:
        """Refetch one page of a feed-day's current run."""
        self.extract_pages(
            create_small_df(
                self.lake.spark,
                [(feed_id, parse_run_date(run_date), page_number)],
                PAGE,
            )
        )

    def extract_pages(self, pages: DataFrame) -> None:
        """Fetch the given pages, skipping any that are not planned by a current run."""
        requested_pages = materialize(pages.select(PAGE_KEY).distinct())
        days = collect_distinct_dates(requested_pages)
        runs = _rename_to_source_date(self._current_runs(days))
        self._fetch(
            lookup_join(requested_pages, runs, paging.FEED_DAY).filter(
                paging.is_planned_page()
            )
        )
        self._announce(days)

    def outstanding_pages(self, days: list[date]) -> DataFrame:
        """Return the failed or unreported pages of the current runs for `days`."""
        return self._planned_pages(days).filter(~col("status").eqNullSafe(COMPLETED))

    def extract_until_settled(
        self,
        feed_days: DataFrame,
        attempts: int = MAX_ATTEMPTS,
        max_runs: int = MAX_RUNS,
    ) -> DataFrame:
        """Extract with retries from a source that may fail or change mid-read. Returns each feed-day's outcome.

        Each pass fetches the totals of the pending feed-days. If a total has changed, its feed-day gets a
        new run, since its records have shifted between pages; the others fetch only their missing pages.
        The `attempts` limit applies separately to each page of a run and to each read of a total.

        A feed-day's `outcome` is 'settled' if all its pages were fetched and the total was unchanged afterwards.
        Otherwise it is 'no_total', 'too_many_pages', 'pages_lacking', 'total_unconfirmed', or
        'total_keeps_changing' after `max_runs`. The result also includes the `runs` and `pages_lacking` counts.
        """
        initial_state = {"known_total": lit(None).cast("long")} | dict.fromkeys(
            ["runs", "passes", "misses"], lit(0)
        )
        pending = materialize(feed_days.select(paging.FEED_DAY).distinct()).withColumns(
            initial_state
        )
        days = collect_distinct_dates(pending)
        finished = []
        for attempt in count(1):
            run_state = self._follow_totals(
                pending.withColumn("attempt", lit(attempt)), max_runs
            )
            missing_pages = self._lacking_pages(
                run_state.filter("runs > 0 AND NOT outrun"), days, attempts
            )
            outcomes = materialize(_with_outcome(run_state, missing_pages, attempts))
            finished.append(outcomes.filter(isnotnull("outcome")))
            pending = outcomes.filter(isnull("outcome")).select(pending.columns)
            pending_count, pages_due = outcomes.agg(
                count_if(isnull("outcome")), F.sum("pages_due")
            ).first()
            if not pending_count:
                break
            if pages_due:
                self._fetch(missing_pages.filter("due"))
        self._announce(days)
        return reduce(DataFrame.unionByName, finished).select(
            *paging.FEED_DAY, "outcome", "runs", "pages_lacking"
        )

    def failed_requests(self, days: Iterable[date] | None = None) -> DataFrame:
        """Return every failed request with its timestamp and `error`. Requests for a total have a null page number."""
        pages = (
            self.lake.ledger.reports.read(days)
            .filter(isnotnull("error"))
            .drop("status")
        )
        pages = pages.withColumnsRenamed(
            {report: reply for reply, report in _REPLY_TO_REPORT_COLUMNS.items()}
        )
        totals = _rename_to_source_date(self.lake.ledger.failed_totals.read(days))
        return pages.unionByName(totals, allowMissingColumns=True).distinct()

    def attempts_made(self, days: Iterable[date]) -> DataFrame:
        """Count the `attempts` for each requested page across all runs of its feed-day."""
        reports = _rename_to_source_date(self.lake.ledger.reports.read(days))
        return reports.groupBy(*PAGE_KEY).agg(
            count_distinct("event_id").cast("int").alias("attempts")
        )

    def page_report(self, days: list[date]) -> DataFrame:
        """Return the status, stored reply id, record count and run readiness of each planned page for `days`."""
        run_ledger = self.lake.ledger
        bronze = self.lake.bronze
        stored_pages = bronze.pages(set(days).intersection(bronze.days()))
        record_counts = stored_pages.select(
            *PAGE_KEY, array_length(col("file_text")).alias("record_count")
        )
        ready_runs = (
            run_ledger.ready.read(days)
            .select("job_id", lit(True).alias("run_ready"))
            .distinct()
        )
        return (
            lookup_join(self._planned_pages(days), ready_runs, ["job_id"], "left")
            .join(record_counts, PAGE_KEY, "left")
            .select(
                *PAGE_KEY,
                coalesce("status", lit("pending")).alias("status"),
                col("last_completed_id").alias("stored_reply_id"),
                when(isnotnull("last_completed_id"), col("record_count")).alias(
                    "record_count"
                ),
                isnotnull("run_ready").alias("run_ready"),
            )
        )

    def _current_runs(self, days: Iterable[date]) -> DataFrame:
        return ledger.current_runs(self.lake.ledger.starts.read(days))

    def _planned_pages(self, days: list[date]) -> DataFrame:
        return _rename_to_source_date(
            ledger.get_planned_pages(
                self._current_runs(days), self.lake.ledger.reports.read(days)
            )
        )

    def _totals(self, requests: DataFrame) -> DataFrame:
        """Fetch totals and record failures. Returns the latest reply per feed-day, preferring replies with a total."""
        replies = paging.with_total(self.api.totals(requests), self.max_pages)
        replies = materialize(
            replies.select(
                *paging.FEED_DAY, *paging.REPLY_ORDER, "total", "total_pages", "error"
            )
        )
        failed = replies.filter(isnotnull("error")).withColumnRenamed(
            "source_date", "job_date"
        )
        self.lake.ledger.failed_totals.append(failed)
        ranked = replies.withColumn("announced", isnotnull("total_pages"))
        return latest_per_key(
            ranked, paging.FEED_DAY, ["announced", *paging.REPLY_ORDER]
        )

    def _follow_totals(self, feed_days: DataFrame, max_runs: int) -> DataFrame:
        """Fetch totals and start a run for each new or changed one, or set `outrun` if that would exceed `max_runs`.

        Also tracks each run's previous passes (`passes`) and consecutive failures to get a usable total (`misses`).
        """
        totals = self._totals(feed_days.select(*paging.FEED_DAY, "attempt"))
        total_changed = isnotnull("total_pages") & (
            (col("runs") == 0) | ~col("total").eqNullSafe(col("known_total"))
        )
        should_start = total_changed & (col("runs") < max_runs)
        with_totals = feed_days.join(totals, paging.FEED_DAY, "left")
        self._start(with_totals.filter(should_start))
        return with_totals.withColumns(
            {
                "known_total": when(should_start, col("total")).otherwise(
                    col("known_total")
                ),
                "runs": col("runs") + should_start.cast("int"),
                "passes": when(should_start, 0).otherwise(col("passes") + 1),
                "misses": when(col("announced") & isnull("error"), 0).otherwise(
                    col("misses") + 1
                ),
                "outrun": total_changed & ~should_start,
            }
        )

    def _lacking_pages(
        self, feed_days: DataFrame, days: list[date], attempts: int
    ) -> DataFrame:
        """Return the pages missing from these feed-days' runs, with their next `attempt` and whether it is `due`.

        A missing page was requested in every pass of its run, even if the ledger has no report of the request.
        """
        pass_counts = feed_days.select(*paging.FEED_DAY, "passes").toDF(
            *ledger.FEED_DAY_KEY, "passes"
        )
        runs = materialize(
            self._current_runs(days).join(pass_counts, ledger.FEED_DAY_KEY)
        )
        planned = _rename_to_source_date(
            ledger.get_planned_pages(runs, self.lake.ledger.reports.read(days))
        )
        missing = planned.filter(~col("status").eqNullSafe(COMPLETED)).join(
            self.attempts_made(days), PAGE_KEY, "left"
        )
        attempt = coalesce("attempts", lit(0)) + 1
        return materialize(
            missing.withColumns({"attempt": attempt, "due": col("passes") < attempts})
        )

    def _start(self, totals: DataFrame) -> DataFrame:
        """Record and return a new run for each total, superseding its feed-day's previous state."""
        runs = totals.withColumnsRenamed(
            {"reply_id": "job_id", "replied_at": "created_at"}
        )
        self.lake.ledger.starts.append(
            runs.withColumnRenamed("source_date", "job_date")
        )
        return runs

    def _fetch(self, pages: DataFrame) -> None:
        """Fetch `pages`, already joined to their runs. Files are written first, so a report never precedes its file."""
        replies = self.api.pages(
            pages.select(
                *PAGE_KEY, "created_at", *{"attempt"}.intersection(pages.columns)
            )
        )
        outcomes = paging.with_outcome(
            replies.filter(col("replied_at") >= col("created_at"))
        )
        outcomes = materialize(
            outcomes.select(
                *PAGE_KEY, *paging.REPLY_ORDER, "status", "error", "payload"
            )
        )

        completed = latest_per_key(
            outcomes.filter(col("status") == COMPLETED), PAGE_KEY, paging.REPLY_ORDER
        )
        self.lake.bronze.write(completed.withColumnRenamed("payload", "file_text"))
        self.lake.ledger.reports.append(
            outcomes.withColumnsRenamed(_REPLY_TO_REPORT_COLUMNS)
        )

    def _announce(self, days: list[date]) -> None:
        """Append a day-ready message for each current run that has become ready and has no message yet."""
        run_ledger = self.lake.ledger
        messages = ledger.build_day_ready_messages(
            ledger.get_reports_for_runs(
                self._current_runs(days), run_ledger.reports.read(days)
            )
        )
        run_ledger.ready.append(
            messages.join(run_ledger.ready.read(days), "job_id", "left_anti")
        )


def extract_subset(
    page_replies: DataFrame, kind: str, value: str | None, extracts_dir: str
) -> DataFrame:
    """Write the records of one type ('by_type') or state ('by_state') as date-partitioned JSON, and read them back.

    Each subset is written to its own folder under `extracts_dir`. Subsets are kept out of bronze, where
    a load would treat them as a complete day.
    """
    if kind not in _FILTER_FIELDS:
        raise ValueError(
            f"kind must be one of {', '.join(_FILTER_FIELDS)}, got {kind!r}"
        )
    field = _FILTER_FIELDS[kind]
    if not value:
        raise ValueError(f"an extract {kind} needs a {field}")
    folder = f"{extracts_dir}/{kind}/{files.encode_folder_name(value)}"
    table = DatePartitionedTable(
        page_replies.sparkSession, folder, EXTRACT_SCHEMA, file_format="json"
    )
    days = collect_distinct_dates(page_replies)
    table.replace(paging.get_matching_records(page_replies, field, value), days)
    return table.read(days)
