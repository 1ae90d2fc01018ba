"""Extraction ledger: the state of each feed-day, derived from run starts and page reports.

A start event opens a run of `total_pages` pages and resets the feed-day's state. A report overwrites
one page's status, so a completed page can later be marked failed. Reports are delivered at least once
and carry no run id; they are applied sequentially, ordered by event time and then by event id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    max_by,
    percentile_approx,
    sort_array,
    struct,
    when,
)

from taplake.functions.dates import plus_seconds, seconds_between
from taplake.functions.messages import build_load_trigger
from taplake.functions.ratios import percentage
from taplake.operators.dedup import latest_per_key
from taplake.operators.joins import lookup_join
from taplake.operators.paging import is_planned_page, explode_page_numbers
from taplake.operators.timeline import as_of_join, find_first_peak, with_previous
from taplake.schema import (
    COMPLETED,
    LOAD_TRIGGER,
    PAGE_REPORT,
    READY_MESSAGE,
    RUN_START,
)

FEED_DAY_KEY = ["feed_id", "job_date"]
RUN_COLUMNS = RUN_START.names
START_ORDER = ("created_at", "job_id")
REPORT_ORDER = ("event_time", "event_id")
_COMPLETION_GATE_COLUMNS = [*FEED_DAY_KEY, "job_id", "total_pages"]

DEADLINE_SECONDS = 600

# The approximate quantiles of a day's latencies have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def is_completed() -> Column:
    return col("status") == COMPLETED


def _last(col_name: str) -> Column:
    return max_by(col_name, struct(*REPORT_ORDER))


def _deduplicate_reports(reports: DataFrame) -> DataFrame:
    return reports.select(PAGE_REPORT.names).distinct()


def current_runs(run_starts: DataFrame) -> DataFrame:
    """Return the latest run for each feed-day."""
    return latest_per_key(run_starts.select(RUN_COLUMNS), FEED_DAY_KEY, START_ORDER)


def get_reports_for_runs(runs: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the deduplicated reports that apply to `runs`, which must have at most one run per feed-day."""
    since_start = col("event_time") >= col("created_at")
    return lookup_join(_deduplicate_reports(reports), runs, FEED_DAY_KEY).filter(
        since_start & is_planned_page()
    )


def _with_active_run(run_starts: DataFrame, reports: DataFrame) -> DataFrame:
    matched = as_of_join(
        _deduplicate_reports(reports),
        run_starts.select(RUN_COLUMNS),
        FEED_DAY_KEY,
        "event_time",
        START_ORDER,
    )
    return matched.select(*PAGE_REPORT.names, "match.*")


def get_reports_for_all_runs(run_starts: DataFrame, reports: DataFrame) -> DataFrame:
    """Join each report to the run active at its event time, keeping only reports for planned pages."""
    return _with_active_run(run_starts, reports).filter(is_planned_page())


def classify_reports(run_starts: DataFrame, reports: DataFrame) -> DataFrame:
    """Label each report with the run active at its event time and a `verdict`: current, or why it is excluded."""
    current_job_ids = current_runs(run_starts).select(
        *FEED_DAY_KEY, col("job_id").alias("current_job_id")
    )
    verdict = (
        when(col("job_id").isNull(), "no_run")
        .when(col("job_id") != col("current_job_id"), "wiped")
        .when(~is_planned_page(), "out_of_range")
        .otherwise("current")
    )
    reports_with_runs = lookup_join(
        _with_active_run(run_starts, reports), current_job_ids, FEED_DAY_KEY, "left"
    )
    return reports_with_runs.select(
        "event_id", *FEED_DAY_KEY, "page_number", "job_id", verdict.alias("verdict")
    )


def summarize_page_status(run_reports: DataFrame) -> DataFrame:
    """Return the latest status, first report time and last status change time per run and reported page."""
    status_changed = col("status") != col("previous")
    return (
        with_previous(run_reports, ["job_id", "page_number"], REPORT_ORDER, "status")
        .groupBy(*FEED_DAY_KEY, "page_number", "job_id")
        .agg(
            _last("status").alias("status"),
            F.min("event_time").alias("processed_at"),
            F.max(when(status_changed, col("event_time"))).alias("last_updated"),
        )
    )


def summarize_page_outcomes(run_reports: DataFrame) -> DataFrame:
    """Return the latest status, failure count, last report time and last successful event id per run and page."""
    return run_reports.groupBy("job_id", "page_number").agg(
        _last("status").alias("status"),
        count_if(~is_completed()).alias("failures"),
        F.max("event_time").alias("last_report_at"),
        F.max(when(is_completed(), struct(*REPORT_ORDER)))["event_id"].alias(
            "last_completed_id"
        ),
    )


def get_planned_pages(runs: DataFrame, reports: DataFrame) -> DataFrame:
    """Return every planned page of `runs` with its `summarize_page_outcomes` columns, null if it has no report."""
    return explode_page_numbers(runs).join(
        summarize_page_outcomes(get_reports_for_runs(runs, reports)),
        ["job_id", "page_number"],
        "left",
    )


def progress(run_starts: DataFrame, reports: DataFrame) -> DataFrame:
    """Return page counts by status and the completion percentage for each current run."""
    runs = current_runs(run_starts)
    page_counts = (
        summarize_page_outcomes(get_reports_for_runs(runs, reports))
        .groupBy("job_id")
        .agg(
            count("*").alias("pages_reported"),
            count_if(is_completed()).alias("pages_completed"),
        )
    )
    return (
        runs.join(page_counts, "job_id", "left")
        .fillna(0, ["pages_reported", "pages_completed"])
        .select(
            *FEED_DAY_KEY,
            "job_id",
            "total_pages",
            "pages_reported",
            "pages_completed",
            (col("pages_reported") - col("pages_completed")).alias("pages_failed"),
            (greatest("total_pages", lit(0)) - col("pages_reported")).alias(
                "pages_outstanding"
            ),
            percentage("pages_completed", "total_pages").alias("completed_percentage"),
        )
    )


def get_pages_to_retry(run_starts: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the missing and failed pages of each current run."""
    return (
        get_planned_pages(current_runs(run_starts), reports)
        .filter(~col("status").eqNullSafe(COMPLETED))
        .select(
            *FEED_DAY_KEY,
            "page_number",
            "job_id",
            when(col("status").isNull(), "missing").otherwise("failed").alias("reason"),
            coalesce("failures", lit(0)).alias("failures"),
            "last_report_at",
        )
    )


def _compute_peak_page_gain(
    run_reports: DataFrame, complete_at_first: bool
) -> DataFrame:
    """Apply `find_first_peak` to each run's running count of completed pages, relative to its initial count."""
    completion_flags = run_reports.select(
        *_COMPLETION_GATE_COLUMNS,
        "page_number",
        *REPORT_ORDER,
        is_completed().cast("int").alias("done"),
    )
    deltas = (
        with_previous(completion_flags, ["job_id", "page_number"], REPORT_ORDER, "done")
        .withColumn(
            "step", col("done") - coalesce("previous", lit(int(complete_at_first)))
        )
        .filter(col("step") != 0)
    )
    return find_first_peak(deltas, _COMPLETION_GATE_COLUMNS, REPORT_ORDER, "step")


def compute_run_completion(run_reports: DataFrame) -> DataFrame:
    """Return the final `pages_completed`, `fired_at` and `fired_by` event id for each run that ever completed a page.

    A run's completion gate fires on the first report that leaves all its pages complete at once. Each status
    change moves the completed count by one, so this is the count's first peak, if that equals `total_pages`.
    """
    has_fired = col("peak") == col("total_pages")
    return _compute_peak_page_gain(run_reports, complete_at_first=False).select(
        *_COMPLETION_GATE_COLUMNS,
        when(has_fired, col("peak_at")).alias("fired_at"),
        when(has_fired, col("peak_by")).alias("fired_by"),
        col("final").alias("pages_completed"),
    )


def find_recovered_runs(failure_and_retry_reports: DataFrame) -> DataFrame:
    """Return `fired_at` and `fired_by` for runs that requested all pages at once and recovered from initial failures.

    The input holds the initial failures and the runs' subsequent reports. All other pages are assumed
    complete and need no row, so the completion gate fires as soon as no failed pages remain.
    """
    recovered = _compute_peak_page_gain(
        failure_and_retry_reports, complete_at_first=True
    ).filter(col("peak") == 0)
    return recovered.select(
        *_COMPLETION_GATE_COLUMNS,
        col("peak_at").alias("fired_at"),
        col("peak_by").alias("fired_by"),
    )


def build_day_ready_messages(run_reports: DataFrame) -> DataFrame:
    """Build one day-ready message for each run whose completion gate fired."""
    return (
        compute_run_completion(run_reports)
        .filter(col("fired_at").isNotNull())
        .select(READY_MESSAGE.names)
    )


def to_load_triggers(ready_messages: DataFrame) -> DataFrame:
    """Convert day-ready messages, batch or streaming, to the launcher queue's message format."""
    return ready_messages.select(
        "job_id", "fired_at", build_load_trigger(col("job_date"))
    ).toDF(*LOAD_TRIGGER.names)


def gate(run_starts: DataFrame, reports: DataFrame) -> DataFrame:
    """Return whether and when each current run's completion gate fired, and whether the run is still complete."""
    runs = current_runs(run_starts)
    completion = compute_run_completion(get_reports_for_runs(runs, reports)).select(
        *FEED_DAY_KEY, "fired_at", "pages_completed"
    )
    return runs.join(completion, FEED_DAY_KEY, "left").select(
        *FEED_DAY_KEY,
        "job_id",
        "total_pages",
        col("fired_at").isNotNull().alias("fired"),
        "fired_at",
        col("pages_completed").eqNullSafe(col("total_pages")).alias("complete_now"),
    )


def documents(run_starts: DataFrame, reports: DataFrame) -> DataFrame:
    """Build one document per feed-day, containing its current run and the status of each reported page."""
    runs = current_runs(run_starts)
    page_statuses = sort_array(collect_list(struct("page_number", "status")))
    pages_by_run = (
        summarize_page_status(get_reports_for_runs(runs, reports))
        .groupBy("job_id")
        .agg(
            F.max(coalesce("last_updated", "processed_at")).alias("last_update"),
            page_statuses.alias("page_statuses"),
        )
    )
    return runs.join(pages_by_run, "job_id", "left").select(
        *FEED_DAY_KEY,
        "job_id",
        "total_pages",
        "created_at",
        coalesce("last_update", "created_at").alias("last_update"),
        coalesce("page_statuses", array()).alias("page_statuses"),
    )


def find_stalled_runs(
    run_starts: DataFrame, reports: DataFrame, deadline_seconds: int = DEADLINE_SECONDS
) -> DataFrame:
    """Return runs that neither reached completion nor were superseded within `deadline_seconds` of starting."""
    run_starts = run_starts.select(RUN_COLUMNS).distinct()
    deadline = plus_seconds("created_at", deadline_seconds)
    runs_at_deadline = as_of_join(
        run_starts.withColumn("deadline", deadline),
        run_starts,
        FEED_DAY_KEY,
        "deadline",
        START_ORDER,
    )
    on_time_reports = get_reports_for_all_runs(run_starts, reports).filter(
        col("event_time") <= deadline
    )
    return (
        runs_at_deadline.filter(col("match.job_id") == col("job_id"))
        .join(
            compute_run_completion(on_time_reports).select(
                "job_id", "fired_at", "pages_completed"
            ),
            "job_id",
            "left",
        )
        .filter(col("fired_at").isNull())
        .select(
            "job_id",
            *FEED_DAY_KEY,
            "deadline",
            "total_pages",
            coalesce("pages_completed", lit(0)).alias("pages_completed"),
        )
    )


def find_stale_files(files: DataFrame, run_starts: DataFrame) -> DataFrame:
    """Return landed files that do not belong to their feed-day's current run, with the reason."""
    runs = current_runs(run_starts).withColumnRenamed("job_date", "source_date")
    reason = (
        when(col("job_id").isNull(), "no_run")
        .when(~is_planned_page(), "out_of_range")
        .when(col("landed_at") < col("created_at"), "earlier_run")
    )
    return (
        lookup_join(files, runs, ["feed_id", "source_date"], "left")
        .select(
            "feed_id", "source_date", "page_number", "job_id", reason.alias("reason")
        )
        .filter(col("reason").isNotNull())
    )


def compute_feed_reliability(run_starts: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute run restart, fetch failure and page recovery metrics for each feed."""
    run_stats = run_starts.groupBy("feed_id").agg(
        count("*").alias("runs"),
        (count("*") - count_distinct("job_date")).alias("restarts"),
    )
    has_failures = col("failures") > 0
    fetch_stats = (
        _deduplicate_reports(reports)
        .groupBy(*FEED_DAY_KEY, "page_number")
        .agg(
            count("*").alias("reports"),
            count_if(~is_completed()).alias("failures"),
            _last("status").alias("status"),
        )
        .groupBy("feed_id")
        .agg(
            F.sum("reports").alias("reports"),
            F.sum("failures").alias("failed_reports"),
            count_if(has_failures).alias("pages_hit"),
            count_if(has_failures & is_completed()).alias("pages_recovered"),
        )
    )
    return (
        run_stats.join(fetch_stats, "feed_id", "full")
        .fillna(0)
        .select(
            "feed_id",
            "runs",
            "restarts",
            "reports",
            "failed_reports",
            percentage("failed_reports", "reports").alias("failure_percentage"),
            "pages_hit",
            "pages_recovered",
        )
    )


def compute_latency_quantiles(run_starts: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute approximate daily quantiles of page latency, from run start to the page's first completion."""
    latencies = (
        get_reports_for_all_runs(run_starts, reports.filter(is_completed()))
        .groupBy("job_date", "job_id", "page_number")
        .agg(F.min(seconds_between("created_at", "event_time")).alias("seconds"))
    )
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        "seconds", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return latencies.groupBy("job_date").agg(
        count("*").alias("completed_pages"),
        *[
            estimates[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(percentiles)
        ],
        F.max("seconds").alias("max_seconds"),
    )
