"""Live extraction monitoring: detect outages and match page requests to their responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lag,
    struct,
    when,
    window,
)

from taplake.functions.dates import seconds_between
from taplake.functions.messages import parse_extract_request
from taplake.operators.ledger import REPORT_ORDER
from taplake.operators.timeline import as_of_join

BURST_GAP_SECONDS = 300
RESPONSE_TIMEOUT_SECONDS = 600

FEED_PAGE_KEY = ["feed_id", "page_number"]
FAILURE_SPAN_KEY = ["feed_id", "slice", "job_date", "page_number"]


def aggregate_failure_spans(
    failures: DataFrame, gap_seconds: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Count already deduplicated failure reports per page and tumbling window (`slice`), in batch or streaming.

    A window is no longer than the inactivity gap that ends a burst, so it never spans two bursts.
    """
    return (
        failures.groupBy(
            "feed_id",
            window("event_time", f"{gap_seconds} seconds"),
            "job_date",
            "page_number",
        )
        .agg(
            F.min("event_time").alias("first_failure_at"),
            F.max("event_time").alias("last_failure_at"),
            count("*").alias("failures"),
        )
        .withColumn("slice", col("window.start"))
        .drop("window")
    )


def sessionize_failures(
    spans: DataFrame, gap_seconds: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Merge `aggregate_failure_spans` output into bursts separated by more than `gap_seconds` without a failure.

    Each feed's window partition holds one row per time slice, regardless of the number of failures.
    """
    feed_window = Window.partitionBy("feed_id").orderBy("slice")
    is_same_burst = (
        seconds_between(lag("last").over(feed_window), "first") <= gap_seconds
    )
    slice_bursts = (
        spans.groupBy("feed_id", "slice")
        .agg(
            F.min("first_failure_at").alias("first"),
            F.max("last_failure_at").alias("last"),
        )
        .withColumn("opening", when(~is_same_burst.eqNullSafe(True), col("first")))
        .select("feed_id", "slice", F.max("opening").over(feed_window).alias("burst"))
    )
    return (
        spans.join(slice_bursts, ["feed_id", "slice"])
        .groupBy("feed_id", "burst")
        .agg(
            F.max("last_failure_at").alias("last_failure_at"),
            F.sum("failures").alias("failures"),
            count_distinct("job_date", "page_number").alias("pages_hit"),
        )
        .withColumnRenamed("burst", "first_failure_at")
    )


def route_messages(messages: DataFrame) -> DataFrame:
    """Replace each extractor message's payload with its parsed `action`, `page_number` and `filter_value`."""
    # A generator parses each payload only once, regardless of which fields are selected or filtered downstream.
    request = inline(array(parse_extract_request(col("payload"))))
    return messages.select("message_id", "feed_id", "published_at", request)


def answers(
    requests: DataFrame,
    reports: DataFrame,
    timeout_seconds: int = RESPONSE_TIMEOUT_SECONDS,
) -> DataFrame:
    """Match each page request to the first report for its page within `timeout_seconds`, or nulls if there is none."""
    candidates = reports.select(*FEED_PAGE_KEY, *REPORT_ORDER, "status")
    matched = as_of_join(
        requests, candidates, FEED_PAGE_KEY, "published_at", REPORT_ORDER, forward=True
    )
    latency = seconds_between("published_at", "match.event_time")
    response = struct(
        "match.event_id", "match.status", latency.alias("latency_seconds")
    )
    return matched.withColumn(
        "answer", when(latency <= timeout_seconds, response)
    ).select("message_id", *FEED_PAGE_KEY, "answer.*")
