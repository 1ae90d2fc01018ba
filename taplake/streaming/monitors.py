"""Real-time extraction monitoring. Each row is counted once, even if it is late, out of order or duplicated."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    sequence,
    window,
)

from taplake.functions.dates import plus_seconds, time_bucket, utc_date
from taplake.functions.ratios import percentage
from taplake.operators import monitoring
from taplake.operators.calendar import collect_distinct_dates
from taplake.operators.dedup import latest_per_key
from taplake.operators.joins import lookup_join
from taplake.operators.ledger import is_completed
from taplake.runtime import materialize
from taplake.schema import DATE, DOUBLE, INT, LONG, TEXT, TIMESTAMP, columns
from taplake.sources.tables import BatchTable, DailyAppendLog
from taplake.streaming.job import StreamJob, deduplicate_by_id


class ReportRates(StreamJob):
    """Counts page reports, failures and reporting feeds per tumbling window (five minutes by default).

    Streaming does not support exact distinct counts, so counts are stored per feed and aggregated on read.
    """

    output_mode = "update"
    FEED_COUNT = columns(
        window_start=TIMESTAMP, feed_id=LONG, reports=LONG, failed_reports=LONG
    )

    def __init__(
        self, spark: SparkSession, root: str, window_duration: str = "5 minutes"
    ) -> None:
        super().__init__(spark, root)
        self._window = window_duration
        self._counts = BatchTable(
            spark, f"{root}/counts", self.FEED_COUNT, keys=["window_start", "feed_id"]
        )

    def rates(self) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("reports", "failed_reports")]
        window_totals = (
            self._counts.read()
            .groupBy("window_start")
            .agg(*sum_exprs, count("*").alias("feeds"))
        )
        return window_totals.withColumn(
            "failure_percentage", percentage("failed_reports", "reports")
        )

    def _transform(self, stream: DataFrame) -> DataFrame:
        reports = stream.select(
            "event_id", "event_time", "feed_id", (~is_completed()).alias("failed")
        )
        return (
            deduplicate_by_id(reports, "event_id", "event_time")
            .groupBy(window("event_time", self._window), "feed_id")
            .agg(
                count("*").alias("reports"), count_if("failed").alias("failed_reports")
            )
            .withColumn("window_start", col("window.start"))
        )

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        self._counts.write(batch, batch_id)


class FailureBursts(StreamJob):
    """Sessionizes each feed's failed fetches into bursts (outages). A late failure can merge two bursts.

    Spans are partitioned by date, and a burst is written to every partition it overlaps. Each batch reads
    the partitions around its failures, plus any others that the bursts in those partitions overlap.
    """

    output_mode = "update"
    _EXTENT = columns(
        first_failure_at=TIMESTAMP, last_failure_at=TIMESTAMP, failures=LONG
    )
    SPAN = columns(
        columns(feed_id=LONG, slice=TIMESTAMP, job_date=DATE, page_number=INT),
        _EXTENT,
        day=DATE,
    )
    BURST = columns(columns(feed_id=LONG), _EXTENT, pages_hit=LONG, day=DATE)
    _BURST_KEY = ["feed_id", "first_failure_at"]
    _FEED_DAY = ["feed_id", "day"]

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._spans = DailyAppendLog(spark, f"{root}/spans", self.SPAN, "day")
        self._bursts = DailyAppendLog(spark, f"{root}/bursts", self.BURST, "day")

    def bursts(self) -> DataFrame:
        return self._current(self._bursts.with_batches())

    def _current(self, versions: DataFrame) -> DataFrame:
        # A version with null `failures` is a tombstone for a burst that was merged into another.
        latest = latest_per_key(versions.drop("day"), self._BURST_KEY, ["batch"])
        return latest.filter(isnotnull("failures")).drop("batch")

    @staticmethod
    def _by_day(df: DataFrame, margin_seconds: int = 0) -> DataFrame:
        start = plus_seconds("first_failure_at", -margin_seconds)
        end = plus_seconds("last_failure_at", margin_seconds)
        return df.withColumn("day", explode(sequence(utc_date(start), utc_date(end))))

    def _transform(self, stream: DataFrame) -> DataFrame:
        return monitoring.aggregate_failure_spans(
            deduplicate_by_id(stream.filter(~is_completed()), "event_id", "event_time")
        )

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        updated_spans = materialize(batch)
        self._spans.write(self._by_day(updated_spans), batch_id)
        affected_keys = materialize(
            self._by_day(updated_spans, monitoring.BURST_GAP_SECONDS)
            .select(self._FEED_DAY)
            .distinct()
        )
        stored_bursts = self._bursts.earlier(
            collect_distinct_dates(affected_keys, "day"), batch_id
        ).join(affected_keys, self._FEED_DAY, "left_semi")
        reopened_bursts = materialize(
            self._current(stored_bursts).select(*self._BURST_KEY, "last_failure_at")
        )

        required_keys = materialize(
            affected_keys.union(
                self._by_day(reopened_bursts).select(self._FEED_DAY)
            ).distinct()
        )
        span_versions = lookup_join(
            self._spans.with_batches(collect_distinct_dates(required_keys, "day")),
            required_keys,
            self._FEED_DAY,
            "left_semi",
        )
        bursts = materialize(
            monitoring.sessionize_failures(
                latest_per_key(span_versions, monitoring.FAILURE_SPAN_KEY, ["batch"])
            )
        )
        # Skip bursts that overlap no affected day: they are unchanged and may have been only partially read.
        upserts = bursts.join(
            self._by_day(bursts).join(affected_keys, self._FEED_DAY),
            self._BURST_KEY,
            "left_semi",
        )
        tombstones = reopened_bursts.join(upserts, self._BURST_KEY, "left_anti")
        self._bursts.write(
            self._by_day(upserts.unionByName(tombstones, allowMissingColumns=True)),
            batch_id,
        )


def requests_and_reports(messages: DataFrame, reports: DataFrame) -> DataFrame:
    """Union the queue's page requests with page reports to build the input stream for `RequestMatcher`."""
    requests = monitoring.route_messages(messages).filter(col("action") == "fetch")
    request_events = requests.select(
        *monitoring.FEED_PAGE_KEY, col("published_at").alias("at"), "message_id"
    )
    report_events = reports.select(
        *monitoring.FEED_PAGE_KEY, col("event_time").alias("at"), "event_id", "status"
    )
    return request_events.unionByName(
        report_events, allowMissingColumns=True
    ).withColumn("day", utc_date("at"))


class RequestMatcher(StreamJob):
    """Matches each page request to its report to identify slow and lost fetches.

    A stream-stream join would pair each request with every report within its timeout. Instead, both are
    stored in date partitions, and each batch looks up the first report only for the requests it affects.
    """

    EVENT = columns(
        feed_id=LONG,
        page_number=INT,
        at=TIMESTAMP,
        message_id=LONG,
        event_id=LONG,
        status=TEXT,
        day=DATE,
    )
    ANSWER = columns(
        message_id=LONG,
        feed_id=LONG,
        page_number=INT,
        event_id=LONG,
        status=TEXT,
        latency_seconds=DOUBLE,
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._events = DailyAppendLog(spark, f"{root}/events", self.EVENT, "day")
        self._answers = BatchTable(
            spark, f"{root}/answers", self.ANSWER, keys=["message_id"]
        )

    def answers(self) -> DataFrame:
        return self._answers.read()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch.distinct())
        self._events.write(batch, batch_id)
        days = {
            day + timedelta(offset)
            for day in collect_distinct_dates(batch, "day")
            for offset in (-1, 0, 1)
        }
        events = self._events.read(days).withColumn("period", self._period())
        affected_buckets = materialize(
            batch.select("feed_id", self._period().alias("period")).distinct()
        )

        def expand_buckets(*offsets: int) -> DataFrame:
            return affected_buckets.withColumn(
                "period",
                explode(array(*[col("period") + offset for offset in offsets])),
            )

        # A matching report falls in the same time bucket as its request, or in the next one.
        request_events = events.filter(isnotnull("message_id")).join(
            expand_buckets(-1, 0), affected_buckets.columns, "left_semi"
        )
        report_events = events.filter(isnotnull("event_id")).join(
            expand_buckets(-1, 0, 1), affected_buckets.columns, "left_semi"
        )
        requests = request_events.select(
            "message_id", *monitoring.FEED_PAGE_KEY, col("at").alias("published_at")
        )
        self._answers.write(
            monitoring.answers(
                requests, report_events.withColumnRenamed("at", "event_time")
            ),
            batch_id,
        )

    @staticmethod
    def _period() -> Column:
        return time_bucket("at", monitoring.RESPONSE_TIMEOUT_SECONDS)
