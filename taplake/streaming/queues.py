"""Consumers for the extraction request and daily load queues. Both queues have at-least-once delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from taplake.functions.messages import REJECTED_ACTIONS, parse_trigger_date
from taplake.jobs.daily import refine
from taplake.lake import Lake
from taplake.operators.calendar import collect_distinct_dates
from taplake.operators.monitoring import route_messages
from taplake.schema import DATE, INT, LONG, TEXT, TIMESTAMP, columns
from taplake.sources.landing import LandingSource
from taplake.sources.tables import BatchTable
from taplake.streaming.job import StreamJob, deduplicate_by_id


class RequestDispatcher(StreamJob):
    """Decodes and deduplicates requests, and records the action each one is routed to."""

    ROUTED = columns(
        message_id=LONG,
        feed_id=LONG,
        published_at=TIMESTAMP,
        action=TEXT,
        page_number=INT,
        filter_value=TEXT,
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._routed = BatchTable(spark, f"{root}/routed", self.ROUTED)

    def actions(self) -> DataFrame:
        return self._routed.read()

    def rejected(self) -> DataFrame:
        """Return invalid messages with their rejection reasons."""
        rejected_messages = self.actions().filter(col("action").isin(*REJECTED_ACTIONS))
        return rejected_messages.select(
            "message_id", "feed_id", "published_at", col("action").alias("reason")
        )

    def _transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_by_id(route_messages(stream), "message_id", "published_at")

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        self._routed.write(batch, batch_id)


class LoadLauncher(StreamJob):
    """Runs load and transform once per batch for each requested date, however many messages request it."""

    HANDLED = columns(message_id=LONG, source_date=DATE, outcome=TEXT)

    def __init__(self, lake: Lake, landing: LandingSource, root: str) -> None:
        super().__init__(lake.spark, root)
        self._lake = lake
        self._landing = landing
        self._handled = BatchTable(lake.spark, f"{root}/handled", self.HANDLED)

    def outcomes(self) -> DataFrame:
        """Return the message count, outcome and gold row count per date. Invalid messages have a null date."""
        # 'loaded' sorts before 'no_input', so `min` reports 'loaded' for any date that was ever loaded.
        request_summary = (
            self._handled.read()
            .groupBy("source_date")
            .agg(count("*").alias("messages"), F.min("outcome").alias("outcome"))
        )
        return request_summary.join(
            self._lake.gold.row_counts(), "source_date", "left"
        ).fillna(0, ["gold_rows"])

    def _transform(self, stream: DataFrame) -> DataFrame:
        source_date = parse_trigger_date(col("payload")).alias("source_date")
        return deduplicate_by_id(
            stream.select("message_id", "published_at", source_date),
            "message_id",
            "published_at",
        )

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        source_date = col("source_date")
        outcome = (
            when(source_date.isNull(), "rejected")
            .when(source_date.isin(self._landing.days()), "loaded")
            .otherwise("no_input")
        )
        self._handled.write(batch.withColumn("outcome", outcome), batch_id)
        days = collect_distinct_dates(
            self._handled.batch(batch_id).filter(col("outcome") == "loaded")
        )
        refine(
            self._lake,
            self._landing.records(days, added=self._lake.added_fields()),
            days,
        )
