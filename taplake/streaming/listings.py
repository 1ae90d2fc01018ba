"""Streaming jobs for listings: silver ingestion, running totals and type change detection."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    unix_date,
    when,
)

from taplake.operators.calendar import collect_distinct_dates
from taplake.operators.coverage import PRESENCE_COUNTS, sum_presence_counts
from taplake.operators.dedup import latest_per_key, deduplicate_records
from taplake.operators.joins import lookup_join
from taplake.operators.pages import to_records
from taplake.operators.records import (
    filter_not_null,
    standardize,
    with_lineage,
    with_presence_flags,
)
from taplake.runtime import materialize
from taplake.schema import (
    BOOLEAN,
    DATE,
    INT,
    LANDING_ORDER,
    LONG,
    SILVER,
    TEXT,
    TIMESTAMP,
    columns,
)
from taplake.sources.tables import BatchTable, DailyAppendLog, VersionedTable
from taplake.streaming.job import StreamJob


class SilverLoader(StreamJob):
    """Loads page files into silver as they land, keeping the first record per date and ID.

    This job must be the directory's only writer. It uses the batch load's layout, with a subdirectory per batch
    in each date partition. Records are deduplicated against silver itself, so no streaming state accumulates.
    """

    _KEY = ["source_date", "id_brewery"]

    def __init__(self, spark: SparkSession, root: str, silver_dir: str) -> None:
        super().__init__(spark, root)
        self._silver = DailyAppendLog(
            spark, silver_dir, columns(SILVER, date=DATE), "date"
        )

    def silver(self) -> DataFrame:
        return self._silver.read().drop("date")

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        standardized = with_lineage(standardize(deduplicate_records(to_records(batch))))
        records = materialize(
            standardized.withColumn("date", col("source_date").cast("date"))
        )
        existing_keys = self._silver.earlier(
            collect_distinct_dates(records, "date"), batch_id
        ).select(self._KEY)
        self._silver.write(
            lookup_join(records, existing_keys, self._KEY, "left_anti"), batch_id
        )


class LiveCoverage(StreamJob):
    """Incrementally maintains daily coverage by brewery type as records arrive and are corrected.

    Only the latest record per date and ID is counted. An update subtracts the old record from the totals
    and adds the new one, which avoids recomputing the whole day.
    """

    _KEY = ["source_date", "id_brewery"]
    COUNTED = columns(
        source_date=DATE,
        id_brewery=TEXT,
        landed_at=TIMESTAMP,
        feed_id=LONG,
        page_number=INT,
        page_position=INT,
        type_brewery=TEXT,
        has_coordinates=BOOLEAN,
        has_contact_info=BOOLEAN,
    )
    TOTALS = columns(
        source_date=DATE, brewery_type=TEXT, **dict.fromkeys(PRESENCE_COUNTS, LONG)
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._counted = DailyAppendLog(
            spark, f"{root}/counted", self.COUNTED, "source_date"
        )
        self._totals = VersionedTable(spark, f"{root}/totals", self.TOTALS)

    def totals(self) -> DataFrame:
        return self._totals.read()

    def _transform(self, stream: DataFrame) -> DataFrame:
        return with_presence_flags(standardize(stream)).select(self.COUNTED.names)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        batch_keys = materialize(batch.select(self._KEY).distinct())
        existing = self._counted.earlier(collect_distinct_dates(batch_keys), batch_id)
        candidates = lookup_join(
            existing, batch_keys, self._KEY, "left_semi"
        ).unionByName(batch, allowMissingColumns=True)

        # New rows have a null `batch`, so a stored record takes precedence over a redelivered duplicate.
        record = struct(*self.COUNTED.names[len(self._KEY) :])
        previous_record = F.max(when(isnotnull("batch"), record)).alias("withdrawn")
        latest = latest_per_key(
            candidates, self._KEY, [*LANDING_ORDER, "batch"], previous_record
        )
        changes = materialize(latest.filter(isnull("batch")))
        self._counted.write(changes, batch_id)

        retractions = filter_not_null(changes, "withdrawn").select(
            "source_date", "withdrawn.*"
        )
        partial_counts = (
            self._totals.read(before=batch_id)
            .union(self._terms(changes, 1))
            .union(self._terms(retractions, -1))
        )
        totals = partial_counts.groupBy("source_date", "brewery_type").agg(
            *sum_presence_counts()
        )
        self._totals.write(totals.filter(col("total_breweries") > 0), batch_id)

    def _terms(self, records: DataFrame, sign: int) -> DataFrame:
        deltas = [
            flag.cast("long") * sign
            for flag in (lit(True), col("has_coordinates"), col("has_contact_info"))
        ]
        return records.select("source_date", "type_brewery", *deltas).toDF(
            *self.TOTALS.names
        )


class TypeChanges(StreamJob):
    """Detects brewery type changes from snapshots that may arrive out of order.

    An in-order snapshot is compared with each brewery's latest observation, without reading history.
    Other dates are read only for late rows, since a late row can add, move or retract the change
    recorded for the next observation. The lookup starts with the adjacent days and expands only
    for breweries that were not found there.
    """

    _KEY = ["id_brewery", "source_date"]
    _WIDENING = 4
    SIGHTING = columns(id_brewery=TEXT, source_date=DATE, type_brewery=TEXT)
    CHANGE = columns(
        id_brewery=TEXT,
        source_date=DATE,
        previous_date=DATE,
        old_type=TEXT,
        new_type=TEXT,
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._sightings = DailyAppendLog(
            spark, f"{root}/sightings", self.SIGHTING, "source_date"
        )
        self._latest = VersionedTable(
            spark, f"{root}/latest", columns(self.SIGHTING, first_seen=DATE)
        )
        self._changes = BatchTable(
            spark, f"{root}/changes", self.CHANGE, keys=self._KEY
        )

    def changes(self) -> DataFrame:
        # A row with a null `previous_date` is a tombstone for a retracted change.
        return self._changes.read().filter(isnotnull("previous_date"))

    def _transform(self, stream: DataFrame) -> DataFrame:
        return filter_not_null(stream, "id_brewery").select(self.SIGHTING.names)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        self._sightings.write(batch, batch_id)
        latest = self._latest.read(before=batch_id)
        existing = latest.select(self.SIGHTING.names)
        date_ranges = latest.select(
            "id_brewery", "first_seen", col("source_date").alias("last_seen")
        )
        late_rows = (
            batch.select(self._KEY)
            .distinct()
            .join(date_ranges, "id_brewery")
            .filter("source_date <= last_seen")
        )
        for observations in self._around(late_rows, batch_id):
            existing = existing.unionByName(observations)

        combined = existing.withColumn("new", lit(False)).unionByName(
            batch.withColumn("new", lit(True))
        )
        brewery_window = Window.partitionBy("id_brewery").orderBy("source_date")
        with_previous = latest_per_key(combined, self._KEY, ["new"]).withColumn(
            "before", lag(struct("*")).over(brewery_window)
        )
        is_change = isnotnull("before") & ~col("type_brewery").eqNullSafe(
            col("before.type_brewery")
        )
        affected = with_previous.filter(
            when(col("new"), is_change).otherwise(col("before.new"))
        )
        upserts = affected.select(
            *self._KEY,
            when(is_change, col("before.source_date")),
            "before.type_brewery",
            "type_brewery",
        )
        self._changes.write(upserts.toDF(*self.CHANGE.names), batch_id)
        candidates = latest.unionByName(
            batch.withColumn("first_seen", col("source_date"))
        )
        updated_latest = latest_per_key(
            candidates,
            ["id_brewery"],
            ["source_date"],
            F.min("first_seen").alias("earliest"),
        )
        self._latest.write(
            updated_latest.withColumn("first_seen", col("earliest")), batch_id
        )

    def _around(self, late_rows: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield stored observations, including at least the previous and next one for each late row."""
        stored_days, radius_days = self._sightings.days(), 1
        while late_days := collect_distinct_dates(late_rows := materialize(late_rows)):
            nearby_days = [
                day
                for day in stored_days
                if any(
                    abs((day - late_day).days) <= radius_days for late_day in late_days
                )
            ]
            observations = self._sightings.earlier(nearby_days, batch_id).join(
                late_rows, "id_brewery", "left_semi"
            )
            observations = materialize(
                latest_per_key(observations, self._KEY, ["batch"]).drop("batch")
            )
            yield observations
            if nearby_days == stored_days:
                return
            late_rows, radius_days = (
                self._lacking_a_neighbour(late_rows, observations, radius_days),
                radius_days * self._WIDENING,
            )

    @staticmethod
    def _lacking_a_neighbour(
        late_rows: DataFrame, observations: DataFrame, radius_days: int
    ) -> DataFrame:
        """Return the late rows whose previous or next observation exists but is more than `radius_days` away."""
        epoch_day = unix_date("source_date")
        is_late = isnotnull("last_seen")

        def has_neighbour(sort_key: Column) -> Column:
            preceding_window = (
                Window.partitionBy("id_brewery")
                .orderBy(sort_key)
                .rangeBetween(Window.unboundedPreceding, -1)
            )
            return coalesce(
                sort_key - F.max(when(~is_late, sort_key)).over(preceding_window)
                <= radius_days,
                lit(False),
            )

        previous_resolved = has_neighbour(epoch_day) | (
            col("source_date") <= col("first_seen")
        )
        next_resolved = has_neighbour(-epoch_day) | (
            col("source_date") >= col("last_seen")
        )
        combined = late_rows.unionByName(
            observations, allowMissingColumns=True
        ).withColumn("settled", previous_resolved & next_resolved)
        return combined.filter(is_late & ~col("settled")).select(late_rows.columns)
