"""Materialized tables derived from the history and refreshed incrementally by day."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BinaryType

from taplake.functions.dates import RunDate, parse_run_dates
from taplake.operators import coverage
from taplake.operators.dedup import latest_per_key
from taplake.operators.records import filter_not_null, filter_by_dates, standardize
from taplake.schema import (
    BOOLEAN,
    DATE,
    INT,
    LANDING_ORDER,
    LONG,
    RECORD,
    TEXT,
    TIMESTAMP,
    columns,
)
from taplake.sources.tables import DatePartitionedTable, VersionedTable

_PRESENCE_COUNTS_SCHEMA = columns(
    breweries_with_coordinates=LONG, breweries_with_contact=LONG
)


class CoverageSummary:
    """Exact coverage by type over the full history, maintained without rescanning unchanged days.

    Partial aggregates are stored per day and city, so reloading a day fully replaces its contribution,
    including to the distinct counts.
    """

    PARTIALS = columns(
        columns(
            source_date=DATE,
            type_brewery=TEXT,
            name_state=TEXT,
            name_city=TEXT,
            total_breweries=LONG,
        ),
        _PRESENCE_COUNTS_SCHEMA,
    )
    SUMMARY = columns(
        columns(
            type_brewery=TEXT,
            total_breweries=LONG,
            states_count=LONG,
            cities_count=LONG,
        ),
        _PRESENCE_COUNTS_SCHEMA,
        earliest_data_date=DATE,
        latest_data_date=DATE,
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._partials = DatePartitionedTable(spark, f"{root}/partials", self.PARTIALS)
        self._summary = VersionedTable(spark, f"{root}/summary", self.SUMMARY)

    def refresh(self, gold: DataFrame, run_dates: Iterable[RunDate]) -> None:
        """Recompute `run_dates` from `gold`. Any of them with no rows in `gold` is removed from the summary."""
        days = parse_run_dates(run_dates)
        self._partials.replace(
            coverage.daily_partials(filter_by_dates(gold, days)), days
        )
        self._summary.write(coverage.summary_by_type(self._partials.read()))

    def read(self) -> DataFrame:
        return self._summary.read()


class BrewerySketches:
    """Cardinality sketches of at most 8 KB per day and state, for estimating distinct breweries over any dates."""

    SKETCHES = columns(
        source_date=DATE, name_state=TEXT, record_count=LONG, ids=BinaryType()
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._sketches = DatePartitionedTable(spark, root, self.SKETCHES)

    def refresh(self, gold: DataFrame, run_dates: Iterable[RunDate]) -> None:
        days = parse_run_dates(run_dates)
        self._sketches.replace(
            coverage.daily_sketches(filter_by_dates(gold, days)), days
        )

    def rolling_distincts(self) -> DataFrame:
        return coverage.rolling_distincts(self._sketches.read())


class CurrentDirectory:
    """The latest record for each brewery, with its first-seen and last-seen dates.

    Each row is stored with the ordering columns that ranked it latest, so merges are idempotent and
    independent of the order in which days arrive.
    """

    # For the same date, a newly landed record takes precedence over the snapshot record.
    NEWNESS = ["last_seen", "landed", *LANDING_ORDER]
    ENTRY = columns(
        RECORD,
        first_seen=DATE,
        last_seen=DATE,
        landed=BOOLEAN,
        landed_at=TIMESTAMP,
        feed_id=LONG,
        page_number=INT,
        page_position=INT,
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = VersionedTable(spark, root, self.ENTRY)

    def merge_snapshots(self, snapshots: DataFrame) -> None:
        self._merge(snapshots.withColumn("landed", lit(False)))

    def merge_landed(self, records: DataFrame) -> None:
        self._merge(standardize(records).withColumn("landed", lit(True)))

    def _merge(self, records: DataFrame) -> None:
        updates = filter_not_null(records, "id_brewery").withColumns(
            {"first_seen": col("source_date"), "last_seen": col("source_date")}
        )
        entries = (
            self._table.read()
            .unionByName(updates, allowMissingColumns=True)
            .select(self.ENTRY.names)
        )
        merged = latest_per_key(
            entries, ["id_brewery"], self.NEWNESS, F.min("first_seen").alias("earliest")
        )
        self._table.write(merged.withColumn("first_seen", col("earliest")))

    def read(self) -> DataFrame:
        return self._table.read().select(*RECORD.names, "first_seen", "last_seen")
