"""Gold layer: the enriched history as a date-partitioned catalog table, and the SQL views over it.

Partitions are never modified in place. A load publishes a new version (`taplake.sources.versions`) and
then updates the partition's location in the catalog. Queries therefore see one complete version of a
partition, and sessions with separate catalogs resolve the same version.
"""

import json
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from math import ceil
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, from_json, isnull, lit, pmod
from pyspark.sql.types import StructField, StructType

from taplake.functions.dates import RunDate, parse_run_dates
from taplake.operators.coverage import VIEWS, coverage_sql
from taplake.schema import GOLD
from taplake.sources import files
from taplake.sources.fields import register_fields, read_registered_fields
from taplake.sources.versions import PartitionVersions, LoadTransaction

TABLE_NAME = "breweries_all_data"
CLUSTERING_COLUMNS = ("name_state", "type_brewery")
ROWS_PER_FILE = 1_000_000


class DayAudit(NamedTuple):
    rows: int = 0
    null_ids: int = 0


class MissingTableError(LookupError):
    """Raised when the gold table does not exist. It must be declared up front; jobs never create it implicitly."""


def _cluster_by_state(df: DataFrame, audits: dict[date, DayAudit]) -> DataFrame:
    """Co-locate each state's rows so that, once they are sorted, scans can skip files and row groups.

    Each day's states are hashed into one bucket per target file. Spark splits any bucket that is still too large.
    """
    file_counts_json = json.dumps(
        {str(day): ceil(audit.rows / ROWS_PER_FILE) for day, audit in audits.items()}
    )
    num_buckets = from_json(lit(file_counts_json), "map<string,int>")[
        col("source_date").cast("string")
    ]
    typed_df = df.withColumn("source_date", col("source_date").cast("date"))
    bucketed_df = typed_df.withColumn(
        "_group", pmod(F.hash(CLUSTERING_COLUMNS[0]), num_buckets)
    ).hint("rebalance", "source_date", "_group")
    return bucketed_df.drop("_group")


def _to_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in fields
    )


@dataclass(frozen=True)
class GoldTable:
    spark: SparkSession
    name: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+(\.\w+){0,2}", self.name, re.ASCII):
            raise ValueError(f"not a table name: {self.name!r}")

    def declare(self, location: str) -> "GoldTable":
        """Create the table if it does not exist, recovering any partitions already stored at `location`."""
        if not self.exists():
            location = files.qualify_path(self.spark, location)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({_to_ddl(GOLD)}) USING parquet "
                f"OPTIONS (compression 'snappy') PARTITIONED BY (source_date) LOCATION :location",
                {"location": location},
            )
            if files.list_child_names(self.spark, location):
                self.spark.catalog.recoverPartitions(self.name)
                self.refresh()
        return self

    def refresh(self) -> None:
        """Sync schema and partition changes published by sessions that use a different catalog."""
        versions = self._versions()
        self._widen(versions.root)
        self._follow(versions)

    def add_fields(self, fields: StructType | str) -> None:
        """Append nullable columns without rewriting any data files. Existing columns are skipped."""
        location = self._versions().root
        register_fields(
            self.spark,
            location,
            StructType.fromDDL(fields) if isinstance(fields, str) else fields,
        )
        self._widen(location)

    def added_fields(self) -> StructType:
        """Return the columns added by this or any other session."""
        return self._widen(self._versions().root)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def require(self) -> None:
        if not self.exists():
            raise MissingTableError(f"gold table {self.name} does not exist")

    def read(self) -> DataFrame:
        """Read the table with its columns in their declared order."""
        self.require()
        df = self.spark.table(self.name)
        return df.select(*dict.fromkeys([*GOLD.names, *df.columns]))

    def days(self) -> list[date]:
        """Return the partition dates registered in the catalog."""
        self.require()
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return sorted(
            date.fromisoformat(name.removeprefix("source_date="))
            for (name,) in partitions
        )

    def claim(self, run_dates: Iterable[RunDate]) -> LoadTransaction:
        """Begin a load transaction. Call before reading the input, so it cannot overwrite a load with newer input."""
        return self._versions().begin(parse_run_dates(run_dates))

    def replace_days(
        self,
        df: DataFrame,
        run_dates: Iterable[RunDate],
        txn: LoadTransaction | None = None,
        derive: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> dict[date, DayAudit]:
        """Overwrite the `run_dates` partitions with `df`. Safe under concurrent queries and reloads.

        A date with no rows becomes empty. Among concurrent runs, the last to `claim` its `txn` wins; a
        run without one claims when it finishes. Other partitions are unchanged, and nothing is written
        if any row falls outside `run_dates`. The input is scanned twice: two columns for the returned
        audit, then all columns for the write.

        `derive` is a row-wise transform that adds the gold columns missing from `df`. It is applied
        after the clustering shuffle to avoid shuffling derived values.
        """
        days = parse_run_dates(run_dates)
        versions = self._versions()
        txn = txn or versions.begin()
        added_fields = self._widen(versions.root)
        counts_df = (
            derive(df)
            .groupBy("source_date")
            .agg(count("*"), count_if(isnull("id_brewery")))
        )
        audits = {day: DayAudit(*metrics) for day, *metrics in counts_df.collect()}
        if unexpected_days := audits.keys() - set(days):
            raise ValueError(
                f"refusing rows of other dates: {', '.join(sorted(map(str, unexpected_days)))}"
            )
        if audits:
            enriched_df = derive(_cluster_by_state(df, audits))
            added_cols = [
                col(field.name).cast(field.dataType)
                for field in added_fields
                if field.name in enriched_df.columns
            ]
            clustered_df = enriched_df.select(
                *GOLD.names, *added_cols
            ).sortWithinPartitions("source_date", *CLUSTERING_COLUMNS)
            clustered_df.write.partitionBy("source_date").parquet(
                versions.folder(txn), compression="snappy"
            )
        versions.publish(txn, days)
        self._follow(versions, days)
        return {day: audits.get(day, DayAudit()) for day in days}

    def rows_written(self, txn: LoadTransaction) -> dict[date, int]:
        """Return the per-day row counts written by `txn`, even if another load has since superseded it."""
        versions = self._versions()
        if not versions.days_in(versions.folder(txn)):
            return {}
        written_df = self.spark.read.schema(GOLD).parquet(versions.folder(txn))
        return dict(written_df.groupBy("source_date").count().collect())

    def delete_days(self, run_dates: Iterable[RunDate]) -> None:
        """Drop the partitions for `run_dates`, ignoring any that do not exist."""
        days = parse_run_dates(run_dates)
        versions = self._versions()
        versions.publish(versions.begin(), days)
        self._follow(versions, days)

    def retired_folders(self) -> list[str]:
        """Return the folders of superseded or dropped partition versions.

        They are retained for in-flight queries and can be cleaned up by a retention policy.
        """
        return self._versions().retired()

    def _versions(self) -> PartitionVersions:
        self.require()
        location = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").collect()[0][0]
        )["location"]
        return PartitionVersions(self.spark, location, "source_date")

    def _widen(self, location: str) -> StructType:
        """Add any registered fields missing from the catalog table, and return all registered fields."""
        added_fields = read_registered_fields(self.spark, location)

        def get_missing_fields() -> list[StructField]:
            return [
                field
                for field in added_fields
                if field.name not in self.spark.table(self.name).columns
            ]

        if missing_fields := get_missing_fields():
            try:
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD COLUMNS ({_to_ddl(missing_fields)})"
                )
            except AnalysisException:
                # A concurrent run sharing this catalog may have already added the columns.
                self.spark.catalog.refreshTable(self.name)
                if get_missing_fields():
                    raise
        return added_fields

    def _follow(
        self, versions: PartitionVersions, days: list[date] | None = None
    ) -> None:
        """Sync catalog partition locations to the current versions, repeating if another run publishes meanwhile."""
        synced = {}
        while (current := versions.current(days)) != synced:
            changed, catalog_days = dict(current.items() - synced.items()), set(
                self.days()
            )
            sql_params = {
                f"at{day:%Y%m%d}": folder for day, folder in changed.items() if folder
            }
            new_partitions = []
            for day, folder in changed.items():
                partition_spec = f"PARTITION (source_date = DATE '{day}')"
                location_clause = f"LOCATION :at{day:%Y%m%d}"
                if folder is None:
                    self.spark.sql(
                        f"ALTER TABLE {self.name} DROP IF EXISTS {partition_spec}"
                    )
                elif day in catalog_days:
                    self.spark.sql(
                        f"ALTER TABLE {self.name} {partition_spec} SET {location_clause}",
                        sql_params,
                    )
                else:
                    new_partitions.append(f"{partition_spec} {location_clause}")
            if new_partitions:
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(new_partitions)}",
                    sql_params,
                )
            synced = current

    def view_name(self, view: str) -> str:
        """Return the qualified name of a coverage view in the table's namespace."""
        return ".".join([*self.name.split(".")[:-1], view])

    def create_views(self) -> None:
        """Create or replace the coverage views. They are not materialized, so they always reflect the current table."""
        self.require()
        view_type = (
            "TEMPORARY VIEW"
            if self.spark.catalog.getTable(self.name).isTemporary
            else "VIEW"
        )
        for view, dimension in VIEWS.items():
            self.spark.sql(
                f"CREATE OR REPLACE {view_type} {self.view_name(view)} AS {coverage_sql(dimension, self.name)}"
            )

    def row_counts(self, days: Iterable[date] | None = None) -> DataFrame:
        """Return per-day row counts as `gold_rows`. Only the Parquet footers are read."""
        df = (
            self.read()
            if days is None
            else self.read().filter(col("source_date").isin(list(days)))
        )
        return df.groupBy("source_date").agg(count("*").alias("gold_rows"))
