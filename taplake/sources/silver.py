"""Silver layer: typed, deduplicated records stored as Snappy Parquet, with one folder per day and load."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from taplake.runtime import create_empty_df
from taplake.schema import SILVER, columns
from taplake.sources.versions import PartitionVersions


@dataclass(frozen=True)
class SilverLayer:
    """The silver layer at `root`. Its files store `source_date` as a string.

    Any number of processes may load and read a partition concurrently: a reader sees the version that was
    current when it called `read`. An unversioned `date=<day>` folder is used until that day is first overwritten.
    The `added` fields are null in partitions written without them.
    """

    spark: SparkSession
    root: str
    added: StructType = field(default_factory=StructType)

    @property
    def _versions(self) -> PartitionVersions:
        return PartitionVersions(self.spark, self.root, "date")

    def folders(self, days: Iterable[date] | None = None) -> dict[date, str | None]:
        """Map `days` (default: all) to their current folders, or None if empty. Raise if a day was never written."""
        days = None if days is None else sorted(days)
        unversioned_folders = {
            day: f"{self.root}/date={day}" for day in self._versions.days_in(self.root)
        }
        folders_by_day = unversioned_folders | self._versions.current(days)
        if missing_days := [
            str(day) for day in days or () if day not in folders_by_day
        ]:
            raise FileNotFoundError(
                f"no folder in {self.root} for {', '.join(missing_days)}"
            )
        return {
            day: folders_by_day[day]
            for day in (sorted(folders_by_day) if days is None else days)
        }

    def folder(self, day: date) -> str | None:
        return self.folders([day])[day]

    def days(self) -> list[date]:
        return list(self.folders())

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        schema = columns(SILVER, self.added)
        folders = list(filter(None, self.folders(days).values()))
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup="true"
        )

    def replace_days(self, df: DataFrame, days: Sequence[date] = ()) -> None:
        """Overwrite the date partitions present in `df`. Any of `days` with no rows become empty.

        Among concurrent loads of `days`, the last to begin wins because it has read the newest input.
        """
        versions = self._versions
        txn = self._versions.begin(days)
        added_cols = [
            col(f.name).cast(f.dataType) for f in self.added if f.name in df.columns
        ]
        writer = df.select(
            *SILVER.names, *added_cols, col("source_date").alias("date")
        ).write.partitionBy("date")
        writer.parquet(versions.folder(txn), compression="snappy")
        versions.publish(txn, [*days, *versions.days_in(versions.folder(txn))])

    def retired_folders(self) -> list[str]:
        return self._versions.retired()
