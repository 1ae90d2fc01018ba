"""File-backed tables whose writes can be safely retried after an interruption."""

import secrets
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from taplake.operators.calendar import collect_distinct_dates
from taplake.operators.dedup import latest_per_key
from taplake.runtime import create_empty_df, materialize
from taplake.schema import LONG, columns
from taplake.sources import files

_WRITE_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "json": {"ignoreNullFields": "false"},
}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _list_suffixes(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    return [
        name.removeprefix(prefix)
        for name in files.list_child_names(spark, folder)
        if name.startswith(prefix)
    ]


@dataclass(frozen=True)
class _Table:
    spark: SparkSession
    root: str
    schema: StructType
    file_format: str = field(default="parquet", kw_only=True)

    def _read(
        self, folders: Sequence[str], schema: StructType | None = None, **options: str
    ) -> DataFrame:
        schema = schema or self.schema
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.load(
            list(folders), self.file_format, schema, **options
        ).select(schema.names)

    def _save(
        self,
        writer: DataFrameWriter,
        folder: str,
        mode: str = "overwrite",
        **options: str,
    ) -> None:
        writer.save(
            folder,
            self.file_format,
            mode,
            **_WRITE_OPTIONS[self.file_format],
            **options,
        )


@dataclass(frozen=True)
class DatePartitionedTable(_Table):
    """A table partitioned by `source_date` into `date=<day>` folders. Writes overwrite entire partitions."""

    def folder(self, day: date) -> str:
        return f"{self.root}/date={day}"

    def days(self) -> list[date]:
        return sorted(
            map(date.fromisoformat, _list_suffixes(self.spark, self.root, "date="))
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read `days` (default: all). Empty partitions are allowed; a day that was never written raises an error."""
        stored_days = self.days()
        days = stored_days if days is None else list(days)
        if missing_days := sorted(set(days) - set(stored_days)):
            raise FileNotFoundError(
                f"no folder in {self.root} for {', '.join(map(str, missing_days))}"
            )
        return self._read(
            [self.folder(day) for day in days], recursiveFileLookup="true"
        )

    def write(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in `df`."""
        writer = df.select(
            *self.schema.names, col("source_date").alias("date")
        ).write.partitionBy("date")
        self._save(writer, self.root, partitionOverwriteMode="dynamic")

    def empty(self, days: Iterable[date]) -> None:
        """Truncate the partitions for `days`, creating any that do not exist."""
        for day in days:
            if files.list_child_names(self.spark, self.folder(day)):
                self._save(
                    create_empty_df(self.spark, self.schema).write, self.folder(day)
                )
            else:
                files.make_folder(self.spark, self.folder(day))

    def replace(self, df: DataFrame, days: Iterable[date]) -> None:
        """Overwrite the partitions for `days`, truncating those with no rows. `df` must not contain other dates."""
        df = materialize(df.hint("rebalance", "source_date"))
        self.write(df)
        self.empty(set(days) - set(collect_distinct_dates(df)))


@dataclass(frozen=True)
class VersionedTable(_Table):
    """A table that is fully rewritten from its previous version.

    Versions alternate between two folders and become visible only once a commit marker is written, so
    the version being read is never the one being written, and an interrupted write loses no data.
    """

    def _slot(self, version: int) -> str:
        return f"{self.root}/slot_{version % 2}"

    def versions(self) -> list[int]:
        return sorted(
            int(marker)
            for slot in (0, 1)
            for marker in _list_suffixes(self.spark, self._slot(slot), "_version_")
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest below `before`. Return an empty DataFrame if there is none."""
        versions = [
            version for version in self.versions() if before is None or version < before
        ]
        return self._read([self._slot(version) for version in versions[-1:]])

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write the next version. Streams pass their batch ID as `version`, so a replay overwrites the same one."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        self._save(df.select(self.schema.names).write, self._slot(version))
        files.make_folder(self.spark, f"{self._slot(version)}/_version_{version}")


@dataclass(frozen=True)
class BatchTable(_Table):
    """A streaming sink with one folder per micro-batch. A replayed batch overwrites only its own rows.

    With `keys`, writes are upserts: a row replaces rows with the same key from earlier batches. Keyed
    tables are compacted every `compact_every` batches, which bounds the number of folders a read
    opens. Compacted batch folders are no longer read and can be left to expire. A table
    without keys has nothing to merge and is never compacted.
    """

    keys: Sequence[str] = ()
    compact_every: int = 100

    @property
    def _compacted(self) -> VersionedTable:
        """The compacted table, where version n covers the first n * `compact_every` batches."""
        return VersionedTable(self.spark, f"{self.root}/compacted", self.schema)

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._save(df.select(self.schema.names).write, f"{self.root}/batch={batch_id}")
        version, remainder = divmod(batch_id + 1, self.compact_every)
        if self.keys and not remainder:
            self._compacted.write(
                self._merged(version - 1, before=batch_id + 1), version
            )

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._read([f"{self.root}/batch={batch_id}"])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table. The latest batch can pass its ID as `before` to read the preceding state."""
        versions = [
            n
            for n in self._compacted.versions()
            if before is None or n * self.compact_every <= before
        ]
        return self._merged(max(versions, default=0), before)

    def _merged(self, version: int, before: int | None) -> DataFrame:
        batch_ids = sorted(map(int, _list_suffixes(self.spark, self.root, "batch=")))
        uncompacted_ids = [
            n
            for n in batch_ids
            if n >= version * self.compact_every and (before is None or n < before)
        ]
        df = self._read(
            [f"{self.root}/batch={n}" for n in uncompacted_ids],
            columns(self.schema, batch=LONG),
            basePath=self.root,
        )
        if version:
            df = df.unionByName(
                self._compacted.read(before=version + 1), allowMissingColumns=True
            )
        return (latest_per_key(df, self.keys, ["batch"]) if self.keys else df).drop(
            "batch"
        )


@dataclass(frozen=True)
class DailyAppendLog(_Table):
    """An append-only log partitioned by the date column named in `day`, so jobs list only the partitions they need."""

    day: str
    sorted_by: Sequence[str] = ()

    def append(self, df: DataFrame) -> None:
        """Append rows that are safe to duplicate on a rerun. Each append is its own batch, so appends can run concurrently."""
        self.write(df, secrets.randbits(63))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, overwriting the rows from an earlier attempt of the same batch."""
        self._save(
            self._writer(df, batch_id), self.root, partitionOverwriteMode="dynamic"
        )

    def write_once(self, build_df: Callable[[], DataFrame], batch_id: int) -> None:
        """Write a batch that may be non-deterministic. Once it is committed, replays keep the stored rows."""
        commit_marker = f"_whole/{batch_id}"
        if not files.glob_paths(self.spark, self.root, commit_marker):
            self.write(build_df(), batch_id)
            files.make_folders(self.spark, self.root, [commit_marker])

    def days(self) -> list[date]:
        """Return the dates that have rows."""
        partition_values = _list_suffixes(self.spark, self.root, f"{self.day}=")
        return sorted(
            date.fromisoformat(value)
            for value in partition_values
            if value != _NULL_PARTITION
        )

    def _writer(self, df: DataFrame, batch_id: int) -> DataFrameWriter:
        batch_df = df.select(*self.schema.names, lit(batch_id).alias("batch")).hint(
            "rebalance", self.day
        )
        return batch_df.sortWithinPartitions(
            self.day, "batch", *self.sorted_by
        ).write.partitionBy(self.day, "batch")

    def batch(self, days: Iterable[date], batch_id: int) -> DataFrame:
        """Read the rows that a single batch wrote for `days`."""
        days_csv = ",".join(map(str, days))
        folders = (
            files.glob_paths(
                self.spark, self.root, f"{self.day}={{{days_csv}}}/batch={batch_id}"
            )
            if days_csv
            else []
        )
        return self._read(folders, basePath=self.root)

    def with_batches(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read `days` (default: all), including the `batch` that wrote each row."""
        stored_days = set(_list_suffixes(self.spark, self.root, f"{self.day}="))
        selected_days = (
            stored_days if days is None else stored_days.intersection(map(str, days))
        )
        folders = [f"{self.root}/{self.day}={value}" for value in sorted(selected_days)]
        return self._read(folders, columns(self.schema, batch=LONG), basePath=self.root)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        return self.with_batches(days).drop("batch")

    def earlier(self, days: Iterable[date] | None, batch_id: int) -> DataFrame:
        """Read rows from batches before `batch_id` for `days` (all if None), including the `batch` column."""
        return self.with_batches(days).filter(col("batch") < batch_id)


@dataclass(frozen=True)
class DailyStateTable(_Table):
    """Streaming state partitioned by `day`. Each batch writes a full snapshot of only the days it affects."""

    day: str

    def read(self, days: Iterable[date], before: int) -> DataFrame:
        """Read the latest state for each of `days` from batches with IDs below `before`."""
        latest_folders = []
        for folder in (f"{self.root}/{self.day}={day}" for day in days):
            if batch_ids := [
                n
                for n in map(int, _list_suffixes(self.spark, folder, "batch="))
                if n < before
            ]:
                latest_folders.append(f"{folder}/batch={max(batch_ids)}")
        return self._read(latest_folders, basePath=self.root)

    def write(self, df: DataFrame, days: Iterable[date], batch_id: int) -> None:
        """Replace the state for `days` with `df` as of this batch. A replay must produce the same rows."""
        DailyAppendLog(self.spark, self.root, self.schema, self.day).write(df, batch_id)
        files.make_folders(
            self.spark,
            self.root,
            [f"{self.day}={day}/batch={batch_id}" for day in days],
        )
