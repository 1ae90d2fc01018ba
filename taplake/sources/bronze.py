"""Bronze layer: raw API pages stored at `<root>/<date>/feed=<id>/page_<n>.json`.

To bound folder size, pages numbered 10,000 and above are nested one level deeper, in `from_10000/`,
`from_20000/` and so on. The reader also accepts files named `<date>_page_<n>.json` and files
stored directly in the date folder, as they are for a single-feed source.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    format_string,
    regexp_extract,
    when,
)
from pyspark.sql.types import StructType

from taplake.operators.calendar import fill_missing_days
from taplake.operators.pages import CorruptFileMode, to_records
from taplake.runtime import create_empty_df
from taplake.schema import EMPTY_SCHEMA, PAGE, TEXT, columns
from taplake.sources import files

PAGES_PER_FOLDER = 10_000
FILES_PER_BATCH = 100_000

_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Read whole files and parse them like API responses. Spark's JSON reader ignores trailing content
# after a file's first value, so it would treat a corrupt file as valid.
_JSON_FILES = {
    "format": "binaryFile",
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.json",
}
_BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"


def page_path() -> Column:
    """Build a page's file path relative to the bronze root."""
    range_start = col("page_number") - col("page_number") % PAGES_PER_FOLDER
    range_folder = when(range_start > 0, format_string("from_%d", range_start))
    feed_folder = format_string("feed=%d", "feed_id")
    file_name = format_string("page_%d.json", "page_number")
    return concat_ws("/", "source_date", feed_folder, range_folder, file_name)


def _parse_page_path(path: Column) -> list[Column]:
    return [
        regexp_extract(path, f"{_DAY}/feed=(-?[0-9]+)/(from_[0-9]+/)?[^/]*$", 1)
        .try_cast("long")
        .alias("feed_id"),
        regexp_extract(path, f"^(?:.*/)?({_DAY})/", 1)
        .try_cast("date")
        .alias("source_date"),
        regexp_extract(path, r"page_(-?[0-9]+)\.json$", 1)
        .try_cast("int")
        .alias("page_number"),
    ]


def _to_pages(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        *_parse_page_path(col("path")), col("content").cast("string").alias("file_text")
    )


@dataclass(frozen=True)
class BronzeLayer:
    spark: SparkSession
    root: str

    def write(self, pages: DataFrame) -> None:
        """Write each row's `file_text` to its page file, overwriting only that page."""
        files.write_files(
            pages.select(page_path().alias("path"), col("file_text").alias("text")),
            self.root,
        )

    def days(self) -> list[date]:
        names = files.list_child_names(self.spark, self.root)
        return sorted(
            date.fromisoformat(name) for name in names if re.fullmatch(_DAY, name)
        )

    def pages(self, days: Iterable[date] | None = None) -> DataFrame:
        """Return one row per non-empty file for `days` (default: all), listing only those days' folders."""
        stored_days = self.days()
        days = stored_days if days is None else list(days)
        if missing_days := sorted(set(days) - set(stored_days)):
            raise FileNotFoundError(
                f"no bronze folder in {self.root} for {', '.join(map(str, missing_days))}"
            )
        if not days:
            return create_empty_df(self.spark, columns(PAGE, file_text=TEXT))
        return _to_pages(
            self.spark.read.load([f"{self.root}/{day}" for day in days], **_JSON_FILES)
        )

    def records(
        self,
        days: Iterable[date] | None = None,
        corrupt_file_mode: CorruptFileMode = "keep",
        added: StructType = EMPTY_SCHEMA,
    ) -> DataFrame:
        """Parse records using the declared schema plus any `added` fields, including each record's page and position."""
        return to_records(self.pages(days), corrupt_file_mode, added)

    def stream_pages(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read `pages` as a stream. Each file is processed once, when it first appears."""
        files.make_folder(self.spark, self.root)
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=files.MAX_FILE_AGE
        )
        return _to_pages(reader.load(self.root, schema=_BINARY_FILE, **_JSON_FILES))

    def inventory(self) -> DataFrame:
        """Return file counts and sizes for each day in the stored range. `passed` is false for days without files."""
        files_df = files.list_files(
            self.spark, self.root, map(str, self.days()), depth=3
        )
        counts_df = (
            files_df.filter(col("path").endswith(".json"))
            .select(*_parse_page_path(col("path")), "size")
            .groupBy("source_date")
            .agg(
                count("*").alias("file_count"),
                count_distinct("feed_id").alias("feeds"),
                F.sum("size").alias("total_bytes"),
                count_if(col("size") == 0).alias("empty_files"),
            )
        )
        return fill_missing_days(counts_df, counts_df.columns[1:]).withColumn(
            "passed", col("file_count") > 0
        )
