"""Line-level deduplication across documents, backed by an LSM-style index of line hashes.

Each sorted run is a Parquet table of (line_hash, docs), bucketed and sorted by hash, so runs can be
merged and joined without a shuffle. Each batch of documents excludes known frequent lines with a
sort-merge anti join and writes the rest as a level 0 run. Once a level has `fanout` runs, they are
compacted into one run at the next level, so the run count grows logarithmically with the corpus.
"""

import re
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    countDistinct,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    unhex,
    when,
)

from taplake.functions.json_text import evaluate_once
from taplake.llm.tables import shuffle_cleanup, materialize, select_texts
from taplake.llm.words import ascii_lower
from taplake.operators.joins import lookup_join
from taplake.runtime import generate_scratch_path, generate_unique_name
from taplake.sources import files

LINES_PER_BUCKET = 2_000_000
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_RUN_SCHEMA = "line_hash BINARY, docs BIGINT"
_RUN_NAME_PATTERN = re.compile(r"level(\d+)_batches(\d+)-(\d+)_buckets(\d+)")


class IndexRun(NamedTuple):
    level: int
    first_batch: int
    last_batch: int
    buckets: int

    @property
    def name(self) -> str:
        return "level{}_batches{}-{}_buckets{}".format(*self)


def line_hashes(texts: DataFrame, min_chars: int = 1) -> DataFrame:
    """Return `doc_id`, the zero-based `line` number and a 128-bit `line_hash` for each normalized line.

    Lines are trimmed and ASCII-lowercased. Those shorter than `min_chars` after trimming are skipped.
    """
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line", "content")
    )
    trimmed = lines.select(
        "doc_id", "line", btrim("content", lit(_WHITE_SPACE)).alias("key")
    )
    digest = unhex(substring(sha2(ascii_lower(col("key")), 256), 1, 32))
    return trimmed.filter(length("key") >= min_chars).select(
        "doc_id", "line", digest.alias("line_hash")
    )


def choose_bucket_count(spark: SparkSession, num_lines: int) -> int:
    """Return a bucket count based on LINES_PER_BUCKET, at least the default parallelism and capped at Spark's limit."""
    target_buckets = max(
        spark.sparkContext.defaultParallelism, ceil(num_lines / LINES_PER_BUCKET)
    )
    return min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


class LineIndex:
    """Persistent index of each line's document frequency. Counting stops once a line reaches `min_docs`.

    All state lives in the committed runs under `folder`, so the index can be reopened later or after
    a crash, provided `min_docs` is the same. Runs superseded by compaction are ignored.
    The first batch fixes the bucket count, sized for `expected_lines` across all batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_docs: int = 10,
        fanout: int = 4,
        expected_lines: int = 0,
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.min_docs = min_docs
        self.fanout = fanout
        self.expected_lines = expected_lines

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest first."""
        matches = filter(
            None,
            map(
                _RUN_NAME_PATTERN.fullmatch,
                files.list_child_names(self.spark, self.folder),
            ),
        )
        all_runs = [IndexRun(*map(int, match.groups())) for match in matches]
        active_runs: list[IndexRun] = []
        for run in sorted(all_runs, key=lambda run: (run.first_batch, -run.level)):
            is_superseded = (
                active_runs and run.first_batch <= active_runs[-1].last_batch
            )
            if not is_superseded and files.is_file(
                self.spark, f"{self.folder}/{run.name}/_SUCCESS"
            ):
                active_runs.append(run)
        return active_runs

    def frequent(self) -> DataFrame:
        """Return the `line_hash` of each line that appears in at least `min_docs` documents."""
        return (
            self._merged(self.runs())
            .filter(col("docs") >= self.min_docs)
            .select("line_hash")
        )

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Index one batch of `line_hashes` output. Batches must have disjoint documents and increasing IDs.

        Batches that are already indexed are skipped, so rerunning an interrupted job is idempotent.
        """
        runs = self.runs()
        if not runs or batch_id > runs[-1].last_batch:
            num_buckets = (
                runs[0].buckets
                if runs
                else choose_bucket_count(self.spark, self.expected_lines)
            )
            counts = lines.groupBy("line_hash").agg(
                countDistinct("doc_id").alias("docs")
            )
            pending_counts = counts.join(
                self.frequent().hint("merge"), "line_hash", "left_anti"
            )
            self._write(IndexRun(0, batch_id, batch_id, num_buckets), pending_counts)
        self.compact()

    def compact(self) -> None:
        """Merge the runs of each full level into a single run at the next level."""
        while runs := self.runs():
            level_runs = [run for run in runs if run.level == runs[-1].level]
            if len(level_runs) < self.fanout:
                return
            compacted_run = level_runs[0]._replace(
                level=level_runs[0].level + 1, last_batch=level_runs[-1].last_batch
            )
            self._write(compacted_run, self._merged(level_runs))

    def _merged(self, runs: list[IndexRun]) -> DataFrame:
        if not runs:
            return self.spark.sql("SELECT X'' AS line_hash, 0L AS docs WHERE false")
        return self._read(runs).groupBy("line_hash").agg(F.sum("docs").alias("docs"))

    # Spark only supports bucketing for catalog tables, so runs are registered temporarily for each read or write.

    def _write(self, run: IndexRun, counts: DataFrame) -> None:
        table = generate_unique_name("line_run")
        writer = counts.repartition(run.buckets, "line_hash").write.bucketBy(
            run.buckets, "line_hash"
        )
        with shuffle_cleanup(self.spark):
            writer.sortBy("line_hash").saveAsTable(
                table, "parquet", "overwrite", path=f"{self.folder}/{run.name}"
            )
        self.spark.sql(f"DROP TABLE {table}")

    def _read(self, runs: list[IndexRun]) -> DataFrame:
        """Read the runs in one scan. Spark 4.1 treats a union of bucketed scans as bucketed but does not merge it."""
        table = generate_unique_name("line_run")
        run_names = ",".join(run.name for run in runs)
        self.spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet "
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {runs[0].buckets} BUCKETS LOCATION :runs",
            {"runs": f"{self.folder}/{{{run_names}}}"},
        )
        df = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        return df


def find_frequent_lines(
    texts: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 4
) -> DataFrame:
    """Return documents with frequent lines, listing the line numbers in `dropped`. Expects one row per doc_id."""
    spark = texts.sparkSession
    batched_lines = line_hashes(texts, min_chars).withColumn(
        "batch", pmod(F.hash("doc_id"), lit(batches))
    )
    lines = materialize(batched_lines, "line_hashes", "batch")
    index = LineIndex(
        spark,
        generate_scratch_path(spark, "line_index"),
        min_docs,
        expected_lines=lines.count(),
    )
    for batch_id in range(batches):
        index.add(batch_id, lines.filter(col("batch") == batch_id))
    return (
        lookup_join(lines, index.frequent(), ["line_hash"])
        .groupBy("doc_id")
        .agg(collect_list("line").alias("dropped"))
    )


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at `line_numbers` from `text`. If `line_numbers` is null, return the text unchanged."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(line_numbers.isNull(), text).otherwise(
        evaluate_once(split(text, "\n"), join_remaining_lines)
    )


def drop_frequent_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 4
) -> DataFrame:
    """Remove every line whose normalized form appears in at least `min_docs` of `docs` (doc_id, text).

    Returns each document's remaining `text`, original `n_lines` and `n_dropped`. Null or empty text
    counts as one empty line. Each line is counted once per document, and lines shorter than
    `min_chars` after trimming are retained. Long texts are not truncated.

    Rows with a null doc_id are ignored, duplicate IDs resolve to the maximum text, and no other columns
    are read. Empty input returns no rows. `batches` sets how many batches are used to build a new
    index and does not affect the result.
    """
    texts = select_texts(docs)
    return texts.join(
        find_frequent_lines(texts, min_docs, min_chars, batches), "doc_id", "left"
    ).select(
        "doc_id",
        remove_lines(col("text"), col("dropped")).alias("text"),
        size(split("text", "\n")).cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
    )
