"""Helpers for reading corpus tables and materializing intermediate results to shared storage."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from taplake.runtime import generate_scratch_path

BROADCAST_IDS = 2_000_000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `pages` or `embeddings`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null `key` and keep the row with the greatest `content` for each key.

    Keys are checked for duplicates first, to avoid shuffling the content when they are already unique.
    Input with too few partitions to keep the cores busy, such as a single small file, is repartitioned.
    """
    df = df.filter(col(key).isNotNull())
    key_partitions = df.select(col(key).alias("id"), spark_partition_id().alias("part"))
    key_stats = key_partitions.groupBy("id").agg(
        count("*").alias("rows"), F.min("part").alias("part")
    )
    max_rows_per_key, num_partitions = key_stats.agg(
        F.max("rows"), approx_count_distinct("part")
    ).first()
    if (max_rows_per_key or 0) > 1:
        max_row = max_by(struct("*"), struct(content)).alias("row")
        return df.groupBy(col(key).alias("id")).agg(max_row).select("row.*")
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if 2 * num_partitions < parallelism else df


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, deduplicated by ID, with null text replaced by an empty string."""
    return deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"))
    )


def select_utf8_texts(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, with its text as UTF-8 bytes in `content`."""
    return select_texts(docs).select(
        "doc_id", col("text").cast("binary").alias("content")
    )


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return crc32(col(doc_id).cast("string")) % 5 == 0


def select_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return a `label` of 0 or 1 per `doc_id`. Other values are ignored, and conflicting labels resolve to 1."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(
        F.max(col(label_col).cast("int")).alias("label")
    )


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized ID table of at most BROADCAST_IDS rows. Larger ones use a shuffle join."""
    return broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def filter_by_doc_ids(
    df: DataFrame, docs: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Filter `df` by the IDs in the materialized `docs`. Small ID sets are broadcast to avoid shuffling wide rows."""
    return df.join(broadcast_if_small(docs.select("doc_id")), "doc_id", how)


@contextmanager
def with_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files after each write in this context instead of waiting for garbage collection."""
    return with_setting(spark, _SHUFFLE_CLEANUP, "true")


def materialize(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write `df` to a new Parquet table in shared scratch storage and read it back, so it is computed only once."""
    spark = df.sparkSession
    path = generate_scratch_path(spark, label)
    with shuffle_cleanup(spark):
        df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
