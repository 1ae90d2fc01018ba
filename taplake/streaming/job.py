"""Shared query startup and checkpointing logic for streaming jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from taplake.runtime import is_local_mode

_WATERMARK_METADATA_KEY = "spark.watermarkDelayMs"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs that a query pins on its first start.

    State can outgrow the heap, so clusters use RocksDB. In local mode, having more state
    partitions than cores only adds overhead.
    """
    if is_local_mode(spark):
        defaults = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
    else:
        defaults = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER}
    unset_configs = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in unset_configs.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in unset_configs:
            spark.conf.unset(key)


def has_watermark(stream: DataFrame, time_column: str) -> bool:
    return _WATERMARK_METADATA_KEY in stream.schema[time_column].metadata


def deduplicate_by_id(stream: DataFrame, id_column: str, time_column: str) -> DataFrame:
    """Deduplicate a stream by integer ID, even if the duplicates have different timestamps.

    If `time_column` has a watermark, an ID is evicted from state once the watermark passes it.
    Streaming `dropDuplicates` shuffles all copies of a row to one task, so each task deduplicates locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_column], return_index=True)[1])

    locally_deduplicated = stream.mapInArrow(deduplicate_batches, stream.schema)
    if has_watermark(stream, time_column):
        return locally_deduplicated.dropDuplicatesWithinWatermark([id_column])
    return locally_deduplicated.dropDuplicates([id_column])


class StreamJob:
    """Base class for a streaming query that checkpoints under `root` and resumes from there on restart.

    Subclasses transform the stream in `_transform` and write each micro-batch in `_process`. An
    interrupted batch is retried with the same batch ID, so `_process` must be idempotent.

    Late data is never dropped by default. For jobs that keep IDs or pages in state, applying
    `withWatermark` to the input trades that guarantee for bounded state.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '1 minute'), or with `availableNow` if omitted."""
        writer = self._sink(
            self._transform(stream).writeStream.outputMode(self.output_mode)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _use_state_store_defaults(self.spark):
            return writer.option(
                "checkpointLocation", f"{self.root}/checkpoint"
            ).start()

    def drain(self, stream: DataFrame) -> Self:
        """Process all available data, then stop."""
        self.start(stream).awaitTermination()
        return self

    def _transform(self, stream: DataFrame) -> DataFrame:
        return stream

    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self._process)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError
