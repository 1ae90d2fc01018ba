"""Apply Python functions to rows and groups through Arrow, with bounded memory use."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_SLICE = 256
BYTES_PER_BATCH = 4 << 20

Rows = Iterator[tuple]


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Rows:
    for batch in batches:
        for offset in range(0, batch.num_rows, ROWS_PER_SLICE):
            yield from zip(
                *[
                    column.to_pylist()
                    for column in batch.slice(offset, ROWS_PER_SLICE).columns
                ]
            )


def _rows_to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
        schema,
    )


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, estimated_bytes = [], 0
    for row in rows:
        buffer.append(row)
        estimated_bytes += 256 + sum(
            len(value) for value in row if hasattr(value, "__len__")
        )
        if estimated_bytes >= BYTES_PER_BATCH:
            yield _rows_to_batch(buffer, schema)
            buffer, estimated_bytes = [], 0
    if buffer:
        yield _rows_to_batch(buffer, schema)


def map_rows(
    rows: DataFrame, func: Callable[[Rows], Iterable[tuple]], columns: str
) -> DataFrame:
    """Apply `func` to each partition's iterator of row tuples. `columns` is the output schema as a DDL string."""
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)
    return rows.mapInArrow(
        lambda batches: _batches(func(_batches_to_rows(batches)), arrow_schema), schema
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, list[tuple]], Iterable[tuple]],
    columns: str,
) -> DataFrame:
    """Call `func` with each group's key and non-key columns. The caller must ensure each group fits in memory.

    Many groups share an Arrow batch, which makes this much cheaper than `applyInArrow` for small groups.
    """
    num_keys = len(keys)

    def apply_to_groups(partition_rows: Rows) -> Rows:
        for key, group in groupby(partition_rows, lambda row: row[:num_keys]):
            yield from func(key, [row[num_keys:] for row in group])

    keys_first = rows.select(
        *keys, *[name for name in rows.columns if name not in keys]
    )
    return map_rows(
        keys_first.repartition(*keys).sortWithinPartitions(*keys),
        apply_to_groups,
        columns,
    )
