"""Pack document pieces into training sequences.

Only the length histogram is collected to the driver. `patterns` turns it into a packing plan with
numbered slots for each length, and each piece is assigned a slot by its rank within that length.
"""

from collections import Counter
from collections.abc import Iterator
from math import ceil, isqrt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from taplake.llm.patterns import PackingPlan, plan_packing
from taplake.llm.tables import materialize
from taplake.runtime import create_small_df

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, each long, first_sequence long, first_offset long"


def _iter_slots(plan: PackingPlan) -> Iterator[tuple]:
    """Yield a `_SLOT_SCHEMA` row per pattern and length, with the range of piece ranks assigned to it."""
    next_rank, first_sequence = Counter(), 0
    for pattern, count in plan:
        offset = 0
        for length, per_sequence in pattern:
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * count, per_sequence, first_sequence, offset
            next_rank[length] += per_sequence * count
            offset += per_sequence * length
        first_sequence += count


def _rank_within_length(pieces_df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based `rank` within each length. Frequent lengths are salted into groups to avoid skew."""
    group_size = max(isqrt(int(histogram.sum())), 64)
    num_groups = from_json(
        lit(str([max(ceil(count / group_size), 1) for count in histogram])),
        "array<long>",
    )
    salted_df = pieces_df.withColumn(
        "group",
        pmod(xxhash64("doc_id", "piece"), num_groups[col("length").cast("int")]),
    )
    group_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - col("count")
    offsets_df = (
        salted_df.groupBy("length", "group")
        .count()
        .select("length", "group", group_offset.alias("before"))
    )
    rank_in_group = (
        row_number().over(
            Window.partitionBy("length", "group").orderBy("doc_id", "piece")
        )
        - 1
    )
    ranked_df = salted_df.withColumn("within", rank_in_group).join(
        offsets_df, ["length", "group"]
    )
    return ranked_df.withColumn("rank", col("before") + col("within"))


def pack_pieces(pieces_df: DataFrame, capacity: int = 1024) -> DataFrame:
    """Bin-pack `pieces_df` (doc_id, piece, length, ...) into sequences of at most `capacity` tokens.

    Adds a zero-based `sequence_id` and an `offset` that leaves no gaps from 0, replacing any existing
    columns with those names. All other columns are preserved. Every row is packed, including
    duplicates, and ties on length are broken using doc_id and piece. The number of sequences is not
    guaranteed to be minimal. Raises ValueError if a length is null or outside 1 to `capacity`.
    """
    spark = pieces_df.sparkSession
    passthrough_cols = [
        name for name in pieces_df.columns if name not in ("sequence_id", "offset")
    ]
    materialized_df = materialize(
        pieces_df.select(struct(*passthrough_cols).alias("row")), "pieces"
    )
    keyed_df = materialized_df.select(
        "row", "row.doc_id", "row.piece", col("row.length").cast("long").alias("length")
    )

    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        keyed_df.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    ):
        if length is None:
            raise ValueError(f"{count} pieces have no length between 1 and {capacity}")
        histogram[length] = count

    # Safe to broadcast: the plan has only a few patterns per length, regardless of the number of pieces.
    slots_df = broadcast(
        create_small_df(
            spark,
            _iter_slots(plan_packing(histogram)),
            StructType.fromDDL(_SLOT_SCHEMA),
        )
    )
    assigned_df = (
        _rank_within_length(keyed_df, histogram)
        .join(slots_df, "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    return assigned_df.select(
        "row.*",
        expr("first_sequence + (rank - first_rank) DIV each").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % each * length").alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated `token_ids` and its pieces' `doc_ids` and `lengths` in order."""
    sorted_parts = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            aggregate(
                "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
        )
    )
