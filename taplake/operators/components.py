"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration assigns new random ranks, maps every node to the lowest-ranked node it is known to be
connected to (its leader), and contracts the graph onto the leaders. The graph shrinks by a constant
factor per iteration in expectation, so even long chains converge in a logarithmic number of
iterations. To speed this up, each task first merges the components within its own partition.
"""

from collections.abc import Iterator
from itertools import count
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from taplake.operators.joins import lookup_join
from taplake.runtime import materialize

EDGES_PER_MERGE = 1_000_000


def _merge(edges: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Map each node in `edges` to the lowest-ranked node in its local component."""
    codes, nodes = pd.factorize(np.concatenate([edges["a"], edges["b"]]))
    ranks = pd.util.hash_array(nodes, hash_key=f"{seed:016d}").view(np.int64)
    by_rank = np.argsort(ranks)
    a, b = np.split(np.argsort(by_rank)[codes], 2)
    leader = np.arange(len(nodes))
    while not np.array_equal(leader[a], leader[b]):
        np.minimum.at(
            leader, np.maximum(leader[a], leader[b]), np.minimum(leader[a], leader[b])
        )
        while not np.array_equal(leader, leader[leader]):
            leader = leader[leader]
    return pd.DataFrame(
        {
            "node": nodes[by_rank],
            "leader": nodes[by_rank[leader]],
            "rank": ranks[by_rank[leader]],
        }
    )


def _select_leaders(edges: DataFrame, seed: int, edges_per_merge: int) -> DataFrame:
    def merge_in_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pd.concat([buffer, batch])
            while len(buffer) >= edges_per_merge:
                yield _merge(buffer[:edges_per_merge], seed)
                buffer = buffer[edges_per_merge:]
        if buffer is not None and len(buffer):
            yield _merge(buffer, seed)

    candidates = edges.mapInPandas(
        merge_in_chunks, "node string, leader string, rank long"
    )
    return candidates.groupBy("node").agg(min_by("leader", "rank").alias("leader"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    ordered = edges.where(col("a") != col("b")).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(ordered.distinct())


def _follow(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its leader, leaving unmatched nodes unchanged."""
    lookup_df = leaders.select(
        col("node").alias(node_col), col("leader").alias("_leader")
    )
    return (
        lookup_join(df, lookup_df, [node_col], "left")
        .withColumn(node_col, coalesce("_leader", node_col))
        .drop("_leader")
    )


def connected_components(
    df: DataFrame,
    node_col: str,
    edges: DataFrame,
    edges_per_merge: int = EDGES_PER_MERGE,
) -> DataFrame:
    """Add a `component` label shared by rows whose `node_col` values are connected through `edges`.

    `edges` has string columns `a` and `b`. The label is one of the component's nodes.
    """
    leader_maps = []
    edges = _normalize_edges(edges)
    for seed in count():
        edge_count = edges.count()
        if edge_count:
            # Coalesce into larger partitions so that each task can merge more nodes locally.
            leader_maps.append(
                materialize(
                    _select_leaders(
                        edges.coalesce(ceil(edge_count / edges_per_merge)),
                        seed,
                        edges_per_merge,
                    )
                )
            )
        if edge_count <= edges_per_merge:
            break
        edges = _normalize_edges(
            _follow(_follow(edges, "a", leader_maps[-1]), "b", leader_maps[-1])
        )

    labelled = df.withColumn("component", col(node_col))
    if not leader_maps:
        return labelled
    # Compose the mappings in reverse order so that each join is only as large as that iteration's graph.
    labels = leader_maps.pop()
    while leader_maps:
        labels = materialize(_follow(leader_maps.pop(), "leader", labels))
    return _follow(labelled, "component", labels)


def label_components(
    df: DataFrame, member_col: str, label_col: str, size_col: str
) -> DataFrame:
    """Return each member with its component's smallest member (`label_col`) and size (`size_col`)."""
    component_stats = df.groupBy("component").agg(
        F.min(member_col).alias(label_col), F.count("*").alias(size_col)
    )
    return lookup_join(df, component_stats, ["component"]).select(
        member_col, label_col, size_col
    )
