"""Exact top-k inner product search with pivot-based pruning (LAESA: Micó, Oncina and Vidal, 1994).

Each vector is stored with its distances to a set of pivots. By the triangle inequality, the distance
between a query and a vector is at least the largest difference between their distances to a pivot.
Since 2 q.x = |q|^2 + |x|^2 - |q - x|^2, this gives an upper bound on their score.

The table is partitioned into cells by nearest pivot, and a cell's distance range bounds all its rows.
Each query first searches one block of its most promising cell. The k-th best score there becomes its
minimum score (`floor`), and the query is then routed only to cells whose upper bound reaches it. Within
a block, rows are scored in descending order of upper bound until no remaining row can enter a top k.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from taplake.llm.batches import Rows, map_groups, map_rows
from taplake.llm.tables import deduplicate_by_key, materialize

PIVOTS = 32
PIVOT_SAMPLE = 1024
PIVOT_WIDTH = 2048
ROWS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 4096
COMPONENTS_PER_ROW = 256
_ROWS_PER_PASS = 128
_LONG = np.iinfo(np.int64)
_TABLE = "vec_id long, vector binary, square double, distances array<double>, cell int"


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize (vec_id, embedding) rows to `vec_id` and an integer `vector` of floor(scale * x).

    Null vectors and vectors with a null or non-finite component are dropped, and components are clamped
    to the long range. Rows with a null id are ignored, duplicate ids keep the greatest embedding, and
    no other column is read.
    """
    typed_df = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vector = transform("embedding", lambda x: floor(x * scale)).alias("vector")
    return (
        deduplicate_by_key(typed_df, "vec_id", "embedding")
        .filter(is_finite)
        .select("vec_id", vector)
    )


def _to_padded_matrix(vectors: Sequence[Sequence[int]], width: int) -> np.ndarray:
    """Stack vectors into a matrix, truncating or zero-padding each to `width` components."""
    matrix = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector[:width]
    return matrix


def _iter_batches(rows: Rows) -> Iterator[list[tuple]]:
    return iter(lambda: list(islice(rows, _ROWS_PER_PASS)), [])


def choose_pivots(
    vectors_df: DataFrame, count: int = PIVOTS, sample_size: int = PIVOT_SAMPLE
) -> np.ndarray:
    """Select pivots by farthest-first traversal of `sample_size` sampled rows. Pivots affect speed, not results."""
    sample_rows = (
        vectors_df.select("vec_id", F.slice("vector", 1, PIVOT_WIDTH))
        .orderBy(xxhash64("vec_id"))
        .take(sample_size)
    )
    sample = [vector for _, vector in sample_rows] or [[]]
    points = _to_padded_matrix(sample, int(np.median(list(map(len, sample))))).astype(
        float
    )
    pivot_indices = []
    min_distances = np.full(len(points), np.inf)
    for _ in range(min(count, len(points))):
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - points[pivot_indices[-1]], axis=1)
        )
    return points[pivot_indices]


def pivot_table(vectors_df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Return each vector as bytes with its squared norm (`square`), pivot `distances` and nearest pivot (`cell`)."""

    def compute_pivot_distances(rows: Rows) -> Rows:
        for batch in _iter_batches(rows):
            ids, points = [row[0] for row in batch], [
                np.array(row[1], np.int64) for row in batch
            ]
            heads = _to_padded_matrix(points, pivots.shape[1]).astype(float)
            tail_sq_norms = np.array(
                [
                    np.square(point[pivots.shape[1] :], dtype=float).sum()
                    for point in points
                ]
            )
            distances = np.sqrt(
                [
                    np.square(heads - pivot).sum(axis=1) + tail_sq_norms
                    for pivot in pivots
                ]
            ).T
            derived_cols = (
                np.square(heads).sum(axis=1) + tail_sq_norms,
                distances,
                distances.argmin(axis=1),
            )
            yield from zip(
                ids,
                map(np.ndarray.tobytes, points),
                *map(np.ndarray.tolist, derived_cols),
            )

    return map_rows(
        vectors_df.select("vec_id", "vector"), compute_pivot_distances, _TABLE
    )


@dataclass(frozen=True)
class PivotBounds:
    """Bounds per row or cell: the maximum squared norm and the minimum and maximum distance to each pivot."""

    squares: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    def caps(
        self, query_sq_norms: np.ndarray, query_distances: np.ndarray
    ) -> np.ndarray:
        """Return score upper bounds per query and row or cell. The tolerance far exceeds any rounding error."""
        distance_bounds = np.zeros((len(query_sq_norms), len(self.squares)))
        for query_dist, min_dist, max_dist in zip(
            query_distances.T[:, :, None], self.nearest.T, self.farthest.T
        ):
            np.maximum(
                distance_bounds, query_dist - max_dist * (1 + 1e-9), out=distance_bounds
            )
            np.maximum(
                distance_bounds, min_dist - query_dist * (1 + 1e-9), out=distance_bounds
            )
        score_bounds = (
            (query_sq_norms[:, None] + self.squares) * (1 + 1e-6) - distance_bounds**2
        ) / 2
        return np.clip(
            score_bounds,
            _LONG.min,
            np.sqrt(np.outer(query_sq_norms, self.squares)) * (1 + 1e-6),
        )


class Block:
    """In-memory block of the pivot table. Vector components beyond `width` are stored separately in `tails`."""

    def __init__(self, rows: Sequence[tuple], width: int):
        ids, vector_bytes, sq_norms, distances, *_ = zip(*rows)
        vectors = [np.frombuffer(vector, np.int64) for vector in vector_bytes]
        self.ids = np.array(ids)
        self.squares = np.array(sq_norms)
        self.distances = np.array(distances)
        self.heads = _to_padded_matrix(vectors, width)
        self.tails = {
            i: vector[width:].astype(object)
            for i, vector in enumerate(vectors)
            if len(vector) > width
        }
        self.scored = 0

    def _scores(
        self, row_indices: np.ndarray, queries: "Block", query_indices: np.ndarray
    ) -> np.ndarray:
        self.scored += len(row_indices) * len(query_indices)
        if self.squares.max() * queries.squares.max() < 2.0**104 and not (
            self.tails and queries.tails
        ):
            return (
                queries.heads[query_indices].astype(float)
                @ self.heads[row_indices].T.astype(float)
            ).astype(np.int64)
        exact_scores = queries.heads[query_indices].astype(object) @ self.heads[
            row_indices
        ].T.astype(object)
        with_tails = [
            np.flatnonzero(np.isin(idx, list(block.tails)))
            for idx, block in ((query_indices, queries), (row_indices, self))
        ]
        for query, row in product(*with_tails):
            query_tail = queries.tails[query_indices[query]]
            row_tail = self.tails[row_indices[row]]
            exact_scores[query, row] += (
                query_tail[: len(row_tail)] @ row_tail[: len(query_tail)]
            )
        return np.clip(exact_scores, _LONG.min, _LONG.max).astype(np.int64)

    def top(
        self, queries: "Block", min_scores: np.ndarray, k: int
    ) -> Iterator[tuple[int, int, int]]:
        """Return (query_id, vec_id, score) for each query's top `k` rows that reach its minimum score.

        Self-matches are excluded.
        """
        upper_bounds = PivotBounds(self.squares, self.distances, self.distances).caps(
            queries.squares, queries.distances
        )
        min_scores = min_scores.copy()
        pending = np.argsort(-upper_bounds.max(axis=0))
        top_k = np.empty((3, 0), np.int64)
        batch_size = 4 * k
        while len(
            pending := pending[
                (upper_bounds[:, pending] >= min_scores[:, None]).any(axis=0)
            ]
        ):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            active = np.flatnonzero(
                (upper_bounds[:, batch] >= min_scores[:, None]).any(axis=1)
            )
            scores = self._scores(batch, queries, active)
            query, row = np.nonzero(
                (scores >= min_scores[active, None])
                & (queries.ids[active, None] != self.ids[batch])
            )
            top_k = np.hstack(
                [top_k, [active[query], self.ids[batch[row]], scores[query, row]]]
            )
            top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
            ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
            min_scores[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
            top_k = top_k[:, ranks < k]
        return zip(queries.ids[top_k[0]].tolist(), *top_k[1:].tolist())


def _blocks(rows_per_block: int) -> Column:
    """Return an aggregate expression for the number of blocks needed. A long vector counts as multiple rows."""
    return ceil(
        F.sum(greatest(length("vector") / (8 * COMPONENTS_PER_ROW), lit(1)))
        / rows_per_block
    )


def _summarize_cells(
    index_df: DataFrame, num_pivots: int, rows_per_block: int
) -> tuple[dict[int, int], PivotBounds]:
    """Collect the block count and bounds of each non-empty cell. There is at most one cell per pivot."""
    min_max_cols = [
        array(*[agg_fn(col("distances")[i]) for i in range(num_pivots)])
        for agg_fn in (F.min, F.max)
    ]
    cell_stats = (
        index_df.groupBy("cell")
        .agg(_blocks(rows_per_block), F.max("square"), *min_max_cols)
        .collect()
    )
    return dict(row[:2] for row in cell_stats), PivotBounds(
        *(np.array([row[i] for row in cell_stats]) for i in (2, 3, 4))
    )


def _routed(
    queries_df: DataFrame, cells: list[int], cell_bounds: PivotBounds, best_only: bool
) -> DataFrame:
    """Route each query to every `cell` whose upper bound reaches its `floor`, or to its best cell if `best_only`."""

    def route_queries(rows: Rows) -> Rows:
        for batch in _iter_batches(rows):
            _, _, sq_norms, distances, min_scores = zip(*batch)
            upper_bounds = cell_bounds.caps(np.array(sq_norms), np.array(distances))
            is_candidate = upper_bounds >= np.array(min_scores)[:, None]
            for query, cell in (
                enumerate(upper_bounds.argmax(axis=1))
                if best_only and cells
                else zip(*np.nonzero(is_candidate))
            ):
                yield *batch[query][:4], cells[cell], min_scores[query]

    return map_rows(
        queries_df.select("vec_id", "vector", "square", "distances", "floor"),
        route_queries,
        f"{_TABLE}, floor long",
    )


def _build_tiles(
    index_df: DataFrame, routed_df: DataFrame, row_blocks: dict[int, int]
) -> DataFrame:
    """Replicate rows and queries to pair each row block of a cell with each query block routed to that cell."""
    query_blocks = dict(
        routed_df.groupBy("cell").agg(_blocks(QUERIES_PER_BLOCK)).collect()
    )
    block_counts = {
        name: lit(
            [blocks.get(cell, 1) for cell in range(max(row_blocks, default=0) + 1)]
        )[col("cell")]
        for name, blocks in (("row_block", row_blocks), ("query_block", query_blocks))
    }

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted_df = df.withColumn(
            salt_col, pmod(xxhash64("vec_id"), block_counts[salt_col]).cast("int")
        )
        return salted_df.withColumn(
            replica_col, explode(sequence(lit(0), block_counts[replica_col] - 1))
        )

    candidates_df = salt_and_replicate(
        index_df.filter(col("cell").isin(list(query_blocks))),
        "row_block",
        "query_block",
    )
    return salt_and_replicate(routed_df, "query_block", "row_block").unionByName(
        candidates_df, allowMissingColumns=True
    )


def _winners(tiles: DataFrame, width: int, k: int) -> DataFrame:
    def search_tile(_: tuple, records: list[tuple]) -> Rows:
        rows, queries = (
            [record for record in records if (record[4] is None) == is_index_row]
            for is_index_row in (True, False)
        )
        if rows and queries:
            block = Block(rows, width)
            # Batch queries by nearest pivot, since they tend to share candidate rows.
            for batch in _iter_batches(
                iter(sorted(queries, key=lambda query: query[3].index(min(query[3]))))
            ):
                yield from block.top(
                    Block(batch, width), np.array([query[4] for query in batch]), k
                )

    matches_df = map_groups(
        tiles,
        ["cell", "row_block", "query_block"],
        search_tile,
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def search_top_k(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    rows_per_block: int = ROWS_PER_BLOCK,
    num_pivots: int = PIVOTS,
) -> DataFrame:
    """Find the `k` vectors with the highest inner product for each query. Both inputs must come from `quantize`.

    Returns query_id, rank (one-based), vec_id and score. Rows with the query's own id are excluded,
    and ties are broken by the smaller vec_id. With fewer than `k` candidates all are returned, so an
    empty table yields no rows. Vectors are never truncated; shorter ones are zero-padded. Scores are
    clamped to the long range. Using more pivots creates more cells but never changes the result.
    """
    pivots = choose_pivots(vectors_df, num_pivots)
    index_df = materialize(pivot_table(vectors_df, pivots), "pivot_table")
    query_index_df = materialize(pivot_table(queries_df, pivots), "queries")
    row_blocks, cell_bounds = _summarize_cells(index_df, len(pivots), rows_per_block)

    def search(
        candidates_df: DataFrame,
        block_counts: dict[int, int],
        thresholded_df: DataFrame,
        best_only: bool,
    ) -> DataFrame:
        routed_df = materialize(
            _routed(thresholded_df, list(row_blocks), cell_bounds, best_only),
            "cell_visits",
        )
        return _winners(
            _build_tiles(candidates_df, routed_df, block_counts), pivots.shape[1], k
        )

    min_long = lit(int(_LONG.min))
    cell_block_count = lit([row_blocks.get(cell, 1) for cell in range(len(pivots))])[
        col("cell")
    ]
    first_blocks_df = index_df.filter(pmod(xxhash64("vec_id"), cell_block_count) == 0)
    seed_matches_df = search(
        first_blocks_df,
        dict.fromkeys(row_blocks, 1),
        query_index_df.withColumn("floor", min_long),
        best_only=True,
    )
    min_scores_df = seed_matches_df.filter(col("rank") == k).select(
        col("query_id").alias("vec_id"), "score"
    )
    thresholded_df = query_index_df.join(min_scores_df, "vec_id", "left").withColumn(
        "floor", coalesce("score", min_long)
    )
    return search(index_df, row_blocks, thresholded_df, best_only=False)
