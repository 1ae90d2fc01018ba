import numpy as np
import pytest

from taplake.llm import pivot_search
from taplake.llm.pivot_search import Block, quantize, search_top_k
from tests.llm.corpus import table
from tests.support import rows


def run_search(spark, embeddings, **options):
    vectors = quantize(table(spark, "embeddings", embeddings))
    return sorted(
        rows(search_top_k(vectors, vectors.filter("vec_id % 10 = 0"), **options))
    )


@pytest.mark.parametrize("rows_per_block", [7, 4096])
def test_top_k_matches_brute_force_with_ties_broken_by_id(spark, rows_per_block):
    points = np.random.default_rng(6).integers(-3, 4, (300, 3)) / 4
    points[::3] = points[0]
    scores = (np.floor(1024 * points) @ np.floor(1024 * points).T).astype(int)
    expected = [
        (query_id, rank, vec_id, scores[query_id, vec_id])
        for query_id in range(0, 300, 10)
        for rank, vec_id in enumerate(
            sorted(
                set(range(300)) - {query_id},
                key=lambda vec_id: (-scores[query_id, vec_id], vec_id),
            )[:5],
            1,
        )
    ]
    embeddings = list(enumerate(points.tolist()))
    assert (
        run_search(
            spark,
            [*embeddings, embeddings[1], (None, [9.0])],
            k=5,
            rows_per_block=rows_per_block,
        )
        == expected
    )


def test_skips_invalid_vectors_and_clamps_scores_to_int64(spark):
    embeddings = [
        (0, [2.0**40]),
        (1, [2.0**40]),
        (2, [-1e38]),
        (3, [2.0**-10, 5]),
        (4, []),
    ]
    embeddings += [(10, [float("nan")]), (20, None)]
    assert run_search(spark, embeddings) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 3, 2**50),
        (0, 3, 4, 0),
        (0, 4, 2, -(2**63)),
    ]


def brute_force(points, k):
    scores = {
        query_id: points @ points[query_id] for query_id in range(0, len(points), 10)
    }
    rankings = {
        query_id: [
            vec_id
            for vec_id in np.argsort(-query_scores, kind="stable")
            if vec_id != query_id
        ]
        for query_id, query_scores in scores.items()
    }
    return [
        (query_id, rank, vec_id, scores[query_id][vec_id])
        for query_id in rankings
        for rank, vec_id in enumerate(rankings[query_id][:k], 1)
    ]


def test_high_dimensional_outliers_are_not_truncated(spark):
    rng = np.random.default_rng(8)
    dims = [200_000, 150_000, *[4] * 8, 100_000, *[4] * 19]
    points = np.array(
        [np.pad(rng.integers(-9, 9, dim), (0, dims[0] - dim)) for dim in dims]
    )
    embeddings = [
        (vec_id, (points[vec_id, :dim] / 1024).tolist())
        for vec_id, dim in enumerate(dims)
    ]
    assert run_search(spark, embeddings, k=30) == brute_force(points, 30)


def make_clusters():
    rng = np.random.default_rng(7)
    centroids = rng.integers(-1000, 1000, (20, 16))
    return centroids, np.repeat(centroids, 100, axis=0) + rng.integers(
        -20, 20, (2000, 16)
    )


def test_bounds_prune_most_rows_on_clustered_data():
    centroids, points = make_clusters()
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    rows = list(
        zip(
            range(2000),
            map(np.ndarray.tobytes, points),
            (points**2.0).sum(axis=1),
            distances,
        )
    )
    block = Block(rows, 16)
    top_ids = [
        vec_id
        for _, vec_id, _ in block.top(Block(rows[:1], 16), np.array([-(2**63)]), 10)
    ]
    assert (
        top_ids
        == (np.argsort(-(points[1:] @ points[0]), kind="stable")[:10] + 1).tolist()
    )
    assert block.scored < 400


def test_search_prunes_most_query_block_pairs_on_clustered_data(spark, monkeypatch):
    pair_counts = []
    original_winners = pivot_search._winners

    def counting_winners(tiles, *args):
        tile_counts_df = tiles.groupBy("cell", "row_block", "query_block").agg(
            {"*": "count", "floor": "count"}
        )
        pair_counts.extend(
            n_queries * (n_total - n_queries)
            for n_total, n_queries in rows(tile_counts_df, "count(1)", "count(floor)")
        )
        return original_winners(tiles, *args)

    monkeypatch.setattr(pivot_search, "_winners", counting_winners)
    monkeypatch.setattr(pivot_search, "QUERIES_PER_BLOCK", 4)
    _, points = make_clusters()
    points[1::10] = points[2::10]
    assert run_search(
        spark, enumerate((points / 1024).tolist()), k=5, rows_per_block=40
    ) == brute_force(points, 5)
    assert sum(pair_counts) < 0.2 * 200 * 2000
