from itertools import combinations

import pytest

from taplake.llm import minhash, tables
from taplake.llm.minhash import MinHashConfig, find_near_duplicates
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, documents, mutate_text, prose


def brute_force(texts, shingle_size, threshold_percent):
    doc_words = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in doc_words
    ]
    labels = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if shingles[left] and 100 * len(
            shingles[left] & shingles[right]
        ) >= threshold_percent * len(shingles[left] | shingles[right]):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = [min_label if label == max_label else label for label in labels]
    return {
        doc_id: {
            "n_shingles": len(shingles[doc_id]),
            "component_id": label,
            "kept": doc_id == label,
        }
        for doc_id, label in enumerate(labels)
    }


def make_near_duplicates():
    """Generate near-duplicates with many pairs on either side of the threshold, plus a chain of successive edits."""
    texts = [
        mutate_text(prose(seed, 150), i % 7, 100 * seed + i)
        for seed in range(3)
        for i in range(45)
    ]
    for step in range(12):
        texts.append(mutate_text(texts[-1], 2, 1000 + step))
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a\tB",
        *texts,
        prose(9, 20_000),
        mutate_text(prose(9, 20_000), 20, 1),
    ]


@pytest.mark.parametrize(
    ("width", "percent", "docs_per_block", "broadcast_ids"),
    [(5, 80, 256, 10**6), (3, 85, 2, 0)],
)
def test_components_match_brute_force(
    spark, monkeypatch, width, percent, docs_per_block, broadcast_ids
):
    monkeypatch.setattr(tables, "BROADCAST_IDS", broadcast_ids)
    texts = make_near_duplicates()
    result_df = find_near_duplicates(
        documents(spark, texts), MinHashConfig(width, percent / 100), docs_per_block
    )
    assert index_by_id(result_df) == brute_force(texts, width, percent)


def test_links_pair_at_threshold_but_not_below(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words), " ".join(words[:85]), " ".join(words[16:])]
    result = index_by_id(
        find_near_duplicates(documents(spark, texts), MinHashConfig(1, 0.85))
    )
    assert [result[doc_id]["component_id"] for doc_id in range(3)] == [0, 0, 2]


@pytest.fixture
def tile_rows(monkeypatch):
    row_counts, original_link = [], minhash._link

    def counting_link(candidates, tiles, *args):
        row_counts.append(tiles.count())
        return original_link(candidates, tiles, *args)

    monkeypatch.setattr(minhash, "_link", counting_link)
    return row_counts


def test_tile_rows_scale_linearly_for_templated_texts_without_missing_matches(
    spark, tile_rows
):
    templated = [f"{prose(1, 250)} {prose(1000 + i, 40)}" for i in range(400)]
    texts = [
        *templated,
        *[mutate_text(templated[i], i % 8, i) for i in range(200)],
        prose(1, 200),
    ]
    result_df = find_near_duplicates(
        documents(spark, texts), MinHashConfig(3, 0.85), docs_per_block=8
    )
    assert index_by_id(result_df) == brute_force(texts, 3, 85)
    assert sum(tile_rows) < 2 * len(texts)


def test_tile_rows_scale_linearly_for_large_near_duplicate_cluster(spark, tile_rows):
    texts = [f"{prose(1, 300)} tail{i}" for i in range(1200)]
    result_df = find_near_duplicates(documents(spark, texts), docs_per_block=16)
    assert {row["component_id"] for row in index_by_id(result_df).values()} == {0}
    assert sum(tile_rows) < 4 * len(texts)


def test_min_collisions_is_derived_from_miss_rate():
    assert MinHashConfig(3, 0.85).min_collisions == 39
    assert MinHashConfig(3, 0.85, miss_rate=1e-3).min_collisions > 39
    assert MinHashConfig(3, 1.0).min_collisions == 64
