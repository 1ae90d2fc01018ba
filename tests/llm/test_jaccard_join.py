import random

import numpy as np
import pytest

from taplake.llm import jaccard_join, tables
from taplake.llm.jaccard_join import Group, join_similar
from taplake.llm.shingles import Threshold
from tests.llm.corpus import index_by_id, documents, mutate_text, prose
from tests.llm.test_minhash import brute_force, make_near_duplicates


def expected_components(texts, shingle_size, threshold_percent):
    return {
        doc_id: dict(list(row.items())[:2])
        for doc_id, row in brute_force(texts, shingle_size, threshold_percent).items()
    }


def make_borderline_sets():
    """Generate short texts from small vocabularies so that many pairs are at or near the Jaccard threshold."""
    rng = random.Random(12)
    vocabs = [
        [f"w{vocab_id}x{i}" for i in range(size)]
        for vocab_id, size in enumerate([3, 8, 21, 24, 45, 50] * 6)
    ]
    return [
        " ".join(rng.sample(vocab, len(vocab) - rng.randint(0, 1 + len(vocab) // 4)))
        for vocab in vocabs * 7
    ]


@pytest.mark.parametrize(
    ("texts", "width", "percent", "per_group", "broadcast_ids"),
    [
        (make_near_duplicates(), 5, 80, 256, 10**6),
        (make_near_duplicates(), 4, 85, 3, 0),
        (make_borderline_sets(), 1, 85, 2, 10**6),
    ],
    ids=["few groups", "tiny groups", "borderline"],
)
def test_components_match_brute_force(
    spark, monkeypatch, texts, width, percent, per_group, broadcast_ids
):
    monkeypatch.setattr(tables, "BROADCAST_IDS", broadcast_ids)
    result_df = join_similar(documents(spark, texts), width, percent / 100, per_group)
    assert index_by_id(result_df) == expected_components(texts, width, percent)


def test_group_prunes_queries_with_insufficient_union_overlap():
    def make_group(*token_sets):
        return Group.of(
            [
                (min(tokens) + len(tokens), len(tokens), np.array(tokens))
                for tokens in token_sets
            ]
        )

    target_group = make_group(range(0, 20), range(20, 40))
    threshold = Threshold.of(0.85)
    queries = make_group(
        range(0, 17), range(0, 16), range(10, 30), range(24, 44), range(90, 99)
    )
    assert [query for query, _ in target_group.qualifying(queries, threshold)] == [0, 2]
    assert list(target_group.links(queries, threshold)) == [(17, 20)]


def test_group_probes_scale_linearly_for_near_duplicates_variants_and_templated_texts(
    spark, monkeypatch
):
    probe_counts = []
    original_links = jaccard_join._links
    monkeypatch.setattr(
        jaccard_join,
        "_links",
        lambda *args: probe_counts.append(args[2].count()) or original_links(*args),
    )
    near_duplicates = [f"{prose(1, 300)} tail{i}" for i in range(600)]
    variants = [mutate_text(prose(2, 300), 5 * (i > 0), i) for i in range(600)]
    templated = [f"{prose(3, 250)} {prose(1000 + i, 40)}" for i in range(600)]
    result = index_by_id(
        join_similar(
            documents(spark, near_duplicates + variants + templated),
            4,
            0.85,
            docs_per_group=8,
        )
    )
    assert [result[doc_id]["component_id"] for doc_id in range(1800)] == [0] * 600 + [
        600
    ] * 600 + [*range(1200, 1800)]
    assert sum(probe_counts) < 3 * 1800 / 8
