import random
import re

import pytest

from taplake.llm import decontamination
from taplake.llm.decontamination import find_benchmark_overlap
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, documents, prose, table


def brute_force(text, items, window_words):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (key, tokenize(text))
        for key, text in items
        if key is not None and tokenize(text)
    ):
        size = min(len(item_words), window_words)
        windows = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        }
        for i in range(len(words)):
            if tuple(words[i : i + size]) in windows:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return {
        "n_words": len(words),
        "hit_words": sorted(hit_positions),
        "item_ids": sorted(matched_ids),
    }


@pytest.mark.parametrize("sieve_slots", [decontamination.SIEVE_SLOTS, 2])
def test_finds_all_overlaps_regardless_of_prefilter_size(
    spark, monkeypatch, sieve_slots
):
    monkeypatch.setattr(decontamination, "SIEVE_SLOTS", sieve_slots)
    rng = random.Random(2)

    def random_text(n_words):
        return " ".join(rng.choices(["a", "B", "c,", "é"], k=n_words))

    items = [(i % 9, random_text(2 + i)) for i in range(12)]
    items += [items[3], (20, "X"), (21, None), (22, "?!"), (None, "a")]
    texts = [*EDGE_CASE_TEXTS, *[random_text(rng.randrange(60)) for _ in range(50)]]
    result_df = find_benchmark_overlap(
        documents(spark, texts), table(spark, "benchmark", items), window_words=5
    )
    assert index_by_id(result_df) == {
        doc_id: brute_force(text, items, 5) for doc_id, text in enumerate(texts)
    }


def test_ignores_nine_word_overlap_and_finds_ten_words_at_end_of_long_text(spark):
    item_words = prose(1, 30).split()
    texts = [
        " ".join(item_words[5:14]),
        f"{prose(2, 60_000)} {' '.join(item_words[5:15])}",
    ]
    result = index_by_id(
        find_benchmark_overlap(
            documents(spark, texts),
            table(spark, "benchmark", [(7, " ".join(item_words))]),
        )
    )
    assert (result[0]["hit_words"], result[1]["hit_words"]) == (
        [],
        list(range(60_000, 60_010)),
    )


def test_handles_ngram_repeated_across_many_items_and_documents(spark):
    shared_ngram = prose(1, 10)
    items = [
        (item_id, f"{shared_ngram} {prose(100 + item_id, 5)}") for item_id in range(300)
    ]
    texts = [
        f"{shared_ngram} | " * 400,
        *[f"{prose(seed, 20)} {shared_ngram}" for seed in range(500, 540)],
    ]
    result_df = find_benchmark_overlap(
        documents(spark, texts), table(spark, "benchmark", items)
    )
    assert index_by_id(result_df) == {
        doc_id: brute_force(text, items, 10) for doc_id, text in enumerate(texts)
    }


def test_empty_benchmark_returns_no_matches(spark):
    result_df = find_benchmark_overlap(
        documents(spark, ["a b"]), table(spark, "benchmark", [])
    )
    assert index_by_id(result_df) == {
        0: {"n_words": 2, "hit_words": [], "item_ids": []}
    }
