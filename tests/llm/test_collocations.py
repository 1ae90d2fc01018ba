import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from taplake.llm.automata import Automaton, NGrams, compose, union
from taplake.llm.collocations import mine_collocations, rank_collocations
from taplake.llm.ngram_counts import NGramCounts, count_ngrams, choose_balanced_fanout
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table
from tests.support import rows

PATHS = st.lists(
    st.lists(
        st.sampled_from([b"", b"a", b"a\0", b"b", b"\xff"]), min_size=1, max_size=4
    ).map(tuple)
)


def automaton(paths):
    return Automaton.from_bytes(Automaton.build(NGrams.of(paths)).to_bytes())


@settings(deadline=None)
@given(st.lists(PATHS, min_size=1, max_size=4))
def test_union_sums_weights(shards):
    assert dict(union(list(map(automaton, shards))).items()) == Counter(
        path for shard in shards for path in shard
    )


@settings(deadline=None)
@given(PATHS, PATHS)
def test_compose_multiplies_weights(left, right):
    expected = {
        path: count * right.count(path)
        for path, count in Counter(left).items()
        if path in right
    }
    assert dict(compose(automaton(left), automaton(right)).items()) == expected


@settings(deadline=None)
@given(PATHS.filter(len), PATHS.map(sorted))
def test_split_assigns_each_ngram_to_one_range(paths, bounds):
    partitions = [
        dict(union([Automaton.build(partition)]).items())
        for partition in NGrams.of(paths).split(bounds)
    ]
    range_ids = range(len(bounds) + 1)
    assert partitions == [
        Counter(path for path in paths if sum(bound <= path for bound in bounds) == i)
        for i in range_ids
    ]


@settings(deadline=None)
@given(PATHS)
def test_automaton_has_one_state_per_distinct_suffix_set(paths):
    prefixes = {path[:size] for path in paths for size in range(5)} | {()}
    suffix_sets = {
        tuple(
            sorted(
                path[len(prefix) :]
                for path in paths
                if path[: len(prefix)] == prefix != path
            )
        )
        for prefix in prefixes
    }
    assert len(automaton(paths).states) == len(suffix_sets)


def counted(docs, max_words):
    counts = Counter()
    for _, text, lang in docs:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            spans = (
                (start, start + size)
                for start in range(len(words))
                for size in range(max_words + 1)
            )
            counts.update(
                ("und" if lang is None else lang, *words[start:end])
                for start, end in spans
                if end <= len(words)
            )
    return counts


def brute_force(counts, min_count, top):
    candidates = {
        path: count
        for path, count in counts.items()
        if len(path) > 2 and count >= min_count
    }
    nested = {
        subphrase
        for (lang, *words), count in candidates.items()
        for size in range(2, len(words))
        for start in range(len(words) - size + 1)
        if 100 * count >= 50 * counts[subphrase := (lang, *words[start : start + size])]
    }
    collocations = []
    for lang, *words in candidates.keys() - nested:
        freq = counts[lang, *words]
        split_counts = [
            (counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        score, _, left, right = min(
            (10**6 * freq * freq // (pair[0] * pair[1]), k, *pair)
            for k, pair in enumerate(split_counts)
        )
        collocations.append(
            (lang, " ".join(words), freq, left, right, counts[lang,], score)
        )
    ranks = Counter()
    for lang, *rest in sorted(
        collocations, key=lambda row: (row[0], -row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= top:
            yield lang, ranks[lang], *rest


def make_corpus():
    rng = random.Random(11)
    words = [
        "New York",
        "new york city",
        "a",
        "A",
        "a\x01",
        "Ä",
        "ä",
        "～ x",
        "🍺 x",
        "ha ha ha",
        "x\xa0y",
        "q\0",
    ]
    separators = [*" " * 12, "  ", "\t", *".,;:!?\n\x0b\x0c\r"]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(size))
        for size in [*range(60), 5_000]
    ]
    return [
        (doc_id, text, ["en", None, "und", "", "x y"][doc_id % 5])
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, *texts])
    ]


@pytest.mark.parametrize(("max_words", "min_count", "top"), [(3, 10, 2000), (5, 2, 7)])
def test_collocations_match_brute_force(spark, max_words, min_count, top):
    docs = make_corpus()
    dirty_df = table(
        spark,
        "documents",
        [*docs, docs[-1], (docs[-2][0], None, "zz"), (None, "no id " * 20)],
    )
    actual = mine_collocations(dirty_df, max_words, min_count, top=top)
    assert sorted(rows(actual)) == list(
        brute_force(counted(docs, max_words), min_count, top)
    )


def test_fanout_is_balanced_across_partitioning_rounds():
    expected = {
        1: 2,
        243: 243,
        512: 512,
        513: 23,
        14_400: 120,
        512**2: 512,
        512**2 + 1: 65,
    }
    assert {
        num_ranges: choose_balanced_fanout(num_ranges, 512) for num_ranges in expected
    } == expected


@pytest.mark.parametrize("fanout", [3, 9])
def test_counts_match_reference_with_small_shards_and_multiple_unions(spark, fanout):
    docs = make_corpus()
    counts = count_ngrams(
        table(spark, "documents", docs), min_count=2, shard_bytes=1500, fanout=fanout
    )
    expected = {
        (lang, " ".join(words), count)
        for (lang, *words), count in counted(docs, 3).items()
        if count >= 2
    }
    assert len(counts.bounds.value) > 9 and sorted(rows(counts.phrases())) == sorted(
        expected
    )
    lookup_keys = [
        *[row[:2] for row in expected] * 2,
        ("en", "never seen"),
        ("zz", "a"),
        (None, "a"),
        ("en", None),
    ]
    assert sorted(
        rows(
            counts.look_up(
                spark.createDataFrame(lookup_keys, "lang string, phrase string")
            )
        )
    ) == sorted(expected)


def test_skewed_bigram_prefix_is_spread_across_ranges(spark):
    docs = [
        (
            doc_id,
            ". ".join(f"of the {word}" for word in prose(doc_id, 100).split()),
            "en",
        )
        for doc_id in range(100)
    ]
    counts = count_ngrams(
        table(spark, "documents", docs), min_count=1, shard_bytes=5000
    )
    sizes = [
        len(list(union([Automaton.from_bytes(row.automaton)]).items()))
        for row in counts.automata.collect()
    ]
    assert max(sizes) < sum(sizes) / 8
    assert rows(counts.phrases().filter(col("phrase") == "of the")) == [
        ("en", "of the", 10_000)
    ]


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    counts = {
        ("en",): 9 * 10**15,
        ("en", "a"): 10**15 + 1,
        ("en", "a", "b"): 10**15,
        ("en", "b"): 10**15,
    }
    ngrams = NGrams.of([tuple(map(str.encode, path)) for path in counts])
    for size, level in enumerate(ngrams.levels, 1):
        level.weights[:] = [
            count for path, count in counts.items() if len(path) == size
        ]
    automata = spark.createDataFrame(
        [(0, Automaton.build(ngrams).to_bytes())], "range int, automaton binary"
    )
    actual = rows(
        rank_collocations(NGramCounts(automata, spark.sparkContext.broadcast([])))
    )
    assert actual == list(brute_force(counts, 1, 1)) and actual[0][-1] == 999_999
