from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from taplake.llm import patterns, tokens
from taplake.llm.packing import assemble_sequences, pack_pieces
from taplake.llm.queries import default_tokenizer, packed_pieces
from taplake.llm.tokens import WordCachingEncoder, tokenize_into_pieces
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_rows,
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return WordCachingEncoder(Path(default_tokenizer()).read_text(encoding="utf-8"))


def group_by_sequence(pieces, capacity):
    """Group pieces by sequence in offset order, asserting that they are contiguous and fit within `capacity`."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sum(
            previous["length"] for previous in sequences[piece["sequence_id"]]
        )
        assert piece["offset"] + piece["length"] <= capacity
        sequences[piece["sequence_id"]].append(piece)
    return sequences


FRAGMENTS = [*" \n\t\xa0\u2003\x85\x1ca'7é🍺.", "  ", "the", "'s", "<|endoftext|>"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_caching_encoder_matches_reference_tokenizer(encoder, encode, texts):
    assert [
        ids.tolist() for ids in encoder.encode([text.encode() for text in texts])
    ] == list(map(encode, texts))


def test_encoding_stays_correct_when_full_cache_resets(encoder, encode, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 10)
    for seed in range(3):
        assert encoder.encode([prose(seed, 5000).encode()])[0].tolist() == encode(
            prose(seed, 5000)
        )


@settings(deadline=None, max_examples=100)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**9]), min_size=1, max_size=24))
def test_packing_plan_matches_length_histogram(counts):
    histogram = np.array([0, *counts])
    packed_counts = Counter()
    for pattern, repeats in patterns.plan_packing(histogram):
        assert repeats > 0 and sum(
            length * n_pieces for length, n_pieces in pattern
        ) <= len(counts)
        for length, n_pieces in pattern:
            packed_counts[length] += n_pieces * repeats
    assert packed_counts == +Counter(dict(enumerate(histogram.tolist())))


def test_fitted_pattern_counts_satisfy_nnls_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(5).integers(0, 1000, 64))
    full_patterns = patterns.enumerate_full_patterns(histogram)
    repeats = patterns.fit_pattern_counts(full_patterns, histogram)
    matrix = np.array(
        [np.bincount(pattern, minlength=65) for pattern in full_patterns]
    ).T[1:]
    neg_gradient = matrix.T @ (histogram[1:] - matrix @ repeats)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 0.5
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-6
    )


def min_sequence_count(lengths, capacity, free_space=()):
    """Return the minimum number of sequences needed to pack `lengths`, using exhaustive search."""
    if not lengths:
        return len(free_space)
    length, *remaining_lengths = lengths
    placements = [
        (i, free - length)
        for i, free in enumerate((*free_space, capacity))
        if free >= length
    ]
    next_states = [
        (*free_space[:i], free, *free_space[i + 1 :]) for i, free in placements
    ]
    return min(
        min_sequence_count(remaining_lengths, capacity, state)
        for state in {tuple(sorted(state)) for state in next_states}
    )


def test_small_packing_plans_are_almost_always_optimal():
    rng = np.random.default_rng(4)
    gap_counts = Counter()
    for _ in range(300):
        lengths = sorted(rng.integers(1, 13, 9).tolist(), reverse=True)
        plan = patterns.plan_packing(np.bincount(lengths, minlength=17))
        gap_counts[
            sum(count for _, count in plan) - min_sequence_count(lengths, 16)
        ] += 1
    assert gap_counts.keys() <= {0, 1} and gap_counts[0] >= 285


def test_planner_finds_perfect_packing_that_best_fit_misses():
    histogram = np.bincount([7] * 100 + [5] * 100 + [4] * 100, minlength=17)
    assert sum(count for _, count in patterns.plan_packing(histogram)) == 100
    assert sum(count for _, count in patterns.best_fit_decreasing(histogram)) > 100


def test_documents_round_trip_through_packing(spark, encode):
    texts = [
        *EDGE_CASE_TEXTS * 9,
        *[" a" * count for count in (30, 31, 32, 63, 64)],
        prose(1, 9_000),
    ]
    pieces_df = tokenize_into_pieces(
        documents(spark, texts), default_tokenizer(), capacity=32
    )
    extra_columns = dict.fromkeys(set(CONFLICTING_COLUMNS) - {"start"}, pieces_df.piece)
    packed_df = pack_pieces(pieces_df.withColumns(extra_columns), capacity=32).cache()
    rows = packed_df.toArrow().to_pylist()
    tokens_by_doc = defaultdict(list)
    for piece in sorted(rows, key=lambda piece: piece["piece"]):
        assert (
            piece["start"] == len(tokens_by_doc[piece["doc_id"]])
            and piece["rank"] == piece["piece"]
        )
        assert piece["length"] == 32 or piece["piece"] == 0
        tokens_by_doc[piece["doc_id"]] += np.frombuffer(
            piece["token_ids"], "<u4"
        ).tolist()
    assert tokens_by_doc == {
        doc_id: [*encode(text), 2] for doc_id, text in enumerate(texts)
    }
    assert {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: b"".join(piece["token_ids"] for piece in pieces)
        for sequence_id, pieces in group_by_sequence(rows, 32).items()
    }


def test_packs_all_duplicate_pieces_and_rejects_invalid_lengths(spark):
    def make_pieces(*lengths):
        return spark.createDataFrame(
            [(1, 0, length) for length in lengths], "doc_id long, piece int, length int"
        )

    assert (
        len(
            group_by_sequence(
                pack_pieces(make_pieces(*[4] * 300), 8).toArrow().to_pylist(), 8
            )
        )
        == 150
    )
    for length in (None, 0, 9):
        with pytest.raises(ValueError):
            pack_pieces(make_pieces(4, length), 8)


def test_query_packs_all_tokens_with_low_padding_overhead(spark, sample_dir, encode):
    pieces = packed_pieces(spark, sample_dir).toArrow().to_pylist()
    tokens_by_doc = {
        row["doc_id"]: np.array([*encode(row["text"]), 2], "<u4")
        for row in read_rows(sample_dir, "documents")
    }
    for piece in pieces:
        assert piece["ids_crc32"] == crc32(
            tokens_by_doc[piece["doc_id"]][piece["start"] :][
                : piece["length"]
            ].tobytes()
        )
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(piece["length"] for piece in pieces) == total_tokens
    assert len(group_by_sequence(pieces, 1024)) < 1.005 * total_tokens / 1024
