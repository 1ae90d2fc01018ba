import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from taplake.llm import repeats, suffix_sort
from taplake.llm.queries import repeated_span_removal
from taplake.llm.repeats import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    mutate_text,
    prose,
    read_rows,
)


def brute_force(texts, length):
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        doc[i : i + length] for doc in contents for i in range(len(doc) - length + 1)
    )
    for content in contents:
        spans = []
        for i in range(len(content) - length + 1):
            if counts[content[i : i + length]] > 1:
                start = spans.pop()["start"] if spans and spans[-1]["end"] >= i else i
                spans.append({"start": start, "end": i + length})
        deduplicated = bytearray(content)
        for span in reversed(spans):
            del deduplicated[span["start"] : span["end"]]
        yield {"n_bytes": len(content), "removed": spans, "kept": bytes(deduplicated)}


def test_difference_cover_generates_all_residues():
    cover = suffix_sort.DIFFERENCE_COVER
    period = suffix_sort.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.sampled_from([b"a", b"\0", b"\xff", b"ab" * 40, b"a" * 70]), max_size=30
    ),
    st.integers(2, 150),
)
def test_sorts_suffixes_with_long_common_prefixes(parts, depth):
    text = b"".join(parts) + b"b" * depth
    starts = np.arange(len(text) - depth + 1)
    windows = [text[i : i + depth] for i in starts]
    assert [
        windows[i] for i in suffix_sort.sort_suffixes(text, starts, depth)
    ] == sorted(windows)
    counts = Counter(windows)
    assert suffix_sort.flag_repeated_starts(text, starts, depth).tolist() == [
        counts[window] > 1 for window in windows
    ]


@pytest.mark.parametrize(
    ("length", "segments_per_bucket"), [(200, 2000), (200, 2), (12, 3)]
)
def test_remove_repeats_matches_brute_force_with_skewed_buckets(
    spark, monkeypatch, length, segments_per_bucket
):
    monkeypatch.setattr(repeats, "WINDOWS_PER_SLICE", 1000)
    rng = random.Random(4)
    passage = prose(1, 90)
    ascii_run = "".join(f"{i:03}," for i in range(50))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[
            f"{prose(seed, rng.randrange(40))} {passage} {prose(-seed, rng.randrange(40))}"
            for seed in range(2, 30)
        ],
        *[
            mutate_text(prose(40, 400), num_edits, num_edits)
            for num_edits in (0, 0, 1, 3, 8)
        ],
        *[
            "z" * 200,
            "y" * 201,
            "ab" * 700,
            f"<{ascii_run}>",
            f"[{ascii_run}]",
            f"({ascii_run[:199][::-1]})",
        ],
        *[
            ascii_run[:199][::-1],
            ascii_run[:100],
            ascii_run[100:],
            f"{prose(50, 20_000)} {prose(50, 60)}",
        ],
    ]
    result_df = remove_repeats(documents(spark, texts), length, segments_per_bucket)
    assert index_by_id(result_df) == dict(enumerate(brute_force(texts, length)))


@pytest.mark.parametrize("period", [1, 2, 7, 100, 150])
def test_anchor_run_count_is_bounded_for_periodic_text(period):
    content = (prose(1, 200).encode()[:period] * (1 << 20))[: 1 << 20]
    runs = [
        np.concatenate(column)
        for column in zip(*repeats.iter_anchor_runs(content, 200, 66))
    ]
    assert len(runs[0]) < (1100 if period < 135 else 16_000)
    assert (runs[1][1:] == runs[2][:-1]).all() and (
        runs[2] - runs[1]
    ).max() <= repeats.WINDOWS_PER_RUN


def test_removes_multi_megabyte_repeats_of_one_or_two_characters(spark):
    size = 8_000_000
    actual = index_by_id(
        remove_repeats(
            documents(spark, ["=" * size, f"<{'ab' * (size // 2)}>", "short"])
        )
    )
    assert [
        (actual[doc_id]["removed"], actual[doc_id]["kept"]) for doc_id in (0, 1)
    ] == [
        ([{"start": 0, "end": size}], b""),
        ([{"start": 1, "end": size + 1}], b"<>"),
    ]


def test_repeated_span_removal_counts_and_hashes_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = read_rows(data_dir, "documents")
    actual = index_by_id(repeated_span_removal(spark, data_dir))
    for row, expected in zip(rows, brute_force([row["text"] for row in rows], 200)):
        assert actual[row["doc_id"]] == {
            "n_bytes": expected["n_bytes"],
            "n_removed": expected["n_bytes"] - len(expected["kept"]),
            "n_spans": len(expected["removed"]),
            "kept_sha256": sha256(expected["kept"]).hexdigest(),
        }
