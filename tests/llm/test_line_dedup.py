import random
from collections import Counter

import pytest

from taplake.llm.line_dedup import (
    LINES_PER_BUCKET,
    LineIndex,
    choose_bucket_count,
    drop_frequent_lines,
    line_hashes,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, documents, table
from tests.support import to_local_path, get_physical_plan


def brute_force(texts, min_docs):
    def normalize(line):
        return line.encode().strip().lower()

    doc_lines = [(text or "").split("\n") for text in texts]
    doc_frequency = Counter(
        line for lines in doc_lines for line in set(map(normalize, lines)) if line
    )
    filtered_docs = [
        [line for line in lines if doc_frequency[normalize(line)] < min_docs]
        for lines in doc_lines
    ]
    return {
        doc_id: {
            "text": "\n".join(retained_lines),
            "n_lines": len(lines),
            "n_dropped": len(lines) - len(retained_lines),
        }
        for doc_id, (lines, retained_lines) in enumerate(zip(doc_lines, filtered_docs))
    }


@pytest.mark.parametrize("batches", [1, 5])
def test_drops_frequent_lines_from_all_documents_regardless_of_batch_count(
    spark, batches
):
    rng = random.Random(3)
    words = [f"{word}{i}" for i in range(25) for word in ("line", "LINE", "É", "é")]
    line_pool = [f"{pad}{word}{pad}" for word in words for pad in ("", " \r")]
    texts = [
        *EDGE_CASE_TEXTS * 4,
        *[
            "\n".join(rng.choices([*line_pool, ""], k=rng.randrange(9)))
            for _ in range(60)
        ],
    ]
    texts += ["only here\n" * 20, "\n".join(["line1", "x"] * 20_000)]
    assert index_by_id(
        drop_frequent_lines(documents(spark, texts), 4, batches=batches)
    ) == brute_force(texts, 4)


def make_line_hash_batch(spark, doc_id, text):
    return line_hashes(
        table(spark, "documents", [(doc_id, text)]).select("doc_id", "text")
    )


def test_runs_are_compacted_by_level_and_persist_after_reopening(spark, tmp_path):
    def open_index():
        return LineIndex(spark, str(tmp_path), min_docs=3, fanout=2)

    for batch_id in range(5):
        open_index().add(
            batch_id,
            make_line_hash_batch(
                spark, batch_id, f"always\nown {batch_id}\npair {batch_id // 2}"
            ),
        )
    assert [run[:3] for run in open_index().runs()] == [(2, 0, 3), (0, 4, 4)]
    assert open_index().frequent().count() == 1
    assert "Exchange" not in get_physical_plan(open_index().frequent())

    # The last run excludes the line that had already reached the frequency threshold.
    assert spark.read.parquet(f"{tmp_path}/{open_index().runs()[-1].name}").count() == 2


def test_bucket_count_scales_with_corpus_and_is_fixed_by_first_batch(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    assert (choose_bucket_count(spark, 0), choose_bucket_count(spark, 10**15)) == (
        cores,
        100_000,
    )
    LineIndex(spark, str(tmp_path), 2, expected_lines=cores * LINES_PER_BUCKET + 1).add(
        0, make_line_hash_batch(spark, 0, "line")
    )
    reopened = LineIndex(spark, str(tmp_path), 2)
    reopened.add(1, make_line_hash_batch(spark, 1, "line"))
    assert [run.buckets for run in reopened.runs()] == [
        cores + 1
    ] * 2 and reopened.frequent().count() == 1


def test_add_is_idempotent_after_replay_or_partial_write(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), min_docs=2)
    for _ in range(2):
        index.add(0, make_line_hash_batch(spark, 0, "line"))
    (
        to_local_path(index.folder)
        / index.runs()[0]._replace(first_batch=1, last_batch=1).name
    ).mkdir()
    assert (len(index.runs()), index.frequent().count()) == (1, 0)
    index.add(1, make_line_hash_batch(spark, 1, "line"))
    assert (len(index.runs()), index.frequent().count()) == (2, 1)
