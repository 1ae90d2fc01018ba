"""Test the pipeline on a corpus with injected data quality issues. All texts and insults are synthetic."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

import corpus_pipeline
from taplake.llm import batches
from taplake.llm.tables import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    mutate_text,
    prose,
    table,
    write_corpus,
)
from tests.llm.test_classifiers import insulting

ITEM = prose(900, 25)
FOOTER = "All rights reserved."
CLEAN = {doc_id: prose(doc_id, 100) for doc_id in range(160)} | dict(
    enumerate([*EDGE_CASE_TEXTS[:6], prose(901, 20_000)], 500)
)
TOXIC = {doc_id: insulting(doc_id, 100) for doc_id in range(200, 240)}
WITH_FOOTER = {doc_id: f"{prose(doc_id, 50)}\n{FOOTER}" for doc_id in range(300, 312)}
PLANTED = {
    400: FOOTER,
    401: CLEAN[1],
    402: mutate_text(CLEAN[2], 1, 1),
    403: f"{prose(403, 40)} {ITEM}",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    texts = CLEAN | TOXIC | WITH_FOOTER | PLANTED
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[
            (doc_id, text, "xx", None, text and len(text) or None)
            for doc_id, text in texts.items()
        ],
        labels=[
            (doc_id, 1, int(doc_id in TOXIC))
            for doc_id in [*range(160), *range(200, 232)]
        ],
        benchmark=[(1, ITEM)],
    )


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, folder):
    rows = [
        tuple(row)
        for row in spark.read.parquet(f"{folder}/documents.parquet").collect()
    ]
    docs, remaining_ids = table(
        spark, "documents", [*rows, rows[0], (None, "no id")]
    ), {row[0] for row in rows}
    docs = docs.select(
        *[lit("extra").alias(name) for name in ("meta.url", "a`b c", "dropped")], "*"
    )
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [TOXIC, {400}, {401, 402}, {403}]
    ):
        schema, docs = docs.dtypes, materialize(stage(spark, docs, folder), name)
        remaining_ids -= set(removed_ids)
        assert (docs.dtypes, index_by_id(docs).keys()) == (schema, remaining_ids), name
    result = index_by_id(docs)
    assert {doc_id: result[doc_id]["text"] for doc_id in CLEAN} == CLEAN
    assert {
        (result[doc_id]["text"], result[doc_id]["n_chars"]) for doc_id in WITH_FOOTER
    } == {(prose(doc_id, 50), len(prose(doc_id, 50))) for doc_id in WITH_FOOTER}
    assert {
        piece.doc_id for piece in corpus_pipeline.pack(spark, docs, folder).collect()
    } == remaining_ids


def test_boilerplate_stage_drops_twenty_copies_but_keeps_nine(spark, folder):
    docs = table(
        spark,
        "documents",
        enumerate([f"{CLEAN[0]}\n\n{CLEAN[1]}"] * 20 + [CLEAN[2]] * 9),
    )
    assert sorted(
        index_by_id(corpus_pipeline.drop_boilerplate(spark, docs, folder))
    ) == list(range(20, 29))


def test_pipeline_recovers_from_mid_task_failures(spark, folder, monkeypatch):
    original_batches = batches._batches

    def fail_on_first_attempt(rows, schema):
        yield from original_batches(rows, schema)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    monkeypatch.setattr(batches, "_batches", fail_on_first_attempt)
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert sorted(piece.doc_id for piece in pieces if piece.piece == 0) == sorted(
        CLEAN | WITH_FOOTER
    )
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)


def test_boilerplate_stage_requires_only_id_and_text_columns(spark, folder):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert (
        corpus_pipeline.drop_boilerplate(spark, docs, folder).collect()
        == docs.collect()
    )


def test_empty_corpus_returns_no_pieces(spark, empty_corpus):
    packed_df = corpus_pipeline.run(spark, empty_corpus)
    assert packed_df.isEmpty() and {
        "doc_id",
        "token_ids",
        "sequence_id",
        "offset",
    } <= set(packed_df.columns)
