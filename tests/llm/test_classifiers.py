"""Tests for the quality and toxicity models on held-out rows. The low-quality and toxic texts here are synthetic."""

import math
import random
import re

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import col, when

from taplake.llm import quality, toxicity
from taplake.llm.quality import extract_text_features, fit_quality_model, score_quality
from taplake.llm.queries import quality_predictions, toxicity_predictions
from taplake.llm.tables import is_held_out, read_corpus_table, select_utf8_texts
from taplake.llm.toxicity import score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    mutate_text,
    prose,
    read_rows,
    table,
)

INSULTS = ["nitwit", "blockhead", "numbskull", "dimwit"]


def insulting(seed, words):
    rng = random.Random(seed)
    clean_words = prose(seed, words).split()
    return " ".join(
        rng.choice(INSULTS) if i % 30 == 5 else word
        for i, word in enumerate(clean_words)
    )


def collect_scores(df):
    return [row["score"] for _, row in sorted(index_by_id(df).items())]


@pytest.mark.parametrize(
    ("query", "label", "value", "least"),
    [
        (quality_predictions, "quality", 0, 0.95),
        (toxicity_predictions, "toxic", 1, 0.88),
    ],
)
def test_minority_class_f1_meets_threshold_on_held_out_documents(
    spark, data_root, query, label, value, least
):
    folder = str(data_root / "sf0.1")
    predictions = index_by_id(query(spark, folder))
    held_out = [
        row
        for row in read_rows(folder, "labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    actual_ids = {row["doc_id"] for row in held_out if row[label] == value}
    predicted_ids = {
        row["doc_id"]
        for row in held_out
        if predictions[row["doc_id"]]["predicted"] == value
    }
    assert (
        2 * len(actual_ids & predicted_ids) / (len(actual_ids) + len(predicted_ids))
        >= least
    )


@pytest.mark.parametrize("query", [quality_predictions, toxicity_predictions])
def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(
    spark, sample_dir, tmp_path, query
):
    flipped_labels = {
        name: when(is_held_out(), 1 - col(name)).otherwise(col(name))
        for name in ("quality", "toxic")
    }
    read_corpus_table(spark, sample_dir, "labels").withColumns(
        flipped_labels
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_scores(query(spark, str(tmp_path))) == pytest.approx(
        collect_scores(query(spark, sample_dir)), abs=1e-6
    )


def test_quality_model_learns_classes_and_prior_without_negative_labels(spark):
    high_quality = [prose(seed, 40 + seed % 90) + "." for seed in range(700)]
    low_quality = [
        [text.upper(), text.replace(" ", " | "), "buy " * 80][i % 3]
        for i, text in enumerate(high_quality[:300])
    ]
    features_df = extract_text_features(
        documents(spark, high_quality + low_quality)
    ).cache()
    positives = table(
        spark, "labels", [(doc_id,) for doc_id in [*range(0, 700, 3), 0, None, 10**6]]
    )
    model = fit_quality_model(features_df, positives)
    scores = collect_scores(model.score(features_df))
    assert model.prior == pytest.approx(0.7, abs=0.06)
    assert min(scores[:700]) > 0.3 > max(scores[700:])


def naive_risk(weights, features, trusted_ids, prior):
    """Compute the non-negative positive-unlabeled risk row by row, as a reference implementation."""

    def mean_loss(rows, sign):
        return sum(
            math.log1p(math.exp(-sign * np.dot(weights, row))) for row in rows
        ) / len(rows)

    positives = [features[doc_id] for doc_id in trusted_ids]
    negative_risk = mean_loss(features, -1) - prior * mean_loss(positives, -1)
    return (
        prior * mean_loss(positives, 1)
        + max(negative_risk, 0)
        + quality.RIDGE / 2 * np.dot(weights, weights)
    )


def test_losses_gradients_and_fitted_minimum_match_reference(spark):
    rng = np.random.default_rng(3)
    steps = 1e-5 * np.eye(quality.NUM_FEATURES)
    features = rng.normal(size=(900, quality.NUM_FEATURES))
    trusted_ids = range(0, 600, 2)
    features[:, 0], features[:600, 1] = 1, features[:600, 1] + 1
    features_df = spark.createDataFrame(
        enumerate(features.tolist()), "doc_id long, features array<double>"
    )

    weights = rng.normal(size=quality.NUM_FEATURES)
    labeled_df = features_df.withColumn("trusted", col("doc_id").isin(*trusted_ids))
    for sums, rows in zip(
        quality._sum_statistic(labeled_df, quality._make_logistic_losses(weights)),
        (features, features[trusted_ids]),
    ):
        for (loss, *gradient), sign in zip(
            sums.reshape(2, -1)[:, : 1 + quality.NUM_FEATURES], (1, -1)
        ):
            points = [weights, *weights + steps]
            base_loss, *perturbed_losses = (
                sum(math.log1p(math.exp(-sign * point @ row)) for row in rows)
                for point in points
            )
            assert loss == pytest.approx(base_loss)
            assert gradient == pytest.approx(
                [(perturbed - base_loss) / 1e-5 for perturbed in perturbed_losses],
                abs=0.01,
            )

    fitted = fit_quality_model(
        features_df, labeled_df.filter("trusted"), prior=2 / 3
    ).weights
    risks = [
        naive_risk(point, features, trusted_ids, 2 / 3)
        for point in (fitted, *fitted + 1e4 * steps, *fitted - 1e4 * steps)
    ]
    assert risks[0] == min(risks)


def test_quality_scoring_handles_edge_case_texts_and_no_trusted_documents(spark):
    docs = documents(spark, [*EDGE_CASE_TEXTS, prose(1, 50_000), prose(1, 50_000)])
    scores = collect_scores(
        score_quality(docs, table(spark, "labels", [(10,)]), prior=0.5)
    )
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
        and scores[-1] == scores[-2]
    )
    assert set(collect_scores(score_quality(docs, table(spark, "labels", [])))) == {0.5}


def test_detects_toxicity_even_at_end_of_long_text(spark):
    train_texts = [
        insulting(seed, 100) if seed % 5 == 0 else prose(seed, 100)
        for seed in range(300)
    ]
    labels = [(doc_id, None, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (0, None, 0),
        (1, None, None),
        (None, None, 1),
    ]
    test_texts = [
        *EDGE_CASE_TEXTS,
        prose(400, 100),
        prose(401, 20_000),
        insulting(402, 100).upper(),
    ]
    test_texts.append(f"{prose(403, 20_000)} {insulting(404, 300)}")
    scores = collect_scores(
        score_toxicity(
            documents(spark, train_texts + test_texts), table(spark, "labels", labels)
        )
    )[300:]
    assert max(scores[:-2]) < 0.5 < min(scores[-2:]) and scores[0] == scores[1]


def naive_score(model, text):
    """Compute a reference score by brute force over all contiguous window spans. Text with no words is one blank window."""
    windows = [b" "]
    for word in re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()) or [b""]:
        windows += [b" "] * (len(windows[-1]) > toxicity.WINDOW_BYTES)
        windows[-1] += word + b" "
    clean_compressor, toxic_compressor = toxicity.DictionaryCompressors(
        model.dictionaries
    )._compressors
    gains = [
        len(clean_compressor.compress(window)) - len(toxic_compressor.compress(window))
        for window in windows
    ]
    evidence = [model.evidence[min(max(gain, 0), toxicity.MAX_GAIN)] for gain in gains]
    max_span_sum = max(
        sum(evidence[start:end])
        for end in range(len(evidence) + 1)
        for start in range(end + 1)
    )
    odds = (
        1
        + math.exp(sum(evidence))
        + math.exp(max_span_sum) / (len(evidence) + 1) / toxicity.STRETCH_LENGTHS
    )
    return 1 / (
        1 + math.exp(-np.dot(model.calibration, [math.asinh(math.log(odds)), 1]))
    )


def test_trains_dictionary_per_class_and_scores_match_reference(spark, monkeypatch):
    training_sets = []
    original_train = zstandard.train_dictionary
    monkeypatch.setattr(
        zstandard,
        "train_dictionary",
        lambda *args, **kwargs: training_sets.append(args[1])
        or original_train(*args, **kwargs),
    )
    labels = np.arange(600) % 2
    texts = [
        (insulting if label else prose)(seed, 100).encode()
        for seed, label in enumerate(labels.tolist())
    ]
    model = toxicity.train_model(texts, labels, np.ones(len(texts)))
    assert [b"nitwit" in b"".join(samples) for samples in training_sets] == [
        False,
        *[True] * toxicity.FOLDS,
        True,
    ]
    test_texts = [
        *EDGE_CASE_TEXTS[1:],
        prose(700, 400),
        insulting(701, 200),
        f"{prose(702, 900)}, {insulting(703, 40).upper()}",
    ]
    scores = collect_scores(
        model.score(select_utf8_texts(documents(spark, test_texts)))
    )
    assert scores == pytest.approx([naive_score(model, text) for text in test_texts])


def test_near_duplicates_of_toxic_text_do_not_make_its_clean_words_toxic(spark):
    duplicated_text = insulting(1000, 600)
    train_texts = [
        insulting(seed, 100) if seed % 5 == 0 else prose(seed, 100)
        for seed in range(300)
    ]
    train_texts += [mutate_text(duplicated_text, seed % 3, seed) for seed in range(150)]
    labels = [
        (doc_id, None, int(doc_id % 5 == 0 or doc_id >= 300))
        for doc_id in range(len(train_texts))
    ]
    clean_words = [word for word in duplicated_text.split() if word not in INSULTS]
    clean_texts = [" ".join(clean_words[offset::4]) for offset in range(4)]
    toxic_texts = [insulting(seed, 100) for seed in range(500, 520)]
    scores = collect_scores(
        score_toxicity(
            documents(spark, train_texts + clean_texts + toxic_texts),
            table(spark, "labels", labels),
        )
    )
    assert max(scores[450:454]) < 0.5 < min(scores[454:])


def test_toxicity_is_zero_unless_both_classes_have_examples(spark):
    docs = documents(spark, ["nitwit", None])
    for labels in ([], [(0, None, 1), (5, None, 0)]):
        assert collect_scores(score_toxicity(docs, table(spark, "labels", labels))) == [
            0,
            0,
        ]


def test_training_sample_respects_document_and_byte_limits(spark, monkeypatch):
    calls, original_train = [], toxicity.train_model
    monkeypatch.setattr(
        toxicity,
        "train_model",
        lambda *args: calls.append(args) or original_train(*args),
    )
    docs = documents(spark, ["x" * (100 if doc_id % 2 else 10) for doc_id in range(60)])
    labels = table(
        spark, "labels", [(doc_id, None, doc_id % 2) for doc_id in range(60)]
    )
    assert (
        len(
            collect_scores(
                score_toxicity(docs, labels, sample_docs=20, sample_bytes=550)
            )
        )
        == 60
    )
    [(texts, classes, _)] = calls
    assert (classes.tolist(), sum(map(len, texts))) == ([0] * 20 + [1] * 5, 700)
