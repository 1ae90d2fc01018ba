"""Tests for model predictions: accuracy on held-out listings and absence of data leakage."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, isnull, lit, when

from taplake.operators import inference
from taplake.operators.bayes import NaiveBayes
from taplake.operators.history import get_latest_listings
from taplake.sources.datasets import read_table
from tests.support import DAY, NEXT_DAY, bag, rows, make_snapshots

CUTOFF = date(2025, 12, 19)
IS_HELD_OUT = "id_brewery RLIKE '[012]$'"


@pytest.fixture(scope="module")
def history(spark, data_root):
    return read_table(spark, str(data_root / "sf0.1"), "brewery_snapshots")


@pytest.fixture(scope="module")
def odd_history(spark, odd_dir):
    return read_table(spark, odd_dir, "brewery_snapshots")


def accuracy(predictions_df, field):
    held_out = rows(
        predictions_df.filter("split = 'test'"), f"actual_{field}", f"predicted_{field}"
    )
    assert len(held_out) >= 500
    return np.mean([actual == predicted for actual, predicted in held_out])


def test_posteriors_match_manual_calculation(spark):
    train_df = spark.sql(
        "SELECT * FROM VALUES ('a', array('x')), ('a', array('y')), ('b', array('x', 'z')), ('c', array()) "
        "AS t(label, features)"
    )
    test_df = spark.sql(
        "SELECT * FROM VALUES (1, array('x', 'z', 'z')), (2, array('new')) AS t(id, features)"
    )
    posteriors = dict(
        rows(
            NaiveBayes.fit(train_df, smoothing=2).posteriors(test_df, "id"),
            "id",
            "labels",
        )
    )
    scores = {"b": 0.25 * (1 + 1 / 0.5) ** 2, "a": 0.5 * (1 + 1 / 1), "c": 0.25}
    assert posteriors[1] == tuple(
        (label, pytest.approx(scores[label] / sum(scores.values()), rel=1e-5))
        for label in "ba"
    )
    assert posteriors[2] == (("a", 0.5),)


def test_imputation_learns_synthetic_patterns_from_small_dataset_with_edge_cases(spark):
    patterns = [
        ("micro", "Ales", "North", 50.0),
        ("brewpub", "Kitchen", "South", -30.0),
        ("", "酒場", "", 10.0),
    ]
    listings = [
        {
            "id_brewery": f"{index}-{index // 3 % 10}",
            "name_brewery": f"Town{index} {name_token}",
            "type_brewery": brewery_type,
            "name_state": state,
            "latitude": latitude + index / 1_000,
            "longitude": 7.0,
        }
        for index, (brewery_type, name_token, state, latitude) in enumerate(
            patterns * 60
        )
    ]
    edge_cases = [
        {"id_brewery": "bare"},
        {
            "id_brewery": "",
            "name_brewery": " ",
            "latitude": float("nan"),
            "longitude": 999.0,
        },
    ]
    history_df = make_snapshots(
        spark, [*listings, *edge_cases, {"name_brewery": "no id"}]
    )
    for predictions_df in (
        inference.impute_types(history_df),
        inference.impute_states(history_df),
    ):
        outcomes = Counter(
            (split, predicted is not None, actual == predicted)
            for _, split, actual, predicted, *_ in rows(predictions_df)
        )
        assert outcomes == {("test", True, True): 54, ("unknown", True, False): 2}


def test_closure_risk_is_higher_for_listings_similar_to_past_closures(spark):
    def make_listing(brewery_id, day):
        is_closed = brewery_id < 10 and day == NEXT_DAY
        website = None if brewery_id < 20 else "w"
        return {
            "id_brewery": str(brewery_id),
            "source_date": day,
            "type_brewery": "closed" if is_closed else None,
            "url_website": website,
        }

    history_df = make_snapshots(
        spark,
        [
            make_listing(brewery_id, day)
            for brewery_id in range(60)
            for day in (DAY, NEXT_DAY)
        ],
    )
    risks = {
        int(key): risk
        for key, risk in rows(
            inference.closure_risk(history_df, NEXT_DAY), "id_brewery", "risk"
        )
    }
    assert sorted(risks) == list(range(10, 60))
    assert min(risks[brewery_id] for brewery_id in range(10, 20)) > max(
        risks[brewery_id] for brewery_id in range(20, 60)
    )


def test_type_imputation_beats_majority_class_baseline(history):
    latest_labels = rows(
        get_latest_listings(history, "type_brewery")
        .dropna()
        .select(expr(IS_HELD_OUT), "type_brewery")
    )
    [(majority_class, _)] = Counter(
        label for held_out, label in latest_labels if not held_out
    ).most_common(1)
    baseline = np.mean(
        [label == majority_class for held_out, label in latest_labels if held_out]
    )
    assert accuracy(inference.impute_types(history), "type") >= baseline + 0.15


def test_state_imputation_meets_accuracy_threshold(history):
    assert accuracy(inference.impute_states(history), "state") >= 0.9


@pytest.mark.parametrize(
    ("impute", "target", "field"),
    [
        (inference.impute_types, "type_brewery", "type"),
        (inference.impute_states, "name_state", "state"),
    ],
)
def test_predictions_use_training_labels_without_held_out_leakage(
    odd_history, impute, target, field
):
    predictions = bag(impute(odd_history), "id_brewery", f"predicted_{field}")
    latest_df = get_latest_listings(odd_history, target)
    assert {key for key, _ in predictions} == {
        key
        for (key,) in rows(
            latest_df.filter(expr(IS_HELD_OUT) | isnull(target)), "id_brewery"
        )
    }
    assert {label for _, label in predictions} <= {
        label
        for (label,) in rows(latest_df.filter(~expr(IS_HELD_OUT)).dropna(), target)
    }

    masked_df = odd_history.withColumn(
        target, when(expr(IS_HELD_OUT), "masked").otherwise(col(target))
    )
    masked_df = masked_df.withColumn("name_state_province", lit("masked")).repartition(
        5
    )
    assert bag(impute(masked_df), "id_brewery", f"predicted_{field}") == predictions


def test_empty_training_set_yields_null_predictions_and_zero_risk(spark):
    listings_df = make_snapshots(
        spark, [{"id_brewery": "0", "type_brewery": "micro"}, {"id_brewery": "x"}]
    )
    assert bag(inference.impute_types(listings_df)) == {
        ("0", "test", "micro", None, 0.0): 1,
        ("x", "unknown", None, None, 0.0): 1,
    }
    assert bag(inference.closure_risk(listings_df, DAY), "risk", "closed_later") == {
        (0.0, False): 2
    }


def test_closure_risk_meets_auc_threshold(history):
    risk, closed = np.array(
        rows(inference.closure_risk(history, CUTOFF), "risk", "closed_later")
    ).T
    assert 0 <= risk.min() and risk.max() <= 1 and closed.sum() >= 100
    assert (np.sign(risk[closed == 1, None] - risk[closed == 0]).mean() + 1) / 2 >= 0.62


def test_closure_risk_does_not_leak_future_data(odd_history):
    with_future, without_future = (
        bag(inference.closure_risk(history_df, CUTOFF), "id_brewery", "risk")
        for history_df in (
            odd_history,
            odd_history.filter(col("source_date") <= CUTOFF).repartition(3),
        )
    )
    assert with_future and with_future == without_future
