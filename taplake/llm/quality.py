"""Quality classifier trained on trusted positives and unlabelled text (nnPU: Kiryo et al., 2017).

No negative labels are required. The negative risk is estimated as the loss on the whole corpus minus
the loss on the positives weighted by the class prior. The estimate is clamped at zero to keep the
model from overfitting the trusted positives.

Features are extracted once per text. The model is a logistic regression fitted with Newton's method.
Each iteration aggregates over all documents and collects only the sums to the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, tanh

from taplake.llm.batches import Rows, map_rows
from taplake.llm.tables import materialize, select_utf8_texts

NEWTON_STEPS = 12
RIDGE = 1e-4
ROWS_PER_TASK = 50_000
_SCORE_BINS = 200

# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r",
    b"\n",
    b".,;:",
    b"!?",
    b"|/\\",
    b"#$%&*+=@^_~",
    b"\"'`()[]{}<>-",
]
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)], float
)
NUM_FEATURES = 1 + len(_BYTE_CLASSES) + 9


def text_statistics(content: bytes) -> np.ndarray:
    """Return an intercept and features, scaled to roughly [0, 1], for symbols, uppercase, lists and repetition."""
    words = content.split()
    lines = content.split(b"\n")
    num_bytes = max(len(content), 1)
    num_words = max(len(words), 1)
    byte_class_ratios = (
        np.bincount(np.frombuffer(content, np.uint8), minlength=256)
        @ _BYTE_CLASS_MATRIX
        / num_bytes
    )
    adjacent_repeat_ratio = sum(map(bytes.__eq__, words, words[1:])) / num_words
    return np.array(
        [
            1.0,
            *np.sqrt(byte_class_ratios),
            np.log1p(len(words)) / 10,
            1 / num_words,
            min(num_bytes / num_words / 20, 2),
            len(set(words)) / num_words,
            adjacent_repeat_ratio,
            np.sqrt(adjacent_repeat_ratio),
            len(set(lines)) / len(lines),
            sum(line.rstrip().endswith((b".", b"!", b"?")) for line in lines)
            / len(lines),
            min(len(compress(content, 1)) / num_bytes, 1),
        ]
    )


def extract_text_features(docs_df: DataFrame) -> DataFrame:
    """Return each `doc_id` with the `features` computed from its full text."""

    def extract_features(rows: Rows) -> Rows:
        return ((doc_id, text_statistics(content)) for doc_id, content in rows)

    return map_rows(
        select_utf8_texts(docs_df),
        extract_features,
        "doc_id long, features array<double>",
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _sum_statistic(
    train_df: DataFrame, statistic_fn: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Apply `statistic_fn` to each feature batch and return its sums over all rows and over trusted rows."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            features = batch["features"].flatten().to_numpy().reshape(-1, NUM_FEATURES)
            is_trusted = batch["trusted"].to_numpy(zero_copy_only=False)
            total = total + np.append(
                statistic_fn(features), statistic_fn(features[is_trusted])
            ).astype(float)
        if np.ndim(total):
            yield pa.record_batch([np.arange(len(total)), total], ["entry", "value"])

    sums = (
        train_df.mapInArrow(sum_partition, "entry long, value double")
        .groupBy("entry")
        .sum("value")
        .collect()
    )
    return tuple(np.array([value for _, value in sorted(sums)]).reshape(2, -1))


def _make_logistic_losses(weights: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function computing the logistic loss, gradient and shared Hessian for positive and negative labels."""

    def compute_losses(features: np.ndarray) -> np.ndarray:
        margins = features @ weights
        probabilities = _sigmoid(margins)
        hessian = (features.T * (probabilities * (1 - probabilities))) @ features
        positive_terms = [
            np.logaddexp(0, -margins).sum(),
            *(probabilities - 1) @ features,
            *hessian.ravel(),
        ]
        negative_terms = [
            np.logaddexp(0, margins).sum(),
            *probabilities @ features,
            *hessian.ravel(),
        ]
        return np.array([*positive_terms, *negative_terms])

    return compute_losses


def _newton_step(
    weights: np.ndarray, pos_risk: np.ndarray, neg_risk: np.ndarray
) -> np.ndarray:
    """Compute the Newton step for pos_risk + max(neg_risk, 0), each given as value, gradient and Hessian.

    Uses pos_risk + alpha * neg_risk with the largest alpha up to 1 that keeps the linearised negative risk >= 0.
    """

    def solve_step(alpha: float) -> np.ndarray:
        gradient, hessian = np.split((pos_risk + alpha * neg_risk)[1:], [NUM_FEATURES])
        ridge_hessian = hessian.reshape(NUM_FEATURES, NUM_FEATURES) + RIDGE * np.eye(
            NUM_FEATURES
        )
        return -np.linalg.solve(ridge_hessian, gradient + RIDGE * weights)

    low, high = 0.0, 1.0
    for _ in range(30):
        alpha = (low + high) / 2
        low, high = (
            (alpha, high)
            if neg_risk[0] + neg_risk[1 : NUM_FEATURES + 1] @ solve_step(alpha) >= 0
            else (low, alpha)
        )
    return solve_step(low)


def _minimise_risk(
    train_df: DataFrame, risk_fn: Callable, weights: np.ndarray, max_iter: int
) -> np.ndarray:
    """Run damped Newton iterations on the positive and negative risks that `risk_fn` derives from the summed losses."""
    best_weights = weights
    best_risk = np.inf
    step = np.zeros(NUM_FEATURES)
    for _ in range(max_iter):
        candidate = best_weights + step
        pos_risk, neg_risk = risk_fn(
            *(
                losses.reshape(2, -1)
                for losses in _sum_statistic(train_df, _make_logistic_losses(candidate))
            )
        )
        risk = pos_risk[0] + max(neg_risk[0], 0) + RIDGE / 2 * candidate @ candidate
        if risk > best_risk:
            step = step / 2
            continue
        converged = best_risk - risk < 1e-4
        best_weights = candidate
        best_risk = risk
        step = _newton_step(candidate, pos_risk, neg_risk)
        if converged:
            break
    return best_weights


def _estimate_prior(
    train_df: DataFrame, num_docs: float, num_trusted: float
) -> tuple[float, np.ndarray]:
    """Return the class prior from best-bin estimation (Garg et al., 2021) and the trusted-vs-all model weights.

    The documents most similar to the trusted set are nearly all positive, so the prior is their
    fraction of the corpus divided by their fraction of the trusted set.
    """

    def compute_risks(
        corpus_losses: np.ndarray, trusted_losses: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return trusted_losses[0] / num_trusted / 2, corpus_losses[1] / num_docs / 2

    weights = _minimise_risk(train_df, compute_risks, np.zeros(NUM_FEATURES), 4)
    histograms = _sum_statistic(
        train_df,
        lambda features: np.histogram(
            _sigmoid(features @ weights), _SCORE_BINS, (0, 1)
        )[0],
    )
    corpus_fractions, trusted_fractions = (
        np.cumsum(bins[::-1]) / bins.sum() for bins in histograms
    )
    confidence_margin = np.sqrt(np.log(40) / (2 * num_docs)) + np.sqrt(
        np.log(40) / (2 * num_trusted)
    )
    best_bin = np.argmin(
        (corpus_fractions + confidence_margin) / np.maximum(trusted_fractions, 1e-12)
    )
    return (
        float(
            np.clip(
                corpus_fractions[best_bin] / trusted_fractions[best_bin], 0.01, 0.99
            )
        ),
        weights,
    )


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    prior: float

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the estimated probability of high quality, from `extract_text_features` output."""
        margin = sum(
            col("features")[index] * weight
            for index, weight in enumerate(self.weights.tolist())
        )
        return features_df.select(
            "doc_id", (0.5 + 0.5 * tanh(margin / 2)).alias("score")
        )


def fit_quality_model(
    features_df: DataFrame, positives_df: DataFrame, prior: float | None = None
) -> QualityModel:
    """Fit on all of `features_df`, treating each `doc_id` in `positives_df` as trusted. Estimate `prior` if omitted."""
    trusted_df = positives_df.select("doc_id", lit(True).alias("trusted")).distinct()
    train_df = materialize(
        features_df.join(trusted_df, "doc_id", "left")
        .fillna({"trusted": False})
        .drop("doc_id"),
        "quality_rows",
    )
    num_docs, num_trusted = train_df.agg(count("*"), count_if("trusted")).first()
    if not num_trusted:
        return QualityModel(np.zeros(NUM_FEATURES), 0.5)
    # Coalesce to reduce task overhead: the rows are small and every iteration scans them all.
    train_df = train_df.coalesce(-(-num_docs // ROWS_PER_TASK))
    class_prior, weights = (
        (prior, np.zeros(NUM_FEATURES))
        if prior
        else _estimate_prior(train_df, num_docs, num_trusted)
    )

    def compute_risks(
        corpus_losses: np.ndarray, trusted_losses: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pos_risk, neg_correction = class_prior * trusted_losses / num_trusted
        return pos_risk, corpus_losses[1] / num_docs - neg_correction

    return QualityModel(
        _minimise_risk(train_df, compute_risks, weights, NEWTON_STEPS), class_prior
    )


def score_quality(
    docs_df: DataFrame, positives_df: DataFrame, prior: float | None = None
) -> DataFrame:
    """Score `docs_df` (doc_id, text) from 0 to 1, training on all documents and the trusted ids in `positives_df`.

    Scores depend only on the text, so identical texts score the same, and null text is treated as empty.
    Duplicate or unknown ids in `positives_df` have no effect. With no trusted documents, all scores are 0.5.
    Long texts are not truncated. Rows with a null id are ignored, duplicate ids keep the greatest text,
    and no other column is read. An empty table yields no rows.
    """
    features_df = materialize(extract_text_features(docs_df), "text_statistics")
    return fit_quality_model(features_df, positives_df, prior).score(features_df)
