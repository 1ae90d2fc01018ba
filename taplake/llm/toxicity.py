"""Compression-based toxicity classifier that compares compressed sizes under toxic and non-toxic dictionaries.

One Zstandard dictionary is trained per class. Toxic documents consist mostly of non-toxic words, so
dictionaries trained on full documents would differ by more noise than signal. The toxic dictionary is
therefore trained only on discriminative terms and combined with the non-toxic one. Each window of a
text is compressed with and without it.

Each compression gain has a calibrated weight of evidence, and the evidence for the full text or its most
toxic span is mapped to a probability. Both calibrations are fitted out of fold, on documents not used to
train that fold's toxic dictionary. The sample is deduplicated, since otherwise every word of a heavily
duplicated toxic text would be treated as toxic.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    length,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from taplake.llm.batches import Rows, map_rows
from taplake.llm.minhash import MinHashConfig
from taplake.llm.tables import select_valid_labels, materialize, select_utf8_texts

SAMPLE_DOCS = 4000
SAMPLE_BYTES = 8 << 20
WINDOW_BYTES = 96
ORDINARY_BYTES = 32 << 10
LOOKALIKE_BYTES = 16 << 10
TOXIC_BYTES = 8 << 10
FOLDS = 4
MAX_GAIN = 8
STRETCH_LENGTHS = 8
MIN_MATCH = 6
STEM_BYTES = (5, 6, 7)
MIN_ODDS_RATIO = 10
MIN_SURPRISE = 10

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalnum() else 0x20 for byte in range(256)
)
_MIN_SAMPLES = 8
_BARE_FRAMES = dict(write_content_size=False, write_dict_id=False, write_checksum=False)


def normalize(content: bytes) -> bytes:
    """Lowercase the text and return its words, without punctuation, separated and surrounded by single spaces."""
    return b" %s " % b" ".join(content.lower().translate(_PUNCTUATION_TO_SPACE).split())


def iter_windows(text: bytes) -> Iterable[bytes]:
    """Split normalized text into windows of about WINDOW_BYTES that end on word boundaries."""
    start, last = 0, len(text) - 1
    while start < last:
        end = text.find(b" ", min(start + WINDOW_BYTES, last))
        yield text[start : end + 1]
        start = end


class DictionaryCompressors:
    """Compresses windows with a non-toxic and a toxic dictionary."""

    def __init__(self, dictionaries: Sequence[bytes]):
        parameters = zstandard.ZstdCompressionParameters.from_level(
            5,
            dict_size=4 * ORDINARY_BYTES,
            min_match=MIN_MATCH,
            search_log=5,
            **_BARE_FRAMES
        )
        self._compressors = []
        for content in dictionaries:
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=parameters)
            self._compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=parameters
                )
            )

    def gains(self, text: bytes) -> np.ndarray:
        """Return the bytes saved per window by the toxic dictionary, clipped to [0, MAX_GAIN]."""
        windows = list(iter_windows(text))
        nontoxic_sizes, toxic_sizes = (
            np.fromiter(map(len, map(compressor.compress, windows)), int)
            for compressor in self._compressors
        )
        return (nontoxic_sizes - toxic_sizes).clip(0, MAX_GAIN)


def _train_dictionary(samples: list[bytes], size: int, segment_bytes: int) -> bytes:
    """Train a Zstandard dictionary of at most `size` bytes.

    If the samples already fit or are too few to train on, concatenate them and truncate to `size` instead.
    """
    if sum(map(len, samples)) <= size or len(samples) < _MIN_SAMPLES:
        return b"".join(samples)[:size]
    return zstandard.train_dictionary(
        size, samples, k=segment_bytes, d=6, split_point=1, dict_id=1, level=5
    ).as_bytes()


def _find_non_duplicate_indices(
    texts: Sequence[bytes], labels: np.ndarray
) -> np.ndarray:
    """Return the indices of texts that share at most half of their shingles with earlier texts of the same class."""
    shingles = [
        MinHashConfig().shingles(text) + np.uint64(label)
        for text, label in zip(texts, labels)
    ]
    sizes = np.array(list(map(len, shingles)))
    first_text_indices = np.repeat(np.arange(len(texts)), sizes)[
        np.unique(np.concatenate(shingles), return_index=True)[1]
    ]
    return np.flatnonzero(
        2 * np.bincount(first_text_indices, minlength=len(texts)) >= sizes
    )


def _extract_terms(text: bytes) -> list[bytes]:
    """Return the distinct words of a normalized text and their stems, including boundary spaces."""
    words = [b" %s " % word for word in set(text.split())]
    return words + [
        word[: 1 + size]
        for size in STEM_BYTES
        for word in words
        if len(word) > 1 + size
    ]


def _select_discriminative_terms(
    target_counts: Counter, other_counts: Counter
) -> list[bytes]:
    """Select terms overrepresented in the target class by a likelihood-ratio test, most significant first."""
    prior = (target_counts.total() + 1) / (
        target_counts.total() + other_counts.total() + 2
    )

    def log_likelihood_ratio(word: bytes) -> float:
        n_target = target_counts[word]
        n_other = other_counts[word]
        if n_target * (1 - prior) < MIN_ODDS_RATIO * n_other * prior:
            return 0.0
        return sum(
            n * log(n / (n_target + n_other) / p)
            for n, p in ((n_target, prior), (n_other, 1 - prior))
            if n
        )

    ranked = sorted(
        (
            (log_likelihood_ratio(word), word)
            for word, count in target_counts.items()
            if count >= 3
        ),
        reverse=True,
    )
    return _truncate_to_byte_limit(
        [word for score, word in ranked if score >= MIN_SURPRISE], TOXIC_BYTES
    )


def _truncate_to_byte_limit(words: list[bytes], size: int) -> list[bytes]:
    """Return the leading words that fit in `size` bytes, counting one separator byte per word."""
    return words[
        : np.searchsorted(
            np.cumsum([len(word) + 1 for word in words]), size, side="right"
        )
    ]


def _iter_matchable_substrings(word: bytes) -> Iterable[bytes]:
    """Yield each substring of MIN_MATCH bytes, the shortest length the compressor can match."""
    return (
        word[start : start + MIN_MATCH] for start in range(len(word) - MIN_MATCH + 1)
    )


def _find_partial_matches(
    toxic_terms: list[bytes], nontoxic_counts: Counter
) -> list[bytes]:
    """Return the non-toxic words that partially match `toxic_terms`, most frequent first."""
    substrings = {
        substring
        for word in toxic_terms
        for substring in _iter_matchable_substrings(word)
    }
    stems = tuple(toxic_terms)
    candidates = (
        word
        for word, count in nontoxic_counts.items()
        if count > 1 and word.endswith(b" ")
    )
    matches = [
        word
        for word in candidates
        if not substrings.isdisjoint(_iter_matchable_substrings(word))
        and not word.startswith(stems)
    ]
    return _truncate_to_byte_limit(
        sorted(matches, key=lambda word: (-nontoxic_counts[word], word)),
        LOOKALIKE_BYTES,
    )


def _build_dictionaries(
    nontoxic_dictionary: bytes,
    toxic_texts: list[bytes],
    nontoxic: Counter,
    toxic: Counter,
) -> tuple[bytes, bytes]:
    """Build the baseline dictionary and a variant with the toxic dictionary prepended.

    Matches at smaller offsets are cheaper to encode, so the toxic dictionary goes first and only saves bytes
    when it has a longer match. The baseline is `nontoxic_dictionary` plus harmless words that resemble toxic
    terms, minus any toxic terms learned from texts that quote them.
    """
    toxic_terms = _select_discriminative_terms(toxic, nontoxic)
    toxic_term_set = set(toxic_terms)
    # The trainer reads eight bytes at a time and would skip the end of an unpadded sample.
    samples = [
        word + bytes(8)
        for text in toxic_texts
        for word in sorted(toxic_term_set.intersection(_extract_terms(text)))
    ]
    baseline = b"\0".join(
        [nontoxic_dictionary, *_find_partial_matches(toxic_terms, nontoxic)]
    )
    for word in map(bytes.strip, toxic_terms):
        if len(word) >= MIN_MATCH:
            baseline = baseline.replace(word, b"\0")
    return tuple(
        prefix.rjust(TOXIC_BYTES, b"\0") + baseline
        for prefix in (b"", _train_dictionary(samples, TOXIC_BYTES, 256))
    )


def _summary(evidence: np.ndarray) -> np.ndarray:
    """Return calibration features: the combined evidence of the full text and its most toxic span, and an intercept.

    The span score is penalized for the number of possible start positions and lengths. The result is
    damped with arcsinh because windows from the same text are not independent.
    """
    prefix_sums = np.append(0, np.cumsum(evidence))
    max_span_score = (prefix_sums - np.minimum.accumulate(prefix_sums)).max() - log(
        len(prefix_sums) * STRETCH_LENGTHS
    )
    return np.array(
        [np.arcsinh(np.logaddexp.reduce([0, prefix_sums[-1], max_span_score])), 1]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _calibrate(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling coefficients by weighted logistic regression, using Newton's method."""
    coefficients = np.zeros(features.shape[1])
    l2_penalty = 0.3
    for _ in range(25):
        probs = _sigmoid(features @ coefficients)
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + l2_penalty * np.eye(len(coefficients))
        coefficients -= np.linalg.solve(
            hessian, (weights * (probs - labels)) @ features + l2_penalty * coefficients
        )
    return coefficients


@dataclass(frozen=True)
class ToxicityModel:
    """Trained model: two compression dictionaries, a weight of evidence per gain, and calibration coefficients."""

    dictionaries: tuple[bytes, bytes]
    evidence: np.ndarray
    calibration: np.ndarray

    def chance(self, gains: np.ndarray) -> float:
        return float(_sigmoid(_summary(self.evidence[gains]) @ self.calibration))

    def score(self, contents: DataFrame) -> DataFrame:
        """Return `doc_id` and `score` for each row of `contents` (doc_id, content).

        The model's size is bounded, so it is serialized in the task closure.
        """

        def score_rows(rows: Rows) -> Rows:
            compressors = DictionaryCompressors(self.dictionaries)
            return (
                (doc_id, self.chance(compressors.gains(normalize(content))))
                for doc_id, content in rows
            )

        return map_rows(contents, score_rows, "doc_id long, score double")


def _weights_of_evidence(gains: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return the log odds ratio of each gain, made non-decreasing. Each text's weight is capped at 20 windows."""
    histograms = np.array(
        [
            np.bincount(text_gains, minlength=MAX_GAIN + 1)
            / max(len(text_gains) / 20, 1)
            for text_gains in gains
        ]
    )
    nontoxic, toxic = (
        histograms[labels == label].sum(axis=0) + 0.5 for label in (0, 1)
    )
    return np.maximum.accumulate(
        np.log(toxic / toxic.sum() / (nontoxic / nontoxic.sum()))
    )


def train_model(
    texts: Sequence[bytes], labels: np.ndarray, weights: np.ndarray
) -> ToxicityModel:
    """Train the model on a sample whose `weights` restore the original class proportions."""
    texts = [normalize(text) for text in texts]
    unique_indices = _find_non_duplicate_indices(texts, labels)
    texts, labels, weights = (
        [texts[index] for index in unique_indices],
        labels[unique_indices],
        weights[unique_indices],
    )
    nontoxic_texts = (text for text, label in zip(texts, labels) if not label)
    nontoxic_dictionary = _train_dictionary(
        [window for text in nontoxic_texts for window in iter_windows(text)],
        ORDINARY_BYTES,
        64,
    )

    def count_terms(subset: slice) -> list[Counter]:
        counts = [Counter(), Counter()]
        for text, label in zip(texts[subset], labels[subset]):
            counts[label].update(_extract_terms(text))
        return counts

    def fit_dictionaries(held_out: slice = slice(0)) -> tuple[bytes, bytes]:
        toxic_texts = [
            texts[index]
            for index in np.flatnonzero(labels).tolist()
            if index not in range(len(texts))[held_out]
        ]
        return _build_dictionaries(
            nontoxic_dictionary,
            toxic_texts,
            *[
                total - excluded
                for total, excluded in zip(total_counts, count_terms(held_out))
            ]
        )

    total_counts = count_terms(slice(None))
    gains = [None] * len(texts)
    for fold in (slice(start, None, FOLDS) for start in range(FOLDS)):
        gains[fold] = map(
            DictionaryCompressors(fit_dictionaries(fold)).gains, texts[fold]
        )
    evidence = _weights_of_evidence(gains, labels)
    calibration = _calibrate(
        np.array([_summary(evidence[text_gains]) for text_gains in gains]),
        labels,
        weights,
    )
    return ToxicityModel(fit_dictionaries(), evidence, calibration)


def _sample_labelled_texts(
    contents: DataFrame, labels: DataFrame, max_docs: int, size: int
) -> tuple[list, np.ndarray, np.ndarray]:
    """Collect a stratified sample in hash order, up to `max_docs` documents and `size` bytes per class.

    Returns the untruncated texts, their labels and their sample weights.
    """
    doc_sizes = contents.select("doc_id", length("content").alias("bytes")).join(
        labels, "doc_id"
    )
    doc_sizes = materialize(doc_sizes.filter(col("bytes") <= size), "labelled_sizes")
    counts = dict(doc_sizes.groupBy("label").count().collect())
    class_sizes = [counts.get(label, 0) for label in (0, 1)]

    # Downsample each class to about twice `max_docs` first, to keep the window partitions small.
    candidates = doc_sizes.filter(
        pmod(xxhash64("doc_id"), lit(class_sizes)[col("label")]) < 2 * max_docs
    )
    window_spec = Window.partitionBy("label").orderBy(xxhash64("doc_id"), "doc_id")
    ranked = candidates.withColumns(
        {
            "place": row_number().over(window_spec),
            "filled": F.sum("bytes").over(window_spec),
        }
    )
    sampled_ids = ranked.filter(
        (col("place") <= max_docs) & (col("filled") <= size)
    ).select("doc_id", "label", "place")
    sample = contents.join(broadcast(sampled_ids), "doc_id").toArrow()
    sample = sample.sort_by([("label", "ascending"), ("place", "ascending")])
    sample_labels = sample["label"].to_numpy()
    weights = np.array(class_sizes) / np.maximum(
        np.bincount(sample_labels, minlength=2), 1
    )
    return (
        sample["content"].to_pylist(),
        sample_labels,
        weights[sample_labels] / max(weights.max(), 1),
    )


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Train on `labels` (doc_id, toxic) and score the full text of each row of `docs` (doc_id, text) from 0 to 1.

    The model is fitted on at most `sample_docs` documents and `sample_bytes` of text per class. Scores
    depend only on the text, so identical texts score the same, and null text is treated as empty. Null
    labels are ignored, conflicting labels resolve to toxic, and duplicate training texts count once.
    If either class has no examples, all scores are 0.

    Rows with a null ID are dropped, duplicate IDs keep the lexicographically greatest text, and no
    other columns are read. Empty input returns no rows.
    """
    contents = select_utf8_texts(docs)
    texts, sample_labels, weights = _sample_labelled_texts(
        contents, select_valid_labels(labels, "toxic"), sample_docs, sample_bytes
    )
    if len(set(sample_labels)) < 2:
        return contents.select("doc_id", lit(0.0).alias("score"))
    return train_model(texts, sample_labels, weights).score(contents)
