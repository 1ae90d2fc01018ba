"""Exact n-gram counts per language, stored as one weighted automaton per prefix range.

An n-gram is encoded as the path (language, word, word, ...), so a language-only path holds its total word count.

1. Sample paths to choose range boundaries that balance the load. A boundary may split a language
   or a frequent bigram prefix across ranges. Boundaries never affect the counts.
2. Each task reads its texts one shard at a time, sorts the shard's n-grams and builds an automaton
   per range. Only the automata are shuffled.
3. Merge the automata of each range, summing their weights and pruning infrequent paths.

A shard is split into at most FANOUT automata. If there are more ranges than that, the automata are
merged in buckets and split again, which avoids both tiny automata and large merges. Each automaton has
a fixed overhead, so every round uses the same, minimal fan-out.
"""

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from taplake.llm.automata import (
    BYTES,
    Automaton,
    NGrams,
    Path,
    compose,
    encode,
    aggregate_ngrams,
    union,
)
from taplake.llm.batches import Rows, map_rows
from taplake.llm.tables import deduplicate_by_key, materialize, with_setting

UNKNOWN_LANGUAGE = "und"
SHARD_BYTES = 2 << 20
FANOUT = 512
MAX_RANGES = 1 << 20
SAMPLES_PER_RANGE = 32
_SAMPLE_BYTES = 256
_PATHS_PER_LOOKUP = 50_000
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_SEGMENT_BREAK = b"\n"
_SEPARATORS = bytes.maketrans(b"\t.,;:!?\x0b\x0c\r", b" " + _SEGMENT_BREAK * 9)
_BUCKET_KEYS = ["first", "end", "lot"]
_PARTIAL_AUTOMATON_SCHEMA = "first int, end int, lot int, automaton binary"
_COUNT_SCHEMA = "lang binary, phrase binary, count long"


def _normalize_text(content: bytes) -> bytes:
    """Lowercase the text and convert it to space-delimited words and segment breaks."""
    return (
        content.lower()
        .translate(_SEPARATORS)
        .replace(_SEGMENT_BREAK, b" %s " % _SEGMENT_BREAK)
    )


def _split_with_overlap(
    text: bytes, chunk_bytes: int, max_words: int
) -> Iterator[tuple[bytes, int]]:
    """Yield overlapping chunks with weight 1, and each overlap with weight -1 to avoid double counting."""
    start = 0
    if len(text) > chunk_bytes:
        text = re.sub(rb"  +", b" ", text)
        overlap_pattern = re.compile(rb"(?: [^ ]+){0,%d}" % (max_words - 1))
        while (end := text.find(b" ", start + chunk_bytes)) >= 0:
            overlap = overlap_pattern.match(text, end)[0]
            yield from ((text[start:end] + overlap, 1), (overlap, -1))
            start = end
    yield text[start:], 1


def _iter_shards(
    rows: Rows, shard_bytes: int, max_words: int
) -> Iterator[list[tuple[bytes, bytes, int]]]:
    shard, buffered_bytes = [], 0
    for lang, content in rows:
        for text, sign in _split_with_overlap(
            _normalize_text(content), ceil(shard_bytes / 4), max_words
        ):
            shard.append((lang, b"%s %s" % (text, _SEGMENT_BREAK), sign))
            buffered_bytes += len(lang) + len(text) + 32
            if buffered_bytes >= shard_bytes:
                yield shard
                shard, buffered_bytes = [], 0
    if shard:
        yield shard


def _build_sorted_ngrams(
    shard: list[tuple[bytes, bytes, int]], max_words: int
) -> NGrams:
    langs, texts, signs = zip(*shard)
    token_lists = compute.split_pattern(pa.array(texts, BYTES), b" ")
    symbols, codes = encode(
        pa.concat_arrays(
            [pa.array([b"", _SEGMENT_BREAK, *langs], BYTES), token_lists.flatten()]
        )
    )
    (empty_code, break_code), lang_codes, tokens = np.split(codes, [2, 2 + len(langs)])
    text_indices = token_lists.value_parent_indices().to_numpy()[
        (tokens != empty_code) & (tokens != break_code)
    ]
    tokens = tokens[tokens != empty_code]
    positions = np.flatnonzero(tokens != break_code)
    weights = np.array(signs)[text_indices]

    level, lang_indices = aggregate_ngrams(
        np.zeros_like(lang_codes),
        lang_codes,
        np.bincount(text_indices, minlength=len(shard)) * signs,
    )
    levels = [level]
    prefixes = lang_indices[text_indices]
    for _ in range(max_words):
        level, prefixes = aggregate_ngrams(prefixes, tokens[positions], weights)
        levels.append(level)
        has_next_word = tokens[positions + 1] != break_code
        positions = positions[has_next_word] + 1
        prefixes = prefixes[has_next_word]
        weights = weights[has_next_word]
    return NGrams(symbols, levels)


def _compute_range_bounds(
    texts: DataFrame, range_bytes: int, max_words: int
) -> list[Path]:
    """Return sorted boundary paths for ranges of about `range_bytes` of text, or more if limited by MAX_RANGES."""
    sample_stride = ceil(range_bytes / SAMPLES_PER_RANGE)

    def sample_paths(rows: Rows) -> Rows:
        for lang, content, start_offset in rows:
            for offset in range(start_offset, len(content), sample_stride):
                word_prefix = _normalize_text(
                    content[max(offset - _SAMPLE_BYTES, 0) : offset]
                ).rpartition(b" ")[2]
                words = (
                    (
                        word_prefix
                        + _normalize_text(content[offset : offset + _SAMPLE_BYTES])
                    )
                    .lstrip()
                    .partition(_SEGMENT_BREAK)[0]
                    .split()
                )
                yield ([lang[:_SAMPLE_BYTES], *words[:max_words]],)

    texts_with_offsets = texts.select(
        "lang", "content", pmod(xxhash64("doc_id"), lit(sample_stride)).alias("phase")
    )
    samples = materialize(
        map_rows(
            texts_with_offsets.filter(col("phase") < length("content")),
            sample_paths,
            "path array<binary>",
        ),
        "paths",
    )
    boundary_stride = max(SAMPLES_PER_RANGE, ceil(samples.count() / MAX_RANGES))
    bounds = samples.orderBy("path").filter(
        monotonically_increasing_id() % boundary_stride == boundary_stride - 1
    )
    return sorted(set(map(tuple, bounds.toArrow()["path"].to_pylist())))


def choose_balanced_fanout(num_ranges: int, max_fanout: int = FANOUT) -> int:
    """Return the smallest fan-out that reaches `num_ranges` in as few rounds as `max_fanout`."""
    num_rounds = 1
    while max_fanout**num_rounds < num_ranges:
        num_rounds += 1
    return next(
        fanout
        for fanout in range(2, max_fanout + 1)
        if fanout**num_rounds >= num_ranges
    )


def _partition_ngrams(
    ngrams: NGrams,
    bounds: list[Path],
    fanout: int,
    start_range: int,
    end_range: int,
    bucket: int,
) -> Rows:
    """Split the n-grams in [start_range, end_range) into automata. One spanning n ranges goes to one of n buckets."""
    split_starts = range(
        start_range, end_range, ceil((end_range - start_range) / fanout)
    )
    for start, partition in zip(
        split_starts, ngrams.split([bounds[i - 1] for i in split_starts[1:]])
    ):
        if partition:
            end = min(start + split_starts.step, end_range)
            yield start, end, bucket % (end - start), Automaton.build(
                partition
            ).to_bytes()


def _map_merged_automata(
    partial_automata: DataFrame, func: Callable[[tuple, NGrams], Rows], schema: str
) -> DataFrame:
    """Merge the automata in each bucket and call `func` with the bucket key and the merged n-grams."""

    def merge_buckets(rows: Rows) -> Rows:
        for bucket_key, bucket_rows in groupby(rows, lambda row: row[:-1]):
            yield from func(
                bucket_key,
                union([Automaton.from_bytes(row[-1]) for row in bucket_rows]),
            )
        pa.default_memory_pool().release_unused()

    return map_rows(
        partial_automata.repartition(*_BUCKET_KEYS).sortWithinPartitions(*_BUCKET_KEYS),
        merge_buckets,
        schema,
    )


def _to_count_rows(ngrams: NGrams) -> Rows:
    return ((path[0], b" ".join(path[1:]), count) for path, count in ngrams.items())


def _decode_text_columns(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {name: col(name).cast("string") for name in ("lang", "phrase")}
    )


@dataclass(frozen=True)
class NGramCounts:
    """N-gram counts as a materialized (range, automaton) table and the broadcast range boundaries.

    Phrases are lowercase words joined by single spaces. The empty phrase holds its language's total word count.
    """

    automata: DataFrame
    bounds: Broadcast

    def phrases(self) -> DataFrame:
        """Return all stored n-grams as (lang, phrase, count) rows."""

        def decode_automata(rows: Rows) -> Rows:
            for (serialized,) in rows:
                yield from _to_count_rows(union([Automaton.from_bytes(serialized)]))

        return _decode_text_columns(
            map_rows(self.automata.select("automaton"), decode_automata, _COUNT_SCHEMA)
        )

    def look_up(self, queries: DataFrame) -> DataFrame:
        """Return the `count` of each distinct (lang, phrase) in `queries`, omitting phrases that are not stored.

        Each range's queries are compiled into a unit-weight automaton and composed with its count automaton.
        """
        bounds = self.bounds

        def assign_ranges(rows: Rows) -> Rows:
            range_starts = bounds.value
            return (
                (bisect_right(range_starts, (lang, *phrase.split())), lang, phrase)
                for lang, phrase in rows
            )

        def look_up_counts(rows: Rows) -> Rows:
            for _, range_rows in groupby(rows, lambda row: row[0]):
                if serialized := next(range_rows)[3]:
                    counts = Automaton.from_bytes(serialized)
                    while paths := [
                        (row[1], *row[2].split())
                        for row in islice(range_rows, _PATHS_PER_LOOKUP)
                    ]:
                        yield from _to_count_rows(
                            compose(Automaton.build(NGrams.of(paths)), counts)
                        )

        distinct_queries = (
            queries.select(col("lang").cast("binary"), col("phrase").cast("binary"))
            .dropna()
            .distinct()
        )
        routed_queries = map_rows(
            distinct_queries, assign_ranges, "range int, lang binary, phrase binary"
        )
        copartitioned = routed_queries.unionByName(
            self.automata, allowMissingColumns=True
        ).repartition("range")
        return _decode_text_columns(
            map_rows(
                copartitioned.sortWithinPartitions("range", isnull("automaton")),
                look_up_counts,
                _COUNT_SCHEMA,
            )
        )


def count_ngrams(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    shard_bytes: int = SHARD_BYTES,
    fanout: int = FANOUT,
) -> NGramCounts:
    """Count n-grams of up to `max_words` words in `docs` (doc_id, text, lang), pruning counts below `min_count`.

    Text is ASCII-lowercased and split on spaces and tabs. N-grams may overlap but never cross `.,;:!?`
    or line breaks. Null text is treated as empty, a null language defaults to 'und', and long texts are
    not truncated. Rows with a null doc_id are ignored, duplicate IDs resolve to the maximum text, and no
    other columns are read. `shard_bytes` and `fanout` do not affect the counts.
    """
    if min_count < 1 or fanout < 2:
        raise ValueError("min_count must be at least 1, and fanout at least 2")
    content = coalesce("text", lit("")).cast("binary").alias("content")
    lang = coalesce("lang", lit(UNKNOWN_LANGUAGE)).cast("binary").alias("lang")
    deduplicated = deduplicate_by_key(
        docs.select("doc_id", struct(content, lang).alias("text"))
    )
    texts = deduplicated.select("doc_id", "text.lang", "text.content")
    bounds = docs.sparkSession.sparkContext.broadcast(
        _compute_range_bounds(texts, shard_bytes, max_words)
    )
    num_ranges = len(bounds.value) + 1
    fanout = choose_balanced_fanout(num_ranges, fanout)

    def build_partial_automata(rows: Rows) -> Rows:
        # Bucket by partition ID rather than by shard, so a retried task contributes the same counts to each bucket.
        bucket = TaskContext.get().partitionId()
        for shard in _iter_shards(rows, shard_bytes, max_words):
            yield from _partition_ngrams(
                _build_sorted_ngrams(shard, max_words),
                bounds.value,
                fanout,
                0,
                num_ranges,
                bucket,
            )
        # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    def split_bucket(bucket_key: tuple, merged: NGrams) -> Rows:
        return _partition_ngrams(merged, bounds.value, fanout, *bucket_key)

    def build_pruned_automaton(bucket_key: tuple, merged: NGrams) -> Rows:
        yield bucket_key[0], Automaton.build(merged.at_least(min_count)).to_bytes()

    partial_automata = map_rows(
        texts.select("lang", "content"),
        build_partial_automata,
        _PARTIAL_AUTOMATON_SCHEMA,
    )
    max_range_span = num_ranges
    while (max_range_span := ceil(max_range_span / fanout)) > 1:
        partial_automata = _map_merged_automata(
            partial_automata, split_bucket, _PARTIAL_AUTOMATON_SCHEMA
        )
    # Limit the Arrow batch size, since both the JVM and the Python worker hold each batch off-heap.
    with with_setting(docs.sparkSession, _ARROW_BATCH_BYTES, str(SHARD_BYTES)):
        return NGramCounts(
            materialize(
                _map_merged_automata(
                    partial_automata,
                    build_pruned_automaton,
                    "range int, automaton binary",
                ),
                "ngram_counts",
            ),
            bounds,
        )
