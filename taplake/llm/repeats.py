"""Exact substring deduplication (Lee et al., 2022) using a bucketed suffix array.

A window is the first `min_bytes` of a suffix. Suffixes are bucketed by their window's anchor (its
minimizer, the substring with the smallest hash), so equal windows always share a bucket. Adjacent
suffixes usually have the same anchor and are shuffled as a single text segment, which keeps the shuffle
near the size of the repeated text instead of `min_bytes` times the corpus.

1. Shuffle only the anchor hashes. A segment whose anchor occurs only once cannot contain a repeat.
2. Extract the remaining segments and deduplicate them, keeping a count of copies.
3. Sort the suffixes of a few buckets at a time in each task (`suffix_sort`) and emit the unique windows.
4. Re-bucket skewed buckets using longer anchors, up to the full window length.

Hashes are used only for partitioning. Duplicate windows are confirmed by comparing their bytes.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, flatten

from taplake.llm.batches import Rows, map_rows
from taplake.llm.suffix_sort import flag_repeated_starts
from taplake.llm.tables import materialize, select_utf8_texts
from taplake.operators.joins import lookup_join

SEGMENTS_PER_BUCKET = 2000
BYTES_PER_SORT = 1 << 18
WINDOWS_PER_SLICE = 1 << 16
WINDOWS_PER_RUN = 1 << 10

_BYTE_HASHES, _FACTORS = np.split(
    np.random.default_rng(0).integers(1 << 64, size=320, dtype=np.uint64) | 1, [256]
)
_POSITION_BITS = np.uint64((1 << 24) - 1)
_SEGMENT = "bucket long, doc_id long, start long, content binary, copies long"


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, in O(log width) passes."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], span.bit_length())
        span += step
    return values


def iter_anchor_runs(
    content: bytes, min_bytes: int, anchor_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield runs of windows that share an anchor, as arrays of anchor hash, start, end and a recurrence flag.

    In periodic text the same anchor recurs within a single run. Runs are split every WINDOWS_PER_RUN windows.
    """
    for offset in range(0, len(content) - min_bytes + 1, WINDOWS_PER_SLICE):
        chunk = np.frombuffer(
            content[offset : offset + WINDOWS_PER_SLICE + min_bytes - 1], np.uint8
        )
        hashes = _rolling_reduce(
            _BYTE_HASHES[chunk],
            anchor_bytes,
            lambda left, right, level: left * _FACTORS[level] + right,
        )
        packed_keys = hashes & ~_POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _rolling_reduce(
            packed_keys,
            min_bytes - anchor_bytes + 1,
            lambda left, right, _: np.minimum(left, right),
        )
        anchors = hashes[minimizers & _POSITION_BITS].view(np.int64)
        bounds = np.flatnonzero(
            np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        )
        if len(long_runs := np.flatnonzero(np.diff(bounds) > WINDOWS_PER_RUN)):
            split_points = [
                np.arange(bounds[i], bounds[i + 1], WINDOWS_PER_RUN) for i in long_runs
            ]
            bounds = np.union1d(bounds, np.concatenate(split_points))
        starts, ends = bounds[:-1], bounds[1:]
        yield anchors[starts], starts + offset, ends + offset, minimizers[
            starts
        ] != minimizers[ends - 1]


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end of each run of True values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _extract_anchors(
    contents: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor_runs = [
                (np.full(len(runs[0]), doc_id), *runs)
                for doc_id, content in zip(
                    batch["doc_id"].to_pylist(), batch["content"]
                )
                for runs in iter_anchor_runs(content.as_py(), min_bytes, anchor_bytes)
            ]
            if anchor_runs:
                columns = list(map(np.concatenate, zip(*anchor_runs)))
                yield pa.record_batch(
                    columns, ["doc_id", "bucket", "start", "end", "recurs"]
                )

    return contents.mapInArrow(
        find_anchors, "doc_id long, bucket long, start long, end long, recurs boolean"
    )


def _find_shared_runs(anchors: DataFrame) -> DataFrame:
    """Collect each document's runs of windows whose anchor occurs more than once in the corpus."""
    occurrences = F.sum(1 + col("recurs").cast("int")).alias("occurrences")
    shared_buckets = (
        anchors.groupBy("bucket")
        .agg(occurrences)
        .filter(col("occurrences") > 1)
        .select("bucket")
    )
    runs = lookup_join(anchors.drop("recurs"), shared_buckets, ["bucket"])
    return runs.groupBy("doc_id").agg(
        flatten(collect_list(array("bucket", "start", "end"))).alias("shared")
    )


def _extract_segments(
    contents: DataFrame, shared_runs: DataFrame, min_bytes: int
) -> DataFrame:
    def slice_documents(rows: Rows) -> Rows:
        for doc_id, content, runs in rows:
            for bucket, start, end in zip(runs[0::3], runs[1::3], runs[2::3]):
                yield bucket, doc_id, start, content[start : end + min_bytes - 1], 1

    return map_rows(contents.join(shared_runs, "doc_id"), slice_documents, _SEGMENT)


def _split_segments(
    segments: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    def split_by_anchor(rows: Rows) -> Rows:
        for _, doc_id, offset, content, copies in rows:
            for runs in iter_anchor_runs(content, min_bytes, anchor_bytes):
                for bucket, start, end in zip(
                    *[column.tolist() for column in runs[:3]]
                ):
                    yield bucket, doc_id, offset + start, content[
                        start : end + min_bytes - 1
                    ], copies

    return map_rows(segments, split_by_anchor, _SEGMENT)


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate segments and sum their `copies`.

    `doc_id` and `start` are only reliable when `copies` is 1. Other segments cannot contain a unique window.
    """
    deduplicated = segments.groupBy("bucket", "content").agg(
        F.min("doc_id").alias("doc_id"),
        F.min("start").alias("start"),
        F.sum("copies").alias("copies"),
    )
    return deduplicated.select(segments.columns)


def _iter_sort_blocks(segments: Rows) -> Iterator[list[tuple]]:
    """Batch whole buckets into blocks of about BYTES_PER_SORT, skipping buckets with only duplicated segments."""
    block, block_bytes = [], 0
    for _, group in groupby(segments, lambda segment: segment[0]):
        bucket = list(group)
        if any(copies == 1 for *_, copies in bucket):
            block += bucket
            block_bytes += sum(len(segment[3]) for segment in bucket)
        if block_bytes >= BYTES_PER_SORT:
            yield block
            block, block_bytes = [], 0
    if block:
        yield block


def _find_unique_runs_in_block(block: list[tuple], min_bytes: int) -> Iterable[tuple]:
    _, doc_ids, doc_offsets, contents, copies = zip(*block)
    lengths = np.array([len(content) for content in contents])
    block_offsets = np.cumsum(lengths) - lengths
    segment_ids = np.repeat(np.arange(len(block)), lengths)
    starts = np.flatnonzero(
        np.arange(len(segment_ids)) + min_bytes
        <= (block_offsets + lengths)[segment_ids]
    )
    is_repeated = flag_repeated_starts(b"".join(contents), starts, min_bytes)

    is_unique = np.zeros(len(segment_ids), bool)
    is_unique[starts] = ~is_repeated & (np.array(copies) == 1)[segment_ids[starts]]
    runs = _find_true_runs(is_unique)
    run_segment_ids = segment_ids[runs[:, 0]]
    runs += (np.array(doc_offsets) - block_offsets)[run_segment_ids, None]
    return zip(np.array(doc_ids)[run_segment_ids].tolist(), *runs.T.tolist())


def _find_unique_runs(segments: DataFrame, min_bytes: int) -> DataFrame:
    def find_runs_in_partition(rows: Rows) -> Rows:
        for block in _iter_sort_blocks(rows):
            yield from _find_unique_runs_in_block(block, min_bytes)

    by_bucket = segments.repartition("bucket").sortWithinPartitions("bucket")
    return map_rows(
        by_bucket, find_runs_in_partition, "doc_id long, start long, end long"
    )


def _find_unique_windows(
    segments: DataFrame, min_bytes: int, anchor_bytes: int, segments_per_bucket: int
) -> DataFrame:
    """Collect each document's runs of windows that occur exactly once in `segments`."""
    results = []
    while True:
        segments = materialize(_deduplicate_segments(segments), "repeat_segments")
        bucket_sizes = segments.groupBy("bucket").count()
        skewed_buckets = materialize(
            bucket_sizes.filter(col("count") > segments_per_bucket).select("bucket"),
            "crowded_buckets",
        )
        if anchor_bytes == min_bytes or skewed_buckets.isEmpty():
            results.append(_find_unique_runs(segments, min_bytes))
            break
        results.append(
            _find_unique_runs(
                segments.join(skewed_buckets, "bucket", "left_anti"), min_bytes
            )
        )
        anchor_bytes = min_bytes - (min_bytes - anchor_bytes) // 4
        segments = _split_segments(
            segments.join(skewed_buckets, "bucket", "left_semi"),
            min_bytes,
            anchor_bytes,
        )
    runs = reduce(DataFrame.union, results)
    return runs.groupBy("doc_id").agg(
        flatten(collect_list(array("start", "end"))).alias("unique")
    )


def _compute_removed_spans(
    size: int, shared_runs: list[int], unique_runs: list[int], min_bytes: int
) -> list[list[int]]:
    is_repeated = np.zeros(size, bool)
    is_removed = np.zeros(size, bool)
    for start, end in zip(shared_runs[1::3], shared_runs[2::3]):
        is_repeated[start:end] = True
    for start, end in zip(unique_runs[0::2], unique_runs[1::2]):
        is_repeated[start:end] = False
    for start, end in _find_true_runs(is_repeated).tolist():
        is_removed[start : end + min_bytes - 1] = True
    return _find_true_runs(is_removed).tolist()


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    segments_per_bucket: int = SEGMENTS_PER_BUCKET,
) -> DataFrame:
    """Remove every repeated substring of at least `min_bytes` from `docs` (doc_id, text).

    Returns one row per document with `n_bytes` (UTF-8 length), `removed` (start and end of each maximal
    removed span) and `kept` (the remaining bytes; a span boundary may split a multi-byte character).
    All occurrences are removed, including the first. Repeats may overlap or occur within one document,
    but a match never crosses a document boundary.

    Texts shorter than `min_bytes` are unchanged, null text is treated as empty, and long texts are not
    truncated. Rows with a null ID are dropped, duplicate IDs keep the lexicographically greatest text,
    and no other columns are read. Empty input returns no rows.
    """
    if not 2 <= min_bytes <= 1 << 20:
        raise ValueError("min_bytes must lie between 2 and 2 ** 20")
    contents = select_utf8_texts(docs)
    anchor_bytes = max(min_bytes // 3, 1)
    anchors = materialize(
        _extract_anchors(contents, min_bytes, anchor_bytes), "repeat_anchors"
    )
    shared_windows = materialize(_find_shared_runs(anchors), "shared_windows")
    segments = _extract_segments(contents, shared_windows, min_bytes)
    unique_windows = materialize(
        _find_unique_windows(segments, min_bytes, anchor_bytes, segments_per_bucket),
        "unique_windows",
    )

    def remove_spans(rows: Rows) -> Rows:
        for doc_id, content, shared_runs, unique_runs in rows:
            spans = (
                _compute_removed_spans(
                    len(content), shared_runs, unique_runs or [], min_bytes
                )
                if shared_runs
                else []
            )
            bounds = [0, *(bound for span in spans for bound in span), len(content)]
            remaining_content = b"".join(
                content[start:end] for start, end in zip(bounds[0::2], bounds[1::2])
            )
            yield doc_id, len(content), list(map(tuple, spans)), remaining_content

    docs_with_runs = contents.join(shared_windows, "doc_id", "left").join(
        unique_windows, "doc_id", "left"
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    return map_rows(docs_with_runs, remove_spans, schema)
