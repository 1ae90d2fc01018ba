"""Benchmark decontamination using a prefix-filtered set join, built on native DataFrame functions.

Each window of benchmark words is treated as a set of shingles. A document containing the window must
contain all of them, so the rarest shingle (a prefix of length one) is sufficient as the join key. The
corpus is scanned twice: once to count benchmark shingles and once to locate prefix tokens. Candidates
are checked against the document bounds and then verified word by word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from taplake.llm.tables import materialize, select_texts
from taplake.llm.words import explode_words, is_first_word_row, split_words
from taplake.operators.joins import lookup_join

SHINGLE_WORDS = 3
SIEVE_SLOTS = 1 << 22


def _hash_shingle(words_col: str, position: Column, size: Column | int) -> Column:
    """Hash `size` consecutive words starting at `position`."""
    return xxhash64(
        *[
            when(lit(offset) < size, get(words_col, position + offset))
            for offset in range(SHINGLE_WORDS)
        ]
    )


def _extract_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct windows of each `item_id` as arrays of words."""
    items = benchmark.filter(col("item_id").isNotNull()).select(
        "item_id", split_words("text").alias("words")
    )
    starts = sequence(lit(1), greatest(F.size("words") - window_words + 1, lit(1)))
    exploded = items.filter(F.size("words") > 0).select(
        "item_id", "words", explode(starts).alias("start")
    )
    return exploded.select(
        "item_id", F.slice("words", "start", window_words).alias("window")
    ).distinct()


def _extract_window_shingles(windows: DataFrame) -> DataFrame:
    """Return each distinct window's shingles and their `offset`. A very short window yields one shingle."""
    with_size = (
        windows.select("window")
        .distinct()
        .withColumn("size", least(F.size("window"), lit(SHINGLE_WORDS)))
    )
    exploded = with_size.withColumn(
        "offset", explode(sequence(lit(0), F.size("window") - col("size")))
    )
    return exploded.withColumn(
        "token", _hash_shingle("window", col("offset"), col("size"))
    )


def _flag_candidate_shingles(
    texts: DataFrame, shingle_sizes: list[int], target_tokens: DataFrame
) -> DataFrame:
    """Return every corpus shingle, with `likely` set to true if its token may be in `target_tokens`.

    The hash filter has at most SIEVE_SLOTS rows, so it can be broadcast regardless of benchmark size.
    As it fills up, more false positives reach the exact join.
    """
    hash_filter = target_tokens.select(
        pmod("token", lit(SIEVE_SLOTS)).alias("slot"), lit(True).alias("likely")
    ).distinct()
    exploded = texts.select("doc_id", split_words("text").alias("words")).select(
        "doc_id", "words", explode_words()
    )
    return (
        exploded.withColumn(
            "size",
            (
                explode(lit(shingle_sizes))
                if len(shingle_sizes) > 1
                else lit(shingle_sizes[0])
            ),
        )
        .withColumn("token", _hash_shingle("words", col("position"), col("size")))
        .withColumn("slot", pmod("token", lit(SIEVE_SLOTS)))
        .join(broadcast(hash_filter), "slot", "left")
    )


def _select_rarest_shingles(
    texts: DataFrame, shingle_sizes: list[int], tokens: DataFrame
) -> DataFrame:
    """Select each window's rarest shingle in the corpus, dropping windows with a shingle that never occurs."""
    counts = (
        _flag_candidate_shingles(texts, shingle_sizes, tokens)
        .filter("likely")
        .groupBy("token")
        .count()
    )
    with_counts = lookup_join(tokens, counts, ["token"], "left").fillna({"count": 0})
    rarest = with_counts.groupBy("window").agg(
        F.min(struct("count", "token", "offset")).alias("rarest")
    )
    return rarest.select("window", "rarest.*").filter(col("count") > 0).drop("count")


def _find_candidate_positions(
    texts: DataFrame, shingle_sizes: list[int], prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Return candidate prefix token positions with their context, plus one row per document for its word count."""
    shingles = _flag_candidate_shingles(texts, shingle_sizes, prefixes)
    context_start = greatest(col("position") - window_words, lit(0))
    is_first_row = is_first_word_row() & (col("size") == shingle_sizes[0])
    return shingles.filter(col("likely") | is_first_row).select(
        "doc_id",
        F.size("words").alias("n_words"),
        is_first_row.alias("opening"),
        "position",
        when(col("likely"), col("token")).alias("token"),
        context_start.alias("context_start"),
        when(
            col("likely"), F.slice("words", context_start + 1, 2 * window_words)
        ).alias("context"),
    )


def _find_window_occurrences(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the `start` position of every occurrence of each `window`."""
    length = F.size("window")
    candidates = probes.join(prefixes, "token").withColumn(
        "start", col("position") - col("offset")
    )
    in_bounds = (col("start") >= 0) & (col("start") + length <= col("n_words"))
    candidate_words = when(
        in_bounds, F.slice("context", col("start") - col("context_start") + 1, length)
    )
    return candidates.filter(candidate_words == col("window")).select(
        "doc_id", "start", "window"
    )


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Find where `docs` (doc_id, text) contain `window_words` consecutive words from `benchmark` (item_id, text).

    Returns one row per document with `n_words`, `hit_words` (sorted positions of words covered by a
    matching window) and `item_ids` (sorted ids of the matching items).

    An item shorter than `window_words` is a single window. Items with no words or a null id never
    match, and all rows sharing an item_id are used. Null or empty documents have no words and no hits.
    Long texts are not truncated. Documents with a null id are dropped, duplicate ids keep the maximum
    text value, and no other columns are read. Empty input returns no rows.
    """
    texts = select_texts(docs)
    windows = materialize(
        _extract_benchmark_windows(benchmark, window_words), "benchmark_windows"
    )
    tokens = _extract_window_shingles(windows)
    shingle_sizes = sorted(
        row.size for row in tokens.select("size").distinct().collect()
    ) or [SHINGLE_WORDS]
    prefixes = materialize(
        _select_rarest_shingles(texts, shingle_sizes, tokens), "benchmark_prefixes"
    )
    probes = materialize(
        _find_candidate_positions(texts, shingle_sizes, prefixes, window_words),
        "benchmark_probes",
    )

    covered_positions = sequence("start", col("start") + F.size("window") - 1)
    hits = materialize(_find_window_occurrences(probes, prefixes), "benchmark_hits")
    hit_words = sort_array(
        array_distinct(flatten(collect_set(covered_positions)))
    ).alias("hit_words")
    matched_items = hits.select("doc_id", "window").distinct().join(windows, "window")
    overlaps = (
        probes.filter("opening")
        .select("doc_id", col("n_words").cast("long"))
        .join(hits.groupBy("doc_id").agg(hit_words), "doc_id", "left")
        .join(
            matched_items.groupBy("doc_id").agg(
                sort_array(collect_set("item_id")).alias("item_ids")
            ),
            "doc_id",
            "left",
        )
    )
    return overlaps.withColumns(
        {name: coalesce(name, array()) for name in ("hit_words", "item_ids")}
    )
