"""Collocation mining: find phrases whose parts rarely occur separately.

Phrase counts come from the count automata in `ngram_counts`. Subphrase counts are looked up by automaton composition.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from taplake.llm.ngram_counts import NGramCounts, count_ngrams
from taplake.llm.tables import materialize
from taplake.operators.joins import lookup_join

SCORE_SCALE = 1_000_000
_TOP_ROWS_PER_BUCKET = 32


def _to_decimal(name: str) -> Column:
    """Cast a count column to decimal, so that the products in a score are exact for counts below 10 ** 16."""
    return col(name).cast("decimal(19,0)")


def _split_candidates(candidates: DataFrame, counts: NGramCounts) -> DataFrame:
    """Split each candidate at every word boundary `k` into `head` and `tail`, with their counts `l` and `r`."""
    word_count = size(split("phrase", " "))
    splits = candidates.withColumn("words", word_count).withColumn(
        "k", explode(sequence(lit(1), word_count - 1))
    )
    splits = splits.selectExpr(
        "*",
        "substring_index(phrase, ' ', k) AS head",
        "substring_index(phrase, ' ', k - words) AS tail",
    )
    part_counts = materialize(
        counts.look_up(
            splits.select("lang", explode(array("head", "tail")).alias("phrase"))
        ),
        "parts",
    )
    for part_col, count_col in (("head", "l"), ("tail", "r")):
        splits = lookup_join(
            splits, part_counts.toDF("lang", part_col, count_col), ["lang", part_col]
        )
    return splits


def _rank_top_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Rank each language's `top` rows in stages over hash buckets, so that no task sorts a whole language."""
    num_buckets = max(ceil(scored.count() / top), 2)
    while num_buckets > 1:
        num_buckets = ceil(num_buckets / _TOP_ROWS_PER_BUCKET)
        bucket_window = Window.partitionBy(
            "lang", pmod(xxhash64("phrase"), lit(num_buckets))
        )
        rank = row_number().over(
            bucket_window.orderBy(desc("score"), desc("a"), "phrase")
        )
        scored = scored.withColumn("rank", rank).filter(col("rank") <= top)
    return scored.withColumn("rank", col("rank").cast("long"))


def rank_collocations(
    counts: NGramCounts, nested_percent: int = 50, top: int = 2000
) -> DataFrame:
    """Return each language's `top` multi-word phrases in `counts`: lang, rank, phrase, a, l, r, n and score.

    A phrase that occurs `a` times, split into parts that occur `l` and `r` times, scores
    floor(SCORE_SCALE * a * a / (l * r)). The lowest-scoring split is used, or the earliest on a tie.
    A phrase is dropped if a longer one containing it accounts for at least `nested_percent` percent of its occurrences.
    Score ties are broken by descending frequency, then by byte order. `n` is the language's total word count.
    """
    phrases = materialize(counts.phrases(), "phrases")
    candidates = phrases.filter(col("phrase").contains(" ")).withColumnRenamed(
        "count", "a"
    )
    splits = materialize(_split_candidates(candidates, counts), "cuts")

    # Counts never increase as phrases grow, so checking prefixes and suffixes is enough to find all nested phrases.
    parts = splits.selectExpr(
        "lang", "a", "stack(2, head, l, tail, r) AS (phrase, count)"
    )
    nested = parts.filter(
        col("phrase").contains(" ")
        & (100 * _to_decimal("a") >= nested_percent * _to_decimal("count"))
    )

    score = call_function(
        "div",
        SCORE_SCALE * _to_decimal("a") * _to_decimal("a"),
        _to_decimal("l") * _to_decimal("r"),
    ).alias("score")
    min_score_splits = splits.groupBy("lang", "phrase").agg(
        F.min(struct(score, "k", "a", "l", "r")).alias("cut")
    )
    non_nested = min_score_splits.join(
        nested.select("lang", "phrase"), ["lang", "phrase"], "left_anti"
    )
    top_phrases = _rank_top_per_language(
        materialize(non_nested.select("lang", "phrase", "cut.*"), "collocations"), top
    )
    totals = phrases.filter(col("phrase") == "").select("lang", col("count").alias("n"))
    return lookup_join(top_phrases, totals, ["lang"]).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def mine_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    nested_percent: int = 50,
    top: int = 2000,
) -> DataFrame:
    """Count the phrases in `docs` (doc_id, text, lang) with `count_ngrams` and rank them with `rank_collocations`.

    Null text is treated as empty, a null language as 'und', and long text is not truncated. Rows with a null id
    are ignored, duplicate ids keep the text that sorts last, and no other columns are read. Empty input,
    or a language with no qualifying phrase, produces no rows.
    """
    return rank_collocations(
        count_ngrams(docs, max_words, min_count), nested_percent, top
    )
