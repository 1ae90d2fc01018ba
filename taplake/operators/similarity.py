"""Fuzzy name matching by trigram Jaccard similarity.

The search is exact and uses prefix filtering (Xiao et al., 2008). With each name's trigrams sorted by
ascending frequency, two similar names must share two trigrams in their prefixes. Only those pairs are
compared, so frequent trigrams, like those of 'brewing company', do not generate candidates.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from taplake.functions.text import ascii_lower, collapse_spaces, trigrams
from taplake.operators.joins import lookup_join, tiled_join
from taplake.runtime import materialize

MIN_SIMILARITY = Fraction(4, 5)
ROWS_PER_TILE = 2_000

# Names with more trigrams than this are indexed by single trigrams, as they would generate too many pairs.
_LONG_NAME = 64


def _meets_threshold(count: Column, total: Column, threshold: Fraction) -> Column:
    return count * threshold.denominator >= total * threshold.numerator


def _build_signatures(names: DataFrame, threshold: Fraction) -> DataFrame:
    """Build each name's blocking keys, with an upper bound (`share`) on the overlap of pairs first matched there.

    Each trigram also flips one bit of the name's `bitmap` (Sandes et al., 2020), so the Hamming distance
    between two bitmaps is a lower bound on the number of differing trigrams.
    """
    grams = names.select("name", "name_state", explode("grams").alias("gram"))
    gram_counts = grams.groupBy("gram").agg(F.count("*").alias("uses"))
    grams_by_frequency = sort_array(collect_list(struct("uses", "gram")))["gram"]
    size = col("size")
    max_mismatches = (size * (1 - threshold).numerator / threshold.denominator).cast(
        "int"
    )

    # Append an empty sentinel so that a name with only one trigram still generates a pair.
    prefixes = (
        lookup_join(grams, gram_counts, ["gram"])
        .groupBy("name", "name_state")
        .agg(
            F.count("*").cast("int").alias("size"),
            expr("bit_xor(shiftleft(1L, hash(gram)))").alias("bitmap"),
            array_append(grams_by_frequency, "").alias("prefix"),
        )
        .withColumn("prefix", F.slice("prefix", 1, max_mismatches + 2))
        .select("*", posexplode("prefix").alias("at", "gram"))
    )
    may_match_short = _meets_threshold(lit(_LONG_NAME), size, threshold)
    preceding_grams = when(may_match_short, F.slice("prefix", 1, col("at"))).otherwise(
        array()
    )
    single_gram_marker = when(size > _LONG_NAME, array(lit(None))).otherwise(array())
    return prefixes.withColumn(
        "earlier", explode(concat(preceding_grams, single_gram_marker))
    ).select(
        xxhash64("name_state", "earlier", "gram").alias("signature"),
        "name",
        "size",
        "bitmap",
        (size - col("at") + isnotnull("earlier").cast("int")).alias("share"),
    )


def _generate_candidate_pairs(
    names: DataFrame, threshold: Fraction, rows_per_tile: int
) -> DataFrame:
    """Return a superset of the name pairs that meet the similarity threshold."""
    signatures = materialize(_build_signatures(names, threshold))

    # To meet the threshold, trigram sets of sizes m and n must overlap by at least this fraction of m + n.
    min_overlap_ratio = threshold / (1 + threshold)
    short_prefix_signatures = signatures.filter(
        _meets_threshold(col("share"), 2 * col("size"), min_overlap_ratio)
    )
    pairs = tiled_join(
        signatures.toDF("signature", "b", "size_b", "bitmap_b", "share_b"),
        short_prefix_signatures.toDF("signature", "a", "size_a", "bitmap_a", "share_a"),
        "signature",
        rows_per_tile,
    )
    is_ordered = expr("size_a < size_b OR (size_a = size_b AND a < b)")
    total_size = col("size_a") + col("size_b")
    bitmap_bound = (
        total_size - bit_count(col("bitmap_a").bitwiseXOR(col("bitmap_b")))
    ) / 2
    max_overlap = least("share_a", "share_b", "size_a", bitmap_bound)
    return (
        pairs.filter(
            is_ordered & _meets_threshold(max_overlap, total_size, min_overlap_ratio)
        )
        .select("a", "b")
        .distinct()
    )


def find_similar_names(
    listings: DataFrame,
    threshold: Fraction = MIN_SIMILARITY,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Return all id pairs in the same state whose names have a trigram Jaccard similarity of at least `threshold`.

    Matching runs on each state's distinct names, which are expanded to id pairs only in the final step.
    """
    normalized = listings.select(
        "id_brewery",
        "name_state",
        collapse_spaces(ascii_lower("name_brewery")).alias("text"),
    )
    normalized = materialize(
        normalized.filter(isnotnull("name_state") & (length("text") >= 3))
    )
    names = normalized.groupBy("name_state", "text").agg(F.count("*").alias("ids"))
    names = materialize(
        names.withColumns(
            {"name": monotonically_increasing_id(), "grams": trigrams("text")}
        )
    )

    def build_join_side(alias: str) -> DataFrame:
        return names.select("name", "name_state", "grams").toDF(
            alias, f"state_{alias}", f"grams_{alias}"
        )

    fuzzy_matches = (
        _generate_candidate_pairs(names, threshold, rows_per_tile)
        .join(build_join_side("a"), "a")
        .join(build_join_side("b"), "b")
        .withColumn("shared", F.size(array_intersect("grams_a", "grams_b")))
        .withColumn("either", F.size("grams_a") + F.size("grams_b") - col("shared"))
        .filter(
            (col("state_a") == col("state_b"))
            & _meets_threshold(col("shared"), col("either"), threshold)
        )
        .select("a", "b", (col("shared") / col("either")).alias("similarity"))
    )
    exact_matches = (
        names.filter(col("ids") > 1)
        .select("name", "name", lit(1.0))
        .toDF(*fuzzy_matches.columns)
    )

    ids = materialize(
        normalized.join(names, ["name_state", "text"]).select(
            "name", "id_brewery", "name_state"
        )
    )
    matches_with_left_id = fuzzy_matches.union(exact_matches).join(
        ids.toDF("a", "one", "name_state"), "a"
    )
    return (
        tiled_join(
            matches_with_left_id,
            ids.drop("name_state").toDF("b", "other"),
            "b",
            rows_per_tile,
        )
        .filter((col("a") != col("b")) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("id_a"),
            greatest("one", "other").alias("id_b"),
            "name_state",
            "similarity",
        )
    )
