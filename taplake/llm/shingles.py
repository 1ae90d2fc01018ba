"""Shared helpers for set similarity joins: word shingling, overlap bounds and component ID assignment."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
)
from xxhash import xxh3_64_intdigest

from taplake.llm.tables import materialize
from taplake.operators.components import connected_components
from taplake.operators.joins import lookup_join

Sizes = Column | np.ndarray | int


def shingle_hashes(content: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text with at least one word but
    fewer than `shingle_words` produces a single shingle.
    """
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, content.lower().split()), np.uint64
    )
    width = min(shingle_words, len(word_hashes))
    hashes = np.zeros(len(word_hashes) - width + 1 if width else 0, np.uint64)
    for offset in range(width):
        hashes = (hashes ^ word_hashes[offset : offset + len(hashes)]) * np.uint64(
            0x9E3779B97F4A7C15
        )
        hashes ^= hashes >> np.uint64(32)
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if width else hashes


@dataclass(frozen=True)
class Threshold:
    """Minimum Jaccard similarity, stored as the fraction `part` / `whole` for exact integer comparisons."""

    part: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        ratio = Fraction(similarity).limit_denominator(10_000)
        if not 0 < ratio <= 1:
            raise ValueError("similarity must be above 0 and at most 1")
        return cls(ratio.numerator, ratio.denominator)

    def is_met(
        self, overlap: Sizes, size: Sizes, other_size: Sizes
    ) -> Column | np.ndarray | bool:
        return self.whole * overlap >= self.part * (size + other_size - overlap)

    def least_overlap(self, size: int) -> int:
        return -(-size * self.part // self.whole)

    def largest_partner(self, overlap: Column, size: Column) -> Column:
        """Return the maximum candidate set size that can meet the threshold with at most `overlap` shared tokens."""
        return (
            call_function(
                "div", overlap.cast("long") * (self.part + self.whole), lit(self.part)
            )
            - size
        )


def group_identical_sets(digests: DataFrame) -> DataFrame:
    """Assign each document a `class_id`, the minimum `doc_id` with the same `digest`. Null digests never match."""
    class_ids = (
        digests.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("doc_id").alias("class_id"))
    )
    joined = lookup_join(
        digests.select("doc_id", "n_shingles", "digest"), class_ids, ["digest"], "left"
    )
    return joined.select(
        "doc_id", "n_shingles", coalesce("class_id", "doc_id").alias("class_id")
    )


def order_tokens_by_frequency(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Sort the tokens of `sets` (doc_id, n_shingles, tokens) by ascending frequency for prefix filtering.

    Each set keeps only the `n_shared` tokens that also occur in another set, and is dropped if it has too
    few to meet the threshold. The first token common to two similar sets is in the `prefix` of both.
    """
    postings = sets.select("doc_id", "n_shingles", explode("tokens").alias("token"))
    shared_tokens = postings.groupBy("token").count().filter(col("count") > 1)
    sorted_tokens = sort_array(collect_list(struct("count", "token")))["token"]
    ordered_sets = (
        lookup_join(postings, shared_tokens, ["token"])
        .groupBy("doc_id", "n_shingles")
        .agg(sorted_tokens.alias("tokens"))
    )
    overlap_slack = (
        F.size("tokens").cast("long") * threshold.whole
        - col("n_shingles") * threshold.part
    )
    prefix = F.slice(
        "tokens",
        1,
        call_function("div", overlap_slack, lit(threshold.whole)).cast("int") + 1,
    )
    return ordered_sets.filter(overlap_slack >= 0).withColumns(
        {"n_shared": F.size("tokens"), "prefix": prefix}
    )


def build_prefix_postings(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Explode the prefixes from `order_tokens_by_frequency` into one row per `token`.

    `largest_partner` is the maximum size of a matching set if this is the first token they share. A row is
    `indexed` if that bound is at least the set's own size, which holds for the smaller set of a similar pair.
    """
    postings = sets.select("*", posexplode("prefix").alias("place", "token")).drop(
        "prefix"
    )
    max_candidate_size = threshold.largest_partner(
        col("n_shared") - col("place"), col("n_shingles")
    )
    return postings.withColumns(
        {
            "largest_partner": max_candidate_size,
            "indexed": max_candidate_size >= col("n_shingles"),
        }
    )


def merge_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components connected by `links` (a, b) and update each member's `component`."""
    edges = links.select(col("a").cast("string"), col("b").cast("string"))
    nodes = members.withColumn("node", col("component").cast("string")).drop(
        "component"
    )
    merged = connected_components(nodes, "node", edges).drop("node")
    return merged.withColumn("component", col("component").cast("long"))


def with_component_ids(classes: DataFrame, members: DataFrame) -> DataFrame:
    """Assign each document a `component_id`, the minimum `doc_id` in its connected component.

    `members` gives the `component` of each linked class. Unlinked classes fall back to their `class_id`.
    """
    members = materialize(
        members.select(col("doc_id").alias("class_id"), "component"), "components"
    )
    component_ids = members.groupBy("component").agg(
        F.min("class_id").alias("component_id")
    )
    class_to_component = lookup_join(members, component_ids, ["component"]).select(
        "class_id", "component_id"
    )
    joined = lookup_join(classes, class_to_component, ["class_id"], "left")
    return joined.select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "class_id").alias("component_id"),
    )
