"""Exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, 2021).

Similar documents are partitioned into bounded-size groups, and the matrix records which tokens occur
in each. A document's overlap with a group's token union is an upper bound on its overlap with any
member, so members are compared only with documents whose bound meets the threshold.

The sparse matrix is accessed along both axes. Rows (rarest tokens only) identify candidate group pairs.
Columns are the groups' token unions, which are shuffled to the tasks that compare them.

Documents are deduplicated by shingle set and pruned if too few of their tokens occur elsewhere. The
first pass pairs groups with only the most central group for each token, which connects large clusters
of near-duplicates in linear time. The second pass compares the remaining pairs not yet connected.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from taplake.llm.batches import Rows, map_groups, map_rows
from taplake.llm.shingles import (
    Threshold,
    order_tokens_by_frequency,
    group_identical_sets,
    merge_components,
    build_prefix_postings,
    shingle_hashes,
    with_component_ids,
)
from taplake.llm.tables import filter_by_doc_ids, materialize, select_utf8_texts
from taplake.operators.joins import lookup_join

DOCS_PER_GROUP = 256
SHINGLES_PER_DOC = 1000
_GROUPS_PER_VISIT = 4
_WITNESS_EVERY = 10
_GROUP = "group long, `union` binary, components binary, sizes binary, bounds binary, columns binary"


class Group(NamedTuple):
    """A column of the token-group matrix. The tokens of member i are `union[columns[bounds[i]:bounds[i + 1]]]`."""

    union: np.ndarray
    components: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, members: list[tuple[int, int, list[int]]]) -> "Group":
        components, sizes, tokens = zip(*members)
        union, columns = np.unique(np.concatenate(tokens), return_inverse=True)
        return cls(
            union,
            np.array(components),
            np.array(sizes),
            np.cumsum([0, *map(len, tokens)]),
            columns,
        )

    @classmethod
    def from_bytes(cls, buffers: list[bytes]) -> "Group":
        return cls(*(np.frombuffer(buffer, np.int64).copy() for buffer in buffers))

    def overlaps(self, token_mask: np.ndarray) -> np.ndarray:
        """Count each member's tokens that are set in `token_mask`, a boolean mask over the union."""
        return np.add.reduceat(
            token_mask[self.columns], self.bounds[:-1], dtype=np.int64
        )

    def qualifying(
        self, queries: "Group", threshold: Threshold
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (query index, overlap mask) for queries whose overlap with this union could meet the threshold."""
        positions = np.searchsorted(self.union, queries.union).clip(
            max=len(self.union) - 1
        )
        in_union = self.union[positions] == queries.union
        max_overlap = queries.overlaps(in_union)
        for query in np.flatnonzero(
            threshold.is_met(
                max_overlap, queries.sizes, np.maximum(max_overlap, self.sizes.min())
            )
        ):
            token_indices = queries.columns[slice(*queries.bounds[query : query + 2])]
            token_mask = np.zeros(len(self.union), bool)
            token_mask[positions[token_indices[in_union[token_indices]]]] = True
            yield query, token_mask

    def links(
        self, queries: "Group", threshold: Threshold
    ) -> Iterator[tuple[int, int]]:
        """Verify candidate queries against this group's members, yielding only edges needed to merge components."""
        for query, token_mask in self.qualifying(queries, threshold):
            query_component = int(queries.components[query])
            if (self.components != query_component).any():
                is_similar = threshold.is_met(
                    self.overlaps(token_mask), queries.sizes[query], self.sizes
                )
                matched_components = list(
                    set(self.components[is_similar].tolist()) - {query_component}
                )
                self.components[np.isin(self.components, matched_components)] = (
                    query_component
                )
                yield from (
                    (query_component, component) for component in matched_components
                )


def _summarize_shingle_sets(
    contents: DataFrame, shingle_words: int, threshold: Threshold
) -> DataFrame:
    """Return each shingle set's size, digest and smallest tokens.

    `leading` holds as many tokens as a similar set could be missing, plus a tenth of the set size.
    """

    def summarize(rows: Rows) -> Rows:
        for doc_id, content in rows:
            tokens = shingle_hashes(content, shingle_words)
            size = len(tokens)
            leading = tokens[
                : size - threshold.least_overlap(size) + -(-size // _WITNESS_EVERY)
            ]
            yield doc_id, size, (
                xxh3_128_digest(tokens.tobytes()) if size else None
            ), leading.view(np.int64)

    return map_rows(
        contents,
        summarize,
        "doc_id long, n_shingles long, digest binary, leading array<long>",
    )


def _filter_candidate_docs(distinct_sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Keep documents whose overlap with the union of all other documents could meet the threshold.

    For any two similar sets, the smallest tenth of their shared tokens appears in both `leading` arrays.
    """
    postings = distinct_sets.select("doc_id", explode("leading").alias("token"))
    doc_frequencies = postings.groupBy("token").agg(
        count("*").alias("owners"), F.min("doc_id").alias("doc_id")
    )
    singleton_counts = (
        doc_frequencies.filter(col("owners") == 1).groupBy("doc_id").count()
    )
    doc_stats = distinct_sets.select(
        "doc_id", "n_shingles", F.size("leading").alias("leading")
    ).join(singleton_counts, "doc_id", "left")
    max_overlap = _WITNESS_EVERY * (col("leading") - coalesce("count", lit(0)))
    return doc_stats.filter(
        (max_overlap > 0)
        & threshold.is_met(max_overlap, col("n_shingles"), max_overlap)
    ).select("doc_id")


def _build_token_sets(contents: DataFrame, shingle_words: int) -> DataFrame:
    def tokenize(rows: Rows) -> Rows:
        for doc_id, content in rows:
            tokens = shingle_hashes(content, shingle_words)
            yield doc_id, len(tokens), tokens.view(np.int64)

    return map_rows(
        contents, tokenize, "doc_id long, n_shingles long, tokens array<long>"
    )


def _assign_groups(members: DataFrame, docs_per_group: int) -> DataFrame:
    """Add each member's `group` and that group's `load`, a document count weighted by length.

    Documents with the same minimum token are likely to be similar. Members of a large component are
    grouped separately so that their groups need not be compared with each other again.
    """
    large_components = (
        members.groupBy("component").count().filter(col("count") > docs_per_group)
    )
    large_component_id = when(col("count").isNotNull(), col("component"))
    bucketed = lookup_join(members, large_components, ["component"], "left").withColumn(
        "family", xxhash64("least_token", large_component_id)
    )
    weights = bucketed.groupBy("family").agg(
        F.sum(
            greatest(col("n_shingles") / SHINGLES_PER_DOC, lit(1)).cast("long")
        ).alias("weight")
    )
    n_groups = ceil(col("weight") / docs_per_group)
    group_id = xxhash64("family", pmod(xxhash64("doc_id"), n_groups))
    return lookup_join(bucketed, weights, ["family"]).select(
        *members.columns,
        group_id.alias("group"),
        ceil(col("weight") / n_groups).alias("load"),
    )


def _build_token_group_matrix(members: DataFrame, threshold: Threshold) -> DataFrame:
    """Build the matrix rows for prefix tokens. Each `cell` summarizes a group's members that contain the `token`.

    A cell's `component` is null if those members span multiple components.
    """
    cell = struct(
        F.max(col("largest_partner") / col("n_shingles")).alias("centrality"),
        struct(F.max("load").alias("load"), "group").alias("column"),
        F.min("n_shingles").alias("smallest"),
        F.max("largest_partner").alias("largest_partner"),
        when(F.min("component") == F.max("component"), F.min("component")).alias(
            "component"
        ),
    )
    cells = build_prefix_postings(members, threshold).groupBy("token", "group")
    return cells.agg(F.max("indexed").alias("indexed"), cell.alias("cell")).drop(
        "group"
    )


def _is_candidate_pair(left: Column, right: Column) -> Column:
    components_differ = coalesce(left["component"] != right["component"], lit(True))
    return (
        components_differ
        & (left["smallest"] <= right["largest_partner"])
        & (right["smallest"] <= left["largest_partner"])
    )


def _pair_central_cells(cells: DataFrame) -> DataFrame:
    """Pair each `cell` with itself and with its token's most central cell, stored in `other`."""
    central_cells = (
        cells.filter("indexed").groupBy("token").agg(F.max("cell").alias("centre"))
    )
    return lookup_join(cells, central_cells, ["token"]).withColumn(
        "other", explode(F.array("cell", "centre"))
    )


def _pair_remaining_cells(cells: DataFrame) -> DataFrame:
    """Pair each `cell` with every indexed cell (`other`) of its token, first pruning components that cannot match."""
    indexed = cells.filter("indexed").select(
        "token", "cell.component", col("cell").alias("other")
    )
    bounds = [
        F.min("other.smallest").alias("smallest"),
        F.max("other.largest_partner").alias("largest_partner"),
    ]
    components = indexed.groupBy("token", "component").agg(
        struct("component", *bounds).alias("all")
    )
    candidates = cells.join(components, "token").filter(
        _is_candidate_pair(col("cell"), col("all"))
    )
    return lookup_join(candidates, indexed, ["token", "component"])


def _batch_group_pairs(cell_pairs: DataFrame, docs_per_group: int) -> DataFrame:
    """Split candidate group pairs into batches (`lot`) of bounded load, keyed by the higher-load group (`host`)."""
    columns = [col("cell.column"), col("other.column")]
    candidates = cell_pairs.filter(_is_candidate_pair(col("cell"), col("other")))
    pairs = candidates.select(
        greatest(*columns)["group"].alias("host"), least(*columns).alias("guest")
    ).distinct()
    batch_counts = pairs.groupBy("host").agg(
        ceil(F.sum("guest.load") / (_GROUPS_PER_VISIT * docs_per_group)).alias("lots")
    )
    return lookup_join(pairs, batch_counts, ["host"]).select(
        "host", pmod("guest.group", "lots").alias("lot"), "guest.group"
    )


def _links(
    members: DataFrame, sets: DataFrame, visits: DataFrame, threshold: Threshold
) -> DataFrame:
    def serialize_group(key: tuple, documents: list[tuple]) -> Rows:
        yield *key, *(array.tobytes() for array in Group.of(documents))

    def compare_groups(key: tuple, rows: list[tuple]) -> Rows:
        groups = {group_id: Group.from_bytes(buffers) for group_id, _, *buffers in rows}
        for group_id, is_query, *_ in rows:
            if is_query:
                yield from groups[key[0]].links(groups[group_id], threshold)

    assignments = visits.selectExpr(
        "host", "lot", "stack(2, host, false, group, true) AS (group, is_guest)"
    )
    assignments = assignments.groupBy("host", "lot", "group").agg(
        F.max("is_guest").alias("is_guest")
    )
    active_members = materialize(
        members.join(assignments, "group", "left_semi").select(
            "doc_id", "group", "component"
        ),
        "grouped",
    )
    documents = active_members.join(
        filter_by_doc_ids(sets, active_members), "doc_id"
    ).select("group", "component", "n_shingles", "tokens")
    matrix = map_groups(documents, ["group"], serialize_group, _GROUP)
    return map_groups(
        assignments.join(matrix, "group"),
        ["host", "lot"],
        compare_groups,
        "a long, b long",
    )


def join_similar(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    docs_per_group: int = DOCS_PER_GROUP,
) -> DataFrame:
    """Cluster `docs` (doc_id, text) into connected components by the Jaccard similarity of their shingle sets.

    Returns one row per document with `n_shingles` and `component_id`, the smallest doc_id in its
    component. There are no false negatives, and the `similarity` threshold is inclusive.

    A text shorter than `shingle_words` is a single shingle. Null texts and texts with no words never
    match, and long texts are not truncated. Rows with a null id are dropped, duplicate ids keep the
    maximum text value, and no other columns are read. Empty input returns no rows. `docs_per_group`
    does not affect the result.
    """
    threshold = Threshold.of(similarity)
    contents = select_utf8_texts(docs)
    summaries = materialize(
        _summarize_shingle_sets(contents, shingle_words, threshold), "set_digests"
    )
    classes = materialize(group_identical_sets(summaries), "classes")
    distinct_sets = filter_by_doc_ids(
        summaries, classes.filter("doc_id <> class_id"), "left_anti"
    )
    candidates = materialize(
        _filter_candidate_docs(distinct_sets, threshold), "linkable"
    )
    sets = materialize(
        order_tokens_by_frequency(
            materialize(
                _build_token_sets(
                    filter_by_doc_ids(contents, candidates), shingle_words
                ),
                "tokens",
            ),
            threshold,
        ),
        "sets",
    )

    members = sets.withColumns(
        {"least_token": array_min("tokens"), "component": col("doc_id")}
    ).drop("tokens")
    for pair_cells in (_pair_central_cells, _pair_remaining_cells):
        grouped = materialize(_assign_groups(members, docs_per_group), "groups")
        cells = materialize(
            _build_token_group_matrix(grouped, threshold), "matrix_rows"
        )
        batched_pairs = materialize(
            _batch_group_pairs(pair_cells(cells), docs_per_group), "visits"
        )
        edges = materialize(_links(grouped, sets, batched_pairs, threshold), "links")
        members = merge_components(grouped.drop("group", "load"), edges)
    return with_component_ids(classes, members)
