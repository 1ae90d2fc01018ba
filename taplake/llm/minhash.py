"""Near-duplicate detection using an inverted-index join on MinHash signatures.

Documents with identical shingle sets are reduced to one representative, which is indexed by the
(coordinate, value) tokens of its signature. A candidate pair must collide on enough coordinates, so
it must share one of its rarest tokens. Only the posting lists for that prefix are merged. Long lists
are skipped, and their collisions are checked directly in the signatures. Candidates are verified
against their full shingle sets, and the resulting edges are merged into connected components.

Candidate pairs are never materialized as rows. Similar documents are grouped into blocks of bounded
size, and the merge selects the documents needed for each pair of blocks (a tile). Each tile is verified
in one task, which emits only spanning edges. Large duplicate groups are first connected in linear time
by comparing each block with the group's first block, so the merge can skip already connected pairs.
Texts that share only a template collide often without being similar, so the posting lists of oversized
(multi-block) groups are first split using exact size and prefix filters on their shingles.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, chain
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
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

DOCS_PER_BLOCK = 256
SHINGLES_PER_DOC = 1000
_SHARE_FOR_WHOLE_BLOCK = 1 / 16
_SHINGLES_PER_PASS = 4096
_TILE = ["low_block", "high_block"]


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for matching documents on `shingle_words`-word shingles at a minimum Jaccard `similarity`.

    `miss_rate` is the probability that a pair exactly at the threshold has too few collisions to
    become a candidate. This false negative rate drops steeply as similarity increases.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 64
    miss_rate: float = 1e-6

    @cached_property
    def min_collisions(self) -> int:
        n, p = self.coordinates, self.similarity
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return max(
            next(
                k
                for k, probability in enumerate(binomial_cdf)
                if probability > self.miss_rate
            ),
            1,
        )

    @cached_property
    def _factors(self) -> np.ndarray:
        return (
            np.random.default_rng(0).integers(
                1 << 64, size=self.coordinates, dtype=np.uint64
            )
            | 1
        )

    def shingles(self, content: bytes) -> np.ndarray:
        return shingle_hashes(content, self.shingle_words)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum value of each hash function. Values from different coordinates do not collide."""
        offsets = range(0, len(shingles), _SHINGLES_PER_PASS)
        batch_minima = [
            np.outer(self._factors, shingles[start : start + _SHINGLES_PER_PASS]).min(
                axis=1
            )
            for start in offsets
        ]
        return np.min(batch_minima, axis=0).view(np.int64)

    def colliding(self, sketch: np.ndarray, sketches: np.ndarray) -> np.ndarray:
        """Return a mask of the `sketches` that match `sketch` on at least `min_collisions` coordinates."""
        return (sketch == sketches).sum(axis=-1, dtype=np.int16) >= self.min_collisions


def _compress_signature(signature: np.ndarray) -> bytes:
    """Keep 16 bits per coordinate, shrinking the signature to a quarter of its size without losing collisions."""
    return (signature >> 8).astype(np.uint16).tobytes()


def _sketches_to_matrix(sketches: tuple[bytes, ...]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint16).reshape(len(sketches), -1)


def _compute_signatures(texts: DataFrame, minhash: MinHashConfig) -> DataFrame:
    def hash_documents(rows: Rows) -> Rows:
        for doc_id, content in rows:
            shingles = minhash.shingles(content)
            if len(shingles):
                signature = minhash.signature(shingles)
                yield doc_id, len(shingles), xxh3_128_digest(
                    shingles.tobytes()
                ), signature, _compress_signature(signature)
            else:
                yield doc_id, 0, None, None, None

    return map_rows(
        texts,
        hash_documents,
        "doc_id long, n_shingles long, digest binary, tokens array<long>, sketch binary",
    )


def _find_shared_prefixes(signatures: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return the documents that share a prefix token with another document, along with those `tokens`."""
    postings = signatures.select("doc_id", explode("tokens").alias("token"))
    shared_tokens = postings.groupBy("token").count().filter(col("count") > 1)
    tokens_by_frequency = sort_array(collect_list(struct("count", "token")))["token"]
    doc_tokens = (
        lookup_join(postings, shared_tokens, ["token"])
        .groupBy("doc_id")
        .agg(tokens_by_frequency.alias("tokens"))
    )
    # Tokens unique to a document have the lowest frequency, so they implicitly fill the start of its prefix.
    prefix_length = size("tokens") - minhash.min_collisions + 1
    return doc_tokens.filter(prefix_length > 0).select(
        "doc_id", F.slice("tokens", 1, prefix_length).alias("tokens")
    )


def _with_min_neighbour_id(candidates: DataFrame) -> DataFrame:
    """Add `home`, the minimum doc_id across a document's posting lists. Most duplicates in a group share this value."""
    postings = candidates.select("doc_id", explode("tokens").alias("token"))
    token_stats = postings.groupBy("token").agg(
        F.min("doc_id").alias("first"), count("*").alias("members")
    )
    min_neighbours = (
        lookup_join(postings, token_stats.filter("members > 1"), ["token"])
        .groupBy("doc_id")
        .agg(F.min("first").alias("home"))
    )
    return candidates.join(min_neighbours, "doc_id")


def _assign_blocks(candidates: DataFrame, docs_per_block: int) -> DataFrame:
    """Hash-partition each `home` group into `parts` blocks of about `docs_per_block` documents (fewer if long)."""
    weight = greatest(col("n_shingles") / SHINGLES_PER_DOC, lit(1))
    block_counts = candidates.groupBy("home").agg(
        ceil(F.sum(weight) / docs_per_block).alias("parts")
    )
    salted = lookup_join(candidates, block_counts, ["home"]).withColumn(
        "part", pmod(xxhash64("doc_id"), "parts")
    )
    return salted.withColumn("block", xxhash64("home", "part"))


def _build_star_tiles(oversized_groups: DataFrame) -> DataFrame:
    """Build tiles that pair the first block of each `home` group with each of its other blocks."""
    tile_indices = when(col("part") == 0, sequence(lit(1), col("parts") - 1)).otherwise(
        array("part")
    )
    paired = oversized_groups.withColumn("other", explode(tile_indices))
    return paired.select(
        col("home").alias("low_block"),
        col("other").alias("high_block"),
        "doc_id",
        "component",
    )


def _chunk_posting_lists(candidates: DataFrame, docs_per_chunk: int) -> DataFrame:
    """Replicate each posting, with its document's `rarer` tokens, to every chunk pair it must be compared in.

    Posting lists contained in a single component are skipped. Long lists are split into chunks by block.
    Their largest component gets dedicated chunks, which are not paired with each other.
    """
    postings = candidates.select(
        "*", posexplode("tokens").alias("place", "token")
    ).select(
        "token",
        "doc_id",
        "block",
        "component",
        "sketch",
        F.slice("tokens", 1, col("place")).alias("rarer"),
    )
    component_sizes = postings.groupBy("token", "component").count()
    token_stats = component_sizes.groupBy("token").agg(
        F.sum("count").alias("members"),
        F.max(struct("count", "component")).alias("largest"),
    )
    core_size = when(col("members") > docs_per_chunk, col("largest.count")).otherwise(0)
    token_stats = token_stats.filter(col("largest.count") < col("members")).select(
        "token",
        when(core_size > 0, col("largest.component")).alias("core"),
        ceil(core_size / docs_per_chunk).alias("core_chunks"),
        ceil((col("members") - core_size) / docs_per_chunk).alias("other_chunks"),
    )

    in_core = col("component").eqNullSafe(col("core"))
    num_other_chunks = col("other_chunks")
    chunk_id = when(in_core, num_other_chunks + pmod("block", "core_chunks")).otherwise(
        pmod("block", num_other_chunks)
    )
    paired_chunks = sequence(
        lit(0),
        when(in_core, num_other_chunks).otherwise(num_other_chunks + col("core_chunks"))
        - 1,
    )
    replicated = (
        lookup_join(postings, token_stats, ["token"])
        .withColumn("chunk", chunk_id)
        .withColumn("partner", explode(paired_chunks))
    )
    chunk_pair = [
        least("chunk", "partner").alias("low"),
        greatest("chunk", "partner").alias("high"),
    ]
    return replicated.select(
        "token", *chunk_pair, "chunk", "doc_id", "block", "component", "sketch", "rarer"
    )


def _build_incidence_matrix(token_lists: tuple[list[int], ...]) -> np.ndarray:
    """Build a binary incidence matrix with one row per list and one column per distinct token."""
    unique_tokens, column_indices = np.unique(
        np.fromiter(chain.from_iterable(token_lists), np.int64), return_inverse=True
    )
    matrix = np.zeros((len(token_lists), len(unique_tokens)), np.float32)
    matrix[
        np.repeat(np.arange(len(token_lists)), list(map(len, token_lists))),
        column_indices,
    ] = 1
    return matrix


def _build_candidate_tiles(
    candidates: DataFrame, minhash: MinHashConfig, docs_per_block: int
) -> DataFrame:
    """Count collisions within posting lists and return the candidate documents for each pair of blocks.

    A pair that appears in several posting lists is emitted only for the rarest token. If a list
    needs many documents from one block, it requests the entire block in a single row.
    """

    def compare_chunks(key: tuple, postings: list[tuple]) -> Rows:
        (_, low_chunk, high_chunk), (*id_columns, sketches, rarer_tokens) = key, zip(
            *postings
        )
        chunks, _, blocks, components = np.array(id_columns)
        sketch_matrix = _sketches_to_matrix(sketches)
        rarer_incidence = _build_incidence_matrix(rarer_tokens)
        doc_block_pairs = set()
        left_indices = np.flatnonzero(chunks == low_chunk)
        right_indices = np.flatnonzero(chunks == high_chunk)
        for start in range(0, len(left_indices), 64):
            left_batch = left_indices[start : start + 64]
            is_new_pair = (
                components[left_batch, None] != components[right_indices]
            ) & (rarer_incidence[left_batch] @ rarer_incidence[right_indices].T == 0)
            is_candidate = is_new_pair & minhash.colliding(
                sketch_matrix[left_batch, None], sketch_matrix[right_indices]
            )
            left, right = np.nonzero(is_candidate)
            src = np.append(left_batch[left], right_indices[right])
            dst = np.append(right_indices[right], left_batch[left])
            if len(src) > 256:
                block_codes = np.unique(blocks, return_inverse=True)[1]
                unique_indices = np.unique(
                    src * len(postings) + block_codes[dst], return_index=True
                )[1]
                src = src[unique_indices]
                dst = dst[unique_indices]
            doc_block_pairs.update(zip(src.tolist(), blocks[dst].tolist()))
        docs_by_block_pair = defaultdict(list)
        for posting_index, other_block in doc_block_pairs:
            _, doc_id, block, *_ = postings[posting_index]
            docs_by_block_pair[block, other_block].append(doc_id)
        for (block, other_block), doc_ids in docs_by_block_pair.items():
            use_whole_block = len(doc_ids) > docs_per_block * _SHARE_FOR_WHOLE_BLOCK
            yield from (
                (*sorted((block, other_block)), use_whole_block, requested_id)
                for requested_id in ([block] if use_whole_block else doc_ids)
            )

    chunked_postings = _chunk_posting_lists(candidates, 4 * docs_per_block)
    schema = "low_block long, high_block long, whole boolean, wanted long"
    requests = map_groups(
        chunked_postings, ["token", "low", "high"], compare_chunks, schema
    ).distinct()
    doc_lookup = candidates.selectExpr(
        "doc_id", "component", "stack(2, false, doc_id, true, block) AS (whole, wanted)"
    )
    return (
        requests.join(doc_lookup, ["whole", "wanted"])
        .select(*_TILE, "doc_id", "component")
        .distinct()
    )


def _find_spanning_edges(
    tile_rows: list[tuple], minhash: MinHashConfig
) -> Iterator[tuple[int, int]]:
    """Yield edges for a tile's candidates that pass the exact Jaccard check, skipping already connected pairs."""
    _, components, sketches, shingles = zip(*tile_rows)
    sketch_matrix = _sketches_to_matrix(sketches)
    labels = np.array(components)
    sizes = np.array([len(packed) // 8 for packed in shingles])
    unique_shingles, codes = np.unique(
        np.frombuffer(b"".join(shingles), np.uint64), return_inverse=True
    )
    sets = np.split(codes, np.cumsum(sizes)[:-1])
    shingle_mask = np.zeros(len(unique_shingles), bool)
    threshold = Threshold.of(minhash.similarity)
    for i in range(1, len(tile_rows)):
        candidate_indices = np.flatnonzero(labels[:i] != labels[i])
        candidate_indices = candidate_indices[
            minhash.colliding(sketch_matrix[i], sketch_matrix[candidate_indices])
        ]
        if not len(candidate_indices):
            continue
        shingle_mask[sets[i]] = True
        is_shared = shingle_mask[np.concatenate([sets[j] for j in candidate_indices])]
        shingle_mask[sets[i]] = False
        intersection_sizes = np.add.reduceat(
            is_shared,
            np.cumsum(sizes[candidate_indices]) - sizes[candidate_indices],
            dtype=np.int64,
        )
        match_indices = candidate_indices[
            threshold.is_met(intersection_sizes, sizes[i], sizes[candidate_indices])
        ]
        for label in set(labels[match_indices].tolist()):
            yield int(labels[i]), label
            labels[labels == label] = labels[i]


def _link(
    candidates: DataFrame, tiles: DataFrame, sets: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Verify the candidate pairs in `tiles` and merge the components of matching documents."""
    tile_rows = tiles.join(sets, "doc_id").select(
        *_TILE, "doc_id", "component", "sketch", "shingles"
    )
    edges = map_groups(
        tile_rows,
        _TILE,
        lambda _, tile: _find_spanning_edges(tile, minhash),
        "a long, b long",
    )
    return merge_components(candidates, edges)


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    def compute_shingles(rows: Rows) -> Rows:
        return (
            (doc_id, sketch, minhash.shingles(content).tobytes())
            for doc_id, sketch, content in rows
        )

    candidate_texts = candidates.select("doc_id", "sketch").join(
        filter_by_doc_ids(texts, candidates), "doc_id"
    )
    return map_rows(
        candidate_texts, compute_shingles, "doc_id long, sketch binary, shingles binary"
    )


def _assign_candidate_groups(
    candidates: DataFrame, sets: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Assign a candidate group (`circle`) to documents in the posting lists of oversized `home` groups.

    Uses exact size and prefix filters, so two of these documents can match only within the same candidate group.
    """

    def unpack_shingles(rows: Rows) -> Rows:
        return (
            (doc_id, len(shingles) // 8, np.frombuffer(shingles, np.int64))
            for doc_id, shingles in rows
        )

    signature_postings = candidates.select("doc_id", explode("tokens").alias("token"))
    oversized_group_tokens = (
        candidates.filter("parts > 1")
        .select(explode("tokens").alias("token"))
        .distinct()
    )
    neighbours = lookup_join(
        signature_postings, oversized_group_tokens, ["token"], "left_semi"
    )
    neighbour_sets = filter_by_doc_ids(
        sets, materialize(neighbours.select("doc_id").distinct(), "crowds")
    ).select("doc_id", "shingles")
    threshold = Threshold.of(minhash.similarity)
    ordered = order_tokens_by_frequency(
        map_rows(
            neighbour_sets,
            unpack_shingles,
            "doc_id long, n_shingles long, tokens array<long>",
        ),
        threshold,
    )
    shingle_postings = build_prefix_postings(
        materialize(ordered.drop("tokens"), "crowd_prefixes"), threshold
    )
    token_stats = (
        shingle_postings.filter("indexed")
        .groupBy("token")
        .agg(
            F.min("doc_id").alias("first"),
            F.min("n_shingles").alias("smallest"),
            F.max("largest_partner").alias("largest"),
        )
    )
    size_filtered = lookup_join(shingle_postings, token_stats, ["token"]).filter(
        "smallest <= largest_partner AND n_shingles <= largest"
    )
    edges = materialize(
        size_filtered.selectExpr("doc_id AS a", "first AS b").distinct(), "crowd_ties"
    )
    return merge_components(
        edges.selectExpr("a AS doc_id", "a AS component").distinct(), edges
    ).toDF("doc_id", "circle")


def _split_postings_by_group(
    candidates: DataFrame, candidate_groups: DataFrame
) -> DataFrame:
    """Create separate posting lists per candidate group. Documents in oversized `home` groups appear only in these."""
    original_tokens = when(col("parts") == 1, col("tokens"))
    group_tokens = when(
        col("circle").isNotNull(),
        transform("tokens", lambda token: xxhash64(token, "circle")),
    )
    tokens = flatten(array_compact(array(original_tokens, group_tokens))).alias(
        "tokens"
    )
    return candidates.join(candidate_groups, "doc_id", "left").select(
        "doc_id", tokens, "n_shingles", "sketch"
    )


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    docs_per_block: int = DOCS_PER_BLOCK,
) -> DataFrame:
    """Cluster `docs` (doc_id, text) into connected components of near-duplicates by shingle set similarity.

    Text is ASCII-lowercased and split on ASCII whitespace. Returns each document's `n_shingles`,
    `component_id` (the minimum doc_id in its component) and `kept` (true for the document with that ID).
    Texts that are null or have no words never match. The threshold is inclusive, and long texts are not truncated.

    Rows with a null doc_id are ignored, duplicate IDs resolve to the maximum text, and no other columns
    are read. Empty input returns no rows. `docs_per_block` does not affect the result.
    """
    texts = select_utf8_texts(docs)
    signatures = materialize(_compute_signatures(texts, minhash), "signatures")
    equivalence_classes = materialize(group_identical_sets(signatures), "classes")
    representatives = filter_by_doc_ids(
        signatures, equivalence_classes.filter("doc_id <> class_id"), "left_anti"
    )
    prefixes = materialize(_find_shared_prefixes(representatives, minhash), "prefixes")

    def initialize_candidates(df: DataFrame) -> DataFrame:
        return materialize(
            _assign_blocks(df, docs_per_block).withColumn("component", col("doc_id")),
            "candidates",
        )

    sketches = filter_by_doc_ids(signatures, prefixes).select(
        "doc_id", "n_shingles", "sketch"
    )
    candidates = initialize_candidates(
        _with_min_neighbour_id(prefixes).join(sketches, "doc_id")
    )
    sets = materialize(_build_shingle_sets(texts, candidates, minhash), "shingle_sets")
    if not candidates.filter("parts > 1").isEmpty():
        split_postings = materialize(
            _split_postings_by_group(
                candidates, _assign_candidate_groups(candidates, sets, minhash)
            ),
            "split_lists",
        )
        candidates = initialize_candidates(_with_min_neighbour_id(split_postings))
        oversized_groups = candidates.filter("parts > 1")
        candidates = materialize(
            _link(
                candidates,
                _build_star_tiles(oversized_groups),
                filter_by_doc_ids(sets, oversized_groups),
                minhash,
            ),
            "candidates",
        )
    components = _link(
        candidates,
        _build_candidate_tiles(candidates, minhash, docs_per_block),
        sets,
        minhash,
    )
    return with_component_ids(equivalence_classes, components).withColumn(
        "kept", col("doc_id") == col("component_id")
    )
