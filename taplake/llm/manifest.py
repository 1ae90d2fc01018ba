"""Build a Merkle tree manifest of a corpus and verify documents against it with inclusion proofs.

Each source has a tree over its documents, and a top-level tree combines the source subroots. The
manifest is a table of nodes with parent pointers. A recursive CTE traverses it upward from all leaves
at once, collecting siblings at each level and recomputing the root from each document's current hash.

Every path ends at the root, so the few nodes near it would be hot join keys. To avoid this skew, the
traversal has two phases: a regular join on the many lower nodes, then a broadcast join on the upper nodes.

Digests are stored as bytes and encoded as lowercase hex when computing the parent's hash.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_join,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from taplake.llm.tables import deduplicate_by_key, materialize, with_setting
from taplake.operators.joins import lookup_join

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Nodes that cover more than 1/N of the leaves are broadcast, so each level has fewer than N broadcast nodes.
HIGH_NODES_PER_LEVEL = 4096

_NODES_PER_TASK = 50_000
_TOP_TREE = -1
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

# Each step emits its siblings as a separate row. Accumulating them in an array would reshuffle it at every level.
_CLIMB = """
WITH RECURSIVE climb (doc_id, step, parent, place, folded, came_from, siblings, subroot, root) AS (
    SELECT doc_id, step, parent, place, folded, CAST(NULL AS INT), CAST(NULL AS BINARY), subroot, root FROM {climbers}
    UNION ALL
    SELECT /*+ COALESCE({tasks}) */ below.doc_id, below.step + 1, above.parent, above.place,
        unhex(sha2(lower(hex(overlay(above.children PLACING below.folded FROM 32 * below.place + 1))), 256)),
        below.place, overlay(above.children PLACING X'' FROM 32 * below.place + 1 FOR 32), above.subroot, above.root
    FROM (SELECT /*+ COALESCE({tasks}) */ * FROM climb) below JOIN {nodes} above ON above.node = below.parent
)
SELECT * FROM climb
"""


def _to_hex(digests: Column | str) -> Column:
    return lower(F.hex(digests))


def _hash_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return `doc_id`, `source` and a `digest` of the fields, each encoded as '<byte length>:<text>', or '-' if null."""

    def encode_field(name: str) -> Column:
        value = col("fields")[name].cast("string")
        return coalesce(
            concat(octet_length(value).cast("string"), lit(":"), value), lit("-")
        )

    content = struct(*dict.fromkeys([*reversed(fields), "source"])).alias("fields")
    deduplicated = deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), content), content="fields"
    )
    return deduplicated.select(
        "doc_id",
        "fields.source",
        unhex(sha2(concat(*map(encode_field, fields)), 256)).alias("digest"),
    )


def _with_row_index(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add a zero-based row index over a unique sort key. The single-task window sees only one row per partition."""
    ordered = df.orderBy(*order_by).withColumns(
        {"part": spark_partition_id(), name: monotonically_increasing_id()}
    )
    ordered = materialize(ordered, "ordered")
    partition_stats = ordered.groupBy("part").agg(
        count("*").alias("rows"), F.max(name).alias("last")
    )
    cumulative_rows = F.sum("rows").over(Window.partitionBy(lit(0)).orderBy("part"))
    offsets = broadcast(
        partition_stats.select(
            "part", (cumulative_rows - 1 - col("last")).alias("shift")
        )
    )
    return (
        ordered.join(offsets, "part")
        .withColumn(name, col(name) + col("shift"))
        .drop("part", "shift")
    )


def _make_node_key(tree: Column, level: Column, position: Column) -> Column:
    return struct(
        tree.cast("long").alias("tree"),
        level.alias("level"),
        position.alias("position"),
    )


def _with_parents(nodes: DataFrame, arity: int, num_sources: int) -> DataFrame:
    """Add parent pointers using the `width` of each node's level. Source subroots form level 0 of the top tree."""
    node = col("node")
    is_subroot = (col("width") == 1) & (node["tree"] != _TOP_TREE)
    child_key = when(
        is_subroot, _make_node_key(lit(_TOP_TREE), lit(0), node["tree"])
    ).otherwise(node)
    width = when(is_subroot, num_sources).otherwise(col("width"))
    parent_key = _make_node_key(
        child_key["tree"],
        child_key["level"] + 1,
        call_function("div", child_key["position"], lit(arity)),
    )
    return nodes.withColumns(
        {
            "is_subroot": is_subroot,
            "parent": when(width > 1, parent_key),
            "place": (child_key["position"] % arity).cast("int"),
            "parent_width": call_function("div", width + arity - 1, lit(arity)),
        }
    ).drop("width")


def _hash_parent_nodes(children: DataFrame) -> DataFrame:
    digests = sort_array(
        collect_list(struct("place", _to_hex("digest").alias("digest")))
    )["digest"]
    return children.groupBy(col("parent").alias("node")).agg(
        unhex(sha2(array_join(digests, ""), 256)).alias("digest"),
        unhex(array_join(digests, "")).alias("children"),
        F.min("first_leaf").alias("first_leaf"),
        F.max("last_leaf").alias("last_leaf"),
        F.max("parent_width").alias("width"),
    )


def _union_levels(levels: list[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), levels
    )


def _aggregate_proofs(steps: DataFrame) -> DataFrame:
    """Aggregate each document's per-level steps into a proof. They are too scattered for map-side aggregation."""
    digest_columns = ("leaf", "subroot", "root", "folded_root")
    level = struct(
        col("came_from").alias("place"), _to_hex("siblings").alias("siblings")
    ).alias("level")
    levels = collect_list(when(col("siblings").isNotNull(), struct("step", level)))
    grouped_steps = (
        steps.select("doc_id", "step", "came_from", "siblings", *digest_columns)
        .repartition("doc_id")
        .groupBy("doc_id")
    )
    proofs = grouped_steps.agg(
        *[_to_hex(any_value(name, True)).alias(name) for name in digest_columns],
        sort_array(levels)["level"].alias("proof"),
    )
    return proofs.withColumn(
        "verified", coalesce(col("folded_root") == col("root"), lit(False))
    )


def build_manifest(
    docs: DataFrame, arity: int = 3, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Build a Merkle tree over `docs` (doc_id, source and `fields`) as a node table to store with the corpus.

    Leaves are sorted by source (byte order, nulls first), then by doc_id. Each group of `arity`
    consecutive nodes shares a parent, and the last group of a level may be smaller. The root has a
    null `parent`. Leaves store their `doc_id`, and internal nodes store child digests in `children`.

    Null and empty fields hash differently, and long texts are not truncated. Rows with a null doc_id
    are ignored. Duplicate IDs resolve to the maximum row, comparing `fields` from last to first. No
    other columns are read. Empty input returns no nodes.
    """
    if arity < 2:
        raise ValueError("arity must be at least 2")
    leaves = _with_row_index(
        materialize(_hash_leaves(docs, fields), "leaves"),
        ["source", "doc_id"],
        "first_leaf",
    )
    trees = leaves.groupBy("source").agg(
        F.min("first_leaf").alias("offset"), count("*").alias("width")
    )
    trees = _with_row_index(trees, ["source"], "tree")
    num_sources, max_width, num_docs = (
        trees.agg(count("*"), F.max("width"), F.sum("width")).fillna(0).first()
    )

    def materialize_level(nodes: DataFrame, estimated_rows: float) -> DataFrame:
        return materialize(
            _with_parents(nodes, arity, num_sources).coalesce(
                1 + int(estimated_rows / _NODES_PER_TASK)
            ),
            "manifest_level",
        )

    leaf_key = _make_node_key(col("tree"), lit(0), col("first_leaf") - col("offset"))
    leaf_nodes = lookup_join(leaves, trees, ["source"]).withColumns(
        {"node": leaf_key, "last_leaf": col("first_leaf")}
    )
    levels = [
        materialize_level(
            leaf_nodes.select(
                "node", "digest", "doc_id", "first_leaf", "last_leaf", "width"
            ),
            num_docs,
        )
    ]
    for in_top_tree, width, estimated_nodes in (
        (False, max_width, num_docs),
        (True, num_sources, num_sources),
    ):
        children = _union_levels(levels)
        while width > 1:
            width = -(-width // arity)
            estimated_nodes = estimated_nodes / arity
            children = materialize_level(
                _hash_parent_nodes(
                    children.filter((col("parent.tree") == _TOP_TREE) == in_top_tree)
                ),
                estimated_nodes,
            )
            levels.append(children)
    return _union_levels(
        [levels[0].withColumn("children", lit(None).cast("binary")), *levels[1:]]
    ).drop("parent_width")


def manifest_root(manifest: DataFrame) -> str | None:
    """Return the Merkle root as a hex digest, or None for an empty corpus."""
    return (
        manifest.filter(col("parent").isNull()).agg(F.max(_to_hex("digest"))).first()[0]
    )


def verify_documents(
    manifest: DataFrame, docs: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Verify `docs` against a `manifest` built with the same `fields`, returning one row per doc_id in either.

    `leaf`, `subroot` and `root` come from the manifest. For each level from the leaf up, `proof` holds
    the node's child index (`place`) and the concatenated digests of its `siblings`. `folded_root` is the
    root recomputed from the current document and its proof, and `verified` is true if it equals `root`.
    A document missing from either input fails verification and has nulls for the unavailable values.
    Nulls and duplicate IDs are handled as in `build_manifest`.
    """
    spark = manifest.sparkSession
    is_leaf = col("doc_id").isNotNull()
    is_root = col("parent").isNull()
    root_columns = {
        "subroot": when(col("is_subroot"), col("digest")),
        "root": when(is_root, col("digest")),
    }
    leaves, internal_nodes = (
        manifest.withColumns(root_columns).filter(is_leaf == flag)
        for flag in (True, False)
    )
    current_hashes = _hash_leaves(docs, fields).select(
        "doc_id", col("digest").alias("folded")
    )
    num_leaves = leaves.count()
    num_tasks = max(
        spark.sparkContext.defaultParallelism, num_leaves // _NODES_PER_TASK
    )
    is_upper = (
        col("last_leaf") - col("first_leaf") + 1
    ) * HIGH_NODES_PER_LEVEL > num_leaves
    lower_nodes, upper_nodes = (
        materialize(internal_nodes.filter(is_upper == flag), "manifest_nodes")
        for flag in (False, True)
    )

    def traverse_ancestors(anchor_rows: DataFrame, ancestors: DataFrame) -> DataFrame:
        with with_setting(spark, _ROW_LIMIT, "-1"):
            return materialize(
                spark.sql(
                    _CLIMB, climbers=anchor_rows, nodes=ancestors, tasks=num_tasks
                ).coalesce(num_tasks),
                "climb",
            )

    lower_steps = traverse_ancestors(
        leaves.join(current_hashes, "doc_id", "full")
        .withColumn("step", lit(0))
        .coalesce(num_tasks),
        lower_nodes,
    )
    frontier = lower_steps.join(
        broadcast(upper_nodes.select(col("node").alias("parent"))),
        "parent",
        "left_semi",
    )
    steps = _union_levels(
        [
            lower_steps,
            traverse_ancestors(frontier, broadcast(upper_nodes)),
            leaves.select("doc_id", col("digest").alias("leaf")),
        ]
    )
    return _aggregate_proofs(
        steps.withColumn("folded_root", when(is_root, col("folded")))
    )
