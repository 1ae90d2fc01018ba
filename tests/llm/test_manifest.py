"""Test the manifest against an in-memory Merkle tree. The tampered documents are synthetic test data."""

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, unhex, when

from taplake.llm import manifest
from taplake.llm.manifest import FIELDS, build_manifest, manifest_root, verify_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, TABLES, index_by_id, prose, table


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    return digest(
        *(
            "-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
            for name in FIELDS
        )
    )


def tree(nodes: list[str], arity: int) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root of `nodes` and the inclusion proof for each node."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for proof, position in zip(proofs, positions):
            group, child_index = sibling_groups[position // arity], position % arity
            proof.append(
                {
                    "place": child_index,
                    "siblings": "".join(group[:child_index] + group[child_index + 1 :]),
                }
            )
        nodes, positions = [digest(*group) for group in sibling_groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def compute_root_from_proof(node_hash: str, proof: list[dict]) -> str:
    for level in proof:
        node_hash = digest(
            level["siblings"][: 64 * level["place"]],
            node_hash,
            level["siblings"][64 * level["place"] :],
        )
    return node_hash


def brute_force(rows: list[dict], arity: int = 3) -> dict[int, dict]:
    rows = sorted(
        rows,
        key=lambda row: (
            row["source"] is not None,
            (row["source"] or "").encode(),
            row["doc_id"],
        ),
    )
    source_groups = [
        list(source_rows) for _, source_rows in groupby(rows, lambda row: row["source"])
    ]
    subtrees = [
        tree(list(map(leaf_of, source_rows)), arity) for source_rows in source_groups
    ]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], arity)
    return {
        row["doc_id"]: {
            "leaf": leaf_of(row),
            "subroot": subroot,
            "root": root,
            "proof": leaf_proof + subroot_proof,
        }
        | {"folded_root": root, "verified": True}
        for source_rows, (subroot, leaf_proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(source_rows, leaf_proofs)
    }


def named(rows: list[tuple]) -> list[dict]:
    return [dict(zip(TABLES["documents"].names, row)) for row in rows]


# The data is skewed: one source has half of the rows. The last two sources sort differently in UTF-8 and UTF-16.
SOURCES = [
    *["hot"] * 28,
    *[None] * 4,
    *[""] * 3,
    "-",
    *["Z"] * 9,
    *["a"] * 10,
    "～",
    *["🍺"] * 2,
]
TEXTS = [*EDGE_CASE_TEXTS, "-", prose(1, 50_000)]
ROWS = [
    (
        i * 37 % 59 - 20,
        TEXTS[i % len(TEXTS)],
        [None, "en"][i % 2],
        source,
        [None, -1, 10**12][i % 3],
    )
    for i, source in enumerate(SOURCES)
]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Build the manifest of ROWS and reload it from Parquet. The extra duplicate and null IDs must not affect it."""
    path = f"{tmp_path_factory.mktemp('manifest')}/nodes"
    docs = table(
        spark,
        "documents",
        [*ROWS, ROWS[5], (ROWS[6][0], None, "zz", "zz"), (None, "no id")],
    )
    with manifest.with_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        build_manifest(docs).write.parquet(path)
    return spark.read.parquet(path)


def test_digests_and_proofs_match_in_memory_merkle_tree(spark, built, monkeypatch):
    monkeypatch.setattr(manifest, "HIGH_NODES_PER_LEVEL", 5)
    expected = brute_force(named(ROWS))
    with manifest.with_setting(spark, "spark.sql.cteRecursionRowLimit", "5"):
        assert (
            index_by_id(verify_documents(built, table(spark, "documents", ROWS)))
            == expected
        )
        assert spark.conf.get("spark.sql.cteRecursionRowLimit") == "5"
    assert manifest_root(built) == expected[0]["root"]


def test_only_changed_missing_and_added_documents_fail_verification(spark, built):
    changed_rows = [
        (ROWS[0][0], "", *ROWS[0][2:]),
        (*ROWS[1][:3], "other", ROWS[1][4]),
        (*ROWS[2][:4], 7),
    ]
    result = index_by_id(
        verify_documents(
            built,
            table(spark, "documents", [*changed_rows, *ROWS[4:], (1000, "added")]),
        )
    )
    assert {doc_id for doc_id, row in result.items() if not row["verified"]} == {
        *(row[0] for row in ROWS[:4]),
        1000,
    }
    for row in named(changed_rows):
        assert result[row["doc_id"]]["folded_root"] == compute_root_from_proof(
            leaf_of(row), result[row["doc_id"]]["proof"]
        )
    assert result[ROWS[3][0]]["folded_root"] is None and result[1000]["root"] is None


def test_document_with_forged_manifest_leaf_fails_verification(spark, built):
    forged_row = (ROWS[0][0], "forged", *ROWS[0][2:])
    digest_col = when(
        col("doc_id") == forged_row[0], unhex(lit(leaf_of(*named([forged_row]))))
    ).otherwise(col("digest"))
    result = index_by_id(
        verify_documents(
            built.withColumn("digest", digest_col),
            table(spark, "documents", [forged_row, *ROWS[1:]]),
        )
    )
    assert [doc_id for doc_id, row in result.items() if not row["verified"]] == [
        forged_row[0]
    ]


@pytest.mark.parametrize(
    ("rows", "arity"),
    [(ROWS[:1], 3), (ROWS[:4], 3), (ROWS[35:37], 3), (ROWS[25:33], 2)],
)
def test_handles_single_leaf_single_source_and_custom_arity(spark, rows, arity):
    docs = table(spark, "documents", rows)
    assert index_by_id(
        verify_documents(build_manifest(docs, arity), docs)
    ) == brute_force(named(rows), arity)


def test_empty_corpus_has_no_root_or_proofs(spark):
    docs = table(spark, "documents", [])
    empty_manifest = build_manifest(docs)
    assert (
        manifest_root(empty_manifest) is None
        and verify_documents(empty_manifest, docs).isEmpty()
    )
