"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

TABLES = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "words position token score count start content line rank row id part component offset label size".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "a",
    "A  b",
    "ÄÖÜ äöü İ ß",
    "🍺 \x00 \x7f\x85\xa0\u2028 x",
    "x\r\ny\n",
]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vä wé xi yo zu".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(TABLES[name].names, row)) for row in rows], TABLES[name]
    )


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from leading column values, adding columns that collide with the operators' internal names."""
    return spark.createDataFrame(make_arrow_table(name, rows)).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create documents with ids 0, 1, ..., plus rows that must be ignored: a duplicate, reused ids with null text, and a null id."""
    rows = list(enumerate(texts))
    return table(
        spark,
        "documents",
        rows
        + [*rows[-1:], *[(doc_id, None) for doc_id, _ in rows[:2]], (None, "no id")],
    )


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def index_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop(id_column): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def run_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()
