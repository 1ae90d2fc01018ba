"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the dataset directory containing the
`labels` and `benchmark` tables. All stages handle edge cases the same way:

- Every stage except the last preserves its input columns, regardless of their names, including null values.
- Rows with a null doc_id are dropped. Rows are deduplicated by doc_id, keeping the maximum text value.
- Null text is treated as empty, text is evaluated without truncation, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, length, size, struct, when

from taplake.llm.decontamination import find_benchmark_overlap
from taplake.llm.line_dedup import find_frequent_lines, remove_lines
from taplake.llm.minhash import find_near_duplicates
from taplake.llm.packing import pack_pieces
from taplake.llm.queries import TOXICITY_THRESHOLD, default_tokenizer, training_labels
from taplake.llm.tables import (
    filter_by_doc_ids,
    deduplicate_by_key,
    read_corpus_table,
    materialize,
)
from taplake.llm.tokens import tokenize_into_pieces
from taplake.llm.toxicity import score_toxicity


def _pack_unique_docs(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id` and nest all columns in a `row` struct to avoid column name collisions."""
    return deduplicate_by_key(docs).select("doc_id", struct("*").alias("row"))


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join on the rejected ids, materialized and counted first so a small set avoids shuffling the text."""
    return filter_by_doc_ids(
        _pack_unique_docs(docs),
        materialize(rejected_df.select("doc_id"), "rejected"),
        "left_anti",
    ).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of at least 0.5. See the module docstring for edge cases."""
    scores_df = score_toxicity(docs, training_labels(spark, sf_dir))
    return _exclude_rejected(docs, scores_df.filter(col("score") >= TOXICITY_THRESHOLD))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents, and drop documents left blank as a result.

    A text with ten or more copies is entirely boilerplate, so every copy is dropped. `n_chars` is recomputed
    for modified documents; the rest pass through unchanged. See the module docstring for edge cases.
    """
    deduped_df = _pack_unique_docs(docs)
    flagged_df = deduped_df.join(
        find_frequent_lines(deduped_df.select("doc_id", "row.text")), "doc_id", "left"
    )
    is_unchanged = col("dropped").isNull()
    text = col("text")
    # Explode a zero- or one-element array to drop emptied texts; a row filter would compute each text twice.
    text_array = array(remove_lines(col("row.text"), col("dropped")))
    cleaned_df = flagged_df.withColumn(
        "text", explode(F.filter(text_array, lambda x: is_unchanged | x.rlike(r"\S")))
    )
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        n_chars = length(text).cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(n_chars)
        )
    return cleaned_df.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id per near-duplicate cluster, using a 0.8 similarity threshold on five-word shingles.

    Texts with no words are not treated as duplicates. See the module docstring for edge cases.
    """
    return _exclude_rejected(docs, find_near_duplicates(docs).filter(~col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item, or contain a shorter item in full.

    See the module docstring for edge cases.
    """
    overlap_df = find_benchmark_overlap(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _exclude_rejected(docs, overlap_df.filter(size("hit_words") > 0))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a 1024-token sequence.

    Empty text produces a piece with only the end-of-document token. See the module docstring for edge cases.
    """
    return pack_pieces(tokenize_into_pieces(docs, default_tokenizer()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
