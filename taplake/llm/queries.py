"""Named queries that run the corpus operators on a dataset directory. Each takes (spark, data_dir).

Large outputs, such as texts and token ids, are reported by their size and digest.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from taplake.llm.collocations import mine_collocations
from taplake.llm.decontamination import find_benchmark_overlap
from taplake.llm.html_text import extract_main_text
from taplake.llm.jaccard_join import join_similar
from taplake.llm.licenses import scan_licenses
from taplake.llm.line_dedup import drop_frequent_lines
from taplake.llm.minhash import MinHashConfig, find_near_duplicates
from taplake.llm.packing import pack_pieces
from taplake.llm.pivot_search import quantize, search_top_k
from taplake.llm.quality import score_quality
from taplake.llm.repeats import remove_repeats
from taplake.llm.tables import is_held_out, read_corpus_table
from taplake.llm.tokens import tokenize_into_pieces
from taplake.llm.toxicity import score_toxicity

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels that are not held out for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _scores_to_predictions(scores_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _join_sorted_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values.cast("array<string>"))), ",")


def _array_size(values: Column | str) -> Column:
    return size(values).cast("long")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 on three-word shingles."""
    return find_near_duplicates(
        _documents(spark, data_dir), MinHashConfig(shingle_words=3, similarity=0.85)
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license mention positions, detected notices and highest containment score."""
    exact_matches = F.filter("findings", lambda finding: finding["exact"])
    return scan_licenses(_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size(exact_matches).alias("n_base"),
        array_min(exact_matches["start"]).alias("first_word"),
        array_max(exact_matches["start"]).alias("last_word"),
        _join_sorted_distinct(exact_matches["label"]).alias("base_labels"),
        _join_sorted_distinct(col("findings.label")).alias("labels"),
        coalesce(array_max("findings.containment"), lit(0.0)).alias("score"),
    )


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality with a model trained on labelled positives and the unlabelled corpus."""
    positives_df = training_labels(spark, data_dir).filter(col("quality") == 1)
    return _scores_to_predictions(
        score_quality(_documents(spark, data_dir), positives_df), QUALITY_THRESHOLD
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document piece a position in a 1024-token training sequence."""
    pieces_df = tokenize_into_pieces(_documents(spark, data_dir), default_tokenizer())
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten matches by inner product for each embedding whose id is divisible by 100."""
    vectors_df = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return search_top_k(vectors_df, vectors_df.filter(col("vec_id") % 100 == 0))


def frequent_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and report counts and a digest per document."""
    cleaned_df = drop_frequent_lines(_documents(spark, data_dir))
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once, and report counts and a digest per document."""
    return remove_repeats(_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    scores_df = score_toxicity(
        _documents(spark, data_dir), training_labels(spark, data_dir)
    )
    return _scores_to_predictions(scores_df, TOXICITY_THRESHOLD)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark 10-grams, and which items they match."""
    overlap_df = find_benchmark_overlap(
        _documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        sha2(_join_sorted_distinct(col("item_ids")), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 collocations per language among bigrams and trigrams that occur at least ten times."""
    return mine_collocations(_documents(spark, data_dir))


def similar_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with an exact Jaccard join at a similarity threshold of 0.85 on four-word shingles."""
    return join_similar(_documents(spark, data_dir), shingle_words=4, similarity=0.85)
