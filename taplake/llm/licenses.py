"""License detection using an exact set-similarity join (Xiao et al., 2008), built on native DataFrame functions.

Tokens are word bigrams, ordered by corpus frequency. Texts are split into overlapping blocks twice as
long as the longest template, so a notice is fully contained in one block wherever it starts. A block
matches a template if it contains enough of the template's tokens. Only tokens in the template
vocabulary can contribute to a match, so a single pass over the texts filters out the rest.

Templates are embedded in the query plan as literals, and every broadcast has at most one row per template token.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_min,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    get,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from taplake.llm.license_templates import NOTICES, PHRASES, LicenseTemplate
from taplake.llm.tables import materialize, select_texts
from taplake.llm.words import (
    WORD_PATTERN,
    explode_words,
    is_first_word_row,
    split_words,
)

_BIGRAM_COLUMNS = ["word", "next_word"]


def _extract_bigrams(texts: DataFrame) -> DataFrame:
    exploded = (
        texts.withColumn("words", split_words("text"))
        .drop("text")
        .select("*", explode_words())
    )
    return exploded.withColumn("next_word", get("words", col("position") + 1))


def _extract_template_bigrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    literals = [
        struct(*[lit(value).alias(name) for name, value in template._asdict().items()])
        for template in templates
    ]
    template_rows = spark.range(1, numPartitions=1).select(
        posexplode(array(*literals)).alias("template", "fields")
    )
    return (
        _extract_bigrams(template_rows.select("template", "fields.*"))
        .filter(col("next_word").isNotNull())
        .drop("words")
    )


def _build_postings(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the corpus positions of template tokens, plus one row per document for its word count."""
    flagged = _extract_bigrams(texts).join(
        broadcast(vocabulary.withColumn("known", lit(True))), _BIGRAM_COLUMNS, "left"
    )
    return flagged.filter(col("known") | is_first_word_row()).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "position",
        *[when(col("known"), col(name)).alias(name) for name in _BIGRAM_COLUMNS],
    )


def _rank_tokens_by_frequency(vocabulary: DataFrame, postings: DataFrame) -> DataFrame:
    """Assign token ids in ascending order of corpus frequency."""
    with_counts = vocabulary.join(
        postings.groupBy(*_BIGRAM_COLUMNS).count(), _BIGRAM_COLUMNS, "left"
    )
    frequency_window = Window.partitionBy(lit(0)).orderBy(
        asc_nulls_first("count"), *_BIGRAM_COLUMNS
    )
    return with_counts.select(
        *_BIGRAM_COLUMNS, row_number().over(frequency_window).alias("token")
    )


def _build_template_prefixes(
    template_tokens: DataFrame, containment: float
) -> DataFrame:
    """Return one row for each of a template's prefix (rarest) tokens. A matching block must contain at least one."""
    token_sets = template_tokens.groupBy("template", "label", "exact").agg(
        sort_array(collect_set("token")).alias("template_set"),
        sort_array(collect_list(struct("position", "token")))["token"].alias(
            "in_order"
        ),
    )
    size = F.size("template_set")
    min_overlap = when(col("exact"), size).otherwise(
        ceil(size * containment - 1e-9).cast("int")
    )
    return token_sets.withColumn("needed", min_overlap).withColumn(
        "token", explode(F.slice("template_set", 1, size - col("needed") + 1))
    )


def _blocks(tokens: DataFrame, stride: int) -> DataFrame:
    """Group tokens into overlapping blocks. Block n covers word positions [n * stride, (n + 2) * stride)."""
    block_index = floor(col("position") / stride)
    exploded = tokens.withColumn(
        "block", explode(array(block_index - 1, block_index))
    ).filter(col("block") >= 0)
    return exploded.groupBy("doc_id", "block").agg(
        sort_array(collect_set("token")).alias("block_set"),
        map_from_entries(collect_list(struct("position", "token"))).alias("token_at"),
    )


def _match_templates(blocks: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return one row per block-template pair that meets the minimum overlap, with its `containment` score."""
    size = F.size("block_set")
    min_overlap = col("needed")
    probes = blocks.select("*", posexplode("block_set").alias("rank", "token"))
    candidates = probes.join(broadcast(prefixes), "token")
    length_filter = size >= min_overlap
    # If this is the pair's first common token, the rest of the overlap has to come after it.
    positional_filter = size - col("rank") >= min_overlap
    with_overlap = candidates.filter(length_filter & positional_filter).withColumn(
        "shared", array_intersect("block_set", "template_set")
    )
    verified = with_overlap.filter(
        (array_min("shared") == col("token")) & (F.size("shared") >= min_overlap)
    )
    return verified.withColumn("containment", F.size("shared") / F.size("template_set"))


def _find_phrase_starts(stride: int) -> Column:
    """Return the positions in the first half of a block where an exact template match starts."""

    def is_phrase_start(start: Column) -> Column:
        token_matches = transform(
            "in_order",
            lambda token, offset: col("token_at")[start + offset].eqNullSafe(token),
        )
        return (floor(start / stride) == col("block")) & ~array_contains(
            token_matches, False
        )

    return F.filter(map_keys("token_at"), is_phrase_start)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = (*PHRASES, *NOTICES),
    containment: float = 0.8,
) -> DataFrame:
    """Find license names and notices in `docs` (doc_id, text).

    Returns one row per document with `n_words` and `findings`, a sorted array of (start, label, exact,
    containment). An exact template yields one finding per occurrence, with `start` at its first word.
    Other templates yield one per block containing at least a `containment` fraction of their bigrams,
    with `start` at the block's first word. Templates must have at least two words.

    Null or empty texts have no words and no findings, and long texts are not truncated. Rows with a
    null id are dropped, duplicate ids keep the maximum text value, and no other columns are read.
    Empty input returns no rows.
    """
    lengths = [
        len(re.findall(WORD_PATTERN, template.text.encode().lower().decode()))
        for template in templates
    ]
    if min(lengths, default=0) < 2 or not 0 < containment <= 1:
        raise ValueError(
            "templates must have two words or more, and containment must lie in (0, 1]"
        )
    stride = max(lengths)

    template_bigrams = _extract_template_bigrams(docs.sparkSession, templates)
    vocabulary = template_bigrams.select(*_BIGRAM_COLUMNS).distinct()
    postings = materialize(
        _build_postings(select_texts(docs), vocabulary), "license_postings"
    )
    token_ranks = broadcast(
        materialize(_rank_tokens_by_frequency(vocabulary, postings), "license_tokens")
    )
    prefixes = _build_template_prefixes(
        template_bigrams.join(token_ranks, _BIGRAM_COLUMNS), containment
    )
    matches = _match_templates(
        _blocks(postings.join(token_ranks, _BIGRAM_COLUMNS), stride), prefixes
    )

    starts = when(col("exact"), _find_phrase_starts(stride)).otherwise(
        array(col("block") * stride)
    )
    occurrences = matches.withColumn("start", explode(starts))
    finding = struct("start", "label", "exact", "containment")
    findings = occurrences.groupBy("doc_id").agg(
        sort_array(collect_set(finding)).alias("findings")
    )
    results = (
        postings.filter(is_first_word_row())
        .select("doc_id", "n_words")
        .join(findings, "doc_id", "left")
    )
    return results.withColumn("findings", coalesce("findings", array()))
