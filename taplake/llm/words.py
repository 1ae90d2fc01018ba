"""Column expressions for word tokenization."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    translate,
    when,
)

# Matches runs of digits, ASCII letters and non-ASCII characters. Expects lowercased text.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses `lower`, which gives the same result much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def split_words(text_col: str) -> Column:
    """Split a text column into lowercased words on ASCII punctuation and whitespace."""
    return regexp_extract_all(ascii_lower(col(text_col)), lit(WORD_PATTERN), 0)


def explode_words(words_col: str = "words") -> Column:
    """Explode a word array into (`position`, `word`) rows. A text with no words produces one row of nulls.

    Uses `posexplode_outer` because with `posexplode` Spark adds a filter that splits every text a second time.
    """
    return posexplode_outer(words_col).alias("position", "word")


def is_first_word_row() -> Column:
    """Return a predicate that matches exactly one row per text in the output of `explode_words`."""
    return coalesce("position", lit(0)) == 0
