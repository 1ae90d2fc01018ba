"""DuckDB equivalents of the corpus queries that can be expressed in SQL, written for clarity and small tables."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def _phrases_sql(relation: str, key: str, width: int) -> str:
    """Build SQL for each position (`place`) in `words` and the n-gram (`phrase`) of up to `width` words starting there."""
    return f"""(
        SELECT {key}, n_words, place, list(word) OVER (
            PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS phrase
        FROM (
            SELECT {key}, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
            FROM {relation})
    )"""


def _components_sql(width: int) -> str:
    """Build SQL that labels each document with the smallest id in its connected component.

    Documents are linked when their `width`-word shingles have a Jaccard similarity of at least 0.85.
    """
    return rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(phrase, ' ') AS shingle
    FROM {_phrases_sql("split", "doc_id", width)} WHERE len(phrase) = least(n_words, {width})
), sets AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), postings AS (
    FROM shingles JOIN sets USING (doc_id)
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS node FROM sets
    UNION
    SELECT doc_id, other FROM reached JOIN links ON node = one
)
SELECT doc_id, any_value(size) AS n_shingles, min(node) AS component_id
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
"""


NEAR_DUPLICATE_GROUPS = (
    f"SELECT *, doc_id = component_id AS kept FROM ({_components_sql(3)})"
)

SIMILAR_TEXT_GROUPS = _components_sql(4)

TOP_COLLOCATIONS = rf"""
WITH pieces AS MATERIALIZED (
    SELECT lang, row_number() OVER () AS piece, regexp_extract_all(text, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array({_LOWER}, '[.,;:!?\x0A-\x0D]')) AS text
        FROM documents)
), counts AS (
    SELECT lang, phrase[1 : size] AS words, count(*) AS f
    FROM {_phrases_sql("pieces", "lang, piece", 3)}, range(1, 4) sizes (size)
    WHERE size <= len(phrase)
    GROUP BY ALL
), candidates AS (
    FROM counts WHERE len(words) > 1 AND f >= 10
), contained AS (
    SELECT lang, unnest([words[1 : 2], words[2 : 3]]) AS words, f FROM candidates WHERE len(words) = 3
), cuts AS (
    SELECT *, words[1 : k] AS head, words[k + 1 :] AS tail FROM candidates, range(1, 3) ks (k) WHERE k < len(words)
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, heads.f AS l, tails.f AS r,
        (1000000 * a::HUGEINT * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts c
    JOIN counts heads ON heads.lang = c.lang AND heads.words = head
    JOIN counts tails ON tails.lang = c.lang AND tails.words = tail
    ANTI JOIN contained ON contained.lang = c.lang AND contained.words = c.words AND 100 * contained.f >= 50 * c.f
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum(list_transform(list_zip(q.vector, c.vector), lambda x: x[1] * x[2])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

FREQUENT_LINE_REMOVAL = rf"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, regexp_replace({_LOWER}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, row_number() OVER (ORDER BY item_id, text) AS item_row, {_WORDS} AS words
    FROM benchmark WHERE item_id IS NOT NULL
), windows AS (
    SELECT item_id, len(phrase) AS size, phrase
    FROM {_phrases_sql("items", "item_id, item_row", 10)} WHERE len(phrase) = least(n_words, 10)
), places AS (
    SELECT doc_id, place, size, phrase[1 : size] AS phrase
    FROM {_phrases_sql("texts", "doc_id", 10)}, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
    FROM places JOIN windows USING (size, phrase)
)
SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""
