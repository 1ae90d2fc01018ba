"""DuckDB reference SQL for the queries on bronze page files and raw records."""

from taplake.plans.common_sql import (
    BRONZE_COLUMNS,
    BRONZE_RECORDS,
    LATEST_LANDED_RECORDS,
    calendar,
    count_where,
    json_or_null,
)
from taplake.schema import BRONZE_FIELDS

BRONZE_JSON_SINK = f"""
    SELECT feed_id, source_date, page_number,
           row_number() OVER (PARTITION BY feed_id, source_date,
                page_number ORDER BY page_position)::INT AS array_index,
           {BRONZE_COLUMNS}
    FROM (
        SELECT DISTINCT * REPLACE (
            CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
            CASE WHEN isfinite(latitude) THEN latitude END AS latitude)
        FROM raw_listings QUALIFY landed_at = max(landed_at) OVER (PARTITION BY feed_id, source_date, page_number)
    )
"""

BRONZE_JSON_SCAN = f"SELECT * EXCLUDE (page_position) FROM {BRONZE_RECORDS}"

BRONZE_FILE_INVENTORY = f"""
    SELECT source_date, count(feed_id) AS file_count, count(DISTINCT feed_id) AS feeds,
           coalesce(sum(strlen(file_text)), 0)::BIGINT AS total_bytes, {count_where("file_text = ''")} AS empty_files,
           count(feed_id) > 0 AS passed
    FROM {calendar("bronze_files")} LEFT JOIN bronze_files USING (source_date) GROUP BY source_date
"""

BRONZE_PAGE_SCREENING = f"""
    SELECT feed_id, source_date, page_number, verdict,
           (CASE WHEN verdict IN ('ok', 'empty_array') THEN json_array_length(body) END)::INT AS record_count,
           verdict NOT IN ('ok', 'empty_array') AS quarantined
    FROM (
        SELECT *, CASE WHEN regexp_full_match(file_text, '\\s*') THEN 'blank'
                   WHEN NOT json_valid(file_text) THEN 'malformed'
                       WHEN json_type(body) <> 'ARRAY' THEN 'not_array'
                       WHEN json_array_length(body) = 0 THEN 'empty_array' ELSE 'ok' END AS verdict
        FROM (SELECT *, {json_or_null("file_text")} AS body FROM bronze_files)
    )
"""

SCHEMA_DRIFT_REPORT = f"""
    WITH elements AS (SELECT source_date, unnest(json_extract({json_or_null("file_text")}, '$[*]')) AS element
         FROM bronze_files),
    fields AS (
        SELECT source_date, element, unnest(list_distinct(json_keys(element) || {BRONZE_FIELDS})) AS field_name
        FROM elements WHERE json_type(element) = 'OBJECT'
    ),
    typed AS (
        SELECT source_date, field_name,
               CASE coalesce(json_type(element, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')), 'ABSENT')
                   WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
                   WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' WHEN 'ABSENT' THEN 'absent'
                       ELSE 'number' END AS json_type
        FROM fields
    )
    SELECT source_date, field_name, json_type, count(*) AS records,
           CASE WHEN field_name NOT IN {BRONZE_FIELDS} THEN 'unknown_field' WHEN json_type = 'absent' THEN 'absent'
                WHEN json_type = 'null' THEN 'ok'
                WHEN json_type = 'number' AND field_name IN ('longitude', 'latitude') THEN 'ok'
                WHEN json_type = 'string' AND field_name NOT IN ('longitude', 'latitude') THEN 'ok'
                ELSE 'wrong_type' END AS finding
    FROM typed GROUP BY source_date, field_name, json_type
"""

DEDUP_BY_KEY = f"SELECT source_date, {BRONZE_COLUMNS}, landed_at, copies FROM {LATEST_LANDED_RECORDS}"

LOAD_AUDIT = f"""
    SELECT source_date, count(*) AS records_read, count(DISTINCT [id]) AS records_kept,
           count(*) - count(DISTINCT [id]) AS duplicates_removed, {count_where("id IS NULL")} AS null_id_records,
           count(DISTINCT id) FILTER (WHERE copies > 1) AS repeated_ids
    FROM (SELECT *, count(*) OVER (PARTITION BY source_date, id) AS copies FROM raw_listings) GROUP BY source_date
"""

_CONFLICTING_FIELD_EXPRS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in BRONZE_FIELDS
)

DUPLICATE_CONFLICTS = f"""
    SELECT source_date, id, count(*) AS records, count(DISTINCT ({BRONZE_COLUMNS})) AS versions,
           list_filter([{_CONFLICTING_FIELD_EXPRS}], lambda field: field IS NOT NULL) AS differing_fields
    FROM raw_listings WHERE id IS NOT NULL GROUP BY source_date, id HAVING versions > 1
"""

MISSING_REQUIRED_FIELDS = """
    SELECT feed_id, source_date, page_number, page_position, landed_at, id, name,
           CASE WHEN id IS NOT NULL THEN 'no_name' WHEN name <> '' THEN 'no_id' ELSE 'no_id_no_name' END AS reason,
           count(*) AS copies
    FROM raw_listings WHERE id IS NULL OR name IS NULL OR name = '' GROUP BY ALL
"""
