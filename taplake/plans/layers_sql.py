"""Expected output of the silver and gold layer jobs, in DuckDB SQL."""

from taplake.plans.common_sql import (
    SILVER_ALIASES,
    BRONZE_RECORDS,
    COORDINATES_PRESENT,
    LATEST_LANDED_RECORDS,
    CONTACT_INFO_PRESENT,
    RECORD_COLUMNS,
    count_where,
    file_elements,
)

SILVER_PARQUET_SINK = f"SELECT source_date::VARCHAR AS source_date, {SILVER_ALIASES} FROM {LATEST_LANDED_RECORDS}"

SILVER_PARQUET_SCAN = (
    "SELECT * REPLACE (source_date::VARCHAR AS source_date) FROM brewery_snapshots"
)

# Deduplicated silver records, excluding the lineage columns that depend on processing time.
SILVER_FROM_FILES = f"""
    SELECT {SILVER_ALIASES}, source_date::VARCHAR AS source_date FROM {BRONZE_RECORDS}
    QUALIFY row_number() OVER (PARTITION BY source_date, id ORDER BY feed_id DESC, page_number DESC,
         page_position DESC) = 1
"""

ENRICHED_HISTORY = f"""
    SELECT *, concat_ws(', ', address_line_1, address_line_2, address_line_3, name_city, name_state,
               value_postal_code) AS full_address,
           year(source_date)::INT AS year, month(source_date)::INT AS month, day(source_date)::INT AS day,
           {COORDINATES_PRESENT} AS has_coordinates, {CONTACT_INFO_PRESENT} AS has_contact_info
    FROM brewery_snapshots
"""

SILVER_TO_GOLD = GOLD_TABLE_SCAN = ENRICHED_HISTORY

TRANSFORM_AUDIT = f"""
    SELECT source_date, count(*) AS rows_in, count(*) AS rows_out, {count_where("id_brewery IS NULL")} AS null_ids
    FROM brewery_snapshots GROUP BY source_date
"""

DAILY_RUN = f"""
    WITH landed AS (SELECT DISTINCT source_date FROM bronze_files), records AS {BRONZE_RECORDS},
    gold AS (
        SELECT source_date, id_brewery FROM brewery_snapshots ANTI JOIN landed USING (source_date)
        UNION SELECT source_date, id FROM records
    )
    SELECT source_date, source_date IN (FROM landed) AS loaded,
           CASE WHEN source_date IN (FROM landed)
                THEN (SELECT count(*) FROM records r WHERE r.source_date = d.source_date) END AS records_read,
           (SELECT count(*) FROM gold g WHERE g.source_date = d.source_date) AS gold_rows,
           (SELECT count(*) FROM gold g WHERE g.source_date = d.source_date AND id_brewery IS NULL) AS null_ids,
           (SELECT count(id_brewery) FROM gold g WHERE g.source_date = d.source_date) AS unique_breweries
    FROM (SELECT source_date FROM brewery_snapshots UNION FROM landed) d
"""

GOLD_PARTITION_REPLACE = f"""
    WITH before AS (SELECT source_date, id_brewery AS id, true AS was FROM brewery_snapshots),
    after AS (
        SELECT source_date, id, true AS remains FROM before ANTI JOIN raw_listings USING (source_date)
        UNION SELECT source_date, id, true FROM raw_listings
    )
    SELECT coalesce(b.source_date, a.source_date) AS source_date, count(was) AS rows_before,
           count(remains) AS rows_after,
           {count_where("was IS NULL AND a.id IS NOT NULL")} AS ids_added,
           {count_where("remains IS NULL AND b.id IS NOT NULL")} AS ids_dropped
    FROM before b FULL JOIN after a ON a.source_date = b.source_date AND a.id = b.id GROUP BY 1
"""

CONCURRENT_DAY_RELOAD = f"""
    SELECT source_date, rows_before, rows_after, 0::BIGINT AS torn_reads FROM ({GOLD_PARTITION_REPLACE})
"""

GOLD_PARTITION_DELETE = f"""
    SELECT source_date, count(*) AS rows_before, {count_where("source_date <> DATE '2025-12-18'")} AS rows_after
    FROM brewery_snapshots GROUP BY source_date
"""

BACKFILL_RESUME = """
    SELECT source_date, last_landed_at, loaded_at,
           CASE WHEN loaded_at IS NULL THEN 'missing' WHEN last_landed_at > loaded_at THEN 'stale'
               ELSE 'current' END AS finding,
           CASE WHEN last_landed_at <= loaded_at THEN held ELSE landed END AS gold_rows
    FROM (SELECT source_date, max(landed_at) AS last_landed_at, count(DISTINCT [id]) AS landed FROM raw_listings
         GROUP BY ALL)
    LEFT JOIN (SELECT source_date, max(processing_timestamp) AS loaded_at, count(*) AS held FROM brewery_snapshots
         GROUP BY ALL)
    USING (source_date)
"""

QUALITY_GATED_PUBLISH = f"""
    SELECT source_date, count(*) AS total_records, {count_where("id IS NULL")} AS null_ids,
           {count_where("name IS NULL OR name = ''")} AS null_names,
           1 - (null_ids + null_names) / total_records AS quality_score,
           10 * (null_ids + null_names) <= total_records AS published,
           CASE WHEN published THEN count(DISTINCT [id]) ELSE 0 END AS gold_rows
    FROM raw_listings GROUP BY source_date
"""

CURRENT_DIRECTORY_UPSERT = f"""
    SELECT {RECORD_COLUMNS}, min(source_date) OVER whole AS first_seen, max(source_date) OVER whole AS last_seen
    FROM (
        SELECT {RECORD_COLUMNS}, source_date, 0 AS landed FROM brewery_snapshots
        UNION ALL SELECT {SILVER_ALIASES}, source_date, 1 FROM {LATEST_LANDED_RECORDS}
    )
    WHERE id_brewery IS NOT NULL
    WINDOW whole AS (PARTITION BY id_brewery)
    QUALIFY row_number() OVER (PARTITION BY id_brewery ORDER BY source_date DESC, landed DESC) = 1
"""

GOLD_SCHEMA_MIGRATION = f"""
    WITH records AS (
        SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
        FROM (SELECT * EXCLUDE (file_text), {file_elements("file_text")} AS elements FROM bronze_files)
    )
    SELECT source_date, element ->> 'id' AS id_brewery, element ->> 'name' AS name_brewery,
           CASE WHEN json_type(element, 'verified') = 'BOOLEAN' THEN (element ->> 'verified') = 'true' END AS verified,
           CASE WHEN json_type(element, 'tags') = 'ARRAY'
                    AND len(list_filter(json_type(element, '$.tags[*]'), lambda kind: kind <> 'VARCHAR')) = 0
                THEN json_extract_string(element, '$.tags[*]') END AS tags
    FROM records
    QUALIFY row_number() OVER (
        PARTITION BY source_date, id_brewery ORDER BY landed_at DESC, feed_id DESC, page_number DESC, place DESC) = 1
    UNION ALL
    SELECT source_date, id_brewery, name_brewery, NULL, NULL
    FROM brewery_snapshots ANTI JOIN bronze_files USING (source_date)
"""
