"""DuckDB reference SQL for the extraction queries."""

from taplake.plans.common_sql import (
    has_valid_total,
    count_where,
    is_array_of_objects,
    json_or_null,
    pages_for_total,
    unnest_records,
)

_TOTALS = f"""(
    SELECT reply_id, feed_id, source_date, replied_at, try_cast(body ->> 'total' AS BIGINT) AS total,
           {pages_for_total("body")} AS total_pages
    FROM (SELECT *, {json_or_null("reply_body")} AS body FROM meta_replies WHERE http_status = 200)
    WHERE {has_valid_total("body")}
)"""

_PAGE_ERROR = """CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status <> 200 THEN 'http_error'
    WHEN json_valid(reply_body) IS NOT TRUE THEN 'bad_json' END"""

_LATEST_FIRST = "ORDER BY replied_at DESC, reply_id DESC"
_PARTITION_BY_PAGE = "PARTITION BY feed_id, source_date, page_number"

_RUNS = f"""
    runs AS (SELECT * FROM {_TOTALS} QUALIFY row_number() OVER (PARTITION BY feed_id, source_date {_LATEST_FIRST}) = 1),
    counted AS (
        SELECT p.*, r.total_pages, coalesce(p.http_status = 200 AND json_valid(p.reply_body), false) AS good
        FROM page_replies p JOIN runs r USING (feed_id, source_date)
        WHERE p.replied_at >= r.replied_at AND p.page_number BETWEEN 1 AND r.total_pages
    ),
    moments AS (
        SELECT now.feed_id, now.source_date, now.reply_id, now.total_pages,
               arg_max(past.good, (past.replied_at, past.reply_id)) AS good
        FROM counted now JOIN counted past USING (feed_id, source_date)
        WHERE (past.replied_at, past.reply_id) <= (now.replied_at, now.reply_id)
        GROUP BY now.feed_id, now.source_date, now.reply_id, now.total_pages, past.page_number
    ),
    ready AS (
        SELECT DISTINCT feed_id, source_date, total_pages FROM moments
        GROUP BY feed_id, source_date, reply_id, total_pages HAVING {count_where("good")} = total_pages
    ),
    stored AS (SELECT * FROM counted WHERE good QUALIFY row_number() OVER ({_PARTITION_BY_PAGE} {_LATEST_FIRST}) = 1)
"""

PAGE_PLAN = f"""
    SELECT reply_id, page_number::INT AS page_number, feed_id, source_date, total_pages,
           (CASE WHEN page_number < total_pages THEN 200
                ELSE total - 200 * (total_pages - 1) END)::INT AS expected_records
    FROM (SELECT *, unnest(generate_series(1, total_pages)) AS page_number FROM {_TOTALS})
"""

PAGED_API_SCAN = f"""
    SELECT feed_id, source_date, page_number, CASE WHEN error IS NULL THEN 'completed' ELSE 'failed' END AS status,
           error,
           CASE WHEN error IS NULL THEN reply_body END AS payload
    FROM (
        SELECT *, {_PAGE_ERROR} AS error
        FROM page_replies QUALIFY row_number() OVER ({_PARTITION_BY_PAGE} {_LATEST_FIRST}) = 1
    )
"""

FAILED_API_REQUESTS = f"""
    WITH {_RUNS}
    SELECT reply_id, feed_id, source_date, page_number, replied_at, {_PAGE_ERROR} AS error FROM counted WHERE NOT good
    UNION ALL
    SELECT reply_id, m.feed_id, m.source_date, NULL, m.replied_at,
           CASE WHEN total_pages IS NULL THEN 'no_total' ELSE 'too_many_pages' END
    FROM meta_replies m LEFT JOIN {_TOTALS} USING (reply_id)
    WHERE coalesce(total_pages, 0) = 0 AND total IS DISTINCT FROM 0
"""

EXTRACT_TO_BRONZE = f"""
    WITH {_RUNS},
    planned AS (SELECT feed_id, source_date, unnest(generate_series(1, total_pages))::INT AS page_number FROM runs),
    last AS (SELECT * FROM counted QUALIFY row_number() OVER ({_PARTITION_BY_PAGE} {_LATEST_FIRST}) = 1)
    SELECT feed_id, source_date, page_number,
           CASE WHEN last.good THEN 'completed' WHEN NOT last.good THEN 'failed' ELSE 'pending' END AS status,
           stored.reply_id AS stored_reply_id,
           (CASE WHEN json_type(stored.reply_body) = 'ARRAY' THEN json_array_length(stored.reply_body) END)::INT
               AS record_count,
           ready.total_pages IS NOT NULL AS run_ready
    FROM planned
    LEFT JOIN last USING (feed_id, source_date, page_number)
    LEFT JOIN stored USING (feed_id, source_date, page_number)
    LEFT JOIN ready USING (feed_id, source_date)
"""


def _latest_valid_replies(replies_table: str) -> str:
    return f"""(
        SELECT * FROM {replies_table} WHERE http_status = 200 AND {is_array_of_objects("reply_body")}
        QUALIFY row_number() OVER ({_PARTITION_BY_PAGE} {_LATEST_FIRST}) = 1
    )"""


_VALID_RECORDS = unnest_records(_latest_valid_replies("page_replies"), "reply_body")

EXTRACT_BY_TYPE = f"SELECT * FROM {_VALID_RECORDS} WHERE brewery_type = 'micro'"
EXTRACT_BY_STATE = f"SELECT * FROM {_VALID_RECORDS} WHERE state = 'Caldrivane'"

EXTRACTION_RECONCILIATION = f"""
    WITH {_RUNS}, sound AS {_latest_valid_replies("counted")},
    pages AS (SELECT feed_id, source_date, count(*) AS pages FROM sound GROUP BY ALL),
    records AS (
        SELECT feed_id, source_date, count(*) AS records, count(DISTINCT id) AS ids
        FROM {unnest_records("sound", "reply_body")} GROUP BY ALL
    )
    SELECT feed_id, source_date, total AS announced_total, total_pages AS pages_planned,
           coalesce(pages, 0) AS pages_received, coalesce(records, 0) AS records_received,
           coalesce(ids, 0) AS unique_ids, total - coalesce(ids, 0) AS shortfall
    FROM runs LEFT JOIN pages USING (feed_id, source_date) LEFT JOIN records USING (feed_id, source_date)
"""

API_TO_GOLD = f"""
    WITH {_RUNS},
    loaded AS (SELECT stored.* FROM stored SEMI JOIN ready USING (feed_id, source_date)),
    records AS {unnest_records("loaded", "reply_body")}
    SELECT source_date, count(*) AS runs,
           (SELECT count(*) FROM ready WHERE ready.source_date = runs.source_date) AS ready_runs,
           (SELECT count(*) FROM loaded WHERE loaded.source_date = runs.source_date) AS pages_loaded,
           (SELECT count(*) FROM records WHERE records.source_date = runs.source_date) AS records_read,
           (SELECT count(DISTINCT [id]) FROM records WHERE records.source_date = runs.source_date) AS gold_rows
    FROM runs GROUP BY source_date
"""
