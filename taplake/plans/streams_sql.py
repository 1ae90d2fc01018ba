"""Expected output of the streaming jobs after all input is processed, in DuckDB SQL."""

from taplake.plans.common_sql import (
    COORDINATES_PRESENT,
    LATEST_LANDED_RECORDS,
    has_valid_total,
    count_where,
    decode_messages,
    json_or_null,
    pages_for_total,
    percent,
    unnest_records,
)
from taplake.plans.ledger_sql import LEDGER_CTES

_REQUESTS = f"""(
    SELECT message_id, feed_id, published_at,
           CASE WHEN payload IS NULL THEN 'no_message' WHEN message IS NULL THEN 'undecodable'
                WHEN kind IS NULL OR kind NOT IN ('all', 'by_type', 'by_state') THEN 'invalid_type'
                WHEN kind <> 'all' THEN kind WHEN page IS NULL THEN 'plan'
                WHEN regexp_full_match(page, '[0-9]+') AND try_cast(page AS INT) >= 1 THEN 'fetch'
                    ELSE 'ignored' END AS action,
           CASE WHEN action = 'fetch' THEN try_cast(page AS INT) END AS page_number
    FROM (SELECT *, message ->> 'type' AS kind, message ->> 'extract_page' AS page FROM {decode_messages("extract_requests")})
)"""

EXTRACT_REQUEST_DISPATCH = (
    f"SELECT message_id, feed_id, action, page_number FROM {_REQUESTS}"
)

TRIGGERED_LOAD_STREAM = f"""
    WITH requested AS (
        SELECT CASE WHEN regexp_full_match(day, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND day NOT LIKE '0000%'
                    THEN try_cast(day AS DATE) END AS source_date, count(*) AS messages
        FROM (SELECT message ->> 'date' AS day FROM {decode_messages("load_triggers")}) GROUP BY ALL
    )
    SELECT source_date, messages,
           CASE WHEN source_date IS NULL THEN 'rejected' WHEN ids IS NULL THEN 'no_input' ELSE 'loaded' END AS outcome,
           coalesce(ids, 0) AS gold_rows
    FROM requested LEFT JOIN (SELECT source_date, count(DISTINCT [id]) AS ids FROM raw_listings GROUP BY ALL)
        USING (source_date)
"""

QUEUE_TO_GOLD_STREAM = f"""
    WITH requests AS (
        SELECT *, published_at::DATE AS source_date, row_number() OVER (ORDER BY published_at, message_id) AS turn
        FROM {_REQUESTS}
    ), answers AS (
        SELECT *, {json_or_null("reply_body")} AS body FROM api_answers
        QUALIFY answer_id = max(answer_id) OVER (PARTITION BY feed_id, page_number, valid_from)
    ), runs AS (
        SELECT turn AS run, r.feed_id, source_date, published_at, {pages_for_total("body")} AS pages
        FROM (FROM requests WHERE action = 'plan') r
        ASOF JOIN (FROM answers WHERE page_number = 0) a ON r.feed_id = a.feed_id AND published_at >= valid_from
        WHERE http_status = 200 AND {has_valid_total("body")}
    ), asked AS (
        SELECT run, feed_id, source_date, pages, run AS turn, published_at, unnest(range(1, pages + 1)) AS page_number
        FROM runs
        UNION ALL
        SELECT run, r.feed_id, r.source_date, pages, turn, r.published_at, page_number
        FROM (FROM requests WHERE action = 'fetch') r
        ASOF JOIN runs ON r.feed_id = runs.feed_id AND r.source_date = runs.source_date AND turn >= run
        WHERE page_number <= pages
    ), fetches AS (
        SELECT asked.*, reply_body, coalesce(http_status = 200 AND body IS NOT NULL, false) AS completed
        FROM asked ASOF LEFT JOIN answers a
            ON asked.feed_id = a.feed_id AND asked.page_number = a.page_number AND published_at >= valid_from
    ), states AS (
        SELECT moment.turn AS moment, moment.published_at AS moment_at, f.*
        FROM (SELECT DISTINCT run, turn, published_at FROM fetches) moment
        JOIN fetches f ON f.run = moment.run AND f.turn <= moment.turn
        QUALIFY f.turn = max(f.turn) OVER (PARTITION BY moment.turn, page_number)
    ), fired AS (
        SELECT run, feed_id, source_date, moment, moment_at FROM states
        GROUP BY run, feed_id, source_date, moment, moment_at HAVING bool_and(completed)
        QUALIFY moment = min(moment) OVER (PARTITION BY run)
    ), firings AS (
        SELECT feed_id, source_date, count(*) AS fired_runs, max(moment) AS moment, max(moment_at) AS last_fired_at
        FROM fired GROUP BY ALL
    ), records AS (
        FROM {unnest_records("(FROM states WHERE moment IN (SELECT moment FROM firings))", "reply_body")}
    )
    SELECT feed_id, source_date, runs, coalesce(fired_runs, 0) AS fired_runs, last_fired_at,
           CASE WHEN fired_runs > 0 THEN coalesce(records, 0) END AS records_loaded, coalesce(ids, 0) AS day_gold_rows
    FROM (SELECT feed_id, source_date, count(*) AS runs FROM runs GROUP BY ALL)
    LEFT JOIN firings USING (feed_id, source_date)
    LEFT JOIN (SELECT feed_id, source_date, count(*) AS records FROM records GROUP BY ALL) USING (feed_id, source_date)
    LEFT JOIN (SELECT source_date, count(DISTINCT [id]) AS ids FROM records GROUP BY ALL) USING (source_date)
"""

COMPLETION_GATE_STREAM = f"WITH {LEDGER_CTES} SELECT * FROM fired"

GATED_LOAD_STREAM = f"""
    WITH {LEDGER_CTES}
    SELECT source_date, count(DISTINCT feed_id) AS ready_feeds,
           count(DISTINCT [id]) FILTER (WHERE landed_at IS NOT NULL) AS gold_rows,
           count(DISTINCT id) AS unique_breweries
    FROM (SELECT DISTINCT feed_id, job_date AS source_date FROM fired)
    LEFT JOIN raw_listings USING (feed_id, source_date)
    GROUP BY source_date
"""

STALLED_RUNS_STREAM = f"""
    WITH {LEDGER_CTES}
    SELECT job_id, feed_id, job_date, deadline, total_pages,
           coalesce((SELECT arg_max(complete_pages, (event_time, event_id)) FROM running
                     WHERE running.job_id = r.job_id AND event_time <= deadline), 0)::BIGINT AS pages_completed
    FROM (SELECT *, created_at + INTERVAL 600 SECOND AS deadline FROM runs) r
    WHERE (replaced_at IS NULL OR replaced_at > deadline)
      AND NOT EXISTS (FROM fired WHERE fired.job_id = r.job_id AND fired_at <= deadline)
"""

LEDGER_UPSERT_STREAM = f"""
    WITH {LEDGER_CTES}
    SELECT r.feed_id, r.job_date, job_id, r.total_pages, r.created_at,
           coalesce(max(event_time) FILTER (WHERE status IS DISTINCT FROM previous), r.created_at) AS last_update,
           coalesce(list({{'page_number': page_number, 'status': status}} ORDER BY page_number) FILTER (WHERE is_last),
                []) AS page_statuses
    FROM current_runs r LEFT JOIN counted USING (job_id)
    GROUP BY r.feed_id, r.job_date, job_id, r.total_pages, r.created_at
"""

_FAILED_COUNT = count_where("status <> 'completed'")

REPORT_RATE_STREAM = f"""
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, count(*) AS reports, {_FAILED_COUNT} AS failed_reports,
           count(DISTINCT feed_id) AS feeds, {percent(_FAILED_COUNT, "count(*)")} AS failure_percentage
    FROM (SELECT DISTINCT * FROM page_events) GROUP BY window_start
"""

FAILURE_BURSTS_STREAM = """
    WITH failures AS (
        SELECT *, event_time > lag(event_time)
                   OVER (PARTITION BY feed_id ORDER BY event_time) + INTERVAL 300 SECOND AS opens
        FROM (SELECT DISTINCT * FROM page_events WHERE status <> 'completed')
    )
    SELECT feed_id, min(event_time) AS first_failure_at, max(event_time) AS last_failure_at, count(*) AS failures,
           count(DISTINCT (job_date, page_number)) AS pages_hit
    FROM (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY feed_id ORDER BY event_time) AS burst
         FROM failures)
    GROUP BY feed_id, burst
"""

REQUEST_REPORT_JOIN_STREAM = f"""
    SELECT message_id, r.feed_id, r.page_number, event_id, status,
           (epoch_us(event_time) - epoch_us(published_at)) / 1e6 AS latency_seconds
    FROM (SELECT * FROM {_REQUESTS} WHERE action = 'fetch') r
    LEFT JOIN page_events e ON e.feed_id = r.feed_id AND e.page_number = r.page_number
                           AND event_time BETWEEN published_at AND published_at + INTERVAL 600 SECOND
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY event_time, event_id) = 1
"""

COVERAGE_STREAM = f"""
    SELECT source_date, brewery_type, count(*) AS total_breweries, {count_where(COORDINATES_PRESENT)} AS breweries_with_coordinates,
           {count_where("phone IS NOT NULL OR website_url IS NOT NULL")} AS breweries_with_contact
    FROM {LATEST_LANDED_RECORDS} GROUP BY source_date, brewery_type
"""

TYPE_CHANGE_STREAM = """
    SELECT new.id_brewery, new.source_date, old.source_date AS previous_date, old.type_brewery AS old_type,
           new.type_brewery AS new_type
    FROM brewery_snapshots new
    ASOF JOIN brewery_snapshots old ON new.id_brewery = old.id_brewery AND new.source_date > old.source_date
    WHERE old.type_brewery IS DISTINCT FROM new.type_brewery
"""
