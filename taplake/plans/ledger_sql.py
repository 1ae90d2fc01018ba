"""Expected output of the ledger queries, in DuckDB SQL."""

from taplake.plans.common_sql import count_where, percent

_DONE = "status = 'completed'"
_NOT_DONE = "status <> 'completed'"

# Shared CTEs: match each report to the run active at its event time, keep valid reports and track run completion.
LEDGER_CTES = """
    runs AS (
        SELECT *, lead(created_at) OVER (PARTITION BY feed_id, job_date ORDER BY created_at, job_id) AS replaced_at
        FROM extraction_jobs
    ),
    current_runs AS (SELECT * FROM runs WHERE replaced_at IS NULL),
    attributed AS (
        SELECT e.*, r.job_id, r.total_pages, r.created_at, r.replaced_at
        FROM (SELECT DISTINCT * FROM page_events) e
        LEFT JOIN runs r ON r.feed_id = e.feed_id AND r.job_date = e.job_date AND e.event_time >= r.created_at
                        AND e.event_time < coalesce(r.replaced_at, 'infinity')
    ),
    counted AS (
        SELECT *, lag(status) OVER page AS previous, lead(status) OVER page IS NULL AS is_last
        FROM attributed WHERE page_number BETWEEN 1 AND total_pages
        WINDOW page AS (PARTITION BY job_id, page_number ORDER BY event_time, event_id)
    ),
    running AS (
        SELECT *, sum((status = 'completed')::INT - coalesce(previous = 'completed', false)::INT)
                  OVER (PARTITION BY job_id ORDER BY event_time, event_id) AS complete_pages
        FROM counted
    ),
    fired AS (
        SELECT job_id, feed_id, job_date, total_pages, min(event_time) AS fired_at
        FROM running WHERE complete_pages = total_pages GROUP BY ALL
    )
"""

LEDGER_CURRENT_RUN = f"""
    WITH {LEDGER_CTES}
    SELECT event_id, feed_id, job_date, page_number, job_id,
           CASE WHEN job_id IS NULL THEN 'no_run' WHEN replaced_at IS NOT NULL THEN 'wiped'
                WHEN page_number NOT BETWEEN 1 AND total_pages THEN 'out_of_range' ELSE 'current' END AS verdict
    FROM attributed
"""

LEDGER_PAGE_STATUS = f"""
    WITH {LEDGER_CTES}
    SELECT feed_id, job_date, page_number, job_id, any_value(status) FILTER (WHERE is_last) AS status,
           min(event_time) AS processed_at, max(event_time) FILTER (WHERE status <> previous) AS last_updated
    FROM counted WHERE replaced_at IS NULL GROUP BY feed_id, job_date, page_number, job_id
"""

LEDGER_PROGRESS = f"""
    WITH {LEDGER_CTES}
    SELECT r.feed_id, r.job_date, r.job_id, r.total_pages, count(status) AS pages_reported,
           {count_where(_DONE)} AS pages_completed, {count_where(_NOT_DONE)} AS pages_failed,
           greatest(r.total_pages, 0) - count(status) AS pages_outstanding,
           CASE WHEN r.total_pages > 0 THEN {percent(count_where(_DONE), "r.total_pages")} END AS completed_percentage
    FROM current_runs r LEFT JOIN counted c ON c.job_id = r.job_id AND is_last
    GROUP BY r.feed_id, r.job_date, r.job_id, r.total_pages
"""

COMPLETION_GATE = f"""
    WITH {LEDGER_CTES}
    SELECT r.feed_id, r.job_date, job_id, r.total_pages, fired_at IS NOT NULL AS fired, fired_at,
           r.total_pages > 0 AND r.total_pages = (
               SELECT count(*) FROM counted c WHERE c.job_id = r.job_id AND is_last AND {_DONE}) AS complete_now
    FROM current_runs r LEFT JOIN fired USING (job_id)
"""

PAGES_TO_RETRY = f"""
    WITH {LEDGER_CTES}
    SELECT p.feed_id, p.job_date, page_number, job_id,
           CASE WHEN count(status) = 0 THEN 'missing' ELSE 'failed' END AS reason,
           {count_where(_NOT_DONE)} AS failures, max(event_time) AS last_report_at
    FROM (SELECT *, unnest(generate_series(1, total_pages))::INT AS page_number FROM current_runs) p
    LEFT JOIN counted USING (job_id, page_number)
    GROUP BY p.feed_id, p.job_date, page_number, job_id HAVING {count_where(f"is_last AND {_DONE}")} = 0
"""

STALE_BRONZE_PAGES = f"""
    WITH {LEDGER_CTES}
    SELECT f.feed_id, source_date, page_number, job_id,
           CASE WHEN job_id IS NULL THEN 'no_run' WHEN page_number NOT BETWEEN 1 AND total_pages THEN 'out_of_range'
                WHEN landed_at < created_at THEN 'earlier_run' END AS reason
    FROM bronze_files f LEFT JOIN current_runs r ON r.feed_id = f.feed_id AND job_date = source_date
    WHERE reason IS NOT NULL
"""

FEED_RELIABILITY = f"""
    WITH marked AS (
        SELECT *, bool_or({_NOT_DONE}) OVER (PARTITION BY feed_id, job_date, page_number) AS hit,
               row_number() OVER (PARTITION BY feed_id, job_date, page_number ORDER BY event_time DESC,
                    event_id DESC) = 1 AS is_last
        FROM (SELECT DISTINCT * FROM page_events)
    )
    SELECT feed_id, count(job_id) AS runs,
           count(job_id) - count(DISTINCT job_date) FILTER (WHERE job_id IS NOT NULL) AS restarts,
           count(event_id) AS reports, {count_where(_NOT_DONE)} AS failed_reports,
           {percent(count_where(_NOT_DONE), "count(event_id)")} AS failure_percentage,
           {count_where("is_last AND hit")} AS pages_hit,
           {count_where(f"is_last AND hit AND {_DONE}")} AS pages_recovered
    FROM (FROM extraction_jobs UNION ALL BY NAME FROM marked) GROUP BY feed_id
"""

# Sorted page latencies per day, from which the quantiles are estimated.
PAGE_LATENCIES = f"""
    WITH {LEDGER_CTES}
    SELECT job_date, list(seconds ORDER BY seconds) AS seconds
    FROM (
        SELECT job_date, min(epoch_us(event_time) - epoch_us(created_at)) / 1e6 AS seconds
        FROM counted WHERE {_DONE} GROUP BY job_date, job_id, page_number
    )
    GROUP BY job_date
"""
