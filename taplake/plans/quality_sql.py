"""Expected output of the data quality checks and profiles, in DuckDB SQL."""

from taplake.plans.common_sql import NAME_MISSING, calendar, count_where, percent
from taplake.schema import COORDINATES, RECORD_FIELDS

GOLD_ACCEPTANCE_CHECK = f"""
    SELECT source_date, (SELECT count(*) FROM brewery_snapshots) AS table_rows, count(processing_date) AS record_count,
           count(DISTINCT id_brewery) AS unique_breweries, count(processing_date) - count(id_brewery) AS null_ids,
           count(processing_date) FILTER (WHERE {NAME_MISSING}) AS null_names,
           CASE WHEN record_count = 0 THEN 0 ELSE 1 - (null_ids + null_names) / record_count END AS quality_score,
           record_count > 0 AS data_loaded,
           record_count > 0 AND 10 * (null_ids + null_names) <= record_count AS quality_passed
    FROM {calendar("brewery_snapshots")} LEFT JOIN brewery_snapshots USING (source_date) GROUP BY source_date
"""

LOAD_CHECK = f"SELECT source_date, record_count, unique_breweries, data_loaded AS passed FROM ({GOLD_ACCEPTANCE_CHECK})"

QUALITY_SCORE = f"""
    SELECT source_date, record_count AS total_records, null_ids, null_names, quality_score, quality_passed AS passed
    FROM ({GOLD_ACCEPTANCE_CHECK}) WHERE data_loaded
"""

_STATS = """
    count(*) AS total_records, count(DISTINCT id_brewery) AS unique_breweries,
    count(DISTINCT type_brewery) AS brewery_types, count(DISTINCT name_state) AS states_count
"""

SNAPSHOT_STATS = (
    f"SELECT source_date, {_STATS} FROM brewery_snapshots GROUP BY source_date"
)

NULL_PROFILE = f"""
    SELECT source_date, count(*) AS total_records, count(*) - count(id_brewery) AS null_ids,
           {count_where(NAME_MISSING)} AS null_names,
           count(*) - count(type_brewery) AS null_types, count(*) - count(name_state) AS null_states,
           min(processing_date) AS min_processed_date, max(processing_date) AS max_processed_date,
           10 * (null_ids + null_names) > total_records AS warning
    FROM brewery_snapshots GROUP BY source_date
"""

TYPE_DISTRIBUTION = f"""
    SELECT source_date, type_brewery, count(*) AS brewery_count,
           {percent("count(*)", "sum(count(*)) OVER (PARTITION BY source_date)")} AS percentage
    FROM brewery_snapshots WHERE type_brewery IS NOT NULL
    GROUP BY source_date, type_brewery ORDER BY source_date, brewery_count DESC, type_brewery
"""

TOP_STATES = """
    SELECT source_date, row_number() OVER (PARTITION BY source_date ORDER BY count(*) DESC,
               name_state)::INT AS state_rank,
           name_state, count(*) AS brewery_count
    FROM brewery_snapshots WHERE name_state IS NOT NULL GROUP BY source_date, name_state QUALIFY state_rank <= 10
"""


def _history(run_date: str) -> str:
    return f"""
        SELECT source_date AS process_date, count(*) AS record_count, count(DISTINCT id_brewery) AS unique_breweries
        FROM brewery_snapshots WHERE source_date >= DATE '{run_date}' - 7 GROUP BY source_date ORDER BY source_date DESC
    """


DAILY_HISTORY = _history("2026-01-03")

_RUN_DATE_FILTER = "source_date = DATE '2025-12-29'"

GOLD_VALIDATION_REPORT = f"""
    WITH stats AS (SELECT {_STATS} FROM brewery_snapshots WHERE {_RUN_DATE_FILTER}),
    nulls AS (SELECT null_ids, null_names, null_types, null_states, warning::BIGINT AS warning FROM ({NULL_PROFILE})
         WHERE {_RUN_DATE_FILTER}),
    history AS ({_history("2025-12-29")})
    SELECT * FROM (
        SELECT 'stats' AS section, item, amount, NULL::DOUBLE AS percentage
        FROM (UNPIVOT stats ON * INTO NAME item VALUE amount)
        UNION ALL SELECT 'nulls', item, amount, NULL FROM (UNPIVOT nulls ON * INTO NAME item VALUE amount)
        UNION ALL SELECT 'types', type_brewery, brewery_count, percentage FROM ({TYPE_DISTRIBUTION}) WHERE {_RUN_DATE_FILTER}
        UNION ALL SELECT 'top_states', name_state, brewery_count, NULL FROM ({TOP_STATES}) WHERE {_RUN_DATE_FILTER}
        UNION ALL SELECT 'history_records', process_date::VARCHAR, record_count, NULL FROM history
        UNION ALL SELECT 'history_unique', process_date::VARCHAR, unique_breweries, NULL FROM history
    )
    WHERE section = 'stats' OR (SELECT total_records FROM stats) > 0
"""

SNAPSHOT_CALENDAR_CHECK = f"""
    WITH loaded AS (SELECT source_date, count(*) AS size, max(processing_date) AS loaded_on FROM brewery_snapshots
         GROUP BY ALL)
    SELECT day.source_date, coalesce(own.size, 0) AS record_count, own.size IS NULL AS missing,
           earlier.source_date AS previous_date, earlier.size AS previous_count,
           coalesce(own.size, 0) / earlier.size AS change_ratio,
           (own.loaded_on - day.source_date)::INT AS load_delay_days
    FROM {calendar("brewery_snapshots")} day
    LEFT JOIN loaded own ON own.source_date = day.source_date
    ASOF LEFT JOIN loaded earlier ON day.source_date > earlier.source_date
"""

COORDINATE_VALIDITY = """
    SELECT source_date, name_country,
           CASE WHEN coalesce(latitude, longitude) IS NULL THEN 'missing' WHEN latitude + longitude IS NULL THEN 'half'
                WHEN isnan(latitude + longitude) OR abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range'
                WHEN latitude = 0 AND longitude = 0 THEN 'zero' ELSE 'usable' END AS verdict,
           count(*) AS records
    FROM brewery_snapshots GROUP BY ALL
"""


def _column_profile_query(name: str) -> str:
    empty, longest = (
        ("NULL", "NULL")
        if name in COORDINATES
        else (count_where(f"{name} = ''"), f"max(length({name}))")
    )
    return f"""
        SELECT source_date, '{name}' AS column_name, count(*) AS total_records, count(*) - count({name}) AS null_count,
               count(DISTINCT {name}) AS distinct_count, {empty}::BIGINT AS empty_count, {longest}::INT AS max_length
        FROM brewery_snapshots GROUP BY source_date
    """


COLUMN_PROFILE = " UNION ALL ".join(map(_column_profile_query, RECORD_FIELDS))
