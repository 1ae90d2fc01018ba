"""DuckDB reference SQL for the coverage queries."""

from taplake.plans.common_sql import (
    SILVER_ALIASES,
    COORDINATES_PRESENT,
    LATEST_LANDED_RECORDS,
    CONTACT_INFO_PRESENT,
    RECORD_COLUMNS,
    count_where,
    percent,
)


def _coverage_query(dimension: str) -> str:
    return f"""
        SELECT {dimension}, count(*) AS total_breweries, count(DISTINCT name_country) AS countries_count,
               count(DISTINCT name_state) AS states_count, count(DISTINCT name_city) AS cities_count,
               {count_where(COORDINATES_PRESENT)} AS breweries_with_coordinates,
               {percent(count_where(COORDINATES_PRESENT), "count(*)")} AS coordinates_percentage,
               {count_where(CONTACT_INFO_PRESENT)} AS breweries_with_contact,
               {percent(count_where(CONTACT_INFO_PRESENT), "count(*)")} AS contact_info_percentage,
               count(url_website) AS breweries_with_website,
               {percent("count(url_website)", "count(*)")} AS website_percentage,
               count(phone) AS breweries_with_phone, {percent("count(phone)", "count(*)")} AS phone_percentage,
               max(source_date) AS latest_data_date, min(source_date) AS earliest_data_date,
               max(processing_timestamp) AS last_updated
        FROM brewery_snapshots GROUP BY {dimension} ORDER BY total_breweries DESC, {dimension} NULLS LAST
    """


COVERAGE_BY_TYPE = _coverage_query("type_brewery")
COVERAGE_BY_STATE = _coverage_query("name_state")

GOLD_SQL_VIEWS = f"""
    SELECT 'breweries_agg_type' AS view_name, * RENAME (type_brewery AS group_value) FROM ({COVERAGE_BY_TYPE})
    UNION ALL SELECT 'breweries_agg_state', * FROM ({COVERAGE_BY_STATE})
"""

ORDERED_GROUPS = """
    SELECT name_state, count(*) AS total_breweries FROM brewery_snapshots
    GROUP BY name_state ORDER BY total_breweries DESC, name_state NULLS LAST
"""

STATE_TYPE_MIX = f"""
    SELECT name_state, type_brewery, count(*) AS total_breweries, count(DISTINCT id_brewery) AS unique_breweries,
           {percent("count(*)", "sum(count(*)) OVER (PARTITION BY name_state)")} AS percentage,
           rank() OVER (PARTITION BY name_state ORDER BY count(*) DESC)::INT AS type_rank
    FROM brewery_snapshots GROUP BY name_state, type_brewery
"""

COVERAGE_ROLLUP = f"""
    SELECT year, month, (3 - bit_count(grouping(name_country, name_state, name_city)))::INT AS depth,
           name_country, name_state, name_city, count(*) AS total_breweries,
           count(DISTINCT id_brewery) AS unique_breweries,
           {count_where(COORDINATES_PRESENT)} AS breweries_with_coordinates, {count_where(CONTACT_INFO_PRESENT)} AS breweries_with_contact
    FROM (SELECT *, year(source_date)::INT AS year, month(source_date)::INT AS month FROM brewery_snapshots)
    GROUP BY year, month, ROLLUP (name_country, name_state, name_city)
"""

_STATE_DAYS = """
    (SELECT DISTINCT source_date AS day, name_state AS state FROM brewery_snapshots)
    JOIN brewery_snapshots ON name_state IS NOT DISTINCT FROM state AND source_date <= day
"""

COVERAGE_TREND = f"""
    SELECT day AS source_date, state AS name_state, {count_where("today")} AS total_breweries,
           {percent(count_where("today AND located"), count_where("today"))} AS coordinates_percentage,
           {percent(count_where("today AND reachable"), count_where("today"))} AS contact_info_percentage,
           count(DISTINCT listed_on)::INT AS week_days,
           {percent(count_where("located"), "count(*)")} AS week_coordinates_percentage,
           {percent(count_where("reachable"), "count(*)")} AS week_contact_percentage
    FROM (
        SELECT day, state, source_date AS listed_on, source_date = day AS today, {COORDINATES_PRESENT} AS located,
               {CONTACT_INFO_PRESENT} AS reachable
        FROM {_STATE_DAYS} AND source_date >= day - 6
    )
    GROUP BY day, state
"""

COVERAGE_INCREMENTAL_REFRESH = f"""
    SELECT type_brewery, count(*) AS total_breweries, count(DISTINCT name_state) AS states_count,
           count(DISTINCT name_city) AS cities_count, {count_where(COORDINATES_PRESENT)} AS breweries_with_coordinates,
           {count_where(CONTACT_INFO_PRESENT)} AS breweries_with_contact,
           min(source_date) AS earliest_data_date, max(source_date) AS latest_data_date
    FROM (
        SELECT {RECORD_COLUMNS}, source_date FROM brewery_snapshots ANTI JOIN raw_listings USING (source_date)
        UNION ALL SELECT {SILVER_ALIASES}, source_date FROM {LATEST_LANDED_RECORDS}
    )
    GROUP BY type_brewery
"""

FREQUENT_CITIES = """
    SELECT name_state, name_city, count(*) AS estimated_records, (sum(count(*)) OVER ())::BIGINT AS total_records
    FROM brewery_snapshots WHERE name_state IS NOT NULL AND name_city IS NOT NULL
    GROUP BY name_state, name_city QUALIFY 500 * estimated_records >= total_records
"""

# Exact counts for validating the two sketch-based approximate queries.
EXACT_DISTINCTS = """
    SELECT dimension, CASE dimension WHEN 'type' THEN type_brewery ELSE name_state END AS group_value,
           count(*) AS total_breweries, count(DISTINCT id_brewery) AS unique_breweries,
           count(DISTINCT name_city) AS cities_count
    FROM (SELECT *, unnest(['type', 'state']) AS dimension FROM brewery_snapshots) GROUP BY 1, 2
"""

EXACT_ROLLING_DISTINCTS = f"""
    SELECT day AS source_date, state AS name_state, {count_where("source_date = day")} AS record_count,
           count(DISTINCT id_brewery) FILTER (WHERE source_date >= day - 7) AS week_breweries,
           count(DISTINCT id_brewery) AS ever_breweries
    FROM {_STATE_DAYS} GROUP BY day, state
"""
