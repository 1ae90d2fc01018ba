"""DuckDB reference SQL for the directory queries. Uses all-pairs comparisons, so it assumes a small table."""

from string import ascii_lowercase, ascii_uppercase

from taplake.plans.common_sql import LATEST_LISTINGS
from taplake.plans.history_sql import SNAPSHOT_PAIRS

LOCATED_LISTINGS = f"""
    SELECT * FROM {LATEST_LISTINGS}
    WHERE isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
        AND (latitude <> 0 OR longitude <> 0)
"""


def _ascii_lower(col_name: str) -> str:
    return f"translate({col_name}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _connected_components(nodes: str, label_col: str, size_col: str) -> str:
    """Build SQL that labels `nodes` with the smallest reachable ID. Requires an edge relation `links(a, b)`."""
    return f"""
        reached(id_brewery, other) AS (
            SELECT id_brewery, id_brewery FROM {nodes} UNION SELECT id_brewery, b FROM reached JOIN links ON a = other
        )
        SELECT id_brewery, min(other) AS {label_col}, count(*) AS {size_col} FROM reached GROUP BY id_brewery
    """


DENSITY_GRID = f"""
    SELECT cell_y, cell_x, (sum(n) OVER cell)::BIGINT AS breweries, type_brewery AS top_type,
           CASE WHEN type_brewery IS NULL THEN 0 ELSE n END AS top_type_count
    FROM (
        SELECT floor(4 * latitude)::INT AS cell_y, floor(4 * longitude)::INT AS cell_x, type_brewery, count(*) AS n
        FROM ({LOCATED_LISTINGS}) GROUP BY ALL
    )
    WINDOW cell AS (PARTITION BY cell_y, cell_x)
    QUALIFY row_number() OVER (cell ORDER BY type_brewery IS NULL, n DESC, type_brewery) = 1
"""

# All pairs of breweries with valid coordinates within 2 km. Nearest-neighbor tie-breaking is unspecified.
NEARBY_PAIRS = f"""
    SELECT p.id_brewery AS a, q.id_brewery AS b,
           2 * 6371000 * asin(sqrt(least(1, sin(radians(p.latitude - q.latitude) / 2) ** 2 + cos(radians(p.latitude))
               * cos(radians(q.latitude)) * sin(radians(p.longitude - q.longitude) / 2) ** 2))) AS metres
    FROM ({LOCATED_LISTINGS}) p JOIN ({LOCATED_LISTINGS}) q
        ON q.latitude BETWEEN p.latitude - 0.02 AND p.latitude + 0.02
    WHERE a <> b AND metres <= 2000
"""

BREWERY_DISTRICTS = f"""
    WITH RECURSIVE links AS MATERIALIZED (SELECT a, b FROM ({NEARBY_PAIRS}) WHERE metres <= 500),
    {_connected_components(f"({LOCATED_LISTINGS})", "district_id", "district_size")}
"""

DUPLICATE_LISTING_CLUSTERS = f"""
    WITH RECURSIVE keys AS (
        SELECT * FROM (
            SELECT id_brewery, 'phone' AS kind, regexp_replace(phone, '[^0-9]', '', 'g') AS key FROM {LATEST_LISTINGS}
            UNION ALL SELECT id_brewery, 'site', {_ascii_lower("url_website")} FROM {LATEST_LISTINGS}
        )
        WHERE key <> '' QUALIFY count(*) OVER (PARTITION BY kind, key) <= 20
    ),
    links AS MATERIALIZED (SELECT p.id_brewery AS a, q.id_brewery AS b FROM keys p JOIN keys q USING (kind, key)),
    {_connected_components(LATEST_LISTINGS, "cluster_id", "cluster_size")}
"""

ID_SUCCESSION_CHAINS = f"""
    WITH RECURSIVE {SNAPSHOT_PAIRS},
    firsts AS (SELECT * FROM listed QUALIFY source_date = min(source_date) OVER (PARTITION BY id_brewery)),
    lasts AS (SELECT * FROM listed QUALIFY source_date = max(source_date) OVER (PARTITION BY id_brewery)),
    links AS MATERIALIZED (
        SELECT a.id_brewery AS a, b.id_brewery AS b FROM lasts a JOIN firsts b USING (name_brewery, name_city)
        WHERE b.source_date = a.next_date AND name_brewery <> '' AND name_city <> ''
        QUALIFY count(*) OVER (PARTITION BY a.id_brewery) = 1 AND count(*) OVER (PARTITION BY b.id_brewery) = 1
    ),
    chains(id_brewery, predecessor_id, original_id, generation, registered_on) AS (
        SELECT id_brewery, NULL::VARCHAR, id_brewery, 0, source_date FROM firsts
        WHERE id_brewery NOT IN (SELECT b FROM links)
        UNION ALL SELECT b, a, original_id, generation + 1, registered_on FROM chains JOIN links ON a = id_brewery
    )
    SELECT * FROM chains
"""

SIMILAR_NAME_PAIRS = f"""
    WITH named AS (
        SELECT id_brewery, name_state,
               list_distinct([substr(name, start, 3) FOR start IN range(1, length(name) - 1)]) AS grams
        FROM (SELECT *, trim(regexp_replace({_ascii_lower("name_brewery")}, ' +', ' ', 'g'), ' ') AS name
             FROM {LATEST_LISTINGS})
        WHERE length(name) >= 3
    )
    SELECT id_a, id_b, name_state, shared / (sizes - shared) AS similarity
    FROM (
        SELECT a.id_brewery AS id_a, b.id_brewery AS id_b, name_state, len(list_intersect(a.grams, b.grams)) AS shared,
               len(a.grams) + len(b.grams) AS sizes
        FROM named a JOIN named b USING (name_state) WHERE a.id_brewery < b.id_brewery
    )
    WHERE 5 * shared >= 4 * (sizes - shared)
"""
