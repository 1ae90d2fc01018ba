"""DuckDB reference SQL for the history queries. Snapshots are compared using self-joins."""

from taplake.plans.common_sql import ATTRIBUTE_COLUMNS, count_where
from taplake.schema import ATTRIBUTES

# Join consecutive snapshots by ID. `old` and `new` hold the previous and current row, or null if absent.
SNAPSHOT_PAIRS = """
    days AS (
        SELECT source_date, lag(source_date) OVER (ORDER BY source_date) AS previous_date,
               lead(source_date) OVER (ORDER BY source_date) AS next_date,
               row_number() OVER (ORDER BY source_date) AS number
        FROM (SELECT DISTINCT source_date FROM brewery_snapshots)
    ),
    listed AS (SELECT * FROM brewery_snapshots JOIN days USING (source_date) WHERE id_brewery IS NOT NULL),
    pairs AS (
        SELECT days.source_date, days.previous_date, id_brewery, old, new
        FROM (SELECT next_date AS day, id_brewery, listed AS old FROM listed)
        FULL JOIN (SELECT source_date AS day, id_brewery, listed AS new FROM listed) USING (day, id_brewery)
        JOIN days ON days.source_date = day
    )
"""

NEW_ENTITIES = f"""
    WITH {SNAPSHOT_PAIRS}
    SELECT source_date, id_brewery, previous_date, new.name_brewery, new.type_brewery, new.name_state,
           NOT EXISTS (
               FROM listed l WHERE l.id_brewery = pairs.id_brewery AND l.source_date < pairs.source_date
           ) AS first_time
    FROM pairs WHERE old IS NULL AND previous_date IS NOT NULL
"""

REMOVED_ENTITIES = f"""
    WITH {SNAPSHOT_PAIRS}
    SELECT source_date, id_brewery, previous_date AS last_seen, old.name_brewery, old.type_brewery, old.name_state,
           (SELECT min(source_date) FROM listed l
            WHERE l.id_brewery = pairs.id_brewery AND l.source_date > pairs.source_date) AS returned_on
    FROM pairs WHERE new IS NULL
"""

_TRANSITIONS = """(
    SELECT source_date, id_brewery, previous_date, old.type_brewery AS old_type, new.type_brewery AS new_type
    FROM pairs WHERE old IS NOT NULL AND new IS NOT NULL
)"""

TYPE_CHANGES = f"WITH {SNAPSHOT_PAIRS} SELECT * FROM {_TRANSITIONS} WHERE old_type IS DISTINCT FROM new_type"

TYPE_TRANSITION_MATRIX = f"""
    WITH {SNAPSHOT_PAIRS}
    SELECT old_type, new_type, count(*) AS transitions, count(DISTINCT id_brewery) AS breweries,
           count(*) / sum(count(*)) OVER (PARTITION BY old_type) AS share
    FROM {_TRANSITIONS} GROUP BY old_type, new_type
"""

_CHANGED_FIELD_EXPRS = ", ".join(
    f"CASE WHEN old.{name} IS DISTINCT FROM new.{name} THEN '{name}' END"
    for name in ATTRIBUTES
)

_CHANGES = f"""(
    SELECT source_date, id_brewery,
           CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_type,
           list_filter([{_CHANGED_FIELD_EXPRS}], lambda name: name IS NOT NULL AND change_type = 'update') AS changed_columns,
           {", ".join(f"new.{name}" for name in ATTRIBUTES)}
    FROM pairs WHERE change_type <> 'update' OR len(changed_columns) > 0
)"""

SNAPSHOT_CHANGE_FEED = f"WITH {SNAPSHOT_PAIRS} SELECT * FROM {_CHANGES}"

BREWERY_VERSIONS = f"""
    WITH {SNAPSHOT_PAIRS}
    SELECT id_brewery, row_number() OVER (PARTITION BY id_brewery ORDER BY source_date)::INT AS version_number,
           source_date AS valid_from, valid_to, {ATTRIBUTE_COLUMNS}
    FROM (SELECT *, lead(source_date) OVER (PARTITION BY id_brewery ORDER BY source_date) AS valid_to FROM {_CHANGES})
    WHERE change_type <> 'delete'
"""

BREWERY_LIFESPANS = f"""
    WITH {SNAPSHOT_PAIRS}
    SELECT id_brewery, min(source_date) AS first_seen, max(source_date) AS last_seen, count(*) AS snapshots_seen,
           count(DISTINCT number - seen) AS spells, coalesce(max(gap), 0) AS longest_absence,
           first(type_brewery ORDER BY source_date) AS first_type, last(type_brewery ORDER BY source_date) AS last_type,
           max(source_date) = (SELECT max(source_date) FROM days) AS still_listed
    FROM (
        SELECT *, row_number() OVER life AS seen, number - lag(number) OVER life - 1 AS gap FROM listed
        WINDOW life AS (PARTITION BY id_brewery ORDER BY source_date)
    )
    GROUP BY id_brewery
"""

STATE_CHURN = f"""
    WITH {SNAPSHOT_PAIRS},
    sides AS (
        SELECT source_date, old.name_state, false AS closing, new AS other FROM pairs WHERE old IS NOT NULL
        UNION ALL SELECT source_date, new.name_state, true, old FROM pairs
        WHERE new IS NOT NULL AND previous_date IS NOT NULL
    ),
    marked AS (SELECT *, other IS NOT NULL AND other.name_state IS DISTINCT FROM name_state AS moved FROM sides)
    SELECT source_date, name_state, {count_where("NOT closing")} AS opening_count,
           {count_where("closing AND other IS NULL")} AS added,
           {count_where("NOT closing AND other IS NULL")} AS removed,
           {count_where("closing AND moved")} AS moved_in, {count_where("NOT closing AND moved")} AS moved_out,
           {count_where("closing")} AS closing_count
    FROM marked GROUP BY source_date, name_state
"""

_FORWARD_FILL_COLUMNS = ("name_brewery", "type_brewery", "name_state")


def _last_known_value(name: str) -> str:
    return f"""CASE WHEN {name} <> '' THEN NULL ELSE (
        SELECT arg_max(e.{name}, e.source_date) FROM brewery_snapshots e
        WHERE e.id_brewery = s.id_brewery AND e.source_date < s.source_date AND e.{name} <> '') END AS known_{name}"""


LAST_KNOWN_VALUE_FILL = f"""
    SELECT source_date, id_brewery, {", ".join(f"coalesce(known_{name}, {name}) AS {name}" for name in _FORWARD_FILL_COLUMNS)},
           {" + ".join(f"(known_{name} IS NOT NULL)::INT" for name in _FORWARD_FILL_COLUMNS)} AS values_filled
    FROM (SELECT *, {", ".join(map(_last_known_value, _FORWARD_FILL_COLUMNS))} FROM brewery_snapshots s)
"""
