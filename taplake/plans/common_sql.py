"""DuckDB SQL fragments shared by the reference queries."""

from taplake.schema import (
    ATTRIBUTES,
    BRONZE_FIELDS,
    COORDINATES,
    RECORD_FIELDS,
    SILVER_NAMES,
)

BRONZE_COLUMNS = ", ".join(BRONZE_FIELDS)
RECORD_COLUMNS = ", ".join(RECORD_FIELDS)
ATTRIBUTE_COLUMNS = ", ".join(ATTRIBUTES)
SILVER_ALIASES = ", ".join(
    f"{bronze} AS {silver}" for bronze, silver in SILVER_NAMES.items()
)

COORDINATES_PRESENT = "latitude IS NOT NULL AND longitude IS NOT NULL"
CONTACT_INFO_PRESENT = "phone IS NOT NULL OR url_website IS NOT NULL"
NAME_MISSING = "name_brewery IS NULL OR name_brewery = ''"

LATEST_LANDED_RECORDS = """(
    SELECT *, count(*) OVER (PARTITION BY source_date, id) AS copies FROM raw_listings
    QUALIFY row_number() OVER (
        PARTITION BY source_date, id ORDER BY landed_at DESC, feed_id DESC, page_number DESC, page_position DESC) = 1
)"""

LATEST_LISTINGS = """(
    SELECT * FROM brewery_snapshots WHERE id_brewery IS NOT NULL
    QUALIFY source_date = max(source_date) OVER (PARTITION BY id_brewery)
)"""


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def percent(count: str, total: str) -> str:
    """Build a percentage expression, using the integer division remainder for exact half-up rounding."""
    scaled = f"(10000 * ({count}))"
    total = f"nullif({total}, 0)"
    return f"({scaled} // {total} + (2 * ({scaled} % {total}) >= {total})::INT)::DOUBLE / 100"


def calendar(table: str) -> str:
    return f"""(
        SELECT unnest(generate_series(min(source_date), max(source_date), INTERVAL 1 DAY))::DATE AS source_date
        FROM {table}
    )"""


def json_or_null(text: str) -> str:
    return f"(CASE WHEN json_valid({text}) THEN {text} END)::JSON"


def has_valid_total(body: str) -> str:
    """Build a check that the JSON `total` is an unquoted non-negative integer. Values over 64 bits parse as doubles."""
    json_type = f"json_type({body}, 'total')"
    total = f"try_cast({body} ->> 'total' AS DOUBLE)"
    return f"({json_type} IN ('BIGINT', 'UBIGINT') AND {total} >= 0 OR {json_type} = 'DOUBLE' AND {total} >= 2 ** 64)"


def pages_for_total(body: str) -> str:
    """Build the page count expression for the reported total. It evaluates to 0 on integer overflow."""
    return f"coalesce(try_cast((try_cast({body} ->> 'total' AS HUGEINT) + 199) // 200 AS INT), 0)"


def is_array_of_objects(text: str) -> str:
    parsed = json_or_null(text)
    non_objects = (
        f"list_filter(json_type({parsed}, '$[*]'), lambda kind: kind <> 'OBJECT')"
    )
    return f"coalesce(json_type({parsed}) = 'ARRAY' AND len({non_objects}) = 0, false)"


def file_elements(text: str) -> str:
    """Build an expression for the list of JSON records loaded from a file."""
    return f"""CASE
        WHEN regexp_full_match({text}, '\\s*') THEN []::JSON[]
        WHEN {is_array_of_objects(text)} THEN json_extract({json_or_null(text)}, '$[*]')
        WHEN json_type({json_or_null(text)}) = 'OBJECT' THEN [{json_or_null(text)}]
        ELSE ['{{}}'::JSON] END"""


def _extract_field(name: str) -> str:
    if name in COORDINATES:
        is_number = f"json_type(element, '{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
        return f"CASE WHEN {is_number} THEN (element ->> '{name}')::DOUBLE END"
    return f"element ->> '{name}'"


def unnest_records(pages: str, text: str) -> str:
    """Build a subquery that unnests pages into records, each with its page key and position."""
    fields = ", ".join(f"{_extract_field(name)} AS {name}" for name in BRONZE_FIELDS)
    return f"""(
        SELECT feed_id, source_date, page_number, page_position::INT AS page_position, {fields}
        FROM (
            SELECT feed_id, source_date, page_number, unnest(elements) AS element,
                   generate_subscripts(elements, 1) AS page_position
            FROM (SELECT *, {file_elements(text)} AS elements FROM {pages})
        )
    )"""


BRONZE_RECORDS = unnest_records("bronze_files", "file_text")


def decode_messages(table: str) -> str:
    """Build a subquery that deduplicates queue messages and decodes each payload's JSON object as `message`."""
    return f"""(
        SELECT *, CASE WHEN json_type({json_or_null("text")}) = 'OBJECT' THEN text::JSON END AS message
        FROM (SELECT DISTINCT *, try(decode(from_base64(regexp_replace(payload, '\\s', '', 'g')))) AS text FROM {table})
    )"""
