"""Expected output of the individual transformations and filters, in DuckDB SQL."""

from taplake.plans.common_sql import SILVER_ALIASES, NAME_MISSING
from taplake.plans.layers_sql import ENRICHED_HISTORY

STANDARDIZE_COLUMNS = f"""
    SELECT {SILVER_ALIASES}, feed_id, source_date, page_number, page_position, landed_at FROM raw_listings
"""

LINEAGE_COLUMNS = """
    SELECT feed_id, source_date::VARCHAR AS source_date, page_number, page_position, id,
           DATE '2026-02-01' AS processing_date, TIMESTAMPTZ '2026-02-01 09:00:00+00' AS processing_timestamp
    FROM raw_listings
"""

FULL_ADDRESS = f"SELECT source_date, id_brewery, full_address FROM ({ENRICHED_HISTORY})"
DATE_PARTS = (
    f"SELECT source_date, id_brewery, year, month, day FROM ({ENRICHED_HISTORY})"
)
HAS_COORDINATES = (
    f"SELECT source_date, id_brewery, has_coordinates FROM ({ENRICHED_HISTORY})"
)
HAS_CONTACT_INFO = (
    f"SELECT source_date, id_brewery, has_contact_info FROM ({ENRICHED_HISTORY})"
)

DAY_FILTER = "SELECT * FROM brewery_snapshots WHERE source_date = DATE '2025-12-29'"
LOOKBACK_FILTER = (
    "SELECT * FROM brewery_snapshots WHERE source_date >= DATE '2026-01-03' - 7"
)
NULL_FILTER = "SELECT * FROM brewery_snapshots WHERE id_brewery IS NULL"
BLANK_FILTER = f"SELECT * FROM brewery_snapshots WHERE {NAME_MISSING}"
