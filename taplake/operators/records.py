"""Row-level transformations between layers, and filters used by reports."""

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_sub,
    day,
    isnotnull,
    lit,
    month,
    year,
)

from taplake.functions.dates import RunDate, parse_run_date, parse_run_dates, utc_date
from taplake.functions.text import is_missing
from taplake.schema import GOLD, SILVER_NAMES

# The components of `full_address`, in concatenation order.
ADDRESS_PARTS = (
    "address_line_1",
    "address_line_2",
    "address_line_3",
    "name_city",
    "name_state",
    "value_postal_code",
)

LOOKBACK_DAYS = 7


def standardize(records: DataFrame) -> DataFrame:
    """Rename API fields to their silver column names, leaving values and other columns unchanged."""
    return records.withColumnsRenamed(SILVER_NAMES)


def with_lineage(records: DataFrame, processed_at: datetime | None = None) -> DataFrame:
    """Add the processing date and timestamp (default: now), and cast `source_date` to string for silver.

    The timestamp is fixed before the job starts, so retried tasks write the same value.
    """
    processing_ts = lit(processed_at or datetime.now(timezone.utc))
    return records.withColumns(
        {
            "processing_date": utc_date(processing_ts),
            "processing_timestamp": processing_ts,
            "source_date": col("source_date").cast("string"),
        }
    )


def with_full_address(records: DataFrame) -> DataFrame:
    """Concatenate the address parts with commas. Nulls are skipped; empty strings are kept."""
    return records.withColumn("full_address", concat_ws(", ", *ADDRESS_PARTS))


def with_date_parts(records: DataFrame) -> DataFrame:
    """Cast `source_date` to a date and add year, month and day columns."""
    date = col("source_date").cast("date")
    return records.withColumns(
        {
            "source_date": date,
            "year": year(date),
            "month": month(date),
            "day": day(date),
        }
    )


def with_presence_flags(records: DataFrame) -> DataFrame:
    """Add coordinate and contact info flags. Any non-null value counts, even an empty phone or invalid latitude."""
    return records.withColumns(
        {
            "has_coordinates": isnotnull("latitude") & isnotnull("longitude"),
            "has_contact_info": isnotnull("phone") | isnotnull("url_website"),
        }
    )


def enrich(silver: DataFrame) -> DataFrame:
    """Transform silver rows to the gold schema, with extra columns last. Does not drop rows or clean values."""
    return (
        silver.transform(with_full_address)
        .transform(with_date_parts)
        .transform(with_presence_flags)
        .select(*dict.fromkeys([*GOLD.names, *silver.columns]))
    )


def filter_by_dates(df: DataFrame, dates: Iterable[RunDate]) -> DataFrame:
    """Filter to the given snapshot dates. Comparing the column directly allows partition pruning."""
    return df.filter(col("source_date").isin(parse_run_dates(dates)))


def filter_by_lookback(
    df: DataFrame, run_date: RunDate, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return snapshots from `lookback_days` before the run date onward, including any after the run date."""
    return df.filter(
        col("source_date") >= date_sub(lit(parse_run_date(run_date)), lookback_days)
    )


def filter_not_null(df: DataFrame, col_name: str) -> DataFrame:
    return df.filter(col(col_name).isNotNull())


def filter_null(df: DataFrame, col_name: str) -> DataFrame:
    return df.filter(col(col_name).isNull())


def filter_null_or_empty(df: DataFrame, col_name: str) -> DataFrame:
    """Return rows where the column is null or empty."""
    return df.filter(is_missing(col_name))
