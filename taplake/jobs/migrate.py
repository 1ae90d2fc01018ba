"""Schema evolution for fields newly added to the API."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from taplake.functions.dates import RunDate, parse_run_dates
from taplake.jobs.daily import DayReport, refine
from taplake.lake import Lake
from taplake.operators.pages import to_records


def migrate_add_fields(
    lake: Lake,
    fields: StructType | str,
    run_dates: Iterable[RunDate],
    pages: DataFrame | None = None,
) -> list[DayReport]:
    """Widen silver and gold by `fields`, such as 'verified boolean', and recover their values for the given days.

    Those days are loaded again from their page files in bronze, or from `pages`. No other day is
    rewritten: it reads as null in the new columns, as does a value of another JSON type than the field's.
    Every later load of the lake carries the fields. A migration that stopped is simply started again.
    """
    days = parse_run_dates(run_dates)
    lake.gold.require()
    pages = lake.bronze.pages(days) if pages is None else pages
    lake.gold.add_fields(fields)
    return refine(lake, to_records(pages, added=lake.added_fields()), days)
