"""Landing sources for the streaming loaders: bronze page files or a table of flat records."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from taplake.operators.calendar import collect_distinct_dates
from taplake.operators.records import filter_by_dates
from taplake.schema import EMPTY_SCHEMA


class LandingSource(Protocol):
    def days(self) -> list[date]:
        """Return the dates that have landed data."""

    def records(
        self, days: Iterable[date], *, added: StructType = EMPTY_SCHEMA
    ) -> DataFrame:
        """Return the records for `days` with feed_id, source_date, page_number and any `added` fields present."""


@dataclass(frozen=True)
class LandedTable:
    rows: DataFrame

    def days(self) -> list[date]:
        return collect_distinct_dates(self.rows)

    def records(
        self, days: Iterable[date], *, added: StructType = EMPTY_SCHEMA
    ) -> DataFrame:
        return filter_by_dates(self.rows, days)
