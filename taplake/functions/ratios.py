"""Percentage calculations with consistent rounding across SQL engines."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def percentage_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage rounded half up to two decimals, or null if `denominator` is not positive.

    Rounding uses integer arithmetic because ties such as 23 / 4,000 are not exactly representable as doubles.
    """
    return f"IF({denominator} > 0, CAST((20000L * {numerator} + {denominator}) DIV (2L * {denominator}) AS DOUBLE) / 100, NULL)"


def percentage(numerator: str, denominator: str) -> Column:
    """Apply `percentage_sql` to two integer columns."""
    return expr(percentage_sql(numerator, denominator))
