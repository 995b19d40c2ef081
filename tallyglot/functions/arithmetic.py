"""Exact integer arithmetic that avoids the floating-point conversion of Spark's ``/``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the floor of ``dividend / divisor``. The divisor must be positive."""
    remainder = dividend % divisor
    return F.call_function("div", dividend, F.lit(divisor)) - (remainder < 0).cast(
        "long"
    )


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the ceiling of ``dividend / divisor``. The divisor must be positive."""
    return -floor_div(-dividend, divisor)


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return F.coalesce(value, F.lit(0))


def sum_where(condition: Column, value: str) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(value)).otherwise(0))
