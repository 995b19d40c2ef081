"""UTC calendar fields that do not depend on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyglot.functions.arithmetic import floor_div


def micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def period_index(instant: Column | str, duration: timedelta) -> Column:
    """Return the index of the period containing ``instant``, counted from the Unix epoch."""
    return floor_div(F.unix_micros(instant), micros(duration))


def period_start(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given ``period_index``."""
    return F.timestamp_micros(index * micros(duration))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of ``instant``."""
    return F.date_from_unix_date(period_index(instant, timedelta(days=1)).cast("int"))


def utc_year(instant: Column | str) -> Column:
    """Return the UTC year of ``instant``."""
    return F.year(utc_date(instant))


def utc_quarter_start(instant: Column | str) -> Column:
    """Return the first day of the UTC calendar quarter containing ``instant``."""
    return F.trunc(utc_date(instant), "quarter")
