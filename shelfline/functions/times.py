"""UTC date and time arithmetic based on epoch microseconds."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.numbers import floor_div

DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def date_literal(day: date) -> Column:
    """Build a date literal. Unlike ``F.lit``, this supports sentinel dates before the year 1000."""
    return F.lit(day.isoformat()).cast("date")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_index(moment: Column | str, length: timedelta) -> Column:
    """Return the number of complete periods between the epoch and ``moment``."""
    return floor_div(F.unix_micros(moment), to_micros(length))


def period_start(moment: Column | str, length: timedelta) -> Column:
    """Round the timestamp ``moment`` down to a multiple of ``length``."""
    return F.timestamp_micros(period_index(moment, length) * to_micros(length))


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of the timestamp ``moment``."""
    return F.date_from_unix_date(period_index(moment, DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at which ``day`` starts in UTC."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * to_micros(DAY))
