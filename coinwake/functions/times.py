"""Epoch-aligned time arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400


def to_micros(seconds: float) -> int:
    """Convert a duration to whole microseconds."""
    return round(seconds * 1_000_000)


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def window_number(time: Column | str, seconds: float) -> Column:
    """Return the index of the epoch-aligned window of the given length that contains ``time``."""
    return floor_div(F.unix_micros(time), to_micros(seconds))


def window_start(time: Column | str, seconds: float) -> Column:
    """Return the start of the epoch-aligned window of the given length that contains ``time``."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(to_micros(seconds))))


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return F.date_from_unix_date(window_number(time, DAY).cast("int"))


def interval(seconds: float) -> Column:
    """Return an interval literal that can be added to a timestamp."""
    return F.expr(f"INTERVAL {to_micros(seconds)} MICROSECONDS")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
