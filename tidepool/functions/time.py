"""Epoch-millisecond arithmetic.  Working in longs keeps window and hour
boundaries independent of the session time zone and exact for negative times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def ts_to_ms(ts: Column) -> Column:
    """Timestamp to epoch milliseconds, truncating microseconds."""
    return F.unix_millis(ts)


def ms_to_ts(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(ms)


def floor_ms(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned interval of ``size_ms`` holding ``ms`` (floor, also below 0).

    Null if the start lies below the smallest long.
    """
    return F.try_subtract(ms, F.pmod(ms, F.lit(size_ms).cast("long")))


def hour_start(ts: Column) -> Column:
    """``ts`` truncated to the hour in UTC, whatever the session time zone."""
    return ms_to_ts(floor_ms(ts_to_ms(ts), HOUR_MS))


def interval_ms(value: str | int) -> int:
    """Milliseconds in ``"5 seconds"``, ``"1 hour"``, ``"500 ms"`` or a plain integer."""
    if isinstance(value, int):
        return value
    amount, unit = value.strip().split()
    unit = unit.lower()
    if unit not in ("ms", "millis"):
        unit = unit.rstrip("s")
    factor = {"ms": 1, "millis": 1, "millisecond": 1, "second": 1000, "sec": 1000,
              "minute": 60_000, "min": 60_000, "hour": HOUR_MS, "day": 24 * HOUR_MS}[unit]
    return int(float(amount) * factor)
