"""Epoch-millisecond time handling that does not depend on the session time zone.

Dates, hours and weekday names are derived arithmetically from UTC epoch
milliseconds, so the results are the same whatever ``spark.sql.session.timeZone``
a cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch-ms range of a 64-bit nanosecond instant (1677-09-21 to 2262-04-11 UTC);
# values outside it are broken clocks and become NULL instants.
EPOCH_MS_MIN = -9223372036854
EPOCH_MS_MAX = 9223372036854

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

# English weekday names in the order of Spark's dayofweek() (1 = Sunday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_epoch_ms(ms: str | Column) -> Column:
    """The epoch-ms value when it is a representable instant, else NULL."""
    ms = _col(ms)
    return F.when(ms.between(EPOCH_MS_MIN, EPOCH_MS_MAX), ms)


def epoch_ms_to_timestamp(ms: str | Column) -> Column:
    """UTC instant of an epoch-ms value; NULL when out of range."""
    return F.timestamp_millis(valid_epoch_ms(ms))


def epoch_ms_date(ms: str | Column) -> Column:
    """UTC calendar date of an epoch-ms value; NULL when out of range."""
    v = valid_epoch_ms(ms)
    return F.date_from_unix_date(((v - F.pmod(v, F.lit(MS_PER_DAY))) / MS_PER_DAY).cast("int"))


def epoch_ms_hour(ms: str | Column) -> Column:
    """UTC hour of day (0-23) of an epoch-ms value; NULL when out of range."""
    v = valid_epoch_ms(ms)
    return (F.pmod(v, F.lit(MS_PER_DAY)) / MS_PER_HOUR).cast("int")


def weekday_name(date: str | Column) -> Column:
    """Full English weekday name of a date, e.g. ``Monday``."""
    d = _col(date)
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    # Guarded: element_at with a NULL index folds to an element instead of NULL.
    return F.when(d.isNotNull(), F.element_at(names, F.dayofweek(d)))


def timestamp_to_epoch_ms(ts: str | Column) -> Column:
    """Epoch milliseconds of an instant (truncating sub-millisecond digits)."""
    return F.unix_millis(_col(ts).cast("timestamp"))


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (instants), rounded down."""
    gap = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(gap / F.lit(86_400_000_000)).cast("long")


def snapshot_date(snapshot: str | Column) -> Column:
    """Calendar date of a ``yyyyMMdd_HHmmss`` batch id."""
    return F.to_date(F.substring(_col(snapshot), 1, 8), "yyyyMMdd")


def snapshot_epoch_ms(snapshot: str | Column) -> Column:
    """UTC epoch milliseconds of a ``yyyyMMdd_HHmmss`` batch id."""
    s = _col(snapshot)
    day_ms = F.unix_date(snapshot_date(s)).cast("long") * MS_PER_DAY
    hh = F.substring(s, 10, 2).cast("long")
    mm = F.substring(s, 12, 2).cast("long")
    ss = F.substring(s, 14, 2).cast("long")
    return day_ms + (hh * 3600 + mm * 60 + ss) * 1000
