"""UTC calendar years of timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def utc_year(ts) -> Column:
    """UTC calendar year of a timestamp, whatever ``spark.sql.session.timeZone`` is."""
    days = F.floor(F.unix_micros(_c(ts)) / 86400000000).cast("int")
    return F.year(F.date_from_unix_date(days))


def year_start(year: int) -> Column:
    """Timestamp literal of 1 January ``year`` 00:00 UTC."""
    delta = datetime(year, 1, 1, tzinfo=timezone.utc) - _EPOCH
    micros = (delta.days * 86400 + delta.seconds) * 1000000
    return F.timestamp_micros(F.lit(micros))


def in_years(ts, years) -> Column | None:
    """OR of half-open ranges ``[1 Jan Y, 1 Jan Y+1)`` UTC; None when no years are given.

    Written as plain timestamp comparisons so Parquet scans receive them as pushed filters.
    """
    years = sorted({int(y) for y in (years or [])})
    if not years:
        return None
    ts = _c(ts)
    cond = None
    for y in years:
        c = (ts >= year_start(y)) & (ts < year_start(y + 1))
        cond = c if cond is None else (cond | c)
    return cond
