"""UTC to local wall-clock conversion by zone rules.

``utc_to_local`` shifts an instant by the zone's offset at that instant (so
Seoul's UTC+10 summer time of 1988 is honoured).  The result is stored as a
timestamp that reads as the local wall-clock time in a UTC session.

The date, hour and month helpers derive their values from epoch arithmetic on
the shifted instant, so they give the same answer whatever the session zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Asia/Seoul"
SECONDS_PER_DAY = 86400


def utc_to_local(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Local wall-clock time of a UTC instant, NULL for NULL."""
    return F.from_utc_timestamp(F.col(ts) if isinstance(ts, str) else ts, zone)


def _local_seconds(ts: Column | str, zone: str) -> Column:
    return F.unix_seconds(utc_to_local(ts, zone))


def local_date(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Local calendar date of a UTC instant."""
    days = F.floor(_local_seconds(ts, zone) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_hour(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Local hour of day (0-23) of a UTC instant."""
    secs = _local_seconds(ts, zone)
    return F.floor(F.pmod(secs, F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def local_month_text(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Local calendar month as 'yyyy-MM' text."""
    return F.date_format(local_date(ts, zone), "yyyy-MM")


def local_calendar(ts: Column | str, zone: str = DEFAULT_ZONE) -> dict[str, Column]:
    """The four local calendar columns a stored event carries.

    ``event_time_kst`` is the local wall-clock time; ``year``, ``month`` and
    ``day`` are its calendar fields as integers; all four are NULL for NULL.
    """
    d = local_date(ts, zone)
    return {
        "event_time_kst": utc_to_local(ts, zone),
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
    }
