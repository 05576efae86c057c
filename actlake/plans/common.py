"""Shared column expressions of the plans."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from actlake.functions.localtime import local_date, local_hour, local_month_text

def kst_date() -> Column:
    return local_date("event_time")


def kst_month() -> Column:
    return local_month_text("event_time")


def kst_hour() -> Column:
    return local_hour("event_time")


def is_type(name: str) -> Column:
    """event_type equals ``name`` exactly (NULL for a NULL type, which filters treat as false).

    A plain equality lets Spark push the predicate into the Parquet scan.
    """
    return F.col("event_type") == F.lit(name)


def has_type(name: str) -> Column:
    """Like :func:`is_type` but never NULL, for flags that are aggregated."""
    return F.coalesce(is_type(name), F.lit(False))


def utc_date() -> Column:
    """UTC calendar date of event_time, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col("event_time")) / F.lit(86400)).cast("int"))


# DuckDB expressions used by the reference SQL.
SQL_EVENTS = "(SELECT DISTINCT * FROM activity_log WHERE event_time IS NOT NULL)"
SQL_KST = "timezone('Asia/Seoul', event_time)"
SQL_KST_DATE = f"CAST({SQL_KST} AS DATE)"
SQL_CENTS = "CAST(round(price * 100) AS BIGINT)"
