"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant (TIMESTAMP), whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_month_index(ts: Column) -> Column:
    """year * 12 + month - 1 of the UTC date of an instant, for comparing months."""
    d = utc_date(ts)
    return F.year(d) * 12 + F.month(d) - 1


def month_index(year: Column, month: Column) -> Column:
    """year * 12 + month - 1, for comparing (year, month) pairs."""
    return year * 12 + month - 1


def sale_year(data: Column) -> Column:
    return F.year(data).cast("int")


def sale_month(data: Column) -> Column:
    return F.month(data).cast("int")
