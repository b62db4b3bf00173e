"""Billing periods and calendar years."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def period_year(col: Column) -> Column:
    """Year of a ``YYYY-MM`` billing period (``YYYY-M`` accepted). A period that is not a
    year and a month from 1 to 12 raises; NULL stays NULL."""
    return F.year(F.to_date(col, "yyyy-M")).cast("int")


def year_range(col: Column, first: int, last: int | None = None) -> Column:
    """``col`` lies in calendar years ``first`` to ``last`` (default: ``first`` only),
    written as a half-open range so that a filter on a stored timestamp column reaches
    the Parquet scan (``year(col) = Y`` does not)."""
    start = dt.datetime(int(first), 1, 1)
    end = dt.datetime(int(first if last is None else last) + 1, 1, 1)
    return (col >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")) & (
        col < F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz")
    )
