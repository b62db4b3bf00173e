"""Order-free comparison of a Spark result with an expected table."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import pandas as pd


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, decimal.Decimal):
        return value.quantize(decimal.Decimal("0.01")) if value == value.quantize(decimal.Decimal("0.01")) else value
    if isinstance(value, float):
        return round(value, 6)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def assert_same_rows(actual_df, expected_rows, columns: list[str]) -> None:
    """``actual_df`` (Spark) holds exactly ``expected_rows`` (tuples in ``columns`` order)
    as a multiset."""
    assert actual_df.columns == columns, f"columns {actual_df.columns} != {columns}"
    actual = rows_of(tuple(r) for r in actual_df.collect())
    expected = rows_of(expected_rows)
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; {sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
