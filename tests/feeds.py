"""Small raw feeds written as Parquet with the declared source schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from vaultwright import telecom


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


# A small invented customer base: five customers, one without a master row (4) and one
# without a bill (5).
MDM = [
    (1, "person", "north", ts("2010-03-01 00:00:00"), "prepaid", False),
    (2, "person", "north", ts("2010-07-01 00:00:00"), "prepaid", False),
    (3, "company", "south", ts("2012-05-01 00:00:00"), "postpaid", True),
    (5, "company", "south", ts("2011-01-01 00:00:00"), "postpaid", False),
]
BILLING = [
    (1, "2013-01", "net", "base", "100.00", "2013-02-01 00:00:00"),
    (1, "2013-01", "net", "base", "120.005", "2013-02-10 00:00:00"),
    (2, "2013-12", "tv", "base", "50.00", "2014-01-05 00:00:00"),
    (3, "2013-06", "net", "max", None, "2013-07-01 00:00:00"),
    (4, "2013-06", "net", "base", "70.00", "2013-07-01 00:00:00"),
]
PAYMENT = [
    (1, "card", 1, "A1", "555-01", "2013-01", "2013-02-11", Decimal("60.00")),
    (1, "card", 2, "A1", "555-01", "2013-01", "2013-02-20", Decimal("40.00")),
    (2, "cash", 3, "A2", "555-02", "2013-12", "2014-01-10", Decimal("50.00")),
    (5, "card", 4, "A5", "555-05", "2013-03", "2013-04-01", Decimal("30.00")),
]
TRAFFIC = [
    (1, 1388534399999, "d1", "10.0.0.1", 100, 200),
    (1, 1388534400000, "d1", "10.0.0.2", 1000, 1000),
    (2, 1370000000000, "d2", "10.0.0.3", 500, None),
]
ISSUE = [
    ("1", ts("2013-03-01 10:00:00"), ts("2013-03-01 12:00:00"), "slow", "low speed", "net"),
    ("1", ts("2013-12-31 23:00:00"), ts("2014-01-01 01:00:00"), "down", "no signal", "net"),
    ("3", ts("2014-02-01 09:00:00"), None, "invoice", "wrong address", "net"),
]

ROWS = {"mdm": MDM, "billing": BILLING, "payment": PAYMENT, "traffic": TRAFFIC, "issue": ISSUE}


def write_feeds(spark, folder: str, rows: dict | None = None) -> str:
    rows = {**ROWS, **(rows or {})}
    for name, spec in telecom.FEEDS.items():
        spark.createDataFrame(rows[name], spec.source_schema).coalesce(1).write.parquet(f"{folder}/{spec.source_table}.parquet")
    return folder
