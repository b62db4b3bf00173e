"""A vault declared for another business, against a plain Python replay of its yearly loads."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from vaultwright import trade
from vaultwright.plans import catalog, load
from vaultwright.plans.warehouse import Warehouse
from vaultwright.sources.feeds import read_feeds

ORDERS, LINES = trade.ORDERS, trade.LINES
KEYS = {
    "hub_customer": [(ORDERS, ["o_custkey"])],
    "hub_order": [(ORDERS, ["o_orderkey"]), (LINES, ["l_orderkey"])],
    "hub_part": [(LINES, ["l_partkey"])],
    "hub_supplier": [(LINES, ["l_suppkey"])],
    "link_order": [(ORDERS, ["o_custkey", "o_orderkey"])],
    "link_line": [(LINES, ["l_orderkey", "l_partkey", "l_suppkey"])],
}
HISTORIES = {
    "sat_customer_details": (ORDERS, ["o_custkey"], ["o_orderpriority"]),
    "sat_order_details": (ORDERS, ["o_custkey", "o_orderkey"], ["o_orderstatus", "o_totalprice"]),
    "sat_line_details": (LINES, ["l_orderkey", "l_partkey", "l_suppkey"], trade.LINE_ROWS.fieldNames()[3:-1]),
}


def replayed(feeds):
    """Rows added per table and year; texts of values compare, so that NaN equals itself."""
    rows = {name: [r for r in df.collect() if r[trade.FEEDS[name].year_column] is not None] for name, df in feeds.items()}
    added = Counter()
    for table, carriers in KEYS.items():
        first = {}
        for feed, columns in carriers:
            for row in rows[feed.name]:
                key, year = tuple(row[c] for c in columns), row[feed.year_column].year
                first[key] = min(first.get(key, year), year)
        added.update((table, year) for year in first.values())
    for table, (feed, parent, attributes) in HISTORIES.items():
        by_year = defaultdict(set)
        for row in rows[feed.name]:
            date = row[feed.year_column]
            by_year[date.year].add((tuple(row[c] for c in parent), repr([row[c] for c in attributes]), date))
        current = {}
        for year, batch in sorted(by_year.items()):
            stored = defaultdict(set)
            for key, values, _ in batch:
                if values not in current.get(key, ()):
                    stored[key].add(values)
            added[table, year] += sum(values in stored.get(key, ()) for key, values, _ in batch)
            current.update(stored)
    return [(*key, n) for key, n in added.items() if n]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_declared_vault_equals_a_replay(spark, scale):
    feeds = read_feeds(spark, trade.FEEDS, data_dir(scale))
    got = catalog.trade_vault(spark, data_dir(scale))
    assert_same_rows(got, replayed(feeds), ["table_name", "load_year", "row_count"])


def test_odd_values_and_repeated_loads(spark, scratch):
    nan, minus_zero = float("nan"), -0.0
    lines = [
        (1, 1, None, 1, nan, 0.0, 0.0, 0.0, "R", None, "1995-05-01 00:00:00"),
        (1, 1, None, 1, nan, minus_zero, 0.0, 0.0, "R", None, "1996-05-01 00:00:00"),
        (1, 1, None, 1, nan, 0.0, 0.0, 0.0, "R ", None, "1997-05-01 00:00:00"),
        (1, 1, None, 1, nan, 0.0, 0.0, 0.0, "R", None, None),
    ]
    raw = spark.createDataFrame(lines, "a long, b long, c long, d int, e double, f double, g double, h double, i string, j string, k string")
    raw = raw.withColumn("k", raw.k.cast("timestamp_ntz")).toDF(*trade.LINE_ROWS.fieldNames())
    wh = Warehouse(spark, f"{scratch}/trade", trade.FEEDS)
    for run in ("first", "second"):
        load.backfill(wh, {"lineitem": raw}, {"lineitem": load.years_present(raw, LINES)}, run_id=run)
        assert sorted(row.load_year for row in wh.sat(trade.SAT_LINE).collect()) == [1995, 1997]
        assert [wh.link(trade.LINK_LINE).count(), *(wh.hub(hub).count() for hub in LINES.hubs)] == [1, 1, 1, 1]
