"""What customers owe, and satellites as of a year, against plain Python."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from vaultwright import telecom
from vaultwright.plans import catalog


def month_of(period):
    return None if period is None else tuple(map(int, period.split("-")))


def in_order(*values):
    """A sort key with NULL first and texts by code point."""
    return [(v is not None, v) for v in values]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payments_settle_the_oldest_bills_first(spark, scale):
    folder = data_dir(scale)
    funds, bills, expected = defaultdict(Decimal), defaultdict(list), []
    for row in catalog.sat_payment_details(spark, folder).select("user_id", "sum").collect():
        funds[row[0]] += row[1] or 0
    for row in catalog.latest_bill_versions(spark, folder).where("user_id is not null").collect():
        bills[row.user_id].append((row.billing_period, row.service, row.tariff, row["sum"] or Decimal(0)))
    for user, owed in bills.items():
        left = funds[user] - sum(bill[3] for bill in owed if bill[3] < 0)
        rows, unpaid = [], defaultdict(Decimal)
        for bill in sorted(owed, key=lambda b: in_order(month_of(b[0]), b[1], b[2], b[0])):
            paid = min(bill[3], max(left, Decimal(0)))
            left -= max(paid, 0)
            unpaid[month_of(bill[0])] += bill[3] - paid
            rows.append((user, *bill, paid, bill[3] - paid))
        expected += [(*row, unpaid[month_of(row[1])], left) for row in rows]
    got = catalog.payment_allocation(spark, folder)
    assert expected
    assert_same_rows(got, expected, got.columns)


def test_the_allocation_shuffles_bills_by_plain_keys(spark):
    """Keys made up for a join would have the bills shuffled once more for the window."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = catalog.payment_allocation(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "hashpartitioning(user_key" in plan and "hashpartitioning(coalesce(" not in plan


@pytest.mark.parametrize("sat", telecom.SATELLITES, ids=lambda sat: sat.name)
def test_satellites_as_of_a_year(spark, sat):
    folder = data_dir("sf0.001")
    stored = [row for row in catalog.sat_with_keys(catalog.vault(spark, folder), sat).collect() if row.load_date.year <= 2014]
    newest = defaultdict(int)
    for row in stored:
        newest[row[0]] = max(newest[row[0]], row.load_date.year)
    expected = [(*row, "Y" if row.load_date.year == newest[row[0]] else "N") for row in stored]
    got = catalog.satellite_as_of(spark, folder, sat, 2014)
    assert expected
    assert_same_rows(got, expected, got.columns)
    assert catalog.satellite_as_of(spark, folder, sat, 2009).count() == 0


def test_hash_stages_hold_every_typed_row_of_their_year(spark):
    """Keys are checked against the hubs and links, whose hashes plain SQL states."""
    folder = data_dir("sf0.001")
    wh = catalog.vault(spark, folder)
    for job, typed, feed in (
        (catalog.hash_stage_billing, catalog.conform_billing, telecom.BILLING),
        (catalog.hash_stage_traffic, catalog.conform_traffic, telecom.TRAFFIC),
        (catalog.hash_stage_mdm, catalog.conform_mdm, telecom.MDM),
    ):
        staged = job(spark, folder)
        rows = [tuple(r) for r in typed(spark, folder).where(f"year({feed.year_column}) = 2015").collect()]
        columns = typed(spark, folder).columns
        assert rows
        assert_same_rows(staged.select(columns), rows, columns)
        members = [feed.link.pk, *[h.pk for h in feed.hubs], *[h.key for h in feed.hubs]]
        stored = {tuple(r) for r in wh.link(feed.link).select(members).collect()}
        assert {tuple(r) for r in staged.select(members).collect()} <= stored
