"""Monthly debts, revenue movements and customer features against plain Python."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from vaultwright.plans import catalog

SCALES = ["sf0.001", "odd"]


def number(period) -> int:
    year, month = map(int, period.split("-")) if isinstance(period, str) else (period.year, period.month)
    return year * 12 + month - 1


def first(month: int) -> dt.date:
    return dt.date(month // 12, month % 12 + 1, 1)


def last(month: int) -> dt.date:
    return dt.date(month // 12, month % 12 + 1, calendar.monthrange(month // 12, month % 12 + 1)[1])


def stored(job, spark, scale):
    return [row for row in job(spark, data_dir(scale)).collect() if row.user_id is not None]


def versions_by_customer(bills):
    found = defaultdict(lambda: defaultdict(list))
    for row in bills:
        version = (row.effective_from, row["sum"] is not None, row["sum"] or Decimal(0))
        found[row.user_id][row.billing_period, row.service, row.tariff].append(version)
    return found


def amounts(versions, month):
    """(billed month, amount) of a customer's bills as known at the end of a month."""
    for (period, *_), of_bill in versions.items():
        known = [v for v in of_bill if number(v[0]) <= month]
        if known:
            yield number(period), max(known)[2]


@pytest.mark.parametrize("scale", SCALES)
def test_receivables_are_what_each_months_end_left_unpaid(spark, scale):
    bills, payments = stored(catalog.sat_billing_details, spark, scale), stored(catalog.sat_payment_details, spark, scale)
    versions, paid = versions_by_customer(bills), defaultdict(list)
    for row in payments:
        paid[row.user_id].append((number(row.effective_from), row["sum"] or Decimal(0)))
    months = [number(row.effective_from) for row in bills + payments]
    owing, unpaid = defaultdict(int), defaultdict(Decimal)
    for month in range(min(months), max(months) + 1):
        for user, of_user in versions.items():
            left, charges = sum(amount for m, amount in paid[user] if m <= month), defaultdict(Decimal)
            for billed, amount in amounts(of_user, month):
                charges[billed] += max(amount, 0)
                left += max(-amount, 0)
            for billed, charge in sorted(charges.items()):
                rest = charge - min(charge, max(left, 0))
                left -= charge - rest
                if rest:
                    owing[month, billed] += 1
                    unpaid[month, billed] += rest
    got = catalog.receivables_ageing(spark, data_dir(scale))
    assert owing
    assert_same_rows(got, [(last(m), m - b, n, unpaid[m, b]) for (m, b), n in owing.items()], got.columns)
    end = got.agg({"month_end": "max"}).first()[0]
    total = got.where(got.month_end == end).agg({"unpaid": "sum"}).first()[0]
    assert total == catalog.payment_allocation(spark, data_dir(scale)).agg({"unpaid": "sum"}).first()[0]


def test_partitions_that_grow_by_month_are_not_merged(spark):
    got = catalog.receivables_ageing(spark, data_dir("sf0.001"))
    assert "REPARTITION_BY_NUM" in got._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("scale", SCALES)
def test_every_customer_has_one_movement_a_month(spark, scale):
    revenue = defaultdict(lambda: defaultdict(Decimal))
    for row in stored(catalog.latest_bill_versions, spark, scale):
        revenue[row.user_id][number(row.billing_period)] += row["sum"] or Decimal(0)
    end = max(max(months) for months in revenue.values())
    customers, change = defaultdict(int), defaultdict(Decimal)
    for months in revenue.values():
        for month in range(min(months), end + 1):
            if month not in months and month - 1 not in months:
                continue
            moved = months.get(month, 0) - months.get(month - 1, 0)
            if month not in months:
                movement = "lost"
            elif month - 1 not in months:
                movement = "new" if month == min(months) else "returned"
            else:
                movement = "up" if moved > 0 else "down" if moved < 0 else "same"
            customers[month, movement] += 1
            change[month, movement] += moved
    got = catalog.revenue_movements(spark, data_dir(scale))
    assert {movement for _, movement in customers} >= {"new", "lost", "up", "down"}
    assert_same_rows(got, [(first(m), kind, n, change[m, kind]) for (m, kind), n in customers.items()], got.columns)


@pytest.mark.parametrize("scale", SCALES)
def test_features_know_nothing_of_later_months(spark, scale):
    versions = versions_by_customer(stored(catalog.sat_billing_details, spark, scale))
    paid, sessions, tickets = defaultdict(list), defaultdict(list), defaultdict(list)
    for row in stored(catalog.sat_payment_details, spark, scale):
        paid[row.user_id].append((row.effective_from.date(), row["sum"] or Decimal(0)))
    for row in stored(catalog.sat_traffic_details, spark, scale):
        if row.bytes_sent is not None and row.bytes_received is not None:
            sessions[row.user_id].append((number(row.time_stamp), row.bytes_sent + row.bytes_received))
    for row in stored(catalog.sat_issue_details, spark, scale):
        tickets[row.user_id].append((row.start_time.date(), None if row.end_time is None else row.end_time.date()))
    billed = {user: {number(key[0]) for key in of_user} for user, of_user in versions.items()}
    end, expected = max(max(months) for months in billed.values()), []
    for user, of_user in versions.items():
        for month in range(min(billed[user]), end + 1):
            known, day = list(amounts(of_user, month)), last(month)
            settled = [(on, amount) for on, amount in paid[user] if on <= day]
            expected.append((
                user,
                first(month),
                sum(amount for _, amount in known) - sum(amount for _, amount in settled) + Decimal(0),
                month - max(b for b, _ in known) if known else None,
                (day - max(on for on, _ in settled)).days if settled else None,
                sum(n for m, n in sessions[user] if m == month),
                sum(n for m, n in sessions[user] if month - 12 < m <= month),
                sum(opened <= day and (closed is None or closed > day) for opened, closed in tickets[user]),
                None if month == end else month + 1 in billed[user],
            ))
    got = catalog.customer_month_features(spark, data_dir(scale))
    assert expected
    assert_same_rows(got, expected, got.columns)
