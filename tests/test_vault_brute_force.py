"""Satellites and the measures built on them, checked against a plain-Python replay of
the yearly loads over rows typed by DuckDB."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import datetime as dt
import duckdb
import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from vaultwright.plans import catalog

SQL = Path(catalog.__file__).resolve().parent / "sql"

# feed: (typed SQL, year column, first year, parent columns, attribute columns, effective_from)
SATELLITES = {
    "sat_billing_details": ("conform_billing", "created_at", 2013, ["user_id", "billing_period", "service", "tariff"], ["sum"], "created_at"),
    "sat_payment_details": ("conform_payment", "pay_date", 2013, ["user_id", "billing_period", "pay_doc_type", "account"], ["pay_doc_num", "sum"], "pay_date"),
    "sat_user_details": ("conform_payment", "pay_date", 2013, ["user_id"], ["phone"], "pay_date"),
    "sat_traffic_details": ("conform_traffic", "time_stamp", 2013, ["user_id", "device_id"], ["time_stamp", "bytes_sent", "bytes_received"], "time_stamp"),
    "sat_device_details": ("conform_traffic", "time_stamp", 2013, ["device_id"], ["device_ip_addr"], "time_stamp"),
    "sat_issue_details": ("conform_issue", "start_time", 2013, ["user_id", "service"], ["start_time", "end_time", "title", "description"], "start_time"),
    "sat_mdm_details": ("mdm", "registered_at", 2010, ["user_id", "legal_type", "district", "billing_mode"], ["is_vip", "registered_at"], "registered_at"),
}
TABLES = ["mdm_user", "stg_billing", "stg_payment", "stg_traffic", "stg_issue"]


def typed_rows(folder: str, sql_name: str) -> list[dict]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    sql = "SELECT * FROM mdm_user" if sql_name == "mdm" else (SQL / f"{sql_name}.sql").read_text()
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def replay(rows: list[dict], year_col: str, first: int, parent: list[str], attrs: list[str], eff: str) -> list[tuple]:
    """Each load of year Y stores its distinct rows unless the parent's rows stored by
    the parent's latest earlier load hold equal attributes."""
    stored: dict[tuple, list[tuple[int, tuple]]] = defaultdict(list)
    out = []
    for year in range(first, 2018):
        batch = set()
        for r in rows:
            when = r[year_col]
            if when is not None and when.year == year:
                effective = when if isinstance(when, dt.datetime) else dt.datetime(when.year, when.month, when.day)
                batch.add((tuple(r[c] for c in parent), tuple(r[c] for c in attrs), effective))
        added = []
        for key, values, effective in batch:
            earlier = [(y, v) for y, v in stored[key] if y < year]
            latest = max((y for y, _ in earlier), default=None)
            current = {v for y, v in earlier if y == latest}
            if values not in current:
                added.append((key, values, effective))
        for key, values, effective in added:
            stored[key].append((year, values))
            out.append((*key, *values, effective, dt.datetime(year, 1, 1)))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SATELLITES))
def test_satellite_matches_replay(spark, name, scale):
    folder = data_dir(scale)
    sql_name, year_col, first, parent, attrs, eff = SATELLITES[name]
    expected = replay(typed_rows(folder, sql_name), year_col, first, parent, attrs, eff)
    got = getattr(catalog, name)(spark, folder)
    business = [c for c in got.columns if not c.endswith("_pk") and not c.endswith("_hashdiff") and c != "record_source"]
    assert_same_rows(got.select(*business), expected, business)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bills_and_payments_by_user_year(spark, scale):
    folder = data_dir(scale)
    _, year_col, first, parent, attrs, eff = SATELLITES["sat_billing_details"]
    bills = replay(typed_rows(folder, "conform_billing"), year_col, first, parent, attrs, eff)
    latest: dict[tuple, tuple] = {}
    for user, period, service, tariff, amount, effective, loaded in bills:
        key = (user, period, service, tariff)
        rank = (effective, loaded, amount is not None, amount or Decimal(0))
        if key not in latest or rank > latest[key][0]:
            latest[key] = (rank, amount)
    billed: dict[tuple, Decimal | None] = {}
    for (user, period, _, _), (_, amount) in latest.items():
        k = (int(period.split("-")[0]), user)
        if amount is not None:
            billed[k] = (billed.get(k) or Decimal(0)) + amount
        else:
            billed.setdefault(k, None)
    got = catalog.bills_by_user_year(spark, folder)
    assert_same_rows(got, [(y, u, s) for (y, u), s in billed.items()], got.columns)

    _, year_col, first, parent, attrs, eff = SATELLITES["sat_payment_details"]
    payments = replay(typed_rows(folder, "conform_payment"), year_col, first, parent, attrs, eff)
    paid: dict[tuple, Decimal | None] = {}
    for user, period, _, _, _, amount, _, _ in payments:
        k = (int(period.split("-")[0]), user)
        if amount is not None:
            paid[k] = (paid.get(k) or Decimal(0)) + amount
        else:
            paid.setdefault(k, None)
    got = catalog.payments_by_user_year(spark, folder)
    assert_same_rows(got, [(y, u, s) for (y, u), s in paid.items()], got.columns)


def _replayed(folder: str, name: str) -> list[tuple]:
    sql_name, year_col, first, parent, attrs, eff = SATELLITES[name]
    return replay(typed_rows(folder, sql_name), year_col, first, parent, attrs, eff)


def _add(total, value):
    if value is None:
        return total
    return value if total is None else total + value


def brute_force_measures(folder: str):
    latest: dict[tuple, tuple] = {}
    for user, period, service, tariff, amount, effective, loaded in _replayed(folder, "sat_billing_details"):
        rank = (effective, loaded, amount is not None, amount or Decimal(0))
        key = (user, period, service, tariff)
        if key not in latest or rank > latest[key][0]:
            latest[key] = (rank, amount)
    bills: dict[tuple, object] = {}
    for (user, period, _, _), (_, amount) in latest.items():
        k = (int(period.split("-")[0]), user)
        bills[k] = _add(bills.get(k), amount)
    pays: dict[tuple, object] = {}
    for user, period, _, _, _, amount, _, _ in _replayed(folder, "sat_payment_details"):
        k = (int(period.split("-")[0]), user)
        pays[k] = _add(pays.get(k), amount)
    traffic: dict[tuple, object] = {}
    for user, _, when, sent, received, _, _ in _replayed(folder, "sat_traffic_details"):
        k = (when.year, user)
        amount = None if sent is None or received is None else sent + received
        traffic[k] = _add(traffic.get(k), amount) if k in traffic else amount
    issues: dict[tuple, int] = defaultdict(int)
    for user, _, start, *_ in _replayed(folder, "sat_issue_details"):
        issues[(start.year, user)] += 1
    profiles = defaultdict(list)
    for user, legal, district, mode, vip, registered, _, _ in _replayed(folder, "sat_mdm_details"):
        profiles[user].append((legal, district, mode, registered.year, vip))
    return bills, pays, traffic, issues, profiles


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_yearly_report_and_customer_views(spark, scale):
    folder = data_dir(scale)
    bills, pays, traffic, issues, profiles = brute_force_measures(folder)
    year = catalog.REPORT_YEAR
    report: dict[tuple, list] = {}
    for (y, user), billed in bills.items():
        if y != year or user is None:
            continue
        for legal, district, mode, reg_year, vip in profiles.get(user, []):
            k = (y, legal, district, mode, reg_year, vip)
            row = report.setdefault(k, [Decimal("0.00"), None, 0, 0])
            row[0] += pays.get((y, user)) or Decimal(0)
            row[1] = _add(row[1], billed)
            row[2] += issues.get((y, user), 0)
            row[3] += traffic.get((y, user)) or 0
    got = catalog.yearly_report(spark, folder)
    assert_same_rows(got, [(*k, *v) for k, v in report.items()], got.columns)

    keys = {k for k in set(bills) | set(pays) if k[1] is not None}
    balance = []
    for y, user in keys:
        billed, paid = bills.get((y, user)) or Decimal(0), pays.get((y, user)) or Decimal(0)
        balance.append((y, user, billed, paid, billed - paid))
    got = catalog.billing_payment_balance(spark, folder)
    assert_same_rows(got, balance, got.columns)

    without = [(y, u, s) for (y, u), s in bills.items() if u is not None and u not in profiles]
    got = catalog.billed_users_without_profile(spark, folder)
    assert_same_rows(got, without, got.columns)

    active = {k for k in set(pays) | set(traffic) | set(issues) if k[1] is not None} - set(bills)
    unbilled = [(y, u, pays.get((y, u), Decimal(0)) if (y, u) in pays else Decimal(0),
                 traffic[(y, u)] if (y, u) in traffic else 0, issues.get((y, u), 0)) for y, u in active]
    got = catalog.unbilled_activity(spark, folder)
    assert_same_rows(got, unbilled, got.columns)

    multiple = []
    for user, rows in profiles.items():
        if user is not None and len(rows) >= 2:
            multiple.append((user, len(rows), len({r[1] for r in rows if r[1] is not None}), len({r[4] for r in rows if r[4] is not None})))
    got = catalog.users_with_multiple_profiles(spark, folder)
    assert_same_rows(got, multiple, got.columns)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_device_address_changes(spark, scale):
    folder = data_dir(scale)
    per_year: dict[tuple, list] = defaultdict(list)
    for device, address, effective, _ in _replayed(folder, "sat_device_details"):
        per_year[(device, effective.year)].append(address)
    expected = [(d, y, len(set(a)), len(a)) for (d, y), a in per_year.items() if len(set(a)) >= 2]
    got = catalog.device_address_changes(spark, folder)
    assert_same_rows(got, expected, got.columns)
