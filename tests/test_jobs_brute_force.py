"""Jobs without a plain-SQL statement, checked against brute force in pandas or against
their batch equivalents."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from vaultwright.plans import catalog
from vaultwright.streaming import jobs as streaming


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def traffic(spark, folder):
    return catalog.conform_traffic(spark, folder).toPandas()


def test_approx_monthly_active_within_five_percent(spark, folder):
    exact = {r.month: r for r in catalog.monthly_active_users(spark, folder).collect()}
    approx = {r.month: r for r in catalog.approx_monthly_active(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for month, r in approx.items():
        assert abs(r.users - exact[month].users) <= 0.05 * exact[month].users
        assert abs(r.devices - exact[month].devices) <= 0.05 * exact[month].devices


def test_approx_top_devices_bounds(spark, folder, traffic):
    traffic = traffic.assign(year=traffic.time_stamp.dt.year)
    n = traffic.groupby("year").size()
    c = traffic.groupby(["year", "device_id"]).size()
    got = {(r.billing_year, r.device_id): r.est_records for r in catalog.approx_top_devices(spark, folder).collect()}
    for (year, device), count in c.items():
        if count >= 0.005 * n[year]:
            assert (year, device) in got
        if count < 0.004 * n[year]:
            assert (year, device) not in got
    for (year, device), est in got.items():
        assert abs(est - c[(year, device)]) <= 0.001 * n[year]


def test_approx_quantiles_rank_error(spark, folder):
    values = catalog.traffic_by_user_year(spark, folder).where("user_id is not null and traffic_amount is not null").toPandas()
    for r in catalog.approx_traffic_quantiles(spark, folder).collect():
        year = sorted(values[values.billing_year == r.billing_year].traffic_amount)
        assert r.users == len(year)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * len(year))
            ranks = [i + 1 for i, x in enumerate(year) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(year))


def test_streamed_store_equals_typed_feed(spark, folder):
    stored = streaming.stream_traffic_ods(spark, folder)
    expected = catalog.conform_traffic(spark, folder).withColumn("load_year", F.year("time_stamp"))
    assert_same_rows(stored, [tuple(r) for r in expected.collect()], stored.columns)
    again = streaming.stream_traffic_ods(spark, folder)
    assert again.count() == stored.count()


def test_streamed_totals_equal_batch_totals(spark, folder):
    streamed = streaming.stream_traffic_user_year(spark, folder)
    batch = catalog.traffic_by_user_year(spark, folder)
    assert_same_rows(streamed, [tuple(r) for r in batch.collect()], streamed.columns)


def test_streamed_hours_equal_brute_force(spark, folder, traffic):
    distinct = traffic.drop_duplicates()
    distinct = distinct.assign(hour_start=distinct.time_stamp.dt.floor("h"))
    grouped = distinct.groupby(["device_id", "hour_start"], dropna=False).agg(
        records=("user_id", "size"),
        sent=("bytes_sent", lambda s: None if s.isna().all() else int(s.sum())),
        received=("bytes_received", lambda s: None if s.isna().all() else int(s.sum())),
    )
    expected = [(d, h.to_pydatetime(), int(r.records), r.sent, r.received) for (d, h), r in grouped.iterrows()]
    got = streaming.stream_traffic_hourly(spark, folder)
    assert_same_rows(got, expected, got.columns)


def test_validate_feeds_counts(spark):
    folder = data_dir("odd")
    got = {(r.feed, r.problem): r.rows for r in catalog.validate_feeds(spark, folder).collect()}
    raw = pd.read_parquet(f"{folder}/stg_billing.parquet")
    repeats = len(raw) - len(raw.drop_duplicates())
    assert got.get(("billing", "repeated"), 0) == repeats
    created = pd.to_datetime(raw.created_at, errors="coerce", format="ISO8601")
    assert got.get(("billing", "no_year"), 0) == int(raw.created_at.isna().sum())
    years = created.dt.year
    assert got.get(("billing", "out_of_range"), 0) == int(((years < 2013) | (years > 2017)).sum())


def test_current_phones_brute_force(spark, folder):
    sat = catalog.sat_user_details(spark, folder).toPandas()
    newest = sat.groupby("user_id", dropna=False).load_date.transform("max")
    current = sat[sat.load_date == newest]
    expected = current.groupby(["user_id", "phone", "load_date"], dropna=False).effective_from.max().reset_index()
    rows = [(int(r.user_id), r.phone, r.load_date.to_pydatetime(), r.effective_from.to_pydatetime()) for r in expected.itertuples()]
    got = catalog.current_user_phones(spark, folder)
    assert_same_rows(got, rows, got.columns)


def test_mart_backfill_equals_year_by_year_build(spark, tmp_path):
    from vaultwright import telecom
    from vaultwright.plans import load, mart
    from vaultwright.plans.warehouse import Warehouse
    from vaultwright.sources.feeds import read_feeds

    feeds = read_feeds(spark, telecom.FEEDS, data_dir("sf0.001"))
    at_once, one_by_one = Warehouse(spark, str(tmp_path / "a")), Warehouse(spark, str(tmp_path / "b"))
    for wh in (at_once, one_by_one):
        load.backfill(wh, feeds, catalog.VAULT_YEARS)
    mart.backfill_mart(at_once, catalog.MART_YEARS)
    for year in catalog.MART_YEARS:
        mart.build_mart_year(one_by_one, year)
    for column, _ in mart.DIMENSIONS:
        a = sorted(map(tuple, mart.dimension(at_once, column).collect()), key=repr)
        b = sorted(map(tuple, mart.dimension(one_by_one, column).collect()), key=repr)
        assert a == b and a
    assert sorted(map(tuple, mart.facts(at_once).collect()), key=repr) == sorted(map(tuple, mart.facts(one_by_one).collect()), key=repr)


def test_streamed_vault_equals_backfill(spark):
    folder = data_dir("sf0.001")
    streamed = {r.table_name: r.row_count for r in streaming.stream_vault_load(spark, folder).collect()}
    batch = {r.table_name: r.row_count for r in catalog.backfill_vault(spark, folder).collect()}
    assert streamed == batch


def test_final_hours_are_emitted_once_and_agree(spark, folder):
    result = {(r.device_id, r.hour_start): tuple(r)[2:] for r in streaming.stream_traffic_hourly(spark, folder).collect()}
    final = streaming.final_traffic_hours(spark, folder).collect()
    keys = [(r.device_id, r.hour_start) for r in final]
    assert len(keys) == len(set(keys)) and 0 < len(keys) < len(result)
    assert all(result[(r.device_id, r.hour_start)] == tuple(r)[2:] for r in final)
    newest = max(h for _, h in result)
    assert all(h < newest for _, h in keys)
