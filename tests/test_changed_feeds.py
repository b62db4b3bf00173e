"""Vaults after corrected feeds and erased customers equal vaults built afresh."""

from functools import reduce

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.conftest import data_dir
from vaultwright import telecom
from vaultwright.operators.report import yearly_reports
from vaultwright.plans import catalog, load, mart
from vaultwright.plans.erasure import erase_customers
from vaultwright.plans.restate import restate
from vaultwright.plans.warehouse import Warehouse
from vaultwright.sources.feeds import read_feeds
from vaultwright.sources.store import files_version

YEARS, MART_YEARS = catalog.VAULT_YEARS, catalog.MART_YEARS


def tables(wh, load_dates=True):
    """All rows of the typed and hashed stores and of every vault table."""
    found = {f"ods_{feed.name}": wh.ods(feed) for feed in telecom.FEEDS.values()}
    found |= {f"hashed_{feed.name}": wh.hashed(feed) for feed in telecom.FEEDS.values()}
    keys = {x.table: wh.hub(x) for x in telecom.HUBS} | {x.table: wh.link(x) for x in telecom.LINKS}
    found |= keys if load_dates else {name: df.drop("load_date", "record_source") for name, df in keys.items()}
    found |= {sat.table: wh.sat(sat) for sat in telecom.SATELLITES}
    return {name: rows_of(tuple(row) for row in df.collect()) for name, df in found.items()}


def differing(a, b):
    return [name for name in a if a[name] != b[name]]


@pytest.fixture(scope="module")
def feeds(spark):
    return read_feeds(spark, telecom.FEEDS, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def fresh(spark, feeds, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("fresh")))
    load.backfill(wh, feeds, YEARS)
    mart.backfill_mart(wh, MART_YEARS)
    return wh


def test_restating_equals_a_fresh_build(spark, feeds, fresh, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    # Bills of 2015 are missing, and payments hold rows that the correction takes back.
    wrong = feeds["payment"].where("pay_date like '2014%'").limit(30)
    wrong = wrong.withColumns({"account": F.lit("withdrawn"), "phone": F.lit("withdrawn"), "sum": F.col("sum") + 1})
    first = {**feeds, "billing": feeds["billing"].where("created_at not like '2015%'"), "payment": feeds["payment"].unionByName(wrong)}
    load.backfill(wh, first, YEARS, run_id="first")
    mart.backfill_mart(wh, MART_YEARS)
    dimensions = {column: set(mart.dimension(wh, column).collect()) for column, _ in mart.DIMENSIONS}
    before = rows_of(tuple(row) for row in mart.resolved_facts(wh).collect())

    changes = restate(wh, feeds, YEARS, MART_YEARS).collect()
    assert differing(tables(wh), tables(fresh)) == []
    after = rows_of(tuple(row) for row in mart.resolved_facts(wh).collect())
    assert after == rows_of(tuple(row) for row in mart.resolved_facts(fresh).collect())
    for column, rows in dimensions.items():
        assert rows <= set(mart.dimension(wh, column).collect())
    restated = {row[:6] for row in (before - after) + (after - before)}
    assert restated and {tuple(row)[:6] for row in changes} == restated and len(changes) == len(restated)

    files = files_version(spark, wh.root, "/(ods|hashed|hub|link|sat|mart)/")
    assert restate(wh, feeds, YEARS, MART_YEARS).count() == 0
    assert files_version(spark, wh.root, "/(ods|hashed|hub|link|sat|mart)/") == files


def test_erased_customers_leave_no_trace_and_stay_away(spark, feeds, tmp_path):
    wh, without = Warehouse(spark, str(tmp_path / "wh")), Warehouse(spark, str(tmp_path / "without"))
    # The hot account is erased too, whose sessions stored addresses of shared devices.
    devices = feeds["traffic"].where("user_id % 10 <> 0").limit(40).withColumn("user_id", F.lit(9000001)).withColumn("timestamp", F.col("timestamp") - 40_000_000_000)
    sources = {**feeds, "traffic": feeds["traffic"].unionByName(devices)}
    asked = F.coalesce(F.col("user_id").cast("int") % 10 == 0, F.lit(False)) | F.col("user_id").cast("int").eqNullSafe(9000001)
    load.backfill(wh, sources, YEARS, run_id="all")
    load.backfill(without, {name: df.where(~asked) for name, df in sources.items()}, YEARS, run_id="rest")

    numbers = [df.where(asked).select(F.col("user_id").cast("int")) for df in sources.values()]
    customers = reduce(lambda a, b: a.unionByName(b), numbers)
    erase_customers(wh, customers)
    expected = tables(without, load_dates=False)
    assert differing(tables(wh, load_dates=False), expected) == []

    files = files_version(spark, wh.root, "/(ods|hashed|hub|link|sat|erased)/")
    erase_customers(wh, customers)
    assert files_version(spark, wh.root, "/(ods|hashed|hub|link|sat|erased)/") == files
    load.load_feed(wh, telecom.TRAFFIC, sources["traffic"], 2014)
    load.load_feed(wh, telecom.MDM, sources["mdm"], 2014)
    assert differing(tables(wh, load_dates=False), expected) == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_bridge_adds_up_to_the_report(spark, scale):
    folder = data_dir(scale)
    lines = catalog.feed_report_bridge(spark, folder).collect()
    names = {"payment": "payment_sum", "billing": "billing_sum", "traffic": "traffic_amount", "issue": "issue_cnt"}
    wh, years = catalog.vault(spark, folder), sorted({line.billing_year for line in lines})
    report = yearly_reports(wh, years).groupBy("billing_year").agg(*[F.sum(c).alias(m) for m, c in names.items()]).collect()
    report = {(m, row.billing_year): row[m] or 0 for row in report for m in names}
    feeds = read_feeds(spark, telecom.FEEDS, folder)
    delivered = telecom.PAYMENT.conform(feeds["payment"]).where("billing_period like '2014-%'")
    assert len({(line.measure, line.billing_year) for line in lines}) == len(lines)
    for line in lines:
        assert line.report_total == report.get((line.measure, line.billing_year), 0)
        assert line.feed_total == line.not_loaded + line.merged + line.stored
        assert line.report_total == line.stored - line.unbilled - line.no_profile + line.extra
    (paid,) = [line for line in lines if (line.measure, line.billing_year) == ("payment", 2014)]
    assert paid.feed_total == delivered.agg(F.sum("sum")).first()[0]
    late = delivered.where(~F.coalesce(F.year("pay_date").isin(YEARS["payment"]), F.lit(False))).agg(F.sum("sum")).first()[0]
    assert paid.not_loaded == (late or 0)
