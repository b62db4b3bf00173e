"""A small warehouse end to end: loads, the yearly report, the as-of report, the mart."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.compare import assert_same_rows
from tests.feeds import write_feeds
from vaultwright import telecom
from vaultwright.operators import measures, report
from vaultwright.plans import load, mart
from vaultwright.plans.warehouse import Warehouse
from vaultwright.sources.feeds import read_feeds
from vaultwright.streaming.vault import stream_vault

YEARS = {"mdm": range(2010, 2015), **{n: range(2013, 2015) for n in ["billing", "payment", "traffic", "issue"]}}
REPORT = ["billing_year", "legal_type", "district", "billing_mode", "registration_year", "is_vip",
          "payment_sum", "billing_sum", "issue_cnt", "traffic_amount"]


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("small")
    folder = write_feeds(spark, str(base / "feeds"))
    wh = Warehouse(spark, str(base / "wh"))
    load.backfill(wh, read_feeds(spark, telecom.FEEDS, folder), YEARS)
    return wh, folder


def test_report_after_all_loads(small):
    wh, _ = small
    assert_same_rows(report.yearly_report(wh, 2013), [
        (2013, "company", "south", "postpaid", 2012, True, Decimal("0.00"), None, 0, 0),
        (2013, "person", "north", "prepaid", 2010, False, Decimal("150.00"), Decimal("170.01"), 2, 300),
    ], REPORT)


def test_report_as_of_first_year(small):
    wh, _ = small
    assert_same_rows(report.yearly_report(wh, 2013, as_of=2013), [
        (2013, "company", "south", "postpaid", 2012, True, Decimal("0.00"), None, 0, 0),
        (2013, "person", "north", "prepaid", 2010, False, Decimal("100.00"), Decimal("120.01"), 2, 300),
    ], REPORT)


def test_year_without_bills_is_empty(small):
    wh, _ = small
    assert report.yearly_report(wh, 2014).count() == 0


def test_hub_user_merges_feeds(small):
    wh, _ = small
    users = {r.user_key: r.load_date.year for r in wh.hub(telecom.USER).collect()}
    assert users == {"1": 2010, "2": 2010, "3": 2012, "5": 2011, "4": 2013}


def test_rerun_of_a_year_changes_nothing(small, spark):
    wh, folder = small
    before = {s.table: sorted(map(tuple, wh.sat(s).collect())) for s in telecom.SATELLITES}
    hubs = {h.table: wh.hub(h).count() for h in telecom.HUBS}
    sources = read_feeds(spark, telecom.FEEDS, folder)
    load.load_feed(wh, telecom.BILLING, sources["billing"], 2013)
    load.load_feed(wh, telecom.PAYMENT, sources["payment"], 2014)
    assert {s.table: sorted(map(tuple, wh.sat(s).collect())) for s in telecom.SATELLITES} == before
    assert {h.table: wh.hub(h).count() for h in telecom.HUBS} == hubs


def test_measures(small):
    wh, _ = small
    traffic = {(r.billing_year, r.user_key): r.traffic_amount for r in measures.traffic_by_user_year(wh).collect()}
    assert traffic == {(2013, "1"): 300, (2014, "1"): 2000, (2013, "2"): None}
    bills = {(r.billing_year, r.user_key): r.billing_sum for r in measures.bills_by_user_year(wh).collect()}
    assert bills[(2013, "1")] == Decimal("120.01")


def test_mart_ids_are_stable(small):
    wh, _ = small
    mart.build_mart_year(wh, 2013)
    dims = {c: sorted(map(tuple, mart.dimension(wh, c).collect())) for c, _ in mart.DIMENSIONS}
    facts = sorted(map(tuple, mart.facts(wh).collect()))
    mart.build_mart_year(wh, 2013)
    mart.build_mart_year(wh, 2014)
    assert {c: sorted(map(tuple, mart.dimension(wh, c).collect())) for c, _ in mart.DIMENSIONS} == dims
    assert sorted(map(tuple, mart.facts(wh).collect())) == facts
    assert len(facts) == 2
    resolved = mart.resolved_facts(wh)
    assert_same_rows(resolved, [tuple(r) for r in report.yearly_report(wh, 2013).collect()], REPORT)


def test_hubs_take_their_keys_from_new_link_rows(small):
    wh, _ = small
    brought = load.first_loaded(wh, telecom.LINK_ISSUE, [2014])
    assert [(r.user_key, r.load_year) for r in brought.collect()] == [("3", 2014)]
    plan = brought._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(load_date,2014-01-01T00:00)" in plan


def test_orphans_and_repeated_links_are_counted(small, spark, tmp_path):
    """A vault damaged on purpose: a hub key is left out, and a link row is stored twice."""
    from vaultwright.operators.vault_views import vault_orphan_check
    from vaultwright.sources.store import append_rows

    wh, folder = small
    assert {(r.orphan_rows, r.duplicate_keys) for r in vault_orphan_check(wh).collect()} == {(0, 0)}
    damaged = Warehouse(spark, str(tmp_path / "damaged"))
    for hub in telecom.HUBS:
        rows = wh.hub(hub)
        append_rows(rows.where("device_key <> 'd1'") if hub is telecom.DEVICE else rows, damaged.hub_path(hub))
    for link in telecom.LINKS:
        rows = wh.link(link)
        append_rows(rows.union(rows.where("user_key = '3'")) if link is telecom.LINK_ISSUE else rows, damaged.link_path(link))
    for sat in telecom.SATELLITES:
        wh.sat(sat).write.partitionBy("load_year").parquet(damaged.sat_path(sat))
    found = {r.table_name: (r.orphan_rows, r.duplicate_keys) for r in vault_orphan_check(damaged).collect()}
    assert {k: v for k, v in found.items() if v != (0, 0)} == {
        "link_traffic": (1, 0), "link_issue": (0, 1), "sat_device_details": (2, 0),
    }


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_orphans_are_counted_without_joining_whole_tables(small):
    from vaultwright.operators.vault_views import vault_orphan_check

    plan = _plan(vault_orphan_check(small[0]))
    assert "SortMergeJoin" not in plan and "HashJoin" not in plan


def test_latest_bills_are_found_without_sorting_the_satellite(small):
    assert "SortAggregate" not in _plan(measures.latest_bills(small[0]))


def test_derived_hashes_are_read_but_not_stored(small, spark):
    wh, _ = small
    for sat in telecom.SATELLITES:
        assert sat.hashdiff not in spark.read.parquet(wh.sat_path(sat)).columns
        assert all(len(r[0]) == 32 for r in wh.sat(sat).select(sat.hashdiff).collect())
    for feed in telecom.FEEDS.values():
        stored, read = spark.read.parquet(wh.hashed_path(feed)).columns, wh.hashed(feed).columns
        derived = {*[sat.hashdiff for sat in feed.satellites], *[hub.pk for hub in feed.hubs]}
        assert feed.link.pk in stored and not derived & set(stored)
        assert derived <= set(read)


def test_dimension_members(small):
    wh, _ = small
    mart.build_mart_year(wh, 2013)
    members = {c: {r[1] for r in mart.dimension(wh, c).collect()} for c, _ in mart.DIMENSIONS}
    assert members == {
        "billing_year": {2013}, "legal_type": {"company", "person"}, "district": {"north", "south"},
        "billing_mode": {"postpaid", "prepaid"}, "registration_year": {2010, 2012},
    }
    for column, _ in mart.DIMENSIONS:
        ids = [r[0] for r in mart.dimension(wh, column).collect()]
        assert sorted(ids) == list(range(1, len(ids) + 1))


def test_links_are_stored_without_hashes(small, spark):
    wh, _ = small
    for link in telecom.LINKS:
        assert not [c for c in spark.read.parquet(wh.link_path(link)).columns if c.endswith("_pk")]
        assert wh.link(link).columns == link.columns


def test_an_effective_time_that_is_an_attribute_is_stored_once(small, spark):
    wh, _ = small
    assert "effective_from" not in spark.read.parquet(wh.sat_path(telecom.SAT_TRAFFIC)).columns
    rows = wh.sat(telecom.SAT_TRAFFIC).collect()
    assert rows and all(r.effective_from == r.time_stamp for r in rows)


def test_a_satellite_loads_some_parents_and_leaves_the_others(small, spark, tmp_path):
    wh, folder = small
    copy, sat, years = Warehouse(spark, str(tmp_path / "copy")), telecom.SAT_DEVICE, [2013, 2014]
    load.stage_feed(copy, telecom.TRAFFIC, read_feeds(spark, telecom.FEEDS, folder)["traffic"], years)
    expected = wh.sat(sat).collect()
    devices = sorted({r.device_pk for r in expected})
    load.load_satellite_years(copy, telecom.TRAFFIC, sat, years, spark.createDataFrame([(devices[0],)], "device_pk string"))
    assert {r.device_pk for r in copy.sat(sat).collect()} == {devices[0]}
    rest = spark.createDataFrame([(d,) for d in devices[1:]], "device_pk string")
    load.load_satellite_years(copy, telecom.TRAFFIC, sat, years, rest)
    assert len(devices) > 1 and sorted(map(str, copy.sat(sat).collect())) == sorted(map(str, expected))


def test_a_streamed_batch_writes_each_satellite_once(small, spark, tmp_path, monkeypatch):
    written = []
    replace = Warehouse.replace_sat
    monkeypatch.setattr(Warehouse, "replace_sat", lambda wh, sat, rows, years: (written.append((sat.name, list(years))), replace(wh, sat, rows, years)))
    wh, folder = small
    streamed = Warehouse(spark, str(tmp_path / "streamed"))
    stream_vault(spark, folder, streamed, {"billing": [2013, 2014]})
    assert written == [("billing_details", [2013, 2014])]
    assert sorted(map(str, streamed.sat(telecom.SAT_BILLING).collect())) == sorted(map(str, wh.sat(telecom.SAT_BILLING).collect()))
