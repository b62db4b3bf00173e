"""Edge cases of casts, keys, reloads, dimensions and facts, and plan shape checks."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vaultwright import telecom
from vaultwright.functions.hashing import hash_key
from vaultwright.functions.periods import period_year
from vaultwright.operators import conform
from vaultwright.operators.mart import fact_rows, new_dimension_rows
from vaultwright.operators.stage import hash_stage
from vaultwright.operators.vault import new_hub_rows, new_link_rows
from vaultwright.plans import load
from vaultwright.plans.warehouse import Warehouse


def _one(spark, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}")


@pytest.mark.parametrize("text,expected", [("120.005", Decimal("120.01")), ("-0.125", Decimal("-0.13")), (" 3.5 ", Decimal("3.50"))])
def test_money_rounds_half_away_from_zero(spark, text, expected):
    row = conform.conform_billing(
        spark.createDataFrame([(1, "2013-01", "net", "base", text, "2013-02-01T10:00:00.123456")], telecom.BILLING_SOURCE)
    ).first()
    assert row.sum == expected
    assert row.created_at == dt.datetime(2013, 2, 1, 10, 0, 0, 123456)


# Made-up malformed amounts: too many integer digits, empty, a decimal comma.
@pytest.mark.parametrize("text", ["100000000", "", "12,5"])
def test_bad_money_fails(spark, text):
    df = conform.conform_billing(spark.createDataFrame([(1, "2013-01", "net", "base", text, "2013-02-01 00:00:00")], telecom.BILLING_SOURCE))
    with pytest.raises(Exception):
        df.collect()


@pytest.mark.parametrize("text,expected", [(" 12 ", 12), ("0012", 12), (None, None)])
def test_customer_number_text(spark, text, expected):
    src = spark.createDataFrame([(text, dt.datetime(2013, 1, 1), None, "t", "d", "net")], telecom.ISSUE_SOURCE)
    assert conform.conform_issue(src).first().user_id == expected


# Made-up malformed customer numbers.
@pytest.mark.parametrize("text", ["12.0", "1e3", "twelve"])
def test_bad_customer_number_fails(spark, text):
    src = spark.createDataFrame([(text, dt.datetime(2013, 1, 1), None, "t", "d", "net")], telecom.ISSUE_SOURCE)
    with pytest.raises(Exception):
        conform.conform_issue(src).collect()


def test_epoch_millis_truncate_to_seconds(spark):
    src = spark.createDataFrame([(1, 1388534399999, "d", "ip", 1, 1), (1, 1388534400000, "d", "ip", 1, 1)], telecom.TRAFFIC_SOURCE)
    got = [r.time_stamp for r in conform.conform_traffic(src).collect()]
    assert got == [dt.datetime(2013, 12, 31, 23, 59, 59), dt.datetime(2014, 1, 1)]


def test_key_parts_do_not_collide(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a;b", "c"), ("a", "b;c")], "x string, y string")
    keys = [r.k for r in df.select(hash_key(F.col("x"), F.col("y")).alias("k")).collect()]
    assert len(set(keys)) == 4 and all(len(k) == 32 for k in keys)


def test_period_year(spark):
    assert _one(spark, "2013-1", "string").select(period_year(F.col("v"))).first()[0] == 2013
    with pytest.raises(Exception):
        _one(spark, "2013-13", "string").select(period_year(F.col("v"))).collect()


def test_reload_empty_year_clears_only_that_year(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = [(1, 1370000000000, "d", "ip", 1, 1), (1, 1400000000000, "d", "ip", 1, 1), (1, None, "d", "ip", 1, 1)]
    src = spark.createDataFrame(rows, telecom.TRAFFIC_SOURCE)
    load.reload_period(wh, telecom.TRAFFIC, src, [2013, 2014])
    assert sorted(r.load_year for r in wh.ods(telecom.TRAFFIC).collect()) == [2013, 2014]
    load.reload_period(wh, telecom.TRAFFIC, src.limit(0), [2013])
    assert sorted(r.load_year for r in wh.ods(telecom.TRAFFIC).collect()) == [2014]


def test_failed_cast_leaves_the_store(spark, scratch):
    wh = Warehouse(spark, scratch)
    good = spark.createDataFrame([(1, "2013-01", "net", "base", "1.00", "2013-02-01 00:00:00")], telecom.BILLING_SOURCE)
    # A made-up unreadable amount.
    bad = spark.createDataFrame([(1, "2013-01", "net", "base", "oops", "2013-02-01 00:00:00")], telecom.BILLING_SOURCE)
    load.stage_feed(wh, telecom.BILLING, good, [2013])
    with pytest.raises(Exception):
        load.stage_feed(wh, telecom.BILLING, bad, [2013])
    assert [r.sum for r in wh.ods(telecom.BILLING).collect()] == [Decimal("1.00")]


def test_same_customer_from_two_feeds_is_one_hub_row(spark):
    billing = spark.createDataFrame([("pk1", "1", 2013, "billing")], "user_pk string, user_key string, load_year int, record_source string")
    issue = spark.createDataFrame([("pk1", "1", 2013, "issue")], billing.schema)
    empty = spark.createDataFrame([], "user_pk string, user_key string, load_date timestamp_ntz, record_source string")
    rows = new_hub_rows([billing, issue], empty, telecom.USER).collect()
    assert [(r.user_key, r.load_date.year, r.record_source) for r in rows] == [("1", 2013, "billing")]


def test_new_dimension_members(spark):
    existing = spark.createDataFrame([(1, "north")], "id long, district_key string")
    report = spark.createDataFrame([("south",), ("east",), ("north",), (None,)], "district string")
    assert sorted(map(tuple, new_dimension_rows(existing, report, "district").collect())) == [(2, "east"), (3, "south")]


def test_fact_drops_rows_with_a_missing_segment(spark):
    report = spark.createDataFrame(
        [(2013, "person", None, "prepaid", 2010, True, Decimal("1.00"), Decimal("1.00"), 1, 1)],
        "billing_year int, legal_type string, district string, billing_mode string, registration_year int, is_vip boolean, "
        "payment_sum decimal(20,2), billing_sum decimal(20,2), issue_cnt long, traffic_amount long",
    )
    dims = {
        "billing_year": spark.createDataFrame([(1, 2013)], "id long, billing_year_key int"),
        "legal_type": spark.createDataFrame([(1, "person")], "id long, legal_type_key string"),
        "district": spark.createDataFrame([(1, "north")], "id long, district_key string"),
        "billing_mode": spark.createDataFrame([(1, "prepaid")], "id long, billing_mode_key string"),
        "registration_year": spark.createDataFrame([(1, 2010)], "id long, registration_year_key int"),
    }
    assert fact_rows(report, dims).count() == 0


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_traffic_year_filter_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "traffic")
    spark.createDataFrame([(1, 1370000000000, "d", "ip", 1, 1)], telecom.TRAFFIC_SOURCE).write.parquet(path)
    typed = load.typed_years(spark.read.schema(telecom.TRAFFIC_SOURCE).parquet(path), telecom.TRAFFIC, [2015])
    plan = _plan(typed)
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThan(timestamp," in plan.replace("\n", " ")


def test_satellite_load_plan_has_no_python_or_cartesian_product(spark, tmp_path):
    from tests.feeds import write_feeds
    from vaultwright.operators.vault import new_satellite_rows
    from vaultwright.sources.feeds import read_feeds

    folder = write_feeds(spark, str(tmp_path / "feeds"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load.stage_feed(wh, telecom.TRAFFIC, read_feeds(spark, telecom.FEEDS, folder)["traffic"], [2013])
    batch = wh.hashed(telecom.TRAFFIC).where(F.col("load_year") == 2013)
    history = wh.sat(telecom.SAT_TRAFFIC)
    plan = _plan(new_satellite_rows(batch, history, telecom.SAT_TRAFFIC, 2013))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not any(op in plan for op in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"))
    assert "PartitionFilters: [isnotnull(load_year" in plan


def test_hot_repeated_row_yields_every_extra_copy(spark):
    from vaultwright.operators.validation import flag_rows

    # One invented bill delivered 5,000 times over eight partitions, plus one with NULLs twice.
    hot = spark.range(5000).repartition(8).select(
        F.lit(7).alias("user_id"), F.lit("2014-03").alias("billing_period"), F.lit("net").alias("service"),
        F.lit("base").alias("tariff"), F.lit("1.00").alias("sum"), F.lit("2014-04-01 00:00:00").alias("created_at"),
    )
    nulls = spark.createDataFrame([(None, "2014-03", "net", "base", None, "2014-04-01 00:00:00")] * 2, telecom.BILLING_SOURCE)
    flagged = flag_rows(hot.unionByName(nulls), "billing")
    assert flagged.where("problem = 'repeated'").count() == 4999 + 1


def test_ticket_year_filter_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "issue")
    spark.createDataFrame([("1", dt.datetime(2015, 3, 1), None, "t", "d", "net")], telecom.ISSUE_SOURCE).write.parquet(path)
    typed = load.typed_years(spark.read.schema(telecom.ISSUE_SOURCE).parquet(path), telecom.ISSUE, [2015])
    plan = _plan(typed).replace("\n", " ")
    assert "GreaterThanOrEqual(start_time,2015-01-01T00:00)" in plan and "LessThan(start_time,2016-01-01T00:00)" in plan
    assert [r.user_id for r in typed.collect()] == [1]


def test_other_partitions_stay(spark, tmp_path):
    from vaultwright.sources.store import replace_partitions

    path = str(tmp_path / "t")
    schema = "k string, load_year int"
    rows = spark.createDataFrame([("a", 2013), ("b", 2015), ("c", 2016)], schema)
    replace_partitions(rows, path, [2013, 2015])
    stored = spark.read.schema(schema).parquet(path)
    assert sorted((r.k, r.load_year) for r in stored.collect()) == [("a", 2013), ("b", 2015)]


def test_a_table_never_written_takes_part_in_no_join(spark, scratch):
    bills = spark.createDataFrame([(1,), (None,)], "user_id int")
    kept = Warehouse(spark, scratch).without_erased(bills)
    assert "Join" not in _plan(kept)
    assert kept.count() == 2


def test_link_loads_shuffle_keys_without_their_hashes(spark, scratch):
    wh = Warehouse(spark, scratch)
    staged = hash_stage(spark.range(3).selectExpr(
        "cast(id % 2 as int) user_id", "timestamp_ntz'2015-02-03 00:00:00' start_time", "cast(null as timestamp_ntz) end_time",
        "'t' title", "'d' description", "'s' service", "2015 load_year"), telecom.ISSUE)
    rows = new_link_rows(staged, wh.link(telecom.LINK_ISSUE), telecom.LINK_ISSUE)
    exchanges = [step for step in _plan(rows).split("\n\n") if "hashpartitioning(" in step]
    assert exchanges and not any("_pk" in step for step in exchanges)
    expected = staged.select("issue_pk", "user_pk", "service_pk", "user_key", "service_key").distinct().collect()
    assert sorted(map(tuple, rows.drop("load_date", "record_source").collect())) == sorted(map(tuple, expected))


def test_hub_loads_shuffle_keys_without_their_hashes(spark):
    staged = spark.createDataFrame([("1", 2013, "billing")], "user_key string, load_year int, record_source string")
    staged = staged.withColumn("user_pk", hash_key(F.col("user_key")))
    empty = spark.createDataFrame([], "user_pk string, user_key string, load_date timestamp_ntz, record_source string").limit(0)
    rows = new_hub_rows([staged], empty, telecom.USER)
    exchanges = [step for step in _plan(rows).split("\n\n") if "hashpartitioning(" in step]
    assert exchanges and not any("_pk" in step for step in exchanges)
    assert [r.user_pk for r in rows.collect()] == [r.user_pk for r in staged.collect()]
