"""The satellite rule, case by case: what one load adds for one parent key."""

from __future__ import annotations

import datetime as dt
import hashlib
import random

import pytest

from vaultwright.operators.vault import new_link_rows, new_satellite_rows, new_satellite_rows_by_year
from vaultwright.specs import HubSpec, LinkSpec, SatSpec

SAT = SatSpec("case", HubSpec("k"), "k_hashdiff", ("v",))
T1 = dt.datetime(2001, 5, 1)
T2 = dt.datetime(2001, 6, 1)


def _load_date(n: int) -> dt.datetime:
    return dt.datetime(2000 + n, 1, 1)


def _batch(spark, load: int, rows):
    data = [("key", h, h, eff, _load_date(load), "case") for h, eff in rows]
    return spark.createDataFrame(
        data, "k_pk string, k_hashdiff string, v string, effective_from timestamp_ntz, load_date timestamp_ntz, record_source string"
    )


def _history(spark, stored):
    data = [("key", h, _load_date(n), 2000 + n) for h, n in stored]
    return spark.createDataFrame(data, "k_pk string, k_hashdiff string, load_date timestamp_ntz, load_year int")


CASES = [
    ("new key", [], 1, [("A", T1)], ["A"]),
    ("unchanged", [("A", 1)], 2, [("A", T1)], []),
    ("changed", [("A", 1)], 2, [("B", T1)], ["B"]),
    ("changed back", [("A", 1), ("B", 2)], 3, [("A", T1)], ["A"]),
    ("two versions in a load", [], 1, [("A", T1), ("B", T1)], ["A", "B"]),
    ("tie in the latest load", [("A", 1), ("B", 1)], 2, [("A", T1), ("B", T1), ("C", T1)], ["C"]),
    ("exact duplicates", [], 1, [("A", T1), ("A", T1)], ["A"]),
    ("different effective_from", [], 1, [("A", T1), ("A", T2)], ["A", "A"]),
    ("partly changed", [("A", 1)], 2, [("A", T1), ("B", T1)], ["B"]),
    ("rerun sees earlier loads only", [("A", 1), ("B", 2)], 2, [("A", T1), ("B", T1)], ["B"]),
    ("later load is invisible", [("A", 1), ("B", 3)], 2, [("B", T1)], ["B"]),
    ("empty batch", [("A", 1)], 2, [], []),
]


@pytest.mark.parametrize("name,stored,load,batch,expected", CASES, ids=[c[0] for c in CASES])
def test_case(spark, name, stored, load, batch, expected):
    rows = new_satellite_rows(_batch(spark, load, batch), _history(spark, stored), SAT, 2000 + load)
    got = sorted(r.k_hashdiff for r in rows.collect())
    assert got == sorted(expected)
    assert all(r.load_year == 2000 + load for r in rows.collect())


def test_other_keys_do_not_interfere(spark):
    batch = _batch(spark, 2, [("A", T1)]).unionByName(
        spark.createDataFrame([("other", "A", "A", T1, _load_date(2), "case")], _batch(spark, 2, []).schema)
    )
    history = _history(spark, [("A", 1)])
    rows = new_satellite_rows(batch, history, SAT, 2002).collect()
    assert [(r.k_pk, r.k_hashdiff) for r in rows] == [("other", "A")]


def _rows(spark, rows):
    """Hashed rows of (parent number, value, day, load year)."""
    key = lambda text: hashlib.md5(str(text).encode()).hexdigest()
    data = [
        (key(k), key(v), v, dt.datetime(year, 1, day), _load_date(year - 2000), "case", year) for k, v, day, year in rows
    ]
    return spark.createDataFrame(
        data,
        "k_pk string, k_hashdiff string, v string, effective_from timestamp_ntz, load_date timestamp_ntz, record_source string, load_year int",
    )


@pytest.mark.parametrize("parent", [HubSpec("k"), LinkSpec("k", "k_pk", (HubSpec("a"), HubSpec("b")))], ids=["hub", "link"])
@pytest.mark.parametrize("first", [2001, 2003])
def test_loads_in_one_pass_equal_loads_one_by_one(spark, parent, first):
    sat, chance = SatSpec("case", parent, "k_hashdiff", ("v",)), random.Random(first)
    rows = [(chance.randrange(60), chance.choice(["A", "B", "C", None]), chance.randint(1, 2), chance.randint(2001, 2006)) for _ in range(500)]
    stored: dict[int, dict[int, set]] = {}
    expected = set()
    for year in range(2001, 2007):
        for k in {r[0] for r in rows if r[3] == year}:
            loads = stored.setdefault(k, {})
            current = {v for v, _ in loads[max(loads)]} if loads else set()
            if added := {(v, day) for n, v, day, y in rows if (n, y) == (k, year) and v not in current}:
                loads[year] = added
                expected |= {(k, v, day, year) for v, day in added}
    history = _rows(spark, sorted((r for r in expected if r[3] < first), key=str))
    batch = _rows(spark, [r for r in rows if r[3] >= first])
    got = new_satellite_rows_by_year(batch, history, sat, first).select("k_pk", "v", "effective_from", "load_date", "load_year")
    wanted = _rows(spark, [r for r in expected if r[3] >= first]).select(got.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, wanted.collect()))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_link_satellites_shuffle_their_rows_once(spark):
    link = LinkSpec("k", "k_pk", (HubSpec("a"), HubSpec("b")))
    batch = _rows(spark, [(1, "A", 1, 2001)])
    rows = new_satellite_rows_by_year(batch, batch.limit(0), SatSpec("case", link, "k_hashdiff", ("v",)), 2001)
    assert _plan(rows).count("Exchange hashpartitioning") == 1


def test_links_are_found_without_sorting_the_feed(spark):
    link = LinkSpec("k", "k_pk", (HubSpec("a"), HubSpec("b")))
    staged = spark.createDataFrame([("1", "2", 2001, "case")], "a_key string, b_key string, load_year int, record_source string")
    existing = spark.createDataFrame([], "k_pk string")
    assert "SortAggregate" not in _plan(new_link_rows(staged, existing, link))
