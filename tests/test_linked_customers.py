"""Linked customers against a union-find over the same rows."""

from collections import Counter, defaultdict

import pytest

from tests.conftest import data_dir
from vaultwright.operators.customers import linked_customers
from vaultwright.plans import catalog
from vaultwright.sources.store import stored


def expected_groups(traffic, payments):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    holders = defaultdict(set)
    for user, device in traffic:
        holders["device", device].add(user)
    for user, phone, account in payments:
        holders["phone", phone].add(user)
        holders["account", account].add(user)
    for (_, value), users in holders.items():
        users = sorted(users - {None}) if value is not None else []
        for user in users[1:]:
            a, b = sorted((root(users[0]), root(user)))
            parent[b] = a
    groups = {user: root(user) for user in list(parent)}
    sizes = Counter(groups.values())
    return {(user, group, sizes[group]) for user, group in groups.items() if sizes[group] > 1}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_groups_equal_a_union_find(spark, scale):
    import pyarrow.parquet as pq

    folder = data_dir(scale)
    rows = [
        list(zip(*pq.read_table(f"{folder}/{name}.parquet", columns=columns).to_pydict().values(), strict=True))
        for name, columns in [("stg_traffic", ["user_id", "device_id"]), ("stg_payment", ["user_id", "phone", "account"])]
    ]
    found = catalog.linked_customers(spark, folder).collect()
    assert {tuple(row) for row in found} == expected_groups(*rows)
    assert len(found) == len({row.user_id for row in found})


def test_long_chains_hot_values_and_nulls(spark, scratch):
    chain = [(i, f"d{j}") for i in range(40) for j in (i, i + 1)]
    hot = [(1000 + i, "shared") for i in range(300)] + [(2000, None), (2001, None), (None, "d3"), (None, "lone"), (3000, "lone")]
    payments = [(1000, "+1", "A"), (39, "+1", "B"), (4000, None, "C"), (4001, None, "C"), (5000, "d0", "shared"), (5001, " +1", "a")]
    traffic = spark.createDataFrame((chain + hot) * 2, "user_id int, device_id string")
    paid = spark.createDataFrame(payments, "user_id int, phone string, account string")
    found = linked_customers(traffic, paid, lambda df: stored(df, scratch)).collect()
    assert {tuple(row) for row in found} == expected_groups(chain + hot, payments)
    assert {row.group_size for row in found} == {340, 2}
    nobody = linked_customers(traffic.limit(0), paid.limit(0), lambda df: stored(df, scratch))
    assert nobody.count() == 0
