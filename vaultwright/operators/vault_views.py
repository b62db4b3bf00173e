"""Views over the vault: current versions, customer balances, integrity checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwright import telecom
from vaultwright.operators.measures import (
    MONEY_TOTAL,
    bills_by_user_year,
    customer_profiles,
    issues_by_user_year,
    latest_bills,
    link_rows,
    payments_by_user_year,
    traffic_by_user_year,
)
from vaultwright.plans.concurrency import in_parallel
from vaultwright.plans.warehouse import Warehouse
from vaultwright.specs import HubSpec, LinkSpec, SatSpec


def _current_values(wh: Warehouse, sat: SatSpec, hub: HubSpec, attribute: str) -> DataFrame:
    """Each parent's values stored by its latest load, with that load date and the
    latest ``effective_from`` per value. Rows are first reduced to one per
    (parent, load, value) and each parent's newest load is a partial aggregation, so a
    busy parent never gathers its rows in one task."""
    pk = sat.parent_pk
    rows = wh.sat(sat)
    per_value = rows.groupBy(pk, "load_date", attribute).agg(F.max("effective_from").alias("effective_from"))
    newest = rows.groupBy(pk).agg(F.max("load_date").alias("load_date"))
    current = per_value.join(newest, [pk, "load_date"])
    return current.join(wh.hub(hub).select(hub.pk, hub.key), pk)


def current_user_phones(wh: Warehouse) -> DataFrame:
    rows = _current_values(wh, telecom.SAT_USER, telecom.USER, "phone")
    return rows.select(F.col("user_key").cast("int").alias("user_id"), "phone", "load_date", "effective_from")


def current_device_addresses(wh: Warehouse) -> DataFrame:
    rows = _current_values(wh, telecom.SAT_DEVICE, telecom.DEVICE, "device_ip_addr")
    return rows.select(F.col("device_key").alias("device_id"), "device_ip_addr", "load_date", "effective_from")


def latest_bill_versions(wh: Warehouse) -> DataFrame:
    """Every bill with its current amount, when it took effect, and its version count."""
    link = link_rows(wh, telecom.LINK_BILLING)
    return link.join(latest_bills(wh), "billing_pk").select(
        F.col("user_key").cast("int").alias("user_id"),
        F.col("billing_period_key").alias("billing_period"),
        F.col("service_key").alias("service"),
        F.col("tariff_key").alias("tariff"),
        "sum",
        "effective_from",
        "versions",
    )


def users_with_multiple_profiles(wh: Warehouse) -> DataFrame:
    profiles = customer_profiles(wh).where(F.col("user_key").isNotNull())
    return (
        profiles.groupBy("user_key")
        .agg(
            F.count(F.lit(1)).alias("profiles"),
            F.count_distinct("district").alias("districts"),
            F.count_distinct("is_vip").alias("vip_flags"),
        )
        .where(F.col("profiles") >= 2)
        .select(F.col("user_key").cast("int").alias("user_id"), "profiles", "districts", "vip_flags")
    )


def billing_payment_balance(wh: Warehouse) -> DataFrame:
    """Billed, paid and outstanding amounts per customer and billing year."""
    keys = ["billing_year", "user_key"]
    bills = bills_by_user_year(wh).where(F.col("user_key").isNotNull())
    pays = payments_by_user_year(wh).where(F.col("user_key").isNotNull())
    zero = F.lit(0).cast(MONEY_TOTAL)
    both = bills.join(pays, keys, "full")
    billed = F.coalesce("billing_sum", zero)
    paid = F.coalesce("payment_sum", zero)
    return both.select(
        "billing_year",
        F.col("user_key").cast("int").alias("user_id"),
        billed.alias("billed"),
        paid.alias("paid"),
        (billed - paid).cast("decimal(21,2)").alias("balance"),
    )


def unbilled_activity(wh: Warehouse) -> DataFrame:
    """Customer-years with payments, traffic or tickets but no bill that billing year."""
    keys = ["billing_year", "user_key"]
    pays = payments_by_user_year(wh).withColumn("_p", F.lit(True))
    traffic = traffic_by_user_year(wh).withColumn("_t", F.lit(True))
    issues = issues_by_user_year(wh)
    activity = pays.join(traffic, keys, "full").join(issues, keys, "full").where(F.col("user_key").isNotNull())
    billed = bills_by_user_year(wh).select(*keys)
    return activity.join(billed, keys, "left_anti").select(
        "billing_year",
        F.col("user_key").cast("int").alias("user_id"),
        F.when(F.col("_p").isNull(), F.lit(0).cast(MONEY_TOTAL)).otherwise(F.col("payment_sum")).alias("payment_sum"),
        F.when(F.col("_t").isNull(), F.lit(0).cast("long")).otherwise(F.col("traffic_amount")).alias("traffic_amount"),
        F.coalesce("issue_cnt", F.lit(0).cast("long")).alias("issue_cnt"),
    )


def billed_users_without_profile(wh: Warehouse) -> DataFrame:
    """Billed customer-years the yearly report drops: no stored profile for the customer."""
    bills = bills_by_user_year(wh).where(F.col("user_key").isNotNull())
    profiled = customer_profiles(wh).select("user_key")
    return bills.join(profiled, "user_key", "left_anti").select(
        "billing_year", F.col("user_key").cast("int").alias("user_id"), "billing_sum"
    )


def _short(pk: str) -> Column:
    """A hashed key in 16 bytes; any other text keeps all of its bytes."""
    short = F.unhex(pk)
    return F.when(F.lower(F.hex(short)) == F.col(pk), short).otherwise(F.col(pk).cast("binary"))


def _members_missing(wh: Warehouse, link: LinkSpec) -> DataFrame:
    """One row with ``orphan_rows``: rows of ``link`` with a member key that its hub lacks.

    Each hub is compared with the link's distinct keys, which are few beside its rows. Only
    where keys are missing are the link's rows looked at."""
    rows, missing = wh.link(link), []

    def compare(hub: HubSpec) -> None:
        absent = rows.select(hub.pk).distinct().join(wh.hub(hub).select(hub.pk), hub.pk, "left_anti")
        if not absent.isEmpty():
            missing.append((hub, absent))

    in_parallel([lambda hub=hub: compare(hub) for hub in link.hubs])
    orphan = F.lit(False)
    for hub, absent in missing:
        rows = rows.join(absent.withColumn(f"no_{hub.name}", F.lit(True)), hub.pk, "left")
        orphan = orphan | F.col(f"no_{hub.name}").isNotNull()
    if not missing:
        rows = rows.limit(0)
    return rows.agg(F.count(F.when(orphan, F.lit(1))).alias("orphan_rows"))


def vault_orphan_check(wh: Warehouse) -> DataFrame:
    """Per link and satellite: rows whose hub or parent key is missing, and (links only)
    key values stored more than once.

    The keys of a hub or link and of all its satellites meet in one aggregation, each once per
    key and task, so no table is sorted or joined as a whole."""
    checks = []
    for parent in dict.fromkeys([*telecom.LINKS, *[sat.parent for sat in telecom.SATELLITES]]):
        satellites = [sat for sat in telecom.SATELLITES if sat.parent == parent]
        own = wh.link(parent) if isinstance(parent, LinkSpec) else wh.hub(parent)
        tables = {"copies": own, **{sat.table: wh.sat(sat) for sat in satellites}}
        keys = [
            rows.select(_short(parent.pk).alias("key"), *[F.lit(int(name == table)).cast("long").alias(name) for name in tables])
            for table, rows in tables.items()
        ]
        per_key = reduce(DataFrame.unionByName, keys).groupBy("key").agg(*[F.sum(name).alias(name) for name in tables])
        found = per_key.agg(
            F.count(F.when(F.col("copies") > 1, F.lit(1))).alias("duplicate_keys"),
            *[F.coalesce(F.sum(F.when(F.col("copies") == 0, F.col(sat.table))), F.lit(0)).cast("long").alias(sat.table) for sat in satellites],
        )
        none = F.lit(0).cast("long")
        lines = [(F.lit(sat.table), F.col(sat.table), none) for sat in satellites]
        if isinstance(parent, LinkSpec):
            found = found.crossJoin(_members_missing(wh, parent))
            lines.append((F.lit(parent.table), F.col("orphan_rows"), F.col("duplicate_keys")))
        names = ("table_name", "orphan_rows", "duplicate_keys")
        checks.append(found.select(F.inline(F.array(*[F.struct(*[c.alias(n) for c, n in zip(line, names)]) for line in lines]))))
    return reduce(DataFrame.unionByName, checks)


def vault_load_audit(wh: Warehouse) -> DataFrame:
    """Rows each yearly load added to every hub, link and satellite: hubs and links by
    the year of their first load, satellites by their load partition."""
    parts = []
    for table, df, year in (
        [(h.table, wh.hub(h), F.year("load_date")) for h in wh.hubs]
        + [(x.table, wh.link(x), F.year("load_date")) for x in wh.links]
        + [(s.table, wh.sat(s), F.col("load_year")) for s in wh.satellites]
    ):
        parts.append(
            df.groupBy(year.cast("int").alias("load_year"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "load_year", "rows")
        )
    return reduce(DataFrame.unionByName, parts)


def device_address_changes(wh: Warehouse) -> DataFrame:
    """Devices that stored two or more IP addresses within one calendar year, with the
    number of addresses and of stored address versions."""
    per_address = (
        wh.sat(telecom.SAT_DEVICE)
        .groupBy("device_pk", F.year("effective_from").cast("int").alias("year"), "device_ip_addr")
        .agg(F.count(F.lit(1)).alias("_versions"))
    )
    per_year = (
        per_address.groupBy("device_pk", "year")
        .agg(F.count(F.lit(1)).alias("addresses"), F.sum("_versions").cast("long").alias("versions"))
        .where(F.col("addresses") >= 2)
    )
    devices = wh.hub(telecom.DEVICE).select("device_pk", F.col("device_key").alias("device_id"))
    return per_year.join(devices, "device_pk").select("device_id", "year", "addresses", "versions")
