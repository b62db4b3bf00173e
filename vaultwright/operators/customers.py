"""Customer histories: what they owe, how long they stay and which addresses they held."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultwright import telecom
from vaultwright.operators.graph import components
from vaultwright.operators.measures import MONEY_TOTAL, latest_bills, link_rows, sat_rows
from vaultwright.plans.warehouse import Warehouse

_BEFORE = (Window.unboundedPreceding, -1)


def _month(period: str):
    """First day of a billing period; '2014-3' and '2014-03' are one month."""
    return F.to_date(period, "yyyy-M")


def payment_allocation(wh: Warehouse) -> DataFrame:
    """Each customer's payments and credit notes allocated to their bills, oldest month first.

    A credit note is a bill with a negative amount; it adds to the customer's fund and counts
    as settled. Within a month bills are paid by service, tariff and period. Months are totalled
    first, so that the order of single bills only matters within a customer's month and a
    customer with very many bills is spread over tasks. Bills without a customer are left out.
    """
    link = link_rows(wh, telecom.LINK_BILLING).where("user_key is not null")
    bills = link.join(latest_bills(wh).select("billing_pk", "sum"), "billing_pk").select(
        "user_key",
        F.col("billing_period_key").alias("billing_period"),
        F.col("service_key").alias("service"),
        F.col("tariff_key").alias("tariff"),
        # Without a month a bill comes first. A plain key lets the join and the window share a shuffle.
        F.coalesce(_month("billing_period_key"), F.lit("0001-01-01").cast("date")).alias("month"),
        F.coalesce(F.col("sum").cast(MONEY_TOTAL), F.lit(0).cast(MONEY_TOTAL)).alias("billed"),
    )
    zero = F.lit(0).cast(MONEY_TOTAL)
    charge, credit = F.greatest("billed", zero), F.greatest(-F.col("billed"), zero)

    payments = sat_rows(wh, telecom.SAT_PAYMENT).groupBy("pay_pk").agg(F.sum("sum").alias("sum"))
    payments = link_rows(wh, telecom.LINK_PAYMENT).where("user_key is not null").join(payments, "pay_pk")
    payments = payments.groupBy("user_key").agg(F.sum("sum").alias("payments"))

    customer = Window.partitionBy("user_key")
    months = bills.groupBy("user_key", "month").agg(F.sum(charge).alias("month_charge"), F.sum(credit).alias("month_credit"))
    months = months.join(payments, "user_key", "left").select(
        "user_key",
        "month",
        "month_charge",
        F.coalesce(F.sum("month_charge").over(customer.orderBy("month").rowsBetween(*_BEFORE)), zero).alias("earlier"),
        F.sum("month_charge").over(customer).alias("charged"),
        (F.coalesce("payments", zero) + F.sum("month_credit").over(customer)).alias("fund"),
    )

    def covered(amount, ahead):
        """What the fund pays of an amount once everything ahead of it is paid."""
        return F.least(amount, F.greatest(F.col("fund") - ahead, zero))

    bills = bills.join(months, ["user_key", "month"])
    within = Window.partitionBy("user_key", "month").orderBy("service", "tariff", "billing_period").rowsBetween(*_BEFORE)
    bills = bills.withColumn("ahead", F.col("earlier") + F.coalesce(F.sum(charge).over(within), zero))
    paid = covered(charge, F.col("ahead")) - credit
    return bills.select(
        F.col("user_key").cast("int").alias("user_id"),
        "billing_period",
        "service",
        "tariff",
        "billed",
        paid.cast(MONEY_TOTAL).alias("paid"),
        (F.col("billed") - paid).cast(MONEY_TOTAL).alias("unpaid"),
        (F.col("month_charge") - covered(F.col("month_charge"), F.col("earlier"))).cast(MONEY_TOTAL).alias("period_unpaid"),
        (F.col("fund") - covered(F.col("charged"), zero)).cast(MONEY_TOTAL).alias("credit_left"),
    )


def billing_retention(bills: DataFrame) -> DataFrame:
    """Customers still billed in each month after their first, by the month of their first bill.

    ``bills`` needs ``user_id`` and ``billing_period``; several bills in a month count once.
    """
    billed = bills.where("user_id is not null").select("user_id", _month("billing_period").alias("month"))
    billed = billed.where("month is not null").distinct()
    first = billed.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = first.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("customers"))
    at_first = F.max(F.when(F.col("months_since") == 0, F.col("customers")))
    return counts.withColumn("cohort_size", at_first.over(Window.partitionBy("cohort_month")))


def address_holders(sessions: DataFrame) -> DataFrame:
    """Who held each IP address from when to when.

    A holding is an unbroken run of one customer's sessions on an address, in order of time
    and, within a second, of customer. Runs are found within each day first and then joined
    across days, so a busy address is spread over tasks by day and only its runs meet.
    Sessions without a customer or an address are left out.
    """
    known = sessions.where("user_id is not null and device_ip_addr is not null")
    known = known.select("device_ip_addr", "user_id", "time_stamp", "device_id", F.to_date("time_stamp").alias("day")).distinct()

    def numbered(rows: DataFrame, name: str, keys: list[str], order: list[str]) -> DataFrame:
        """Rows with the number of their run of one customer."""
        window = Window.partitionBy(*keys).orderBy(*order)
        changed = (~F.col("user_id").eqNullSafe(F.lag("user_id").over(window))).cast("int")
        so_far = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return rows.withColumn("changed", changed).withColumn(name, F.sum("changed").over(so_far)).drop("changed")

    runs = numbered(known, "run", ["device_ip_addr", "day"], ["time_stamp", "user_id"])
    runs = runs.groupBy("device_ip_addr", "day", "run", "user_id", "device_id").agg(
        F.min("time_stamp").alias("first_seen"), F.max("time_stamp").alias("last_seen")
    )
    holdings = numbered(runs, "holding", ["device_ip_addr"], ["day", "run"])
    return (
        holdings.groupBy("device_ip_addr", "user_id", "holding")
        .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.count_distinct("device_id").alias("devices"))
        .drop("holding")
    )


def linked_customers(traffic: DataFrame, payments: DataFrame, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Groups of customers that a shared device, phone or account connects, over any number
    of steps: ``user_id``, ``group_id`` (the group's smallest customer) and ``group_size``.

    Values compare exactly; NULL values and customers link nobody, and customers without a
    link are left out. Each value links its customers to the smallest of them, so a value of
    many customers needs no pairs, and a customer of many values is combined before it is
    shuffled. ``stored`` writes a table and reads it back.
    """
    held = [
        df.select(F.lit(column).alias("kind"), F.col(column).alias("value"), "user_id")
        for df, column in [(traffic, "device_id"), (payments, "phone"), (payments, "account")]
    ]
    held = stored(reduce(DataFrame.unionByName, held).where("value is not null and user_id is not null").distinct())
    shared = held.groupBy("kind", "value").agg(F.min("user_id").alias("b"), F.max("user_id").alias("most")).where("b < most")
    edges = held.join(shared, ["kind", "value"]).select(F.col("user_id").alias("a"), "b")
    linked = components(edges, stored)
    groups = linked.unionByName(linked.select(F.col("component").alias("node"), "component").distinct())
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(F.col("node").alias("user_id"), F.col("component").alias("group_id"), "group_size")
