"""Audits of the typed feeds: late documents, corrections, shared equipment, tickets.

All of them read conformed feeds and run as grouped aggregations. Where a result needs a
per-group pick (a first value, a distinct count), the rows are first reduced to one row
per (group, value) with a map-side partial aggregation, so a customer or device holding
a third of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultwright.functions.periods import period_year

BILL = ["user_id", "billing_period", "service", "tariff"]


def late_bills(bills: DataFrame) -> DataFrame:
    """Bills issued in a later calendar year than their billing period (exact repeats once)."""
    rows = bills.where(F.col("created_at").isNotNull()).distinct()
    return (
        rows.select(
            period_year(F.col("billing_period")).alias("billing_year"),
            F.year("created_at").cast("int").alias("created_year"),
            "sum",
        )
        .where(F.col("created_year") != F.col("billing_year"))
        .groupBy("billing_year", "created_year")
        .agg(F.count(F.lit(1)).alias("bills"), F.sum("sum").cast("decimal(20,2)").alias("amount"))
    )


def payments_outside_period_year(payments: DataFrame) -> DataFrame:
    """Payments made in another calendar year than the period they pay (exact repeats once)."""
    rows = payments.where(F.col("pay_date").isNotNull()).distinct()
    return (
        rows.select(
            period_year(F.col("billing_period")).alias("billing_year"),
            F.year("pay_date").cast("int").alias("pay_year"),
            "sum",
        )
        .where(F.col("pay_year") != F.col("billing_year"))
        .groupBy("billing_year", "pay_year")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("sum").cast("decimal(20,2)").alias("amount"))
    )


def superseded_bills(bills: DataFrame) -> DataFrame:
    """Bills with two or more distinct (sum, created_at) versions, with the first and
    last amounts."""
    versions = bills.where(F.col("created_at").isNotNull()).select(*BILL, "sum", "created_at").distinct()
    return (
        versions.groupBy(*BILL)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("created_at").alias("first_created"),
            F.max("created_at").alias("last_created"),
            # At equal times a present amount wins, then the smaller (first) or larger (last).
            F.min_by("sum", F.struct("created_at", F.col("sum").isNull(), "sum")).alias("first_sum"),
            F.max_by("sum", F.struct("created_at", F.col("sum").isNotNull(), "sum")).alias("last_sum"),
        )
        .where(F.col("versions") >= 2)
    )


def corrected_payments(payments: DataFrame) -> DataFrame:
    """Payment documents delivered with two or more distinct amounts (NULL is one)."""
    per_amount = payments.groupBy("pay_doc_num", "sum").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_amount.groupBy("pay_doc_num")
        .agg(
            F.sum("_rows").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("amounts"),
            F.min("sum").alias("min_sum"),
            F.max("sum").alias("max_sum"),
        )
        .where(F.col("amounts") >= 2)
    )


def phones_per_user_year(payments: DataFrame) -> DataFrame:
    """Customers paying with two or more phone numbers in one calendar year, with the
    phone of the year's earliest payment (smallest number on a tie)."""
    per_phone = (
        payments.where(F.col("pay_date").isNotNull() & F.col("phone").isNotNull())
        .groupBy("user_id", F.year("pay_date").cast("int").alias("pay_year"), "phone")
        .agg(F.min("pay_date").alias("_first"))
    )
    return (
        per_phone.groupBy("user_id", "pay_year")
        .agg(F.count(F.lit(1)).alias("phones"), F.min(F.struct("_first", "phone")).alias("_pick"))
        .where(F.col("phones") >= 2)
        .select("user_id", "pay_year", "phones", F.col("_pick.phone").alias("first_phone"))
    )


def shared_devices(traffic: DataFrame) -> DataFrame:
    """Devices whose sessions belong to two or more customers."""
    per_user = (
        traffic.where(F.col("user_id").isNotNull())
        .groupBy("device_id", "user_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.min("time_stamp").alias("_first"),
            F.max("time_stamp").alias("_last"),
        )
    )
    return (
        per_user.groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum("_rows").cast("long").alias("records"),
            F.min("_first").alias("first_seen"),
            F.max("_last").alias("last_seen"),
        )
        .where(F.col("users") >= 2)
    )


def issue_resolution_times(issues: DataFrame) -> DataFrame:
    """Tickets per service and opening year, how many are open, and hours to close."""
    hours = F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time")) / F.lit(3_600_000_000.0)
    return (
        issues.distinct()
        .select("service", F.year("start_time").cast("int").alias("open_year"), F.col("end_time"), hours.alias("_hours"))
        .groupBy("service", "open_year")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.count(F.when(F.col("end_time").isNull(), F.lit(1))).alias("still_open"),
            F.avg("_hours").alias("avg_hours"),
            F.max("_hours").alias("max_hours"),
        )
    )


def monthly_active_users(traffic: DataFrame) -> DataFrame:
    """Distinct customers and devices, and records, per calendar month."""
    month = F.trunc(F.to_date("time_stamp"), "month").alias("month")
    return traffic.groupBy(month).agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("device_id").alias("devices"),
        F.count(F.lit(1)).alias("records"),
    )


def top_traffic_users(traffic_by_user_year: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` customers by traffic per year, ties going to the smaller number.

    Spark limits each window group before the shuffle, so each task sends at most
    ``top`` rows per year onward.
    """
    ranked = traffic_by_user_year.where(F.col("user_id").isNotNull() & F.col("traffic_amount").isNotNull())
    order = Window.partitionBy("billing_year").orderBy(F.desc("traffic_amount"), F.asc("user_id"))
    return (
        ranked.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("billing_year", F.col("rank").cast("int"), "user_id", "traffic_amount")
    )
