"""Approximate traffic statistics with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 1%, so a 5% bound holds with a wide margin.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: the rank error is at most 1/ACCURACY of the group size.
PERCENTILE_ACCURACY = 10_000


def approx_monthly_active(traffic: DataFrame) -> DataFrame:
    """Estimated distinct customers and devices per calendar month (HyperLogLog++)."""
    month = F.trunc(F.to_date("time_stamp"), "month").alias("month")
    return traffic.groupBy(month).agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("users"),
        F.approx_count_distinct("device_id", DISTINCT_RSD).cast("double").alias("devices"),
    )


def approx_traffic_quantiles(traffic_by_user_year: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of yearly traffic per customer."""
    values = traffic_by_user_year.where(F.col("user_id").isNotNull() & F.col("traffic_amount").isNotNull())
    q = F.percentile_approx("traffic_amount", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        values.groupBy("billing_year")
        .agg(F.count(F.lit(1)).alias("users"), q.alias("_q"))
        .select(
            "billing_year",
            "users",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )


def approx_top_devices(traffic: DataFrame, share: float = 0.005) -> DataFrame:
    """Devices sending at least ``share`` of a year's records, with their record counts.

    Counts are exact partial aggregates per (year, device); the per-year totals are one
    row per calendar year and are broadcast to the counts.
    """
    per_device = traffic.groupBy(F.year("time_stamp").cast("int").alias("billing_year"), "device_id").agg(
        F.count(F.lit(1)).alias("est_records")
    )
    totals = per_device.groupBy("billing_year").agg(F.sum("est_records").alias("_n"))
    return (
        per_device.join(F.broadcast(totals), "billing_year")
        .where(F.col("est_records") >= F.col("_n") * F.lit(share))
        .select("billing_year", "device_id", "est_records")
    )
