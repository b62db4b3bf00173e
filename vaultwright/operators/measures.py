"""Per-customer, per-year measures read from the vault.

Each measure is aggregated per parent key first (a map-side partial aggregation, so a
hot key is combined before any shuffle), then joined to its link for the customer and
aggregated again by (billing_year, user_key). ``user_key`` is the customer number as
text; NULL customers form their own group. ``as_of`` limits the vault to loads up to
that year; ``years`` limits the billing years computed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright import telecom
from vaultwright.functions.periods import period_year
from vaultwright.plans.warehouse import Warehouse
from vaultwright.sources.store import PARTITION
from vaultwright.specs import LinkSpec, SatSpec

MONEY_TOTAL = "decimal(20,2)"


def _years(col, years: Iterable[int] | None):
    return F.lit(True) if years is None else col.isin(sorted(set(int(y) for y in years)))


def link_rows(wh: Warehouse, link: LinkSpec, as_of: int | None = None) -> DataFrame:
    """A link's rows to be joined with ``sat_rows``: both have the link's key in 16 bytes, half
    of what its text would take in a shuffle."""
    return wh.link(link, as_of).withColumn(link.pk, F.unhex(link.pk))


def sat_rows(wh: Warehouse, sat: SatSpec, as_of: int | None = None) -> DataFrame:
    """A satellite's rows, to be joined with ``link_rows`` of its parent."""
    return wh.sat(sat, as_of).withColumn(sat.parent_pk, F.unhex(sat.parent_pk))


def payments_by_user_year(wh: Warehouse, years: Iterable[int] | None = None, as_of: int | None = None) -> DataFrame:
    """Every stored payment row, summed by the year of the billing period it pays for."""
    link = link_rows(wh, telecom.LINK_PAYMENT, as_of).select(
        "pay_pk", "user_key", period_year(F.col("billing_period_key")).alias("billing_year")
    ).where(_years(F.col("billing_year"), years))
    per_key = sat_rows(wh, telecom.SAT_PAYMENT, as_of).groupBy("pay_pk").agg(F.sum("sum").alias("_sum"))
    return (
        link.join(per_key, "pay_pk")
        .groupBy("billing_year", "user_key")
        .agg(F.sum("_sum").cast(MONEY_TOTAL).alias("payment_sum"))
    )


def bill_versions(wh: Warehouse, as_of: int | None = None) -> DataFrame:
    """Each bill's amount at every time it was issued, and how many ``versions`` that time had:
    a present amount counts before none, then the larger one. All versions of a bill are in one
    task, so aggregations by ``billing_pk`` need no other shuffle."""
    rows = sat_rows(wh, telecom.SAT_BILLING, as_of).select("billing_pk", "effective_from", "sum").repartition("billing_pk")
    return rows.groupBy("billing_pk", "effective_from").agg(F.max("sum").alias("sum"), F.count(F.lit(1)).alias("versions"))


def latest_bills(wh: Warehouse, as_of: int | None = None) -> DataFrame:
    """The latest version of every bill: greatest ``effective_from``; of versions of equal
    time, which the same load brought, a present amount, then the larger one. One row per
    ``billing_pk`` (see ``link_rows``). Ordering by the time alone lets Spark aggregate by
    hashing; with more columns it would sort the whole satellite."""
    return bill_versions(wh, as_of).groupBy("billing_pk").agg(
        F.max_by("sum", "effective_from").alias("sum"),
        F.max("effective_from").alias("effective_from"),
        F.sum("versions").alias("versions"),
    )


def bills_by_user_year(wh: Warehouse, years: Iterable[int] | None = None, as_of: int | None = None) -> DataFrame:
    """The latest version of every bill, summed by the year of its billing period."""
    link = link_rows(wh, telecom.LINK_BILLING, as_of).select(
        "billing_pk", "user_key", period_year(F.col("billing_period_key")).alias("billing_year")
    ).where(_years(F.col("billing_year"), years))
    latest = latest_bills(wh, as_of).select("billing_pk", "sum")
    return (
        link.join(latest, "billing_pk")
        .groupBy("billing_year", "user_key")
        .agg(F.sum("sum").cast(MONEY_TOTAL).alias("billing_sum"))
    )


def traffic_by_user_year(wh: Warehouse, years: Iterable[int] | None = None, as_of: int | None = None) -> DataFrame:
    """Bytes sent plus received by calendar year of the session. A row with either
    counter NULL adds nothing; a group is NULL only if all its rows are."""
    sat = sat_rows(wh, telecom.SAT_TRAFFIC, as_of)
    if years is not None:
        # A session's load is the year of its time stamp, so whole partitions are skipped.
        sat = sat.where(_years(F.col(PARTITION), years))
    per_key = (
        sat.select(
            "traffic_pk",
            F.year("time_stamp").cast("int").alias("billing_year"),
            (F.col("bytes_sent") + F.col("bytes_received")).alias("_bytes"),
        )
        .where(_years(F.col("billing_year"), years))
        .groupBy("traffic_pk", "billing_year")
        .agg(F.sum("_bytes").alias("_bytes"))
    )
    link = link_rows(wh, telecom.LINK_TRAFFIC, as_of).select("traffic_pk", "user_key")
    return (
        link.join(per_key, "traffic_pk")
        .groupBy("billing_year", "user_key")
        .agg(F.sum("_bytes").cast("long").alias("traffic_amount"))
    )


def issues_by_user_year(wh: Warehouse, years: Iterable[int] | None = None, as_of: int | None = None) -> DataFrame:
    """Stored ticket versions counted by calendar year of opening."""
    sat = sat_rows(wh, telecom.SAT_ISSUE, as_of)
    if years is not None:
        sat = sat.where(_years(F.col(PARTITION), years))
    per_key = (
        sat.select("issue_pk", F.year("start_time").cast("int").alias("billing_year"))
        .where(_years(F.col("billing_year"), years))
        .groupBy("issue_pk", "billing_year")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    link = link_rows(wh, telecom.LINK_ISSUE, as_of).select("issue_pk", "user_key")
    return (
        link.join(per_key, "issue_pk")
        .groupBy("billing_year", "user_key")
        .agg(F.sum("_n").cast("long").alias("issue_cnt"))
    )


def customer_profiles(wh: Warehouse, as_of: int | None = None) -> DataFrame:
    """Every stored master-data profile: each link_mdm row with each of its satellite
    rows (a customer with two versions has two profiles)."""
    link = link_rows(wh, telecom.LINK_MDM, as_of).select(
        "mdm_pk",
        "user_key",
        F.col("legal_type_key").alias("legal_type"),
        F.col("district_key").alias("district"),
        F.col("billing_mode_key").alias("billing_mode"),
    )
    sat = sat_rows(wh, telecom.SAT_MDM, as_of).select("mdm_pk", "is_vip", "registered_at")
    return link.join(sat, "mdm_pk")


def with_user_id(df: DataFrame) -> DataFrame:
    """Swap the text ``user_key`` for the integer ``user_id``."""
    cols = [F.col("user_key").cast("int").alias("user_id") if c == "user_key" else F.col(c) for c in df.columns]
    return df.select(*cols)


def revenue_by_service_month(wh: Warehouse, as_of: int | None = None) -> DataFrame:
    """Latest bill versions per billing month and service: how many bills and their
    total (NULL amounts skipped; NULL if all are). Periods written ``YYYY-M`` and
    ``YYYY-MM`` fall in the same month."""
    link = link_rows(wh, telecom.LINK_BILLING, as_of).select(
        "billing_pk",
        F.to_date(F.col("billing_period_key"), "yyyy-M").alias("month"),
        F.col("service_key").alias("service"),
    )
    latest = latest_bills(wh, as_of).select("billing_pk", "sum")
    return (
        link.join(latest, "billing_pk")
        .groupBy("month", "service")
        .agg(F.count(F.lit(1)).alias("bills"), F.sum("sum").cast(MONEY_TOTAL).alias("billed"))
    )
