"""The yearly segment report.

For billing year Y: customers with a bill for a period of Y, their payments, traffic and
tickets of Y (0 when absent; the bill total keeps a NULL), multiplied out over every
stored profile of the customer, and totalled by segment. Activity without a bill that
year and billed customers without a profile drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.operators.measures import (
    MONEY_TOTAL,
    bills_by_user_year,
    customer_profiles,
    issues_by_user_year,
    payments_by_user_year,
    traffic_by_user_year,
)
from vaultwright.plans.warehouse import Warehouse

SEGMENT = ["billing_year", "legal_type", "district", "billing_mode", "registration_year", "is_vip"]
MEASURES = ["payment_sum", "billing_sum", "issue_cnt", "traffic_amount"]


def yearly_report(wh: Warehouse, year: int, as_of: int | None = None) -> DataFrame:
    """Report rows of billing ``year``; ``as_of`` shows the report as it stood when only
    the loads up to that year had run."""
    return yearly_reports(wh, [year], as_of)


def yearly_reports(wh: Warehouse, years: list[int], as_of: int | None = None) -> DataFrame:
    """Report rows of several billing years in one pass (each year as ``yearly_report``)."""
    years = sorted(set(int(y) for y in years))
    keys = ["billing_year", "user_key"]
    billed = bills_by_user_year(wh, years, as_of).where(F.col("user_key").isNotNull())
    activity = (
        billed.join(payments_by_user_year(wh, years, as_of), keys, "left")
        .join(traffic_by_user_year(wh, years, as_of), keys, "left")
        .join(issues_by_user_year(wh, years, as_of), keys, "left")
    )
    rows = activity.join(customer_profiles(wh, as_of), "user_key").select(
        "billing_year",
        "legal_type",
        "district",
        "billing_mode",
        F.year("registered_at").cast("int").alias("registration_year"),
        "is_vip",
        F.coalesce("payment_sum", F.lit(0).cast(MONEY_TOTAL)).alias("payment_sum"),
        "billing_sum",
        F.coalesce("issue_cnt", F.lit(0).cast("long")).alias("issue_cnt"),
        F.coalesce("traffic_amount", F.lit(0).cast("long")).alias("traffic_amount"),
    )
    return rows.groupBy(*SEGMENT).agg(
        F.sum("payment_sum").cast(MONEY_TOTAL).alias("payment_sum"),
        F.sum("billing_sum").cast(MONEY_TOTAL).alias("billing_sum"),
        F.sum("issue_cnt").cast("long").alias("issue_cnt"),
        F.sum("traffic_amount").cast("long").alias("traffic_amount"),
    )
