"""How raw feed totals become the totals of the yearly report.

Every amount of a feed ends in one place: its row is dated outside the loaded years, it is
merged (a repeat, or a bill that a later version replaced), it belongs to a customer that the
report leaves out, or it is reported, once for each profile of the customer.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwright import telecom
from vaultwright.functions.periods import period_year
from vaultwright.operators import measures
from vaultwright.plans.warehouse import Warehouse

AMOUNT = "decimal(24,2)"


def _amounts() -> dict[str, tuple[Column, Column]]:
    """The report year and the amount of a typed row, per feed."""
    period = period_year(F.col("billing_period"))
    return {
        "payment": (period, F.col("sum")),
        "billing": (period, F.col("sum")),
        "traffic": (F.year("time_stamp").cast("int"), F.col("bytes_sent") + F.col("bytes_received")),
        "issue": (F.year("start_time").cast("int"), F.lit(1)),
    }


def _total(amount: Column | str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(AMOUNT)


def feed_totals(sources: Mapping[str, DataFrame], loaded_years: Mapping[str, Iterable[int]]) -> DataFrame:
    """Per measure and report year, all that a raw feed delivers (``feed_total``) and what of
    it no load takes, by the date of its row (``not_loaded``)."""

    def totals(name: str, year: Column, amount: Column) -> DataFrame:
        feed = telecom.FEEDS[name]
        loaded = F.coalesce(F.year(feed.year_column).isin(sorted(loaded_years[name])), F.lit(False))
        rows = feed.conform(sources[name]).select(year.alias("billing_year"), amount.cast(AMOUNT).alias("amount"), loaded.alias("loaded"))
        found = rows.groupBy("billing_year").agg(_total("amount").alias("feed_total"), _total(F.when(~F.col("loaded"), F.col("amount"))).alias("not_loaded"))
        return found.select(F.lit(name).alias("measure"), "*")

    return reduce(DataFrame.unionByName, [totals(name, *columns) for name, columns in _amounts().items()])


def report_totals(wh: Warehouse) -> DataFrame:
    """Per measure and report year, what the vault stores and what of it the report leaves
    out or repeats."""
    bills = measures.bills_by_user_year(wh)
    stored = {
        "payment": measures.payments_by_user_year(wh),
        "billing": bills,
        "traffic": measures.traffic_by_user_year(wh),
        "issue": measures.issues_by_user_year(wh),
    }
    amounts = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("measure"), "billing_year", "user_key", F.col(df.columns[-1]).cast(AMOUNT).alias("amount")) for name, df in stored.items()],
    )
    billed = bills.where("user_key is not null").select("billing_year", "user_key", F.lit(True).alias("billed"))
    profiles = measures.customer_profiles(wh).where("user_key is not null").groupBy("user_key").agg(F.count("*").alias("profiles"))
    rows = amounts.join(billed, ["billing_year", "user_key"], "left").join(profiles, "user_key", "left")
    unbilled = F.col("user_key").isNotNull() & F.col("billed").isNull()
    n = F.when(~unbilled, F.coalesce("profiles", F.lit(0)))
    return rows.groupBy("measure", "billing_year").agg(
        _total("amount").alias("stored"),
        _total(F.when(unbilled, F.col("amount"))).alias("unbilled"),
        _total(F.when(n == 0, F.col("amount"))).alias("no_profile"),
        _total(F.when(n > 1, F.col("amount") * (n - 1))).alias("extra"),
    )


def feed_report_bridge(wh: Warehouse, sources: Mapping[str, DataFrame], loaded_years: Mapping[str, Iterable[int]]) -> DataFrame:
    """One row per measure and report year of the feeds: ``feed_total`` less ``not_loaded``
    and ``merged`` is ``stored``; less ``unbilled`` (customers without a bill that year) and
    ``no_profile`` (customers without master data, or no customer), plus ``extra`` (repeated
    for customers with several profiles), it is ``report_total``. NULL amounts count 0."""
    rows = feed_totals(sources, loaded_years).join(report_totals(wh), ["measure", "billing_year"], "left")
    zero = F.lit(0).cast(AMOUNT)
    parts = {name: F.coalesce(name, zero) for name in ("stored", "unbilled", "no_profile", "extra")}
    return rows.withColumns(parts).select(
        "measure", "billing_year", "feed_total", "not_loaded",
        (F.col("feed_total") - F.col("not_loaded") - F.col("stored")).cast(AMOUNT).alias("merged"),
        "stored", "unbilled", "no_profile", "extra",
        (F.col("stored") - F.col("unbilled") - F.col("no_profile") + F.col("extra")).cast(AMOUNT).alias("report_total"),
    )
