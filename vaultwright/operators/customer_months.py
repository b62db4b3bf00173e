"""Customers month by month: what they owed, how revenue moved and what was known of them.

Months are counted from year 0, so that they subtract and span ranges. The history of a bill
or payment is first reduced to one row per month in which it changed, so a customer with very
many rows is combined before anything is gathered by customer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultwright import telecom
from vaultwright.operators.measures import MONEY_TOTAL, bill_versions, latest_bills, link_rows, sat_rows
from vaultwright.plans.warehouse import Warehouse

_EARLIER = (Window.unboundedPreceding, -1)
_SO_FAR = (Window.unboundedPreceding, Window.currentRow)


def month_number(time: Column) -> Column:
    return F.year(time) * 12 + F.month(time) - 1


def first_day(month: str) -> Column:
    return F.make_date(F.floor(F.col(month) / 12).cast("int"), F.col(month) % 12 + 1, F.lit(1))


def _billed_month() -> Column:
    """The month of a bill; '2014-3' and '2014-03' are one."""
    return month_number(F.to_date("billing_period_key", "yyyy-M"))


def _customer_bills(wh: Warehouse) -> DataFrame:
    link = link_rows(wh, telecom.LINK_BILLING).where("user_key is not null")
    return link.select("billing_pk", "user_key", _billed_month().alias("billed"))


def bill_changes(wh: Warehouse) -> DataFrame:
    """By customer, ``month`` and ``billed`` month: how much the versions issued in that month
    added to the ``charge`` and to the ``credit`` (negative bills) of the customer's bills."""
    versions = bill_versions(wh).groupBy("billing_pk", month_number(F.col("effective_from")).alias("month"))
    versions = versions.agg(F.coalesce(F.max_by("sum", "effective_from"), F.lit(0)).cast(MONEY_TOTAL).alias("sum"))
    zero = F.lit(0).cast(MONEY_TOTAL)
    before = F.lag("sum", 1).over(Window.partitionBy("billing_pk").orderBy("month"))
    versions = versions.withColumn("before", F.coalesce(before, zero))
    charge = F.greatest("sum", zero) - F.greatest("before", zero)
    credit = F.greatest(-F.col("before"), zero) * -1 + F.greatest(-F.col("sum"), zero)
    changes = versions.join(_customer_bills(wh), "billing_pk").groupBy("user_key", "month", "billed")
    return changes.agg(F.sum(charge).cast(MONEY_TOTAL).alias("charge"), F.sum(credit).cast(MONEY_TOTAL).alias("credit"))


def monthly_payments(wh: Warehouse) -> DataFrame:
    """Payments by customer and month: their total ``paid`` and the last day, ``paid_on``."""
    rows = sat_rows(wh, telecom.SAT_PAYMENT).groupBy("pay_pk", month_number(F.col("effective_from")).alias("month"))
    rows = rows.agg(F.sum("sum").alias("paid"), F.max("effective_from").cast("date").alias("paid_on"))
    link = link_rows(wh, telecom.LINK_PAYMENT).where("user_key is not null").select("pay_pk", "user_key")
    rows = rows.join(link, "pay_pk").groupBy("user_key", "month")
    return rows.agg(F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY_TOTAL).alias("paid"), F.max("paid_on").alias("paid_on"))


def _last_month(wh: Warehouse) -> Column:
    """The last month in which a customer's bill or payment took effect."""

    def times(sat, link) -> DataFrame:
        known = link_rows(wh, link).where("user_key is not null")
        return sat_rows(wh, sat).join(known, link.pk, "left_semi").select("effective_from")

    rows = times(telecom.SAT_BILLING, telecom.LINK_BILLING).unionByName(times(telecom.SAT_PAYMENT, telecom.LINK_PAYMENT))
    return rows.agg(month_number(F.max("effective_from"))).scalar()


def receivables_ageing(wh: Warehouse) -> DataFrame:
    """What customers owed at each month's end, by the age of the debt in months.

    At a month's end, payments and credit notes so far settle the bills issued so far, in their
    versions of that time, oldest billed month first. Bills issued ahead have a negative age.
    Bills without a customer are left out. A customer's months stay in one task, at most one
    row for each pair of a month's end and a billed month.
    """
    changes, zero = bill_changes(wh), F.lit(0).cast(MONEY_TOTAL)
    nothing = F.lit(None).cast("int").alias("billed")
    rows = [
        changes.select("user_key", "month", "billed", "charge", zero.alias("fund")),
        changes.select("user_key", "month", nothing, zero.alias("charge"), F.col("credit").alias("fund")),
        monthly_payments(wh).select("user_key", "month", nothing, zero.alias("charge"), F.col("paid").alias("fund")),
    ]
    rows = reduce(DataFrame.unionByName, rows).groupBy("user_key", "billed", "month").agg(F.sum("charge").alias("charge"), F.sum("fund").alias("fund"))

    # Each state of a billed month, and of the fund, lasts until its next change.
    states = Window.partitionBy("user_key", "billed").orderBy("month")
    until = F.coalesce(F.lead("month").over(states) - 1, F.col("last"))
    # A state becomes a row for each month it lasts, so partitions that are small here are not
    # to be merged: a given number keeps them apart, and what they become fits in memory.
    partitions = 2 * int(wh.spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(partitions, "user_key").withColumn("last", _last_month(wh)).select(
        "user_key",
        "billed",
        F.sum("charge").over(states.rowsBetween(*_SO_FAR)).alias("charge"),
        F.sum("fund").over(states.rowsBetween(*_SO_FAR)).alias("fund"),
        F.sequence("month", until).alias("months"),
    )
    rows = rows.select("user_key", "billed", "charge", "fund", F.explode("months").alias("month"))

    # The fund's row has no billed month and so comes first.
    oldest_first = Window.partitionBy("user_key", "month").orderBy(F.col("billed").asc_nulls_first())
    fund = F.sum("fund").over(oldest_first.rowsBetween(*_SO_FAR))
    ahead = F.coalesce(F.sum("charge").over(oldest_first.rowsBetween(*_EARLIER)), zero)
    rows = rows.withColumn("unpaid", F.col("charge") - F.least("charge", F.greatest(fund - ahead, zero))).where("unpaid > 0")
    ages = rows.groupBy("month", (F.col("month") - F.col("billed")).alias("age_months"))
    ages = ages.agg(F.count("*").alias("customers"), F.sum("unpaid").cast(MONEY_TOTAL).alias("unpaid"))
    return ages.select(F.last_day(first_day("month")).alias("month_end"), "age_months", "customers", "unpaid")


def revenue_movements(wh: Warehouse) -> DataFrame:
    """Why billed revenue changed from one month to the next.

    A customer billed in a month or the one before is 'new', 'returned' (after a month or more
    without a bill), 'lost' (no bill this month), or pays more ('up'), less ('down') or the
    'same'. A bill counts whatever its amount; NULL amounts are 0. Bills without a customer are
    left out. The changes of a month add up to the change in total revenue.
    """
    revenue = latest_bills(wh).select("billing_pk", "sum").join(_customer_bills(wh), "billing_pk").groupBy("user_key", "billed")
    revenue = revenue.agg(F.coalesce(F.sum("sum"), F.lit(0)).cast(MONEY_TOTAL).alias("revenue"))
    history = Window.partitionBy("user_key").orderBy("billed")
    revenue = revenue.select(
        "billed", "revenue", F.lag("billed").over(history).alias("last"), F.lag("revenue").over(history).alias("before"), F.lead("billed").over(history).alias("next")
    )
    change = F.col("revenue") - F.when(F.col("last") == F.col("billed") - 1, F.col("before")).otherwise(0)
    kept = (
        F.when(F.col("last").isNull(), "new")
        .when(F.col("last") < F.col("billed") - 1, "returned")
        .when(change > 0, "up")
        .when(change < 0, "down")
        .otherwise("same")
    )
    here = F.struct(F.col("billed").alias("number"), kept.alias("movement"), change.cast(MONEY_TOTAL).alias("change"))
    gone = F.struct((F.col("billed") + 1).alias("number"), F.lit("lost").alias("movement"), (-F.col("revenue")).cast(MONEY_TOTAL).alias("change"))
    leaves = F.coalesce(F.col("next") > F.col("billed") + 1, F.lit(True))
    rows = revenue.select(F.inline(F.when(leaves, F.array(here, gone)).otherwise(F.array(here))))
    rows = rows.groupBy("number", "movement").agg(F.count("*").alias("customers"), F.sum("change").cast(MONEY_TOTAL).alias("change"))
    # Nobody is lost in the month after the last billed one. Only a few rows per month are left here.
    last = F.max(F.when(F.col("movement") != "lost", F.col("number"))).over(Window.partitionBy())
    return rows.withColumn("last", last).where("number <= last").select(first_day("number").alias("month"), "movement", "customers", "change")


def customer_month_features(wh: Warehouse) -> DataFrame:
    """Each customer at every month's end, from their first billed month to anyone's last.

    Only what had taken effect by then counts, so that models learn from what would have been
    known; ``billed_next``, whether the customer has a bill for the next month, is the label and
    is NULL in the last month. Every measure is totalled per customer and month before they
    meet; rows without a customer are left out.
    """
    bills = _customer_bills(wh)
    months = bills.select("user_key", F.col("billed").alias("month"), F.lit(True).alias("billed")).distinct()
    last = bills.agg(F.max("billed")).scalar()
    spans = months.groupBy("user_key").agg(F.min("month").alias("first")).withColumn("last", last)
    spans = spans.select("user_key", F.explode(F.sequence("first", "last")).alias("month")).withColumn("wanted", F.lit(True))

    def per_customer(rows: DataFrame, link, total: str) -> DataFrame:
        known = link_rows(wh, link).where("user_key is not null").select(link.pk, "user_key")
        return rows.join(known, link.pk).groupBy("user_key", "month").agg(F.sum(total).alias(total))

    sessions = sat_rows(wh, telecom.SAT_TRAFFIC).groupBy("traffic_pk", month_number(F.col("effective_from")).alias("month"))
    sessions = sessions.agg(F.sum(F.col("bytes_sent") + F.col("bytes_received")).alias("bytes"))
    opened = F.struct(month_number(F.col("effective_from")).alias("month"), F.lit(1).alias("tickets"))
    closed = F.struct(month_number(F.greatest("effective_from", "end_time")).alias("month"), F.lit(-1).alias("tickets"))
    tickets = sat_rows(wh, telecom.SAT_ISSUE).select("issue_pk", F.inline(F.when(F.col("end_time").isNull(), F.array(opened)).otherwise(F.array(opened, closed))))
    tickets = tickets.groupBy("issue_pk", "month").agg(F.sum("tickets").alias("tickets"))
    facts = [
        spans,
        months,
        bill_changes(wh).select("user_key", "month", (F.col("charge") - F.col("credit")).alias("owed"), F.col("billed").alias("latest")),
        monthly_payments(wh).select("user_key", "month", (-F.col("paid")).alias("owed"), "paid_on"),
        per_customer(sessions, telecom.LINK_TRAFFIC, "bytes"),
        per_customer(tickets, telecom.LINK_ISSUE, "tickets"),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts).groupBy("user_key", "month").agg(
        *[F.max(c).alias(c) for c in ("wanted", "billed", "latest", "paid_on")], *[F.sum(c).alias(c) for c in ("owed", "bytes", "tickets")]
    )
    customer = Window.partitionBy("user_key").orderBy("month")
    so_far, year = customer.rowsBetween(*_SO_FAR), customer.rangeBetween(-11, 0)
    zero = F.lit(0)
    # Within a customer's span every month has a row, so the next row is the next month.
    has_next = F.when(F.lead("wanted").over(customer), F.coalesce(F.lead("billed").over(customer), F.lit(False)))
    rows = rows.select(
        F.col("user_key").cast("int").alias("user_id"),
        first_day("month").alias("month"),
        F.coalesce(F.sum("owed").over(so_far), zero).cast(MONEY_TOTAL).alias("balance"),
        (F.col("month") - F.max("latest").over(so_far)).alias("months_since_billed"),
        F.date_diff(F.last_day(first_day("month")), F.max("paid_on").over(so_far)).alias("days_since_payment"),
        F.coalesce("bytes", zero).cast("long").alias("traffic"),
        F.coalesce(F.sum("bytes").over(year), zero).cast("long").alias("traffic_year"),
        F.coalesce(F.sum("tickets").over(so_far), zero).cast("long").alias("tickets_open"),
        has_next.alias("billed_next"),
        "wanted",
    )
    return rows.where("wanted").drop("wanted")
