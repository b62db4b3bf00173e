"""Ready-to-run jobs over a folder of raw feeds.

Every function takes ``(spark, folder)``: the folder holds the five raw feeds as
``<source table>.parquet``. Jobs that read the vault or the mart build them first, once
per folder and version of this code, under the warehouse root (see ``warehouse_root``);
later jobs on the same folder find the finished units in the ledger and reuse them.

Year-parameterised jobs use the defaults below; the underlying operators take any year.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Mapping
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwright import telecom, trade
from vaultwright.operators import approx, audits, bridge, conform, customer_months, customers, measures, vault_views
from vaultwright.operators import report as report_ops
from vaultwright.operators.measures import with_user_id
from vaultwright.operators.validation import validate_feeds as validate
from vaultwright.plans import load
from vaultwright.plans import mart as mart_jobs
from vaultwright.plans.warehouse import Warehouse
from vaultwright.session import apply_settings
from vaultwright.sources.feeds import read_feed, read_feeds
from vaultwright.sources.store import PARTITION, files_version, stored
from vaultwright.specs import FeedSpec, HubSpec, SatSpec

# The yearly schedule: master data from 2010, the other feeds from 2013, through 2017.
VAULT_YEARS = {
    "mdm": list(range(2010, 2018)),
    "billing": list(range(2013, 2018)),
    "payment": list(range(2013, 2018)),
    "traffic": list(range(2013, 2018)),
    "issue": list(range(2013, 2018)),
}
MART_YEARS = list(range(2012, 2018))
# Defaults of the year-parameterised jobs.
LOAD_YEAR = 2015
REPORT_YEAR = 2015
AS_OF_YEAR = 2015

_ready: set[tuple[int, str]] = set()


def warehouse_root(spark: SparkSession) -> str:
    """Where the jobs keep their warehouses: the ``spark.vaultwright.warehouse.root``
    setting, else a folder in the checkpoint directory (both shared by all executors)."""
    root = spark.conf.get("spark.vaultwright.warehouse.root", None)
    if root:
        return root.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise RuntimeError("set spark.checkpoint.dir or spark.vaultwright.warehouse.root to a shared folder")
    return f"{shared.rstrip('/')}/vaultwright"


@functools.cache
def code_fingerprint() -> str:
    """A digest of this library's source, so a warehouse built by other code is never
    mistaken for a finished one."""
    h = hashlib.sha256()
    package = Path(__file__).resolve().parent.parent
    for path in sorted(package.rglob("*")):
        if path.suffix == ".py":
            h.update(path.relative_to(package).as_posix().encode())
            h.update(path.read_bytes())
    return h.hexdigest()[:12]


def warehouse_for(spark: SparkSession, folder: str, feeds: Mapping[str, FeedSpec] = telecom.FEEDS) -> Warehouse:
    """The warehouse that holds the vault and mart built by this code from the ``feeds`` that
    ``folder`` now has; a replaced or added feed file leads to a new one."""
    apply_settings(spark)
    tables = "|".join(sorted(spec.source_table for spec in feeds.values()))
    state = files_version(spark, folder, rf"/({tables})[.]parquet")
    name = hashlib.sha256(f"{folder.rstrip('/')}|{tables}|{state}|{code_fingerprint()}".encode()).hexdigest()[:16]
    return Warehouse(spark, f"{warehouse_root(spark)}/wh-{name}", feeds)


def feed(spark: SparkSession, folder: str, spec) -> DataFrame:
    """One raw feed of ``folder``, read under the warehouse settings (strict casts)."""
    apply_settings(spark)
    return read_feed(spark, spec, f"{folder.rstrip('/')}/{spec.source_table}.parquet")


def vault(spark: SparkSession, folder: str) -> Warehouse:
    """The vault built from ``folder`` over the yearly schedule, built on first use."""
    wh = warehouse_for(spark, folder)
    key = (id(spark), wh.root)
    if key not in _ready:
        load.backfill(wh, read_feeds(spark, telecom.FEEDS, folder), VAULT_YEARS)
        _ready.add(key)
    return wh


def mart(spark: SparkSession, folder: str, years: list[int] | None = None) -> Warehouse:
    """The vault plus the mart for ``years`` (all report years by default), built in order."""
    wh = vault(spark, folder)
    mart_jobs.backfill_mart(wh, years if years is not None else MART_YEARS)
    return wh


# ---------------------------------------------------------------- typing and staging


def conform_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw bill typed: amounts as money (halves away from zero), issue times as timestamps."""
    return conform.conform_billing(feed(spark, folder, telecom.BILLING))


def conform_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw payment typed: payment days as dates, any time part dropped."""
    return conform.conform_payment(feed(spark, folder, telecom.PAYMENT))


def conform_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw session typed: epoch milliseconds as whole-second UTC times."""
    return conform.conform_traffic(feed(spark, folder, telecom.TRAFFIC))


def conform_issue(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw ticket typed: text customer numbers as integers."""
    return conform.conform_issue(feed(spark, folder, telecom.ISSUE))


def conform_mdm(spark: SparkSession, folder: str) -> DataFrame:
    """Customer master data in the typed store's column order."""
    return conform.conform_mdm(feed(spark, folder, telecom.MDM))


def ods_mdm_year(spark: SparkSession, folder: str, year: int = LOAD_YEAR) -> DataFrame:
    """Replace one registration year of the typed master-data store; return that year."""
    wh = warehouse_for(spark, folder)
    load.stage_feed(wh, telecom.MDM, feed(spark, folder, telecom.MDM), [year])
    return wh.ods(telecom.MDM).where(F.col(PARTITION) == year)


def _hash_stage(spark: SparkSession, folder: str, spec, year: int) -> DataFrame:
    wh = warehouse_for(spark, folder)
    load.stage_feed(wh, spec, feed(spark, folder, spec), [year])
    return wh.hashed(spec).where(F.col(PARTITION) == year).drop(PARTITION)


def hash_stage_payment(spark: SparkSession, folder: str, year: int = LOAD_YEAR) -> DataFrame:
    """One year of typed payments with hub keys, link key, fingerprints and load metadata."""
    return _hash_stage(spark, folder, telecom.PAYMENT, year)


def hash_stage_issue(spark: SparkSession, folder: str, year: int = LOAD_YEAR) -> DataFrame:
    """One year of typed tickets with user and service keys, the issue link key and fingerprint."""
    return _hash_stage(spark, folder, telecom.ISSUE, year)


def hash_stage_billing(spark: SparkSession, folder: str, year: int = LOAD_YEAR) -> DataFrame:
    """One year of typed bills with hub keys, the bill link key and the amount fingerprint."""
    return _hash_stage(spark, folder, telecom.BILLING, year)


def hash_stage_traffic(spark: SparkSession, folder: str, year: int = LOAD_YEAR) -> DataFrame:
    """One year of typed sessions with user and device keys, link key and fingerprints."""
    return _hash_stage(spark, folder, telecom.TRAFFIC, year)


def hash_stage_mdm(spark: SparkSession, folder: str, year: int = LOAD_YEAR) -> DataFrame:
    """One registration year of master data with its four hub keys, link key and fingerprint."""
    return _hash_stage(spark, folder, telecom.MDM, year)


def customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored customer profile (a link_mdm row with one of its versions), as the
    yearly report attaches them."""
    return measures.customer_profiles(vault(spark, folder)).select(
        F.col("user_key").cast("int").alias("user_id"), "legal_type", "district", "billing_mode", "is_vip",
        "registered_at", F.year("registered_at").cast("int").alias("registration_year"),
    )


# ---------------------------------------------------------------- vault tables

# Business column names of hub keys where they differ from the hub name.
_BUSINESS_NAMES = {"user": "user_id", "device": "device_id"}


def _business_name(hub: HubSpec) -> str:
    return _BUSINESS_NAMES.get(hub.name, hub.name)


def _business(hub: HubSpec):
    """The hub key under its business name; customer numbers as integers."""
    key = F.col(hub.key).cast("int") if hub.name == "user" else F.col(hub.key)
    return key.alias(_business_name(hub))


def sat_with_keys(wh: Warehouse, sat: SatSpec, year: int | None = None, as_of: int | None = None) -> DataFrame:
    """Satellite rows with their parent's business values: all, those of load ``year``, or
    those of the loads up to ``as_of``."""
    parent = sat.parent
    if isinstance(parent, HubSpec):
        keys = wh.hub(parent).select(parent.pk, _business(parent))
        business = [_business_name(parent)]
    else:
        keys = wh.link(parent).select(parent.pk, *[_business(h) for h in parent.hubs])
        business = [_business_name(h) for h in parent.hubs]
    rows = wh.sat(sat, as_of)
    if year is not None:
        rows = rows.where(F.col(PARTITION) == year)
    return rows.join(keys, sat.parent_pk).select(
        sat.parent_pk, *business, *sat.attributes, "effective_from", "load_date", sat.hashdiff, "record_source"
    )


def _hub(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        spec = next(h for h in telecom.HUBS if h.name == name)
        return vault(spark, folder).hub(spec)

    job.__name__ = f"hub_{name}"
    job.__doc__ = f"Every {name.replace('_', ' ')} key ever loaded, once, with the load that first brought it."
    return job


def _link(spec):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return vault(spark, folder).link(spec)

    job.__name__ = spec.table
    job.__doc__ = f"Every distinct {spec.name} key combination ever loaded, once, with its first load."
    return job


def _sat(spec: SatSpec):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return sat_with_keys(vault(spark, folder), spec)

    job.__name__ = spec.table
    job.__doc__ = f"All stored versions of {spec.table}, with the parent's business values."
    return job


hub_user = _hub("user")
hub_billing_period = _hub("billing_period")
hub_service = _hub("service")
hub_tariff = _hub("tariff")
hub_legal_type = _hub("legal_type")
hub_district = _hub("district")
hub_billing_mode = _hub("billing_mode")
hub_pay_doc_type = _hub("pay_doc_type")
hub_account = _hub("account")
hub_device = _hub("device")

link_billing = _link(telecom.LINK_BILLING)
link_payment = _link(telecom.LINK_PAYMENT)
link_traffic = _link(telecom.LINK_TRAFFIC)
link_issue = _link(telecom.LINK_ISSUE)
link_mdm = _link(telecom.LINK_MDM)

sat_billing_details = _sat(telecom.SAT_BILLING)
sat_payment_details = _sat(telecom.SAT_PAYMENT)
sat_user_details = _sat(telecom.SAT_USER)
sat_traffic_details = _sat(telecom.SAT_TRAFFIC)
sat_device_details = _sat(telecom.SAT_DEVICE)
sat_issue_details = _sat(telecom.SAT_ISSUE)
sat_mdm_details = _sat(telecom.SAT_MDM)


def satellite_as_of(spark: SparkSession, folder: str, sat: SatSpec = telecom.SAT_USER, cutoff: int = AS_OF_YEAR) -> DataFrame:
    """Any satellite as it stood after the loads up to ``cutoff``; ``latest`` is 'Y' for all
    rows that their parent's newest load until then stored, else 'N'."""
    rows = sat_with_keys(vault(spark, folder), sat, as_of=cutoff)
    newest = rows.groupBy(sat.parent_pk).agg(F.max("load_date").alias("newest"))
    latest = F.when(F.col("load_date") == F.col("newest"), "Y").otherwise("N")
    return rows.join(newest, sat.parent_pk).select(*rows.columns, latest.alias("latest"))


def _load_year(spec, sat: SatSpec, year: int):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        wh = vault(spark, folder)
        load.load_feed(wh, spec, feed(spark, folder, spec), year)
        return sat_with_keys(wh, sat, year)

    job.__name__ = f"load_{spec.name}_year"
    job.__doc__ = (
        f"Load year {year} of the {spec.name} feed (after the earlier years) and return the rows "
        f"it adds to {sat.table}. Running it again changes no table."
    )
    return job


load_billing_year = _load_year(telecom.BILLING, telecom.SAT_BILLING, LOAD_YEAR)
load_payment_year = _load_year(telecom.PAYMENT, telecom.SAT_PAYMENT, LOAD_YEAR)
load_traffic_year = _load_year(telecom.TRAFFIC, telecom.SAT_TRAFFIC, LOAD_YEAR)
load_issue_year = _load_year(telecom.ISSUE, telecom.SAT_ISSUE, LOAD_YEAR)
load_mdm_year = _load_year(telecom.MDM, telecom.SAT_MDM, LOAD_YEAR)


def table_counts(wh: Warehouse) -> DataFrame:
    """Row count of every hub, link and satellite."""
    parts = [wh.hub(h).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(h.table).alias("table_name"), "row_count") for h in telecom.HUBS]
    parts += [wh.link(x).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(x.table).alias("table_name"), "row_count") for x in telecom.LINKS]
    parts += [wh.sat(s).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(s.table).alias("table_name"), "row_count") for s in telecom.SATELLITES]
    return reduce(DataFrame.unionByName, parts)


def backfill_vault(spark: SparkSession, folder: str) -> DataFrame:
    """Build the whole vault from the five raw feeds over the yearly schedule; return
    each vault table's row count."""
    return table_counts(vault(spark, folder))


def trade_vault(spark: SparkSession, folder: str) -> DataFrame:
    """Load the orders and order lines of a trading business into a vault of their own, every
    year that they have; return the rows that each year added to each table."""
    wh = warehouse_for(spark, folder, trade.FEEDS)
    feeds = read_feeds(spark, trade.FEEDS, folder)
    load.backfill(wh, feeds, {name: load.years_present(feeds[name], spec) for name, spec in trade.FEEDS.items()})
    return vault_views.vault_load_audit(wh).withColumnRenamed("rows", "row_count")


# ---------------------------------------------------------------- report and mart


def payments_by_user_year(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored payment summed per customer and year of the billing period it pays."""
    return with_user_id(measures.payments_by_user_year(vault(spark, folder)))


def bills_by_user_year(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every bill summed per customer and year of its billing period."""
    return with_user_id(measures.bills_by_user_year(vault(spark, folder)))


def revenue_by_service_month(spark: SparkSession, folder: str) -> DataFrame:
    """Bills and billed amount per billing month and service, from the latest versions."""
    return measures.revenue_by_service_month(vault(spark, folder))


def traffic_by_user_year(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes sent plus received per customer and calendar year of the session."""
    return with_user_id(measures.traffic_by_user_year(vault(spark, folder)))


def issues_by_user_year(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ticket versions counted per customer and calendar year of opening."""
    return with_user_id(measures.issues_by_user_year(vault(spark, folder)))


def yearly_report(spark: SparkSession, folder: str, year: int = REPORT_YEAR) -> DataFrame:
    """The segment report of one billing year: billed customers' payments, bills, tickets and traffic."""
    return report_ops.yearly_report(vault(spark, folder), year)


def yearly_report_as_of(spark: SparkSession, folder: str, year: int = REPORT_YEAR, cutoff: int = AS_OF_YEAR) -> DataFrame:
    """The report of ``year`` as it stood when only the loads up to ``cutoff`` had run.

    The vault is insert-only and every load sees only earlier loads, so its state after
    the loads up to ``cutoff`` is exactly its rows with load dates up to ``cutoff``."""
    return report_ops.yearly_report(vault(spark, folder), year, as_of=cutoff)


def build_mart_year(spark: SparkSession, folder: str, year: int = REPORT_YEAR) -> DataFrame:
    """Build report year ``year`` of the mart (after the earlier years) and return its facts."""
    wh = mart(spark, folder, [y for y in MART_YEARS if y < year])
    mart_jobs.build_mart_year(wh, year)
    return mart_jobs.facts(wh).where(F.col(mart_jobs.REPORT_YEAR) == year).drop(mart_jobs.REPORT_YEAR)


def backfill_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build every report year of the mart in order; return the facts with values."""
    return mart_jobs.resolved_facts(mart(spark, folder))


def _dimension(column: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return mart_jobs.dimension(mart(spark, folder), column)

    job.__name__ = f"dim_{column}"
    job.__doc__ = f"Surrogate ids of every {column.replace('_', ' ')} value that reached the report."
    return job


dim_billing_year = _dimension("billing_year")
dim_legal_type = _dimension("legal_type")
dim_district = _dimension("district")
dim_billing_mode = _dimension("billing_mode")
dim_registration_year = _dimension("registration_year")


def report_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per report year: report and fact row counts and totals, and the rows lost to a
    missing segment value."""
    wh = mart(spark, folder)
    reports = report_ops.yearly_reports(wh, MART_YEARS).groupBy("billing_year").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.sum("billing_sum").cast("decimal(20,2)").alias("report_billing_sum"),
        F.sum("traffic_amount").cast("long").alias("report_traffic"),
    )
    stored = mart_jobs.facts(wh).groupBy(F.col(mart_jobs.REPORT_YEAR).alias("billing_year")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("billing_sum").cast("decimal(20,2)").alias("fact_billing_sum"),
        F.sum("traffic_amount").cast("long").alias("fact_traffic"),
    )
    joined = reports.join(stored, "billing_year", "left")
    fact_rows = F.coalesce("fact_rows", F.lit(0).cast("long"))
    return joined.select(
        "billing_year",
        "report_rows",
        fact_rows.alias("fact_rows"),
        (F.col("report_rows") - fact_rows).alias("lost_rows"),
        "report_billing_sum",
        "fact_billing_sum",
        "report_traffic",
        "fact_traffic",
    )


# ---------------------------------------------------------------- vault views


def current_user_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's phones stored by the customer's latest phone load."""
    return vault_views.current_user_phones(vault(spark, folder))


def current_device_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's addresses stored by the device's latest address load."""
    return vault_views.current_device_addresses(vault(spark, folder))


def latest_bill_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every bill with its current amount, when it took effect and how many versions it had."""
    return vault_views.latest_bill_versions(vault(spark, folder))


def users_with_multiple_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with two or more stored profiles, whom the report counts once per profile."""
    return vault_views.users_with_multiple_profiles(vault(spark, folder))


def billing_payment_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Billed, paid and outstanding amounts per customer and billing year."""
    return vault_views.billing_payment_balance(vault(spark, folder))


def unbilled_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Customer activity the report drops because the customer has no bill that year."""
    return vault_views.unbilled_activity(vault(spark, folder))


def billed_users_without_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Billed customers the report drops because no profile of theirs is stored."""
    return vault_views.billed_users_without_profile(vault(spark, folder))


def vault_orphan_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per link and satellite: rows whose hub or parent key is missing, and repeated link keys."""
    return vault_views.vault_orphan_check(vault(spark, folder))


def vault_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each yearly load added to every vault table, to watch load volumes."""
    return vault_views.vault_load_audit(vault(spark, folder))


def device_address_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Devices that stored two or more addresses within a calendar year."""
    return vault_views.device_address_changes(vault(spark, folder))


def payment_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's payments allocated to their bills, oldest first, and what stays unpaid."""
    return customers.payment_allocation(vault(spark, folder))


def receivables_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """What customers owed at each month's end and how old the debt was, for provisions."""
    return customer_months.receivables_ageing(vault(spark, folder))


def revenue_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's change in billed revenue by new, returning, growing, shrinking and lost customers."""
    return customer_months.revenue_movements(vault(spark, folder))


def customer_month_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer at every month's end by what was known then, to train churn and credit models."""
    return customer_months.customer_month_features(vault(spark, folder))


def top_traffic_users(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the most traffic per year."""
    return audits.top_traffic_users(with_user_id(measures.traffic_by_user_year(vault(spark, folder))))


def approx_traffic_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of yearly traffic per customer (1e-4 rank error)."""
    return approx.approx_traffic_quantiles(with_user_id(measures.traffic_by_user_year(vault(spark, folder))))


# ---------------------------------------------------------------- feed audits


def late_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Bills issued in a later calendar year than their billing period, which loads see a year late."""
    return audits.late_bills(conform_billing(spark, folder))


def payments_outside_period_year(spark: SparkSession, folder: str) -> DataFrame:
    """Payments made in another calendar year than the period they pay."""
    return audits.payments_outside_period_year(conform_payment(spark, folder))


def superseded_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Re-issued bills with their first and last amounts, to audit billing corrections."""
    return audits.superseded_bills(conform_billing(spark, folder))


def corrected_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment documents delivered more than once with different amounts."""
    return audits.corrected_payments(conform_payment(spark, folder))


def phones_per_user_year(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who paid with two or more phone numbers within one calendar year."""
    return audits.phones_per_user_year(conform_payment(spark, folder))


def shared_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices whose sessions belong to more than one customer."""
    return audits.shared_devices(conform_traffic(spark, folder))


def issue_resolution_times(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets per service and year, how many stay open and how long closed ones took."""
    return audits.issue_resolution_times(conform_issue(spark, folder))


def monthly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers and devices, and records, per calendar month of traffic."""
    return audits.monthly_active_users(conform_traffic(spark, folder))


def linked_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of customers that shared devices, phones or accounts connect, such as households
    and debtors who return as new customers."""
    work = f"{warehouse_root(spark)}/work"
    traffic, payments = feed(spark, folder, telecom.TRAFFIC), feed(spark, folder, telecom.PAYMENT)
    return customers.linked_customers(traffic, payments, lambda df: stored(df, work))


def feed_report_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """How each measure's raw feed total becomes the yearly report's total."""
    return bridge.feed_report_bridge(vault(spark, folder), read_feeds(spark, telecom.FEEDS, folder), VAULT_YEARS)


def billing_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers are still billed in each month after their first bill, to measure churn."""
    return customers.billing_retention(feed(spark, folder, telecom.BILLING))


def address_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Which customer held each IP address from when to when, to answer abuse reports."""
    return customers.address_holders(conform_traffic(spark, folder))


def approx_monthly_active(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers and devices per month (HyperLogLog++, 1% deviation)."""
    return approx.approx_monthly_active(conform_traffic(spark, folder))


def approx_top_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices sending at least half a percent of a year's traffic records, with counts."""
    return approx.approx_top_devices(conform_traffic(spark, folder))


def validate_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Count per feed the raw rows that would fail, never load or load twice, and
    quarantine them beside the warehouse."""
    wh = warehouse_for(spark, folder)
    return validate(spark, read_feeds(spark, telecom.FEEDS, folder), f"{wh.root}/quarantine")
