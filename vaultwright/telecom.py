"""The telecom warehouse model: five feeds, ten hubs, five links and seven satellites."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from vaultwright.operators.conform import (
    conform_billing,
    conform_issue,
    conform_mdm,
    conform_payment,
    conform_traffic,
)
from vaultwright.functions.periods import year_range
from vaultwright.specs import FeedSpec, HubSpec, LinkSpec, SatSpec


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, I, L, TS, D, B, MONEY = StringType(), IntegerType(), LongType(), TimestampNTZType(), DateType(), BooleanType(), DecimalType(10, 2)

# Raw feed schemas, as delivered.
BILLING_SOURCE = _schema(("user_id", I), ("billing_period", S), ("service", S), ("tariff", S), ("sum", S), ("created_at", S))
ISSUE_SOURCE = _schema(("user_id", S), ("start_time", TS), ("end_time", TS), ("title", S), ("description", S), ("service", S))
MDM_SOURCE = _schema(("user_id", I), ("legal_type", S), ("district", S), ("registered_at", TS), ("billing_mode", S), ("is_vip", B))
PAYMENT_SOURCE = _schema(
    ("user_id", I), ("pay_doc_type", S), ("pay_doc_num", L), ("account", S), ("phone", S),
    ("billing_period", S), ("pay_date", S), ("sum", MONEY),
)
TRAFFIC_SOURCE = _schema(
    ("user_id", I), ("timestamp", L), ("device_id", S), ("device_ip_addr", S), ("bytes_sent", L), ("bytes_received", L)
)

# Typed (operational data store) schemas.
BILLING_TYPED = _schema(("user_id", I), ("billing_period", S), ("service", S), ("tariff", S), ("sum", MONEY), ("created_at", TS))
ISSUE_TYPED = _schema(("user_id", I), ("start_time", TS), ("end_time", TS), ("title", S), ("description", S), ("service", S))
MDM_TYPED = MDM_SOURCE
PAYMENT_TYPED = _schema(
    ("user_id", I), ("pay_doc_type", S), ("pay_doc_num", L), ("account", S), ("phone", S),
    ("billing_period", S), ("pay_date", D), ("sum", MONEY),
)
TRAFFIC_TYPED = _schema(
    ("user_id", I), ("time_stamp", TS), ("device_id", S), ("device_ip_addr", S), ("bytes_sent", L), ("bytes_received", L)
)

USER = HubSpec("user")
BILLING_PERIOD = HubSpec("billing_period")
SERVICE = HubSpec("service")
TARIFF = HubSpec("tariff")
LEGAL_TYPE = HubSpec("legal_type")
DISTRICT = HubSpec("district")
BILLING_MODE = HubSpec("billing_mode")
PAY_DOC_TYPE = HubSpec("pay_doc_type")
ACCOUNT = HubSpec("account")
DEVICE = HubSpec("device")

HUBS = (USER, BILLING_PERIOD, SERVICE, TARIFF, LEGAL_TYPE, DISTRICT, BILLING_MODE, PAY_DOC_TYPE, ACCOUNT, DEVICE)

LINK_BILLING = LinkSpec("billing", "billing_pk", (USER, BILLING_PERIOD, SERVICE, TARIFF))
LINK_ISSUE = LinkSpec("issue", "issue_pk", (USER, SERVICE))
LINK_MDM = LinkSpec("mdm", "mdm_pk", (USER, LEGAL_TYPE, DISTRICT, BILLING_MODE))
LINK_PAYMENT = LinkSpec("payment", "pay_pk", (USER, BILLING_PERIOD, PAY_DOC_TYPE, ACCOUNT))
LINK_TRAFFIC = LinkSpec("traffic", "traffic_pk", (USER, DEVICE))

LINKS = (LINK_BILLING, LINK_PAYMENT, LINK_TRAFFIC, LINK_ISSUE, LINK_MDM)

SAT_BILLING = SatSpec("billing_details", LINK_BILLING, "billing_hashdiff", ("sum",))
SAT_ISSUE = SatSpec("issue_details", LINK_ISSUE, "issue_hashdiff", ("start_time", "end_time", "title", "description"), "start_time")
SAT_MDM = SatSpec("mdm_details", LINK_MDM, "mdm_hashdiff", ("is_vip", "registered_at"), "registered_at")
SAT_USER = SatSpec("user_details", USER, "user_hashdiff", ("phone",))
SAT_PAYMENT = SatSpec("payment_details", LINK_PAYMENT, "payment_hashdiff", ("pay_doc_num", "sum"))
SAT_TRAFFIC = SatSpec("traffic_details", LINK_TRAFFIC, "traffic_hashdiff", ("time_stamp", "bytes_sent", "bytes_received"), "time_stamp")
SAT_DEVICE = SatSpec("device_details", DEVICE, "device_hashdiff", ("device_ip_addr",))

SATELLITES = (SAT_BILLING, SAT_PAYMENT, SAT_USER, SAT_TRAFFIC, SAT_DEVICE, SAT_ISSUE, SAT_MDM)


def _timestamp_years(column: str):
    return lambda first, last: year_range(F.col(column), first, last)


def _epoch_millis_years(column: str):
    # Milliseconds are truncated toward zero to whole seconds, so the lower bound
    # is widened by 999 ms; the exact year test runs on the typed value afterwards.
    def keep(first: int, last: int):
        start = int(dt.datetime(first, 1, 1, tzinfo=dt.timezone.utc).timestamp()) * 1000
        end = int(dt.datetime(last + 1, 1, 1, tzinfo=dt.timezone.utc).timestamp()) * 1000
        return (F.col(column) > start - 1000) & (F.col(column) < end)

    return keep


def _user_key():
    return F.col("user_id").cast("string")


def _column(name: str):
    return lambda: F.col(name)


BILLING = FeedSpec(
    name="billing",
    source_table="stg_billing",
    source_schema=BILLING_SOURCE,
    conform=conform_billing,
    conformed_schema=BILLING_TYPED,
    year_column="created_at",
    hub_keys=((USER, _user_key), (BILLING_PERIOD, _column("billing_period")), (SERVICE, _column("service")), (TARIFF, _column("tariff"))),
    link=LINK_BILLING,
    satellites=(SAT_BILLING,),
    effective_from=lambda: F.col("created_at"),
)

ISSUE = FeedSpec(
    name="issue",
    source_table="stg_issue",
    source_schema=ISSUE_SOURCE,
    conform=conform_issue,
    conformed_schema=ISSUE_TYPED,
    year_column="start_time",
    hub_keys=((USER, _user_key), (SERVICE, _column("service"))),
    link=LINK_ISSUE,
    satellites=(SAT_ISSUE,),
    effective_from=lambda: F.col("start_time"),
    source_years=_timestamp_years("start_time"),
)

MDM = FeedSpec(
    name="mdm",
    source_table="mdm_user",
    source_schema=MDM_SOURCE,
    conform=conform_mdm,
    conformed_schema=MDM_TYPED,
    year_column="registered_at",
    hub_keys=((USER, _user_key), (LEGAL_TYPE, _column("legal_type")), (DISTRICT, _column("district")), (BILLING_MODE, _column("billing_mode"))),
    link=LINK_MDM,
    satellites=(SAT_MDM,),
    effective_from=lambda: F.col("registered_at"),
    source_years=_timestamp_years("registered_at"),
)

PAYMENT = FeedSpec(
    name="payment",
    source_table="stg_payment",
    source_schema=PAYMENT_SOURCE,
    conform=conform_payment,
    conformed_schema=PAYMENT_TYPED,
    year_column="pay_date",
    hub_keys=(
        (USER, _user_key),
        (BILLING_PERIOD, _column("billing_period")),
        (PAY_DOC_TYPE, _column("pay_doc_type")),
        (ACCOUNT, _column("account")),
    ),
    link=LINK_PAYMENT,
    satellites=(SAT_USER, SAT_PAYMENT),
    effective_from=lambda: F.col("pay_date").cast("timestamp_ntz"),
)

TRAFFIC = FeedSpec(
    name="traffic",
    source_table="stg_traffic",
    source_schema=TRAFFIC_SOURCE,
    conform=conform_traffic,
    conformed_schema=TRAFFIC_TYPED,
    year_column="time_stamp",
    hub_keys=((USER, _user_key), (DEVICE, _column("device_id"))),
    link=LINK_TRAFFIC,
    satellites=(SAT_TRAFFIC, SAT_DEVICE),
    effective_from=lambda: F.col("time_stamp"),
    source_years=_epoch_millis_years("timestamp"),
)

FEEDS = {f.name: f for f in (MDM, BILLING, PAYMENT, TRAFFIC, ISSUE)}

# The feeds whose hubs each hub collects keys from, in declaration order.
HUB_FEEDS = {h.name: tuple(f for f in FEEDS.values() if h in f.hubs) for h in HUBS}
