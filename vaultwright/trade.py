"""The warehouse model of a trading business: orders and order lines.

It shows all that another business has to declare to load its feeds into a vault of its own.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType, TimestampNTZType

from vaultwright.functions.periods import year_range
from vaultwright.specs import FeedSpec, HubSpec, LinkSpec, SatSpec

ORDER_ROWS = (
    StructType()
    .add("o_orderkey", LongType())
    .add("o_custkey", LongType())
    .add("o_orderstatus", StringType())
    .add("o_totalprice", DoubleType())
    .add("o_orderdate", TimestampNTZType())
    .add("o_orderpriority", StringType())
)
LINE_ROWS = (
    StructType()
    .add("l_orderkey", LongType())
    .add("l_partkey", LongType())
    .add("l_suppkey", LongType())
    .add("l_linenumber", IntegerType())
    .add("l_quantity", DoubleType())
    .add("l_extendedprice", DoubleType())
    .add("l_discount", DoubleType())
    .add("l_tax", DoubleType())
    .add("l_returnflag", StringType())
    .add("l_linestatus", StringType())
    .add("l_shipdate", TimestampNTZType())
)

CUSTOMER, ORDER, PART, SUPPLIER = HubSpec("customer"), HubSpec("order"), HubSpec("part"), HubSpec("supplier")
LINK_ORDER = LinkSpec("order", "customer_order_pk", (CUSTOMER, ORDER))
LINK_LINE = LinkSpec("line", "line_pk", (ORDER, PART, SUPPLIER))
SAT_CUSTOMER = SatSpec("customer_details", CUSTOMER, "customer_hashdiff", ("o_orderpriority",))
SAT_ORDER = SatSpec("order_details", LINK_ORDER, "order_hashdiff", ("o_orderstatus", "o_totalprice"))
SAT_LINE = SatSpec("line_details", LINK_LINE, "line_hashdiff", tuple(LINE_ROWS.fieldNames()[3:-1]))


def _text(column: str):
    return lambda: F.col(column).cast("string")


def _feed(table: str, rows: StructType, date: str, hubs: dict[HubSpec, str], link: LinkSpec, *satellites: SatSpec) -> FeedSpec:
    """A feed delivered with its final types, dated by a timestamp column."""
    return FeedSpec(
        name=table,
        source_table=table,
        source_schema=rows,
        conform=lambda df: df.select(rows.fieldNames()),
        conformed_schema=rows,
        year_column=date,
        hub_keys=tuple((hub, _text(column)) for hub, column in hubs.items()),
        link=link,
        satellites=satellites,
        effective_from=lambda: F.col(date),
        source_years=lambda first, last: year_range(F.col(date), first, last),
    )


ORDERS = _feed("orders", ORDER_ROWS, "o_orderdate", {CUSTOMER: "o_custkey", ORDER: "o_orderkey"}, LINK_ORDER, SAT_CUSTOMER, SAT_ORDER)
LINES = _feed("lineitem", LINE_ROWS, "l_shipdate", {ORDER: "l_orderkey", PART: "l_partkey", SUPPLIER: "l_suppkey"}, LINK_LINE, SAT_LINE)
FEEDS = {feed.name: feed for feed in (ORDERS, LINES)}
