"""Warehouse layout: where each table lives and the schema it is read with.

::

    <root>/ods/<feed>/load_year=Y/       typed store, one partition per year
    <root>/hashed/<feed>/load_year=Y/    typed rows plus the hashed link key
    <root>/hub/<hub>/                    append-only
    <root>/link/<link>/                  append-only
    <root>/sat/<sat>/load_year=Y/        rows added by load Y
    <root>/mart/dim_<name>/              append-only dimensions
    <root>/mart/fact/report_year=Y/      facts of report year Y
    <root>/erased/                       hashed numbers of erased customers
    <root>/work/                         intermediate tables
    <root>/_ledger/                      finished units of work

Hashes follow from the columns beside them, and hardly compress. So files go without
fingerprints, hashed rows without hub keys and links without any; the readers below add them
where they are used.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from vaultwright import telecom
from vaultwright.functions.hashing import hash_key
from vaultwright.operators.stage import hash_stage, with_derived, with_link_keys
from vaultwright.sources.store import PARTITION, Ledger, append_rows, read_table, replace_partitions, replace_table, with_partition
from vaultwright.specs import FeedSpec, HubSpec, LinkSpec, SatSpec

_TS = TimestampNTZType()
_STR = StringType()


class Warehouse:
    """A warehouse rooted at ``root`` (any Hadoop-compatible URI Spark can write).

    ``feeds`` declares what it loads, by feed name; its hubs, links and satellites follow."""

    def __init__(self, spark: SparkSession, root: str, feeds: Mapping[str, FeedSpec] = telecom.FEEDS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.feeds = feeds
        self.hubs = tuple(dict.fromkeys(hub for feed in feeds.values() for hub in feed.hubs))
        self.links = tuple(dict.fromkeys(feed.link for feed in feeds.values()))
        self.satellites = tuple(dict.fromkeys(sat for feed in feeds.values() for sat in feed.satellites))
        self.ledger = Ledger(spark, f"{self.root}/_ledger")

    # paths
    def ods_path(self, feed: FeedSpec) -> str:
        return f"{self.root}/ods/{feed.name}"

    def hashed_path(self, feed: FeedSpec) -> str:
        return f"{self.root}/hashed/{feed.name}"

    def hub_path(self, hub: HubSpec) -> str:
        return f"{self.root}/hub/{hub.table}"

    def link_path(self, link: LinkSpec) -> str:
        return f"{self.root}/link/{link.table}"

    def sat_path(self, sat: SatSpec) -> str:
        return f"{self.root}/sat/{sat.table}"

    def mart_path(self, name: str) -> str:
        return f"{self.root}/mart/{name}"

    @property
    def erased_path(self) -> str:
        return f"{self.root}/erased"

    @property
    def work_path(self) -> str:
        return f"{self.root}/work"

    # schemas
    @cached_property
    def _hashed_schemas(self) -> dict[str, StructType]:
        out = {}
        for feed in self.feeds.values():
            empty = self.spark.createDataFrame([], with_partition(feed.conformed_schema))
            out[feed.name] = hash_stage(empty, feed).schema
        return out

    def hashed_schema(self, feed: FeedSpec) -> StructType:
        return self._hashed_schemas[feed.name]

    @staticmethod
    def hub_schema(hub: HubSpec) -> StructType:
        return StructType(
            [StructField(hub.pk, _STR), StructField(hub.key, _STR), StructField("load_date", _TS), StructField("record_source", _STR)]
        )

    @staticmethod
    def link_schema(link: LinkSpec) -> StructType:
        return StructType([StructField(c, _TS if c == "load_date" else _STR) for c in link.columns])

    def sat_schema(self, sat: SatSpec) -> StructType:
        hashed = {f.name: f for feed in self.feeds.values() for f in self.hashed_schema(feed).fields}
        return with_partition(StructType([StructField(c, hashed[c].dataType) for c in sat.columns]))

    # writers
    def replace_hashed(self, feed: FeedSpec, rows: DataFrame, years: list[int]) -> None:
        """Make ``years`` of the feed's hashed store hold exactly ``rows``."""
        replace_partitions(rows.select(self._hashed_files(feed).names), self.hashed_path(feed), years)

    def replace_sat(self, sat: SatSpec, rows: DataFrame, years: list[int]) -> None:
        """Make ``years`` of the satellite hold exactly ``rows``."""
        replace_partitions(rows.drop(*sat.derived), self.sat_path(sat), years)

    def append_link(self, link: LinkSpec, rows: DataFrame) -> None:
        append_rows(rows.select(self.link_files(link).names), self.link_path(link))

    def replace_link(self, link: LinkSpec, rows: DataFrame) -> None:
        """Make the link hold exactly ``rows``, which may be read from it."""
        replace_table(rows.select(self.link_files(link).names), self.link_path(link), self.work_path)

    @staticmethod
    def link_files(link: LinkSpec) -> StructType:
        hashes = {link.pk, *(hub.pk for hub in link.hubs)}
        return StructType([f for f in Warehouse.link_schema(link).fields if f.name not in hashes])

    @staticmethod
    def _hashed_files(feed: FeedSpec) -> StructType:
        return with_partition(StructType([*feed.conformed_schema.fields, StructField(feed.link.pk, _STR)]))

    # readers
    def ods(self, feed: FeedSpec) -> DataFrame:
        return read_table(self.spark, self.ods_path(feed), with_partition(feed.conformed_schema))

    def hashed(self, feed: FeedSpec) -> DataFrame:
        return hash_stage(read_table(self.spark, self.hashed_path(feed), self._hashed_files(feed)), feed)

    def hub(self, hub: HubSpec, as_of: int | None = None) -> DataFrame:
        df = read_table(self.spark, self.hub_path(hub), self.hub_schema(hub))
        return _as_of(df, as_of)

    def link(self, link: LinkSpec, as_of: int | None = None) -> DataFrame:
        df = read_table(self.spark, self.link_path(link), self.link_files(link))
        return _as_of(with_link_keys(df, link), as_of)

    def sat(self, sat: SatSpec, as_of: int | None = None) -> DataFrame:
        files = StructType([f for f in self.sat_schema(sat).fields if f.name not in sat.derived])
        df = with_derived(read_table(self.spark, self.sat_path(sat), files), sat)
        return df if as_of is None else df.where(F.col(PARTITION) <= as_of)

    def erased(self) -> DataFrame:
        """``user_pk`` of every erased customer."""
        return read_table(self.spark, self.erased_path, StructType([StructField(telecom.USER.pk, _STR)]))

    def without_erased(self, typed: DataFrame) -> DataFrame:
        """Typed rows of any feed without those of erased customers. Rows without a customer stay."""
        if telecom.USER not in self.hubs:
            return typed
        key = hash_key(F.col("user_id").cast("string"))
        erased = self.erased().select(F.col(telecom.USER.pk).alias("_erased"))
        return typed.join(erased, key == F.col("_erased"), "left_anti")


def _as_of(df: DataFrame, as_of: int | None) -> DataFrame:
    if as_of is None:
        return df
    return df.where(F.col("load_date") < F.lit(f"{int(as_of) + 1:04d}-01-01 00:00:00").cast("timestamp_ntz"))
