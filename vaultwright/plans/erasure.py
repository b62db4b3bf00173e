"""Erasing customers from the vault, as if their rows had never been loaded."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright import telecom
from vaultwright.functions.hashing import hash_key
from vaultwright.plans.concurrency import in_parallel
from vaultwright.plans.load import load_satellite_years
from vaultwright.plans.warehouse import Warehouse
from vaultwright.sources.store import PARTITION, append_rows, replace_partitions, stored
from vaultwright.specs import FeedSpec, HubSpec, LinkSpec


def _drop_rows(rows: DataFrame, gone: DataFrame, key: str, replace: Callable[[DataFrame, list[int]], None]) -> list[int]:
    """Rewrites the years of a table that hold rows of ``gone``, without these; returns them.

    Both joins may shuffle the whole table. A short hash of the key is enough to find the years,
    since one too many does no harm; the rows then go with their key in 16 bytes."""
    short = F.xxhash64(key).alias("short")
    years = [r[0] for r in rows.select(short, PARTITION).join(gone.select(short), "short", "left_semi").select(PARTITION).distinct().collect()]
    if years:
        packed = rows.where(F.col(PARTITION).isin(years)).withColumn(key, F.unhex(key))
        kept = packed.join(gone.select(F.unhex(key).alias(key)), key, "left_anti")
        replace(kept.withColumn(key, F.lower(F.hex(key))).select(rows.columns), years)
    return years


def erase_customers(wh: Warehouse, customers: DataFrame, workers: int = 8) -> None:
    """Erase the customers whose numbers are in ``user_id``.

    Their hashed numbers join a lasting list that every later load obeys, so a reload from
    feeds that still hold them does not bring them back. Their rows then go from the typed and
    hashed stores, links and satellites; hub values that only they brought disappear. A
    satellite that other customers share, such as device addresses, is judged again without
    them, for the keys that they had. Load dates of remaining hub and link rows stay. Each step
    finds what is left to do, so an erasure that stopped is finished by running it again, and
    one that is complete changes nothing. Rebuild the mart afterwards.
    """
    pk = telecom.USER.pk
    asked = customers.where("user_id is not null").select(hash_key(F.col("user_id").cast("string")).alias(pk)).distinct()
    asked = stored(asked.join(wh.erased(), pk, "left_anti"), wh.work_path)
    if not asked.isEmpty():
        append_rows(asked, wh.erased_path)
    gone = wh.erased()

    def erase_feed(feed: FeedSpec) -> None:
        typed = wh.ods(feed)
        numbered = typed.withColumn(pk, hash_key(F.col("user_id").cast("string")))
        years = [r[0] for r in numbered.join(gone, pk, "left_semi").select(PARTITION).distinct().collect()]
        if years:
            replace_partitions(wh.without_erased(typed.where(F.col(PARTITION).isin(years))), wh.ods_path(feed), years)
        changed = _drop_rows(wh.hashed(feed), gone, pk, partial(wh.replace_hashed, feed))

        # A link's key includes the customer, so its satellites lose rows and gain none.
        link = wh.link(feed.link)
        dropped = stored(link.join(gone, pk, "left_semi"), wh.work_path)
        for sat in feed.satellites:
            if isinstance(sat.parent, LinkSpec):
                _drop_rows(wh.sat(sat), dropped.select(feed.link.pk), feed.link.pk, partial(wh.replace_sat, sat))
            elif sat.parent == telecom.USER:
                _drop_rows(wh.sat(sat), gone, pk, partial(wh.replace_sat, sat))
        shared = [sat for sat in feed.satellites if isinstance(sat.parent, HubSpec) and sat.parent != telecom.USER]
        if shared and not dropped.isEmpty():
            stored_years = [r[0] for r in wh.hashed(feed).select(PARTITION).distinct().collect()]
            years = {*changed, *stored_years}
            in_parallel([lambda sat=sat: load_satellite_years(wh, feed, sat, years, dropped.select(sat.parent_pk).distinct()) for sat in shared], workers)
        if not dropped.isEmpty():  # last, since it tells a repeated run what is left to do
            wh.replace_link(feed.link, link.join(gone, pk, "left_anti"))

    def erase_unused(hub: HubSpec) -> None:
        links = [wh.link(feed.link).select(hub.key) for feed in telecom.HUB_FEEDS[hub.name]]
        used = reduce(DataFrame.unionByName, links).distinct().select(hash_key(F.col(hub.key)).alias(hub.pk))
        old = wh.hub(hub)
        kept = stored(old.join(used, hub.pk, "left_semi").select(old.columns), wh.work_path)
        if kept.count() < old.count():
            kept.write.mode("overwrite").parquet(wh.hub_path(hub))

    in_parallel([lambda feed=feed: erase_feed(feed) for feed in telecom.FEEDS.values()], workers)
    in_parallel([lambda hub=hub: erase_unused(hub) for hub in telecom.HUBS], workers)
