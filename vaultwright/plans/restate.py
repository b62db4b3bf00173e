"""Bringing vault and mart up to date when corrected feeds replace earlier deliveries."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright import telecom
from vaultwright.operators.report import MEASURES, SEGMENT
from vaultwright.operators.vault import new_hub_rows, new_link_rows
from vaultwright.plans import mart
from vaultwright.plans.concurrency import in_parallel
from vaultwright.plans.load import replay_satellites, stage_feed, typed_years
from vaultwright.plans.warehouse import Warehouse
from vaultwright.sources.store import PARTITION, replace_table, stored
from vaultwright.specs import FeedSpec, HubSpec


def changed_years(wh: Warehouse, feed: FeedSpec, source: DataFrame, years: Iterable[int]) -> list[int]:
    """The ``years`` in which ``source`` and the feed's typed store do not hold the same rows,
    repeats included. Compares counts and sums of row hashes, so nothing is shuffled but one
    row per year and task."""
    columns = feed.conformed_schema.fieldNames()

    def state(rows: DataFrame, sign: int) -> DataFrame:
        # Two sums with different seeds; a row that is as often in both adds nothing to either.
        hashes = [F.xxhash64(*columns, F.lit(seed)).cast("decimal(38,0)") * sign for seed in (0, 1)]
        return rows.select(PARTITION, F.lit(sign).alias("n"), *[h.alias(f"h{i}") for i, h in enumerate(hashes)])

    fresh = wh.without_erased(typed_years(source, feed, years))
    kept = wh.ods(feed).where(F.col(PARTITION).isin(sorted(years)))
    sums = state(fresh, 1).unionByName(state(kept, -1)).groupBy(PARTITION).agg(*[F.sum(c).alias(c) for c in ("n", "h0", "h1")])
    return sorted(row[0] for row in sums.where("n <> 0 or h0 <> 0 or h1 <> 0").collect())


def _replace_if_changed(rows: DataFrame, old: DataFrame, path: str, work: str) -> None:
    rows = stored(rows.select(old.columns), work)
    if rows.count() != old.count() or not rows.join(old, old.columns, "left_anti").isEmpty():
        replace_table(rows, path, work)


def update_vault(wh: Warehouse, sources: Mapping[str, DataFrame], feed_years: Mapping[str, Iterable[int]], workers: int = 8) -> dict[str, list[int]]:
    """Load the feed-years that changed since they were loaded, so that every vault table
    equals that of a fresh backfill of ``sources``. Returns these years per feed.

    Of each feed, changed years are staged again; satellites are judged again from the first
    changed year on; links and hubs are derived anew, which also drops keys that no longer
    occur. The ledger knows the first changed years of updates that were begun and not finished,
    so running an update again after a stop completes it.
    """
    open_marks = wh.ledger.done("updates-begun") - wh.ledger.done("updates-finished")

    def update_feed(name: str) -> tuple[str, list[int]]:
        feed, years = telecom.FEEDS[name], sorted(set(feed_years[name]))
        changed = changed_years(wh, feed, sources[name], years)
        begun = {mark for mark in open_marks if mark.startswith(f"{name}:")}
        first = min([*changed, *(int(mark.split(":")[1]) for mark in begun)], default=None)
        if first is not None:
            marks.update(begun | {f"{name}:{first}:{uuid.uuid4().hex}"})
            wh.ledger.mark_many("updates-begun", sorted(mark for mark in marks - open_marks if mark.startswith(f"{name}:")))
            if changed:
                stage_feed(wh, feed, sources[name], changed)
            replay_satellites(wh, feed, [year for year in years if year >= first], workers)
            empty = wh.spark.createDataFrame([], wh.link_schema(feed.link))
            old = wh.link(feed.link).select(wh.link_files(feed.link).names)
            _replace_if_changed(new_link_rows(wh.hashed(feed), empty, feed.link), old, wh.link_path(feed.link), wh.work_path)
        return name, changed

    found: dict[str, list[int]] = {}
    marks: set[str] = set()
    in_parallel([lambda name=name: found.update([update_feed(name)]) for name in feed_years], workers)
    feeds = {mark.split(":")[0] for mark in marks}

    def update_hub(hub: HubSpec) -> None:
        carriers = [feed.link for feed in telecom.HUB_FEEDS[hub.name]]
        brought = [wh.link(link).withColumn(PARTITION, F.year("load_date").cast("int")) for link in carriers]
        empty = wh.spark.createDataFrame([], wh.hub_schema(hub))
        _replace_if_changed(new_hub_rows(brought, empty, hub), wh.hub(hub), wh.hub_path(hub), wh.work_path)

    touched = [hub for hub in telecom.HUBS if any(feed.name in feeds for feed in telecom.HUB_FEEDS[hub.name])]
    in_parallel([lambda hub=hub: update_hub(hub) for hub in touched], workers)
    wh.ledger.mark_many("updates-finished", sorted(marks))
    return found


def restate(
    wh: Warehouse, sources: Mapping[str, DataFrame], feed_years: Mapping[str, Iterable[int]], mart_years: Iterable[int], workers: int = 8
) -> DataFrame:
    """Bring vault and mart up to date with ``sources`` and return every report segment whose
    fact row appeared, went or changed, with its measures before and after.

    Facts are replaced for all ``mart_years`` if the vault changed; dimension ids once given
    stay. Running it again from unchanged feeds writes no table and returns no row.
    """
    before = stored(mart.resolved_facts(wh, mart_years), wh.work_path)
    update_vault(wh, sources, feed_years, workers)
    mart.backfill_mart(wh, mart_years, workers=workers)
    after = mart.resolved_facts(wh, mart_years)

    # One side may lack the row, and a segment may have no VIP flag.
    sides = [
        rows.select(*SEGMENT, F.struct(*MEASURES).alias("measures"), F.lit(side).alias("side"))
        for side, rows in (("before", before), ("after", after))
    ]
    found = reduce(DataFrame.unionByName, sides).groupBy(*SEGMENT).pivot("side", ["before", "after"]).agg(F.first("measures"))
    found = found.where(~F.col("before").eqNullSafe(F.col("after")))
    return found.select(*SEGMENT, *[F.col(f"{side}.{m}").alias(f"{m}_{side}") for m in MEASURES for side in ("before", "after")])
