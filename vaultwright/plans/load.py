"""Feed loads: one feed-year, a backfill over a year range, and a reload with replay.

A load of feed F for year Y

1. types the raw rows dated in Y and replaces year Y of F's typed store;
2. hashes them and replaces year Y of F's hashed store;
3. appends business keys and key combinations not seen before to hubs and the link;
4. replaces year Y of each of F's satellites with the rows load Y adds, judged against
   the satellite's rows of earlier years only.

Every step replaces or appends idempotently, so running a year again leaves every table
as it was. A backfill does the same work for many years with one scan of each source,
one hub and link pass, and one pass per satellite that replays its years in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.functions.periods import year_range
from vaultwright.operators.stage import hash_stage
from vaultwright.operators.vault import (
    dated_satellite_rows,
    new_hub_rows,
    new_link_rows,
    new_satellite_rows,
    new_satellite_rows_by_year,
)
from vaultwright.plans.concurrency import in_parallel
from vaultwright.plans.warehouse import Warehouse
from vaultwright.sources.store import PARTITION, append_rows, files_version, replace_partitions
from vaultwright.specs import FeedSpec, HubSpec, LinkSpec, SatSpec


def typed_years(source: DataFrame, feed: FeedSpec, years: Iterable[int]) -> DataFrame:
    """Typed rows of ``source`` whose year column falls in ``years``, with ``load_year``.
    Rows with a NULL year column belong to no year."""
    years = sorted(set(int(y) for y in years))
    src = source
    if feed.source_years is not None and years:
        src = src.where(feed.source_years(years[0], years[-1]))
    typed = feed.conform(src)
    year = F.year(F.col(feed.year_column)).cast("int")
    return typed.withColumn(PARTITION, year).where(F.col(PARTITION).isin(years))


def years_present(source: DataFrame, feed: FeedSpec) -> list[int]:
    """Every calendar year in which ``source`` has a dated row, for feeds without a schedule."""
    years = feed.conform(source).select(F.year(feed.year_column).alias("year")).where("year is not null").distinct()
    return sorted(row.year for row in years.collect())


def reload_period(wh: Warehouse, feed: FeedSpec, source: DataFrame, years: Iterable[int]) -> None:
    """Replace ``years`` of the feed's typed store with the source's rows of those years.

    A year with no rows in ``source`` becomes empty; other years are untouched. Text
    that does not cast fails the job before the store changes. Rows of erased customers
    are left out.
    """
    years = sorted(set(int(y) for y in years))
    replace_partitions(wh.without_erased(typed_years(source, feed, years)), wh.ods_path(feed), years)


def stage_feed(wh: Warehouse, feed: FeedSpec, source: DataFrame, years: Iterable[int]) -> None:
    """Replace ``years`` of the feed's typed store, then of its hashed store."""
    years = sorted(set(int(y) for y in years))
    reload_period(wh, feed, source, years)
    ods = wh.ods(feed).where(F.col(PARTITION).isin(years))
    wh.replace_hashed(feed, hash_stage(ods, feed), years)


def _staged(wh: Warehouse, feed: FeedSpec, years: Iterable[int]) -> DataFrame:
    return wh.hashed(feed).where(F.col(PARTITION).isin(sorted(set(years))))


def load_link(wh: Warehouse, feed: FeedSpec, years: Iterable[int]) -> None:
    """Append the feed's unseen key combinations of ``years`` to its link."""
    link = feed.link
    rows = new_link_rows(_staged(wh, feed, years), wh.link(link), link)
    wh.append_link(link, rows)


def first_loaded(wh: Warehouse, link: LinkSpec, years: Iterable[int]) -> DataFrame:
    """The rows that the loads of ``years`` brought to a link, with their ``load_year``. Every
    load appends files of its own, so the range on the load date skips the other loads' rows."""
    years = sorted(set(years))
    year = F.year("load_date").cast("int")
    rows = wh.link(link).where(year_range(F.col("load_date"), years[0], years[-1]))
    return rows.withColumn(PARTITION, year).where(F.col(PARTITION).isin(years))


def load_hubs(wh: Warehouse, feed_years: Mapping[str, Iterable[int]], workers: int = 8) -> None:
    """Append unseen keys to the hubs of the given feed-years, from the links' rows of those years.

    Links carry every member key with the first load of its combination: a key first
    appears in the year of its earliest combination, so a hub never rescans the hashed
    stores. A repeated load finds its link rows again, which repairs a hub append that
    stopped part-way. Hubs are independent and load concurrently.
    """

    def hub_task(hub: HubSpec) -> None:
        carriers = [(wh.feeds[n].link, years) for n, years in feed_years.items() if years and hub in wh.feeds[n].hubs]
        if carriers:
            brought = [first_loaded(wh, link, years) for link, years in carriers]
            append_rows(new_hub_rows(brought, wh.hub(hub), hub), wh.hub_path(hub))

    in_parallel([lambda hub=hub: hub_task(hub) for hub in wh.hubs], workers)


def load_keys(wh: Warehouse, feed_years: Mapping[str, Iterable[int]], workers: int = 8) -> None:
    """Append unseen key combinations to the links of the given feed-years (concurrently),
    then unseen keys to their hubs."""
    feed_years = {n: sorted(set(ys)) for n, ys in feed_years.items()}
    feeds = [wh.feeds[n] for n in feed_years]
    in_parallel([lambda feed=feed: load_link(wh, feed, feed_years[feed.name]) for feed in feeds], workers)
    load_hubs(wh, feed_years, workers)


def dated_by_load(feed: FeedSpec, sat: SatSpec) -> bool:
    """The satellite's attributes include the column that dates the feed's loads."""
    return feed.year_column in sat.attributes


def load_satellite_year(wh: Warehouse, feed: FeedSpec, sat: SatSpec, year: int) -> None:
    """Replace year ``year`` of ``sat`` with the rows load ``year`` adds.

    The satellite's own earlier years are all that a load is judged against, so this one
    write is the whole load: nothing else can be left behind half done.
    """
    batch = _staged(wh, feed, [year])
    if dated_by_load(feed, sat):
        rows = dated_satellite_rows(batch, sat)
    else:
        rows = new_satellite_rows(batch, wh.sat(sat), sat, year)
    wh.replace_sat(sat, rows, [year])


def _successive(years: Iterable[int], most: int = 16) -> list[list[int]]:
    """``years`` in ascending runs without a gap, none longer than ``most``."""
    runs: list[list[int]] = []
    for year in sorted(set(int(y) for y in years)):
        if runs and runs[-1][-1] == year - 1 and len(runs[-1]) < most:
            runs[-1].append(year)
        else:
            runs.append([year])
    return runs


def load_satellite_years(
    wh: Warehouse, feed: FeedSpec, sat: SatSpec, years: Iterable[int], parents: DataFrame | None = None
) -> None:
    """Replace ``years`` of ``sat``; equal to loading them one by one, oldest first.

    Years without a gap load in one job, since no other load's rows lie between them. A
    satellite dated by its load needs no earlier rows, so all its years do. With ``parents``,
    only the rows of these parent keys are loaded, and all others stay as they are."""

    def of_parents(rows: DataFrame, how: str = "left_semi") -> DataFrame:
        return rows if parents is None else rows.join(parents, sat.parent_pk, how)

    def replace(rows: DataFrame, run: list[int]) -> None:
        if parents is not None:
            rows = rows.unionByName(of_parents(wh.sat(sat).where(F.col(PARTITION).isin(run)), "left_anti"))
        wh.replace_sat(sat, rows, run)

    years = sorted(set(int(y) for y in years))
    if dated_by_load(feed, sat):
        replace(dated_satellite_rows(of_parents(_staged(wh, feed, years)), sat), years)
        return
    for run in _successive(years):
        replace(new_satellite_rows_by_year(of_parents(_staged(wh, feed, run)), of_parents(wh.sat(sat)), sat, run[0]), run)


def load_feed(wh: Warehouse, feed: FeedSpec, source: DataFrame, year: int, workers: int = 8) -> None:
    """Load one year of one feed, from raw rows to its satellites."""
    stage_feed(wh, feed, source, [year])
    in_parallel(
        [
            lambda: load_keys(wh, {feed.name: [year]}, workers),
            *[lambda sat=sat: load_satellite_year(wh, feed, sat, year) for sat in feed.satellites],
        ],
        workers,
    )


def run_id_of(sources: Mapping[str, DataFrame], feed_years: Mapping[str, Iterable[int]]) -> str:
    """A stable name for a backfill: the feeds, their years and the state of the source
    files, so that a feed replaced under its old name is loaded anew."""
    h = hashlib.sha256()
    for name in sorted(feed_years):
        h.update(f"{name}:{sorted(set(feed_years[name]))}:".encode())
        files = sorted(sources[name].inputFiles())
        h.update(files_version(sources[name].sparkSession, files).encode() if files else b"")
    return h.hexdigest()[:24]


def backfill(
    wh: Warehouse,
    sources: Mapping[str, DataFrame],
    feed_years: Mapping[str, Iterable[int]],
    run_id: str | None = None,
    workers: int = 8,
    stop_after: Callable[[str], None] | None = None,
) -> str:
    """Build the vault for each feed's years as the yearly loads would, oldest first.

    Equal to running ``load_feed`` for every feed and year in ascending year order:

    * each feed's source is scanned once and its typed and hashed stores are replaced for
      all its years in one write each; each feed then loads its link and its satellites
      side by side, independently of the other feeds;
    * links take every feed-year's key combinations in one pass, and hubs, once all
      links are loaded, take their keys from the links, each key dated by the earliest
      year that carried it;
    * each satellite takes all its years in one job, every year judged against the
      earlier years only. The satellites do not depend on each other, so they load
      concurrently.

    Each finished unit (a feed's stores, its link, one satellite-year, the hubs) is recorded in the
    ledger under ``run_id`` (written in the background, in batches). Starting the same
    backfill again skips recorded units and redoes any other, including one that stopped
    part-way; every unit replaces or appends idempotently, so no row is doubled.
    ``stop_after`` is called with each unit name once it is recorded. Returns the run id.
    """
    feed_years = {n: sorted(set(int(y) for y in ys)) for n, ys in feed_years.items()}
    run_id = run_id or run_id_of(sources, feed_years)
    done = wh.ledger.done(run_id)

    def step(unit: str, work: Callable[[], None]) -> None:
        if unit in done:
            return
        work()
        wh.ledger.record(run_id, unit)
        if stop_after is not None:
            stop_after(unit)

    def chain(feed: FeedSpec, sat: SatSpec, years: list[int]) -> None:
        pending = [y for y in years if f"sat:{sat.name}:{y}" not in done]
        if pending:
            load_satellite_years(wh, feed, sat, pending)
        for year in pending:
            step(f"sat:{sat.name}:{year}", lambda: None)

    with wh.ledger.flushing():
        # Each feed is a pipeline: its stores, then its link and its satellites side by
        # side (satellites read only the feed's hashed store). Hubs follow all links.
        def pipeline(name: str, years: list[int]) -> None:
            feed = wh.feeds[name]
            step(f"stage:{name}", lambda: stage_feed(wh, feed, sources[name], years))
            in_parallel(
                [
                    lambda: step(f"link:{name}", lambda: load_link(wh, feed, years)),
                    *[lambda sat=sat: chain(feed, sat, years) for sat in feed.satellites],
                ],
                workers,
            )

        in_parallel([lambda name=name, years=years: pipeline(name, years) for name, years in feed_years.items()], workers)
        step("hubs", lambda: load_hubs(wh, feed_years, workers))
    return run_id


def replay_satellites(
    wh: Warehouse, feed: FeedSpec, years: Iterable[int], workers: int = 8, satellites: Iterable[SatSpec] | None = None
) -> None:
    """Load the rows of ``years`` of the feed's satellites (or some of them) again from the
    hashed store, oldest year first."""
    years = sorted(set(int(y) for y in years))
    in_parallel([lambda sat=sat: load_satellite_years(wh, feed, sat, years) for sat in satellites or feed.satellites], workers)


def reload_and_replay(wh: Warehouse, feed: FeedSpec, source: DataFrame, year: int, last_year: int) -> None:
    """Reload ``year`` of ``feed`` from a corrected source, then replay the later years
    up to ``last_year`` so their satellites are judged against the corrected history. The
    source is scanned once for all of them."""
    years = range(int(year), int(last_year) + 1)
    stage_feed(wh, feed, source, years)
    load_keys(wh, {feed.name: years})
    replay_satellites(wh, feed, years)
