"""Hub, link and satellite loads.

Each function returns the rows a load adds; writing them is the caller's job. Hubs and
links keep one row per key with the load that first brought it; existing rows never
change. Satellites are insert-only: a batch row is stored unless its parent's versions
stored by the parent's latest earlier load already hold the same fingerprint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultwright.functions.hashing import hash_key
from vaultwright.operators.stage import load_date_from_year, with_derived, with_link_keys
from vaultwright.sources.store import PARTITION
from vaultwright.specs import HubSpec, LinkSpec, SatSpec


def _first_seen(candidates: DataFrame, group: list[str]) -> DataFrame:
    """One row per ``group`` with the earliest load year and, of the feeds that carried
    the key that year, the first by name.

    Aggregated with a map-side partial step, so a key carried by a third of the rows is
    combined before the shuffle. Each feed's earliest year comes first: a plain number is
    aggregated by hashing, whereas a year with a name would have all candidates sorted.
    """
    per_feed = candidates.groupBy(*group, "record_source").agg(F.min(PARTITION).alias("_year"))
    first = F.min(F.struct(F.col("_year").alias("year"), F.col("record_source").alias("source")))
    return per_feed.groupBy(*group).agg(first.alias("_first")).select(
        *group, load_date_from_year(F.col("_first.year")).alias("load_date"), F.col("_first.source").alias("record_source")
    )


def new_hub_rows(staged: list[DataFrame], existing: DataFrame, hub: HubSpec) -> DataFrame:
    """Keys of ``hub`` in the hashed rows ``staged`` that ``existing`` does not hold yet."""
    candidates = reduce(DataFrame.unionByName, [s.select(hub.key, PARTITION, "record_source") for s in staged])
    # The hash follows from the key, so it need not go through the shuffle.
    first = _first_seen(candidates, [hub.key]).withColumn(hub.pk, hash_key(F.col(hub.key)))
    return first.join(existing.select(hub.pk), hub.pk, "left_anti").select(hub.pk, hub.key, "load_date", "record_source")


def new_link_rows(staged: DataFrame, existing: DataFrame, link: LinkSpec) -> DataFrame:
    """Key combinations of ``link`` in ``staged``, the rows of one feed, that ``existing`` does
    not hold yet."""
    keys = [h.key for h in link.hubs]
    first = staged.groupBy(*keys, "record_source").agg(load_date_from_year(F.min(PARTITION)).alias("load_date"))
    # Hashes follow from the keys, so they need not go through the shuffle.
    return with_link_keys(first, link).join(existing.select(link.pk), link.pk, "left_anti").select(*link.columns)


def current_fingerprints(history: DataFrame, keys: DataFrame, sat: SatSpec, year: int) -> DataFrame:
    """(parent key, fingerprint) pairs stored at the newest load before ``year`` of each of ``keys``.

    Repeats of a pair are combined before the shuffle, so that it carries one row per pair
    and file, not the whole history. Spark moves a join with few ``keys`` before that step,
    so a small batch shuffles only its own keys' history.
    """
    pk, hd = sat.parent_pk, sat.hashdiff
    earlier = history.where(F.col(PARTITION) < year)
    pairs = earlier.groupBy(pk, hd).agg(F.max("load_date").alias("_pair_latest")).join(keys, pk, "left_semi")
    latest = earlier.groupBy(pk).agg(F.max("load_date").alias("_key_latest")).join(keys, pk, "left_semi")
    return pairs.join(latest, pk).where(F.col("_pair_latest") == F.col("_key_latest")).select(pk, hd)


def new_satellite_rows(batch: DataFrame, history: DataFrame, sat: SatSpec, year: int) -> DataFrame:
    """Rows load ``year`` adds to ``sat``.

    ``batch`` holds the load's hashed rows; ``history`` the satellite's stored rows. For
    each parent key the current set is every fingerprint stored at the key's newest earlier
    load date (ties all count). Each distinct batch row whose fingerprint is outside its
    key's current set is added; a key never stored before adds all of its distinct rows.

    The batch is de-duplicated first (partitioned by whole rows, exact repeats combined
    before the shuffle) and then meets the current set on (key, fingerprint). A hot pair,
    such as a busy device keeping one address for months, makes one large join
    partition; nothing after the join needs its partitioning, so adaptive execution can
    split it.
    """
    pk, hd = sat.parent_pk, sat.hashdiff
    current = current_fingerprints(history, batch.select(pk).distinct(), sat, year)
    added = batch.select(*sat.columns).distinct().join(current, [pk, hd], "left_anti")
    return added.withColumn(PARTITION, F.lit(int(year)))


def _packed(rows: DataFrame, sat: SatSpec) -> DataFrame:
    """Satellite rows as they are shuffled: the key in 16 bytes, the attributes as ``version``
    and nothing that follows from them."""
    version = F.struct(*sat.attributes).alias("version")
    rows = rows.select(F.unhex(sat.parent_pk).alias("parent"), version, "effective_from", "record_source", PARTITION)
    return rows.drop(*sat.derived)


def _unpacked(rows: DataFrame, sat: SatSpec) -> DataFrame:
    key, load_date = F.lower(F.hex("parent")).alias(sat.parent_pk), load_date_from_year(F.col(PARTITION)).alias("load_date")
    effective = [] if sat.effective else ["effective_from"]
    return with_derived(rows.select(key, "version.*", *effective, load_date, "record_source", PARTITION), sat)


def _judged(rows: DataFrame, first: int) -> DataFrame:
    """Rows of the loads from year ``first`` on, with ``added``: whether their load stores them.
    Rows of earlier years are what the satellite already holds.

    Versions that came with the same loads share their fate, so a parent's loads are replayed
    on the few distinct sets of loads (``loads``, a bit per year), not on its versions.
    """
    parent, year = Window.partitionBy("parent"), F.col(PARTITION)
    newest = F.max(F.when(year < first, year)).over(parent)
    rows = rows.withColumn("newest", newest).where((year >= first) | (year == F.col("newest")))
    # Bit 0 is the newest stored load.
    number = F.greatest(year - (first - 1), F.lit(0))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), number)
    rows = rows.withColumn("loads", F.bit_or(bit).over(Window.partitionBy("parent", "version")))
    rows = rows.withColumn("all_loads", F.collect_set("loads").over(parent)).where(year >= first)

    def load(current: Column, n: Column) -> Column:
        stored = F.filter("all_loads", lambda loads: (F.getbit(loads, n) == 1) & ~F.array_contains(current, loads))
        return F.when(F.size(stored) > 0, stored).otherwise(current)

    current = F.aggregate(F.sequence(F.lit(0), number - 1), F.array().cast("array<bigint>"), load)
    added = (F.bit_count("loads") == 1) | ~F.array_contains(current, F.col("loads"))
    return rows.withColumn("added", added).drop("newest", "loads", "all_loads")


def new_satellite_rows_by_year(batch: DataFrame, history: DataFrame, sat: SatSpec, first: int) -> DataFrame:
    """Rows that successive loads add to ``sat``, as ``new_satellite_rows`` would load by load.

    ``batch`` holds the hashed rows of all these loads with their ``load_year``, from ``first``
    on; of ``history`` only earlier years count. Rows of a link's satellite are shuffled once,
    by their key. A hub's key, such as a busy device, can have very many rows: there only the
    distinct versions per year are gathered by key, and the rows meet those not to be stored.
    """
    rows = _packed(batch, sat)
    held = _packed(history.where(F.col(PARTITION) < first), sat)
    if isinstance(sat.parent, HubSpec):
        versions = ["parent", "version", PARTITION]
        judged = _judged(rows.select(versions).unionByName(held.select(versions)).distinct(), first)
        added = rows.join(judged.where("not added"), versions, "left_anti").distinct()
    else:
        added = _judged(rows.unionByName(held).repartition("parent").distinct(), first).where("added").drop("added")
    return _unpacked(added, sat)


def dated_satellite_rows(batch: DataFrame, sat: SatSpec) -> DataFrame:
    """Rows loads add to a satellite whose attributes include the column that dates its
    load (a session time, an opening time, a registration time).

    An earlier load's fingerprints then carry an earlier date, so none can equal a batch
    fingerprint, and each load stores exactly its distinct rows. No history is read and
    any number of loads is done at once: ``batch`` carries each row's ``load_year``.
    """
    return _unpacked(_packed(batch, sat).distinct(), sat)
