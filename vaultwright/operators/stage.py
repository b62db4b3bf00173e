"""Hash stage: typed rows plus hub keys, link key, change fingerprints and load metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwright.functions.casts import load_date_of
from vaultwright.functions.hashing import canonical_text, hash_key
from vaultwright.sources.store import PARTITION
from vaultwright.specs import FeedSpec, LinkSpec, SatSpec


def load_date_from_year(year: Column) -> Column:
    """1 January 00:00 of an integer year column."""
    return F.make_timestamp_ntz(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def hashdiff(df: DataFrame, sat: SatSpec) -> Column:
    """Fingerprint of a satellite's attributes, in declared order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return hash_key(*[canonical_text(F.col(a), types[a]) for a in sat.attributes])


def with_derived(rows: DataFrame, sat: SatSpec) -> DataFrame:
    """Rows of a satellite with the columns that follow from its attributes."""
    if sat.effective:
        rows = rows.withColumn("effective_from", F.col(sat.effective))
    return rows.withColumn(sat.hashdiff, hashdiff(rows, sat)).select(*sat.columns, PARTITION)


def with_link_keys(rows: DataFrame, link: LinkSpec) -> DataFrame:
    """Rows of a link with the hashes of their business keys, in the link's column order."""
    hashes = {link.pk: hash_key(*[F.col(h.key) for h in link.hubs]), **{h.pk: hash_key(F.col(h.key)) for h in link.hubs}}
    return rows.withColumns(hashes).select(*link.columns)


def hash_stage(typed: DataFrame, feed: FeedSpec, year: int | None = None) -> DataFrame:
    """Add ``<hub>_key``/``<hub>_pk`` for every hub, the link key, one hashdiff per
    satellite, ``effective_from``, ``load_date`` and ``record_source``.

    With ``year`` every row gets that year's load date; without it the rows carry their
    own ``load_year`` column (as a multi-year backfill does) and the load date follows it.
    The ``load_year`` column is kept when present, and so are hashed keys, as the rows of the
    hashed store have them.
    """
    typed_cols = [c for c in feed.conformed_schema.fieldNames()]
    keys = {h.name: fn() for h, fn in feed.hub_keys}

    def hashed(pk: str, *parts: Column) -> Column:
        return F.col(pk) if pk in typed.columns else hash_key(*parts).alias(pk)

    out: list[Column] = [F.col(c) for c in typed_cols]
    for hub, _ in feed.hub_keys:
        out += [keys[hub.name].alias(hub.key), hashed(hub.pk, keys[hub.name])]
    out.append(hashed(feed.link.pk, *[keys[h.name] for h in feed.link.hubs]))
    out += [hashdiff(typed, sat).alias(sat.hashdiff) for sat in feed.satellites]
    out.append(feed.effective_from().alias("effective_from"))
    if year is not None:
        out.append(load_date_of(year).alias("load_date"))
    else:
        out.append(load_date_from_year(F.col(PARTITION)).alias("load_date"))
    out.append(F.lit(feed.record_source).alias("record_source"))
    if PARTITION in typed.columns:
        out.append(F.col(PARTITION))
    return typed.select(*out)
