"""Pre-load checks of the raw feeds.

Each raw row is tagged with every problem it has:

* ``uncastable``: typing the feed would fail on it;
* ``no_year``: its year column is NULL after typing, so no yearly load takes it;
* ``out_of_range``: its year lies outside the feed's loaded years;
* ``repeated``: it is a copy of an earlier identical row (every copy beyond the first).

Offending rows are written to a quarantine folder, tagged with feed and problem, and the
counts are read back from what was written.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vaultwright.functions.casts import epoch_millis_to_seconds_ntz, try_date, try_int, try_money, try_timestamp
from vaultwright.plans.concurrency import in_parallel

# Loaded years per feed: the yearly schedule's range.
LOADED_YEARS = {"mdm": (2010, 2017), "billing": (2013, 2017), "payment": (2013, 2017), "traffic": (2013, 2017), "issue": (2013, 2017)}


def _bad_cast(raw: Column, typed: Column) -> Column:
    return raw.isNotNull() & typed.isNull()


def _checks(feed: str) -> tuple[Column, Column, Column]:
    """(uncastable condition, raw year column, typed year) for a raw feed, never raising."""
    c = F.col
    if feed == "billing":
        money, created = try_money(c("sum")), try_timestamp(c("created_at"))
        return _bad_cast(c("sum"), money) | _bad_cast(c("created_at"), created), c("created_at"), F.year(created)
    if feed == "payment":
        paid = try_date(c("pay_date"))
        return _bad_cast(c("pay_date"), paid), c("pay_date"), F.year(paid)
    if feed == "issue":
        return _bad_cast(c("user_id"), try_int(c("user_id"))), c("start_time"), F.year(c("start_time"))
    if feed == "traffic":
        return F.lit(False), c("timestamp"), F.year(epoch_millis_to_seconds_ntz(c("timestamp")))
    if feed == "mdm":
        return F.lit(False), c("registered_at"), F.year(c("registered_at"))
    raise ValueError(f"unknown feed {feed}")


def flag_rows(raw: DataFrame, feed: str) -> DataFrame:
    """Raw rows with a ``problem`` column, one row per (row, problem) found."""
    first, last = LOADED_YEARS[feed]
    uncastable, raw_year, year = _checks(feed)
    tagged = raw.select(
        "*",
        F.array_compact(
            F.array(
                F.when(uncastable, F.lit("uncastable")),
                F.when(raw_year.isNull(), F.lit("no_year")),
                F.when(year.isNotNull() & ((year < first) | (year > last)), F.lit("out_of_range")),
            )
        ).alias("_problems"),
    )
    per_row = tagged.where(F.size("_problems") > 0).select(*raw.columns, F.explode("_problems").alias("problem"))
    # Copies beyond the first of identical rows. Copies are counted per (row, input
    # partition); the first input partition holding a row keeps one copy back, and each
    # (row, partition) count is spread to its own task before its copies are generated,
    # so a row repeated a billion times never gathers in one task.
    cols = raw.columns
    per_part = raw.groupBy(*cols, F.spark_partition_id().alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    first = per_part.groupBy(*cols).agg(F.min("_part").alias("_first"), F.sum("_n").alias("_total"))
    a, b = per_part.alias("a"), first.where(F.col("_total") > 1).alias("b")
    same_row = reduce(lambda x, y: x & y, [F.col(f"a.`{c}`").eqNullSafe(F.col(f"b.`{c}`")) for c in cols])
    shares = (
        a.join(b, same_row)
        .select(
            *[F.col(f"a.`{c}`").alias(c) for c in cols],
            "a._part",
            (F.col("a._n") - F.when(F.col("a._part") == F.col("b._first"), 1).otherwise(0)).alias("_extra"),
        )
        .where(F.col("_extra") > 0)
        .repartition(*cols, "_part")
    )
    repeated = shares.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_extra"))).alias("_copy")).select(
        *cols, F.lit("repeated").alias("problem")
    )
    return per_row.unionByName(repeated)


def validate_feeds(spark: SparkSession, sources: Mapping[str, DataFrame], quarantine: str) -> DataFrame:
    """Quarantine offending rows of every feed under ``quarantine/<feed>`` and return
    (feed, problem, rows) for each problem found."""
    paths = {feed: f"{quarantine.rstrip('/')}/{feed}" for feed in sources}

    def quarantine_feed(feed: str) -> None:
        flagged = flag_rows(sources[feed], feed).withColumn("feed", F.lit(feed))
        flagged.write.mode("overwrite").partitionBy("problem").parquet(paths[feed])

    in_parallel([lambda feed=feed: quarantine_feed(feed) for feed in sources])
    counts = []
    for feed, raw in sources.items():
        schema = StructType([*raw.schema.fields, StructField("feed", StringType()), StructField("problem", StringType())])
        stored = spark.read.schema(schema).parquet(paths[feed])
        counts.append(stored.groupBy("feed", "problem").agg(F.count(F.lit(1)).alias("rows")))
    return reduce(DataFrame.unionByName, counts)

