"""Streaming traffic: exactly-once ingest, running yearly totals and hourly device bytes.

No record is dropped, however late it comes, and a resent one counts once. Each micro-batch
is compared with the records already stored for the same days, new ones are stored by month,
and only they go on to the results. Files of other days are skipped by their folders and
statistics, so a batch costs what its own days hold, however long the stream has run, and
nothing depends on state in memory.

Every write replaces what the same micro-batch wrote before, so a batch that is replayed after
a restart neither loses nor repeats a record.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from vaultwright import telecom
from vaultwright.operators.conform import conform_traffic
from vaultwright.sources.store import PARTITION, read_table, with_partition

# An hour is final this long after it: most records come within ten days.
LATENESS = dt.timedelta(days=11)
RECORD_KEY = ["user_id", "device_id", "time_stamp", "bytes_sent", "bytes_received"]
TOTAL_BUCKETS = 16  # parts of a year's totals that are rewritten on their own

_BATCH, _MONTH, _BUCKET = "batch", "month", "bucket"
_TOTALS = "user_id int, traffic_amount long, applied long, billing_year int, bucket int"
_HOURS = "device_id string, hour_start timestamp_ntz, records long, sent long, received long"


def read_feed_stream(spark: SparkSession, folder: str, spec, files_per_batch: int | None = None) -> DataFrame:
    """The raw feed ``<folder>/<source table>.parquet`` as a stream with its declared
    schema. The feed may be one file (the folder is watched for that file name) or a
    folder of files (watched for new files)."""
    target = f"{folder.rstrip('/')}/{spec.source_table}.parquet"
    files = spark.read.schema(spec.source_schema).parquet(target).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(f"/{spec.source_table}.parquet")
    reader = spark.readStream.schema(spec.source_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if single:
        return reader.option("pathGlobFilter", f"{spec.source_table}.parquet").parquet(folder)
    return reader.parquet(target)


def read_traffic_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw traffic feed of ``folder`` as a stream."""
    return read_feed_stream(spark, folder, telecom.TRAFFIC, files_per_batch)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def start_traffic_ingest(
    spark: SparkSession, folder: str, store: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start streaming the raw traffic feed into the typed store partitioned by year,
    until the files present are consumed.

    The file sink commits each micro-batch in its metadata log, so a restart from
    ``checkpoint`` neither loses nor repeats a row. Text that does not cast fails the
    stream.
    """
    raw = read_traffic_stream(spark, folder, files_per_batch)
    typed = conform_traffic(raw).withColumn(PARTITION, F.year("time_stamp").cast("int"))
    return (
        typed.writeStream.format("parquet")
        .partitionBy(PARTITION)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(store)
    )


def ingest_traffic(spark: SparkSession, folder: str, store: str, checkpoint: str) -> None:
    """Stream the raw traffic feed into the typed store and wait until it is consumed."""
    _run(start_traffic_ingest(spark, folder, store, checkpoint))


def _replace(rows: DataFrame, path: str, *partitions: str) -> None:
    """Write ``rows`` in place of those partitions of the table that they belong to, each in
    one file unless it is large."""
    rows = rows.hint("rebalance", *partitions)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def _schema(text: str) -> StructType:
    return StructType.fromDDL(text)


def _month(time: str) -> Column:
    return F.date_format(time, "yyyy-MM").alias(_MONTH)


def _at(time: dt.date | dt.datetime) -> Column:
    return F.lit(str(time)).cast("timestamp_ntz")


def _on_days(days: list[dt.date]) -> Column:
    """Whether ``time_stamp`` is on one of the days, as ranges that reach the files' statistics."""
    day, days = dt.timedelta(days=1), set(days)
    firsts, lasts = sorted(d for d in days if d - day not in days), sorted(d for d in days if d + day not in days)
    ranges = [(F.col("time_stamp") >= _at(a)) & (F.col("time_stamp") < _at(b + day)) for a, b in zip(firsts, lasts, strict=True)]
    return reduce(Column.__or__, ranges)


def new_records(batch: DataFrame, batch_id: int, path: str, columns: list[str]) -> DataFrame:
    """The distinct typed records of a micro-batch that no earlier one had, equal in
    ``columns`` (NULLs being equal), after storing them below ``path``. Records without a time
    are left out."""
    schema = StructType([f for f in batch.schema.fields if f.name in columns]).add(_MONTH, StringType())
    batch = batch.select(columns).where("time_stamp is not null")
    days = [row[0] for row in batch.select(F.to_date("time_stamp")).distinct().collect()]
    if not days:
        return batch
    months = ",".join(sorted({f"{day:%Y-%m}" for day in days}))

    def stored() -> DataFrame:
        rows = read_table(batch.sparkSession, f"{path}/{_MONTH}={{{months}}}", with_partition(schema, _BATCH), base=path)
        return rows.where(_on_days(days))

    earlier = stored().where(F.col(_BATCH) < batch_id).select(*columns, F.lit(1).alias("known"))
    seen = batch.select(*columns, F.lit(0).alias("known")).unionByName(earlier)
    fresh = seen.groupBy(*columns).agg(F.max("known").alias("known")).where("known = 0")
    _replace(fresh.select(*columns, _month("time_stamp"), F.lit(batch_id).alias(_BATCH)), path, _MONTH, _BATCH)
    return stored().where(F.col(_BATCH) == batch_id).select(columns)


def add_to_totals(batch: DataFrame, batch_id: int, base: str) -> None:
    """Add a micro-batch of typed records to the yearly totals per customer.

    The totals are stored by year and part of the customers; each part knows the last batch
    that it has, so a batch that stopped half-way is added to the other parts only.
    """
    records = new_records(batch, batch_id, f"{base}/records", RECORD_KEY)
    keys = ["billing_year", _BUCKET]
    added = records.groupBy(F.year("time_stamp").cast("int").alias("billing_year"), "user_id").agg(
        F.sum(F.col("bytes_sent") + F.col("bytes_received")).alias("traffic_amount")
    )
    added = added.withColumn(_BUCKET, F.pmod(F.xxhash64("user_id"), F.lit(TOTAL_BUCKETS)).cast("int"))
    years = [row[0] for row in added.select("billing_year").distinct().collect()]
    stored = read_table(batch.sparkSession, f"{base}/totals", _schema(_TOTALS)).where(F.col("billing_year").isin(years))
    added = added.join(stored.where(F.col("applied") == batch_id).select(keys).distinct(), keys, "left_anti")
    current = stored.join(added.select(keys).distinct(), keys, "left_semi").select(added.columns)
    merged = current.unionByName(added).groupBy(*keys, "user_id").agg(F.sum("traffic_amount").alias("traffic_amount"))
    _replace(merged.withColumn("applied", F.lit(batch_id)), f"{base}/totals", *keys)


def user_year_totals(spark: SparkSession, base: str) -> DataFrame:
    """The totals as of the last micro-batch."""
    return read_table(spark, f"{base}/totals", _schema(_TOTALS)).select("billing_year", "user_id", "traffic_amount")


def _summed(hours: DataFrame) -> DataFrame:
    sums = [F.sum(c).cast("long").alias(c) for c in ("records", "sent", "received")]
    return hours.groupBy("device_id", "hour_start").agg(*sums)


def _ended(until: dt.datetime) -> Column:
    """Whether an hour was over at ``until``."""
    return F.col("hour_start") + F.expr("interval 1 hour") <= _at(until)


def _closed_before(spark: SparkSession, base: str, batch_id: int | None = None) -> dt.datetime:
    """The time before which hours are final, after all micro-batches or those before one."""
    newest = read_table(spark, f"{base}/clock", _schema("newest timestamp_ntz, batch long"))
    newest = newest if batch_id is None else newest.where(F.col(_BATCH) < batch_id)
    return (newest.agg(F.max("newest")).first()[0] or dt.datetime(1970, 1, 1)) - LATENESS


def add_to_hours(batch: DataFrame, batch_id: int, base: str) -> None:
    """Add a micro-batch of typed records to the hourly bytes per device.

    Hours that the newest record has left ``LATENESS`` behind are written to ``final``, each
    once. Records that come after that are added up in ``late``, apart from it.
    """
    spark, hour = batch.sparkSession, F.date_trunc("hour", "time_stamp").cast("timestamp_ntz")
    records = new_records(batch, batch_id, f"{base}/records", telecom.TRAFFIC_TYPED.fieldNames())
    hours = records.groupBy("device_id", hour.alias("hour_start")).agg(
        F.count("*").alias("records"), F.sum("bytes_sent").alias("sent"), F.sum("bytes_received").alias("received")
    )
    newest = batch.agg(F.max("time_stamp").alias("newest")).withColumn(_BATCH, F.lit(batch_id))
    _replace(newest, f"{base}/clock", _BATCH)
    was, now = _closed_before(spark, base, batch_id), _closed_before(spark, base, batch_id + 1)
    hours.where(_ended(was)).write.mode("overwrite").parquet(f"{base}/late/{_BATCH}={batch_id}")
    still_open = hours.where(~_ended(was)).select("*", _month("hour_start"), F.lit(batch_id).alias(_BATCH))
    _replace(still_open, f"{base}/open", _MONTH, _BATCH)
    closing = read_table(spark, f"{base}/open", _schema(f"{_HOURS}, month string, batch long"))
    months = F.col(_MONTH).between(f"{was - dt.timedelta(hours=1):%Y-%m}", f"{now:%Y-%m}")
    hours_there = (F.col("hour_start") >= _at(was - dt.timedelta(hours=1))) & (F.col("hour_start") < _at(now))
    closing = closing.where(months & hours_there & (F.col(_BATCH) <= batch_id))
    final = _summed(closing.where(~_ended(was) & _ended(now)))
    final.write.mode("overwrite").parquet(f"{base}/final/{_BATCH}={batch_id}")


def final_hours(spark: SparkSession, base: str) -> DataFrame:
    """The hours emitted so far, without what came later."""
    return read_table(spark, f"{base}/final", _schema(_HOURS)).select(_schema(_HOURS).fieldNames())


def hourly_bytes(spark: SparkSession, base: str) -> DataFrame:
    """Every hour with all its records: those emitted, those still open and late records."""
    columns = _schema(_HOURS).fieldNames()
    still_open = read_table(spark, f"{base}/open", _schema(_HOURS)).where(~_ended(_closed_before(spark, base))).select(columns)
    late = read_table(spark, f"{base}/late", _schema(_HOURS)).select(columns)
    return _summed(final_hours(spark, base).unionByName(late).unionByName(still_open))


def stream_traffic(
    spark: SparkSession, folder: str, base: str, add: Callable[[DataFrame, int, str], None], files_per_batch: int | None = None
) -> None:
    """Stream the raw traffic feed through ``add`` (``add_to_totals`` or ``add_to_hours``),
    which keeps its tables below ``base``, until the files present are consumed."""
    typed = conform_traffic(read_traffic_stream(spark, folder, files_per_batch))
    query = (
        typed.writeStream.foreachBatch(lambda batch, batch_id: add(batch, batch_id, base))
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
