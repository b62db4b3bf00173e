"""The vault loaded from streamed feeds, one load per micro-batch.

Each micro-batch of a feed lands, as delivered, in a landing folder of its own (rewritten
if the batch is replayed after a restart). The years the batch touches are then reloaded
from everything landed so far and the later years replayed, so every satellite year is
again judged against complete earlier years, exactly as the yearly loads would judge it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultwright import telecom
from vaultwright.plans import load
from vaultwright.plans.warehouse import Warehouse
from vaultwright.sources.store import PARTITION, read_table
from vaultwright.specs import FeedSpec
from vaultwright.streaming.traffic import read_feed_stream


def _feed_stream(spark: SparkSession, folder: str, feed: FeedSpec) -> DataFrame:
    return read_feed_stream(spark, folder, feed)


def _micro_batch_load(wh: Warehouse, feed: FeedSpec, landing: str, years: list[int]):
    def load_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{landing}/batch={batch_id}")
        landed = read_table(wh.spark, landing, feed.source_schema)
        touched = [
            r[0]
            for r in load.typed_years(batch, feed, years).select(PARTITION).distinct().collect()
        ]
        if not touched:
            return
        first = min(touched)
        later = [y for y in years if y >= first]
        load.stage_feed(wh, feed, landed, later)
        load.load_keys(wh, {feed.name: later})
        load.replay_satellites(wh, feed, later)

    return load_batch


def stream_vault(spark: SparkSession, folder: str, wh: Warehouse, feed_years: dict[str, list[int]]) -> None:
    """Run one streaming load per feed until the delivered files are consumed."""
    for name, years in feed_years.items():
        feed = telecom.FEEDS[name]
        landing = f"{wh.root}/landing/{name}"
        query = (
            _feed_stream(spark, folder, feed)
            .writeStream.foreachBatch(_micro_batch_load(wh, feed, landing, sorted(years)))
            .option("checkpointLocation", f"{wh.root}/_streams/{name}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

