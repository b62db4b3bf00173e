"""The streamed typed store survives a stop between micro-batches."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from vaultwright import telecom
from vaultwright.operators.conform import conform_traffic
from vaultwright.sources.store import read_table, with_partition
from vaultwright.streaming.traffic import start_traffic_ingest


def test_stop_and_restart_keeps_every_row_once(spark, tmp_path):
    raw = spark.read.schema(telecom.TRAFFIC_SOURCE).parquet(f"{data_dir('sf0.01')}/stg_traffic.parquet")
    feed_folder = str(tmp_path / "feeds")
    raw.repartition(6).write.parquet(f"{feed_folder}/stg_traffic.parquet")
    store, checkpoint = str(tmp_path / "store"), str(tmp_path / "checkpoint")

    first = start_traffic_ingest(spark, feed_folder, store, checkpoint, files_per_batch=1)
    deadline = time.time() + 120
    while not first.recentProgress and time.time() < deadline:
        time.sleep(0.2)
    first.stop()
    partial = read_table(spark, store, with_partition(telecom.TRAFFIC_TYPED)).count()
    assert 0 < partial < raw.count()

    start_traffic_ingest(spark, feed_folder, store, checkpoint, files_per_batch=2).awaitTermination()
    stored = read_table(spark, store, with_partition(telecom.TRAFFIC_TYPED))
    expected = conform_traffic(raw).withColumn("load_year", F.year("time_stamp"))
    assert_same_rows(stored, [tuple(r) for r in expected.collect()], stored.columns)
