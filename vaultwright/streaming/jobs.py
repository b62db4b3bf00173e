"""Ready-to-run streaming jobs over a folder of raw feeds, as ``(spark, folder)``.

Stream state (checkpoints, sinks) lives in the folder's warehouse, so running a job
again resumes from its checkpoint and ends with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultwright import telecom
from vaultwright.plans import catalog
from vaultwright.plans.warehouse import Warehouse
from vaultwright.sources.store import read_table, with_partition
from vaultwright.streaming import traffic
from vaultwright.streaming.vault import stream_vault


def _streams(spark: SparkSession, folder: str) -> str:
    return f"{catalog.warehouse_for(spark, folder).root}/streams"


def stream_traffic_ods(spark: SparkSession, folder: str) -> DataFrame:
    """The typed traffic store filled by an exactly-once stream of the raw feed."""
    base = f"{_streams(spark, folder)}/traffic_ods"
    traffic.ingest_traffic(spark, folder, f"{base}/store", f"{base}/checkpoint")
    return read_table(spark, f"{base}/store", with_partition(telecom.TRAFFIC_TYPED))


def stream_traffic_user_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer yearly traffic totals kept up to date by a stream."""
    base = f"{_streams(spark, folder)}/traffic_user_year"
    traffic.stream_traffic(spark, folder, base, traffic.add_to_totals)
    return traffic.user_year_totals(spark, base)


def stream_traffic_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly records and bytes per device from a stream of session records."""
    base = f"{_streams(spark, folder)}/traffic_hourly"
    traffic.stream_traffic(spark, folder, base, traffic.add_to_hours)
    return traffic.hourly_bytes(spark, base)


def final_traffic_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours that the hourly stream has emitted, each once, when the stream was eleven days
    past it (run ``stream_traffic_hourly`` first)."""
    return traffic.final_hours(spark, f"{_streams(spark, folder)}/traffic_hourly")


def stream_vault_load(spark: SparkSession, folder: str) -> DataFrame:
    """The vault loaded from streamed feeds, one load per micro-batch; returns each vault
    table's row count."""
    wh = catalog.warehouse_for(spark, folder)
    streamed = Warehouse(spark, f"{wh.root}/streamed-vault")
    stream_vault(spark, folder, streamed, catalog.VAULT_YEARS)
    return catalog.table_counts(streamed)
