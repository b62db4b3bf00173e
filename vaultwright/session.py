"""A Spark session configured for the warehouse jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: strict casts, zone-free timestamps read as UTC wall-clock,
# adaptive execution to coalesce small shuffles, split skewed join partitions and turn
# joins with a small measured side into broadcasts at run time. A task that writes the
# partitions of several years keeps a file open for each, so that its rows need no sorting
# by year, which would spill to disk once a task's share outgrows its memory.
WAREHOUSE_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}


def apply_settings(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in WAREHOUSE_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "vaultwright", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the warehouse settings and any extra ``conf``."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**WAREHOUSE_SETTINGS, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()
