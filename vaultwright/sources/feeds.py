"""Raw feed readers. A feed is read with its declared source schema, never inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultwright.specs import FeedSpec


def read_feed(spark: SparkSession, feed: FeedSpec, path: str) -> DataFrame:
    """Read one raw feed from Parquet at ``path`` with the feed's source schema."""
    return spark.read.schema(feed.source_schema).parquet(path)


def read_feeds(spark: SparkSession, feeds: dict[str, FeedSpec], folder: str) -> dict[str, DataFrame]:
    """Read every feed from ``<folder>/<source table>.parquet``."""
    base = folder.rstrip("/")
    return {name: read_feed(spark, f, f"{base}/{f.source_table}.parquet") for name, f in feeds.items()}
