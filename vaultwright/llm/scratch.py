"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_folder(spark: SparkSession) -> str:
    """A new folder name under the session's ``spark.checkpoint.dir``.

    Without that setting only a local session may go on: it gets a temporary folder, which
    the executors of a cluster could not share.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        shared = tempfile.mkdtemp(prefix="vaultwright-")
        spark.sparkContext.setCheckpointDir(shared)
    return f"{shared.rstrip('/')}/llm-{uuid.uuid4().hex}"


def written(df: DataFrame, **options: str) -> DataFrame:
    """The rows of ``df``, computed once and read back from a scratch table of Parquet files
    written with ``options``."""
    spark = df.sparkSession
    folder = scratch_folder(spark)
    df.write.options(compression="zstd", **options).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
