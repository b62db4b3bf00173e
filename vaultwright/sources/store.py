"""Parquet tables of the warehouse.

Year-partitioned tables (typed and hashed stores, satellites, facts) are replaced one
partition at a time with dynamic partition overwrite, so a failing job leaves the old
year in place and the other years are never touched. Hubs, links and dimensions are
append-only. A small ledger records finished units of work so that an interrupted
backfill can resume without redoing or doubling anything.
"""

from __future__ import annotations

import contextlib
import hashlib
import datetime as dt
import re
import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

PARTITION = "load_year"

_LEDGER_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("unit", StringType()),
        StructField("done_at", TimestampNTZType()),
    ]
)


def with_partition(schema: StructType, column: str = PARTITION) -> StructType:
    """``schema`` plus an integer partition column."""
    return StructType([*schema.fields, StructField(column, IntegerType(), True)])


def read_table(spark: SparkSession, path: str, schema: StructType, base: str | None = None) -> DataFrame:
    """Read a warehouse table with its declared schema; a table never written is empty. If
    ``path`` names some of its partition folders, ``base`` is the table's own folder."""
    options = {} if base is None else {"basePath": base}
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema).limit(0)  # known to be empty when a join is planned
        raise


def _partition_files(spark: SparkSession, path: str, schema: StructType, column: str, values) -> dict[int, set[str]]:
    """Data files of the listed partitions only, found with one glob over those partition
    folders, so the listing does not grow with the table's other partitions."""
    values = sorted({int(v) for v in values})
    if not values:
        return {}
    data_schema = StructType([f for f in schema.fields if f.name != column])
    pattern = f"{path}/{column}={{{','.join(str(v) for v in values)}}}"
    folder = re.compile(rf"/{re.escape(column)}=(-?\d+)/")
    files: dict[int, set[str]] = {}
    for f in read_table(spark, pattern, data_schema).inputFiles():
        m = folder.search(f)
        if m:
            files.setdefault(int(m.group(1)), set()).add(f)
    return files


def files_version(spark: SparkSession, paths: str | list[str], pattern: str = "") -> str:
    """A short name for the present state of all files below ``paths`` whose path matches:
    it changes when a file is added, removed or replaced, also under its old name."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    state = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    row = files.where(F.col("path").rlike(pattern)).agg(F.count(F.lit(1)).alias("n"), F.sum(state).alias("state")).first()
    return f"{row.n}:{row.state}"


def replace_partitions(
    df: DataFrame, path: str, values: list[int] | tuple[int, ...], column: str = PARTITION
) -> None:
    """Make partitions ``values`` of the table at ``path`` hold exactly the rows of ``df``.

    Rows of other partitions in ``df`` are ignored. Partitions that receive rows are
    swapped in by one dynamic-overwrite job; listed partitions that receive none are then
    emptied. Other partitions are left alone.
    """
    spark = df.sparkSession
    schema = df.schema
    values = sorted({int(v) for v in values})
    before = _partition_files(spark, path, schema, column, values)
    (
        df.where(F.col(column).isin(values))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
    stale = [v for v in values if v in before]
    if not stale:
        return
    after = _partition_files(spark, path, schema, column, stale)
    data_schema = StructType([f for f in schema.fields if f.name != column])
    for v in stale:
        if before[v] & after.get(v, set()):
            spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(f"{path}/{column}={v}")


def stored(df: DataFrame, folder: str) -> DataFrame:
    """``df`` computed once, as a table of its own below ``folder`` that is read back. It
    stays there until you expire it, since results may still be read from it."""
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, path: str, work: str) -> None:
    """Make the unpartitioned table at ``path`` hold exactly ``df``, which may be read from it.
    A full copy below ``work`` comes first, and remains should the replacement stop half-way."""
    stored(df, work).write.mode("overwrite").parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path``."""
    df.write.mode("append").parquet(path)


class Ledger:
    """Finished units of work per run, kept as JSON rows beside the tables.

    ``record`` queues a finished unit and ``flush`` writes the queue in one job. A unit
    whose record is lost in a crash is simply redone on restart, which is safe because
    every unit replaces or appends idempotently.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._pending: list[tuple[str, str]] = []
        self._lock = threading.Lock()

    def record(self, run_id: str, unit: str) -> None:
        with self._lock:
            self._pending.append((run_id, unit))

    def flush(self) -> None:
        with self._lock:
            pending, self._pending = self._pending, []
        by_run: dict[str, list[str]] = {}
        for run_id, unit in pending:
            by_run.setdefault(run_id, []).append(unit)
        for run_id, units in by_run.items():
            self.mark_many(run_id, units)

    @contextlib.contextmanager
    def flushing(self, every_seconds: float = 2.0):
        """Flush queued records in the background while the block runs, and at its end."""
        stop = threading.Event()

        def loop() -> None:
            while not stop.wait(every_seconds):
                self.flush()

        worker = threading.Thread(target=loop, daemon=True)
        worker.start()
        try:
            yield self
        finally:
            stop.set()
            worker.join()
            self.flush()

    @staticmethod
    def _folder(name: str) -> str:
        return re.sub(r"[^A-Za-z0-9_.-]", "-", name)

    def done(self, run_id: str) -> set[str]:
        try:
            rows = (
                self.spark.read.schema(_LEDGER_SCHEMA)
                .json(f"{self.path}/run={self._folder(run_id)}")
                .where(F.col("run_id") == run_id)
                .select("unit")
                .distinct()
                .collect()
            )
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return set()
            raise
        return {r.unit for r in rows}

    def mark_many(self, run_id: str, units: list[str]) -> None:
        """Record several finished units with one write."""
        if not units:
            return
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        digest = hashlib.sha256("|".join(sorted(units)).encode()).hexdigest()[:12]
        name = self._folder(units[0]) + (f"-and-{len(units) - 1}-more-{digest}" if len(units) > 1 else "")
        target = f"{self.path}/run={self._folder(run_id)}/entry={name}"
        rows = [(run_id, unit, now) for unit in units]
        self.spark.createDataFrame(rows, _LEDGER_SCHEMA).coalesce(1).write.mode("overwrite").json(target)

    def mark(self, run_id: str, unit: str) -> None:
        # One folder per unit: concurrent writers never share a commit directory.
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        target = f"{self.path}/run={self._folder(run_id)}/entry={self._folder(unit)}"
        self.spark.createDataFrame([(run_id, unit, now)], _LEDGER_SCHEMA).coalesce(1).write.mode("overwrite").json(target)
