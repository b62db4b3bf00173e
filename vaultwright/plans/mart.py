"""Mart builds: one report year at a time, or a range of years in order."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, LongType, StructField, StructType

from vaultwright.operators.mart import (
    DIMENSIONS,
    FACT_COLUMNS,
    dimension_schema,
    fact_rows,
    new_dimension_rows,
    new_dimension_rows_by_year,
)
from vaultwright.operators.report import yearly_report, yearly_reports
from vaultwright.plans.concurrency import in_parallel
from vaultwright.plans.warehouse import Warehouse
from vaultwright.sources.store import append_rows, files_version, read_table, replace_partitions, with_partition

REPORT_YEAR = "report_year"


def dimension(wh: Warehouse, column: str) -> DataFrame:
    """The stored dimension of segment column ``column``: ``id`` and ``<column>_key``."""
    value_type = dict(DIMENSIONS)[column]
    return read_table(wh.spark, wh.mart_path(f"dim_{column}"), dimension_schema(column, value_type))


_MONEY = DecimalType(20, 2)
_FACT_TYPES = {"is_vip": BooleanType(), "payment_sum": _MONEY, "billing_sum": _MONEY}
FACT_SCHEMA = StructType([StructField(c, _FACT_TYPES.get(c, LongType())) for c in FACT_COLUMNS])


def facts(wh: Warehouse) -> DataFrame:
    """Every stored fact row with its report year."""
    return read_table(wh.spark, wh.mart_path("fact"), with_partition(FACT_SCHEMA, REPORT_YEAR))


def build_mart_year(wh: Warehouse, year: int, workers: int = 8) -> None:
    """Compute the report of ``year`` once, extend the five dimensions with its unseen
    values, and replace the year's facts. Running a year again changes nothing."""
    report = yearly_report(wh, year).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report.count()
        in_parallel(
            [
                lambda column=column: append_rows(
                    new_dimension_rows(dimension(wh, column), report, column), wh.mart_path(f"dim_{column}")
                )
                for column, _ in DIMENSIONS
            ],
            workers,
        )
        dims = {column: dimension(wh, column) for column, _ in DIMENSIONS}
        rows = fact_rows(report, dims).withColumn(REPORT_YEAR, F.lit(int(year)))
        replace_partitions(rows, wh.mart_path("fact"), [int(year)], column=REPORT_YEAR)
    finally:
        report.unpersist()


def backfill_mart(wh: Warehouse, years: Iterable[int], run_id: str | None = None, workers: int = 8) -> None:
    """Build the mart for ``years`` as building them one by one in ascending order would,
    skipping years the ledger records as built under ``run_id``: by default, as built from
    the vault in its present state.

    The reports of all pending years are computed in one pass and kept for the rest of
    the job; each dimension takes all their unseen values in one append, numbered by the
    first year holding them and then by value (the ids a year-by-year build gives); the
    facts of all pending years are written in one job.
    """
    run_id = run_id or f"mart-{files_version(wh.spark, wh.root, '/(hub|link|sat)/')}"
    done = wh.ledger.done(run_id)
    pending = [y for y in sorted(set(int(y) for y in years)) if f"mart:{y}" not in done]
    if not pending:
        return
    reports = yearly_reports(wh, pending).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reports.count()
        in_parallel(
            [
                lambda column=column: append_rows(
                    new_dimension_rows_by_year(dimension(wh, column), reports, column), wh.mart_path(f"dim_{column}")
                )
                for column, _ in DIMENSIONS
            ],
            workers,
        )
        dims = {column: dimension(wh, column) for column, _ in DIMENSIONS}
        rows = fact_rows(reports.withColumn(REPORT_YEAR, F.col("billing_year")), dims, keep=(REPORT_YEAR,))
        replace_partitions(rows, wh.mart_path("fact"), pending, column=REPORT_YEAR)
    finally:
        reports.unpersist()
    wh.ledger.mark_many(run_id, [f"mart:{year}" for year in pending])


def resolved_facts(wh: Warehouse, years: Iterable[int] | None = None) -> DataFrame:
    """Fact rows with every id replaced by its dimension value."""
    out = facts(wh)
    if years is not None:
        out = out.where(F.col(REPORT_YEAR).isin(sorted(set(int(y) for y in years))))
    for column, _ in DIMENSIONS:
        dim = dimension(wh, column).select(F.col("id").alias(f"{column}_id"), F.col(f"{column}_key").alias(column))
        out = out.join(dim, f"{column}_id")
    return out.select(
        "billing_year", "legal_type", "district", "billing_mode", "registration_year", "is_vip",
        "payment_sum", "billing_sum", "issue_cnt", "traffic_amount",
    )
