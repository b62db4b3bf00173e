"""Dimensions and facts of the star-schema mart.

A dimension gives each segment value a surrogate ``id``. New values get ids after the
current maximum, in value order; ids already given never change and NULL is never a
member. The fact table holds one row per report row whose five segment values are all
present, with the values swapped for their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, StringType, StructField, StructType

# Segment columns that become dimensions, with the type of their values.
DIMENSIONS: tuple[tuple[str, DataType], ...] = (
    ("billing_year", IntegerType()),
    ("legal_type", StringType()),
    ("district", StringType()),
    ("billing_mode", StringType()),
    ("registration_year", IntegerType()),
)

FACT_COLUMNS = [
    "billing_year_id",
    "legal_type_id",
    "district_id",
    "billing_mode_id",
    "registration_year_id",
    "is_vip",
    "payment_sum",
    "billing_sum",
    "issue_cnt",
    "traffic_amount",
]


def dimension_schema(column: str, value_type: DataType) -> StructType:
    return StructType([StructField("id", LongType()), StructField(f"{column}_key", value_type)])


def new_dimension_rows(existing: DataFrame, report: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` in ``report`` missing from the dimension, with new ids.

    The values are de-duplicated and anti-joined in parallel; only the new members of one
    dimension (a handful of segment values) meet in one task to be numbered.
    """
    key = f"{column}_key"
    top = existing.agg(F.max("id")).first()[0] or 0
    values = report.select(F.col(column).alias(key)).where(F.col(key).isNotNull()).distinct()
    fresh = values.join(existing.select(key), key, "left_anti")
    return fresh.select(
        (F.lit(int(top)) + F.row_number().over(Window.orderBy(key))).cast("long").alias("id"), key
    )


def new_dimension_rows_by_year(existing: DataFrame, reports: DataFrame, column: str) -> DataFrame:
    """New members of a dimension from the reports of several years at once.

    Members get ids in the order a year-by-year build would give them: by the first
    report year holding the value, then by value.
    """
    key = f"{column}_key"
    top = existing.agg(F.max("id")).first()[0] or 0
    first = (
        reports.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias(key))
        .agg(F.min("billing_year").alias("_first_year"))
    )
    fresh = first.join(existing.select(key), key, "left_anti")
    order = Window.orderBy("_first_year", key)
    return fresh.select((F.lit(int(top)) + F.row_number().over(order)).cast("long").alias("id"), key)


def fact_rows(report: DataFrame, dimensions: dict[str, DataFrame], keep: tuple[str, ...] = ()) -> DataFrame:
    """Report rows with their five segment values swapped for dimension ids; rows with a
    NULL segment value find no member and drop out. ``keep`` names report columns to
    carry along."""
    out = report
    for column, _ in DIMENSIONS:
        dim = dimensions[column].select(F.col("id").alias(f"{column}_id"), F.col(f"{column}_key").alias(column))
        out = out.join(dim, column)
    return out.select(*FACT_COLUMNS, *keep)
