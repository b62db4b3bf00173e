"""Casts accept only the promised forms, and changed inputs lead to changed results."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from vaultwright.functions import casts
from vaultwright.sources.store import files_version


def cast_one(spark, text, cast):
    return spark.createDataFrame([(text,)], "x string").select(cast(F.col("x")).alias("y")).first().y


def test_any_surrounding_white_space_is_dropped_from_numbers(spark):
    for text in ("12\t", "\t12", "12\n", " 0012 "):
        assert cast_one(spark, text, casts.int_from_text) == 12
        assert cast_one(spark, text, casts.try_int) == 12


@pytest.mark.parametrize(
    ("text", "strict", "lenient"),
    [
        ("2015-03-01 junk", casts.date_from_text, casts.try_date),
        ("2015", casts.date_from_text, casts.try_date),
        ("2015", casts.timestamp_from_text, casts.try_timestamp),
        ("12.0", casts.int_from_text, casts.try_int),
    ],
)
def test_other_forms_fail_the_load_and_are_found_beforehand(spark, text, strict, lenient):
    with pytest.raises(PySparkException):
        cast_one(spark, text, strict)
    assert cast_one(spark, text, lenient) is None


def test_dates_may_carry_a_time(spark):
    assert cast_one(spark, "2015-03-01 10:00:00", casts.date_from_text) == dt.date(2015, 3, 1)


def test_a_file_replaced_under_its_name_has_a_new_version(spark, tmp_path):
    path = str(tmp_path / "feed")
    spark.range(3).write.parquet(path)
    before = files_version(spark, path)
    assert files_version(spark, path) == before
    spark.range(4).write.mode("overwrite").parquet(path)
    assert files_version(spark, path) != before
