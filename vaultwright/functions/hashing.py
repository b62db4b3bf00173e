"""Hash keys and change fingerprints (hashdiffs).

A key is the lower-case hex MD5 of its parts. Each part is written as
``<character length>:<text>``, or ``~`` when it is NULL, and the parts are joined with
``;``. The length prefix keeps ``('a;b', 'c')`` apart from ``('a', 'b;c')`` and the NULL
marker keeps ``('a', NULL)`` apart from ``(NULL, 'a')``, which a bare ``concat_ws`` would
merge. Text is hashed as delivered: no trimming or case folding. A key is never NULL.

Non-text parts are first turned into one canonical text, so that a value hashes alike in
every feed: integers in decimal digits, money with its two decimals, timestamps as
``yyyy-MM-dd HH:mm:ss.SSSSSS``, dates as ``yyyy-MM-dd`` and booleans as ``true``/``false``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_TEXT = "yyyy-MM-dd"


def canonical_text(col: Column, data_type: DataType) -> Column:
    """The canonical text of a typed value, NULL staying NULL."""
    if isinstance(data_type, StringType):
        return col
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return F.date_format(col, TIMESTAMP_TEXT)
    if isinstance(data_type, DateType):
        return F.date_format(col, DATE_TEXT)
    if isinstance(data_type, (IntegralType, DecimalType, BooleanType)):
        return col.cast("string")
    if isinstance(data_type, (DoubleType, FloatType)):
        return (col + F.lit(0.0)).cast("string")  # -0.0 equals 0.0
    raise TypeError(f"no canonical text for {data_type.simpleString()}")


def _part(text: Column) -> Column:
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("~"))


def hash_key(*texts: Column) -> Column:
    """MD5 key of one or more text columns (see the module docstring)."""
    if not texts:
        raise ValueError("a key needs at least one part")
    return F.md5(F.concat_ws(";", *[_part(t) for t in texts]))
