"""Strict casts from delivered text to warehouse types.

The session runs with ANSI mode on, so a value that does not parse raises instead of
turning into NULL: a bad feed stops the load before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted forms of delivered text, after surrounding white space is dropped where
# that is allowed.
_INTEGER = r"^[+-]?[0-9]+$"
_DATE = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"
_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}([.]\d{1,6})?$"


def stripped(col: Column) -> Column:
    """The text without surrounding white space of any kind."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def _checked(col: Column, form: str, kind: str, what: str) -> Column:
    error = F.raise_error(F.concat(F.lit(f"{what}: "), col)).cast(kind)
    return F.when(col.isNull() | col.rlike(form), col.cast(kind)).otherwise(error)


def try_money(col: Column) -> Column:
    """``money_from_text``, but NULL where it would raise; likewise the other three."""
    return stripped(col).try_cast("decimal(10,2)")


def try_timestamp(col: Column) -> Column:
    return F.when(col.rlike(_TIMESTAMP), col.try_cast("timestamp_ntz"))


def try_date(col: Column) -> Column:
    return F.when(col.rlike(_DATE), col.try_cast("date"))


def try_int(col: Column) -> Column:
    return F.when(stripped(col).rlike(_INTEGER), stripped(col).try_cast("int"))


def money_from_text(col: Column) -> Column:
    """Amount text to ``decimal(10,2)``: surrounding white space dropped, halves rounded
    away from zero, more than eight integer digits or unreadable text an error."""
    return stripped(col).cast("decimal(10,2)")


def timestamp_from_text(col: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text (a ``T`` separator and up to six fractional digits
    allowed) to a timestamp without zone."""
    return _checked(col, _TIMESTAMP, "timestamp_ntz", "not a time")


def date_from_text(col: Column) -> Column:
    """``YYYY-MM-DD`` text, optionally followed by a time that is dropped, to a date."""
    return _checked(col, _DATE, "date", "not a date")


def int_from_text(col: Column, what: str = "value") -> Column:
    """Decimal digit text to a 32-bit integer. Surrounding white space and leading zeros
    are accepted; anything else (``12.0``, ``1e3``) raises."""
    return _checked(stripped(col), _INTEGER, "int", f"{what} is not an integer")


def epoch_millis_to_seconds_ntz(col: Column) -> Column:
    """Epoch milliseconds to the UTC wall-clock time of the whole second, without zone.

    The milliseconds are divided by 1000 with the remainder dropped. The result does not
    depend on the session time zone.
    """
    seconds = F.call_function("div", col.cast("long"), F.lit(1000))
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def load_date_of(year: int) -> Column:
    """The load date of a yearly run: 1 January of the year, 00:00."""
    return F.lit(f"{int(year):04d}-01-01 00:00:00").cast("timestamp_ntz")
