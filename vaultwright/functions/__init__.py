"""Column expressions shared by every job: keys and fingerprints, casts, periods, years."""

from vaultwright.functions.hashing import canonical_text, hash_key
from vaultwright.functions.casts import (
    epoch_millis_to_seconds_ntz,
    load_date_of,
    money_from_text,
    int_from_text,
    date_from_text,
    timestamp_from_text,
)
from vaultwright.functions.periods import period_year, year_range

__all__ = [
    "canonical_text",
    "hash_key",
    "epoch_millis_to_seconds_ntz",
    "load_date_of",
    "money_from_text",
    "int_from_text",
    "date_from_text",
    "timestamp_from_text",
    "period_year",
    "year_range",
]
