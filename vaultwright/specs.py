"""Declarations that drive the generic vault operators.

A feed names its raw source, how to type it, the column that dates a row, the hubs whose
business keys it carries, its link, and the satellites that keep its attribute history.
The telecom model in :mod:`vaultwright.telecom` is one set of these declarations; the
operators work on any other set the same way.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class HubSpec:
    """A hub keeps one row per business key: ``<name>_pk``, ``<name>_key``."""

    name: str

    @property
    def table(self) -> str:
        return f"hub_{self.name}"

    @property
    def pk(self) -> str:
        return f"{self.name}_pk"

    @property
    def key(self) -> str:
        return f"{self.name}_key"


@dataclass(frozen=True)
class LinkSpec:
    """A link keeps one row per combination of its hubs' keys, hashed in ``hubs`` order."""

    name: str
    pk: str
    hubs: tuple[HubSpec, ...]

    @property
    def table(self) -> str:
        return f"link_{self.name}"

    @property
    def columns(self) -> list[str]:
        return [self.pk, *[h.pk for h in self.hubs], *[h.key for h in self.hubs], "load_date", "record_source"]


@dataclass(frozen=True)
class SatSpec:
    """A satellite keeps insert-only versions of ``attributes`` of a hub or link row.

    ``parent`` is the hub or link whose key the satellite hangs off; the fingerprint
    ``hashdiff`` hashes the attributes in declared order. ``effective`` names the attribute that
    is the time a version takes effect, if one is.
    """

    name: str
    parent: HubSpec | LinkSpec
    hashdiff: str
    attributes: tuple[str, ...]
    effective: str | None = None

    @property
    def table(self) -> str:
        return f"sat_{self.name}"

    @property
    def parent_pk(self) -> str:
        return self.parent.pk

    @property
    def columns(self) -> list[str]:
        return [self.parent_pk, self.hashdiff, *self.attributes, "effective_from", "load_date", "record_source"]

    @property
    def derived(self) -> list[str]:
        """Columns that follow from the attributes, and so are neither stored nor shuffled."""
        return [self.hashdiff, *(["effective_from"] if self.effective else [])]


@dataclass(frozen=True)
class FeedSpec:
    """One raw feed and everything its yearly load writes.

    ``conform`` types the raw rows; ``year_column`` dates a typed row (its year is the
    load that takes it); ``hub_keys`` gives each hub's business key as text;
    ``effective_from`` is the time a version takes effect.
    """

    name: str
    source_table: str
    source_schema: StructType
    conform: Callable[[DataFrame], DataFrame]
    conformed_schema: StructType
    year_column: str
    hub_keys: tuple[tuple[HubSpec, Callable[[], Column]], ...]
    link: LinkSpec
    satellites: tuple[SatSpec, ...]
    effective_from: Callable[[], Column]
    # Optional filter on raw columns that keeps at least the rows of years
    # [first, last]; it lets the scan skip row groups. The exact year test follows.
    source_years: Callable[[int, int], Column] | None = None

    @property
    def hubs(self) -> tuple[HubSpec, ...]:
        return tuple(h for h, _ in self.hub_keys)

    @property
    def record_source(self) -> str:
        return self.name
