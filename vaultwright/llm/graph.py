"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vaultwright.llm.scratch import written
from vaultwright.operators import graph


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the least node it is connected with, ``component``, for every node that
    has an edge ``a``-``b`` to another. Each round is a scratch table."""
    return graph.components(edges, written)
