"""Documents whose word shingles overlap, joined by T-occurrence search.

A document x that is similar to a different one shares at least T = similarity * |x| of its
shingles with it, so T of them occur in two documents or more. Counting every shingle once
over the corpus leaves only such documents. Of those, two similar ones also share one of
their |x| - T + 1 rarest shingles; these keys gather them into neighbourhoods.

A neighbourhood is searched with inverted lists from shingle to documents. For each document
the short lists of its shingles are merged; what occurs often enough is looked up in the long
lists by binary search (DivideSkip). Documents with equal shingle sets are searched once, and
documents already connected with the first need no search of their own: whatever lies outside
searches for them. A larger neighbourhood is cut into parts, and every two parts are searched
together, so no task holds more than two.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.llm import exchange
from vaultwright.llm.graph import components
from vaultwright.llm.hashing import mixed
from vaultwright.llm.memory import release, released
from vaultwright.llm.scratch import written
from vaultwright.llm.shingles import shingle_sets

PART_SHINGLES = 1 << 20
HEAP_ENTRIES = 1000  # beyond this, counting merges lists faster than a heap


class InvertedLists:
    """For every shingle of some sets, the sets that hold it in ascending order."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(x) for x in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self._holders = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self._shingles, starts = np.unique(shingles[order], return_index=True)
        self._cuts = np.append(starts, len(shingles))

    def lists(self, query: np.ndarray) -> list[np.ndarray]:
        """The lists of the query's shingles, the shortest first; absent ones are left out."""
        at = np.searchsorted(self._shingles, query)
        at = at[at < len(self._shingles)]
        at = at[np.isin(self._shingles[at], query, assume_unique=True)]
        found = [self._holders[self._cuts[i] : self._cuts[i + 1]] for i in at]
        return sorted(found, key=len)

    def similar(self, query: np.ndarray, similarity: Fraction) -> list[int]:
        """The sets with intersection / union of at least ``similarity`` with the query."""
        need = -(-len(query) * similarity.numerator // similarity.denominator)
        lists = self.lists(query)
        if len(lists) < need:
            return []
        # More long lists mean less merging and more probing; the constant balances both.
        n_long = min(need - 1, int(need / (0.0085 * np.log2(len(lists[-1]) + 1) + 1)))
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        candidates, counts = self._merged(short)
        often = counts >= need - n_long
        candidates, counts = candidates[often], counts[often]
        for left, holders in zip(range(len(long), 0, -1), long, strict=True):
            hopeful = counts + left >= need
            candidates, counts = candidates[hopeful], counts[hopeful]
            if not len(candidates):
                return []
            at = np.minimum(holders.searchsorted(candidates), len(holders) - 1)
            counts = counts + (holders[at] == candidates)
        unions = len(query) + self.sizes[candidates] - counts
        return candidates[counts * similarity.denominator >= unions * similarity.numerator].tolist()

    def _merged(self, lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The sets on any of the lists, ascending, and on how many each is."""
        if sum(map(len, lists)) <= HEAP_ENTRIES:
            runs = [(key, sum(1 for _ in run)) for key, run in groupby(heapq.merge(*(x.tolist() for x in lists)))]
            return np.array([x for x, _ in runs], np.int64), np.array([n for _, n in runs], np.int64)
        counts = np.bincount(np.concatenate(lists), minlength=len(self.sizes))
        found = np.flatnonzero(counts)
        return found, counts[found]


def _links(similarity: Fraction):
    """Searches some documents for similar ones among them; links each to the least it is
    connected with."""

    def search(rows: pa.Table) -> pa.Table:
        if rows.nbytes > PART_SHINGLES:  # most neighbourhoods are small
            release()
        ids = rows["id"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["shingles"]]
        index = InvertedLists(sets)
        least = list(range(len(ids)))

        def root(i: int) -> int:
            while least[i] != i:
                least[i] = i = least[least[i]]
            return i

        for i, query in enumerate(sets):
            if i and root(i) == root(0):
                continue
            for j in index.similar(query, similarity):
                a, b = root(i), root(j)
                least[a] = least[b] = a if ids[a] <= ids[b] else b
        roots = [root(i) for i in range(len(ids))]
        return pa.table({"a": ids, "b": ids[roots]})

    return search


def similar_documents(
    docs: DataFrame, width: int = 5, similarity: Fraction = Fraction(4, 5), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Components of documents linked by similar sets of ``width``-word shingles.

    Words are compared with A-Z folded; a text of fewer words is one shingle. Two documents
    link if the intersection of their sets is at least ``similarity`` of the union. Returns a
    row per row of ``docs``: the id (an integer), ``n_shingles`` and ``component_id``, the
    least id reachable by links. A text that is NULL or has no words has no shingles and
    links with nothing. Rows that share an id count as one document; a row with a NULL id is
    its own component, NULL. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def shingles(rows: pa.RecordBatch, _: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(shingle_sets(rows["text"], width).hashes, return_counts=True)

    @released
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows, (held,) in exchange.opened(batches, ("held", np.uint32)):
            sets = shingle_sets(rows["text"], width)
            distinct, at = np.unique(sets.hashes, return_inverse=True)
            held, keys, kept, digests = held[at], [], [], []
            for a, b in zip(sets.offsets, sets.offsets[1:], strict=False):
                own, often, size = sets.hashes[a:b], held[a:b], int(b - a)
                digests.append(size.to_bytes(8) + b"".join(int(mixed(own + np.uint64(i)).sum()).to_bytes(8) for i in (0, 1)))
                need = -(-size * similarity.numerator // similarity.denominator)
                alone = need == size == size * similarity.denominator // similarity.numerator
                if alone or np.count_nonzero(often > 1) < need:
                    keys.append(None)
                    kept.append(None)
                else:
                    rarest = np.lexsort((own, often))[: size - need + 1]
                    keys.append(own[rarest[often[rarest] > 1]].view(np.int64))
                    kept.append(own.tobytes())
            yield pa.RecordBatch.from_pydict(
                {
                    "id": rows["id"],
                    "n_shingles": sets.sizes,
                    "digest": digests,
                    "keys": pa.array(keys, pa.list_(pa.int64())),
                    "shingles": pa.array(kept, pa.binary()),
                }
            )

    blocks = exchange.written_blocks(docs, "text")
    blocks = exchange.totals(blocks, shingles, "held", lambda n: np.minimum(n, 1 << 31).astype(np.uint32), short_keys=True)
    profiles = written(blocks.mapInArrow(profile, "id long, n_shingles long, digest binary, keys array<long>, shingles binary"))

    # One document stands for all with an equal set.
    equal = profiles.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("first"))
    searched = profiles.where("shingles is not null and id is not null")
    searched = searched.join(equal.select(F.col("first").alias("id"), "digest"), ["id", "digest"]).dropDuplicates(["id", "digest"])
    searched = written(searched.select("id", "keys", "shingles"))
    keys = searched.select("id", F.explode("keys").alias("key"))
    least = keys.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    nearby = components(keys.join(least, "key").select(F.col("id").alias("a"), F.col("least").alias("b")))

    # Each document goes to every pair of parts that has its own.
    nearby = nearby.unionByName(nearby.select(F.col("component").alias("node"), "component").distinct())
    placed = nearby.join(searched.withColumn("size", F.length("shingles") / 8), F.col("node") == F.col("id"))
    parts = placed.groupBy("component").agg(F.ceil(F.sum("size") / PART_SHINGLES).cast("int").alias("parts"))
    placed = placed.join(parts, "component").withColumn("home", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    others = F.sequence(F.when(F.col("parts") > 1, 1).otherwise(0), F.col("parts") - 1)
    placed = placed.select("component", "id", "shingles", "home", "parts", F.explode(others).alias("step"))
    placed = placed.withColumn("other", F.pmod(F.col("home") + F.col("step"), F.col("parts")).cast("int"))
    placed = placed.select("component", F.least("home", "other").alias("low"), F.greatest("home", "other").alias("high"), "id", "shingles")
    links = placed.groupBy("component", "low", "high").applyInArrow(_links(similarity), "a long, b long")

    same = profiles.where("n_shingles > 0").join(equal, "digest").select(F.col("id").alias("a"), F.col("first").alias("b"))
    found = components(links.unionByName(same))
    return (
        profiles.join(found, F.col("id") == F.col("node"), "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
    )
