"""Corpus-wide totals per 64-bit key, answered to whole blocks of documents.

Joining every word or phrase of a corpus with a table of its totals would shuffle a row per
occurrence. Here documents are stored in blocks of a few megabytes. A block sends each of
its distinct keys once, packed by key range; a range is totalled in one task, which answers
each block in the order of its keys. A key thus costs a few bytes per block, a frequent key
no more than a rare one, and no task sees more than its key range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.llm.hashing import slices
from vaultwright.llm.memory import release, released
from vaultwright.llm.scratch import written

BLOCK_BYTES = 4 << 20
RANGE_BYTES = 16 << 20

# A block's distinct keys in ascending order and how often it counts each.
Question = Callable[[pa.RecordBatch, list[np.ndarray]], tuple[np.ndarray, np.ndarray]]


def _packed(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def written_blocks(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` as a scratch table of blocks: ``block``, ``size`` (bytes of text), ``rows``."""

    @released
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in slices(batch, text, BLOCK_BYTES):
                yield pa.RecordBatch.from_pydict({"size": pa.array([run.column(text).nbytes], pa.int64()), "rows": [_packed(run)]})

    blocks = docs.mapInArrow(pack, "size long, rows binary")
    blocks = blocks.select(F.monotonically_increasing_id().alias("block"), "size", "rows")
    return written(blocks, **{"parquet.block.row.count.limit": "8"})  # lets tasks share a file


def opened(blocks: Iterator[pa.RecordBatch], *answers: tuple[str, type]) -> Iterator[tuple[int, pa.RecordBatch, list[np.ndarray]]]:
    """Each block's number, its documents and its ``answers`` (column, numpy type)."""
    for batch in blocks:
        for i in range(batch.num_rows):
            rows = pa.ipc.open_stream(batch.column("rows")[i].as_buffer()).read_next_batch()
            found = [np.frombuffer(b"".join(batch.column(name)[i].as_py() or []), kind) for name, kind in answers]
            yield batch.column("block")[i].as_py(), rows, found
            release()


def totals(
    blocks: DataFrame,
    question: Question,
    name: str,
    answer: Callable[[np.ndarray], np.ndarray],
    *answers: tuple[str, type],
    short_keys: bool = False,
    once: bool = False,
    summary: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """``blocks`` with a column ``name`` added: for each key of the block's ``question``, in
    ascending order, ``answer`` of the sum of all blocks' counts (read it with ``opened``).

    ``short_keys`` sends half of each key. About one key in some thousands then shares its
    total with another, which suits filters whose survivors are checked later.

    ``once`` answers each key to one of the blocks that hold it and 0 to the others, so that
    what goes with the key can be taken from there alone.

    ``summary`` makes numbers from the distinct keys of a range and their sums. A column
    ``<name>_summary`` has each range's numbers at one of the blocks, so that those of fixed
    places, added up, are corpus-wide.
    """
    spark = blocks.sparkSession
    size = blocks.agg(F.sum("size")).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES + 1)
    bits = (ranges - 1).bit_length()
    sent = np.uint32 if short_keys else np.uint64

    @released
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows, found in opened(batches, *answers):
            keys, counts = question(rows, found)
            edges = np.searchsorted(keys >> np.uint64(32) >> np.uint64(32 - bits), np.arange((1 << bits) + 1))
            keys = (keys >> np.uint64(32 - bits)).astype(sent) if short_keys else keys
            full = np.flatnonzero(np.diff(edges))
            if len(full):
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array(full, pa.int32()),
                        "block": pa.array([block] * len(full), pa.int64()),
                        "keys": [keys[edges[i] : edges[i + 1]].tobytes() for i in full],
                        "counts": [counts[edges[i] : edges[i + 1]].astype(np.int32).tobytes() for i in full],
                    }
                )

    def total(rows: pa.Table) -> pa.Table:
        release()  # what the last range left
        keys = [np.frombuffer(x.as_buffer(), sent) for x in rows["keys"]]
        counts = np.concatenate([np.frombuffer(x.as_buffer(), np.int32) for x in rows["counts"]])
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(at, weights=counts).astype(np.int64)
        facts = [summary(distinct, sums).tolist() if summary else None] + [None] * (len(keys) - 1)
        sums = answer(sums)[at]
        if once:
            one = np.zeros(len(distinct), np.int64)
            one[at] = np.arange(len(at))
            answered, sums = sums[one], np.zeros_like(sums)
            sums[one] = answered
        cuts = np.cumsum([0, *map(len, keys)])
        found = [sums[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
        columns = {"part": rows["part"], "block": rows["block"], "found": pa.array(found, pa.binary())}
        return pa.table(columns | {"facts": pa.array(facts, pa.list_(pa.int64()))})

    pieces = blocks.mapInArrow(send, "part int, block long, keys binary, counts binary")
    replies = pieces.groupBy("part").applyInArrow(total, "part int, block long, found binary, facts array<long>")
    found = F.sort_array(F.collect_list(F.struct("part", "found"))).alias("found")
    replies = replies.groupBy("block").agg(found, F.collect_list("facts").alias(f"{name}_summary"))
    replies = written(replies.select("block", F.col("found.found").alias(name), f"{name}_summary"))
    return blocks.join(replies, "block", "left")


def summed(blocks: DataFrame, name: str) -> list[int]:
    """The corpus-wide numbers of a ``summary`` of ``totals``."""
    ranges = blocks.select(F.explode(f"{name}_summary").alias("facts")).select(F.posexplode("facts").alias("place", "n"))
    return [row.n for row in ranges.groupBy("place").agg(F.sum("n").alias("n")).orderBy("place").collect()]
