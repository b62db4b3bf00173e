"""Token ids of whole documents in ORC files, in ascending order of document id.

ORC stores integers run-length encoded in stripes that tasks read side by side. Row indexes
and a Bloom filter on the document id let a look-up skip stripes by their metadata alone.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultwright.llm.hashing import slices, word_hashes
from vaultwright.llm.memory import released

CACHED_WORDS = 600_000  # some 40 bytes each
JOINED_WORDS = 10_000  # encoded as one text

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(16 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


class WordEncoder:
    """Encodes texts by encoding each distinct word once.

    Exact for tokenizers that split at white space and drop it. The words' token ids lie end
    to end in one array. The first ``CACHED_WORDS`` words are remembered by their hashes, in
    ascending order, which takes in the frequent ones; later ones are encoded wherever they occur.
    """

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._known, self._places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._ids, self._starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids end to end, and how many each has."""
        if not words:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        # One text of all words costs a fraction of as many texts; offsets tell the words apart.
        found = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        starts = np.cumsum([0, *(len(word) + 1 for word in words[:-1])])
        places = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(found.ids))[::2]
        owners = np.searchsorted(starts, places, side="right") - 1
        return np.array(found.ids, np.int32), np.bincount(owners, minlength=len(words))

    def _distinct(self, hashes: np.ndarray, spans: np.ndarray, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, and where in it each of these words, distinct and in order of hash,
        starts and ends."""
        at = self._known.searchsorted(hashes)
        places = np.append(self._places, -1)[at]
        new = np.flatnonzero((places < 0) | (np.append(self._known, np.uint64(0))[at] != hashes))
        parts = [spans[new[i : i + JOINED_WORDS]].tolist() for i in range(0, max(len(new), 1), JOINED_WORDS)]
        encoded = [self._encoded([data[a:b].decode() for a, b in part]) for part in parts]
        ids, lengths = (np.concatenate(arrays) for arrays in zip(*encoded, strict=True))
        ends = self._starts[-1] + np.cumsum(lengths)
        all_ids, all_starts = np.concatenate([self._ids, ids]), np.concatenate([self._starts, ends])
        places[new] = len(self._starts) - 1 + np.arange(len(new))
        if len(self._known) < CACHED_WORDS:
            self._known = np.insert(self._known, at[new], hashes[new])
            self._places = np.insert(self._places, at[new], places[new])
            self._ids, self._starts = all_ids, all_starts
        return all_ids, all_starts[places], all_starts[places + 1]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' token ids end to end, each followed by ``end_id``, and where each starts."""
        words = word_hashes(texts)
        hashes, first, at = np.unique(words.hashes, return_index=True, return_inverse=True)
        spans = np.stack([words.starts[first], words.ends[first]], axis=1)
        known, starts, stops = self._distinct(hashes, spans, words.data.tobytes())
        starts, lengths = starts[at], (stops - starts)[at]
        # Word by word, plus one place at the end of each text.
        ends = np.cumsum(np.append(0, lengths))
        offsets = ends[words.offsets] + np.arange(len(words.offsets))
        ids = np.full(offsets[-1], end_id, np.int32)
        target = np.repeat(ends[:-1] + words.text_of_word() - starts, lengths)
        source = np.arange(ends[-1]) - np.repeat(ends[:-1] - starts, lengths)
        ids[source + target] = known[source]
        return ids, offsets


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(tokenizer)


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text", order: Column | None = None
) -> None:
    """Writes ``doc_id``, ``ahead`` (ids before the document in its file), ``n_tokens`` and
    ``tokens`` to ORC files whose names and rows are in ascending order of id, or of ``order``.

    ``tokenizer`` is the path of a tokenizer file on the submitting machine; its content goes
    to the executors. NULL and empty texts have the end id alone, a NULL id comes first, rows
    that share an id stand side by side, and other columns are left out.
    """
    definition = Path(tokenizer).read_text()
    place = F.col(id_col) if order is None else order
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), place.alias("place"))

    @released
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ahead = _encoder(definition), 0
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, offsets = encoder.encode(rows["text"], end_id)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": rows["doc_id"],
                        "ahead": ahead + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "tokens": pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
                    }
                )
                ahead += int(offsets[-1])

    ordered = docs.repartitionByRange("place").sortWithinPartitions("place")
    encoded = ordered.select("doc_id", "text").mapInArrow(encode, "doc_id long, ahead long, n_tokens long, tokens array<int>")
    encoded.write.options(**ORC_OPTIONS).orc(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``write_tokens`` with ``start``, the ids of all documents before each.
    Filters on ``doc_id`` reach the files' indexes and Bloom filters."""
    stored = spark.read.schema("doc_id long, ahead long, n_tokens long, tokens array<int>").orc(folder)
    stored = stored.withColumn("file", F.col("_metadata.file_name"))
    files = stored.groupBy("file").agg(F.max(F.col("ahead") + F.col("n_tokens")).alias("size"))
    # Part numbers have five digits or, beyond 100,000 files, more.
    before = Window.orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    found = stored.join(files, "file")
    return found.select("doc_id", (F.col("base") + F.col("ahead")).alias("start"), "n_tokens", "tokens")


def checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` replaced by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit
    integers."""

    @released
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["tokens"]
            ids, cuts = lists.values.to_numpy().astype("<u4"), lists.offsets.to_pylist()
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(cuts, cuts[1:], strict=False)]
            yield pa.RecordBatch.from_pydict({**{k: batch[k] for k in ("doc_id", "start", "n_tokens")}, "ids_crc32": pa.array(sums, pa.int64())})

    return tokens.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
