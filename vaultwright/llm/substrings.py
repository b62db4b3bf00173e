"""Removal of long passages that occur more than once, found by recompression.

Recompression rewrites a sequence of words in rounds. Runs of one repeated word are named
once, before the first round. Each round then names every pair of a left and a right symbol; a
hash deals the symbols out to the two sides anew each time. A name is a hash of what it stands for, so every task
gives equal passages equal symbols without asking others. What a symbol looks like depends
only on its own words and a few next to it; these are tracked as its context. Two equal
passages therefore hold the same symbols wherever the whole context lies inside.

After the last round each context has one symbol in place of several words. A window of
words can only occur elsewhere if each context inside it does, so the corpus first counts
contexts (about one for five words), then only the windows that this leaves, which gives the
exact answer. A window with no context inside is counted itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.llm import exchange
from vaultwright.llm.hashing import Spans, Words, covered, mixed, window_hashes, word_hashes

_OUTSIDE = 1 << 40  # a context that reaches beyond its text fits in no window


class _Symbols:
    """The symbols of some texts in one round: names, contexts (first word, word behind the
    last) and whether a symbol is the first of its text."""

    def __init__(self, names: np.ndarray, low: np.ndarray, high: np.ndarray, first: np.ndarray) -> None:
        self.names, self.low, self.high, self.first = names, low, high, first
        self.last = np.append(first[1:], True)[: len(first)]

    def low_before(self) -> np.ndarray:
        """Where the context starts if it includes the symbol before."""
        return np.where(self.first, -_OUTSIDE, np.minimum(self.low, np.roll(self.low, 1)))

    def high_after(self) -> np.ndarray:
        """Where the context ends if it includes the symbol behind."""
        return np.where(self.last, _OUTSIDE, np.maximum(self.high, np.roll(self.high, -1)))

    def named_runs(self) -> _Symbols:
        """A run of one symbol becomes a symbol named for it and its length."""
        starts = np.flatnonzero(self.first | (self.names != np.roll(self.names, 1)))
        lengths = np.diff(np.append(starts, len(self.names)))
        names = self.names[starts]
        names = np.where(lengths > 1, mixed(names + lengths.astype(np.uint64)), names)
        runs = _Symbols(names, self.low[starts], self.high[starts + lengths - 1], self.first[starts])
        return _Symbols(names, runs.low_before(), runs.high_after(), runs.first)

    def named_pairs(self, number: int) -> _Symbols:
        """A left symbol followed by a right one becomes a symbol named for both."""
        right = mixed(self.names + np.uint64(number)) >> np.uint64(63) == 1
        head = ~right & np.roll(right, -1) & ~self.last
        tail = right & np.roll(~right, 1) & ~self.first
        low = np.where(right & ~tail, self.low_before(), self.low)
        high = np.where(~right & ~head, self.high_after(), self.high)
        names = np.where(head, mixed(self.names * np.uint64(3) + np.roll(self.names, -1)), self.names)
        low = np.where(head, np.minimum(low, np.roll(low, -1)), low)
        high = np.where(head, np.maximum(high, np.roll(high, -1)), high)
        return _Symbols(names[~tail], low[~tail], high[~tail], self.first[~tail])


def contexts(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and ends of the contexts of at most ``width`` words after the last round."""
    size = len(words.hashes)
    first = np.zeros(size, bool)
    first[words.offsets[:-1][words.counts > 0]] = True
    symbols = _Symbols(words.hashes, np.arange(size), np.arange(size) + 1, first).named_runs()
    for number in range(1, width.bit_length() + 1):
        symbols = symbols.named_pairs(number)
    fits = symbols.high - symbols.low <= width
    return symbols.low[fits], symbols.high[fits]


class _Passages:
    """The counted passages of a block: contexts, then windows that hold none."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        self.words = word_hashes(texts)
        self.width, size = width, len(self.words.hashes)
        self.windows = self.words.window_starts(width)
        self.low, self.high = contexts(self.words, width)
        bare = self.windows[~self.holding(np.ones(len(self.low), bool), size)[self.windows]]
        self.starts = np.concatenate([self.low, bare])
        ends = np.concatenate([self.high, bare + width])
        self.hashes = Spans(self.words.hashes).hashes(self.starts, ends)
        self.bare = bare

    def holding(self, which: np.ndarray, size: int) -> np.ndarray:
        """Which window starts have one of these contexts inside."""
        return covered(np.maximum(self.high[which] - self.width, 0), self.low[which] + 1, size)

    def candidates(self, found: np.ndarray) -> np.ndarray:
        """Starts of the windows of which every counted passage occurs elsewhere too."""
        _, at = np.unique(self.hashes, return_inverse=True)
        unique = ~found[at]
        out = self.holding(unique[: len(self.low)], len(self.words.hashes))
        out[self.bare[unique[len(self.low) :]]] = True
        return self.windows[~out[self.windows]]


def without_repeats(docs: DataFrame, width: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text without the words of any window of ``width`` words found more than once.

    Windows are compared as they stand in the input, within a text and across all texts; a
    repeated passage goes everywhere, its first occurrence included. Returns one row per row
    of ``docs``: the id, ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by
    one space). NULL and empty texts have no words and keep ''. Rows with a NULL or repeated
    id are separate texts; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()

    def passages(rows: pa.RecordBatch, _: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(_Passages(rows["text"], width).hashes, return_counts=True)

    def windows(rows: pa.RecordBatch, answers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        found = _Passages(rows["text"], width)
        return np.unique(window_hashes(found.words, found.candidates(answers[0]), width), return_counts=True)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows, (shared, again) in exchange.opened(batches, ("shared", bool), ("again", bool)):
            found = _Passages(rows["text"], width)
            starts = found.candidates(shared)
            _, at = np.unique(window_hashes(found.words, starts, width), return_inverse=True)
            starts = starts[again[at]]
            keep = ~covered(starts, starts + width, len(found.words.hashes))
            cuts, texts = found.words.offsets, []
            for text, a, b in zip(rows["text"].to_pylist(), cuts, cuts[1:], strict=False):
                words = (text or "").encode().split()
                texts.append(b" ".join(words if keep[a:b].all() else compress(words, keep[a:b].tolist())).decode())
            removed = np.diff(np.append(0, np.cumsum(~keep))[cuts])
            yield pa.RecordBatch.from_pydict({"id": rows["id"], "n_words": found.words.counts, "n_removed": removed, "kept": texts})

    def twice(total: np.ndarray) -> np.ndarray:
        return total > 1

    blocks = exchange.written_blocks(docs, "text")
    blocks = exchange.totals(blocks, passages, "shared", twice, short_keys=True)
    blocks = exchange.totals(blocks, windows, "again", twice, ("shared", bool))
    return blocks.mapInArrow(kept, f"id {id_type}, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)
