"""Words, lines and word windows of whole texts as 64-bit hashes, in numpy.

A word is a maximal run of anything but ASCII white space. Hashes are polynomials over
the bytes (or over the hashes of words), so one running sum gives the hash of any span;
equal spans hash alike on every executor. Work goes through slices of about a megabyte of text,
which keeps all arrays small however long a partition is; a longer text is a slice alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
WHITE_SPACE = b"\t\n\v\f\r "

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with every input bit spread over all 64 bits (one to one)."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


_IS_SPACE = bytes(byte in WHITE_SPACE for byte in range(256))
_LOWER = bytes(range(256)).lower()

_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least ``size`` of them."""
    known = _powers[base]
    if len(known) < size:
        known = np.full(max(size, 1 << 16), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known


class Spans:
    """Hashes of spans of a sequence of 64-bit values, from one running sum."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values + np.uint64(1)) * _power_table(_BASE, len(values))[: len(values)], out=self._sums[1:])
        self._shift = _power_table(_INVERSE, len(values) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._shift[starts])


@dataclass
class Words:
    """The words of some texts: ``hashes``, byte spans ``starts`` to ``ends`` in ``data``,
    and ``offsets``, the first word of each text and the total at the end."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """First words of all windows of ``width`` words that lie within one text."""
        ends = np.repeat(self.offsets[1:], self.counts)
        return np.flatnonzero(np.arange(len(ends)) + width <= ends)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's first byte (NULL is empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def translated(data: np.ndarray, table: bytes) -> np.ndarray:
    """Every byte replaced by its entry in a table of 256."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def word_hashes(texts: pa.Array, fold_case: bool = False) -> Words:
    """The words of every text; ``fold_case`` hashes A-Z like a-z."""
    data, offsets = text_bytes(texts)
    space = translated(data, _IS_SPACE).view(bool)
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    starts, ends = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    hashes = Spans(translated(data, _LOWER) if fold_case else data).hashes(starts, ends)
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)


def window_hashes(words: Words, starts: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the windows of ``width`` words that begin at ``starts``."""
    return Spans(words.hashes).hashes(starts, starts + width)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which values occur at least twice."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    marks = np.zeros(len(keys), bool)
    marks[order[1:][same]] = True
    marks[order[:-1][same]] = True
    return marks


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in at least one of the spans."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(depth)[:size] > 0


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about ``size`` bytes of text, in order."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(lengths.astype(np.int64)) // size
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for first, last in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(first, last - first)
