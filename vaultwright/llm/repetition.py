"""Quality rules on repetition: how much of a text lies in repeated phrases and lines.

Rolling hashes of word windows of several lengths find what a text says more than once. The
rules bound the share of characters in such windows for each length, and the shares of lines
and of characters that repeat an earlier line.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.llm.hashing import Spans, Words, covered, mixed, repeated, slices, translated, window_hashes, word_hashes

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class RepetitionRules:
    """The largest shares a kept text may have."""

    # Characters in windows of so many words that occur twice or more in the text.
    window_chars: dict[int, float] = field(
        default_factory=lambda: {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
    )
    duplicate_lines: float = 0.30
    duplicate_line_chars: float = 0.20


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``marks`` in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[offsets])


def repeated_windows(words: Words, width: int, starts: np.ndarray) -> np.ndarray:
    """Those of the window ``starts`` whose words occur at another start in the same text."""
    text = words.text_of_word()[starts].astype(np.uint64)
    return starts[repeated(mixed(window_hashes(words, starts, width) + text))]


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts and lengths of all lines that have a word, and which equal an earlier line."""
    breaks = np.flatnonzero(words.data == ord("\n"))
    starts = np.union1d(words.text_offsets[:-1], breaks + 1)
    text = np.searchsorted(words.text_offsets, starts, side="right") - 1
    inside = text < len(words.text_offsets) - 1
    starts, text = starts[inside], text[inside]
    ends = words.text_offsets[text + 1].copy()
    places = np.searchsorted(breaks, starts)
    has_break = places < len(breaks)
    ends[has_break] = np.minimum(ends[has_break], breaks[places[has_break]])
    full = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    starts, ends, text = starts[full], ends[full], text[full]
    keys = mixed(Spans(words.data).hashes(starts, ends) + text.astype(np.uint64))
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    return text, ends - starts, again


def measures(texts: pa.Array, rules: RepetitionRules) -> dict[str, np.ndarray]:
    """Counts per text and the largest share of each kind, as a multiple of its rule."""
    words = word_hashes(texts)
    size, n_texts = len(words.hashes), len(texts)
    letters = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))  # code points up to a byte
    lengths = letters[words.ends] - letters[words.starts]
    word_chars = _per_text(lengths, words.offsets)
    symbol = translated(words.data, bytes(byte in SYMBOLS.encode() for byte in range(256)))

    def in_repeats(width: int, starts: np.ndarray) -> np.ndarray:
        return covered(starts, starts + width, size)

    worst = np.zeros(n_texts)
    starts = None
    for width, most in sorted(rules.window_chars.items()):
        fitting = words.window_starts(width)
        # Only a window that begins with a repeated shorter one can itself be repeated.
        fitting = fitting if starts is None else np.intersect1d(fitting, starts, assume_unique=True)
        starts = repeated_windows(words, width, fitting)
        chars = _per_text(lengths * in_repeats(width, starts), words.offsets)
        worst = np.maximum(worst, chars / np.maximum(word_chars, 1) / most)
    line_text, line_length, again = _lines(words)
    lines = np.bincount(line_text, minlength=n_texts)
    duplicates = np.bincount(line_text[again], minlength=n_texts)
    line_chars = np.bincount(line_text, line_length, n_texts)
    duplicate_chars = np.bincount(line_text[again], line_length[again], n_texts)
    worst = np.maximum(worst, duplicates / np.maximum(lines, 1) / rules.duplicate_lines)
    worst = np.maximum(worst, duplicate_chars / np.maximum(line_chars, 1) / rules.duplicate_line_chars)
    eight = repeated_windows(words, 8, words.window_starts(8))
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": _per_text(symbol, words.text_offsets),
        "n_dup_lines": duplicates.astype(np.int64),
        "n_repeat_words": _per_text(in_repeats(8, eight), words.offsets),
        "repetition": worst,
    }


def repetition_quality(
    docs: DataFrame, rules: RepetitionRules | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Repetition measures and a verdict for every text.

    Returns a row per row of ``docs``: the id, ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in 8-word windows found twice or more), ``repetition`` (the
    largest share as a multiple of its rule), ``base_failed`` (under 20 words, or over 30 %
    of them in repeated 8-word windows) and ``kept``. NULL and empty texts have no words and
    fail. Other columns are ignored.
    """
    rules = rules or RepetitionRules()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                yield pa.RecordBatch.from_pydict({"id": rows["id"], **measures(rows["text"], rules)})

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    found = docs.mapInArrow(measured, f"id {docs.schema['id'].dataType.simpleString()}, {counts}, repetition double")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    found = found.withColumn("base_failed", failed)
    return found.withColumn("kept", ~F.col("base_failed") & (F.col("repetition") <= 1)).withColumnRenamed("id", id_col)
