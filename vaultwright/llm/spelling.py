"""Spelling variants: rare words one edit away from a much more frequent word.

Two words of which the shorter has m letters and which differ by one edit share either their
first m/2 letters or the last ones. The vocabulary is dealt out by these halves, read forwards
and backwards, and sorted. Each word then scans the words after it that share its half. The
scan keeps the rows of the edit matrix, cut to the band of three cells that one edit allows,
and reuses those of the prefix that a word shares with the one before. Once a row has no cell
within one edit, it skips all words with that prefix. Numpy moves the scans of all words of
a chunk forward together, a row at a time.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import product
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.llm.scratch import written

# Runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF) in UTF-8.
WORD = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")
COUNTED_WORDS = 200_000  # distinct words counted at a time
CHUNK_WORDS = 100_000  # searched at a time

# A row of the band as one number: its cells in base 3, where 2 stands for two edits or more.
_EXACT, _LOST = 9 + 1, 26  # one, none, one edit; two or more throughout


def _steps() -> np.ndarray:
    """The row after each row, by which of the three letters in the band match the next one."""
    steps = np.zeros((27, 8), np.int8)
    for (low, middle, high), matches in product(product(range(3), repeat=3), range(8)):
        missed = [not matches >> i & 1 for i in range(3)]
        new_low = min(low + missed[0], middle + 1, 2)
        new_middle = min(middle + missed[1], high + 1, new_low + 1, 2)
        new_high = min(high + missed[2], new_middle + 1, 2)
        steps[9 * low + 3 * middle + high, matches] = 9 * new_low + 3 * new_middle + new_high
    return steps.ravel()


_STEPS = _steps()
_CELLS = np.array(list(product(range(3), repeat=3)), np.int8)


def _shared_prefixes(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many letters each word shares with the one before; 0 for the first."""
    shared = np.zeros(len(starts), np.int64)
    shortest = np.minimum(lengths[1:], lengths[:-1])
    at, depth = np.arange(1, len(starts)), 0
    while len(at):
        at = at[shortest[at - 1] > depth]
        at = at[letters[starts[at] + depth] == letters[starts[at - 1] + depth]]
        depth += 1
        shared[at] = depth
    return shared


def near_pairs(words: list[str], new_group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all pairs, within a group, that are exactly one edit apart.

    ``words`` are distinct and ascending within each group; the words of a group share at
    least their first letter. ``new_group`` marks each group's first word.
    """
    n = len(words)
    letters = np.frombuffer(("".join(words) + "\0\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, n)
    starts = np.cumsum(lengths) - lengths
    shared = np.append(_shared_prefixes(letters, starts, lengths), -1)
    shared[:-1][new_group] = -1

    # The next word that shares less with its predecessor.
    beyond = np.arange(1, n + 2)
    at = np.flatnonzero(shared >= 0)
    while len(at := at[shared[beyond[at]] >= shared[at]]):
        beyond[at] = beyond[beyond[at]]

    row_starts = starts + 2 * np.arange(n)
    rows = np.full(len(letters) + 2 * n, _EXACT, np.int8)
    query, place = np.arange(n), np.arange(1, n + 1)
    depth = shared[place]
    found = []
    while True:
        going = depth >= 0
        query, place, depth = query[going], place[going], depth[going]
        if not len(query):
            break
        letter, band = letters[starts[place] + depth], starts[query] + depth
        matches = (letter == letters[band - 1]) + 2 * (letter == letters[band]) + 4 * (letter == letters[band + 1])
        row_at = row_starts[query] + depth
        row = _STEPS[rows[row_at] * np.int64(8) + matches]
        alive = (row != _LOST) & (depth <= lengths[query])
        rows[row_at[alive] + 1] = row[alive]
        depth = depth + 1
        ended = depth == lengths[place]
        cell = lengths[query] - depth + 1
        hit = np.flatnonzero(alive & ended & (cell >= 0) & (cell <= 2))
        hit = hit[_CELLS[row[hit], cell[hit]] == 1]
        found.append((query[hit], place[hit]))
        # Go on with the next word whose prefix has a row, unless this one has letters left.
        moved = np.flatnonzero(~alive | ended)
        known = depth[moved] - ~alive[moved]
        target = place[moved] + 1
        while len(skipped := np.flatnonzero(shared[target] > known)):
            target[skipped] = beyond[target[skipped]]
        place[moved], depth[moved] = target, shared[target]
    first, second = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
    return first, second


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str, size: int) -> Iterator[pa.Table]:
    """Runs of at least ``size`` rows that do not part rows of equal, adjacent ``key``."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        if len(held) >= size:
            keys = held[key].combine_chunks()
            last = pc.index(pc.not_equal(keys, keys[-1]).take(pa.array(np.arange(len(keys))[::-1])), True).as_py()
            if last > 0:
                yield held.slice(0, len(held) - last)
                held = held.slice(len(held) - last)
    if held is not None and len(held):
        yield held


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` for every run of Latin letters in the whole texts, A-Z folded to
    a-z. A NULL text has none. Words are counted within tasks before they are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            words = pa.array(list(counts), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_pydict({"word": words, "n": pa.array(list(counts.values()), pa.int64())})

        for batch in batches:
            for text in batch["text"]:
                if text.is_valid:
                    counts.update(map(itemgetter(0), WORD.finditer(text.as_buffer().to_pybytes().lower())))
                if len(counts) > COUNTED_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words of ``vocabulary`` (distinct
    ``word`` of two letters or more, and ``n``) that are one inserted, deleted or replaced
    code point apart, both ways round."""

    def key(shorter: int, backward: bool):
        # A word meets those of its own length and one letter longer, then one shorter.
        m = F.length("word") - shorter
        half = F.expr(f"(length(word) - {shorter}) div 2")
        text = F.reverse("word") if backward else F.col("word")
        size = m - half if backward else half
        return F.struct(F.lit(backward).alias("backward"), m.alias("m"), F.substring(text, F.lit(1), size).alias("half"), text.alias("text"))

    keys = F.explode(F.array(*[key(shorter, backward) for shorter in (0, 1) for backward in (False, True)]))
    dealt = vocabulary.select("n", keys.alias("key")).select("key.*", "n").where("half <> ''")
    dealt = dealt.withColumn("group", F.concat_ws("\0", F.col("backward").cast("string"), F.col("m").cast("string"), "half"))
    dealt = dealt.repartition("group").sortWithinPartitions("group", "text")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches, "group", CHUNK_WORDS):
            group = rows["group"].combine_chunks()
            new = np.ones(len(rows), bool)
            new[1:] = pc.not_equal(group[1:], group[:-1]).to_numpy(zero_copy_only=False)
            first, second = near_pairs(rows["text"].to_pylist(), new)
            a, b = rows.take(first), rows.take(second)
            columns = {"backward": a["backward"], "m": a["m"], "a": a["text"], "a_n": a["n"], "b": b["text"], "b_n": b["n"]}
            yield from pa.table(columns).to_batches()

    pairs = dealt.mapInArrow(search, "backward boolean, m int, a string, a_n long, b string, b_n long")
    # Two words of m + 1 letters meet again in a group of their own.
    pairs = pairs.where((F.length("a") == F.col("m")) | (F.length("b") == F.col("m")))
    back = pairs.where("backward").select("m", F.reverse("a").alias("a"), "a_n", F.reverse("b").alias("b"), "b_n")
    back = back.where("substring(a, 1, m div 2) <> substring(b, 1, m div 2)")  # else found forwards
    pairs = pairs.where("not backward").select(back.columns).unionByName(back)
    ways = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return pairs.select(F.inline(ways))


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_letters: int = 6, min_count: int = 5, ratio: int = 5
) -> DataFrame:
    """The words of a corpus, and of which more frequent word each is a variant.

    Words are runs of Latin letters with A-Z folded, of at least ``min_letters`` code points
    and ``min_count`` occurrences. A word's ``form`` is, of the words one edit away, the most
    frequent one (of equal ones the first in code-point order), if that occurs at least
    ``ratio`` (2 or more) times as often; else NULL. Returns ``word``, ``n``, ``n_near`` (words one edit
    away), ``form``, ``form_n`` and ``root``, the last form reached from form to form (the
    word itself if it has none). NULL and empty texts have no words; repeated rows count as
    often as they come; other columns are ignored.
    """
    enough = (F.length("word") >= min_letters) & (F.col("n") >= min_count)
    words = written(word_counts(docs, text_col).where(enough))
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near"))).alias("best")
    )
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    words = written(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n"),
        )
    )
    # Each form is at least ``ratio`` times as frequent as its variant, which bounds the path.
    most = words.agg(F.max("form_n")).first()[0] or min_count
    steps = max(1, math.ceil(math.log(max(most / min_count, 1), ratio)) + 1)
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = written(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return words.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")
    )
