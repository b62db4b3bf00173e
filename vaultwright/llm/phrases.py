"""Fixed phrases: word sequences that occur together far more often than their parts apart.

A phrase can only be frequent if both phrases one word shorter in it are. So candidates grow
word by word: blocks of documents count their phrases by short hashes, corpus-wide totals keep
those that may be frequent, and only these are extended. Each block then counts its own
candidates exactly, with a trie: every word position of a text starts in the root, all positions move on together
a word at a time, and each state that ends a phrase is counted. The counts of all blocks are
added up per phrase, and one block that has the phrase spells it. So no task or process
holds the candidates of the whole corpus, and the text is read a fixed number of times.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultwright.llm import exchange
from vaultwright.llm.hashing import Spans, mixed, slices, text_bytes, translated
from vaultwright.llm.memory import released
from vaultwright.llm.scratch import written
from vaultwright.llm.tries import DoubleArray, double_array

TRIE_PHRASES = 250_000  # some 20 MB; a block with more phrases takes several tries
BLANKS, STOPS = b" \t", b".,;:!?\n\v\f\r"
NO_LANGUAGE = "und"

_KIND = bytes(1 if byte in BLANKS else 2 if byte in STOPS else 0 for byte in range(256))
_LOWER = bytes(range(256)).lower()


@dataclass
class PieceWords:
    """The words of some texts: hashes, byte spans in ``data``, the hash of each word's
    language, and whether the next word follows in the same piece."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    language: np.ndarray
    goes_on: np.ndarray
    text: np.ndarray

    def keys(self, starts: np.ndarray, width: int) -> np.ndarray:
        """A hash of each phrase with its language."""
        keys = self.language[starts]
        for i in range(width):
            keys = mixed(keys * np.uint64(3) + self.hashes[starts + i])
        return keys


def _slice_words(rows: pa.RecordBatch) -> PieceWords:
    data, offsets = text_bytes(rows["text"])
    kind, data = translated(data, _KIND), translated(data, _LOWER)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind == 0
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]  # texts lie end to end
    first[cuts[(cuts < len(data))]] |= inside[1:-1][cuts[cuts < len(data)]]
    last[cuts[cuts > 0] - 1] |= inside[1:-1][cuts[cuts > 0] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    text = np.searchsorted(offsets, starts, side="right") - 1
    stops = np.append(0, np.cumsum(kind == 2))
    goes_on = np.zeros(len(starts), bool)
    goes_on[:-1] = (stops[starts[1:]] == stops[ends[:-1]]) & (text[1:] == text[:-1])
    names, cuts = text_bytes(rows["lang"])
    language = mixed(Spans(names).hashes(cuts[:-1], cuts[1:]) + np.uint64(1))
    return PieceWords(data, starts, ends, Spans(data).hashes(starts, ends), language[text], goes_on, text)


def piece_words(rows: pa.RecordBatch) -> PieceWords:
    """The words of all rows, found in slices to keep what is needed per byte small."""
    found, n_bytes, n_texts = [], 0, 0
    for part in slices(rows, "text"):
        words = _slice_words(part)
        words.starts += n_bytes
        words.ends += n_bytes
        words.text += n_texts
        n_bytes, n_texts = n_bytes + len(words.data), n_texts + part.num_rows
        found.append(words)
    return PieceWords(*(np.concatenate([getattr(x, field.name) for x in found]) for field in fields(PieceWords)))


def _frequent(words: PieceWords, width: int, held: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All words, then for 2, 3, ... ``width`` words the phrases that may be frequent by the
    totals ``held``: ascending keys, where each first begins and how many keys are alike.
    Beyond the last total, all phrases count whose parts one word shorter may be frequent."""
    begins = np.ones(len(words.hashes) + 1, bool)
    begins[-1] = False
    for size in range(1, width + 1):
        if size > 1:
            begins[:-1] &= begins[1:] & words.goes_on
        starts = np.flatnonzero(begins)
        keys, first, at, alike = np.unique(words.keys(starts, size), return_index=True, return_inverse=True, return_counts=True)
        if 1 < size < len(held) + 2:
            often = held[size - 2] > 0
            begins[starts] = often[at]
            keys, first, alike = keys[often], first[often], alike[often]
        yield keys, starts[first], alike


def _candidates(words: PieceWords, held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's words and the phrases that may be frequent: ascending keys, where each first
    begins, its number of words and how many keys are alike."""
    found = [(keys, starts, np.full(len(keys), size), alike) for size, (keys, starts, alike) in enumerate(_frequent(words, len(held) + 1, held), 1)]
    columns = [np.concatenate(column) for column in zip(*found, strict=True)]
    order = np.argsort(columns[0])
    return tuple(column[order] for column in columns)


def _trie(words: PieceWords, starts: np.ndarray, sizes: np.ndarray) -> DoubleArray:
    """A trie of the phrases of ``sizes`` words at ``starts``, each after its language."""
    phrases = np.zeros((len(starts), sizes.max() + 1), np.uint64)
    phrases[:, 0] = words.language[starts]
    for i in range(sizes.max()):
        long = sizes > i
        phrases[long, i + 1] = words.hashes[starts[long] + i]
    return double_array(phrases, sizes + 1)


def _counted(words: PieceWords, trie: DoubleArray, n_phrases: int, longest: int) -> np.ndarray:
    """How often each phrase of the trie occurs in the words."""
    counts = np.zeros(n_phrases, np.int64)
    distinct, at = np.unique(words.hashes, return_inverse=True)
    numbers = trie.numbers(distinct)[at]
    places = np.arange(len(at))
    going, states = trie.step(np.full(len(at), trie.root), trie.numbers(words.language))
    places = places[going]
    for i in range(longest):
        going, states = trie.step(states, numbers[places + i])
        places = places[going]
        ended = trie.phrase[states]
        counts += np.bincount(ended[ended >= 0], minlength=n_phrases)
        more = words.goes_on[places + i]
        places, states = places[more], states[more]
    return counts


def phrase_counts(docs: DataFrame, longest: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``phrase`` (an array of words) and ``n`` of all words and phrases of up to
    ``longest`` words that occur ``min_count`` times; and the number of words per language."""
    blocks = exchange.written_blocks(docs, "text")
    held_types = []
    for size in range(2, longest + 1):

        def alike(rows: pa.RecordBatch, held: list[np.ndarray], size: int = size) -> tuple[np.ndarray, np.ndarray]:
            *_, (keys, _, counts) = _frequent(piece_words(rows), size, held)
            return keys, counts

        name = f"held{size}"
        blocks = exchange.totals(blocks, alike, name, lambda n: (n >= min_count).astype(np.uint8), *held_types, short_keys=True)
        held_types = [*held_types, (name, np.uint8)]

    share = TRIE_PHRASES

    def counted(rows: pa.RecordBatch, held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        words = piece_words(rows)
        keys, starts, sizes, counts = _candidates(words, held)
        phrases = np.flatnonzero(sizes > 1)
        for i in range(0, len(phrases), share):
            some = phrases[i : i + share]
            counts[some] = _counted(words, _trie(words, starts[some], sizes[some]), len(some), longest)
        return keys, counts

    blocks = exchange.totals(blocks, counted, "n", lambda n: np.where(n >= min_count, n, 0), *held_types, once=True)

    @released
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows, (*held, totals) in exchange.opened(batches, *held_types, ("n", np.int64)):
            words, langs = piece_words(rows), rows["lang"].to_pylist()
            data = words.data.tobytes()
            in_text = np.bincount(words.text, minlength=len(langs))
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array(langs, pa.string()), "phrase": pa.nulls(len(langs), pa.list_(pa.string())), "n": pa.array(in_text, pa.int64())}
            )
            _, starts, sizes, _ = _candidates(words, held)
            here = np.flatnonzero(totals)
            starts, sizes, totals = starts[here], sizes[here], totals[here]
            cuts = np.append(0, np.cumsum(sizes))
            at = np.repeat(starts - cuts[:-1], sizes) + np.arange(cuts[-1])
            spelled = [data[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)]
            phrases = pa.ListArray.from_arrays(cuts.astype(np.int32), pa.array(spelled, pa.binary()).cast(pa.string()))
            spoken = pa.array([langs[i] for i in words.text[starts].tolist()], pa.string())
            yield pa.RecordBatch.from_pydict({"lang": spoken, "phrase": phrases, "n": totals})

    found = written(blocks.mapInArrow(spell, "lang string, phrase array<string>, n long"))
    sizes = found.where("phrase is null").groupBy("lang").agg(F.sum("n").alias("n"))
    return found.where("phrase is not null"), sizes


def collocations(
    docs: DataFrame, longest: int = 3, min_count: int = 10, top: int = 2000, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """The ``top`` phrases of each language by how strongly their words belong together.

    A-Z are folded. ``. , ; : ! ?`` and line ends part a text into pieces, blanks and tabs
    part these into words; a phrase is a run of 2 to ``longest`` words within a piece that
    occurs at least ``min_count`` times in its language. It is as strong as its weakest cut
    into two parts: ``score`` is 1,000,000 a*a / (l*r), rounded down, where ``a``, ``l`` and
    ``r`` are the occurrences of the phrase and of both parts. Phrases found half the time or
    more within one longer phrase are left out. Returns ``lang`` (NULL is ``und``), ``rank``
    from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``,
    where equal scores rank by ``a``, then by phrase. NULL and empty texts have no words;
    repeated rows count as often as they come; other columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    counts, sizes = phrase_counts(docs, longest, min_count)
    phrases = counts.where(F.size("phrase") > 1)
    parts = [
        F.struct(F.lit(k).alias("k"), F.slice("phrase", 1, k).alias("first"), F.expr(f"slice(phrase, {k + 1}, size(phrase))").alias("rest"))
        for k in range(1, longest)
    ]
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.inline(F.filter(F.array(*parts), lambda x: F.size(x["rest"]) > 0)))
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    cuts = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
    score = F.expr("cast((1000000BD * cast(a as decimal(15,0)) * cast(a as decimal(15,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0))) as long)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest)

    # Every shorter phrase within a phrase.
    inner = [F.expr(f"slice(phrase, {i + 1}, {size})") for size in range(2, longest) for i in range(longest - size + 1)]
    if inner:
        # slices that reach beyond the end are short, and the phrase itself is not shorter.
        held = phrases.where(F.size("phrase") > 2).select("lang", "n", F.size("phrase").alias("size"), F.explode(F.array(*inner)).alias("phrase"))
        held = held.where((F.size("phrase") > 1) & (F.size("phrase") < F.col("size"))).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
        scored = scored.join(held, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (2 * F.col("longer") < F.col("a")))
    scored = scored.select("lang", F.array_join("phrase", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
