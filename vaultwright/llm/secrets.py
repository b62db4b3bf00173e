"""Secrets in texts: known patterns, and whatever has the format of the secrets they find.

Patterns find credentials that are named or have a well-known prefix. Their values train one
probabilistic automaton for each kind, and other runs of the same characters train another.
Every run is then scored by how much likelier its format is for a secret than for ordinary
text, which finds secrets that stand alone.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultwright.llm.automata import Automaton, inferred

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex")
SYMBOLS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_.=-"
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")

EXAMPLES = 2000  # of each kind, and of ordinary runs, to learn from
LEAST_EXAMPLES = 20  # a kind with fewer is found by its pattern only
LONGEST_EXAMPLE = 200
FOREIGN = 1e-6  # weight of characters that a kind never has where they stand

_ORDINARY = "ordinary"
_CODES = np.zeros(128, np.int64)
_CODES[list(SYMBOLS.encode())] = np.arange(len(SYMBOLS))

# Kind, first and last code point of a span, and of the value in it.
Span = tuple[str, int, int, int, int]


def known_secrets(text: str) -> list[Span]:
    """The spans that the patterns find, in order of start, then of kind."""
    found = [("assign", *m.span(), *m.span(2)) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [("access", *m.span(), *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [("hex", *m.span(), *m.span()) for m in HEX.finditer(text) if m.end() - m.start() >= 16]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def other_runs(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """The runs of 12 or more credential characters that no known span touches."""
    runs, i, end = [], 0, 0
    for m in CANDIDATE.finditer(text):
        while i < len(known) and known[i][1] < m.end():
            end = max(end, known[i][2])
            i += 1
        if end <= m.start():
            runs.append(m.span())
    return runs


def _coded(values: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols of all values end to end, and where each starts and ends."""
    ends = np.cumsum([0, *map(len, values)])
    return _CODES[np.frombuffer("".join(values).encode(), np.uint8)], ends[:-1], ends[1:]


@dataclass(frozen=True)
class SecretFormats:
    """An automaton per kind with the least score it accepts, and one of ordinary runs.

    A score is the mean over a value's characters of how much likelier, as a logarithm, it
    is under the kind's automaton than under the ordinary one.
    """

    kinds: dict[str, tuple[Automaton, float]]
    ordinary: Automaton | None

    def scores(self, values: list[str]) -> dict[str, np.ndarray]:
        if not values or not self.kinds:
            return {}
        coded = _coded(values)
        usual, lengths = self.ordinary.log_likelihoods(*coded), coded[2] - coded[1]
        return {kind: (x.log_likelihoods(*coded) - usual) / lengths for kind, (x, _) in self.kinds.items()}


def _examples(texts: DataFrame) -> dict[str, list[str]]:
    """Up to ``EXAMPLES`` different values of each kind and of ordinary runs: those with the
    least checksums, whatever the order of the rows."""

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        least: dict[str, set[tuple[int, str]]] = {kind: set() for kind in (*KINDS, _ORDINARY)}
        for batch in batches:
            for text in batch["text"].dropna():
                known = known_secrets(text)
                for kind, _, _, a, b in known:
                    least[kind].add((zlib.crc32(text[a:b].encode()), text[a:b]))
                least[_ORDINARY].update((zlib.crc32(text[a:b].encode()), text[a:b]) for a, b in other_runs(text, known))
            for kind, values in least.items():
                usable = (x for x in values if len(x[1]) <= LONGEST_EXAMPLE)
                least[kind] = set(heapq.nsmallest(EXAMPLES, usable))
        yield pd.DataFrame([(kind, *x) for kind, values in least.items() for x in values], columns=["kind", "place", "value"])

    picked = texts.mapInPandas(pick, "kind string, place long, value string").distinct()
    first = F.row_number().over(Window.partitionBy("kind").orderBy("place", "value"))
    rows = picked.withColumn("rank", first).where(F.col("rank") <= EXAMPLES).orderBy("kind", "rank").collect()
    return {kind: [row.value for row in rows if row.kind == kind] for kind in (*KINDS, _ORDINARY)}


def learned_formats(docs: DataFrame, text_col: str = "text") -> SecretFormats:
    """The formats of the secrets that the patterns find in ``docs``.

    Of the examples, every fifth is kept from training. A kind accepts runs from
    half-way between the scores of 99 % of the kept ordinary runs (some of the others may be
    secrets without a name) and those of 95 % of its own kept examples, if these are higher, and never below 0.
    """
    examples = _examples(docs.select(F.col(text_col).alias("text")))

    def split(values: list[str]) -> tuple[list[bytes], list[str]]:
        train = [v for i, v in enumerate(values) if i % 5]
        return [_CODES[list(v.encode())].astype(np.uint8).tobytes() for v in train], values[::5]

    usual, kept_usual = split(examples.pop(_ORDINARY))
    if len(usual) < LEAST_EXAMPLES:
        return SecretFormats({}, None)
    ordinary, kinds = inferred(usual, len(SYMBOLS)), {}
    for kind, values in examples.items():
        if len(values) >= LEAST_EXAMPLES:
            secret, kept = split(values)
            model = SecretFormats({kind: (inferred(secret, len(SYMBOLS), unseen=FOREIGN), 0.0)}, ordinary)
            low = np.quantile(model.scores(kept)[kind], 0.05)
            high = np.quantile(model.scores(kept_usual)[kind], 0.99)
            least = max(0.0, high, (low + high) / 2)
            kinds[kind] = (model.kinds[kind][0], float(least))
    return SecretFormats(kinds, ordinary)


def secrets(docs: DataFrame, formats: SecretFormats, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All secrets in the whole texts: a row per row of ``docs`` with the id and ``spans``.

    A span has its ``kind``, ``start`` and ``end`` (code points, end exclusive), ``known``
    (whether a pattern found it, rather than its format) and ``score``, how much likelier its
    value is as a secret of that kind than as ordinary text, NULL if the kind was not learned.
    Spans come in order of start, then of kind. NULL and empty texts have none. Repeated rows
    are kept; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            owners, spans, values = [], [], []
            for i, text in enumerate(batch["text"]):
                if text:
                    known = known_secrets(text)
                    runs = other_runs(text, known)
                    spans += [(kind, start, end) for kind, start, end, _, _ in known] + [(None, *run) for run in runs]
                    values += [text[a:b] for *_, a, b in known] + [text[a:b] for a, b in runs]
                    owners += [i] * (len(known) + len(runs))
            scores, found = formats.scores(values), [[] for _ in range(len(batch))]
            excess = np.array([scores[kind] - least for kind, (_, least) in formats.kinds.items()]).T
            for j, (i, (kind, start, end)) in enumerate(zip(owners, spans, strict=True)):
                known = kind is not None
                if not known and len(excess) and excess[j].max() >= 0:
                    kind = list(formats.kinds)[int(excess[j].argmax())]
                if kind is not None:
                    score = float(scores[kind][j]) if kind in scores else None
                    found[i].append({"kind": kind, "start": start, "end": end, "known": known, "score": score})
            for rows in found:
                rows.sort(key=lambda x: (x["start"], KINDS.index(x["kind"])))
            yield pd.DataFrame({"id": batch["id"], "spans": found})

    span = "struct<kind:string,start:long,end:long,known:boolean,score:double>"
    found = docs.mapInPandas(search, f"id {docs.schema['id'].dataType.simpleString()}, spans array<{span}>")
    return found.withColumnRenamed("id", id_col)
