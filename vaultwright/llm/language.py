"""Language identification from averaged subword embeddings.

Every run of two to four bytes of a word is hashed to a row of an embedding table. A text is
the average of its subwords' embeddings; a linear layer with softmax gives the languages'
probabilities. Both are trained together by stochastic gradient descent in numpy on a bounded
sample of labelled texts. For prediction the two are multiplied once, so a subword costs one
look-up of as many numbers as there are languages. Confidence is calibrated on texts kept out
of training, with a threshold below which a prediction counts as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.llm.hashing import slices, text_bytes, translated

BROADCAST_LANGUAGES = 10_000
BUCKET_BITS = 14
LENGTHS = (2, 3, 4)
UNDETERMINED = "und"
_LOWER = bytes(range(256)).lower()
# White space, digits and punctuation end a subword; bytes of other scripts do not.
_BREAKS = bytes(not (chr(b).isalpha() or b >= 128) for b in range(256))
_LETTER = regex.compile(r"\p{L}")


def _subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the table rows of the subwords, and where those of each text start."""
    data, offsets = text_bytes(texts)
    data = translated(data, _LOWER)
    broken = translated(data, _BREAKS).view(bool)
    last = np.append(0, np.cumsum(broken))
    starts = np.zeros(len(data) + 1, bool)
    starts[offsets] = True
    text_number = np.cumsum(starts[:-1]) if len(data) else np.zeros(0, int)
    codes = data.astype(np.uint32)
    for length in LENGTHS:
        size = max(len(data) - length + 1, 0)
        code = np.full(size, length, np.uint32)
        for i in range(length):
            code = code * np.uint32(0x01000193) + codes[i : i + size]
        code = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(32 - BUCKET_BITS)
        whole = np.flatnonzero((last[length:] == last[: size]) & (text_number[length - 1 :] == text_number[:size])) if size else np.zeros(0, int)
        yield code[whole], np.searchsorted(whole, offsets)


def _bags(texts: pa.Array) -> list[np.ndarray]:
    """How often each text has each row of the table."""
    bags = np.zeros((len(texts), 1 << BUCKET_BITS), np.int32)
    for rows, offsets in _subwords(texts):
        for i in range(len(texts)):
            bags[i] += np.bincount(rows[offsets[i] : offsets[i + 1]], minlength=bags.shape[1]).astype(np.int32)
    return list(bags)


@dataclass
class LanguageModel:
    """``table`` holds embedding times output weights: a row per bucket, a column per language."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    threshold: float = 0.0

    def probabilities(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        logits = (sums / np.maximum(counts, 1)[:, None] + self.bias) * self.sharpness
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of each language for each text."""
        sums, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for rows, offsets in _subwords(texts):
            for k in range(len(self.languages)):
                running = np.append(0.0, np.cumsum(self.table[:, k][rows], dtype=np.float64))
                sums[:, k] += np.diff(running[offsets])
            counts += np.diff(offsets)
        return self.probabilities(sums, counts)


def fitted(
    bags: np.ndarray, labels: list[str], dimensions: int = 16, epochs: int = 30, rate: float = 1.0, precision: float = 0.98, seed: int = 1
) -> LanguageModel:
    """A model trained on bags of subwords; every fifth text calibrates it instead."""
    languages = sorted(set(labels))
    random = np.random.default_rng(seed)
    shares = bags / np.maximum(bags.sum(axis=1, keepdims=True), 1)
    target = np.eye(len(languages))[[languages.index(x) for x in labels]]
    kept_out = np.arange(len(labels)) % 5 == 4
    if kept_out.sum() < 20:
        kept_out[:] = False
    train = np.flatnonzero(~kept_out)
    embedding = random.normal(0, 0.1, (bags.shape[1], dimensions))
    output, bias = random.normal(0, 0.1, (dimensions, len(languages))), np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(random.permutation(train), max(1, len(train) // 32)):
            hidden = shares[batch] @ embedding
            logits = hidden @ output + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (odds / odds.sum(axis=1, keepdims=True) - target[batch]) / len(batch)
            # Shares of single subwords are small, so the embeddings take longer steps.
            embedding -= 50 * step * (shares[batch].T @ (error @ output.T))
            output -= step * (hidden.T @ error)
            bias -= step * error.sum(axis=0)
    model = LanguageModel(languages, (embedding @ output).astype(np.float32), bias)
    if kept_out.any():
        sums, ones = shares[kept_out] @ model.table, np.ones(kept_out.sum())
        truth = target[kept_out].astype(bool)

        def loss(sharpness: float) -> float:
            model.sharpness = sharpness
            return -np.log(model.probabilities(sums, ones)[truth] + 1e-12).mean()

        model.sharpness = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0), key=loss)
        found = model.probabilities(sums, ones)
        best, right = found.max(axis=1), truth[np.arange(len(found)), found.argmax(axis=1)]
        order = np.argsort(-best)
        precise = np.flatnonzero(np.cumsum(right[order]) >= precision * np.arange(1, len(order) + 1))
        model.threshold = float(best[order][precise[-1]]) if len(precise) else 1.0
    return model


def trained(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most: int = 1600) -> LanguageModel | None:
    """A model for the languages of ``docs``, or None without labelled text.

    About ``most`` texts, equally many of each language, are drawn by a hash of the text and
    used whole; what reaches the driver is a table of subword counts of fixed size per text.
    """
    docs = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(1 << 30)
    counts = docs.groupBy("lang").agg(F.count("*").alias("n"))
    n_languages = counts.count()
    each = most / max(n_languages, 1)
    if n_languages <= BROADCAST_LANGUAGES:  # else every text would be shuffled by language
        counts = F.broadcast(counts)
    sample = docs.join(counts, "lang").where(draw * F.col("n") < each).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                bag = _bags(batch["text"].slice(i, 1))[0]
                used = np.flatnonzero(bag)
                yield pa.RecordBatch.from_pydict(
                    {"lang": batch["lang"].slice(i, 1), "used": [used.astype(np.int16).tobytes()], "counts": [bag[used].tobytes()]}
                )

    rows = sample.mapInArrow(count, "lang string, used binary, counts binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda row: (bytes(row.used), bytes(row.counts), row.lang))
    rows = [rows[i] for i in np.random.default_rng(0).permutation(len(rows))]
    bags = np.zeros((len(rows), 1 << BUCKET_BITS), np.float32)
    for bag, row in zip(bags, rows, strict=True):
        bag[np.frombuffer(row.used, np.int16)] = np.frombuffer(row.counts, np.int32)
    return fitted(bags, [row.lang for row in rows])


def predicted(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text, by its whole content.

    Returns a row per row of ``docs``: the id, ``lang_pred``, ``score`` (its calibrated
    probability) and ``accepted`` (the score reaches the model's threshold). A text that is
    NULL or has no letter gets 'und' and score 0, as does every text without a model.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                lettered = np.array([bool(x and _LETTER.search(x)) for x in rows["text"].to_pylist()])
                found = model.score(rows["text"]) if model else np.zeros((rows.num_rows, 1))
                best = np.where(lettered, found.max(axis=1), 0.0)
                names = np.array(model.languages if model else [UNDETERMINED], object)
                name = np.where(lettered, names[found.argmax(axis=1)], UNDETERMINED)
                accepted = lettered & (best >= model.threshold) if model else np.zeros(rows.num_rows, bool)
                yield pa.RecordBatch.from_pydict({"id": rows["id"], "lang_pred": pa.array(name, pa.string()), "score": best, "accepted": accepted})

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(predict, f"id {kind}, lang_pred string, score double, accepted boolean").withColumnRenamed("id", id_col)

