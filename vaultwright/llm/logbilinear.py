"""Language-model scores from a log-bilinear neural model.

The words before a token predict a vector: the sum of their embeddings, each weighed by its
distance. Its product with the output vectors, put through a softmax, gives first the odds of
the next word's class, then those of the word within its class. The most frequent words are a
class each; all others share classes by their ending. Words too rare for vectors of their own
have common ones for each ending, within which a word's odds follow its count. So every word
has a probability, unseen ones included, and all of them sum to one.

Training is by noise-contrastive estimation: the model learns to tell each token from others
drawn by their counts, and never sums over all choices. Scores are normalised.

Counts and vectors come from the whole training text. Tasks start from the same vectors, learn
from every position of their share of the text in numpy, and the mean of what they learned,
weighed by positions, is the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwright.llm import exchange
from vaultwright.llm.hashing import Words, mixed, slices, translated, word_hashes

ENDINGS = 128
FREQUENT = 255
CONTEXT = 8
DIMENSIONS = 16
LEAST = 16  # occurrences that a word needs for vectors of its own; more in a large corpus
CLASS_WORDS = 256
STEP_TOKENS = 1 << 10  # learned from at a time
BATCH = 1 << 15  # scored at a time
START_BLOCKS = 8
PIECE = 1 << 16
NOISE = 256  # classes drawn for a batch
WORD_NOISE = 8  # words of its class drawn for each token
_CACHED = 1 << 17  # odds worked on at a time
_LOWER = bytes(range(256)).lower()
_END = np.uint64(0)  # stands for the end of a text, and for what precedes its start


def word_keys(words: Words) -> np.ndarray:
    """A hash per word whose low bits are a class given by the word's last two bytes."""
    data = translated(words.data, _LOWER).astype(np.uint64)
    last = data[words.ends - 1]
    before = np.where(words.ends - words.starts > 1, data[words.ends - 2], 0).astype(np.uint64)
    ending = mixed(last * np.uint64(256) + before) % np.uint64(ENDINGS)
    return words.hashes & ~np.uint64(ENDINGS - 1) | ending


def endings(keys: np.ndarray) -> np.ndarray:
    return (keys % np.uint64(ENDINGS)).astype(np.int64)


def _sequence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys of all texts with ``CONTEXT`` ends before, between and behind them, where each
    text's tokens start, and the places of all tokens: the words and one end for each text."""
    words = word_hashes(texts, fold_case=True)
    number = np.arange(len(words.offsets))
    keys = np.full(words.offsets[-1] + CONTEXT * len(number), _END)
    is_token = np.zeros(len(keys), bool)
    places = np.arange(len(words.hashes)) + CONTEXT * (words.text_of_word() + 1)
    keys[places] = word_keys(words)
    is_token[places] = True
    is_token[(words.offsets + CONTEXT * number)[1:]] = True
    return keys, words.offsets + number, np.flatnonzero(is_token)


@dataclass
class LogBilinear:
    """``keys``: the words with vectors of their own, ascending, and ``ids``, their numbers.
    ``rare``: the number of each ending's other words; the end has the last. A class is a run of
    numbers from one of ``firsts`` to the next. ``state``: all weights, then the sums of their
    squared slopes. ``odds``: the logarithms of the shares of all classes, then of all numbers in
    their class, by count. ``learned``: the positions that the last pass learned from."""

    keys: np.ndarray
    ids: np.ndarray
    rare: np.ndarray
    firsts: np.ndarray
    state: np.ndarray
    odds: np.ndarray
    learned: int = 0

    def parts(self, row: int) -> list[np.ndarray]:
        """Views of the state: a vector per number, weights per distance, then a vector for each
        class and each number, whose last place is a bias."""
        size = self.firsts[-1]
        shapes = [(size, DIMENSIONS), (CONTEXT, DIMENSIONS), (len(self.firsts) - 1 + size, DIMENSIONS + 1)]
        cuts = np.cumsum([np.prod(shape) for shape in shapes])[:-1]
        return [part.reshape(shape) for part, shape in zip(np.split(self.state[row], cuts), shapes, strict=True)]

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        found = self.rare[endings(keys)]
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            found = np.where(self.keys[at] == keys, self.ids[at], found)
        return np.where(keys == _END, self.firsts[-1] - 1, found)

    def _choices(self, tokens: np.ndarray) -> Iterator[tuple[slice | np.ndarray, slice, np.ndarray]]:
        """The choices that lead to some tokens: which tokens, among what, and the one made."""
        n_classes = len(self.firsts) - 1
        classes = np.repeat(np.arange(n_classes), np.diff(self.firsts))[tokens]
        step = max(_CACHED // n_classes, 1)
        for i in range(0, len(tokens), step):
            yield slice(i, i + step), slice(0, n_classes), classes[i : i + step]
        order = np.argsort(classes, kind="stable")
        edges = np.searchsorted(classes[order], np.arange(n_classes + 1))
        for c in np.flatnonzero((np.diff(edges) > 0) & (np.diff(self.firsts) > 1)):
            step = _CACHED // CLASS_WORDS
            for i in range(edges[c], edges[c + 1], step):
                rows = order[i : min(i + step, edges[c + 1])]
                yield rows, slice(n_classes + self.firsts[c], n_classes + self.firsts[c + 1]), tokens[rows] - self.firsts[c]

    def _batches(self, numbers: np.ndarray, places: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Runs of tokens, with the numbers from ``CONTEXT`` before the first on and the places
        of the tokens behind those."""
        for i in range(0, len(places), size):
            run = places[i : i + size]
            yield slice(i, i + size), numbers[run[0] - CONTEXT : run[-1] + 1], run - run[0]

    def log_odds(self, numbers: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The natural logarithm of the probability of the tokens at ``places``, each after the
        ``CONTEXT`` numbers before it."""
        inputs, distances, outputs = self.parts(0)
        found = np.zeros(len(places))
        for run, near, at in self._batches(numbers, places, BATCH):
            expected = _with_one(_expected(inputs[near], distances)[at])
            for rows, among, own in self._choices(near[at + CONTEXT]):
                _, total, chosen = _softmax(expected[rows], outputs[among], own)
                found[run][rows] += chosen - np.log(total)
        return found

    def _contrasts(self, tokens: np.ndarray, shares: list[np.ndarray], random: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The choices that lead to some tokens, with noise: which tokens, the rows of the
        output vectors chosen, and those drawn instead, for all tokens or for each. ``shares``
        are running sums, of all classes' shares and of all words' shares in their class."""
        n_classes = len(self.firsts) - 1
        classes = np.repeat(np.arange(n_classes), np.diff(self.firsts))[tokens]
        yield np.arange(len(tokens)), classes, np.searchsorted(shares[0], random.random(NOISE)).clip(0, n_classes - 1)
        rows = np.flatnonzero(np.diff(self.firsts)[classes] > 1)
        if len(rows):
            # The shares within each class add up to 1, so class c lies between c and c + 1.
            own = classes[rows, None]
            drawn = np.searchsorted(shares[1], own + random.random((len(rows), WORD_NOISE)))
            yield rows, n_classes + tokens[rows], n_classes + drawn.clip(self.firsts[own], self.firsts[own + 1] - 1)

    def learn(self, numbers: np.ndarray, places: np.ndarray, rate: float = 0.1) -> None:
        """Moves the weights so that they tell the tokens at ``places`` from noise, a step
        (AdaGrad) per batch."""
        weights, squares = self.parts(0), self.parts(1)
        inputs, distances, outputs = weights
        random = np.random.default_rng(len(numbers))
        shares = [np.cumsum(x) for x in np.split(np.exp(self.odds.astype(float)), [len(self.firsts) - 1])]
        for _, near, at in self._batches(numbers, places, STEP_TOKENS):
            seen = inputs[near]
            expected = _expected(seen, distances)
            asked = _with_one(expected[at])
            back, to_outputs = np.zeros_like(asked), []
            for rows, own, drawn in self._contrasts(near[at + CONTEXT], shares, random):
                asking, chosen, noise = asked[rows], outputs[own], outputs[drawn]
                prior = self.odds + np.float32(np.log(drawn.shape[-1]))
                missed = _sigmoid(np.einsum("td,td->t", asking, chosen) - prior[own]) - 1
                back[rows] += missed[:, None] * chosen
                to_outputs.append((own, missed[:, None] * asking))
                if drawn.ndim == 1:
                    fooled = _sigmoid(asking @ noise.T - prior[drawn])
                    back[rows] += fooled @ noise
                    to_outputs.append((drawn, fooled.T @ asking))
                else:
                    fooled = _sigmoid(np.einsum("td,tkd->tk", asking, noise) - prior[drawn])
                    back[rows] += np.einsum("tk,tkd->td", fooled, noise)
                    to_outputs.append((drawn.ravel(), (fooled[:, :, None] * asking[:, None]).reshape(-1, asking.shape[1])))
            slope = np.zeros_like(expected)
            slope[at] = back[:, :-1]
            to_seen, to_distances = np.zeros_like(seen), np.zeros_like(distances)
            for k in range(1, CONTEXT + 1):
                before = slice(CONTEXT - k, len(seen) - k)
                to_seen[before] += slope * distances[k - 1]
                to_distances[k - 1] = np.einsum("td,td->d", seen[before], slope)
            slopes = [
                _summed(near, to_seen),
                (slice(None), to_distances),
                _summed(*(np.concatenate(x) for x in zip(*to_outputs, strict=True))),
            ]
            for x, square, (where, step) in zip(weights, squares, slopes, strict=True):
                step /= len(at)
                square[where] += step**2
                x[where] -= rate * step / np.sqrt(square[where] + 1e-12)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x.clip(-30, 30)))


def _summed(places: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct places, and the sum of the rows at each."""
    order = np.argsort(places, kind="stable")
    used, first = np.unique(places[order], return_index=True)
    return used, np.add.reduceat(rows[order], first)


def _expected(seen: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """The vector predicted for every place but the first ``CONTEXT``."""
    found = np.zeros((len(seen) - CONTEXT, seen.shape[1]), np.float32)
    for k in range(1, CONTEXT + 1):
        found += seen[CONTEXT - k : len(seen) - k] * distances[k - 1]
    return found


def _with_one(rows: np.ndarray) -> np.ndarray:
    """The rows with a 1 behind, which the biases are multiplied with."""
    return np.concatenate([rows, np.ones((len(rows), 1), np.float32)], axis=1)


def _softmax(expected: np.ndarray, outputs: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The odds of all choices, their sum, and the logarithm of each row's own."""
    odds = expected @ outputs.T
    odds -= odds.max(axis=1, keepdims=True)
    chosen = odds[np.arange(len(own)), own]
    np.exp(odds, out=odds)
    return odds, odds.sum(axis=1), chosen


def untrained(keys: np.ndarray, counts: np.ndarray, rare_tokens: np.ndarray, n_texts: int, seed: int = 1) -> LogBilinear:
    """A model that knows only counts: of the words with vectors of their own (``keys``
    ascending), of each ending's other words, and of texts."""
    order = np.lexsort((keys, -counts))
    frequent, others = order[:FREQUENT], order[FREQUENT:]
    others = others[np.argsort(endings(keys[others]), kind="stable")]
    # An ending's words, the most frequent first, fill classes of CLASS_WORDS.
    ending = endings(keys[others])
    rank = np.arange(len(others)) - np.searchsorted(ending, ending)
    starts = np.flatnonzero(rank % CLASS_WORDS == 0) + len(frequent)
    firsts = np.concatenate([np.arange(len(frequent)), starts, np.arange(ENDINGS + 2) + len(keys)])
    order = np.concatenate([frequent, others])
    ids = np.empty(len(keys), np.int64)
    ids[order] = np.arange(len(keys))
    size = firsts[-1] * (2 * DIMENSIONS + 1) + (len(firsts) - 1) * (DIMENSIONS + 1) + CONTEXT * DIMENSIONS
    shares = np.concatenate([counts[order], rare_tokens, [n_texts]]) + 0.5
    sums = np.add.reduceat(shares, firsts[:-1])
    odds = np.log(np.concatenate([sums / sums.sum(), shares / np.repeat(sums, np.diff(firsts))])).astype(np.float32)
    model = LogBilinear(keys, ids, np.arange(ENDINGS) + len(keys), firsts, np.zeros((2, size), np.float32), odds)
    inputs, distances, outputs = model.parts(0)
    random = np.random.default_rng(seed)
    inputs[:], outputs[:] = random.normal(0, 0.1, inputs.shape), random.normal(0, 0.1, outputs.shape)
    distances[:] = 0.5
    outputs[:, -1] = odds
    return model


def taught(model: LogBilinear, blocks: DataFrame) -> LogBilinear:
    """The model after one pass over the training texts of all blocks: the mean of what the
    tasks made of it, weighed by their positions. The mean is taken in pieces on the executors."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = replace(model, state=model.state.copy())
        n, name = 0, -1
        for block, rows, _ in exchange.opened(batches):
            for part in slices(rows.filter(rows["training"]), "text"):
                keys, _, places = _sequence(part["text"])
                own.learn(own.numbers(keys), places)
                n, name = n + len(places), block
        if n:
            state = own.state.ravel()
            for i in range(0, len(state), PIECE):
                yield pa.RecordBatch.from_pydict({"piece": [i // PIECE], "task": [name], "n": [n], "state": [state[i : i + PIECE].tobytes()]})

    def mean(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("task")
        total, n = 0.0, 0
        for weight, state in zip(rows["n"].to_pylist(), rows["state"], strict=True):
            total, n = total + weight * np.frombuffer(state.as_buffer(), np.float32).astype(float), n + weight
        return pa.table({"piece": rows["piece"][:1], "n": [n], "state": [(total / n).astype(np.float32).tobytes()]})

    pieces = blocks.mapInArrow(learn, "piece long, task long, n long, state binary")
    pieces = pieces.groupBy("piece").applyInArrow(mean, "piece long, n long, state binary").collect()
    if not pieces:
        return model
    state = np.frombuffer(b"".join(bytes(row.state) for row in sorted(pieces, key=lambda row: row.piece)), np.float32)
    return replace(model, state=state.reshape(model.state.shape), learned=pieces[0].n)


def scored(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's log10 probability, by word counts alone and by the model.

    ``training`` tells which rows the counts and the model come from. Words are compared with
    A-Z folded, and every text ends with an end token. Returns a row per row of ``docs``: the
    id, ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (smoothed counts) and ``score``. NULL and empty texts are the end alone. Without training rows
    all words are unknown. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))

    def count(rows: pa.RecordBatch, _: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        words = word_hashes(rows["text"], fold_case=True)
        counted = np.repeat(rows["training"].to_numpy(zero_copy_only=False), words.counts)
        keys, at = np.unique(word_keys(words), return_inverse=True)
        return keys, np.bincount(at[counted], minlength=len(keys))

    def facts(keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Distinct training words and their total for each ending, then the words that may get
        vectors of their own, then their totals."""
        sums = [np.bincount(endings(keys), w, ENDINGS).astype(np.int64) for w in (totals > 0, totals)]
        often = totals >= LEAST
        return np.concatenate([*sums, keys[often].view(np.int64), totals[often]])

    stored = exchange.written_blocks(docs, "text")
    blocks = exchange.totals(stored, count, "held", lambda n: n, summary=facts)
    sums = blocks.withColumn("held_summary", F.transform("held_summary", lambda x: F.slice(x, 1, 2 * ENDINGS)))
    sums = np.array(exchange.summed(sums, "held") or [0] * (2 * ENDINGS), np.int64)
    distinct, tokens = sums[:ENDINGS], sums[ENDINGS:]
    n_texts = docs.where("training").count()
    n_tokens, n_distinct = int(tokens.sum()) + n_texts, int(distinct.sum()) + (n_texts > 0)

    # The number of words with vectors grows about with the root of the corpus.
    least = max(LEAST, int(n_tokens**0.5 / 100))

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch["facts"]:
                keys, totals = row.values.to_numpy()[2 * ENDINGS :].reshape(2, -1)
                yield pa.RecordBatch.from_pydict({"key": keys[totals >= least], "n": totals[totals >= least]})

    words = blocks.select(F.explode("held_summary").alias("facts")).mapInArrow(common, "key long, n long").toArrow()
    keys, counts = words["key"].to_numpy().view(np.uint64), words["n"].to_numpy()
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    rare_tokens = tokens - np.bincount(endings(keys), counts, ENDINGS).astype(np.int64)
    rare_distinct = distinct - np.bincount(endings(keys), minlength=ENDINGS)

    # A few blocks in one task give all tasks a common start, without which a mean says little.
    model = untrained(keys, counts, rare_tokens, n_texts)
    first = [row.block for row in stored.select("block").orderBy(F.xxhash64("block")).limit(START_BLOCKS).collect()]
    model = taught(model, stored.where(F.col("block").isin(first)).coalesce(1))
    model = taught(model, stored)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows, (held,) in exchange.opened(batches, ("held", np.int64)):
            known = np.unique(word_keys(word_hashes(rows["text"], fold_case=True)))
            for part in slices(rows, "text"):
                keys, offsets, places = _sequence(part["text"])
                numbers = model.numbers(keys)
                found = model.log_odds(numbers, places) / np.log(10)
                keys, numbers = keys[places], numbers[places]
                is_end = keys == _END
                counts = np.full(len(keys), n_texts)
                counts[~is_end] = held[np.searchsorted(known, keys[~is_end])]
                base = np.log10((counts + 0.5) / (n_tokens + 0.5 * (n_distinct + 1)))
                ending = endings(keys)
                rare = np.flatnonzero((numbers == model.rare[ending]) & ~is_end)
                ending = ending[rare]
                found[rare] += np.log10((counts[rare] + 0.5) / (rare_tokens[ending] + 0.5 * (rare_distinct[ending] + 1)))
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": part["id"],
                        "n_tokens": np.diff(offsets),
                        "n_known": np.add.reduceat(counts > 0, offsets[:-1], dtype=np.int64),
                        "base_score": np.add.reduceat(base, offsets[:-1]),
                        "score": np.add.reduceat(found, offsets[:-1]),
                    }
                )

    kind = docs.schema["id"].dataType.simpleString()
    found = blocks.mapInArrow(score, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return found.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
