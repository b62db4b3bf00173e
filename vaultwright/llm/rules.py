"""Text quality scored by a sparse ensemble of rules.

Small regression trees are boosted on statistics of labelled texts. Every path from a root is
a conjunction of comparisons, such as "many symbols and few words". Logistic regression with
an L1 penalty weighs these rules and drops most. What is left becomes one Spark column
expression, so a corpus is scored inside the scan that takes its statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[tuple[int, bool, float], ...]  # (statistic, above, threshold), ...

_SHARES = {
    "symbols": r"[#*$%&|<>]+",
    "capitals": r"[A-ZÀ-ÖØ-Þ]+",
    "digits": r"[0-9]+",
    "stops": r"[.,;:]+",
    "marks": r"[!?]+",
    "breaks": r"\n+",
}
STATISTICS = ["words", "word_length", "distinct_words", *_SHARES]


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with the ``STATISTICS`` of its text: the word
    count, characters per word, the share of distinct words and the shares of characters of
    each kind. NULL counts as empty."""
    docs = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs = docs.withColumn("split", F.split("text", r"[ \t-\r]+"))
    size, length = F.greatest(F.size("split"), F.lit(1)), F.greatest(F.length("text"), F.lit(1))
    values = [F.size("split").cast("double"), length / size, F.size(F.array_distinct("split")) / size]
    values += [(length - F.length(F.regexp_replace("text", kind, ""))) / length for kind in _SHARES.values()]
    # A filter on the score stays above this explode and so finds the statistics computed.
    once = F.explode_outer(F.array(F.struct(*(value.alias(name) for name, value in zip(STATISTICS, values, strict=True)))))
    return docs.select("row", once.alias("statistics")).select("row", "statistics.*")


def _holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([(x[:, k] > at) == above for k, above, at in rule])


def _split(x: np.ndarray, residual: np.ndarray, least: int) -> tuple[int, float] | None:
    """The statistic and threshold that leave the least squared error."""
    best, found = 1e-9, None
    total, size = residual.sum(), len(residual)
    for k in range(x.shape[1]):
        for at in np.unique(np.quantile(x[:, k], np.linspace(0.02, 0.98, 33))):
            above = x[:, k] > at
            n = np.count_nonzero(above)
            if least <= n <= size - least:
                part = residual[above].sum()
                gain = part**2 / n + (total - part) ** 2 / (size - n) - total**2 / size
                if gain > best:
                    best, found = gain, (k, float(at))
    return found


def _tightest(path: Rule) -> Rule:
    """The path without comparisons that another one implies."""
    bounds: dict[tuple[int, bool], float] = {}
    for k, above, at in path:
        known = bounds.get((k, above), at)
        bounds[k, above] = max(at, known) if above else min(at, known)
    return tuple((k, above, at) for (k, above), at in sorted(bounds.items()))


def tree_rules(x: np.ndarray, y: np.ndarray, trees: int = 25, depth: int = 3, seed: int = 1) -> list[Rule]:
    """The distinct paths of boosted trees, each grown on a random half of the rows."""
    random, rules = np.random.default_rng(seed), {}
    score = np.full(len(y), y.mean())
    for _ in range(trees):
        rows = random.permutation(len(y))[: max(len(y) // 2, 1)]
        leaves, nodes = [], [()]
        while nodes:
            path = nodes.pop()
            inside = rows[_holds(path, x[rows])] if path else rows
            cut = _split(x[inside], (y - score)[inside], 5) if len(path) < depth and len(inside) >= 10 else None
            if cut:
                nodes += [(*path, (cut[0], above, cut[1])) for above in (False, True)]
            elif path:
                leaves.append((path, (y - score)[inside].mean()))
            if path:
                rules[_tightest(path)] = None
        for path, step in leaves:
            score[_holds(path, x)] += 0.3 * step
    return list(rules)


@dataclass
class RuleEnsemble:
    """The rules with a weight, and the log odds of a text that meets none."""

    rules: list[tuple[Rule, float]]
    intercept: float

    def score(self) -> Column:
        """The probability of good quality, from the columns ``STATISTICS``."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            met = F.lit(True)
            for k, above, at in rule:
                met &= F.col(STATISTICS[k]) > at if above else F.col(STATISTICS[k]) <= at
            total += F.when(met, F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fitted(x: np.ndarray, y: np.ndarray, penalty: float = 0.005, steps: int = 1500) -> RuleEnsemble:
    """Rules for labels 0 and 1, weighed by accelerated proximal gradient descent."""
    if not len(y):
        return RuleEnsemble([], 0.0)
    start = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    rules = tree_rules(x, y) if 0 < y.sum() < len(y) else []
    if not rules:
        return RuleEnsemble([], start)
    met = np.stack([_holds(rule, x) for rule in rules], axis=1)
    _, first = np.unique(met, axis=1, return_index=True)  # of rules that always agree, one
    rules, met = [rules[i] for i in sorted(first)], met[:, sorted(first)].astype(float)
    scale = np.maximum(met.std(axis=0), 0.05)  # a rare rule gets no more say for its rarity
    met /= scale
    step = 4 / (np.linalg.norm(met, 2) ** 2 / len(y) + 1)
    weight, bias = np.zeros(len(rules)), start
    ahead, ahead_bias, pace = weight, bias, 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(met @ ahead + ahead_bias))) - y
        moved = ahead - step * (met.T @ error) / len(y)
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        new_bias = ahead_bias - step * error.mean()
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, ahead_bias = new + (pace - 1) / faster * (new - weight), new_bias + (pace - 1) / faster * (new_bias - bias)
        weight, bias, pace = new, new_bias, faster
    used = np.flatnonzero(weight)
    return RuleEnsemble([(rules[i], float(weight[i] / scale[i])) for i in used], float(bias))


def trained(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", most: int = 20_000) -> RuleEnsemble:
    """An ensemble for the labelled rows of a table of ids and ``STATISTICS``.

    At most about ``most`` rows, drawn by a hash of the id, reach the driver as numbers. Rows
    without a label are ignored; labels of one kind only, or none, give a constant score.
    """
    labels = labels.select(F.col(id_col), F.col(label_col).cast("double").alias("_label")).where("_label is not null")
    share = min(1.0, most / max(labels.count(), 1))
    drawn = labels.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < share * (1 << 30))
    rows = statistics.join(drawn, id_col).select("_label", *STATISTICS).collect()
    rows = np.array(sorted(tuple(row) for row in rows)).reshape(len(rows), 1 + len(STATISTICS))
    return fitted(rows[:, 1:], rows[:, 0])
