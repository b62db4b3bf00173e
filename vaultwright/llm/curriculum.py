"""Mixing sources to target weights that change during training.

Each source has a weight at every moment of training. Integrated over time, the weights
share out the words of the mix; no source is repeated more than a set number of times. A
source's documents queue in random order, repeated as often as its target asks. Its cumulative
demand for words, inverted, tells when each of them is due. Sorting by that position gives the
training order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultwright.llm.scratch import written

STEPS = 64
RUN_ROWS = 50_000

# The weights of a source, by its place among the sources, at moments from 0 to 1.
Schedule = Callable[[int, np.ndarray], np.ndarray]


def rising_and_falling(place: int, time: np.ndarray) -> np.ndarray:
    """Weights of 1, 2 and 3 on average: the lightest sources fade out by half while the
    heaviest grow by half."""
    weight = place % 3 + 1
    return weight * (1 + (weight - 2) * (time - 0.5))


def shared_out(sizes: np.ndarray, weights: np.ndarray, repeats: float) -> np.ndarray:
    """All of ``sizes`` shared out by weight; what exceeds ``repeats`` times a source's own
    size goes to the others by weight."""
    limits, targets = repeats * sizes, np.zeros(len(sizes))
    open_ = np.ones(len(sizes), bool)
    while open_.any():
        left = sizes.sum() - targets[~open_].sum()
        targets[open_] = left * weights[open_] / weights[open_].sum()
        over = open_ & (targets >= limits)
        if not over.any():
            break
        targets[over] = limits[over]
        open_ &= ~over
    return targets


def word_count(text: str):
    """The number of words of a column; NULL has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def with_words_ahead(docs: DataFrame, name: str, words: Column, *order: str) -> DataFrame:
    """``docs`` with the sum of ``words`` over those before each in its source's queue: totals of
    runs, then within runs."""
    before = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    totals = docs.groupBy("source", "run").agg(F.sum(words).alias("words"))
    totals = totals.select(F.col("source").alias("s"), F.col("run").alias("r"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("ahead"))
    within = Window.partitionBy("source", "run").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    docs = docs.withColumn(name, F.coalesce(F.sum(words).over(within), F.lit(0)))
    docs = docs.join(totals, F.col("source").eqNullSafe(F.col("s")) & (F.col("run") == F.col("r")))
    return docs.withColumn(name, F.col(name) + F.col("ahead")).drop("s", "r", "ahead")


def filled(queue: DataFrame, rests: dict[str | None, float], spare: Column) -> tuple[DataFrame, dict[str | None, float]]:
    """``queue`` with ``rest``, the words that its source still lacks, and ``extra``: whether a
    document is taken once more to fill it; and what is then left of ``rests``.

    Each document that has a copy to ``spare`` is taken in turn if it fits what is left, so in
    the end no other one fits. All up to the first that does not fit are found at once; the
    search goes on behind it among those that still fit, which needs few rounds, as what is left
    shrinks with each.
    """
    spark = queue.sparkSession
    stretches: dict[str | None, list[tuple]] = {source: [] for source in rests}
    unfilled, left = dict(rests), {source: (0, rest) for source, rest in rests.items() if rest >= 1}
    while left:
        gaps = spark.createDataFrame([(source, start, gap) for source, (start, gap) in left.items()], "g string, start long, gap double")
        fits = queue.where(spare).join(F.broadcast(gaps), F.col("source").eqNullSafe(F.col("g")))
        fits = fits.where((F.col("queued") >= F.col("start")) & (F.col("size") > 0) & (F.col("size") <= F.col("gap")))
        fits = with_words_ahead(fits, "before", F.col("size"), "queued")
        taken = F.col("before") + F.col("size") <= F.col("gap")
        found = fits.groupBy("source").agg(F.sum(F.when(taken, F.col("size"))).alias("words"), F.min(F.when(~taken, F.col("queued"))).alias("stop")).collect()
        after = {}
        for row in found:
            start, gap = left[row.source]
            stretches[row.source].append((start, row.stop, gap))
            unfilled[row.source] = gap - row.words
            if row.stop is not None and gap - row.words >= 1:
                after[row.source] = (row.stop, gap - row.words)
        left = after
    rows = [(source, rest, stretches[source]) for source, rest in rests.items()]
    taken = spark.createDataFrame(rows, "g string, rest double, stretches array<struct<start: long, stop: long, gap: double>>")
    queue = queue.join(F.broadcast(taken), F.col("source").eqNullSafe(F.col("g")))

    def fits_in(x: Column) -> Column:
        return (F.col("queued") >= x.start) & (F.col("queued") < F.coalesce(x.stop, F.lit(2**63 - 1))) & (F.col("size") <= x.gap)

    extra = spare & F.when(F.col("size") > 0, F.exists("stretches", fits_in)).otherwise((F.size("later") == 0) & (F.col("queued") < F.col("rest")))
    return queue.withColumn("extra", extra).drop("g", "stretches"), unfilled


def mixed_sources(
    docs: DataFrame,
    schedule: Schedule = rising_and_falling,
    repeats: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often and when each document is due in a mix as large as ``docs``.

    Sources take their places by code point, NULL last. Returns a row per row of ``docs``:
    the id, ``size`` in words, ``source_size``, the source's ``target``, ``copies`` (at most
    ``repeats``), ``taken`` (``copies`` * ``size``) and ``positions``, a number from 0 to 1 for
    each copy. Only whole documents are taken: unused ones first, then others again, as long as one
    with a copy to spare fits the target. The same input gives the same mix. One row per source
    reaches the driver at a time.
    """
    sized = written(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sources.sort(key=lambda row: (row.source is None, (row.source or "").encode()))
    time = (np.arange(STEPS) + 0.5) / STEPS
    weights = np.array([schedule(i, time) for i in range(len(sources))]).reshape(len(sources), STEPS)
    sizes = np.array([row["size"] for row in sources], float)
    targets = shared_out(sizes, weights.mean(axis=1), repeats) if len(sources) else sizes
    demand = np.cumsum(weights, axis=1) / np.maximum(weights.sum(axis=1, keepdims=True), 1e-300)
    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [
            (row.source, row["size"], float(target), int(target // max(row["size"], 1)), [0.0, *map(float, due)])
            for row, target, due in zip(sources, targets, demand, strict=True)
        ],
        "source string, source_size long, target double, whole int, demand array<double>",
    )
    rests = plan.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"))
    rests = {row.source: row.rest for row in rests.collect()}

    # The queue of each source in random order, with the words before each document.
    runs = max((row.n for row in sources), default=0) // RUN_ROWS + 1
    queue = sized.withColumn("key", F.xxhash64("id", "size")).withColumn("run", (F.col("key") / 2.0**64 + 0.5) * runs)
    queue = with_words_ahead(queue.withColumn("run", F.col("run").cast("long")), "queued", F.col("size"), "key", "size", "id")
    queue = written(queue.join(F.broadcast(plan.withColumnRenamed("source", "t")), F.col("source").eqNullSafe(F.col("t"))).drop("t"))

    # Copies beyond the whole rounds, with the words that the source gives before each.
    queue, spare = queue.withColumn("later", F.array().cast("array<double>")), F.col("whole") + F.size("later") < repeats
    for again in range(repeats):
        extended, left = filled(queue, rests, spare)
        if again and left == rests:
            break
        extended = with_words_ahead(extended, "ahead_extra", F.when(F.col("extra"), F.col("size")).otherwise(0), "queued")
        start = F.col("target") - F.col("rest") + F.col("ahead_extra")
        later = F.when(F.col("extra"), F.array_append("later", start)).otherwise(F.col("later"))
        queue, rests = written(extended.withColumn("later", later).select(queue.columns)), left
    queue = queue.withColumn("copies", F.col("whole") + F.size("later"))

    def due(copy):
        """When a copy's middle word is asked for, between two steps of the demand."""
        start = F.when(copy < F.col("whole"), copy * F.col("source_size") + F.col("queued")).otherwise(F.get("later", copy - F.col("whole")))
        share = F.least((start + F.col("size") / 2) / F.greatest("target", F.lit(1.0)), F.lit(1.0))
        step = F.greatest(F.size(F.filter("demand", lambda x: x < share)), F.lit(1))
        low, high = F.element_at("demand", step), F.element_at("demand", step + 1)
        return (step - 1 + (share - low) / F.greatest(high - low, F.lit(1e-300))) / STEPS

    positions = F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), due)).otherwise(F.array().cast("array<double>"))
    return queue.select(
        F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), positions.alias("positions")
    )
