"""Benchmark passages found in documents by SimHash, with Spark expressions alone.

Wherever a document shares a shingle with a benchmark item, the window of the item's length
that lines up with it is fingerprinted; a window without a shared shingle cannot be similar.
A fingerprint has 64 bits, each the majority of that bit in the hashes of the shingles. Cut
into ``radius`` + 1 blocks, two fingerprints that differ in at most ``radius`` bits are equal in
one block, so a join on blocks finds all of them. The exact weighted similarity of the
shingles decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwright.llm.scratch import written

SMALL_ROWS = 1_000_000  # of a few numbers each, so that every executor can hold them


def _small(df: DataFrame) -> DataFrame:
    """``df``, a written table, sent to all executors if its row count allows."""
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df


def _words(text: str) -> Column:
    """The words of a text: runs of letters and digits in lower case."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _shingles(words: str, width: int) -> Column:
    """The hash of every run of ``width`` words; none if there are fewer."""
    last = F.size(words) - width
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(width))))
    return F.when(last >= 0, hashes).otherwise(F.array().cast("array<bigint>"))


def _numbered(shingles: Column) -> Column:
    """The shingles with the second, third ... of equal ones made distinct, so that sets of
    them compare like counts."""
    return F.transform(
        shingles, lambda x, i: F.xxhash64(x, F.size(F.filter(F.slice(shingles, F.lit(1), i), lambda y: y == x)))
    )


def _fingerprint(shingles: Column) -> Column:
    def majority(bit: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda n, x: n + F.getbit(x, bit).cast("int"))
        return F.when(2 * ones > F.size(shingles), 1).otherwise(0).cast("long")

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda bits, bit: F.shiftleft(bits, 1).bitwiseOR(majority(bit))
    )


def _blocks(fingerprint: str, radius: int) -> Column:
    """The fingerprint cut into ``radius`` + 1 numbered pieces."""
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    pieces = [
        F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1)) * 64 + i
        for i, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False))
    ]
    return F.array(*pieces)


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    radius: int = 19,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Documents that contain a benchmark item or a close variant of it.

    Words are compared without case and punctuation. Returns ``id_col``, ``item_col``,
    ``start`` (the first word of the most similar window) and ``similarity``: shared over all
    shingles of ``width`` words, each counted as often as it occurs. Pairs come once even if
    rows repeat. Items of fewer than ``width`` words are too short to tell anything and match
    nothing, as do NULL texts and rows with a NULL id. Other columns are ignored.
    """
    items = benchmark.select(F.col(item_col).alias("item"), _words(item_text_col).alias("words")).where("item is not null")
    items = items.withColumn("n", F.size("words")).where(F.col("n") >= width).withColumn("shingles", _shingles("words", width))
    items = written(items.select("item", "n", "shingles", _numbered(F.col("shingles")).alias("held")))
    known = written(items.select("n", F.posexplode("shingles").alias("at", "shingle")).distinct())

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    texts = texts.withColumn("words", _words("text")).select("id", _shingles("words", width).alias("shingles"))
    # An outer explode adds no filter that would hash the shingles a second time.
    shared = texts.select("id", F.posexplode_outer("shingles").alias("place", "shingle")).join(_small(known), "shingle")
    starts = shared.select("id", F.struct(F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("start"), "n").alias("window"))
    starts = written(starts.groupBy("id").agg(F.collect_set("window").alias("windows")))

    # The explode stands between the shingles and their slices, so they are hashed once a text.
    windows = texts.join(_small(starts), "id").select("shingles", "id", F.explode_outer("windows").alias("w"))
    windows = windows.select("id", "w.*", F.slice("shingles", F.col("w.start") + 1, F.col("w.n") - width + 1).alias("cut"))
    windows = written(windows.select("id", "start", "n", _numbered(F.col("cut")).alias("held"))).where("size(held) > 0")
    windows = windows.withColumn("fingerprint", _fingerprint(F.col("held")))

    marked = items.withColumn("fingerprint", _fingerprint(F.col("held"))).select("item", "n", F.col("held").alias("asked"), F.col("fingerprint").alias("mark"))
    marked = marked.withColumn("block", F.explode(_blocks("mark", radius)))
    near = windows.withColumn("block", F.explode(_blocks("fingerprint", radius))).join(marked, ["n", "block"])
    near = near.where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("mark"))) <= radius)
    shares = F.size(F.array_intersect("held", "asked")) / F.size(F.array_union("held", "asked"))
    near = near.withColumn("similarity", shares).where(F.col("similarity") >= similarity)
    best = near.groupBy("id", "item").agg(F.max(F.struct("similarity", -F.col("start"))).alias("best"))
    return best.select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), (-F.col("best.col2")).alias("start"), F.col("best.similarity").alias("similarity")
    )
