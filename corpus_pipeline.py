"""From raw documents to a tokenized training mix.

``run`` rejects poor documents, keeps one of each group of near copies, drops documents that
contain benchmark items, mixes the sources by weight in training order, and writes token ids.
Each stage's result is a Parquet table that the next one reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwright.llm import curriculum, decontamination, jaccard, rules, tokens
from vaultwright.llm.queries import default_tokenizer, table
from vaultwright.llm.scratch import scratch_folder, written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier, trained on all labels, scores 0.5 or more."""
    statistics = rules.text_statistics(docs)
    labelled = rules.text_statistics(table(spark, sf_dir, "documents")).select("row.doc_id", *rules.STATISTICS)
    model = rules.trained(labelled, table(spark, sf_dir, "labels"))
    return statistics.where(model.score() >= 0.5).select("row.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the least id, of each group linked by similar shingles."""
    groups = jaccard.similar_documents(docs)
    return docs.join(written(groups.where("doc_id <> component_id").select("doc_id")), "doc_id", "left_anti").select(docs.columns)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that contain no benchmark item."""
    leaks = decontamination.benchmark_leaks(docs, table(spark, sf_dir, "benchmark"))
    return docs.join(written(leaks.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as their source's weight asks, sorted by training position. One
    with a NULL id comes once, at the start."""
    due = curriculum.mixed_sources(docs).select(F.col("doc_id").alias("id"), "positions")
    rows = docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("row")).join(due, "id", "left")
    rows = rows.select("row", F.explode(F.coalesce("positions", F.array(F.lit(0.0)))).alias("position"))
    return rows.repartitionByRange("position").sortWithinPartitions("position").select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files in the order of the table that ``docs`` is read from; returns each
    document's place in the token stream, its length and a checksum, read from the files."""
    out = scratch_folder(spark)
    order = F.struct(F.length("_metadata.file_name"), "_metadata.file_name", "_metadata.row_index")
    tokens.write_tokens(docs, out, default_tokenizer(), order=order)
    return tokens.checksums(tokens.read_tokens(spark, out))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_distinct),
    ("benchmark decontamination", keep_unseen),
    ("mixing sources to target weights", mix_sources),
    ("token-ID / binary output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the table ``documents`` of a folder."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
