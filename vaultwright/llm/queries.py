"""Corpus jobs over a folder of tables, each a function of ``(spark, folder)``.

They read ``documents``, ``labels`` and ``benchmark`` as Parquet and run the operators of this
package with the settings of a production corpus.
"""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwright.llm import curriculum, decontamination, jaccard, language, logbilinear, phrases, repetition, rules, secrets, substrings, tokens
from vaultwright.llm.scratch import scratch_folder, written


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: its id's CRC-32 leaves ``part``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == part


def default_tokenizer() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenizes all documents into ORC files and returns, as read back from them, each one's
    place in the token stream, its length and a checksum."""
    out = scratch_folder(spark)
    tokens.write_tokens(table(spark, folder, "documents"), out, default_tokenizer())
    return tokens.checksums(tokens.read_tokens(spark, out))


def long_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Removes passages of 35 or more words that occur more than once, and fingerprints what
    is left of each document."""
    found = substrings.without_repeats(table(spark, folder, "documents"), width=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document's quality; one labelled document in three is kept from training."""
    statistics = written(rules.text_statistics(table(spark, folder, "documents")).select("row.doc_id", *rules.STATISTICS))
    held = held_out(3, 1)
    model = rules.trained(statistics, table(spark, folder, "labels").where(~held))
    scores = statistics.select("doc_id", held.alias("held_out"), model.score().alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document, in order of first use."""
    mix = curriculum.mixed_sources(table(spark, folder, "documents"))
    mix = mix.withColumn("first_position", F.get("positions", F.lit(0)))
    mix = mix.select("doc_id", "size", "source_size", "target", "taken", "first_position")
    return mix.repartitionByRange("first_position", "doc_id").sortWithinPartitions("first_position", "doc_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log probability; one document in five is kept from training."""
    docs, held = table(spark, folder, "documents"), held_out(5, 1)
    found = logbilinear.scored(docs, ~held)
    return found.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups documents linked by sharing 90 % of their three-word shingles."""
    return jaccard.similar_documents(table(spark, folder, "documents"), width=3, similarity=Fraction(9, 10))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures repetition in every document and decides whether to keep it."""
    return repetition.repetition_quality(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts every document's language; one document in five is kept from training."""
    docs, held = table(spark, folder, "documents"), held_out(5, 0)
    found = language.predicted(docs, language.trained(docs.where(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Finds the documents that contain a benchmark item, with the item and the similarity."""
    return decontamination.benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Finds credentials in every document, by patterns and by the formats learned from them."""
    docs = table(spark, folder, "documents")
    found = secrets.secrets(docs, secrets.learned_formats(docs))
    known = F.filter("spans", lambda x: x["known"])

    def counted(kind: str) -> Column:
        return F.size(F.filter(known, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    digest = F.sha2(joined(known), 256).alias("base_sha256")
    return found.select("doc_id", *map(counted, secrets.KINDS), digest, joined("spans").alias("spans"))


def fixed_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return phrases.collocations(table(spark, folder, "documents"))
