"""From raw documents to training sequences, in five stages.

Each stage gets the documents that the one before it kept and returns them with
the same columns; the last returns packed sequences. ``run`` writes every
stage's result as Parquet in the session's shared folder and reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitseq.llm import decontaminate, line_dedup, on_tables, packing, simhash, toxicity
from pitseq.llm.storage import read, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    grammar = toxicity.fit(docs, on_tables.training_labels(spark, sf_dir))
    return docs.where(toxicity.toxicity(grammar, F.col("text")) < on_tables.TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, without the lines that an earlier one has already, exactly or nearly."""
    changed = line_dedup.without_repeats(docs)
    return changed.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_each(docs, on_tables.SHINGLE_WORDS, on_tables.FINGERPRINT_BITS)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item stands."""
    return decontaminate.without_leaks(docs, read(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens, placed in training sequences."""
    return packing.pack_documents(docs, on_tables.vocabulary(), on_tables.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of a tables folder's documents."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
