"""Each corpus operator over a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitseq.llm import best_fit, decontaminate, html_text, licences, line_dedup, packing, quality, search, simhash, substrings, toxicity, urls
from pitseq.llm.storage import read

SHINGLE_WORDS, FINGERPRINT_BITS = 3, 2
TOXIC_FROM = 0.3
SEQUENCE_TOKENS, WHOLE_DOCUMENT_TOKENS = 1024, 4096
BEST_DOCUMENTS = 10
REPEAT_BYTES = 400
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/")]


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    return quality.judge_documents(read(spark, root, "documents"))


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    found = simhash.near_duplicates(read(spark, root, "documents"), SHINGLE_WORDS, FINGERPRINT_BITS)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def url_filter(spark: SparkSession, root: str) -> DataFrame:
    return urls.judge_urls(read(spark, root, "pages"), URL_RULES)


def held_out() -> Column:
    """The quarter of documents whose labels are kept for measuring."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "labels").where(~held_out())


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents, learned without the quarter of ids that is held out."""
    docs = read(spark, root, "documents")
    grammar = toxicity.fit(docs, training_labels(spark, root))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(grammar, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    return html_text.extract_pages(read(spark, root, "pages"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    return decontaminate.benchmark_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def vocabulary(name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    return packing.pack_documents(read(spark, root, "documents"), vocabulary(), SEQUENCE_TOKENS)


def packed_whole_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents packed without cutting any that fits into a sequence."""
    return best_fit.pack_whole_documents(read(spark, root, "documents"), vocabulary("word_bpe_49k.json"), WHOLE_DOCUMENT_TOKENS)


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The documents that rank highest for each benchmark item, where leaked or helpful text would be."""
    return search.best_documents(read(spark, root, "documents"), read(spark, root, "benchmark"), BEST_DOCUMENTS)


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    return licences.scan_licences(read(spark, root, "documents"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many repeat an earlier line of the corpus and which, and its links to near lines."""
    found = line_dedup.repeated_lines(read(spark, root, "documents"))
    return found.select("doc_id", "n_lines", F.size("repeats").alias("n_repeats"), "repeats", F.col("links").alias("n_links"))


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how much of it is long repeats, and a digest of the rest."""
    cut = substrings.remove_repeats(read(spark, root, "documents"), REPEAT_BYTES)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
