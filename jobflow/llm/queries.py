"""Runnable jobs of this package over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobflow.llm.decontaminate import find_items
from jobflow.llm.jaccard_join import link_similar
from jobflow.llm.language_id import identify_languages
from jobflow.llm.language_model import score_texts
from jobflow.llm.line_quality import judge_quality
from jobflow.llm.packing import pack_documents
from jobflow.llm.personal_data import PATTERNS, count_spans, find_personal_data, span_list
from jobflow.llm.suffix_dedup import remove_repeated_strings
from jobflow.llm.substring_dedup import remove_repeated_passages
from jobflow.llm.top_k import nearest_by_product
from jobflow.llm.toxicity import fit, score_toxicity


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the 50-word passages of earlier ones: word counts
    and the hash of the text that is left."""
    left = remove_repeated_passages(documents(spark, tables_dir), width=50)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def suffix_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the 200-byte strings that occur twice: byte counts,
    removed runs and the hash of the bytes that are left."""
    left = remove_repeated_strings(documents(spark, tables_dir), length=200)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, a hash of the pattern
    spans, and all spans."""
    found = find_personal_data(documents(spark, tables_dir))
    counts = [count_spans(F.col("base"), kind).alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def fold(divisor: int) -> Column:
    """The part, 0 to divisor - 1, that a document falls into by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them, and
    whether its text fits that language well enough to be accepted."""
    return identify_languages(documents(spark, tables_dir), fold(4) == 2)


def language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of each document under a word model learned from six
    sevenths of them."""
    return score_texts(documents(spark, tables_dir), fold(7) == 2)


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, learned from labels of four fifths of them."""
    texts, held_out = documents(spark, tables_dir), fold(5) == 0
    network = fit(texts, spark.read.parquet(f"{tables_dir}/labels.parquet"), held_out)
    scored = score_toxicity(texts.select("doc_id", "text"), network)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    packed = pack_documents(documents(spark, tables_dir), word_tokenizer(), size=2048)
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def word_tokenizer() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return nearest_by_product(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0, k=5)


def decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its place and edits."""
    return find_items(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return link_similar(documents(spark, tables_dir), width=5, percent=75)


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document's words and lines, whether it is kept, and the hash of
    its text without the lines that its source repeats."""
    judged = judge_quality(documents(spark, tables_dir))
    return judged.withColumn("left_sha256", F.sha2(F.col("text").cast("binary"), 256)).drop("text")
