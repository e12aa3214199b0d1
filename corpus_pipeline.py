"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: toxic documents go, one document of
each group of near copies stays, documents with benchmark items go, personal data
is masked, and what is left is packed. Stages are written and read again, so a lost
executor or a failed stage never repeats the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobflow.llm.decontaminate import drop_contaminated
from jobflow.llm.jaccard_join import keep_one_of_each
from jobflow.llm.packing import pack_documents
from jobflow.llm.personal_data import mask_personal_data
from jobflow.llm.queries import word_tokenizer
from jobflow.llm.toxicity import drop_toxic
from jobflow.session import new_workspace


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without documents that the network, learned from `labels`, calls toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares three quarters of its five-word shingles."""
    return keep_one_of_each(docs, width=5, percent=75)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without documents that hold an item of `benchmark`, or nearly one."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts masked."""
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents' tokens, packed into sequences of 2048."""
    return pack_documents(docs, word_tokenizer(), size=2048)


STAGES = [
    ("toxicity", toxicity),
    ("near_copies", near_copies),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the `documents` table."""
    folder = new_workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
