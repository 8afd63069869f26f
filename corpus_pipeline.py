"""From raw documents to training shards, in five stages.

Each stage is a function of (spark, docs, folder) whose result is written as Parquet
before the next one reads it; ``folder`` holds the tables a stage needs besides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm.common import read, staged
from rollcall.llm.decontaminate import find_benchmark_text
from rollcall.llm.mixing import mix_documents, training_stream
from rollcall.llm.quality import judge_documents
from rollcall.llm.sharding import ordered_shards
from rollcall.llm.simhash import drop_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the text and host rules."""
    return judge_documents(docs).where("kept").select("doc.*")


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most four bits."""
    return drop_near_duplicates(docs, shingle=4, max_bits=4)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no benchmark text stands."""
    return find_benchmark_text(docs, read(spark, folder, "benchmark")).where("n_hit = 0").select("doc.*")


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in training order, some used twice or not at all so that sources meet their targets."""
    return training_stream(mix_documents(docs))


def sharding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their shard and position in training; a shard's rows lie together in training order."""
    return ordered_shards(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
