"""Helpers shared by the corpus operators: words, row keys and staged tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Spark's setting that deletes the shuffle files of a query once it has ended.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and return a reader of it.

    Later steps read durable files, so a lost executor repeats none of the work
    before this point, and the shuffle files behind ``df`` are freed at once.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def summed_arrays(df: DataFrame, column: str) -> np.ndarray:
    """Sum of the equally long arrays in ``column``, entry by entry; empty without rows."""
    sums = df.select(F.posexplode(column).alias("place", "entry")).groupBy("place").agg(F.sum("entry").alias("total"))
    return np.array([r["total"] for r in sums.orderBy("place").collect()])


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """64-bit key of a document row that is never null; only repeated rows share it."""
    return F.xxhash64(F.col(doc_id), F.col(text))
