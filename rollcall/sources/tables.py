"""Fixed schemas of the stored and archived tables, readers, and the writable store.

Parquet enforces no keys or NOT NULL, so the schemas here are all nullable and the
declared constraints are checked by :mod:`rollcall.operators.integrity` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from . import fs

AGENDA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
])

RESOLUTION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("agenda_id", T.LongType()),
    T.StructField("resolution_name", T.StringType()),
    T.StructField("vote_date", T.DateType()),
])

VOTE = T.StructType([
    T.StructField("resolution_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("yes", T.BooleanType()),
    T.StructField("no", T.BooleanType()),
    T.StructField("absent", T.BooleanType()),
])

CATALOG_RECORDS = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("collection", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("voted", T.BooleanType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("vote_date", T.DateType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

RECORD_PAGES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

AGENDA_FIXES = T.StructType([
    T.StructField("fix_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("agenda_id", T.LongType()),
    T.StructField("new_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

RESOLUTION_FIXES = T.StructType([
    T.StructField("fix_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("resolution_id", T.LongType()),
    T.StructField("new_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

REJECTS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("record_id", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("detail", T.StringType()),
])

VIOLATIONS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("n_rows", T.LongType()),
])

MATRIX = T.StructType([
    T.StructField("country1", T.StringType()),
    T.StructField("country2", T.StringType()),
    T.StructField("alliance", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "agenda": AGENDA,
    "resolution": RESOLUTION,
    "vote": VOTE,
    "catalog_records": CATALOG_RECORDS,
    "listing_pages": LISTING_PAGES,
    "record_pages": RECORD_PAGES,
    "agenda_fixes": AGENDA_FIXES,
    "resolution_fixes": RESOLUTION_FIXES,
}

STORED_TABLES = ("agenda", "resolution", "vote")


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: ``<root>/<name>`` when only that exists, else ``<root>/<name>.parquet``."""
    plain = f"{root.rstrip('/')}/{name}"
    return plain if not fs.exists(spark, f"{plain}.parquet") and fs.exists(spark, plain) else f"{plain}.parquet"


def scan_table(spark: SparkSession, root: str, name: str, optional: bool = False) -> DataFrame:
    """Read one table with its fixed schema (no inference).

    A missing table is an error, unless it is ``optional``: then it reads as empty.
    """
    path = table_path(spark, root, name)
    if optional and not fs.exists(spark, path):
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a DataFrame as Parquet; the one place jobs choose compression and layout.

    By default an existing path is an error, so no job ever replaces files it did
    not write.  ``mode="overwrite"`` is used only for a job's own batch and staging
    folders, which a replay after a crash must rewrite.
    """
    df.write.mode(mode).option("compression", "zstd").parquet(path)
