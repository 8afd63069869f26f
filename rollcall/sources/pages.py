"""Reading an archive of fetched pages in the layouts a crawler leaves behind.

Every layout becomes the same ``pages(url, html)`` frame (plus status and
fetched_at when the layout has them), so extraction never cares how pages were
stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import RECORD_PAGES

MANIFEST = T.StructType([T.StructField("path", T.StringType()), T.StructField("url", T.StringType())])


def scan_pages(spark: SparkSession, path: str, format: str = "parquet", manifest: str | None = None,
               schema: T.StructType = RECORD_PAGES) -> DataFrame:
    """Read fetched pages as (url, html, status, fetched_at).

    * ``parquet`` / ``json``: rows with the page columns, read with ``schema``.
    * ``html``: loose page files read with Spark's ``binaryFile`` source and decoded as
      UTF-8.  ``manifest`` (a JSON-lines file of ``{"path", "url"}``) maps each file
      to the url it was fetched from; without one the file path is the url.  Loose
      files carry no status, so they count as status 200, and their modification
      time is the fetch time.
    """
    if format in ("parquet", "json"):
        return spark.read.schema(schema).format(format).load(path)
    if format != "html":
        raise ValueError(f"unknown page archive format {format!r}")
    files = spark.read.format("binaryFile").load(path).select(
        "path", F.decode("content", "UTF-8").alias("html"),
        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"))
    if manifest is not None:
        urls = spark.read.schema(MANIFEST).json(manifest)
        files = files.join(urls, "path", "left")
    else:
        files = files.withColumn("url", F.col("path"))
    return files.select("url", "html", F.lit(200).alias("status"), "fetched_at")


CRAWL_MANIFEST = T.StructType([T.StructField(name, kind) for name, kind in (
    ("file", T.StringType()), ("url", T.StringType()), ("status", T.IntegerType()), ("fetched_at", T.StringType()))])


def scan_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """(url, html, status, fetched_at) of a crawl: loose files under ``pages`` and JSON lines under ``manifest``.

    The manifest gives each file's name, url, HTTP status (none for listing pages) and
    fetch time.  Texts are not changed, but for bytes that are no UTF-8; files that the
    manifest does not name are left out.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{folder.rstrip('/')}/pages").select(
        F.substring_index("path", "/", -1).alias("file"), F.make_valid_utf8(F.col("content").cast("string")).alias("html"))
    manifest = spark.read.schema(CRAWL_MANIFEST).json(f"{folder.rstrip('/')}/manifest")
    return files.join(manifest, "file").select("url", "html", "status", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"))
