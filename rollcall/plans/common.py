"""Helpers shared by the named jobs: reading a table folder and materialising results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..operators.extract import HOST
from ..session import new_work_dir
from ..sources.pages import scan_crawl
from ..sources.tables import scan_table, write_table


def tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read the named tables of a folder, each with its fixed schema."""
    return [scan_table(spark, root, n) for n in names]


def materialize(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a table (a fresh folder unless ``path`` is given) and return a reader of it.

    Used where a job's result is a table in its own right: later steps and callers
    read durable files instead of recomputing the lineage.
    """
    path = path or new_work_dir(spark, name)
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Archive:
    """Fetched listing and record pages of the site at ``host``."""

    listings: DataFrame
    pages: DataFrame
    host: str = HOST

    @property
    def root_url(self) -> str:
        return f"https://{self.host}"


def table_archive(spark: SparkSession, root: str, host: str = HOST) -> Archive:
    """The archive kept as the tables listing_pages and record_pages of a folder."""
    return Archive(*tables(spark, root, "listing_pages", "record_pages"), host)


def crawl_archive(spark: SparkSession, folder: str, host: str) -> Archive:
    """The archive kept as loose files with a manifest; they are read once, into a table."""
    pages = materialize(spark, scan_crawl(spark, folder), "crawl")
    return Archive(pages.where("status is null").drop("status"), pages.where("status is not null"), host)
