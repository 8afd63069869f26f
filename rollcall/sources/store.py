"""A writable store of the three stored tables: agenda, resolution and vote.

Each table is a Parquet folder under the store root.  Loads append new files;
repairs and cascades never rewrite a store in place but write a new store at a new
location, so a reader always sees a consistent set of files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import fs
from . import tables as tb


@dataclass(frozen=True)
class StoredTables:
    """The stored tables of a folder, read only; jobs that change nothing need no copy of them."""

    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        """The rows of one table; none where the folder lacks it."""
        return tb.scan_table(self.spark, self.root, name, optional=True)

    @property
    def agenda(self) -> DataFrame:
        return self.read("agenda")

    @property
    def resolution(self) -> DataFrame:
        return self.read("resolution")

    @property
    def vote(self) -> DataFrame:
        return self.read("vote")

    def record_ids(self) -> DataFrame:
        """Distinct record_id of the stored resolutions."""
        return self.resolution.where("resolution_name is not null").select(F.col("resolution_name").alias("record_id")).distinct()


@dataclass(frozen=True)
class TableStore(StoredTables):
    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def read(self, name: str) -> DataFrame:
        """The rows of one table; none before the first load."""
        if not fs.exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], tb.SCHEMAS[name])
        return self.spark.read.schema(tb.SCHEMAS[name]).parquet(self.path(name))

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to one table, in that table's column order."""
        cols = [f.name for f in tb.SCHEMAS[name].fields]
        tb.write_table(rows.select(*cols), self.path(name), mode="append")

    def exists(self) -> bool:
        return fs.exists(self.spark, self.root)

    @classmethod
    def create(cls, spark: SparkSession, root: str, agenda: DataFrame, resolution: DataFrame,
               vote: DataFrame, mode: str = "errorifexists") -> "TableStore":
        """Write a new store at ``root`` holding the given rows (parents first).

        An existing store at ``root`` is an error unless ``mode="overwrite"``, which
        a job uses only to redo a store it began itself and never completed.
        """
        store = cls(spark, root)
        for name, df in (("agenda", agenda), ("resolution", resolution), ("vote", vote)):
            cols = [f.name for f in tb.SCHEMAS[name].fields]
            tb.write_table(df.select(*cols), store.path(name), mode=mode)
        return store
