"""Reading plain-text PostgreSQL dumps: the rows of their COPY blocks, as stored tables.

A dump may be one file or a folder of pieces that were cut at line ends and sort by
name.  Only the first and last line of each block pass through the driver; rows are
split and unescaped where they are read.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import SCHEMAS

#: First line of a block of rows: table, then columns.
COPY_LINE = r"^COPY (?:[^\t]+\.)?([^\t. ]+) \(([^\t]*)\) FROM stdin;$"
END_LINE = "\\."
#: Letters that stand for a control character after a backslash.
ESCAPES = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "v": "\v"}


@dataclass(frozen=True)
class CopyBlock:
    """The lines between ``start`` and ``end`` (file, split, line) are rows of ``table``."""

    table: str
    columns: list[str]
    start: tuple
    end: tuple


def dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """(value, at): every line with its place, which orders the lines of the whole dump."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select("value", F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                                          F.monotonically_increasing_id().alias("line")).alias("at"))


def copy_blocks(lines: DataFrame) -> list[CopyBlock]:
    """The COPY blocks of all tables in the dump, in order."""
    marks = lines.where((F.col("value") == END_LINE) | F.col("value").rlike(COPY_LINE)).collect()
    blocks, opened = [], None
    for mark in sorted(marks, key=lambda m: tuple(m["at"])):
        if mark["value"] == END_LINE:
            if opened:
                blocks.append(CopyBlock(*opened, tuple(mark["at"])))
            opened = None
        elif not opened:
            table, columns = re.match(COPY_LINE, mark["value"]).groups()
            opened = table.strip('"'), [c.strip().strip('"') for c in columns.split(",")], tuple(mark["at"])
    if opened:
        raise ValueError(f"the rows of table {opened[0]} do not end: the dump is cut off")
    return blocks


def field_text(field: Column) -> Column:
    """The text of a dumped field: null for \\N, with escaped characters restored."""
    def restore(part: Column) -> Column:
        for letter, character in ESCAPES.items():
            part = F.replace(part, F.lit("\\" + letter), F.lit(character))
        return part

    # Two backslashes are one that begins no escape, so each piece between such pairs is restored by itself.
    text = F.array_join(F.transform(F.split(field, r"\\\\", -1), restore), "\\")
    return F.when(field != "\\N", F.when(F.contains(field, F.lit("\\")), text).otherwise(field))


def read_dump(spark: SparkSession, path: str, name: str, blocks: list[CopyBlock] | None = None) -> DataFrame:
    """The rows of table ``name`` in the dump at ``path``, in the stored table's columns.

    Columns that the dump lacks are null.  A table without a block is an error, as is a
    field that does not fit its column's type.
    """
    lines = dump_lines(spark, path)
    found = [b for b in (copy_blocks(lines) if blocks is None else blocks) if b.table == name]
    if not found:
        raise ValueError(f"the dump has no rows of a table {name}")

    def place(at: tuple) -> Column:
        return F.struct(F.lit(at[0]).alias("file"), F.lit(at[1]).alias("split"), F.lit(at[2]).alias("line"))

    parts = None
    for block in found:
        rows = lines.where((F.col("at") > place(block.start)) & (F.col("at") < place(block.end))).select(F.split("value", "\t", -1).alias("f"))
        part = rows.select(*[(field_text(F.col("f")[block.columns.index(c.name)]) if c.name in block.columns else F.lit(None))
                             .cast(c.dataType).alias(c.name) for c in SCHEMAS[name].fields])
        parts = part if parts is None else parts.unionByName(part)
    return parts
