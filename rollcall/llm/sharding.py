"""Sharding by extendible hashing: shards split on further hash bits only where they are too large.

Every row has a 64-bit hash.  A shard is a prefix of hash bits; the directory of
shards comes from one histogram of bytes by longer prefixes, in which a prefix
over the byte limit splits on its next bit until each part fits.  A few shards
that still hold too much (very long documents side by side) split on more bits in
a further pass over their rows alone.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import staged, text_of

HASH_BITS = 64
#: Bits by which the histogram is finer than evenly filled shards would need.
SPARE_BITS = 4


def _prefixes(rows: DataFrame, first: int, last: int, max_bytes: int) -> DataFrame:
    """(cell, shard, shard_bytes, settled) for each ``last``-bit prefix that occurs in ``rows``.

    ``shard`` is the shortest prefix of the cell, of ``first`` bits or more, whose
    rows fit ``max_bytes`` or are a single row.
    """
    cells = rows.groupBy(F.expr(f"left(bits, {last})").alias("cell")).agg(
        F.sum("n_bytes").alias("b"), F.count(F.lit(1)).alias("n"))
    parts = cells.withColumn("depth", F.explode(F.sequence(F.lit(first), F.lit(last))))
    parts = parts.withColumn("shard", F.expr("left(cell, depth)"))
    sizes = parts.groupBy("shard").agg(F.sum("b").alias("shard_bytes"), F.sum("n").alias("shard_rows"))
    fits = (F.col("shard_bytes") <= max_bytes) | (F.col("shard_rows") <= 1)
    choice = F.struct((~fits).alias("over"), F.when(fits, F.col("depth")).otherwise(-F.col("depth")).alias("d"),
                      "shard", "shard_bytes")
    best = parts.join(sizes, "shard").groupBy("cell").agg(F.min(choice).alias("c"))
    return best.select("cell", "c.shard", "c.shard_bytes", (~F.col("c.over")).alias("settled"))


def shard_documents(docs: DataFrame, max_bytes: int = 1 << 26, text: str = "text", row_bytes: int = 8) -> DataFrame:
    """``doc`` (the input row), ``n_bytes``, ``shard`` and ``shard_bytes`` for every row of ``docs``.

    A row takes its text's UTF-8 bytes plus ``row_bytes``.  ``shard`` is a string of
    hash bits ('' when all fits one shard) and no shard exceeds ``max_bytes``, except
    one that holds a single longer document.  Placement depends on row content alone,
    so reruns agree.  Null and empty texts count as zero bytes of text.  Rows equal in
    every column share all bits: beyond the limit their copies are dealt out to
    numbered pieces of the shard (``<bits>/0``, ``<bits>/1``, ...).  An empty table
    gives an empty result; input columns stay inside ``doc``, so no name can clash.
    """
    hashed = [f.name for f in docs.schema.fields if not isinstance(f.dataType, T.MapType)]
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.lpad(F.bin(F.xxhash64(*[F.col(f"`{c}`") for c in hashed])), HASH_BITS, "0").alias("bits"),
        (F.octet_length(text_of(text)) + F.lit(row_bytes)).cast("long").alias("n_bytes"))
    total = rows.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    first, last = 0, min(HASH_BITS, max(1, math.ceil(math.log2(max(1, total / max_bytes))) + SPARE_BITS))
    placed = rows.withColumns({"shard": F.lit(None).cast("string"), "shard_bytes": F.lit(None).cast("long")})
    left = rows.select("bits", "n_bytes")
    while True:
        cells = staged(_prefixes(left, first, last, max_bytes), "shard-directory")
        found = cells.select(F.col("cell").alias("_cell"), F.col("shard").alias("_shard"), F.col("shard_bytes").alias("_b"))
        placed = placed.join(found, (F.expr(f"left(bits, {last})") == F.col("_cell")), "left").select(
            "doc", "bits", "n_bytes", F.coalesce("_shard", "shard").alias("shard"), F.coalesce("_b", "shard_bytes").alias("shard_bytes"))
        over = cells.where("not settled").select(F.col("cell").alias("_cell"))
        if over.isEmpty():
            return placed.select("doc", "n_bytes", "shard", "shard_bytes")
        if last == HASH_BITS:
            return _deal_copies(placed, max_bytes)
        left = left.join(over, F.expr(f"left(bits, {last})") == F.col("_cell"), "left_semi")
        first, last = last + 1, min(HASH_BITS, last + 16)


def _deal_copies(placed: DataFrame, max_bytes: int) -> DataFrame:
    """Split shards made of equal rows: count the copies, then give each piece as many as fit."""
    full = (F.length("shard") == HASH_BITS) & (F.col("shard_bytes") > max_bytes) & (F.col("n_bytes") < F.col("shard_bytes"))
    copies = placed.where(full).groupBy("doc", "n_bytes", "shard").agg(F.count(F.lit(1)).alias("n"))
    each = copies.withColumn("per", F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.col("n_bytes"))).cast("long"))
    pieces = each.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / F.col("per")))))
    pieces = pieces.withColumn("held", F.least(F.col("per"), F.col("n") - F.col("piece") * F.col("per")))
    dealt = pieces.repartition("shard", "piece").select(
        "doc", "n_bytes", F.concat_ws("/", "shard", "piece").alias("shard"),
        (F.col("held") * F.col("n_bytes")).alias("shard_bytes"), F.explode(F.sequence(F.lit(1).cast("long"), "held")))
    return placed.where(~full).select("doc", "n_bytes", "shard", "shard_bytes").unionByName(dealt.drop("col"))


def stored_position() -> Column:
    """Where each row stands in a table that Spark wrote in order: a long that rises from row to row.

    It is made of the numbers of the part file and of the row within it.
    """
    def number(pattern: str) -> Column:
        found = F.regexp_extract(F.col("_metadata.file_name"), pattern, 1)
        return F.coalesce(found.try_cast("long"), F.lit(0).cast("long"))

    return F.shiftleft(number(r"^part-(\d+)"), 44) + F.shiftleft(number(r"-c(\d+)\."), 32) + F.col("_metadata.row_index")


def ordered_shards(docs: DataFrame, max_bytes: int = 1 << 26, text: str = "text") -> DataFrame:
    """``docs`` with ``position``, ``shard`` and ``shard_bytes``; a shard's rows lie together in the order of ``docs``.

    Positions rise in the order of ``docs``, with gaps.  Repeated rows differ in them, so
    they spread over the shards.  Where ``docs`` has a column of one of these names, the
    new one ends in underscores.  Rows that do not come straight from Parquet files are
    written to some first, which fixes their order.
    """
    taken, names = {c.lower() for c in docs.columns}, []
    for name in ("position", "shard", "shard_bytes"):
        while name in taken:
            name += "_"
        names.append(name)
    position, shard, size = names
    try:
        numbered = docs.withColumn(position, stored_position())
    except AnalysisException:
        numbered = staged(docs, "documents-in-order").withColumn(position, stored_position())
    placed = shard_documents(numbered, max_bytes, text)
    return placed.select("doc.*", F.col("shard").alias(shard), F.col("shard_bytes").alias(size)).repartition(
        F.col(shard)).sortWithinPartitions(shard, position)
