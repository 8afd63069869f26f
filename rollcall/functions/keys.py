"""Key numbering without a single-task window.

A global ``row_number()`` moves every row into one task.  Both helpers here number
rows inside bounded groups and add the sizes of the groups before them, which come
from a small aggregate (one row per group).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_ids(df: DataFrame, col: str, out: str = "new_id", block_bits: int = 16) -> DataFrame:
    """Rank the distinct non-null values of integer ``col`` 1, 2, 3, ... in ascending order.

    Values are grouped into blocks of ``2**block_bits`` consecutive values; a prefix
    sum over blocks plus a row number inside each block gives the exact global rank.
    """
    ids = df.where(F.col(col).isNotNull()).select(col).distinct().withColumn("_blk", F.shiftright(F.col(col), block_bits))
    sizes = ids.groupBy("_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_blk", F.coalesce(
        F.sum("_n").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    inner = Window.partitionBy("_blk").orderBy(col)
    return (ids.join(before, "_blk").withColumn(out, (F.col("_before") + F.row_number().over(inner)).cast("long"))
            .select(col, out))


def number_new_keys(keys: DataFrame, key_cols: list[str], base: Column | int, out: str = "id",
                    bucket_keys: int = 100_000) -> DataFrame:
    """Give each distinct key a unique id above ``base``: base + 1, base + 2, ...

    Keys are spread over hash buckets of about ``bucket_keys`` keys, numbered in key order
    inside each bucket and offset by the sizes of earlier buckets, so the ids are dense
    and repeatable for the same input.
    """
    n_buckets = keys.count() // bucket_keys + 1
    distinct = keys.select(*key_cols).distinct().withColumn(
        "_b", F.pmod(F.xxhash64(*key_cols), F.lit(n_buckets)))
    sizes = distinct.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_b", F.coalesce(
        F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    inner = Window.partitionBy("_b").orderBy(*key_cols)
    base_col = base if isinstance(base, Column) else F.lit(base)
    return (distinct.join(before, "_b")
            .withColumn(out, (base_col + F.col("_before") + F.row_number().over(inner)).cast("long"))
            .select(*key_cols, out))
