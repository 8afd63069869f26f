"""Pair counting over resolutions with 64-bit resolution bitmaps.

Most alliance measures count, for an ordered pair of countries, the resolutions on
which both hold some mark (both yes, both no, both abstained, ...).  The plain way is
a self-join of marks on the resolution, which emits y(y-1) + n(n-1) rows per
resolution and grows with the square of the number of voters.

Here 64 neighbouring resolution ids form a block.  Each (block, country) becomes one
row holding a 64-bit mask per mark channel, straight from one scan of the items, and
the self-join runs on the block: one joined row covers 64 resolutions, and
``bit_count(a & b)`` counts the shared ones.  Counts by group (a year, an agenda) start
from the same masks, whose bits move to blocks of their group, so the items themselves
are never joined.  Sparse ids stay right but fill their blocks poorly.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_partitions

#: A block holds 2^6 ids, one for each bit of a mask.
BLOCK_BITS = 6
#: Ids of a group are numbered within ranges of 2^16 ids, so no window grows with the data.
RANGE_BITS = 16


def _bit(place: Column) -> Column:
    return (place.bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))).cast("int")


def block_masks(items: DataFrame, channels: Mapping[str, Column]) -> DataFrame:
    """One row per (blk, country) with a 64-bit mask per channel.

    ``items`` holds ``resolution_id``, ``country`` and whatever the channel conditions
    read; bit b of channel c is set when some item of that resolution satisfies c.
    Items may repeat: ``bit_or`` ignores repeats, and its partial aggregate drops them
    on the map side.  Items without a resolution are left out.
    """
    one = F.call_function("shiftleft", F.lit(1).cast("long"), _bit(F.col("resolution_id")))
    aggs = [F.bit_or(F.when(cond, one).otherwise(F.lit(0).cast("long"))).alias(name) for name, cond in channels.items()]
    return items.where(F.col("resolution_id").isNotNull()).groupBy(
        F.shiftright("resolution_id", BLOCK_BITS).alias("blk"), "country").agg(*aggs)


def row_masks(items: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The distinct (resolution_id, cols) as bitmaps: one row per (blk, cols), whose mask ``held`` has a bit for each resolution.

    Rows without a resolution share a block without a number.
    """
    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.coalesce(_bit(F.col("resolution_id")), F.lit(0)))
    return items.groupBy(F.shiftright("resolution_id", BLOCK_BITS).alias("blk"), *cols).agg(F.bit_or(one).alias("held"))


def each_resolution(masks: DataFrame) -> DataFrame:
    """A row for every bit of ``held``, with its number in the block as ``place``."""
    places = masks.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit((1 << BLOCK_BITS) - 1))))
    return places.where("shiftright(held, place) & 1L = 1L").drop("held")


def resolution_at(blk: str = "blk", place: str = "place") -> Column:
    return F.shiftleft(blk, BLOCK_BITS).bitwiseOR(F.col(place)).alias("resolution_id")


def group_masks(masks: DataFrame, groups: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """The masks of :func:`block_masks` once for each group, as (group cols, blk, country, channels).

    ``groups`` maps ``resolution_id`` to the group columns; an id in several groups
    counts in each.  The ids of a group are numbered anew, so that its blocks are full
    even where its ids lie far apart.
    """
    channels = [c for c in masks.columns if c not in ("blk", "country")]
    ids = groups.where(F.col("resolution_id").isNotNull()).select(*group_cols, "resolution_id").distinct()
    ids = ids.withColumn("_range", F.shiftright("resolution_id", RANGE_BITS))
    place = (F.row_number().over(Window.partitionBy(*group_cols, "_range").orderBy("resolution_id")) - 1).cast("long")
    index = ids.withColumn("_place", place).select(
        *group_cols, F.shiftright("resolution_id", BLOCK_BITS).alias("blk"), _bit(F.col("resolution_id")).alias("_from"),
        (F.shiftleft("_range", RANGE_BITS - BLOCK_BITS) + F.shiftright("_place", BLOCK_BITS)).alias("_blk"),
        _bit(F.col("_place")).alias("_to"))

    def moved(channel: str) -> Column:
        return F.expr(f"shiftleft(shiftright(`{channel}`, _from) & 1L, _to)").alias(channel)

    marks = masks.join(index, "blk").select(*group_cols, F.col("_blk").alias("blk"), "country", *map(moved, channels))
    marked = F.greatest(*[F.col(c) != 0 for c in channels], F.lit(False))
    return marks.where(marked).groupBy(*group_cols, "blk", "country").agg(*[F.bit_or(c).alias(c) for c in channels])


PairMeasure = Callable[[Callable[[str], Column], Callable[[str], Column]], Column]


def pair_counts(masks: DataFrame, measures: Mapping[str, PairMeasure], group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum per-block measures over every ordered pair of different countries.

    ``measures[name](a, b)`` builds a per-block count from mask accessors ``a(channel)``
    and ``b(channel)`` of the two sides.  Returns group cols, ``country1``,
    ``country2`` and one bigint per measure; pairs sharing no block give no row.
    """
    group_cols = list(group_cols)
    key = [*group_cols, "blk"]
    channels = [c for c in masks.columns if c not in (*key, "country")]
    # Masks are small in bytes but the join multiplies them by the countries per
    # block; hash them by block into a fixed number of partitions so the join and
    # the partial aggregate after it run on every core.
    masks = masks.repartition(work_partitions(masks.sparkSession), *key)
    left = masks.select(*key, F.col("country").alias("country1"), *[F.col(c).alias(f"a_{c}") for c in channels])
    right = masks.select(*key, F.col("country").alias("country2"), *[F.col(c).alias(f"b_{c}") for c in channels])
    joined = left.join(right, on=key, how="inner").where(F.col("country1") != F.col("country2"))

    def a(ch: str) -> Column:
        return F.col(f"a_{ch}")

    def b(ch: str) -> Column:
        return F.col(f"b_{ch}")

    aggs = [F.sum(fn(a, b)).cast("long").alias(name) for name, fn in measures.items()]
    return joined.groupBy(*group_cols, "country1", "country2").agg(*aggs)


def common(x: Column, y: Column) -> Column:
    """Number of resolutions set in both masks."""
    return F.bit_count(x.bitwiseAND(y))
