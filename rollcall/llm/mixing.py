"""Mixing sources to target weights along a curriculum.

Every source gets a target in words from its weight.  Its share of the training
stream changes over time along a linear schedule; the integral of the schedule
says how much of the source is used up to each moment, and its inverse gives each
document the moment at which the source's running total reaches it.  Documents
sorted by that moment are the training stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import WORD, row_key, staged, text_of

WEIGHTS = (3.0, 1.0, 2.0)
#: Rate of a source at the start and at the end of training, relative to its mean rate.
SCHEDULES = ((0.5, 1.5), (1.5, 0.5), (1.0, 1.0))
#: Documents of a source are summed in 2^10 slices, so no task holds a whole source.
SLICE_BITS = 10


def _cycle(values: Sequence[float], place: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (place % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                   max_passes: int = 2) -> DataFrame:
    """(source, source_size, place, target): words to take from each source; ``sizes`` has one row a source.

    The targets are proportional to the weights, which repeat over the sources in
    code point order with null last, and add up to ``share`` of all words.  No target
    exceeds ``max_passes`` times its source; what is over goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    placed = sizes.withColumn("place", F.row_number().over(by_name) - 1)
    placed = placed.withColumns({"weight": _cycle(weights, F.col("place")), "most": F.col("source_size") * float(max_passes)})
    # The first sources to fill up are those with the least room for their weight.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "place")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum(F.col("source_size") * share).over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = placed.withColumn("level", left / open_weight)
    level = F.max(F.when(F.col("most") > F.col("weight") * F.col("level"), F.col("level"))).over(everything)
    target = F.least("most", F.coalesce(F.col("weight") * level, "most"))
    return levelled.select("source", "source_size", "place", target.alias("target"))


def moment(used: Column, start: Column, end: Column) -> Column:
    """When a source has spent the fraction ``used`` of its target, if its rate goes linearly from start to end."""
    return 2 * used / F.greatest(start + F.sqrt(start * start + 2 * (end - start) * used), F.lit(1e-12))


def mix_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source",
                  keep: list[str] | None = None, weights: Sequence[float] = WEIGHTS,
                  schedules: Sequence[tuple[float, float]] = SCHEDULES, share: float = 1.5, max_passes: int = 2) -> DataFrame:
    """``doc``, ``size``, ``source_size``, ``target``, ``taken`` and ``passes`` for every row of ``docs``.

    Documents of a source are used in hashed order, again from the first when all
    are used, until its target is met; the last one used may be cut.  ``taken`` counts
    the words used over all passes; ``passes`` lists (pass, words, position) for each
    use, where position in [0, 1] orders the training stream.  Reruns agree.  Null
    text has no words and is never used; a null source is a source of its own.
    """
    columns = docs.columns if keep is None else keep
    key = row_key(doc_id, text)
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), F.col(source).alias("source"), key.alias("key"),
        F.col(source).isNull().alias("unnamed"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("name"),
        F.shiftrightunsigned(key, 64 - SLICE_BITS).alias("slice"),
        F.regexp_count(text_of(text), F.lit(WORD)).cast("long").alias("size"))
    # Whole texts are not stored once more; their words are counted again instead.
    rows = rows if keep is None else staged(rows, "mix-sizes")
    slices = staged(rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "mix-slices")
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, share, max_passes)
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("source", "slice", F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("slice_start"))
    plan = starts.alias("a").join(targets.alias("b"), F.expr("a.source <=> b.source")).select(
        F.col("a.source").isNull().alias("unnamed"), F.coalesce(F.col("a.source").cast("string"), F.lit("")).alias("name"),
        "slice", "slice_start", "source_size", "place", "target")
    # The window and the join share their keys, so the texts are shuffled once for both.
    within = Window.partitionBy("unnamed", "name", "slice").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(plan, ["unnamed", "name", "slice"])
              .withColumn("start", F.col("start") + F.col("slice_start")))
    whole = F.round("target").cast("long")
    from_rate = _cycle([a for a, _ in schedules], F.col("place"))
    to_rate = _cycle([b for _, b in schedules], F.col("place"))

    def use(i: int) -> Column:
        begins = F.col("start") + i * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), whole - begins)).cast("long")
        return F.struct(F.lit(i).alias("pass"), words.alias("words"),
                        moment(F.least(F.lit(1.0), begins / F.greatest(whole, F.lit(1))), from_rate, to_rate).alias("position"))

    used = placed.withColumn("passes", F.filter(F.array(*[use(i) for i in range(max_passes)]), lambda p: p["words"] > 0))
    taken = F.aggregate("passes", F.lit(0).cast("long"), lambda a, p: a + p["words"])
    return used.select("doc", "size", "source_size", "target", taken.alias("taken"), "passes")


def training_stream(mixed: DataFrame) -> DataFrame:
    """The documents in training order, one whole row for each use.

    The last document used of a source stays whole too, so a source may exceed its
    target by a part of that document.
    """
    uses = mixed.select("doc", F.explode("passes").alias("use"))
    return uses.orderBy("use.position", "use.pass").select("doc.*")
