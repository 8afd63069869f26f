"""Countries that often vote no together while the majority votes yes."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, work_partitions
from .alliances import decisive_masks
from .pairs import each_resolution

#: Dissent is counted over 2^10 blocks of resolutions at a time: 8 KB for each country.
SPAN_BITS = 10


def dissent_masks(vote: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(carried, dissent): bitmaps of the resolutions with a yes majority, and of those each country voted no on."""
    masks = decisive_masks(vote).repartition(work_partitions(vote.sparkSession), "blk").checkpoint()
    marks = each_resolution(masks.select("blk", "y", "n", F.expr("y | n").alias("held")))
    lead = F.sum(F.expr("(shiftright(y, place) & 1L) - (shiftright(n, place) & 1L)"))
    carried = marks.groupBy("blk", "place").agg(lead.alias("lead")).where("lead > 0").groupBy("blk").agg(
        F.expr("bit_or(shiftleft(1L, place))").alias("carried"))
    dissent = masks.where("country is not null").join(carried, "blk").select("blk", "country", F.expr("n & carried").alias("held"))
    return carried, dissent.where("held <> 0")


def _larger_groups(groups: DataFrame) -> DataFrame:
    """(stem, others): groups with one more country, each a stem and one of the others; ``groups`` are sorted lists of one length."""
    last = F.element_at("countries", -1)
    kin = groups.groupBy(F.expr("slice(countries, 1, size(countries) - 1)").alias("stem")).agg(F.sort_array(F.collect_list(last)).alias("others"))
    grown = kin.select("stem", "others", F.posexplode("others").alias("at", "country"))
    return grown.select(F.concat("stem", F.array("country")).alias("stem"), F.expr("slice(others, at + 2, size(others))").alias("others")).where(
        F.size("others") > 0)


def _count_span(dissent: pa.Table, groups: pa.Table) -> pa.Table:
    """How many resolutions of one span each stem and each of its others dissent on together."""
    countries = dissent["country"].combine_chunks().dictionary_encode()
    rows = {name: i for i, name in enumerate(countries.dictionary.to_pylist())}
    # The last row stands for countries without dissent in this span.
    held = np.zeros((len(rows) + 1, 1 << SPAN_BITS), dtype=np.int64)
    held[countries.indices.to_numpy(), dissent["blk"].to_numpy() & ((1 << SPAN_BITS) - 1)] = dissent["held"].to_numpy()
    held = held.view(np.uint64)
    counts = []
    stems, rest = groups["stem"].to_pylist(), groups["others"].to_pylist()
    for stem, others in zip(stems, rest):
        together = np.bitwise_and.reduce(held[[rows.get(c, -1) for c in stem]])
        places = np.flatnonzero(together)
        both = held[np.ix_([rows.get(c, -1) for c in others], places)] & together[places]
        counts.append(np.bitwise_count(both).sum(axis=1, dtype=np.int64))
    names = pa.list_(pa.string())
    return pa.table({"stem": pa.array(stems, names), "others": pa.array(rest, names), "counts": pa.array(counts, pa.list_(pa.int64()))})


def _count_groups(dissent: DataFrame, groups: DataFrame) -> DataFrame:
    """(countries, n_resolutions) of the groups that :func:`_larger_groups` returns."""
    parts = work_partitions(dissent.sparkSession)
    wanted = groups.crossJoin(dissent.select(F.col("span").alias("of_span")).distinct()).repartition(parts, "of_span")
    counted = dissent.groupBy("span").cogroup(wanted.groupBy("of_span")).applyInArrow(
        _count_span, "stem array<string>, others array<string>, counts array<long>")
    each = counted.select("stem", F.inline(F.arrays_zip("others", "counts")))
    return each.where("counts > 0").groupBy(F.concat("stem", F.array("others")).alias("countries")).agg(F.sum("counts").alias("n_resolutions"))


def dissent_coalitions(vote: DataFrame, min_resolutions: int = 10, min_share: float = 0.05, min_countries: int = 3) -> DataFrame:
    """(countries, n_resolutions, share): the largest groups that dissent together often enough.

    Only resolutions with a yes majority count.  Groups that vote no together on at least
    ``min_resolutions`` and ``min_share`` of them are found by size: those of one size that are
    common enough are joined to groups with one more country, which are counted on bitmaps.
    Groups that can take in another country and stay that common are left out.
    """
    ensure_checkpoint_dir(vote.sparkSession)
    carried, dissent = dissent_masks(vote)
    total = carried.agg(F.coalesce(F.sum(F.bit_count("carried")), F.lit(0))).first()[0]
    needed = max(min_resolutions, math.ceil(total * min_share - 1e-9))
    dissent = dissent.withColumn("span", F.shiftright("blk", SPAN_BITS)).repartition(work_partitions(vote.sparkSession), "span").checkpoint()
    counts = dissent.groupBy(F.array("country").alias("countries")).agg(F.sum(F.bit_count("held")).alias("n_resolutions"))
    found, size = [], 1
    while True:
        common = counts.where(F.col("n_resolutions") >= needed).checkpoint()
        if size >= min_countries:
            found.append(common)
        if common.isEmpty():
            break
        counts, size = _count_groups(dissent, _larger_groups(common)), size + 1
    if not found:
        return vote.sparkSession.createDataFrame([], "countries array<string>, n_resolutions long, share double")
    groups = found[0]
    for larger in found[1:]:
        groups = groups.unionByName(larger)
    parts = groups.select(F.explode(F.transform("countries", lambda c: F.array_remove("countries", c))).alias("countries")).distinct()
    return groups.join(parts, "countries", "left_anti").withColumn("share", F.col("n_resolutions") / F.lit(total))
