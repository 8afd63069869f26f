"""Alliance analytics: how often pairs of countries vote alike, apart, or abstain together.

A *decisive mark* is a distinct (resolution_id, country, yes) of a vote row with yes
or no set; a row with both flags set is a yes mark.  Countries compare as exact
text.  Every matrix here is one pass of :func:`rollcall.operators.pairs.pair_counts`
over bitmap blocks, so the work grows with resolutions x countries, not with the
square of the voters per resolution.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .pairs import block_masks, common, group_masks, pair_counts


def decisive_marks(vote: DataFrame) -> DataFrame:
    """Distinct (resolution_id, country, yes) of vote rows with yes or no set.

    The distinct runs as a partial aggregate before its shuffle, so a resolution
    appended many times over shrinks to one row per country early.
    """
    return vote.where(F.col("yes") | F.col("no")).select("resolution_id", "country", "yes").distinct()


def abstentions(vote: DataFrame) -> DataFrame:
    """Distinct (resolution_id, country) with absent true and neither yes nor no."""
    return (vote.where(F.col("absent") & ~F.col("yes") & ~F.col("no"))
            .select("resolution_id", "country").distinct())


def decisive_masks(vote: DataFrame, groups: DataFrame | None = None, group_cols: Sequence[str] = ()) -> DataFrame:
    """Bitmaps of the resolutions each country voted yes (``y``) and no (``n``) on.

    ``groups`` optionally maps resolution ids to group values (a year, an agenda): it
    holds ``resolution_id`` and the group columns, and an id in several groups
    counts in each.
    """
    masks = block_masks(vote.where(F.col("yes") | F.col("no")), {"y": F.col("yes"), "n": ~F.col("yes")})
    return masks if groups is None else group_masks(masks, groups, group_cols)


def shared_side(a, b):
    """Resolutions of a block on which both voted yes or both no."""
    return common(a("y"), b("y")) + common(a("n"), b("n"))


def _shared(a, b):
    return common(a("y").bitwiseOR(a("n")), b("y").bitwiseOR(b("n")))


def _opposed(a, b):
    return common(a("y"), b("n")) + common(a("n"), b("y"))


def pair_agreement(masks: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """alliance, shared and opposed for every ordered pair sharing a decided resolution."""
    return pair_counts(masks, {"alliance": shared_side, "shared": _shared, "opposed": _opposed}, group_cols)


def alliance_matrix(vote: DataFrame) -> DataFrame:
    """(country1, country2, alliance) for every ordered pair that agreed at least once."""
    counts = pair_counts(decisive_masks(vote), {"alliance": shared_side})
    return counts.where(F.col("alliance") > 0).select("country1", "country2", "alliance")


def alliance_matrix_by_join(vote: DataFrame) -> DataFrame:
    """The same matrix by a plain self-join on (resolution_id, yes); the cross-check of the bitmap form."""
    marks = decisive_marks(vote)
    a = marks.select("resolution_id", "yes", F.col("country").alias("country1"))
    b = marks.select("resolution_id", "yes", F.col("country").alias("country2"))
    return (a.join(b, ["resolution_id", "yes"]).where(F.col("country1") != F.col("country2"))
            .groupBy("country1", "country2").agg(F.count(F.lit(1)).alias("alliance")))


def ranked(matrix: DataFrame, value: str = "alliance") -> DataFrame:
    """Number the rows 1.. by ``value`` descending, then country1, country2, without a single-task window.

    Ranks come from a histogram of values (one row per distinct value) plus a row
    number inside each value, so only rows that tie on the value meet in one window.
    """
    hist = matrix.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    before = hist.select(
        value,
        (F.sum("_n").over(Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, ["_before"])
    within = Window.partitionBy(value).orderBy("country1", "country2")
    out = (matrix.join(before, value)
           .withColumn("rank", (F.col("_before") + F.row_number().over(within)).cast("long")))
    return out.select("rank", "country1", "country2", value).orderBy("rank")


def rank_alliances(vote: DataFrame) -> DataFrame:
    return ranked(alliance_matrix(vote))


def resolution_years(resolution: DataFrame) -> DataFrame:
    """(resolution_id, year) for every dated resolution row; an id may have several years."""
    return (resolution.where(F.col("vote_date").isNotNull() & F.col("id").isNotNull())
            .select(F.col("id").alias("resolution_id"), F.year("vote_date").cast("int").alias("year")).distinct())


def alliance_matrix_by_year(vote: DataFrame, resolution: DataFrame) -> DataFrame:
    masks = decisive_masks(vote, resolution_years(resolution), ["year"])
    counts = pair_counts(masks, {"alliance": shared_side}, ["year"])
    return counts.where(F.col("alliance") > 0).select("year", "country1", "country2", "alliance")


def alliance_matrix_by_agenda(vote: DataFrame, resolution: DataFrame) -> DataFrame:
    """Per agenda_id (null is its own group); null keys are carried as a flag so they join and group."""
    groups = (resolution.where(F.col("id").isNotNull())
              .select(F.col("id").alias("resolution_id"),
                      F.coalesce(F.col("agenda_id"), F.lit(0)).alias("agenda_key"),
                      F.col("agenda_id").isNull().alias("agenda_null")).distinct())
    cols = ["agenda_key", "agenda_null"]
    counts = pair_counts(decisive_masks(vote, groups, cols), {"alliance": shared_side}, cols)
    return counts.where(F.col("alliance") > 0).select(
        F.when(~F.col("agenda_null"), F.col("agenda_key")).cast("long").alias("agenda_id"),
        "country1", "country2", "alliance")


def agreement_rate_matrix(vote: DataFrame) -> DataFrame:
    stats = pair_agreement(decisive_masks(vote))
    return stats.where(F.col("shared") > 0).select(
        "country1", "country2", "alliance", "shared",
        (F.col("alliance") / F.col("shared")).cast("double").alias("agreement_rate"))


def disagreement_matrix(vote: DataFrame) -> DataFrame:
    counts = pair_counts(decisive_masks(vote), {"opposed": _opposed})
    return counts.where(F.col("opposed") > 0).select("country1", "country2", "opposed")


def co_abstention_matrix(vote: DataFrame) -> DataFrame:
    masks = block_masks(abstentions(vote), {"a": F.lit(True)})
    counts = pair_counts(masks, {"abstained": lambda a, b: common(a("a"), b("a"))})
    return counts.where(F.col("abstained") > 0).select("country1", "country2", "abstained")


def top_partners(matrix: DataFrame, value: str = "alliance", k: int = 5) -> DataFrame:
    """Per country1, its ``k`` partners with the largest ``value`` (ties by country2)."""
    w = Window.partitionBy("country1").orderBy(F.desc(value), F.asc("country2"))
    return (matrix.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("country1", F.col("rank").cast("int").alias("rank"), "country2", value))


def top_allies(vote: DataFrame, k: int = 5) -> DataFrame:
    return top_partners(alliance_matrix(vote), "alliance", k)


def rolling_alliance(vote: DataFrame, resolution: DataFrame, width: int = 3) -> DataFrame:
    """Alliance over windows of ``width`` years ending at every year with a dated vote row."""
    years = resolution_years(resolution)
    dated = vote.select("resolution_id").distinct().join(years, "resolution_id")
    end_years = dated.select(F.col("year").alias("end_year")).distinct()
    windows = (years.select("resolution_id", F.explode(F.sequence(F.col("year"), F.col("year") + (width - 1))).alias("end_year"))
               .join(end_years, "end_year", "left_semi"))
    masks = decisive_masks(vote, windows, ["end_year"])
    counts = pair_counts(masks, {"alliance": shared_side}, ["end_year"])
    return counts.where(F.col("alliance") > 0).select(
        F.col("end_year").cast("int").alias("end_year"), "country1", "country2", "alliance")


def alliance_shift(vote: DataFrame, resolution: DataFrame, split: dt.date = dt.date(1991, 1, 1)) -> DataFrame:
    """Agreement rate before and after ``split`` for pairs that shared resolutions in both periods."""
    periods = (resolution.where(F.col("vote_date").isNotNull() & F.col("id").isNotNull())
               .select(F.col("id").alias("resolution_id"),
                       (F.col("vote_date") >= F.lit(split)).alias("after")).distinct())
    stats = pair_agreement(decisive_masks(vote, periods, ["after"]), ["after"]).where(F.col("shared") > 0)
    rate = (F.col("alliance") / F.col("shared")).cast("double")
    before = stats.where(~F.col("after")).select("country1", "country2", rate.alias("rate_before"))
    after = stats.where(F.col("after")).select("country1", "country2", rate.alias("rate_after"))
    return (before.join(after, ["country1", "country2"])
            .withColumn("shift", F.col("rate_after") - F.col("rate_before")))


def agenda_polarisation(vote: DataFrame, resolution: DataFrame, agenda: DataFrame) -> DataFrame:
    """Per agenda item: how often pairs of countries that both decided a resolution voted opposite.

    disagreement_rate = sum of opposed / sum of shared over all ordered pairs, from
    the same by-agenda bitmap counts as ``alliance_matrix_by_agenda``.
    """
    groups = (resolution.where(F.col("id").isNotNull())
              .select(F.col("id").alias("resolution_id"),
                      F.coalesce(F.col("agenda_id"), F.lit(0)).alias("agenda_key"),
                      F.col("agenda_id").isNull().alias("agenda_null")).distinct())
    cols = ["agenda_key", "agenda_null"]
    masks = decisive_masks(vote, groups, cols)
    stats = pair_agreement(masks, cols).where(F.col("shared") > 0).groupBy(*cols).agg(
        F.sum("opposed").alias("opposed"), F.sum("shared").alias("shared"), F.count(F.lit(1)).alias("n_pairs"))
    decided = masks.groupBy(*cols, "blk").agg(F.bit_or(F.col("y").bitwiseOR(F.col("n"))).alias("any"))
    n_res = decided.groupBy(*cols).agg(F.sum(F.bit_count("any")).cast("long").alias("n_resolutions"))
    titles = agenda.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("agenda_id")).agg(F.min("title").alias("title"))
    out = stats.join(n_res, cols).select(
        F.when(~F.col("agenda_null"), F.col("agenda_key")).cast("long").alias("agenda_id"), "n_resolutions",
        F.col("n_pairs").cast("long").alias("n_pairs"),
        (F.col("opposed") / F.col("shared")).cast("double").alias("disagreement_rate"))
    return out.join(titles, "agenda_id", "left").select("agenda_id", "title", "n_resolutions", "n_pairs",
                                                        "disagreement_rate")
