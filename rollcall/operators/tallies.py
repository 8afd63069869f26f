"""Ballot tallies and per-country, per-year and per-agenda reports over the stored tables.

Vote rows are first reduced to distinct rows (a null ``absent`` equals a null
``absent``), because reruns of a load append the same ballots again.  The
distinct rows are kept as bitmaps over 64 neighbouring resolutions, so neither the
shuffles nor the hash tables of the tasks hold a row for each ballot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import fold_name
from ..session import direct_partitions, work_partitions
from .alliances import decisive_marks, resolution_years
from .pairs import BLOCK_BITS, each_resolution, resolution_at, row_masks


VOTE_KINDS = ("n_yes", "n_no", "n_abstain", "n_nonvote")


def vote_masks(vote: DataFrame) -> DataFrame:
    """The distinct vote rows as bitmaps: (blk, country, yes, no, absent, held).

    Rows meet before they are counted, not after: where votes are stored in no order, a task
    that reads many of them would hold a bitmap for nearly every one.  Nor does a task
    gather its rows on the way there.
    """
    met = vote.repartition(direct_partitions(vote.sparkSession), F.shiftright("resolution_id", BLOCK_BITS), "country")
    return row_masks(met, ["country", "yes", "no", "absent"])


def _kinds() -> dict[str, Column]:
    return {
        "n_yes": F.col("yes"),
        "n_no": F.col("no"),
        "n_abstain": F.col("absent") & ~F.col("yes") & ~F.col("no"),
        "n_nonvote": ~F.col("yes") & ~F.col("no") & ~F.coalesce(F.col("absent"), F.lit(False)),
    }


def ballot_counts(masks: DataFrame) -> DataFrame:
    """Per resolution id of ``vote_masks``: its distinct rows (n_rows), those of each kind, and distinct countries."""
    # All masks of a block meet in one task; there are few bytes of them, but 64 resolutions in each.
    by_block = masks.repartition(work_partitions(masks.sparkSession), "blk")
    kinds = [F.coalesce(cond, F.lit(False)).alias(name) for name, cond in _kinds().items()]
    rows = by_block.groupBy("blk", "country").agg(F.bit_or("held").alias("held")).select(
        "blk", "held", *[F.lit(False).alias(name) for name in VOTE_KINDS], F.lit(True).alias("n_countries"))
    rows = by_block.select("blk", "held", *kinds, F.lit(False).alias("n_countries")).unionByName(rows)
    counts = each_resolution(rows).groupBy("blk", "place").agg(
        F.count_if(~F.col("n_countries")).alias("n_rows"), *[F.count_if(name).alias(name) for name in (*VOTE_KINDS, "n_countries")])
    return counts.select(resolution_at(), "n_rows", *VOTE_KINDS, "n_countries")


def resolution_tally(vote: DataFrame) -> DataFrame:
    """Per resolution id: yes, no, abstention and non-voting rows, and distinct countries."""
    return ballot_counts(vote_masks(vote)).drop("n_rows")


def country_vote_profile(vote: DataFrame) -> DataFrame:
    """Per country: resolutions taken part in and distinct rows of each kind."""
    per_block = vote_masks(vote).groupBy("blk", "country").agg(
        F.bit_or("held").alias("held"), *[F.sum(F.when(cond, F.bit_count("held")).otherwise(0)).alias(name) for name, cond in _kinds().items()])
    return per_block.groupBy("country").agg(
        F.sum(F.bit_count("held")).cast("long").alias("n_resolutions"), *[F.sum(name).cast("long").alias(name) for name in VOTE_KINDS])


def resolution_names(resolution: DataFrame) -> DataFrame:
    """(resolution_id, resolution_name): the smallest name stored under each id."""
    return (resolution.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("resolution_id"))
            .agg(F.min("resolution_name").alias("resolution_name")))


def close_votes(vote: DataFrame, resolution: DataFrame, k: int = 20, min_decisive: int = 10) -> DataFrame:
    """The ``k`` resolutions with the smallest |yes - no| among those with at least ``min_decisive`` decisive rows."""
    tally = resolution_tally(vote).where(F.col("n_yes") + F.col("n_no") >= min_decisive)
    top = (tally.select("resolution_id", "n_yes", "n_no", F.abs(F.col("n_yes") - F.col("n_no")).alias("margin"))
           .orderBy("margin", "resolution_id").limit(k))
    named = top.join(resolution_names(resolution), "resolution_id", "left")
    w = Window.orderBy("margin", "resolution_id")
    return named.select(F.row_number().over(w).cast("int").alias("rank"), "resolution_id", "resolution_name",
                        "n_yes", "n_no", "margin")


def yearly_summary(vote: DataFrame, resolution: DataFrame) -> DataFrame:
    """Per year of vote date: dated resolution ids, their distinct ballots, and the yes share."""
    years = resolution_years(resolution)
    n_res = years.groupBy("year").agg(F.count(F.lit(1)).cast("long").alias("n_resolutions"))
    per_id = ballot_counts(vote_masks(vote)).select("resolution_id", F.col("n_rows").alias("b"), F.col("n_yes").alias("y"), F.col("n_no").alias("n"))
    ballots = (years.join(per_id, "resolution_id").groupBy("year")
               .agg(F.sum("b").cast("long").alias("n_ballots"), F.sum("y").cast("long").alias("n_yes"),
                    F.sum("n").cast("long").alias("n_no")))
    out = n_res.join(ballots, "year", "left").fillna(0, ["n_ballots", "n_yes", "n_no"])
    return out.select("year", "n_resolutions", "n_ballots", "n_yes", "n_no", _share("n_yes", "n_no"))


def _share(yes: str, no: str) -> F.Column:
    total = F.col(yes) + F.col(no)
    return F.when(total > 0, F.col(yes).cast("double") / total).alias("yes_share")


def resolution_majorities(marks: DataFrame) -> DataFrame:
    """(resolution_id, majority) for resolutions with more yes than no marks or fewer; ties are left out."""
    counts = marks.groupBy("resolution_id").agg(F.count_if("yes").alias("y"), F.count_if(~F.col("yes")).alias("n"))
    return counts.where(F.col("y") != F.col("n")).select("resolution_id", (F.col("y") > F.col("n")).alias("majority"))


def majority_alignment(vote: DataFrame) -> DataFrame:
    marks = decisive_marks(vote)
    joined = marks.join(resolution_majorities(marks), "resolution_id")
    out = joined.groupBy("country").agg(F.count(F.lit(1)).cast("long").alias("n_decisive"),
                                        F.count_if(F.col("yes") == F.col("majority")).cast("long").alias("n_with"))
    return out.select("country", "n_decisive", "n_with",
                      (F.col("n_with") / F.col("n_decisive")).cast("double").alias("share"))


def dissent_leaders(vote: DataFrame, resolution: DataFrame, k: int = 3) -> DataFrame:
    """Per year, the ``k`` countries with the most marks against the resolution's majority."""
    marks = decisive_marks(vote)
    minority = (marks.join(resolution_majorities(marks), "resolution_id")
                .where(F.col("yes") != F.col("majority")).select("resolution_id", "country"))
    per_year = (minority.join(resolution_years(resolution), "resolution_id")
                .groupBy("year", "country").agg(F.count(F.lit(1)).cast("long").alias("n_minority")))
    w = Window.partitionBy("year").orderBy(F.desc("n_minority"), F.asc("country"))
    return (per_year.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("year", "rank", "country", "n_minority"))


def agenda_activity(resolution: DataFrame, agenda: DataFrame) -> DataFrame:
    """Per stored agenda_id (null included): distinct resolution ids and the smallest agenda title."""
    counts = (resolution.groupBy("agenda_id")
              .agg(F.count_distinct("id").cast("long").alias("n_resolutions")))
    titles = agenda.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("agenda_id")).agg(F.min("title").alias("title"))
    return counts.join(titles, "agenda_id", "left").select("agenda_id", "title", "n_resolutions")


def country_participation_span(vote: DataFrame, resolution: DataFrame) -> DataFrame:
    cy = (vote.select("resolution_id", "country").distinct().join(resolution_years(resolution), "resolution_id")
          .select("country", "year").distinct())
    return cy.groupBy("country").agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                                     F.count(F.lit(1)).cast("long").alias("n_years"))


def unanimous_resolutions(vote: DataFrame, resolution: DataFrame) -> DataFrame:
    tally = resolution_tally(vote).where((F.col("n_yes") >= 1) & (F.col("n_no") == 0))
    return (tally.join(resolution_names(resolution), "resolution_id", "left")
            .select("resolution_id", "resolution_name", "n_yes", "n_abstain"))


def yes_share_rollup(vote: DataFrame, resolution: DataFrame) -> DataFrame:
    """Yes share per (year, agenda_id), per year and overall, from one ROLLUP over the pairs."""
    groups = (resolution.where(F.col("vote_date").isNotNull() & F.col("id").isNotNull())
              .select(F.col("id").alias("resolution_id"), F.year("vote_date").cast("int").alias("year"), "agenda_id")
              .distinct())
    per_id = ballot_counts(vote_masks(vote)).select("resolution_id", F.col("n_yes").alias("y"), F.col("n_no").alias("n"))
    pairs = groups.join(per_id, "resolution_id")
    rolled = pairs.rollup("year", "agenda_id").agg(
        F.sum("y").cast("long").alias("n_yes"), F.sum("n").cast("long").alias("n_no"),
        F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "year_agenda").when(F.col("_g") == 1, "year").otherwise("all"))
    return rolled.select(level.alias("level"), "year", "agenda_id", "n_yes", "n_no", _share("n_yes", "n_no"))


def country_yes_streaks(vote: DataFrame, resolution: DataFrame) -> DataFrame:
    """Longest run of consecutive yes decisions per country, in (vote date, resolution id) order.

    A country's history is cut into (country, year) chunks, so every window holds
    one chunk, not a whole history.  Inside a chunk, islands of yes decisions give
    its runs, its yes prefix and its yes suffix.  Runs that cross chunks are a
    suffix, then all-yes chunks, then a prefix; they are stitched with windows over
    the chunks of a country (one row per year).  Positions are (date, id) structs,
    so ties go to the earliest run exactly.
    """
    dates = (resolution.where(F.col("id").isNotNull() & F.col("vote_date").isNotNull())
             .groupBy(F.col("id").alias("resolution_id")).agg(F.min("vote_date").alias("d")))
    decisions = (vote.where(F.col("yes") | F.col("no")).groupBy("country", "resolution_id")
                 .agg(F.bool_and(F.col("yes") & ~F.col("no")).alias("is_yes"))
                 .join(dates, "resolution_id")
                 .withColumn("chunk", F.year("d"))
                 .withColumn("at", F.struct("d", "resolution_id")))
    in_chunk = Window.partitionBy("country", "chunk").orderBy("at")
    numbered = decisions.withColumn("rn", F.row_number().over(in_chunk))
    runs = (numbered.where("is_yes")
            .withColumn("grp", F.col("rn") - F.row_number().over(in_chunk))
            .groupBy("country", "chunk", "grp")
            .agg(F.count(F.lit(1)).alias("len"), F.min("at").alias("first"), F.max("at").alias("last"),
                 F.min("rn").alias("rn_first"), F.max("rn").alias("rn_last")))
    chunks = numbered.groupBy("country", "chunk").agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("c_first"), F.max("at").alias("c_last"))
    prefix = runs.where("rn_first = 1").select("country", "chunk", F.col("len").alias("p_len"),
                                               F.col("last").alias("p_last"))
    suffix = (runs.join(chunks.select("country", "chunk", "n"), ["country", "chunk"])
              .where(F.col("rn_last") == F.col("n"))
              .select("country", "chunk", F.col("len").alias("s_len"), F.col("first").alias("s_first")))
    info = (chunks.join(prefix, ["country", "chunk"], "left").join(suffix, ["country", "chunk"], "left")
            .fillna(0, ["p_len", "s_len"])
            .withColumn("all_yes", F.col("p_len") == F.col("n")))
    # Group g: a chunk that is not all yes opens group g; all-yes chunks after it join it.
    by_year = Window.partitionBy("country").orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)
    info = info.withColumn("g", F.sum(F.when(F.col("all_yes"), 0).otherwise(1)).over(by_year))
    opener = info.where(~F.col("all_yes")).select("country", "g", "s_len", "s_first", "p_len", "p_last")
    middle = info.where("all_yes").groupBy("country", "g").agg(
        F.sum("n").alias("m_len"), F.min("c_first").alias("m_first"), F.max("c_last").alias("m_last"))
    closer = opener.select("country", (F.col("g") - 1).alias("g"), F.col("p_len").alias("x_len"),
                           F.col("p_last").alias("x_last"))
    groups = (info.select("country", "g").distinct()
              .join(opener.select("country", "g", "s_len", "s_first"), ["country", "g"], "left")
              .join(middle, ["country", "g"], "left").join(closer, ["country", "g"], "left")
              .fillna(0, ["s_len", "m_len", "x_len"]))
    crossing = groups.select(
        "country", (F.col("s_len") + F.col("m_len") + F.col("x_len")).alias("len"),
        F.when(F.col("s_len") > 0, F.col("s_first")).when(F.col("m_len") > 0, F.col("m_first"))
        .otherwise(None).alias("first"),
        F.when(F.col("x_len") > 0, F.col("x_last")).when(F.col("m_len") > 0, F.col("m_last"))
        .otherwise(None).alias("last"))
    crossing = crossing.withColumn("first", F.coalesce("first", F.col("last"))).where(F.col("len") > 0)
    candidates = runs.select("country", "len", "first", "last").unionByName(
        crossing.where(F.col("first").isNotNull()).select("country", "len", "first", "last"))
    best_w = Window.partitionBy("country").orderBy(F.desc("len"), F.asc("first"))
    best = (candidates.withColumn("_r", F.row_number().over(best_w)).where("_r = 1")
            .select("country", F.col("len").alias("longest_run"), F.col("first.d").alias("start_date"),
                    F.col("last.d").alias("end_date")))
    decided = chunks.groupBy("country").agg(F.sum("n").cast("long").alias("n_decided"))
    return (decided.join(best, "country", "left")
            .select("country", "n_decided", F.coalesce("longest_run", F.lit(0)).cast("long").alias("longest_run"),
                    "start_date", "end_date"))


def votes_per_resolution(resolution: DataFrame, vote: DataFrame) -> DataFrame:
    counts = vote.groupBy("resolution_id").agg(F.count(F.lit(1)).cast("long").alias("n_votes"))
    res = resolution.select("id", "resolution_name", "title").distinct()
    joined = res.join(counts, res["id"] == counts["resolution_id"], "left")
    return joined.select("id", "resolution_name", "title", F.coalesce("n_votes", F.lit(0)).cast("long").alias("n_votes"))


def country_name_variants(vote: DataFrame) -> DataFrame:
    """Normalised names held by two or more raw country values, with the raw values and their rows."""
    per_name = vote.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_name.groupBy(fold_name(F.col("country")).alias("norm_name")).agg(
        F.array_sort(F.collect_list("country")).alias("variants"), F.sum("n").cast("long").alias("n_rows"))
    return grouped.where(F.size("variants") >= 2)


FACETS = (("body", "General Assembly"), ("collection", "Voting Data"))


def catalog_facet_variants(catalog: DataFrame, facets=FACETS) -> DataFrame:
    """Facet values that miss a search filter only by case or white space."""
    parts = []
    for column, target in facets:
        v = F.col(column)
        hit = (v != F.lit(target)) & (fold_name(v) == fold_name(F.lit(target)))
        parts.append(catalog.where(hit).groupBy(F.lit(column).alias("column_name"), v.alias("value"))
                     .agg(F.count(F.lit(1)).cast("long").alias("n_rows"),
                          F.count_distinct("record_id").cast("long").alias("n_records")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_distinct_voters_by_year(vote: DataFrame, resolution: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per year, HyperLogLog++ estimates of distinct countries and resolutions (about 1% error)."""
    rows = vote.select("resolution_id", "country").join(resolution_years(resolution), "resolution_id")
    return rows.groupBy("year").agg(
        F.approx_count_distinct("country", rsd).cast("long").alias("n_countries"),
        F.approx_count_distinct("resolution_id", rsd).cast("long").alias("n_resolutions"))

