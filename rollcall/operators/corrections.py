"""Correcting stored records from their latest archived page, row by row and under the same ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .graph import checkpointed
from .history import VOTES, listed_votes
from .load import agenda_lookup, new_agendas
from .pairs import each_resolution, resolution_at
from .tallies import vote_masks

BALLOT = ("country", *VOTES)


def stored_once(resolution: DataFrame) -> DataFrame:
    """(resolution_id, record_id) of the ids that hold one resolution_name which no other id holds."""
    held = resolution.where("id is not null and resolution_name is not null").select("id", "resolution_name").distinct()
    of_id, of_name = (F.count(F.lit(1)).over(Window.partitionBy(c)) for c in ("id", "resolution_name"))
    return held.withColumns({"names": of_id, "ids": of_name}).where("names = 1 and ids = 1").select(
        F.col("id").alias("resolution_id"), F.col("resolution_name").alias("record_id"))


def current_pages(fetches: DataFrame, bodies: DataFrame) -> DataFrame:
    """The ``bodies`` row of each record's latest fetch that has one; of several at one time the smallest (url, html)."""
    order = F.struct((-F.unix_micros(F.col("fetched_at").cast("timestamp"))).alias("age"), "url", "place")
    latest = fetches.join(bodies.select("body"), "body", "left_semi").groupBy("record_id").agg(F.min_by("body", order).alias("body"))
    return latest.join(bodies, "body")


def ballot_changes(shown: DataFrame, vote: DataFrame) -> DataFrame:
    """(resolution_id, n_removed, n_added) of the resolutions in ``shown`` whose distinct ballots differ from those in ``vote``.

    Both sides meet as bitmaps over 64 resolutions, so only ballots that differ get rows of their own.
    """
    stored = vote.withColumn("absent", F.coalesce("absent", F.lit(False)))
    none = F.lit(0).cast("long")
    sides = vote_masks(shown).withColumnRenamed("held", "page").withColumn("stored", none).unionByName(
        vote_masks(stored).withColumnRenamed("held", "stored").withColumn("page", none))
    met = checkpointed(sides.groupBy("blk", *BALLOT).agg(F.bit_or("page").alias("page"), F.bit_or("stored").alias("stored")))
    covered = met.groupBy("blk").agg(F.bit_or("page").alias("covered"))
    differing = met.join(covered, "blk").withColumn("held", F.expr("(page ^ stored) & covered")).where("held <> 0")
    return each_resolution(differing.select("blk", "page", "held")).groupBy(resolution_at()).agg(
        F.count_if(F.expr("shiftright(page, place) & 1L = 0L")).alias("n_removed"),
        F.count_if(F.expr("shiftright(page, place) & 1L = 1L")).alias("n_added"))


def differences(current: DataFrame, votes: DataFrame, stored: DataFrame, agenda: DataFrame, resolution: DataFrame,
                vote: DataFrame) -> DataFrame:
    """What the ``current`` page of each ``stored`` record changes, one row for each id with any change.

    ``votes`` holds the first ballots of every country by page body.  n_removed counts distinct stored
    ballots that the page lacks, n_added page ballots that are not stored.
    """
    page = stored.join(current, "record_id").select(
        "resolution_id", "record_id", "body", F.col("title").alias("page_title"), F.col("agenda").alias("page_agenda"),
        F.col("vote_date").alias("page_date"))
    titled = agenda.where("id is not null and title is not null").select(
        F.col("id").alias("agenda_id"), F.col("title").alias("page_agenda"), F.lit(True).alias("titled")).distinct()
    rows = resolution.select(F.col("id").alias("resolution_id"), "title", "agenda_id", "vote_date").distinct()
    fields = rows.join(page, "resolution_id").join(titled, ["agenda_id", "page_agenda"], "left").groupBy(
        "resolution_id", F.col("record_id").alias("resolution_name"), "body").agg(
        F.bool_or(~F.col("title").eqNullSafe(F.col("page_title"))).alias("title_changed"),
        F.bool_or(F.col("titled").isNull()).alias("agenda_changed"),
        F.bool_or(~F.col("vote_date").eqNullSafe(F.col("page_date"))).alias("date_changed"))

    shown = listed_votes(page.select("resolution_id", "body").join(votes, "body"))
    changed = ballot_changes(shown.select("resolution_id", *BALLOT), vote)
    return fields.join(changed, "resolution_id", "left").fillna(0, ["n_removed", "n_added"]).where(
        "title_changed or agenda_changed or date_changed or n_removed + n_added > 0")


def corrected_tables(changes: DataFrame, current: DataFrame, votes: DataFrame, agenda: DataFrame, resolution: DataFrame,
                     vote: DataFrame) -> dict[str, DataFrame]:
    """The stored tables with every id in ``changes`` brought to its page's values.

    An agenda id changes only where it does not stand for the page's agenda; that agenda gets
    the smallest id it is stored under, or a new one.  The ballots of an id are replaced only
    if some differ, so all other rows stay as they are.
    """
    page = changes.select(F.col("resolution_id").alias("id"), F.col("resolution_name").alias("record_id"), "agenda_changed").join(
        current, "record_id").select(
        "id", "agenda_changed", F.col("title").alias("page_title"), "agenda", F.col("vote_date").alias("page_date"))
    added = new_agendas(page.where("agenda_changed").select("agenda"), agenda)
    lookup = agenda_lookup(agenda).unionByName(added.select("title", F.col("id").alias("agenda_id"))).select(
        F.col("title").alias("agenda"), F.col("agenda_id").alias("page_agenda_id"))
    page = page.join(lookup, "agenda", "left").withColumn("corrected", F.lit(True))
    fixed = resolution.join(page, "id", "left").select(
        "id", F.when(F.col("corrected"), F.col("page_title")).otherwise(F.col("title")).alias("title"),
        F.when(F.col("agenda_changed"), F.col("page_agenda_id")).otherwise(F.col("agenda_id")).alias("agenda_id"),
        "resolution_name", F.when(F.col("corrected"), F.col("page_date")).otherwise(F.col("vote_date")).alias("vote_date"))
    recast = changes.where("n_removed + n_added > 0").select("resolution_id", "body")
    ballots = listed_votes(recast.join(votes, "body")).select("resolution_id", *BALLOT)
    return {"agenda": agenda.unionByName(added), "resolution": fixed,
            "vote": vote.join(recast, "resolution_id", "left_anti").unionByName(ballots)}
