"""Rebuilding damaged agenda, resolution and vote tables so that they meet every declared constraint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import number_new_keys
from .curate import kind_masks, votes_by_name
from .graph import checkpointed, stored

FACTS = ("title", "agenda", "vote_date")


def settle_ids(held: DataFrame, key: str, last_id: int) -> DataFrame:
    """(key, id): one id for every distinct value of ``key``, out of the (id, key) rows in ``held``.

    An id stored with several keys stays with the smallest; a key stored under several ids
    keeps the smallest that is its own.  Keys left without an id get new ones above ``last_id``.
    """
    owned = held.where("id is not null").groupBy("id").agg(F.min(key).alias(key)).groupBy(key).agg(F.min("id").alias("id"))
    bare = held.select(key).distinct().join(owned, key, "left_anti")
    return owned.unionByName(number_new_keys(bare, [key], last_id))


def last_id(*columns: DataFrame) -> int:
    """The largest value in these one-column tables, 0 if there is none."""
    return max(df.agg(F.max(df.columns[0])).first()[0] or 0 for df in columns)


def repair_store(agenda: DataFrame, resolution: DataFrame, vote: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(report, tables): ``agenda``, ``resolution`` and ``vote`` repaired, and what was set aside from the last two.

    Each resolution name that has a date becomes one resolution: its smallest non-empty
    title, earliest date and smallest agenda title, with the votes on which all its rows
    agree.  Every agenda title is kept once.  Stored ids stay wherever they can.

    ``resolution_quarantine`` holds rows that say something the kept resolution does not
    (reason ``undated`` or ``replaced``), ``vote_quarantine`` votes of no kept resolution
    (``no resolution``) and votes that contradict each other (``conflict``).
    """
    titles = checkpointed(settle_ids(agenda.where("title is not null"), "title", last_id(agenda.select("id"), resolution.select("agenda_id"))))
    agendas = agenda.where("title is not null").groupBy(F.col("id").alias("agenda_id")).agg(F.min("title").alias("agenda"))
    named = resolution.join(agendas, "agenda_id", "left")
    facts = named.where("resolution_name is not null").groupBy("resolution_name").agg(
        F.coalesce(F.min(F.when(F.col("title") != "", F.col("title"))), F.lit("")).alias("title"),
        F.min("agenda").alias("agenda"), F.min("vote_date").alias("vote_date")).where("vote_date is not null")
    held = resolution.join(facts.select("resolution_name"), "resolution_name", "left_semi").select("id", "resolution_name").distinct()
    ids = settle_ids(held, "resolution_name", last_id(resolution.select("id"), vote.select("resolution_id")))
    kept = checkpointed(facts.join(ids, "resolution_name"))

    old_ids = held.where("id is not null").withColumnRenamed("id", "resolution_id")
    # A vote counts with those of all ids of its name.
    agreed = stored(votes_by_name(kind_masks(vote), old_ids.join(kept.select("resolution_name", F.col("id").alias("kept_id")), "resolution_name")).where(
        "vote is not null"), "agreed-votes")
    places = agreed.join(old_ids, "resolution_name").select("resolution_id", "country", "kept_id")
    # All rows of a kept vote say the same; of those that differ in a flag that does not count, the smallest stands for all.
    votes = agreed.select(F.col("kept_id").alias("resolution_id"), "country", (F.col("vote") == "yes").alias("yes"), (F.col("vote") == "no").alias("no"), "absent")

    known = old_ids.select("resolution_id").distinct().withColumn("known", F.lit(True))
    refused = vote.join(places.select("resolution_id", "country"), ["resolution_id", "country"], "left_anti").join(known, "resolution_id", "left").select(
        *vote.columns, F.when(F.col("known"), "conflict").otherwise("no resolution").alias("reason"))
    now = kept.select("resolution_name", *[F.col(c).alias(f"kept_{c}") for c in FACTS])
    other_agenda = F.col("agenda_id").isNotNull() & (F.col("agenda").isNull() | (F.col("agenda") != F.col("kept_agenda")))
    says_more = ((F.col("title") != "") & (F.col("title") != F.col("kept_title"))) | (F.col("vote_date") != F.col("kept_vote_date")) | other_agenda
    replaced = named.join(now, "resolution_name", "left").withColumn(
        "reason", F.when(F.col("kept_vote_date").isNull(), "undated").when(says_more, "replaced")).where("reason is not null")

    by_title = titles.select(F.col("title").alias("agenda"), F.col("id").alias("agenda_id"))
    counts = agreed.groupBy("resolution_name").agg(F.count(F.lit(1)).alias("n_votes"))
    report = kept.join(counts, "resolution_name", "left").fillna(0, ["n_votes"]).select("resolution_name", *FACTS, "n_votes")
    return report, {
        "agenda": titles, "resolution": kept.join(by_title, "agenda", "left").drop("agenda"), "vote": votes,
        "resolution_quarantine": replaced.select(*resolution.columns, "reason"), "vote_quarantine": refused,
    }
