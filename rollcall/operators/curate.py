"""Turning stored votes into clean data: one row per roll call, one name per country, one store of two."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import number_new_keys
from ..functions.text import fold_name
from ..session import work_partitions
from .graph import checkpointed, stored
from .load import agenda_lookup
from .pairs import BLOCK_BITS, each_resolution, resolution_at
from .tallies import vote_masks

BALLOT = ("country", "yes", "no", "absent")
#: What a stored vote can say, each with its ``absent`` flag.
SAID = ("yes_null", "yes_false", "yes_true", "no_null", "no_false", "no_true", "abstain_true", "nonvote_null", "nonvote_false", "invalid")


def kind_masks(vote: DataFrame) -> DataFrame:
    """(blk, country) with a bitmap over 64 resolutions for each entry of ``SAID``."""
    yes, no = (F.coalesce(c, F.lit(False)) for c in ("yes", "no"))
    kind = F.when(yes & no, "invalid").when(yes, "yes").when(no, "no").when(F.col("absent"), "abstain").otherwise("nonvote")
    absent = F.coalesce(F.col("absent").cast("string"), F.lit("null"))
    said = vote_masks(vote).withColumn("said", F.when(kind == "invalid", kind).otherwise(F.concat_ws("_", kind, absent)))
    return checkpointed(said.groupBy("blk", "country").agg(*[
        F.bit_or(F.when(F.col("said") == k, F.col("held")).otherwise(F.lit(0).cast("long"))).alias(k) for k in SAID]))


def votes_by_name(masks: DataFrame, names: DataFrame) -> DataFrame:
    """(resolution_name, country, vote, absent) and what else ``names`` tells of each (resolution_id, resolution_name).

    ``vote`` is null where the votes under all ids of the name contradict each other or say yes
    and no at once.  ``absent`` is the smallest flag stored with the vote.  Only votes of names with
    several ids are shuffled to meet each other.
    """
    facts = [c for c in names.columns if c not in ("resolution_id", "resolution_name")]
    several = F.count(F.lit(1)).over(Window.partitionBy("resolution_name")) > 1
    parts = work_partitions(masks.sparkSession)
    places = names.select("resolution_name", *facts, F.shiftright("resolution_id", BLOCK_BITS).alias("blk"),
                          F.col("resolution_id").bitwiseAND((1 << BLOCK_BITS) - 1).cast("int").alias("place"), several.alias("several"))
    said = reduce(Column.bitwiseOR, [F.expr(f"shiftleft(cast(shiftright({k}, place) & 1L as int), {i})") for i, k in enumerate(SAID)])
    met = masks.repartition(parts, "blk").join(places.repartition(parts, "blk"), "blk").select(
        "resolution_name", "country", *facts, "several", said.alias("said")).where("said <> 0")
    key = ["resolution_name", "country", *facts]
    groups = met.where("not several").select(*key, "said").unionByName(
        met.where("several").groupBy(*key).agg(F.bit_or("said").alias("said")))
    vote, absent = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for kind in ("yes", "no", "abstain", "nonvote"):
        own = sum(1 << i for i, k in enumerate(SAID) if k.startswith(f"{kind}_"))
        vote = F.when(F.col("said").bitwiseAND(~own) == 0, kind).otherwise(vote)
    for flag in ("true", "false", "null"):
        own = sum(1 << i for i, k in enumerate(SAID) if k.endswith(f"_{flag}"))
        absent = F.when(F.col("said").bitwiseAND(own) != 0, F.lit({"true": True, "false": False}.get(flag))).otherwise(absent)
    return groups.select(*key, vote.alias("vote"), absent.alias("absent"))


def publish_roll_calls(agenda: DataFrame, resolution: DataFrame, vote: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(roll calls, quarantine): one row per resolution name and country whose stored votes agree.

    Votes stored under several ids of one name count together.  Votes that contradict
    each other or say yes and no at once are set aside (reason ``conflict``), as are
    votes whose resolution is not stored (``orphan``).
    """
    titles = agenda.groupBy(F.col("id").alias("agenda_id")).agg(F.min("title").alias("agenda"))
    named = resolution.where("resolution_name is not null")
    facts = named.join(titles, "agenda_id", "left").groupBy("resolution_name").agg(
        F.min("vote_date").alias("vote_date"), F.min("agenda").alias("agenda"))
    names = named.where("id is not null").select(F.col("id").alias("resolution_id"), "resolution_name").distinct()
    masks = kind_masks(vote)
    groups = votes_by_name(masks, names.join(facts, "resolution_name"))
    calls = groups.where("vote is not null").select("resolution_name", "country", "vote_date", "agenda", "vote")
    # What is refused is little next to the votes.  Stored, it is known to be, and the votes are not shuffled to meet it.
    refused = stored(groups.where("vote is null").join(names, "resolution_name").select("resolution_id", "country").distinct(), "refused-votes")
    present = masks.groupBy("blk").agg(F.bit_or(reduce(Column.bitwiseOR, [F.col(k) for k in SAID])).alias("held"))
    orphans = stored(each_resolution(present).select(resolution_at()).join(names, "resolution_id", "left_anti").withColumnRenamed(
        "resolution_id", "orphan"), "orphan-ids")
    quarantine = (vote.join(refused, ["resolution_id", "country"], "left_semi").withColumn("reason", F.lit("conflict"))
                  .unionByName(vote.join(orphans, F.col("resolution_id").eqNullSafe(F.col("orphan")), "left_semi").withColumn("reason", F.lit("orphan"))))
    return calls, quarantine


def current_names(vote: DataFrame) -> DataFrame:
    """(old_country, new_country): spellings that differ in case or white space alone, and the most frequent of them."""
    counts = vote.where("country is not null").groupBy("country").agg(F.count(F.lit(1)).alias("n")).withColumn("name", fold_name(F.col("country")))
    current = counts.groupBy("name").agg(F.min(F.struct(-F.col("n"), "country"))["country"].alias("new_country"))
    return counts.join(current, "name").where("country <> new_country").select(F.col("country").alias("old_country"), "new_country")


def rename_countries(vote: DataFrame, renames: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(report, vote, quarantine) after every old name in ``renames`` took its current one, all at once.

    Where a renamed row meets others of its resolution and country, equal rows become
    one and differing rows all go to quarantine.  Other rows stay as they are.
    """
    changes = renames.where("old_country <> new_country")
    targets = changes.select(F.col("new_country").alias("country")).distinct().withColumn("target", F.lit(True))
    renamed = (vote.join(changes, F.col("country") == F.col("old_country"), "left")
               .withColumn("country", F.coalesce("new_country", "country")).drop("new_country").join(targets, "country", "left"))
    columns = vote.columns
    # Only rows under a current name can meet a renamed row; all others pass without a shuffle.
    # Those that can are shuffled once and stored, as all three results read them.
    ranked = Window.partitionBy("resolution_id", "country").orderBy("old_country")
    together = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    said = F.struct("yes", "no", "absent")
    met = stored(renamed.where("target").select(
        "old_country", *columns, F.row_number().over(ranked).alias("n"),
        (F.col("resolution_id").isNotNull() & (F.count("old_country").over(together) > 0)).alias("touched"),
        (~F.min(said).over(together).eqNullSafe(F.max(said).over(together))).alias("differs")), "met-votes")
    kept = renamed.where("target is null").select(*columns).unionByName(
        met.where("not touched or (not differs and n = 1)").select(*columns))
    quarantine = met.where("touched and differs").select("old_country", *columns)
    report = met.where("old_country is not null").groupBy("old_country", F.col("country").alias("new_country")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.when(F.expr("touched and differs"), F.col("resolution_id"))).alias("n_conflicts"))
    return report, kept, quarantine


def _largest(*columns: tuple[DataFrame, str]) -> int:
    return max(df.agg(F.max(c)).first()[0] or 0 for df, c in columns)


def merge_stores(first: dict[str, DataFrame], second: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(report, merged tables): ``first`` plus every resolution of ``second`` whose name it lacks.

    Both hold ``agenda``, ``resolution`` and ``vote`` with ids of their own.  Rows and
    ids of ``first`` stay.  An added resolution gets a new id, the agenda of the same
    title and the distinct votes of all ids it had in ``second``.
    """
    held = first["resolution"].select("resolution_name").distinct()
    fresh = second["resolution"].where("resolution_name is not null").join(held, "resolution_name", "left_anti")
    order = [c for name in ("id", "title", "agenda_id", "vote_date") for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    rows = fresh.groupBy("resolution_name").agg(F.min(F.struct(*order)).alias("r")).select("resolution_name", "r.title", "r.agenda_id", "r.vote_date")
    titles = second["agenda"].groupBy(F.col("id").alias("agenda_id")).agg(F.min("title").alias("agenda"))
    # Ids that only a reference holds count too, or old rows would take up with new parents.
    last_resolution = _largest((first["resolution"], "id"), (first["vote"], "resolution_id"))
    last_agenda = _largest((first["agenda"], "id"), (first["resolution"], "agenda_id"))
    added = checkpointed(rows.join(titles, "agenda_id", "left").drop("agenda_id").join(
        number_new_keys(rows, ["resolution_name"], last_resolution), "resolution_name"))
    known = agenda_lookup(first["agenda"])
    unknown = added.select(F.col("agenda").alias("title")).where("title is not null").distinct().join(known, "title", "left_anti")
    new_agenda = checkpointed(number_new_keys(unknown, ["title"], last_agenda))
    by_title = known.unionByName(new_agenda.withColumnRenamed("id", "agenda_id")).withColumnRenamed("title", "agenda")
    old_ids = fresh.where("id is not null").select("resolution_name", F.col("id").alias("resolution_id")).distinct()
    ids = old_ids.join(added.select("resolution_name", "id"), "resolution_name").drop("resolution_name")
    votes = checkpointed(second["vote"].distinct().join(ids, "resolution_id").select(F.col("id").alias("resolution_id"), *BALLOT).distinct())
    counts = votes.groupBy(F.col("resolution_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    report = added.join(counts, "id", "left").select("resolution_name", "title", "agenda", "vote_date", F.coalesce("n", F.lit(0)).cast("long").alias("n_votes"))
    return report, {
        "agenda": first["agenda"].unionByName(new_agenda),
        "resolution": first["resolution"].unionByName(added.join(by_title, "agenda", "left").drop("agenda")),
        "vote": first["vote"].unionByName(votes),
    }
