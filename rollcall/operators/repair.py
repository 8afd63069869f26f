"""Repairs of the stored tables: cascading deletes and re-keys, fix requests, de-duplication.

Every function returns a report DataFrame and the repaired tables as DataFrames;
callers write the repaired tables to a new location (Parquet has no UPDATE), so
a failed run never leaves a half-changed store behind.  Requests are small next
to the tables: they are reduced to id-level maps first, and the tables are then
rewritten with one join against those maps.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import dense_rank_ids
from .graph import checkpointed, connected_components
from .integrity import check_unique
from .pairs import each_resolution, resolution_at
from .tallies import vote_masks


def _count_by(df: DataFrame, col: str, out: str) -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).cast("long").alias(out))


def cascade_delete_resolutions(fixes: DataFrame, resolution: DataFrame, vote: DataFrame):
    """Delete requested resolutions (action exactly 'delete') with all their votes.

    Returns (report, resolution, vote); ids absent from resolution remove nothing.
    """
    requested = fixes.where((F.col("action") == "delete") & F.col("resolution_id").isNotNull()) \
        .select(F.col("resolution_id").alias("id")).distinct()
    res_counts = _count_by(resolution.where(F.col("id").isNotNull()), "id", "n_resolution_rows")
    present = requested.join(res_counts, "id")
    vote_counts = _count_by(vote, "resolution_id", "n_vote_rows").withColumnRenamed("resolution_id", "id")
    report = present.join(vote_counts, "id", "left").select(
        F.col("id").alias("resolution_id"), "n_resolution_rows",
        F.coalesce("n_vote_rows", F.lit(0)).cast("long").alias("n_vote_rows"))
    ids = present.select("id")
    new_res = resolution.join(ids, "id", "left_anti")
    new_vote = vote.join(ids.withColumnRenamed("id", "resolution_id"), "resolution_id", "left_anti")
    return report, new_res, new_vote


def cascade_delete_agendas(fixes: DataFrame, agenda: DataFrame, resolution: DataFrame, vote: DataFrame):
    """Delete requested agendas, their resolutions and those resolutions' votes."""
    requested = fixes.where((F.col("action") == "delete") & F.col("agenda_id").isNotNull()) \
        .select(F.col("agenda_id").alias("id")).distinct()
    present = requested.join(_count_by(agenda.where(F.col("id").isNotNull()), "id", "n_agenda_rows"), "id")
    ids = present.select(F.col("id").alias("agenda_id"))
    removed_res = resolution.join(ids, "agenda_id", "left_semi")
    res_counts = _count_by(removed_res, "agenda_id", "n_resolution_rows")
    removed_ids = removed_res.where(F.col("id").isNotNull()).select("agenda_id", F.col("id").alias("resolution_id")).distinct()
    vote_counts = (removed_ids.join(_count_by(vote, "resolution_id", "n"), "resolution_id")
                   .groupBy("agenda_id").agg(F.sum("n").cast("long").alias("n_vote_rows")))
    report = (present.withColumnRenamed("id", "agenda_id").join(res_counts, "agenda_id", "left")
              .join(vote_counts, "agenda_id", "left")
              .select("agenda_id", "n_agenda_rows", F.coalesce("n_resolution_rows", F.lit(0)).cast("long").alias("n_resolution_rows"),
                      F.coalesce("n_vote_rows", F.lit(0)).cast("long").alias("n_vote_rows")))
    new_agenda = agenda.join(present.select("id"), "id", "left_anti")
    new_res = resolution.join(ids, "agenda_id", "left_anti")
    new_vote = vote.join(removed_ids.select("resolution_id").distinct(), "resolution_id", "left_anti")
    return report, new_agenda, new_res, new_vote


def latest_rekeys(fixes: DataFrame, target: str) -> DataFrame:
    """(old_id, new_id): per target id the 'rekey' request with the latest requested_at, ties by smallest fix_id."""
    reqs = fixes.where((F.col("action") == "rekey") & F.col(target).isNotNull() & F.col("new_id").isNotNull())
    age = F.expr("timestampdiff(MICROSECOND, requested_at, TIMESTAMP_NTZ'2400-01-01 00:00:00')")
    best = reqs.groupBy(target).agg(F.min(F.struct(age.alias("age"), "fix_id", "new_id")).alias("w"))
    return best.select(F.col(target).alias("old_id"), F.col("w.new_id").alias("new_id"))


def _rekey(df: DataFrame, col: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.withColumnRenamed("old_id", col), col, "left")
    return joined.withColumn(col, F.coalesce("new_id", col)).drop("new_id").select(*df.columns)


def _collisions(parent: DataFrame, mapping: DataFrame) -> DataFrame:
    """old_id -> collides: after re-keying, new_id is also held by rows of another original id."""
    holders = (_rekey(parent.where(F.col("id").isNotNull()).select(F.col("id").alias("orig"), F.col("id")), "id", mapping)
               .select("id", "orig").distinct()
               .groupBy("id").agg(F.count(F.lit(1)).alias("_origins")))
    return (mapping.join(holders.withColumnRenamed("id", "new_id"), "new_id", "left")
            .select("old_id", (F.coalesce("_origins", F.lit(0)) > 1).alias("collides")))


def cascade_update_resolutions(fixes: DataFrame, resolution: DataFrame, vote: DataFrame):
    """Re-key resolutions and their votes; report rows moved and collisions, plus the unique check."""
    res_counts = _count_by(resolution.where(F.col("id").isNotNull()), "id", "n_resolution_rows")
    mapping = latest_rekeys(fixes, "resolution_id").join(res_counts.withColumnRenamed("id", "old_id"), "old_id")
    vote_counts = _count_by(vote, "resolution_id", "n_vote_rows").withColumnRenamed("resolution_id", "old_id")
    ids = mapping.select("old_id", "new_id")
    report = (mapping.join(vote_counts, "old_id", "left").join(_collisions(resolution, ids), "old_id")
              .select("old_id", "new_id", "n_resolution_rows",
                      F.coalesce("n_vote_rows", F.lit(0)).cast("long").alias("n_vote_rows"), "collides"))
    new_res = _rekey(resolution, "id", ids)
    new_vote = _rekey(vote, "resolution_id", ids)
    return report, new_res, new_vote, check_unique(new_res, "resolution", ["id"])


def cascade_update_agendas(fixes: DataFrame, agenda: DataFrame, resolution: DataFrame):
    """Re-key agendas and the agenda_id of their resolutions; votes are untouched."""
    counts = _count_by(agenda.where(F.col("id").isNotNull()), "id", "n_agenda_rows")
    mapping = latest_rekeys(fixes, "agenda_id").join(counts.withColumnRenamed("id", "old_id"), "old_id")
    res_counts = _count_by(resolution.where(F.col("agenda_id").isNotNull()), "agenda_id", "n_resolution_rows") \
        .withColumnRenamed("agenda_id", "old_id")
    ids = mapping.select("old_id", "new_id")
    report = (mapping.join(res_counts, "old_id", "left").join(_collisions(agenda, ids), "old_id")
              .select("old_id", "new_id", "n_agenda_rows",
                      F.coalesce("n_resolution_rows", F.lit(0)).cast("long").alias("n_resolution_rows"), "collides"))
    return report, _rekey(agenda, "id", ids), _rekey(resolution, "agenda_id", ids), check_unique(
        _rekey(agenda, "id", ids), "agenda", ["id"])


SIMULATION_OUT = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("fix_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_resolution_rows", T.LongType()),
    T.StructField("n_vote_rows", T.LongType()),
    T.StructField("table", T.StringType()),
    T.StructField("origin", T.LongType()),
    T.StructField("final_id", T.LongType()),
])


def _simulate_fixes(requests: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """Apply one component's requests in order on id-level state; emit statuses and row destinations."""
    n_res = dict(zip(counts["id"], counts["n_res"]))
    n_vote = dict(zip(counts["id"], counts["n_vote"]))
    res_at = {i: [i] for i, n in n_res.items() if n > 0}
    vote_at = {i: [i] for i, n in n_vote.items() if n > 0}
    out = []
    for r in requests.sort_values(["requested_at", "fix_id"]).itertuples(index=False):
        rid = int(r.resolution_id)
        new = None if pd.isna(r.new_id) else int(r.new_id)
        if r.action not in ("delete", "rekey"):
            status = "unknown_action"
        elif r.action == "rekey" and new is None:
            status = "invalid"
        elif not res_at.get(rid):
            status = "no_target"
        elif r.action == "rekey" and new != rid and res_at.get(new):
            status = "collision"
        else:
            status = "applied"
        moved_res = moved_vote = 0
        if status == "applied":
            res_origins, vote_origins = res_at.pop(rid, []), vote_at.pop(rid, [])
            moved_res = sum(n_res[o] for o in res_origins)
            moved_vote = sum(n_vote[o] for o in vote_origins)
            if r.action == "rekey":
                res_at.setdefault(new, []).extend(res_origins)
                vote_at.setdefault(new, []).extend(vote_origins)
        out.append(("fix", int(r.fix_id), status, moved_res, moved_vote, None, None, None))
    for table, at, initial in (("resolution", res_at, n_res), ("vote", vote_at, n_vote)):
        final = {o: i for i, origins in at.items() for o in origins}
        for o, n in initial.items():
            if n > 0:
                out.append(("dest", None, None, None, None, table, o, final.get(o)))
    return pd.DataFrame(out, columns=[f.name for f in SIMULATION_OUT.fields])


def apply_resolution_fixes(fixes: DataFrame, resolution: DataFrame, vote: DataFrame):
    """Apply every resolution fix request one at a time in (requested_at, fix_id) order.

    Requests only interact through the ids they name, so ids linked by requests
    form components (connected components of (resolution_id, new_id) edges), and
    each component is replayed in order in its own group.  The replay works on
    row counts per id, never on table rows; the tables are then rewritten with a
    join against the resulting (origin id -> final id or deleted) map.
    Returns (report, resolution, vote).
    """
    reqs = fixes.select("fix_id", "action", "resolution_id", "new_id", "requested_at")
    edges = reqs.select(F.col("resolution_id").alias("src"), F.coalesce("new_id", "resolution_id").alias("dst"))
    comp = connected_components(edges)
    reqs_c = reqs.join(comp.select(F.col("node").alias("resolution_id"), F.col("component").alias("component")),
                       "resolution_id")
    nodes = comp.select(F.col("node").alias("id"), F.col("component").alias("component"))
    n_res = _count_by(resolution.where(F.col("id").isNotNull()), "id", "n_res")
    n_vote = _count_by(vote, "resolution_id", "n_vote").withColumnRenamed("resolution_id", "id")
    counts = (nodes.join(n_res, "id", "left").join(n_vote, "id", "left")
              .select("component", "id", F.coalesce("n_res", F.lit(0)).alias("n_res"),
                      F.coalesce("n_vote", F.lit(0)).alias("n_vote")))

    def run(reqs_pdf: pd.DataFrame, counts_pdf: pd.DataFrame) -> pd.DataFrame:
        return _simulate_fixes(reqs_pdf, counts_pdf)

    sim = reqs_c.groupBy("component").cogroup(counts.groupBy("component")).applyInPandas(run, SIMULATION_OUT)
    sim = checkpointed(sim)
    report = sim.where("kind = 'fix'").select("fix_id", "status", "n_resolution_rows", "n_vote_rows")

    def moved(table: str, df: DataFrame, col: str) -> DataFrame:
        dest = sim.where(F.col("table") == table).select(F.col("origin").alias(col), "final_id", F.lit(True).alias("_m"))
        joined = df.join(dest, col, "left")
        kept = joined.where(F.col("_m").isNull() | F.col("final_id").isNotNull())
        return kept.withColumn(col, F.coalesce("final_id", col)).select(*df.columns)

    return report, moved("resolution", resolution, "id"), moved("vote", vote, "resolution_id")


def dedupe_vote_table(vote: DataFrame):
    """Keep one row per (resolution_id, country) whose repeated rows all agree; quarantine the rest.

    Returns (kept rows, quarantined rows).
    """
    said = F.struct("yes", "no", "absent", "held")
    # ``twice`` marks the resolutions of a block on which a country has two different rows.
    seen = "aggregate(said, struct(0L AS any, 0L AS twice), (s, x) -> struct(s.any | x.held AS any, s.twice | (s.any & x.held) AS twice)).twice"
    per_block = checkpointed(vote_masks(vote).groupBy("blk", "country").agg(F.collect_list(said).alias("said")).withColumn("twice", F.expr(seen)))
    kept = each_resolution(per_block.select("blk", "country", "twice", F.inline("said")).withColumn("held", F.expr("held & ~twice"))).select(
        resolution_at(), "country", "yes", "no", "absent")
    bad_keys = each_resolution(per_block.where("twice <> 0").select("blk", "country", F.col("twice").alias("held"))).select(resolution_at(), "country")
    quarantined = vote.join(bad_keys, ["resolution_id", "country"], "left_semi")
    return kept, quarantined


def merge_duplicate_resolutions(resolution: DataFrame, vote: DataFrame):
    """Fold resolution ids sharing a resolution_name into the smallest one; votes follow.

    Returns (report, resolution, vote).
    """
    ids = resolution.where(F.col("id").isNotNull()).select("resolution_name", "id").distinct()
    survivors = ids.groupBy("resolution_name").agg(F.min("id").alias("survivor_id"))
    merged = (ids.join(survivors, "resolution_name").where(F.col("id") != F.col("survivor_id"))
              .select(F.col("id").alias("merged_id"), "resolution_name", "survivor_id"))
    vote_counts = _count_by(vote, "resolution_id", "n_vote_rows").withColumnRenamed("resolution_id", "merged_id")
    report = merged.join(vote_counts, "merged_id", "left").select(
        "merged_id", "resolution_name", "survivor_id", F.coalesce("n_vote_rows", F.lit(0)).cast("long").alias("n_vote_rows"))
    mapping = merged.select(F.col("merged_id").alias("old_id"), F.col("survivor_id").alias("new_id")).distinct()
    keep_res = resolution.join(mapping.select(F.col("old_id").alias("id")), "id", "left_anti")
    survivor_ids = mapping.select(F.col("new_id").alias("id")).distinct()
    new_res = (keep_res.join(survivor_ids, "id", "left_anti")
               .unionByName(keep_res.join(survivor_ids, "id", "left_semi").distinct()))
    staying = vote.join(mapping.select(F.col("old_id").alias("resolution_id")), "resolution_id", "left_anti")
    moving = _rekey(vote.join(mapping.select(F.col("old_id").alias("resolution_id")), "resolution_id", "left_semi"),
                    "resolution_id", mapping).distinct()
    # Only votes of a surviving id can equal a moved one.  They may be most of the table, so they are sorted, never copied to each task.
    there = staying.join(survivor_ids.withColumnRenamed("id", "resolution_id"), "resolution_id", "left_semi").distinct().withColumn("_there", F.lit(True))
    same = [moving[c].eqNullSafe(there[c]) for c in vote.columns]
    new_moves = moving.join(there.hint("merge"), reduce(and_, same), "left_anti")
    return report, new_res, staying.unionByName(new_moves)


def compact_resolution_ids(resolution: DataFrame, vote: DataFrame):
    """Renumber resolution ids densely from 1 in id order; votes follow, orphan votes are set aside.

    Returns (map, resolution, vote, orphans).
    """
    mapping = dense_rank_ids(resolution, "id", "new_id").withColumnRenamed("id", "old_id")
    new_res = _rekey(resolution, "id", mapping)
    orphans = vote.join(mapping.withColumnRenamed("old_id", "resolution_id"), "resolution_id", "left_anti")
    new_vote = _rekey(vote.join(mapping.select(F.col("old_id").alias("resolution_id")), "resolution_id", "left_semi"),
                      "resolution_id", mapping)
    return mapping.select("old_id", "new_id"), new_res, new_vote, orphans
