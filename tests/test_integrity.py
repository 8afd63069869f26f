import datetime as dt
import os

import pandas as pd
import pytest

from oracle import assert_same_rows
from rollcall.operators import integrity as ig
from rollcall.operators import repair as rp
from rollcall.plans import alliances as alliance_jobs
from rollcall.plans import integrity as jobs
from rollcall.sources.tables import AGENDA, RESOLUTION, RESOLUTION_FIXES, VOTE


@pytest.mark.parametrize("name", [
    "integrity_audit", "cascade_delete_resolutions", "cascade_delete_agendas", "cascade_update_resolutions",
    "cascade_update_agendas", "dedupe_vote_table", "merge_duplicate_resolutions", "compact_resolution_ids",
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_jobs_match_sql(spark, name, folder, request, tmp_dir):
    root = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, root, out=os.path.join(tmp_dir, name))
    assert_same_rows(df, root, getattr(jobs, f"{name.upper()}_SQL"))


def test_planted_violations_are_found(spark):
    agenda = spark.createDataFrame([(1, "Item 1"), (1, "Item 1b"), (2, None), (3, "Item 1b")], AGENDA)
    res = spark.createDataFrame([(10, "", 1, "100", dt.date(2000, 1, 1)), (11, "t", 9, "100", None)], RESOLUTION)
    vote = spark.createDataFrame([(10, "A", True, True, None), (10, "A", True, False, False), (12, "B", True, False, False)], VOTE)
    got = sorted(map(tuple, ig.integrity_audit(agenda, res, vote).collect()))
    assert got == sorted([
        ("agenda", "not_null", "title", 1), ("agenda", "unique", "id:1", 2), ("agenda", "unique", "title:Item 1b", 2),
        ("resolution", "not_null", "vote_date", 1), ("resolution", "unique", "resolution_name:100", 2),
        ("resolution", "foreign_key", "agenda_id:9", 1), ("vote", "unique", "resolution_id,country:10|A", 2),
        ("vote", "foreign_key", "resolution_id:12", 1), ("vote", "vote_flags", "resolution_id,country:10|A", 1),
    ])


def test_clean_tables_give_no_violations(spark):
    agenda = spark.createDataFrame([(1, "Item 1")], AGENDA)
    res = spark.createDataFrame([(10, "", 1, "100", dt.date(2000, 1, 1)), (11, "t", None, "101", dt.date(2000, 1, 2))], RESOLUTION)
    vote = spark.createDataFrame([(10, "A", True, False, None), (11, "A", True, False, True)], VOTE)
    assert ig.integrity_audit(agenda, res, vote).count() == 0


def replay_by_hand(fixes: pd.DataFrame, res: pd.DataFrame, vote: pd.DataFrame):
    """Apply requests one at a time to whole tables: the yardstick for the component replay."""
    res = res.copy()
    vote = vote.copy()
    report = {}
    for r in fixes.sort_values(["requested_at", "fix_id"]).itertuples():
        rid, new = r.resolution_id, (None if pd.isna(r.new_id) else int(r.new_id))
        held = res["id"] == rid
        if r.action not in ("delete", "rekey"):
            status = "unknown_action"
        elif r.action == "rekey" and new is None:
            status = "invalid"
        elif not held.any():
            status = "no_target"
        elif r.action == "rekey" and new != rid and (res["id"] == new).any():
            status = "collision"
        else:
            status = "applied"
        n_r = n_v = 0
        if status == "applied":
            vheld = vote["resolution_id"] == rid
            n_r, n_v = int(held.sum()), int(vheld.sum())
            if r.action == "delete":
                res, vote = res[~held], vote[~vheld]
            else:
                res.loc[held, "id"] = new
                vote.loc[vheld, "resolution_id"] = new
        report[int(r.fix_id)] = (status, n_r, n_v)
    return report, res, vote


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_apply_fixes_equals_one_at_a_time(spark, folder, request, tmp_dir):
    root = request.getfixturevalue(folder)
    def read(name):
        return pd.read_parquet(os.path.join(root, f"{name}.parquet"))

    expected, exp_res, exp_vote = replay_by_hand(read("resolution_fixes"), read("resolution"), read("vote"))
    out = os.path.join(tmp_dir, "fixes")
    got = {r.fix_id: (r.status, r.n_resolution_rows, r.n_vote_rows) for r in jobs.apply_resolution_fixes(spark, root, out=out).collect()}
    assert got == expected
    got_res = spark.read.parquet(f"{out}/resolution").groupBy("id").count().collect()
    assert sorted((r["id"], r["count"]) for r in got_res) == sorted(
        (None if pd.isna(k) else int(k), int(v)) for k, v in exp_res.groupby("id", dropna=False).size().items())
    assert spark.read.parquet(f"{out}/vote").count() == len(exp_vote)


def test_fix_chain_in_order(spark):
    t = dt.datetime(2026, 1, 1)
    fixes = spark.createDataFrame([
        (1, "rekey", 1, 2, t), (2, "rekey", 2, 3, t + dt.timedelta(hours=1)), (3, "Delete", 3, None, t + dt.timedelta(hours=2)),
        (4, "delete", 3, None, t + dt.timedelta(hours=3)), (5, "delete", 3, None, t + dt.timedelta(hours=4)),
        (6, "rekey", 7, None, t), (7, "rekey", 8, 9, t), (8, "rekey", 9, 9, t)], RESOLUTION_FIXES)
    res = spark.createDataFrame([(1, "a", None, "1", None), (8, "b", None, "8", None), (9, "c", None, "9", None)], RESOLUTION)
    vote = spark.createDataFrame([(1, "A", True, False, None), (3, "B", True, False, None), (9, "C", False, True, None)], VOTE)
    report, new_res, new_vote = rp.apply_resolution_fixes(fixes, res, vote)
    got = {r.fix_id: (r.status, r.n_resolution_rows, r.n_vote_rows) for r in report.collect()}
    assert got == {1: ("applied", 1, 1), 2: ("applied", 1, 1), 3: ("unknown_action", 0, 0), 4: ("applied", 1, 2),
                   5: ("no_target", 0, 0), 6: ("invalid", 0, 0), 7: ("collision", 0, 0), 8: ("applied", 1, 1)}
    assert sorted(r.id for r in new_res.collect()) == [8, 9]
    assert sorted(r.resolution_id for r in new_vote.collect()) == [9]


def test_compaction_keeps_the_matrix(spark, sf001, tmp_dir):
    out = os.path.join(tmp_dir, "compact")
    jobs.compact_resolution_ids(spark, sf001, out=out)
    from rollcall.operators.alliances import alliance_matrix
    before = sorted(map(tuple, alliance_jobs.alliance_matrix(spark, sf001).collect()))
    vote = spark.read.parquet(f"{out}/vote")
    orphans = spark.read.parquet(f"{out}/quarantine")
    full = sorted(map(tuple, alliance_matrix(vote.unionByName(orphans)).collect()))
    assert full == before


def test_merging_resolutions_never_copies_the_votes_to_every_task(spark):
    resolution = spark.createDataFrame([(i, "t", None, name, None) for i, name in ((1, "x"), (2, "x"), (3, "y"))], RESOLUTION)
    vote = spark.createDataFrame([(1, "A", True, False, None), (2, "A", True, False, None), (2, "A", True, False, True), (3, "B", False, True, None)], VOTE)
    _, _, merged = rp.merge_duplicate_resolutions(resolution, vote)
    joins = [x for x in merged._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in x and "LeftAnti" in x and "country" in x]
    assert joins and all("SortMergeJoin" in x for x in joins)
    assert sorted(map(tuple, merged.collect()), key=str) == [(1, "A", True, False, None), (1, "A", True, False, True), (3, "B", False, True, None)]


def test_agreeing_votes_are_told_from_others_in_blocks_of_resolutions(spark):
    said = [(1, "A", True, False, None), (1, "A", True, False, None), (2, "A", True, False, None), (2, "A", False, True, None), (2, "B", False, False, True), (70, "B", False, True, False)]
    kept, refused = rp.dedupe_vote_table(spark.createDataFrame(said, VOTE))
    assert "keys=[resolution_id" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, kept.collect()), key=str) == [said[0], said[4], said[5]]
    assert sorted(map(tuple, refused.collect()), key=str) == sorted(said[2:4], key=str)
