import datetime as dt
import os

from oracle import assert_same_rows
from rollcall.operators import curate as cu
from rollcall.plans import curation as jobs
from rollcall.sources import tables as tb
from rollcall.sources.store import TableStore


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def store(spark, agenda, resolution, vote):
    return {"agenda": spark.createDataFrame(agenda, tb.AGENDA), "resolution": spark.createDataFrame(resolution, tb.RESOLUTION),
            "vote": spark.createDataFrame(vote, tb.VOTE)}


def test_published_roll_calls_match_sql_and_can_be_read_by_year(spark, sf01, odd, tmp_dir):
    for root in (sf01, odd):
        out = os.path.join(tmp_dir, os.path.basename(root))
        assert_same_rows(jobs.publish_roll_calls(spark, root, out), root, jobs.PUBLISH_ROLL_CALLS_SQL)
    year = spark.read.parquet(f"{tmp_dir}/{os.path.basename(sf01)}/roll_calls/year=2001")
    assert {r.vote_date.year for r in year.select("vote_date").distinct().collect()} == {2001}


def test_conflicting_and_orphan_votes_are_set_aside(spark):
    tables = store(spark, [(1, "b"), (1, "a")], [(1, "t", 1, "r", None), (2, "t", None, "r", dt.date(2000, 1, 1))],
                   [(1, "X", True, False, None), (2, "X", False, True, None), (1, "Y", True, False, None), (2, "Y", True, False, False), (9, "Y", True, False, None)])
    calls, quarantine = cu.publish_roll_calls(tables["agenda"], tables["resolution"], tables["vote"])
    assert rows(calls) == [("r", "Y", dt.date(2000, 1, 1), "a", "yes")]
    assert sorted((r.resolution_id, r.country, r.reason) for r in quarantine.collect()) == [(1, "X", "conflict"), (2, "X", "conflict"), (9, "Y", "orphan")]


def test_votes_of_all_ids_of_a_name_meet(spark):
    """Made-up votes: r has two ids far apart, s has one."""
    votes = spark.createDataFrame([(1, "X", True, False, None), (900, "X", True, False, True), (1, "Y", True, False, None), (900, "Y", False, False, True),
                                   (2, "X", False, False, False), (2, "Y", True, True, False), (7, "X", True, False, False)], tb.VOTE)
    names = spark.createDataFrame([(1, "r"), (900, "r"), (2, "s")], "resolution_id long, resolution_name string")
    masks = cu.kind_masks(votes)
    assert masks.count() == 4
    assert rows(cu.votes_by_name(masks, names)) == [("r", "X", "yes", None), ("r", "Y", None, None), ("s", "X", "nonvote", False), ("s", "Y", None, None)]


def test_country_renames_match_sql_and_a_second_run_renames_nothing(spark, sf01, odd, tmp_dir):
    for root in (sf01, odd):
        out = os.path.join(tmp_dir, os.path.basename(root))
        report = jobs.apply_country_renames(spark, root, out=out)
        assert_same_rows(report, root, jobs.APPLY_COUNTRY_RENAMES_SQL)
        renamed = spark.read.parquet(f"{out}/vote")
        assert cu.rename_countries(renamed, spark.read.parquet(f"{out}/renames"))[0].isEmpty()


def test_renamed_rows_merge_when_equal_and_leave_when_not(spark):
    vote = spark.createDataFrame([(1, "old", True, False, None), (1, "new", True, False, None), (2, "old", True, False, None), (2, "new", False, True, None),
                                  (3, "new", True, False, None), (3, "new", True, False, None), (4, "swap", True, False, None)], tb.VOTE)
    # Names are exchanged at once: what becomes "old" is not renamed again.
    report, kept, quarantine = cu.rename_countries(vote, spark.createDataFrame([("old", "new"), ("swap", "old")], "old_country string, new_country string"))
    assert rows(report) == [("old", "new", 2, 1), ("swap", "old", 1, 0)]
    assert [r[:2] for r in rows(kept)] == [(1, "new"), (3, "new"), (3, "new"), (4, "old")]
    assert sorted(r.resolution_id for r in quarantine.collect()) == [2, 2]


def test_renamed_rows_without_a_resolution_stay_as_they_are(spark):
    """Made-up votes: rows without a resolution never meet; those of resolution 1 differ in a flag that one of them lacks."""
    vote = spark.createDataFrame([(None, "old", True, False, None), (None, "old", True, False, None), (None, "new", False, True, None), (None, None, True, False, None),
                                  (1, "old", True, False, None), (1, "new", True, False, False), (1, "new", True, False, False)], tb.VOTE)
    report, kept, quarantine = cu.rename_countries(vote, spark.createDataFrame([("old", "new")], "old_country string, new_country string"))
    assert rows(report) == [("old", "new", 3, 1)]
    assert sorted((str(r.country), r.yes) for r in kept.collect()) == [("None", True), ("new", False), ("new", True), ("new", True)]
    assert rows(quarantine) == [("old", 1, "new", True, False, None), (None, 1, "new", True, False, False), (None, 1, "new", True, False, False)]


def test_votes_are_gathered_once_for_all_results_of_a_rename(spark, sf001):
    vote = tb.scan_table(spark, sf001, "vote")
    name = vote.where("country is not null").first().country
    renames = spark.range(1).selectExpr("'no such name' as old_country", f"'{name}' as new_country")
    for result in cu.rename_countries(vote, renames)[1:]:
        assert "hashpartitioning(resolution_id" not in result._jdf.queryExecution().executedPlan().toString()


def test_merged_store_keeps_the_first_and_adds_each_missing_name_once(spark, tmp_dir):
    day = dt.date(2001, 2, 3)
    first = store(spark, [(1, "a")], [(1, "t", 1, "r1", day), (2, "t", 7, "r2", day)], [(1, "X", True, False, None), (8, "X", True, False, None)])
    second = store(spark, [(1, "b"), (2, "a"), (3, None)], [(1, "t", 2, "r1", day), (2, "u", 2, "r3", day), (3, "v", 1, "r3", day), (4, "w", 1, "r4", None), (5, "w", 3, "r5", day)],
                   [(1, "X", False, True, None), (2, "X", True, False, None), (3, "X", True, False, None), (3, "Y", True, False, None)])
    report = jobs.merge_stores(spark, first, second, tmp_dir + "/merged")
    assert rows(report) == [("r3", "u", "a", day, 2), ("r4", "w", "b", None, 0), ("r5", "w", None, day, 0)]
    merged = TableStore(spark, tmp_dir + "/merged")
    names = {r.resolution_name: r for r in merged.resolution.collect()}
    assert (names["r1"].id, names["r2"].agenda_id, names["r3"].agenda_id, names["r5"].agenda_id) == (1, 7, 1, None)
    assert {names[n].id for n in ("r3", "r4", "r5")} == {9, 10, 11} and rows(merged.agenda) == [(1, "a"), (8, "b")]
    assert {(r.resolution_id, r.country) for r in merged.vote.collect()} == {(1, "X"), (8, "X"), (names["r3"].id, "X"), (names["r3"].id, "Y")}
    again = {"agenda": merged.agenda, "resolution": merged.resolution, "vote": merged.vote}
    assert cu.merge_stores(again, second)[0].isEmpty()
