import re

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duck
from rollcall.operators import tallies as tl
from rollcall.plans import reports as jobs
from rollcall.sources.tables import CATALOG_RECORDS, VOTE

WITH_SQL = [
    "resolution_tally", "country_vote_profile", "close_votes", "yearly_summary", "majority_alignment",
    "dissent_leaders", "agenda_activity", "country_participation_span", "unanimous_resolutions",
    "yes_share_rollup", "country_yes_streaks", "votes_per_resolution",
]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reports_match_sql(spark, name, folder, request):
    root = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, root), root, getattr(jobs, f"{name.upper()}_SQL"),
                     ordered=(name == "close_votes"))


def test_tally_kinds_on_odd_rows(spark):
    rows = [(1, "A", True, False, None), (1, "A", True, False, None), (1, "B", True, True, False),
            (1, "C", False, False, True), (1, "D", False, False, None), (1, "D", False, True, None),
            (2, "A", False, False, False)]
    got = {r.resolution_id: tuple(r)[1:] for r in tl.resolution_tally(spark.createDataFrame(rows, VOTE)).collect()}
    assert got == {1: (2, 2, 1, 1, 4), 2: (0, 0, 0, 1, 1)}


def test_streak_breaks_on_a_conflicting_country(spark):
    from rollcall.sources.tables import RESOLUTION
    import datetime as dt
    res = spark.createDataFrame([(i, "", None, str(i), dt.date(2000, 1, i)) for i in range(1, 7)], RESOLUTION)
    codes = {1: "Y", 2: "Y", 3: "YN", 4: "Y", 5: "Y", 6: "Y"}
    rows = []
    for rid, c in codes.items():
        if c == "YN":
            rows += [(rid, "X", True, False, False), (rid, "X", False, True, False)]
        else:
            rows.append((rid, "X", True, False, False))
    got = tl.country_yes_streaks(spark.createDataFrame(rows, VOTE), res).collect()[0]
    assert (got.n_decided, got.longest_run, got.start_date, got.end_date) == (6, 3, dt.date(2000, 1, 4), dt.date(2000, 1, 6))


def test_name_variants_brute_force(spark):
    names = ["Aldor", "ALDOR", " aldor", "al dor", "AL  DOR", "Brevia", "Corva", "corva ", ""]
    rows = [(1, n, True, False, False) for n in names] + [(2, "Aldor", False, True, False)]
    got = {r.norm_name: (list(r.variants), r.n_rows) for r in tl.country_name_variants(spark.createDataFrame(rows, VOTE)).collect()}
    assert got == {"aldor": (sorted([" aldor", "ALDOR", "Aldor"]), 4), "al dor": (sorted(["AL  DOR", "al dor"]), 2),
                   "corva": (sorted(["Corva", "corva "]), 2)}


def test_facet_variants(spark):
    rows = [("1", "Voting Data", "General Assembly", True, 2000, None),
            ("2", "voting data", " General Assembly", True, 2000, None),
            ("2", "voting data", "GENERAL  ASSEMBLY", True, 2000, None),
            ("3", "Voting Data", "Security Council", True, 2000, None)]
    got = sorted(map(tuple, tl.catalog_facet_variants(spark.createDataFrame(rows, CATALOG_RECORDS)).collect()))
    assert got == [("body", " General Assembly", 1, 1), ("body", "GENERAL  ASSEMBLY", 1, 1), ("collection", "voting data", 2, 1)]


def test_approx_distinct_within_five_percent(spark, sf01):
    got = {r.year: (r.n_countries, r.n_resolutions) for r in jobs.approx_distinct_voters_by_year(spark, sf01).collect()}
    exact = duck(sf01, jobs.APPROX_DISTINCT_VOTERS_BY_YEAR_EXACT_SQL)
    assert len(got) == len(exact)
    for r in exact.itertuples():
        c, n = got[r.year]
        assert abs(c - r.n_countries) <= 0.05 * r.n_countries and abs(n - r.n_resolutions) <= 0.05 * r.n_resolutions


def test_rollup_year_rows_sum_their_agendas(spark, odd):
    df = jobs.yes_share_rollup(spark, odd)
    per_year = df.where("level = 'year'").select("year", "n_yes", "n_no")
    sums = df.where("level = 'year_agenda'").groupBy("year").agg(F.sum("n_yes").alias("n_yes"), F.sum("n_no").alias("n_no"))
    assert sorted(map(tuple, per_year.collect())) == sorted(map(tuple, sums.collect()))


def streaks_by_hand(decisions):
    """Walk each country's decisions in (date, id) order: the yardstick for the chunked job."""
    out = {}
    for country in sorted({c for c, *_ in decisions}):
        seq = sorted((d, rid, y) for c, rid, d, y in decisions if c == country)
        best, run_start, run_len = (0, None, None), None, 0
        for i, (d, rid, y) in enumerate(seq):
            if y:
                run_start = (d, rid) if run_len == 0 else run_start
                run_len += 1
                if run_len > best[0]:
                    best = (run_len, run_start[0], d)
            else:
                run_len = 0
        out[country] = (len(seq),) + best
    return out


def test_streaks_across_years_equal_a_walk(spark):
    import datetime as dt
    import random
    from rollcall.sources.tables import RESOLUTION
    rng = random.Random(7)
    res, rows, decisions = [], [], []
    for rid in range(1, 241):
        d = dt.date(2000 + rid // 40, 1 + (rid * 7) % 12, 1 + rid % 27)
        res.append((rid, "", None, str(rid), d))
        for c in ("P", "Q", "R"):
            p_yes = {"P": 0.93, "Q": 0.6, "R": 0.99}[c]
            y = rng.random() < p_yes
            rows.append((rid, c, y, not y, False))
            decisions.append((c, rid, d, y))
    got = {r.country: (r.n_decided, r.longest_run, r.start_date, r.end_date)
           for r in tl.country_yes_streaks(spark.createDataFrame(rows, VOTE), spark.createDataFrame(res, RESOLUTION)).collect()}
    want = streaks_by_hand(decisions)
    assert got == want


@pytest.mark.parametrize("name", ["resolution_tally", "country_vote_profile", "close_votes", "unanimous_resolutions", "yearly_summary"])
def test_votes_are_counted_in_blocks_of_resolutions(spark, sf001, name):
    """No task holds a row for every ballot."""
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "blk" in plan and not re.search(r"keys=\[resolution_id#\d+L?, country#", plan)


def test_votes_in_no_order_meet_before_they_are_counted(spark):
    """Made-up votes: the rows of a country and 64 resolutions share a task, and the tasks share the countries."""
    votes = [(i * 37 % 640, f"C{i % 30}", i % 3 == 0, i % 3 == 1, i % 3 == 2) for i in range(6000)]
    masks = tl.vote_masks(spark.createDataFrame(votes, VOTE)).withColumn("task", F.spark_partition_id())
    assert masks.select("task").distinct().count() > 4
    assert masks.groupBy("blk", "country").agg(F.count_distinct("task").alias("n")).where("n > 1").isEmpty()


@pytest.mark.parametrize("name", ["close_votes", "unanimous_resolutions", "yearly_summary"])
def test_votes_are_dealt_without_gathering_them_in_memory(spark, sf001, name):
    """A task that writes plain rows to more partitions than the threshold first holds all of them."""
    shuffled = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "211")
    try:
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffled)
    dealt = re.findall(r"hashpartitioning\(shiftright\(.*, (\d+)\), REPARTITION", plan)
    assert dealt and max(map(int, dealt)) <= 200
