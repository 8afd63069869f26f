import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from rollcall.operators import alliances as al
from rollcall.plans import alliances as jobs
from rollcall.sources.tables import VOTE, scan_table

# Four made-up countries voting on four resolutions; "-" is a listed non-voter.
GRID = {
    1: {"ALDOR": "Y", "BREVIA": "Y", "CORVA": "N", "DELMAR": "A"},
    2: {"ALDOR": "N", "BREVIA": "N", "CORVA": "N", "DELMAR": "-"},
    3: {"ALDOR": "Y", "BREVIA": "Y", "CORVA": "A", "DELMAR": "A"},
    4: {"ALDOR": "Y", "BREVIA": "N", "CORVA": "N", "DELMAR": "-"},
}


def grid_votes(spark, extra=()):
    rows = [(rid, c, code == "Y", code == "N", code == "A") for rid, ballots in GRID.items()
            for c, code in ballots.items()]
    return spark.createDataFrame(rows + list(extra), VOTE)


def test_golden_matrix_in_order(spark):
    got = [tuple(r) for r in al.rank_alliances(grid_votes(spark)).collect()]
    assert got == [
        (1, "ALDOR", "BREVIA", 3), (2, "BREVIA", "ALDOR", 3),
        (3, "BREVIA", "CORVA", 2), (4, "CORVA", "BREVIA", 2),
        (5, "ALDOR", "CORVA", 1), (6, "CORVA", "ALDOR", 1),
    ]


def test_repeats_and_abstentions_change_nothing(spark):
    base = sorted(map(tuple, al.alliance_matrix(grid_votes(spark)).collect()))
    noisy = grid_votes(spark, extra=[(1, "ALDOR", True, False, False)] * 5
                       + [(2, "DELMAR", False, False, True), (9, "ZED", False, False, True)])
    assert sorted(map(tuple, al.alliance_matrix(noisy).collect())) == base


def test_both_flags_count_as_yes_and_names_are_exact(spark):
    rows = [(1, "A", True, True, None), (1, "B", True, False, None), (1, " B", True, False, None),
            (1, "", False, True, False), (2, "", False, True, False), (2, "A", False, True, None)]
    got = sorted(map(tuple, al.alliance_matrix(spark.createDataFrame(rows, VOTE)).collect()))
    assert got == sorted([("A", "B", 1), ("B", "A", 1), ("A", " B", 1), (" B", "A", 1), ("B", " B", 1),
                          (" B", "B", 1), ("", "A", 1), ("A", "", 1)])


def test_bitmap_equals_join_form_on_many_resolutions(spark):
    # 300 made-up resolutions with sparse and dense ids so blocks fill and split.
    rows = []
    for rid in list(range(1, 260)) + [10_000, 900_000_000, 900_000_001]:
        for k, c in enumerate(["P", "Q", "R", "S", "T"]):
            code = (rid * 7 + k * 3) % 4
            rows.append((rid, c, code == 0, code == 1, code == 2))
    vote = spark.createDataFrame(rows, VOTE)
    a = sorted(map(tuple, al.alliance_matrix(vote).collect()))
    b = sorted(map(tuple, al.alliance_matrix_by_join(vote).collect()))
    assert a == b and len(a) > 0


def test_matrix_laws_on_odd_tables(spark, odd):
    vote = scan_table(spark, odd, "vote")
    m = al.alliance_matrix(vote)
    rows = {(r.country1, r.country2): r.alliance for r in m.collect()}
    assert all(rows.get((b, a)) == v for (a, b), v in rows.items())
    assert all(a != b and v > 0 for (a, b), v in rows.items())
    k = (vote.where(F.col("yes") | F.col("no")).select("resolution_id", "country", "yes").distinct()
         .groupBy("resolution_id", "yes").count())
    expected = k.select(F.sum(F.col("count") * (F.col("count") - 1))).first()[0]
    assert sum(rows.values()) == expected


@pytest.mark.parametrize("name", [
    "alliance_matrix", "rank_alliances", "alliance_matrix_by_year", "alliance_matrix_by_agenda",
    "agreement_rate_matrix", "disagreement_matrix", "co_abstention_matrix", "top_allies",
    "rolling_alliance", "alliance_shift", "agenda_polarisation",
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_jobs_match_sql(spark, name, folder, request):
    root = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(df, root, getattr(jobs, f"{name.upper()}_SQL"), ordered=(name == "rank_alliances"))
