"""Plan checks and properties of the alliance matrix."""

import contextlib
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rollcall.operators import alliances as al
from rollcall.operators.extract import reject_summary
from rollcall.sources.tables import VOTE, scan_table


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_alliance_plan_has_no_cartesian_or_python_stage(spark, sf001):
    plan = executed_plan(al.alliance_matrix(scan_table(spark, sf001, "vote")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert bad not in plan, bad


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scan_prunes_columns_and_pushes_the_filter(spark, sf001):
    text = formatted_plan(al.alliance_matrix(scan_table(spark, sf001, "vote")))
    reads = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert reads and all("absent" not in line for line in reads)
    assert "ReadSchema: struct<resolution_id:bigint,country:string,yes:boolean,no:boolean>" in reads
    assert "PushedFilters: [Or(EqualTo(yes,true),EqualTo(no,true))" in text


def test_votes_are_scanned_once_and_joined_only_as_masks(spark, sf001):
    vote, resolution = (scan_table(spark, sf001, name) for name in ("vote", "resolution"))
    masks = al.decisive_masks(vote)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in masks and masks.count("Relation") == 1
    by_year = al.decisive_masks(vote, al.resolution_years(resolution), ["year"])._jdf.queryExecution().optimizedPlan().toString()
    assert by_year.count("Join") == 1 and "bit_or" in by_year.split("Join")[1]


def test_reject_summary_parses_pages_once_and_pushes_the_status(spark, sf001):
    text = reject_summary(scan_table(spark, sf001, "record_pages"))._jdf.queryExecution().executedPlan().toString()
    assert text.count("MapInArrow") == 1
    assert "EqualTo(status,200)" in text


ballots = st.lists(st.tuples(st.integers(1, 140), st.sampled_from(["A", "B", "C", "D", " A", ""]),
                             st.sampled_from(["Y", "N", "A", "-", "YN"])), min_size=0, max_size=120)


def rows_of(draw):
    out = []
    for rid, c, code in draw:
        out.append((rid, c, "Y" in code, "N" in code, code == "A"))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ballots)
def test_bitmap_matches_join_and_laws(spark, draw):
    vote = spark.createDataFrame(rows_of(draw), VOTE)
    bitmap = {(r.country1, r.country2): r.alliance for r in al.alliance_matrix(vote).collect()}
    joined = {(r.country1, r.country2): r.alliance for r in al.alliance_matrix_by_join(vote).collect()}
    assert bitmap == joined
    assert all(bitmap.get((b, a)) == v for (a, b), v in bitmap.items())
    no_abstentions = spark.createDataFrame([r for r in rows_of(draw) if not r[4]], VOTE)
    assert {(r.country1, r.country2): r.alliance for r in al.alliance_matrix(no_abstentions).collect()} == bitmap
