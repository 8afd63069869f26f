"""The backbone and core of the alliance graph, and turning points of pairs, compared with plain Python."""
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.operators.levels import best_periods, turning_points
from rollcall.plans import alliances as alliance_jobs
from rollcall.plans import graphs as jobs


@pytest.fixture(scope="module", params=["sf001", "odd"])
def rated(spark, request):
    """A folder and its pairs of countries, each once, with rate and shared."""
    root = request.getfixturevalue(request.param)
    rows = alliance_jobs.agreement_rate_matrix(spark, root).where("country1 < country2 and shared >= 20").collect()
    return root, {(r.country1, r.country2): (r.agreement_rate, r.shared) for r in rows}


def test_backbone_is_what_joining_from_the_strongest_tie_gives(spark, rated):
    root, ties = rated
    group, want = {c: c for pair in ties for c in pair}, {}
    for (a, b), (rate, shared) in sorted(ties.items(), key=lambda t: (-t[1][0], -t[1][1], t[0])):
        if group[a] != group[b]:
            want[a, b] = (rate, shared)
            gone = group[b]
            group = {c: group[a] if g == gone else g for c, g in group.items()}
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.alliance_backbone(spark, root).collect()}
    assert got == want and len(got) == len(group) - len(set(group.values()))


def test_core_is_what_peeling_leaves(spark, rated):
    root, ties = rated
    near = {}
    for (a, b), (rate, _) in ties.items():
        if rate >= 0.7:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    want, left, k = {}, set(near), 0
    while left:
        k += 1
        while weak := {c for c in left if len(near[c] & left) < k}:
            want |= {c: (k - 1, len(near[c])) for c in weak}
            left -= weak
    assert {r.country: (r.core, r.n_ties) for r in jobs.alliance_core(spark, root).collect()} == want and want


def every_cut(alike, shared, cost):
    """The best starts of periods among all ways to cut."""
    n, found = len(alike), []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            edges = [0, *cuts, n]
            total = sum(sum(alike[i:j])**2 / sum(shared[i:j]) - cost for i, j in zip(edges, edges[1:]))
            found.append((total, k, [0, *cuts]))
    best = max(f[0] for f in found)
    return min((f for f in found if f[0] > best - 1e-6), key=lambda f: f[1:])[2]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 40).flatmap(lambda s: st.tuples(st.integers(0, s), st.just(s))), min_size=1, max_size=8), st.sampled_from([0.0, 0.5, 3.0]))
def test_periods_are_the_best_of_all(years, cost):
    alike, shared = zip(*years)
    assert best_periods(np.array(alike), np.array(shared), cost) == every_cut(alike, shared, cost)


def test_turning_points_of_made_up_votes(spark):
    """Made-up votes: A and B agree until 1990, never in 1992 and later; C joins A throughout."""
    votes, dated = [], []
    for i in range(40):
        year = 1986 + i // 5 + (i // 5 > 4)
        dated.append((i, f"{year}-05-01"))
        votes += [(i, "A", True, False), (i, "B", year < 1991, year >= 1991), (i, "C", True, False)] * 2
    vote = spark.createDataFrame(votes, "resolution_id long, country string, yes boolean, no boolean")
    resolution = spark.createDataFrame([*dated, (99, None)], "id long, vote_date string").selectExpr("id", "cast(vote_date AS date) AS vote_date")
    got = sorted(map(tuple, turning_points(vote, resolution).collect()))
    assert got == [("A", "B", 1992, 1.0, 0.0), ("B", "C", 1992, 1.0, 0.0)]
    assert turning_points(vote, resolution, cost=100).isEmpty()
