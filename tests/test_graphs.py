import math

import numpy as np
import pytest

from oracle import assert_same_rows, duck
from rollcall.operators import graph as gr
from rollcall.operators import models as md
from rollcall.operators.alliances import decisive_masks
from rollcall.plans import alliances as alliance_jobs
from rollcall.plans import graphs as jobs
from rollcall.sources.tables import VOTE


def strong_pairs(root):
    ar = duck(root, alliance_jobs.AGREEMENT_RATE_MATRIX_SQL)
    e = ar[(ar.shared >= 20) & (ar.agreement_rate >= 0.9) & (ar.country1 < ar.country2)]
    return list(zip(e.country1, e.country2))


def components_by_hand(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_components_equal_union_find(spark, folder, request):
    root = request.getfixturevalue(folder)
    expected = components_by_hand(strong_pairs(root))
    got = {r.country: (r.component, r.size) for r in jobs.alliance_components(spark, root).collect()}
    assert got == expected


def test_components_on_made_up_edges(spark):
    edges = spark.createDataFrame([("b", "c"), ("a", "c"), ("d", "e"), ("f", "g"), ("e", "f")], "a string, b string")
    got = {r.country: (r.component, r.size) for r in gr.alliance_components(edges).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 4), "e": ("d", 4), "f": ("d", 4), "g": ("d", 4)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_triangles_match_sql(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert_same_rows(jobs.strong_alliance_triangles(spark, root), root, jobs.STRONG_ALLIANCE_TRIANGLES_SQL)


def test_triangles_on_made_up_edges(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("a", "c"), ("c", "d"), ("b", "d"), ("a", "d"), ("d", "e")],
                                  "a string, b string")
    got = sorted(map(tuple, gr.triangles(edges).collect()))
    assert got == [("a", "b", "c"), ("a", "b", "d"), ("a", "c", "d"), ("b", "c", "d")]


def test_pagerank_equals_dense_solution(spark, sf01):
    m = duck(sf01, alliance_jobs.ALLIANCE_MATRIX_SQL)
    names = sorted(set(m.country1) | set(m.country2))
    idx = {c: i for i, c in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for r in m.itertuples():
        w[idx[r.country1], idx[r.country2]] = r.alliance
    p = w / w.sum(axis=1, keepdims=True)
    a = np.eye(n) - 0.85 * p.T
    exact = np.linalg.solve(a, np.full(n, 0.15 / n))
    got = {r.country: r.score for r in jobs.alliance_pagerank(spark, sf01).collect()}
    assert len(got) == n and math.isclose(sum(got.values()), 1.0, rel_tol=1e-6)
    assert all(abs(got[c] - exact[idx[c]]) <= 1e-4 * exact[idx[c]] for c in names)


def test_quantiles_follow_the_rank_rule(spark, sf01):
    ar = duck(sf01, alliance_jobs.AGREEMENT_RATE_MATRIX_SQL)
    got = {r.country1: r for r in jobs.approx_agreement_quantiles(spark, sf01).collect()}
    assert set(got) == set(ar.country1)
    for c, grp in ar.groupby("country1"):
        vals = sorted(grp.agreement_rate)
        n = len(vals)
        slack = math.ceil(0.01 * n) + 1
        for q, v in ((0.1, got[c].p10), (0.5, got[c].p50), (0.9, got[c].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-12]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_similar_pairs_exact_and_complete(spark):
    # Made-up countries: P and Q nearly share their yes sets, R overlaps them partly, S votes no.
    rows = []
    for rid in range(1, 401):
        rows.append((rid, "P", True, False, False))
        rows.append((rid, "Q", rid % 40 != 0, rid % 40 == 0, False))
        rows.append((rid, "R", rid % 3 == 0, rid % 3 != 0, False))
        rows.append((rid, "S", False, True, False))
        rows.append((rid, "T", rid % 40 != 1, False, rid % 40 == 1))
    vote = spark.createDataFrame(rows, VOTE)
    got = {(r.country1, r.country2): r.jaccard for r in md.similar_pairs(vote, 0.9).collect()}
    sets = {c: {r[0] for r in rows if r[1] == c and r[2]} for c in "PQRT"}
    expected = {}
    for a in sets:
        for b in sets:
            if a < b:
                j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
                if j >= 0.9:
                    expected[(a, b)] = j
    assert got.keys() == expected.keys() and all(abs(got[k] - expected[k]) < 1e-12 for k in got)


def test_label_propagation_settles_on_smallest_label(spark):
    edges = spark.createDataFrame([("a", "b", 5.0), ("c", "d", 1.0), ("d", "e", 1.0), ("c", "e", 1.0)],
                                  "a string, b string, w double")
    got = {r.country: (r.bloc, r.size) for r in gr.label_propagation(edges).collect()}
    assert got == {"a": ("a", 2), "b": ("a", 2), "c": ("c", 3), "d": ("c", 3), "e": ("c", 3)}


def test_clustering_separates_opposed_groups(spark):
    # Made-up groups: three countries always yes, three always no.
    rows = [(rid, c, c in "ABC", c not in "ABC", False) for rid in range(1, 60) for c in "ABCDEF"]
    got = {r.country: r.bloc for r in md.kmeans_blocs(spark.createDataFrame(rows, VOTE), k=2).collect()}
    assert got["A"] == got["B"] == got["C"] != got["D"] == got["E"] == got["F"]


def test_ideal_points_order_a_spectrum(spark):
    # Made-up spectrum: country k votes yes on resolution r when r mod 10 >= k.
    rows = [(rid, f"C{k}", rid % 10 >= k, rid % 10 < k, False) for rid in range(1, 201) for k in range(1, 10)]
    got = {r.country: r.position for r in md.ideal_points(spark.createDataFrame(rows, VOTE)).collect()}
    order = [c for c, _ in sorted(got.items(), key=lambda kv: kv[1])]
    assert order == [f"C{k}" for k in range(9, 0, -1)] or order == [f"C{k}" for k in range(1, 10)]
    assert abs(sum(got.values())) < 1e-6


def test_bloc_alignment_by_hand(spark):
    import datetime as dt
    from rollcall.operators.alliances import decisive_marks, resolution_years
    from rollcall.sources.tables import RESOLUTION
    # Made-up bloc of three; Z drifts away in the second year.
    rows, res = [], []
    for rid in range(1, 41):
        year = 2000 if rid <= 20 else 2001
        res.append((rid, "", None, str(rid), dt.date(year, 1, 1 + rid % 20)))
        rows += [(rid, "X", True, False, False), (rid, "Y", True, False, False),
                 (rid, "Z", year == 2000 or rid % 4 == 0, not (year == 2000 or rid % 4 == 0), False)]
    vote = spark.createDataFrame(rows, VOTE)
    blocs = spark.createDataFrame([("X", "X"), ("Y", "X"), ("Z", "X")], "country string, component string")
    got = {(r.country, r.year): (r.n_decisive, r.n_with) for r in gr.bloc_alignment(
        decisive_marks(vote), blocs, resolution_years(spark.createDataFrame(res, RESOLUTION))).collect()}
    assert got[("Z", 2000)] == (20, 20) and got[("Z", 2001)] == (20, 5)
    assert got[("X", 2001)] == (20, 20)


def test_alignment_job_runs_over_the_tables(spark, sf01):
    df = jobs.country_alignment_with_bloc(spark, sf01)
    assert df.columns == ["country", "component", "year", "n_decisive", "n_with", "share"]
    assert df.where("share < 0 or share > 1 or n_with > n_decisive").count() == 0


def test_vote_products_are_dot_products_of_vote_vectors(spark):
    """Made-up votes: B says both yes and no on 70, which counts as neither."""
    cast = {"A": {1: 1, 2: -1, 70: 1}, "B": {1: 1, 2: 1, 70: 0}, "C": {3: -1}}
    rows = [(r, c, v >= 0, v < 0, False) for c, marks in cast.items() for r, v in marks.items()] + [(70, "B", False, True, False)]
    vote = spark.createDataFrame(rows, VOTE)
    got = {(r.c1, r.c2): r.g for r in md.vote_products(decisive_masks(vote)).collect()}
    assert all(got.get((a, b), 0) == sum(v * cast[b].get(r, 0) for r, v in cast[a].items()) for a in cast for b in cast)
    blocs = md.kmeans_blocs(vote, 3).collect()
    assert sorted((r.country, r.distance) for r in blocs) == [("A", 0.0), ("B", 0.0), ("C", 0.0)]
