"""Close names, retabled resolutions and dissenting coalitions, compared with plain Python."""
import random
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rollcall.operators.coalitions import dissent_coalitions, dissent_masks
from rollcall.operators.resemblance import close_names, likely_pairs, misspelled_countries, retabled_resolutions
from rollcall.plans.common import tables


def one_error(a, b):
    """All that a single typing error makes of the longer name, tried out."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        wrong = [i for i in range(len(a)) if a[i] != b[i]]
        return len(wrong) == 1 or (len(wrong) == 2 and wrong[1] == wrong[0] + 1 and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]])
    return any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def test_close_names_are_those_one_error_apart(spark):
    """Made-up names, among them all short words over two letters."""
    words = [""] + ["".join("aé"[n >> i & 1] for i in range(k)) for k in range(1, 6) for n in range(1 << k)]
    words += ["aland", "alnad", "aladn", "áland", "land", "😀land", "a land", "alaand"]
    got = {tuple(r) for r in close_names(spark.createDataFrame([(w,) for w in words], "name string")).collect()}
    assert got == {(a, b) for a, b in combinations(sorted(words), 2) if one_error(a, b)}


def misspelled_by_hand(rows):
    count, seen = Counter(), defaultdict(set)
    for r in rows:
        if r.country is not None:
            name = " ".join(r.country.split()).lower()
            count[name] += 1
            seen[name].add(r.resolution_id)
    found = set()
    for a, b in combinations(sorted(count), 2):
        if one_error(a, b) and not (seen[a] & seen[b]) - {None}:
            wrong, right = (a, b) if count[a] < count[b] else (b, a)
            found.add((wrong, right, count[wrong], count[right]))
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_misspelled_countries(spark, folder, request):
    """Votes on every tenth resolution lose the second letter of the country: made-up errors."""
    (vote,) = tables(spark, request.getfixturevalue(folder), "vote")
    wrong = vote.withColumn("country", F.when(F.col("resolution_id") % 10 == 3, F.expr("concat(left(country, 1), substr(country, 3))")).otherwise(F.col("country")))
    want = misspelled_by_hand(wrong.collect())
    assert {tuple(r) for r in misspelled_countries(wrong).collect()} == want and want


def retabled_by_hand(rows):
    titles, days = defaultdict(list), defaultdict(list)
    for r in rows:
        if r.resolution_name is not None:
            titles[r.resolution_name] += [r.title] * (r.title is not None)
            days[r.resolution_name] += [r.vote_date] * (r.vote_date is not None)
    sets = {}
    for name in titles:
        if titles[name] and days[name]:
            words = re.findall(r"[^\W_]+", min(titles[name]).lower())
            if len(words) > 1:
                sets[name] = set(zip(words, words[1:])), min(days[name])
    found = {}
    for a, b in combinations(sets, 2):
        (x, day), (y, other) = sets[a], sets[b]
        if day != other and 5 * len(x & y) >= 4 * len(x | y):
            found[(a, b) if day < other else (b, a)] = len(x & y) / len(x | y)
    return found


def test_retabled_resolutions(spark, sf01, odd):
    """Stored resolutions beside copies with made-up changes."""
    for root in (sf01, odd):
        (resolution,) = tables(spark, root, "resolution")
        again = resolution.withColumns({"resolution_name": F.concat("resolution_name", F.lit("-2")), "vote_date": F.date_add("vote_date", 40),
                                        "title": F.concat(F.upper("title"), F.lit(" once more"))})
        both = resolution.unionByName(again).unionByName(again)
        want = retabled_by_hand(both.collect())
        rows = retabled_resolutions(both).collect()
        assert {(r[0], r[1]): r[2] for r in rows} == want and len(rows) == len(want) > 10


def test_threshold_is_met_exactly(spark):
    """Made-up titles: four of five and 28 of 35 word pairs in common are enough, three of four are not."""
    w = [f"w{i}" for i in range(40)]
    made = [("a", w[:6], 1), ("b", w[:5], 2), ("c", w[10:15], 1), ("d", w[10:14], 2), ("e", w[:36][::-1], 1), ("f", w[:36][::-1][:29], 2), ("g", ["x"], 1), ("h", ["x"], 2)]
    rows = [(n, " ".join(t), date(2000, 1, d)) for n, t, d in made]
    got = {tuple(r) for r in retabled_resolutions(spark.createDataFrame(rows, "resolution_name string, title string, vote_date date")).collect()}
    assert got == {("a", "b", 0.8), ("e", "f", 0.8)}


def test_titles_of_few_words_seldom_meet(spark):
    """Made-up sets out of 60 items, each with a copy that lacks one item: hardly any others are compared."""
    draw = random.Random(3)
    sets = [(i, sorted(draw.sample(range(60), 12))) for i in range(400)]
    sets += [(i + 1000, items[1:]) for i, items in sets]
    met = {tuple(r) for r in likely_pairs(spark.createDataFrame(sets, "id long, items array<int>").withColumn("n", F.size("items")), 0.8).collect()}
    alike = {(a, b) for (a, x), (b, y) in combinations(sets, 2) if 5 * len(set(x) & set(y)) >= 4 * len(set(x) | set(y))}
    assert alike <= met and len(met) < 2 * len(alike)


def coalitions_by_hand(rows, least):
    marks = defaultdict(set)
    for r in rows:
        if r.resolution_id is not None and (r.yes or r.no):
            marks[r.resolution_id].add((r.country, bool(r.yes)))
    carried = [{c for c, yes in m if not yes and c is not None} for m in marks.values() if 2 * sum(yes for _, yes in m) > len(m)]
    needed = max(least, 0.05 * len(carried))
    level = {frozenset([c]) for s in carried for c in s}
    frequent = {}
    while level:
        counts = {s: sum(s <= x for x in carried) for s in level}
        kept = {s: n for s, n in counts.items() if n >= needed}
        frequent |= kept
        single = {c for s in kept for c in s}
        level = {s | {c} for s in kept for c in single - s}
    return {(tuple(sorted(s)), n, n / len(carried)) for s, n in frequent.items()
            if len(s) >= 3 and not any(s < t for t in frequent if len(t) == len(s) + 1)}


def test_dissent_coalitions(spark):
    """Made-up votes: two overlapping groups dissent, and a mark may repeat or contradict another."""
    countries, votes = "ABCDEFGHIJKLMNOP", []
    for i in range(60):
        no = set("ABCD") if i % 3 == 0 else set("CDE") if i % 3 == 1 else {countries[i % 16]}
        votes += [(i, c, c not in no, c in no, False) for c in countries] + [(i, "P", False, False, True), (i, None, False, True, None)]
    votes += votes[:40] + [(0, "E", False, True, None), (None, "A", False, True, None)] + [(99, c, False, True, None) for c in "ABCFG"]
    vote = spark.createDataFrame(votes, "resolution_id long, country string, yes boolean, no boolean, absent boolean")
    want = coalitions_by_hand(vote.collect(), 10)
    got = [(tuple(r.countries), r.n_resolutions, r.share) for r in dissent_coalitions(vote).collect()]
    assert set(got) == want and len(got) == len(want) == 2
    assert dissent_coalitions(vote.limit(0)).isEmpty()


def test_dissent_coalitions_of_stored_votes(spark, sf001):
    (vote,) = tables(spark, sf001, "vote")
    got = {(tuple(r.countries), r.n_resolutions, r.share) for r in dissent_coalitions(vote, min_resolutions=6).collect()}
    assert got == coalitions_by_hand(vote.collect(), 6) and got


def test_dissent_is_counted_on_bitmaps(spark):
    """Made-up votes on ids that lie far apart: a country has one row for 64 resolutions, and all ranges of ids add up."""
    ids = [first + i for first in (0, 70_000, 900_000_000) for i in range(8)]
    votes = [(i, c, c not in "ABC", c in "ABC", False) for i in ids for c in "ABCDEFGH"]
    vote = spark.createDataFrame(votes, "resolution_id long, country string, yes boolean, no boolean, absent boolean")
    carried, dissent = dissent_masks(vote)
    assert carried.count() == 3 and dissent.count() == 9
    assert [tuple(r) for r in dissent_coalitions(vote).collect()] == [(["A", "B", "C"], 24, 1.0)]
