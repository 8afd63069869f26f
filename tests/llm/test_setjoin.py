from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm.setjoin import link_documents, linked_sets


def shingles(text, length=5):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def classes(sets, percent=80):
    """Place of each set -> smallest place it is connected with, comparing all pairs."""
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(sets)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            i, j = sorted((find(i), find(j)))
            root[j] = i
    return [find(i) for i in range(len(sets))]


@settings(max_examples=150, deadline=None)
@given(st.sets(st.frozensets(st.integers(0, 40), min_size=1, max_size=60), min_size=1, max_size=30), st.sampled_from([50, 80, 100]))
def test_trees_connect_what_all_pairs_connect(sets, percent):
    sets = list(sets)
    pairs = linked_sets([np.array(sorted(s)) for s in sets], percent)
    assert all(100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) for a, b in pairs)
    joined = list(range(len(sets)))
    for a, b in pairs:
        joined = [min(joined[a], joined[b]) if j in (joined[a], joined[b]) else j for j in joined]
    assert joined == classes(sets, percent)


@settings(max_examples=100, deadline=None)
@given(st.sets(st.frozensets(st.integers(0, 30), min_size=1, max_size=31), min_size=2, max_size=15), st.integers(50, 100))
def test_beginnings_miss_no_link(sets, percent):
    sets = sorted(map(sorted, sets))
    begun = {tuple(s[:len(s) + -percent * len(s) // 100 + 1]): len(s) for s in sets}
    whole = [next(s for s in sets if tuple(s[:len(b)]) == b and len(s) == n) for b, n in begun.items()]
    pairs = linked_sets([np.array(b) for b in begun], percent, np.array(list(begun.values())))
    joined = list(range(len(begun)))
    for a, b in pairs:
        joined = [min(joined[a], joined[b]) if j in (joined[a], joined[b]) else j for j in joined]
    for i, c in enumerate(classes([set(s) for s in whole], percent)):
        assert joined[i] == joined[c]


def altered(n_texts):
    """Made-up texts: a long one with a few words changed here and there, so that some only link through others."""
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(n_texts):
        copy = list(words)
        for at in rng.integers(0, 150, rng.integers(0, 5)):
            copy[at] = f"x{rng.integers(0, 3)}"
        texts.append(" ".join(copy[:rng.integers(120, 151)]))
    return texts


def check(spark, texts, **options):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r["component_id"] for r in link_documents(df, **options).select("doc.doc_id", "component_id").collect()}
    assert [got[i] for i in range(len(texts))] == classes([shingles(t) for t in texts])


def test_large_meetings_are_split(spark):
    check(spark, altered(60), block_grams=1000)


def test_documents_match_brute_force(documents):
    rows = sorted((r["doc_id"], r["text"]) for r in documents.collect())
    sets = [shingles(t) for _, t in rows]
    want = {i: (len(s), rows[c][0]) for (i, _), s, c in zip(rows, sets, classes(sets))}
    got = {r["doc_id"]: tuple(r)[1:] for r in link_documents(documents).select("doc.doc_id", "n_shingles", "component_id").collect()}
    assert got == want
    assert len({c for _, c in want.values()}) < len(rows)


def test_odd_rows(odd_documents, no_documents):
    found = link_documents(odd_documents).select("doc.doc_id", "n_shingles", "component_id").collect()
    assert len(found) == odd_documents.count()
    assert {r["component_id"] for r in found if r["n_shingles"] == 0} == {3, 4, 7, None}
    assert {r["component_id"] for r in found if r["doc_id"] in (1, 2)} == {1}
    assert link_documents(no_documents).isEmpty()
