from itertools import combinations

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm.simhash import byte_triples, drop_near_duplicates, fingerprint, linked_pairs, near_duplicates


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, max_bits):
    """Fingerprint -> smallest fingerprint linked to it, comparing all pairs."""
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in combinations(prints, 2):
        if (a ^ b).bit_count() <= max_bits:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {p: find(p) for p in prints}


def test_any_four_byte_positions_contain_a_triple():
    triples = [set(t) for t in byte_triples()]
    assert len(triples) == 20
    assert all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 2**12 - 1), unique=True, max_size=60))
def test_links_connect_what_all_pairs_connect(prints):
    pairs = linked_pairs(np.array(prints, np.int64), 2)
    assert len(pairs) <= max(0, len(prints) - 1)
    assert all((a ^ b).bit_count() <= 2 for a, b in pairs)
    joined = components(prints, 2)
    groups = {p: {p} for p in prints}
    for a, b in pairs:
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    assert all(min(groups[p]) == joined[p] for p in prints)


def test_documents_match_brute_force(documents):
    rows = {r["doc_id"]: r["text"] for r in documents.collect()}
    prints = {k: slow_fingerprint(t) for k, t in rows.items()}
    root = components(sorted(set(prints.values())), 4)
    smallest = {}
    for k in sorted(prints):
        smallest.setdefault(root[prints[k]], k)
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"])
           for r in near_duplicates(documents).select("doc.doc_id", "fingerprint", "component_id").collect()}
    assert got == {k: (p, smallest[root[p]]) for k, p in prints.items()}
    assert len(set(smallest.values())) < len(rows)


def test_links_in_every_byte(spark):
    """Made-up texts would rarely differ by a few bits, so the index is tested on fingerprints themselves."""
    from rollcall.llm.simhash import fingerprint_links
    from rollcall.operators.graph import connected_components

    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 60, dtype=np.int64)
    prints = set(base.tolist())
    for p in base.tolist():
        for k in range(1, 7):
            flipped = p
            for bit in rng.choice(63, k, replace=False):
                flipped ^= 1 << int(bit)
            prints.add(flipped)
    links = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"))
    got = {r["node"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    want = components(sorted(prints), 4)
    assert {p: got.get(p, p) for p in prints} == want


def test_odd_rows(odd_documents, no_documents):
    assert fingerprint(None, 4) == fingerprint(b" \n", 4) == 0
    found = near_duplicates(odd_documents).select("doc.doc_id", "component_id", "fingerprint").collect()
    assert len(found) == odd_documents.count()
    assert {r["component_id"] for r in found if r["fingerprint"] == 0} == {3}
    kept = drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(1) == 1 and ids.count(2) == 0 and ids.count(3) == 1 and 4 not in ids
    assert drop_near_duplicates(no_documents).isEmpty()
