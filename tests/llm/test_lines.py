from time import monotonic

from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm.lines import aligned_lines, fixed_points, remove_shared_lines


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 15), max_size=14), st.lists(st.integers(0, 15), max_size=14))
def test_alignment_against_all_common_orders(a, b):
    points = fixed_points(a, b, set(range(0, 16, 2)))
    shared = [x for x in b if x % 2 == 0 and a.count(x) == b.count(x) == 1]
    places = [a.index(x) for x in shared]
    longest = [1] * len(places)
    for k in range(len(places)):
        longest[k] += max((longest[i] for i in range(k) if places[i] < places[k]), default=0)
    assert len(points) == max(longest, default=0)
    assert all(a[i] == b[j] for i, j in points) and points == sorted(points, key=lambda p: p[1]) == sorted(points)
    taken = aligned_lines(a, b, set(range(0, 16, 2)))
    assert taken == sorted(set(taken)) and {j for _, j in points} <= set(taken)
    rest = iter(a)
    assert all(b[j] in rest for j in taken)  # in the same order in a


def line(i):
    return f"this made up line has number {i}"


def test_blocks_leave_the_later_document(spark):
    shared = [line(i) for i in range(6)]
    docs = [(3, "\n".join([line(90), *shared[:4], "short", line(91)])), (1, "\n".join([line(80), *shared, "short"])),
            (7, "\n".join([line(5), "short", line(70), line(0)])), (9, "\n".join([line(60), "short", line(61)]))]
    got = {r["doc_id"]: (r["removed"], r["kept"]) for r in remove_shared_lines(spark.createDataFrame(docs, "doc_id long, text string")).select("doc.doc_id", "removed", "kept").collect()}
    assert got[1] == ([], docs[1][1]) and got[9] == ([], docs[3][1])
    assert got[3] == ([1, 2, 3, 4], "\n".join([line(90), "short", line(91)]))
    # Line 0 comes before line 5 in the first document, so one of them stays.
    assert got[7][0] in ([0, 1], [3])


def removed_lines(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r["doc_id"]: r["removed"] for r in remove_shared_lines(docs).select("doc.doc_id", "removed").collect()}


def test_repeated_and_moved_lines_find_a_later_partner(spark):
    twice = [line(i) for i in (100, 101, 100, 101)]
    passage, a, b = line(200), [line(i) for i in range(300, 303)], [line(i) for i in range(400, 403)]
    got = removed_lines(spark, ["\n".join(x) for x in (
        twice, twice, [passage, line(1), passage], [line(2), passage], [passage, line(3)], a + b, b + a, b + a)])
    assert got[0] == got[2] == got[5] == [] and got[1] == [0, 1, 2, 3]
    assert got[3] == [1] and got[4] == [0]
    assert got[6] in ([0, 1, 2], [3, 4, 5]) and got[7] == list(range(6))


def test_short_lines_lead_to_a_partner_together(spark):
    menu = ["Home", "News", "", "About us", "Contact", "Search"]
    got = removed_lines(spark, ["\n".join(x) for x in (
        menu, [line(1), *menu, line(2)], ["", "two", "words"], ["", "two", "words"], [line(3), "two", line(4)], ["今天天气很好"], [line(5), "今天天气很好"])])
    assert got == {0: [], 1: [1, 2, 3, 4, 5, 6], 2: [], 3: [0, 1, 2], 4: [], 5: [], 6: [1]}


def test_very_long_copies_take_time_in_proportion(spark):
    """80,000 made-up lines; a search of all removed lines for each of them takes over a minute."""
    text = "\n".join(map(line, range(80_000)))
    docs = spark.createDataFrame([(1, text), (2, f"{line(-1)}\n{text}\nend")], "doc_id long, text string")
    started = monotonic()
    got = {r["doc_id"]: r["kept"] for r in remove_shared_lines(docs).select("doc.doc_id", "kept").collect()}
    assert got == {1: text, 2: f"{line(-1)}\nend"} and monotonic() - started < 40


def test_documents_lose_only_lines_seen_before(documents):
    rows = {r["doc_id"]: r["text"].split("\n") for r in documents.collect()}
    found = remove_shared_lines(documents).select("doc.doc_id", "n_lines", "removed", "kept").collect()
    assert len(found) == len(rows) and any(r["removed"] for r in found)
    first = {}
    for k in sorted(rows):
        for x in rows[k]:
            first.setdefault(x, k)
    for r in found:
        lines = rows[r["doc_id"]]
        assert r["n_lines"] == len(lines) and all(first[lines[i]] < r["doc_id"] for i in r["removed"])
        assert r["kept"] == "\n".join(x for i, x in enumerate(lines) if i not in r["removed"])


def test_odd_rows(odd_documents, no_documents):
    out = remove_shared_lines(odd_documents).select("doc.doc_id", "doc.text", "kept").collect()
    assert len(out) == odd_documents.count()
    assert sorted(r["kept"] for r in out if r["doc_id"] == 2) == ["", ""]
    assert {r["kept"] for r in out if r["text"] is None} == {""}
    assert all(r["kept"] == r["text"] for r in out if r["doc_id"] in (1, 3, 5, 7, 8))
    assert remove_shared_lines(no_documents).isEmpty()
