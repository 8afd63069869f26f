import re

from rollcall.llm.decontaminate import find_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items):
    windows = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(item)
    lengths = {len(w) for w in windows}
    out = {}
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for i in range(len(words)):
            for n in lengths:
                if (w := tuple(words[i:i + n])) in windows and len(w) == n:
                    hit.update(range(i, i + n))
                    found |= windows[w]
        out[doc_id] = (len(words), len(hit), sorted(found))
    return out


def found(docs, benchmark):
    rows = find_benchmark_text(docs, benchmark).select("doc.doc_id", "n_words", "n_hit", "matches.item").collect()
    return {r["doc_id"]: (r["n_words"], r["n_hit"], sorted(set(r["item"]))) for r in rows}


def test_documents_match_brute_force(spark, documents):
    """Items are passages of the documents themselves, some too short for a window, some shared or repeated."""
    texts = [(r["doc_id"], r["text"]) for r in documents.collect()]
    items = [(str(k), " ".join(t.split()[k % 7:k % 7 + 4 + k % 30])) for k, t in texts[::9]]
    items += [("short", "the and"), ("none", "-- ??"), ("null", None), ("again", items[2][1]), ("loop", "la la la la la la la la la la la la")]
    texts += [(10**6, "x " + "La, la " * 40 + "end"), (10**6 + 1, None), (10**6 + 2, "THE... AND")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert found(docs, spark.createDataFrame(items, "item_id string, text string")) == brute_force(texts, items)


def test_longest_matches_have_their_places(spark):
    item = [f"w{i}" for i in range(30)]
    text = " ".join(["a", "b", *item[3:25], "c", *item[:9], "d", *item[20:30]])
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = find_benchmark_text(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).first()
    assert [tuple(m) for m in row["matches"]] == [("7", 2, 22), ("7", 35, 10)]


def test_several_blocks_give_the_same(spark, documents, monkeypatch):
    from rollcall.llm import decontaminate
    items = spark.createDataFrame([(r["doc_id"], " ".join((r["text"] or "").split()[:15])) for r in documents.limit(20).collect()], "item_id long, text string")
    whole = found(documents, items)
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 700)
    assert found(documents, items) == whole


def test_odd_rows(spark, odd_documents, no_documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert {r[1] for r in found(odd_documents, none).values()} == {0}
    item = spark.createDataFrame([(None, "one"), (1, ""), (2, None)], "item_id long, text string")
    assert found(odd_documents, item)[5] == (1, 1, [""])
    assert find_benchmark_text(no_documents, item).isEmpty()
