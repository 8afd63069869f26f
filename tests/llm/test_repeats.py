from pyspark.sql import functions as F

from rollcall.llm.repeats import WINDOW, remove_repeats


def brute_force(rows):
    """doc_id -> (words, words left), checking every window against every earlier document."""
    first = {}
    for doc_id, text in rows:
        words = (text or "").split()
        for i in range(len(words) - WINDOW + 1):
            w = tuple(words[i:i + WINDOW])
            first[w] = min(first.get(w, doc_id), doc_id)
    out = {}
    for doc_id, text in rows:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            if first[tuple(words[i:i + WINDOW])] < doc_id:
                gone.update(range(i, i + WINDOW))
        out[doc_id] = (len(words), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def check(docs):
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    got = {r["doc_id"]: (r["n_words"], r["kept"]) for r in remove_repeats(docs).select("doc.doc_id", "n_words", "kept").collect()}
    assert got == brute_force(rows)
    return got


def test_documents_match_brute_force(documents):
    assert any(len(kept.split()) < n for n, kept in check(documents).values())


def test_repeats_of_every_length_and_alignment(spark):
    """Passages of 11 to 17 words, copied to places of every alignment in later and earlier documents."""
    rows, n = [], 0
    for length in range(11, 18):
        for shift in range(0, 14, 3):
            passage = [f"p{length}.{shift}.{i}" for i in range(length)]
            for before in (shift, 2 * shift + 1):
                rows.append((n, " ".join([f"u{n}.{i}" for i in range(before)] + passage + [f"v{n}.{i}" for i in range(9)])))
                n += 1
    check(spark.createDataFrame(rows[::-1], "doc_id long, text string"))


def test_odd_rows(odd_documents, no_documents):
    out = {(r["doc_id"], r["size"]): r for r in remove_repeats(odd_documents).select("doc.doc_id", "doc.size", "n_words", "n_removed", "kept").collect()}
    assert remove_repeats(odd_documents).count() == odd_documents.count()
    assert out[1, 5]["n_removed"] == 0 and out[2, 5]["n_removed"] == 60
    assert (out[None, 1]["n_removed"], out[None, 1]["kept"]) == (60, "more")
    assert out[4, 1]["n_words"] == out[None, None]["n_words"] == 0 and out[6, 0]["n_removed"] == 0
    assert remove_repeats(no_documents).isEmpty()
