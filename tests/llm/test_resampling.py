import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

from rollcall.llm.resampling import ranked, resample, smallest_key


def brute_force(docs, target, percent=25, min_words=20):
    """(n_features, weight, score, rank) of every (id, text), straight from the definition."""
    def features(text):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
        return len(words), [crc32(r.encode()) % 10000 for r in runs]

    s = Counter(b for _, t in docs for b in features(t)[1])
    t = Counter(b for x in target for b in features(x)[1])
    n_s, n_t = s.total(), t.total()
    found = {}
    for i, text in docs:
        n_words, buckets = features(text)
        gains = [floor(1000 * log((t[b] + 1) * (n_s + 10000) / ((s[b] + 1) * (n_t + 10000)))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        found[i] = [len(buckets), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))), None, n_words]
    able = sorted((i for i in found if found[i][4] >= min_words), key=lambda i: (-found[i][2], i))
    for rank, i in enumerate(able[:percent * len(able) // 100], 1):
        found[i][3] = rank
    return {i: tuple(f[:4]) for i, f in found.items()}


def test_documents_match_brute_force(spark, documents):
    target = ["A question about rivers and towns, number 7?", "Which of these words are common", None]
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()]
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r["doc_id"]: tuple(r)[1:] for r in resample(documents, benchmark).select(
        "doc.doc_id", "n_features", "weight", "score", "rank").collect()}
    assert got == brute_force(rows, target)


def test_selection_and_ranks(spark):
    numbers = [(i * 7919) % 10007 for i in range(3000)]
    rows = spark.createDataFrame([(n,) for n in numbers], "key int").repartition(4)
    for k in (1, 2, 1500, 2999, 3000):
        at = smallest_key(rows, "key", k)
        assert rows.where(rows["key"] <= at).count() == k
    got = {r["key"]: r["rank"] for r in ranked(rows, "key").collect()}
    assert got == {n: i for i, n in enumerate(sorted(numbers), 1)}


def test_odd_rows(odd_documents, no_documents):
    benchmark = odd_documents.select("text")
    got = resample(odd_documents, benchmark, percent=60).collect()
    assert len(got) == odd_documents.count()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4][:6 * 60 // 100]
    assert {(r["n_features"], r["weight"]) for r in got if not (r["doc"]["text"] or "").strip()} == {(0, 0)}
    assert resample(no_documents, benchmark).isEmpty()
    assert {r["rank"] for r in resample(odd_documents, no_documents, min_words=10**6).collect()} == {None}
