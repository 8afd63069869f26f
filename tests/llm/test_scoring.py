import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollcall.llm.scoring import ByteTrie, byte_grams, gram_scores, score_documents


def tokens(text):
    return [*"".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split(), ""]


def test_base_score_and_held_out_gain(spark, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet")
    docs = {r["doc_id"]: r["text"] for r in documents.collect()}
    counts = Counter(t for k, text in docs.items() if k % 5 for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    better = 0.0
    for r in score_documents(documents, F.col("doc_id") % 5 != 0).select("doc.doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score").collect():
        mine = tokens(docs[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(mine), sum(t in counts for t in mine), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in mine))
        if r["doc_id"] % 5 == 0:
            better += r["score"] - r["base_score"]
    assert better > 0


def test_trie_is_a_distribution():
    grams = Counter(g for w in (b"banana", b"band", b"ban", b"cab") for g in byte_grams(w, 3))
    trie = ByteTrie(grams.items(), 3)
    for context in (b"   ", b"ban", b"xan", b"zzz", b"ana"):
        assert sum(10 ** trie[context + bytes([b])] for b in range(256)) == pytest.approx(1)


def test_odd_rows(odd_documents, no_documents):
    rows = score_documents(odd_documents, F.col("doc_id") < 5, kind="source").select("doc.doc_id", F.struct("n_tokens", "score").alias("s")).collect()
    assert len(rows) == odd_documents.count()
    assert {r["s"]["n_tokens"] for r in rows if r["doc_id"] in (3, 4, 7)} == {1} and {r["s"]["n_tokens"] for r in rows if r["doc_id"] == 2} == {61}
    assert all(math.isfinite(r["s"]["score"]) and r["s"]["score"] <= 0 for r in rows)
    assert all(math.isfinite(r["score"]) for r in score_documents(odd_documents, F.lit(False), kind=None).collect())
    assert score_documents(no_documents, F.lit(True), kind="source").isEmpty()


def test_long_unseen_words_cost_by_length(spark):
    docs = spark.createDataFrame([(0, "some plain words to learn from")] + [(n, "q" * n) for n in (1000, 2000)], "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in score_documents(docs, F.col("doc_id") == 0, kind=None).select("doc.doc_id", "score").collect()}
    assert got[1000] < -1000 and got[2000] == pytest.approx(2 * got[1000], rel=0.02)


def test_rare_kinds_share_a_model_and_its_weight(spark):
    rows = [(i, f"word{k} and other{k} words{i}", f"kind{k:02}") for i, k in enumerate([*range(7)] * 6 + [*range(7, 12)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    merged = docs.withColumn("kind", F.when(F.col("kind") >= "kind07", "rest").otherwise(F.col("kind")))
    one, other = ({r["doc_id"]: r["score"] for r in score_documents(d, F.lit(True), kind="kind").select("doc.doc_id", "score").collect()} for d in (docs, merged))
    assert one == pytest.approx(other)


@pytest.mark.parametrize("order", [1, 2, 5])
def test_contexts_worked_out_apart_equal_one_trie(spark, order):
    words = {b"banana": [2, 0], b"band": [1, 1], "bänder".encode(): [0, 3], b"cabana": [0, 0], b"": [4, 4]}
    spelled, grams = gram_scores(spark.createDataFrame([(bytearray(w), c) for w, c in words.items()], "word binary, c array<long>"), 2, order)
    got = {bytes(r["gram"]): (r["s0"], r["s1"]) for r in grams.collect()}
    assert spelled.count() == sum(len(w) + 1 for w in words) and got.keys() == {g for w in words for g in byte_grams(w, order)}
    for kind in range(2):
        trie = ByteTrie(Counter(g for w, c in words.items() if w and c[kind] for g in byte_grams(w, order)).items(), order)
        assert {g: s[kind] for g, s in got.items()} == pytest.approx({g: trie[g] for g in got})
