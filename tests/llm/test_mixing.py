from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rollcall.llm.mixing import mix_documents, moment, training_stream


def targets(sizes, weights=(3, 1, 2)):
    """Shares by weight; what is over twice a source goes to the others, again and again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, open_, out = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not over:
            return out | share
        for s in over:
            out[s] = 2 * sizes[s]
            left -= out[s]
        open_ -= over
    return out


def check(docs):
    mixed = mix_documents(docs).select("doc.doc_id", "doc.source", F.struct("size", "source_size", "target", "taken").alias("m")).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in mixed:
        sizes[r["source"]] += r["m"]["size"]
        taken[r["source"]] += r["m"]["taken"]
        target[r["source"]] = r["m"]["target"]
        assert 0 <= r["m"]["taken"] <= 2 * r["m"]["size"]
    assert {r["source"]: r["m"]["source_size"] for r in mixed} == dict(sizes)
    want = targets(dict(sizes))
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    assert sorted(map(repr, mixed)) == sorted(map(repr, mix_documents(docs.repartition(5)).select("doc.doc_id", "doc.source", F.struct("size", "source_size", "target", "taken").alias("m")).collect()))
    return mixed


def test_documents_meet_their_targets(documents):
    assert len(check(documents)) == documents.count()


def test_odd_rows(odd_documents, no_documents):
    check(odd_documents)
    assert mix_documents(no_documents).isEmpty()
    assert training_stream(mix_documents(no_documents)).isEmpty()


def test_stream_follows_the_schedule(spark):
    """A source whose rate rises from nothing has a quarter of its words in the first half of training."""
    docs = spark.createDataFrame([(i, f"w{i} x y z", "ab"[i % 2]) for i in range(2000)], "doc_id long, text string, source string")
    uses = mix_documents(docs, weights=(1.0,), schedules=((0.0, 2.0), (1.0, 1.0)), share=1.0).select("doc.source", F.inline("passes"))
    early = {r["source"]: r["w"] for r in uses.where("position < 0.5").groupBy("source").agg(F.sum("words").alias("w")).collect()}
    assert early == pytest.approx({"a": 1000, "b": 2000}, abs=8)
    stream = training_stream(mix_documents(docs, weights=(3.0, 1.0)))
    assert stream.columns == docs.columns
    words = {r["source"]: r["n"] for r in stream.groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    assert words == {"a": 8000, "b": 4000}


def test_moment_inverts_the_integral(spark):
    for a, b in ((0.5, 1.5), (1.5, 0.5), (1.0, 1.0), (0.0, 2.0), (2.0, 0.0)):
        for t in (0.0, 0.1, 0.5, 0.9, 1.0):
            used = a * t + (b - a) * t * t / 2
            assert spark.range(1).select(moment(F.lit(used), F.lit(a), F.lit(b))).first()[0] == pytest.approx(t, abs=1e-6)
