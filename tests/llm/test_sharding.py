from pyspark.sql import functions as F

from rollcall.llm.sharding import shard_documents


def check(docs, limit):
    rows = shard_documents(docs, max_bytes=limit).select("doc.*", F.struct("n_bytes", F.col("shard").alias("s"), "shard_bytes").alias("_p")).collect()
    shards = {}
    for r in rows:
        shards.setdefault(r["_p"]["s"], []).append(r["_p"])
    for name, held in shards.items():
        total = sum(p["n_bytes"] for p in held)
        assert {p["shard_bytes"] for p in held} == {total}
        assert total <= limit or len(held) == 1
    # Shards are disjoint prefixes, and no two sisters would have fitted together.
    names = {n.split("/")[0] for n in shards}
    assert not any(a != b and b.startswith(a) for a in names for b in names)
    size = lambda prefix: sum(p["n_bytes"] for n, held in shards.items() if n.startswith(prefix) for p in held)
    assert all(size(n[:-1]) > limit for n in names if n)
    plain = lambda df: sorted(map(repr, df))
    assert plain(r[:-1] for r in rows) == plain(tuple(r) for r in docs.collect())
    return shards


def test_every_shard_fits(documents):
    assert len(check(documents, 20_000)) > 10
    assert list(check(documents, 1 << 30)) == [""]


def test_long_documents_stand_alone(spark):
    docs = spark.createDataFrame([(i, "x" * (5000 if i % 10 == 0 else 10)) for i in range(300)], "doc_id long, text string")
    check(docs, 600)


def test_equal_rows_are_dealt_out(spark):
    docs = spark.createDataFrame([(1, "same")] * 500 + [(2, "other")] * 3, "doc_id long, text string")
    shards = check(docs, 100)
    assert sum(len(s) for n, s in shards.items() if "/" in n) == 500


def test_odd_rows(odd_documents, no_documents):
    check(odd_documents, 200)
    assert shard_documents(no_documents).isEmpty()
