"""The stages from raw documents to shards, one by one and together."""
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from rollcall.llm.common import staged
from rollcall.llm.mixing import mix_documents
from rollcall.llm.sharding import ordered_shards


def prose(seed, n=60):
    """Made-up words, different for every seed."""
    return " ".join(f"w{seed}x{i}" for i in range(n))


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    """A made-up benchmark."""
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, prose("item", 30))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def made_up(spark, rows):
    return spark.createDataFrame([(i, text, "en", "a.example", len(text)) for i, text in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")


def ids(df):
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


def test_quality_rules_drop_short_and_repetitive_texts(spark, folder):
    docs = made_up(spark, [(i, prose(i)) for i in range(20)] + [(20, "too short"), (21, "again and " * 100)])
    out = pipeline.quality_rules(spark, docs, folder)
    assert out.columns == docs.columns and ids(out) == list(range(20))


def test_one_of_each_group_of_copies_stays(spark, folder):
    docs = made_up(spark, [(i, prose(i // 3)) for i in range(30)])
    out = pipeline.near_duplicate_removal(spark, docs, folder)
    assert out.columns == docs.columns and ids(out) == list(range(0, 30, 3))


def test_documents_with_benchmark_text_go(spark, folder):
    docs = made_up(spark, [(1, prose(1)), (2, f"{prose(2)} {prose('item', 12)} {prose(3)}"), (3, f"{prose(4)} {prose('item', 9)}")])
    out = pipeline.benchmark_decontamination(spark, docs, folder)
    assert out.columns == docs.columns and ids(out) == [1, 3]


def test_mixed_documents_are_whole_and_in_training_order(spark, documents, folder):
    uses = [(p["position"], p["pass"], r["doc_id"]) for r in mix_documents(documents).select("doc.doc_id", "passes").collect() for p in r["passes"]]
    out = pipeline.source_mixing(spark, documents, folder)
    assert out.columns == documents.columns
    rows = out.collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(i for *_, i in uses)
    place = defaultdict(list)
    for position, _, i in uses:
        place[i].append(position)
    turn, seen = Counter(), []
    for r in rows:
        seen.append(sorted(place[r["doc_id"]])[turn[r["doc_id"]]])
        turn[r["doc_id"]] += 1
    assert seen == sorted(seen)
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    assert all(r["text"] == texts[r["doc_id"]] for r in rows)


def by_shard(df, shard, value):
    found = defaultdict(list)
    for r in df.select(F.col(shard).alias("s"), F.col(value).alias("v"), "doc_id").collect():
        found[r["s"]].append((r["v"], r["doc_id"]))
    return found


def test_shards_keep_the_order_of_the_table(spark):
    """Made-up rows whose ids say their order, each used twice, with columns named like the new ones."""
    docs = spark.range(2000, numPartitions=7).select(
        F.col("id").alias("doc_id"), F.lit("some words").alias("text"), F.lit("mine").alias("shard"), F.lit(1).alias("Position"))
    twice = docs.unionAll(docs)
    for given in (staged(twice, "ordered-input"), twice):
        out = staged(ordered_shards(given, max_bytes=2000), "ordered-shards")
        assert out.columns == ["doc_id", "text", "shard", "Position", "position_", "shard_", "shard_bytes"]
        shards = by_shard(out, "shard_", "position_")
        assert len(shards) > 20 and sum(map(len, shards.values())) == 4000
        assert all(s == sorted(s) for s in shards.values())
        order = [i for _, i in sorted(x for s in shards.values() for x in s)]
        assert order == [*range(2000)] * 2
        homes = defaultdict(set)
        for name, held in shards.items():
            for _, i in held:
                homes[i].add(name)
        assert sum(len(h) == 2 for h in homes.values()) > 1500


def test_all_stages_on_odd_and_no_rows(spark, odd_documents, no_documents, folder):
    for docs in (odd_documents, no_documents):
        for name, stage in pipeline.STAGES:
            docs = staged(stage(spark, docs, folder), "odd-stage")
        assert {"position", "shard_", "shard_bytes"} <= set(docs.columns)


def test_run_gives_clean_documents_in_training_order(spark, sf001):
    out = pipeline.run(spark, sf001)
    shards = by_shard(out, "shard", "position")
    assert shards and all(s == sorted(s) for s in shards.values())
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = out.collect()
    assert len(rows) == len({r["position"] for r in rows}) and all(r["text"] == texts[r["doc_id"]] for r in rows)
