import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from rollcall.llm.toxicity import label_model, score_toxicity

SCHEMA = "doc_id long, text string"


def made_up(n, seed=3):
    """Made-up texts; those labelled toxic hold an insult or several words of one made-up stem."""
    rng = np.random.default_rng(seed)
    docs, labels = [], []
    for i in range(n):
        words = [f"w{x:03d}ord" for x in rng.integers(0, 400, 60)]
        toxic = i % 8 == 0
        if toxic:
            bad = ["Idiot", "pathetic", "scum"] if i % 16 else [f"glorp{e}" for e in ("ish", "ed", "ing")]
            for w in bad:
                words[int(rng.integers(0, 60))] = w
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return docs, labels


def test_held_out_texts(spark):
    docs, labels = made_up(1200)
    scored = score_toxicity(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int"), F.col("doc_id") % 3 != 0)
    got = {r["doc_id"]: r["score"] for r in scored.select("doc.doc_id", "score").collect()}
    held = [(got[i], t) for i, t in labels if i % 3 == 0]
    assert sum((s >= 0.3) == bool(t) for s, t in held) >= 0.97 * len(held)


def test_label_model_finds_good_voters():
    """Without any label: two good voters, one that echoes the first, and one that fires at random."""
    rng = np.random.default_rng(1)
    truth = rng.random(5000) < 0.15
    good = [np.where(truth, rng.random(5000) < 0.8, rng.random(5000) < 0.01) for _ in range(3)]
    votes = np.array([*good, good[0], rng.random(5000) < 0.3]).T.astype(float)
    belief = label_model(votes, np.ones(5000), np.zeros((5000, 2)))
    assert ((belief > 0.5) == truth).mean() > 0.97


def test_odd_rows(spark, odd_documents, no_documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, None), (None, 1), (99, 1)], none.schema)
    for given in (none, labels):
        scores = [r["score"] for r in score_toxicity(odd_documents, given, F.lit(True)).collect()]
        assert len(scores) == odd_documents.count() and all(0 <= s <= 1 for s in scores)
    assert score_toxicity(no_documents, labels, F.lit(True)).isEmpty()


def test_examples_spread_as_they_grow(spark, monkeypatch):
    class Seen(Exception):
        pass

    def fit(self, examples):
        raise Seen(examples.rdd.getNumPartitions())

    monkeypatch.setattr(LogisticRegression, "fit", fit)
    docs, labels = made_up(300)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        with pytest.raises(Seen) as seen:
            score_toxicity(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int"), F.lit(True))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert seen.value.args[0] > 4
