"""Toxicity scores by weak supervision.

Many simple voters look at each text: lists of insulting words, word stems that
labelled toxic texts use far more often than others, and patterns.  A generative model of
their votes estimates how accurate each voter is and which ones merely echo each
other, and gives every pattern of votes a probability of being toxic.  A linear
classifier on the words, stems and patterns themselves is trained on these
probabilities, and on the label itself where there is one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import staged

#: Insulting words by kind, one voter each.
LEXICONS = {
    "stupidity": "stupid idiot idiots idiotic moron morons moronic dumb imbecile fools cretin dimwit halfwit brainless",
    "contempt": "pathetic loser losers worthless useless clown clowns failure coward nobody laughable",
    "disgust": "disgusting scum trash garbage filth filthy vermin vile repulsive revolting parasite",
    "abuse": "bastard bitch asshole fuck fucking shit bullshit slut whore prick cunt",
    "threats": "kill murder strangle",
}
#: Labelled rows that stems are learned from, at most; the rows with the smallest hashes are taken.
LABELLED_ROWS = 20_000
#: Learned stems, at most, and the voters they are dealt out to.
STEMS = 36
STEM_VOTERS = 6
#: A stem is the first 4 to 8 bytes of a word; what counts is whether a text has it once, twice or three times.
STEM_BYTES = range(4, 9)
TIMES = (1, 2, 3)
#: A telling stem is in this share of toxic texts at least, and so many times more often than in others.
LEAST_SHARE = 0.03
LEAST_RATIO = 8.0

_LETTERS = bytes(c if c >= 0x80 or chr(c).isalpha() else 32 for c in range(256))
_SHOUT = re.compile(rb"[A-Z]{3,}[!?]{2,}")
_ADDRESS = re.compile(rb"(?i)\b(?:you|your|you're|u)\b[^.!?\n]{0,40}[!]{2,}")
PATTERNS = {"shouting": _SHOUT, "address": _ADDRESS}


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().translate(_LETTERS).split()


def learn_stems(docs: DataFrame, labels: DataFrame, text: str, doc_id: str) -> list[tuple[bytes, int]]:
    """Stems typical of toxic texts among the labelled rows and how often they tell most, the most telling first."""
    labels = labels.where(F.col(doc_id).isNotNull() & F.col("toxic").isNotNull()).select(F.col(doc_id).alias("labelled"), "toxic")
    bounded = F.broadcast(labels.orderBy(F.xxhash64("labelled"), "toxic").limit(LABELLED_ROWS))
    rows = docs.join(bounded, F.col(doc_id) == F.col("labelled")).select((F.col("toxic") > 0).alias("toxic"), F.col(text).cast("binary").alias("body"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[bool, Counter] = {True: Counter(), False: Counter()}
            for toxic, body in zip(batch["toxic"].to_pylist(), batch["body"]):
                stems = Counter(w[:k] for w in words_of(body.as_py()) for k in STEM_BYTES if len(w) >= k)
                seen[toxic].update((s, t) for s, n in stems.items() for t in TIMES if n >= t)
                seen[toxic][b"", 0] += 1
            keys = list(seen[True].keys() | seen[False].keys())
            yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in keys], pa.binary()), pa.array([t for _, t in keys], pa.int32()),
                                              *(pa.array([seen[x][k] for k in keys], pa.int64()) for x in (True, False))], ["stem", "times", "bad", "good"])

    counts = staged(rows.mapInArrow(count, "stem binary, times int, bad long, good long").groupBy("stem", "times").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")), "labelled-stems")
    texts = counts.where("times = 0").first()
    if not texts or not texts["bad"]:
        return []
    ratio = (F.col("bad") + 0.5) / (texts["bad"] + 1) / ((F.col("good") + 0.5) / (texts["good"] + 1))
    telling = counts.where((F.col("times") > 0) & (F.col("bad") >= max(3, LEAST_SHARE * texts["bad"])) & (ratio >= LEAST_RATIO))
    chosen: list[tuple[bytes, int]] = []
    for r in telling.orderBy(F.desc(F.col("bad") * F.log(ratio)), "stem", "times").limit(100 * STEMS).collect():
        stem = bytes(r["stem"])
        if len(chosen) < STEMS and not any(stem.startswith(s) or s.startswith(stem) for s, _ in chosen):
            chosen.append((stem, r["times"]))
    return chosen


def label_model(votes: np.ndarray, counts: np.ndarray, known: np.ndarray, prior: float = 0.1, rounds: int = 50) -> np.ndarray:
    """Probability of being toxic for each distinct row of 0/1 ``votes``, seen ``counts`` times.

    Expectation maximisation over how often each voter fires on toxic and on other
    texts.  ``known`` has the labelled (other, toxic) texts of each row, which stay as
    labelled.  At first a text counts as the more toxic the more and the rarer the voters
    that fire on it.  Voters that fire together more than their accuracy explains share their weight.
    """
    free = np.maximum(counts - known.sum(axis=1), 0)
    rarity = votes @ -np.log((counts @ votes + 0.5) / (counts.sum() + 1))
    belief = 0.98 * rarity / max(rarity.max(), 1e-9) + 0.01
    share, weight = prior, np.ones(votes.shape[1])
    for _ in range(rounds):
        toxic, other = known[:, 1] + free * belief, known[:, 0] + free * (1 - belief)
        share = (toxic.sum() + 1) / (toxic.sum() + other.sum() + 10)
        fires = (toxic @ votes + 0.5) / (toxic.sum() + 2), (other @ votes + 0.01) / (other.sum() + 2)
        echo = np.zeros((votes.shape[1],) * 2)
        for mass, rate in ((toxic, fires[0]), (other, fires[1])):
            apart = votes - rate
            spread = np.sqrt((mass @ apart**2) + 1e-9)
            echo += mass.sum() * np.clip((apart * mass[:, None]).T @ apart / np.outer(spread, spread), 0, 1)
        echo /= max(toxic.sum() + other.sum(), 1e-9)
        np.fill_diagonal(echo, 1)
        weight = 1 / np.where(echo > 0.3, echo, 0).sum(axis=1).clip(1)
        odds = np.log(share / (1 - share)) + votes @ (weight * np.log(fires[0] / fires[1])) + (1 - votes) @ (
            weight * np.log((1 - fires[0]) / (1 - fires[1])))
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def score_toxicity(docs: DataFrame, labels: DataFrame, train: Column, text: str = "text", doc_id: str = "doc_id",
                   keep: list[str] | None = None) -> DataFrame:
    """``doc`` and ``score`` in [0, 1] for every row of ``docs``.

    ``labels`` (doc_id, toxic) are used where ``train``, an expression of the id, holds.
    Scores depend on the text alone; null and empty texts get that of a text with no
    telling word.  Without labels the voters' agreement alone trains the classifier.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    labels = labels.where(train).groupBy(doc_id).agg(F.max("toxic").alias("toxic"))
    stems = learn_stems(docs, labels, text, doc_id)
    lexicons = [[w.encode() for w in v.split()] for v in LEXICONS.values()]
    words = {w: i for i, w in enumerate(sorted({w for v in lexicons for w in v}))}
    # Features: each word; each stem once, twice, three times; all stems together as often; each pattern.
    first_stem = len(words)
    first_total = first_stem + len(stems) * len(TIMES)
    first_pattern = first_total + len(TIMES)
    size = first_pattern + len(PATTERNS)
    by_head: dict[bytes, list[tuple[int, bytes]]] = {}
    for i, (stem, _) in enumerate(stems):
        by_head.setdefault(stem[:STEM_BYTES[0]], []).append((i, stem))

    def found_in(body: bytes) -> list[int]:
        used = words_of(body)
        found = {words[w] for w in words.keys() & set(used)}
        times = Counter(i for w in used if w[:STEM_BYTES[0]] in by_head for i, s in by_head[w[:STEM_BYTES[0]]] if w.startswith(s))
        found.update(first_stem + i * len(TIMES) + k for i, n in times.items() for k, t in enumerate(TIMES) if n >= t)
        found.update(first_total + k for k, t in enumerate(TIMES) if times.total() >= t)
        found.update(first_pattern + i for i, p in enumerate(PATTERNS.values()) if p.search(body))
        return sorted(found)

    @F.arrow_udf("array<int>")
    def features(bodies: pa.Array) -> pa.Array:
        return pa.array([found_in(b.as_py() or b"") for b in bodies], pa.list_(pa.int32()))

    columns = docs.columns if keep is None else keep
    rows = staged(docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), F.col(doc_id).alias("id"),
                              features(F.col(text).cast("binary")).alias("found")), "toxic-features")
    told = [first_stem + i * len(TIMES) + TIMES.index(t) for i, (_, t) in enumerate(stems)]
    members = [[words[w] for w in v] for v in lexicons] + [told[i::STEM_VOTERS] for i in range(STEM_VOTERS)]
    members += [[first_pattern - 1]] + [[first_pattern + i] for i in range(len(PATTERNS))]
    fires = F.concat(*[F.when(F.arrays_overlap("found", F.array(*[F.lit(i) for i in m])), "1").otherwise("0") if m else F.lit("0") for m in members])
    known = labels.select(F.col(doc_id).alias("labelled"), (F.col("toxic") > 0).cast("int").alias("toxic"))
    kinds = staged(rows.join(known, F.col("id") == F.col("labelled"), "left").groupBy("found", fires.alias("votes")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("bad"), F.count("toxic").alias("seen")), "vote-patterns")
    # At most 2^14 patterns of votes exist, however many texts there are.
    summed = kinds.groupBy("votes").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.sum("seen").alias("seen")).orderBy("votes").collect()
    if not summed:
        return rows.select("doc", F.lit(0.0).alias("score"))
    votes = np.array([[int(v) for v in r["votes"]] for r in summed], float)
    belief = label_model(votes, np.array([r["n"] for r in summed], float), np.array([(r["seen"] - r["bad"], r["bad"]) for r in summed], float))
    posterior = docs.sparkSession.createDataFrame([(r["votes"], float(b)) for r, b in zip(summed, belief)], "votes string, toxic double")
    inputs = F.array(*[F.array_contains("found", i).cast("double") for i in range(size)])
    free = F.greatest(F.col("n") - F.col("seen"), F.lit(0))
    examples = kinds.join(posterior, "votes").select(array_to_vector(inputs).alias("features"), F.inline(F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("bad") + free * F.col("toxic")).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("seen") - F.col("bad") + free * (1 - F.col("toxic"))).alias("weight")))))
    model = LogisticRegression(weightCol="weight", regParam=1e-4, standardization=False, maxIter=50).fit(staged(examples.where("weight > 0"), "toxic-examples"))
    weights = F.array(*[F.lit(float(w)) for w in model.coefficients.toArray()])
    total = F.aggregate("found", F.lit(float(model.intercept)), lambda a, i: a + F.get(weights, i))
    return rows.select("doc", (1 / (1 + F.exp(-total))).alias("score"))
