"""Scoring texts by prediction by partial matching, trained on the corpus.

The longest context of a word is the whole word: if it was seen, it has its count
less a half.  What that leaves over escapes to a trie of byte contexts, which
predicts the word byte by byte from the bytes before it.  A context that lacks the
next byte escapes to the next shorter one, where bytes it did offer are excluded.
Contexts end at the word's start, so the order of words makes no difference.

Texts of different kinds (languages, say) get a model each, and a text's probability
is the average over the models, weighted by how common each kind is.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import row_key, staged

#: Bytes of context.
ORDER = 5
#: Contexts that end in the same so many bytes are worked out together; counts after shorter contexts go to every task.
ENDING = 2
HASH_SEED = 42
#: Kinds with a model of their own, the most frequent ones; all others share one more.
KINDS = 7
DISCOUNT = 0.5
#: Stands before a word as context and after it as its last symbol; it never occurs within one.
EDGE = b" "
#: The token at the end of each text.
END = b""


def byte_grams(word: bytes, order: int) -> Iterator[bytes]:
    """Each byte of the word, then the edge, with the ``order`` bytes before it."""
    padded = EDGE * order + word + EDGE
    return (padded[i:i + order + 1] for i in range(len(word) + 1))


class ByteTrie(dict):
    """log10 of the probability of a gram's last byte after those before it.

    Built from the counts of the longest grams, which give those of all shorter
    contexts.  Probabilities are worked out when first asked for.
    """

    def __init__(self, grams: Iterable[tuple[bytes, int]], order: int) -> None:
        super().__init__()
        self.order = order
        self.after: dict[bytes, dict[int, int]] = defaultdict(dict)
        for gram, n in grams:
            for i in range(order + 1):
                after = self.after[gram[i:-1]]
                after[gram[-1]] = after.get(gram[-1], 0) + n

    def __missing__(self, gram: bytes) -> float:
        self[gram] = value = self._log10(gram)
        return value

    def _log10(self, gram: bytes) -> float:
        p, excluded, symbol = 1.0, frozenset(), gram[-1]
        for i in range(len(gram)):
            after = self.after.get(gram[i:-1])
            if not after:
                continue
            open_ = {s: n for s, n in after.items() if s not in excluded} if excluded else after
            total = sum(open_.values())
            if not total:
                continue
            if symbol in open_:
                return math.log10(p * (open_[symbol] - DISCOUNT) / total)
            p *= DISCOUNT * len(open_) / total
            excluded = excluded | open_.keys()
        return math.log10(p / (256 - len(excluded)))


class ShortContexts:
    """What follows the contexts of up to ``order`` bytes, for each kind; sent as counts and built where first used."""

    def __init__(self, grams: list[list[tuple[bytes, int]]], order: int) -> None:
        self.grams, self.order = grams, order

    @cached_property
    def after(self) -> list[dict[bytes, dict[int, int]]]:
        return [ByteTrie(g, self.order).after for g in self.grams]


def gram_scores(words: DataFrame, kinds: int, order: int) -> tuple[DataFrame, DataFrame]:
    """(h, gram) for each byte of each word, then (gram, s) with log10 of its last byte's probability for each kind.

    ``words`` has (word, c), how often each kind has the word; every distinct word of a
    kind trains its model once.  All contexts of a byte end in the same bytes, so each
    group of contexts with the same ending has a trie of its own.
    """
    edge = F.lit(EDGE)
    padded = F.concat(*[edge] * order, "word", edge)
    each = F.transform(F.sequence(F.lit(1), F.octet_length("word") + 1), lambda i: F.substring(padded, i, F.lit(order + 1)))
    spelled = words.select(F.xxhash64("word").alias("h"), F.explode(each).alias("gram"))
    learned = [((F.col("c")[k] > 0) & (F.octet_length("word") > 0)).cast("long").alias(f"n{k}") for k in range(kinds)]
    counts = [F.sum(f"n{k}").alias(f"n{k}") for k in range(kinds)]
    grams = staged(words.select(*learned, F.explode(each).alias("gram")).groupBy("gram").agg(*counts), "byte-contexts")
    # One row for each string of so many bytes at most, however many texts there are.
    short = grams.groupBy(F.substring("gram", max(order + 2 - ENDING, 1), ENDING).alias("gram")).agg(*counts).toArrow().to_pydict()
    low = [[(g, n) for g, n in zip(short["gram"], short[f"n{k}"]) if n] for k in range(kinds)]
    shorter = words.sparkSession.sparkContext.broadcast(ShortContexts(low, min(order, ENDING - 1)))

    def score(group: pa.Table) -> pa.Table:
        listed = group["gram"].to_pylist()
        scores = []
        for k in range(kinds):
            trie = ByteTrie(((g, n) for g, n in zip(listed, group[f"n{k}"].to_pylist()) if n), order)
            trie.after.update(shorter.value.after[k])
            scores.append(pa.array([trie[g] for g in listed], pa.float64()))
        return pa.table([group["gram"], *scores], ["gram", *[f"s{k}" for k in range(kinds)]])

    ending = F.substring("gram", max(order + 1 - ENDING, 1), min(order, ENDING))
    return spelled, grams.groupBy(ending.alias("ending")).applyInArrow(score, "gram binary, " + ", ".join(f"s{k} double" for k in range(kinds)))


def score_documents(docs: DataFrame, train: Column, text: str = "text", doc_id: str = "doc_id", kind: str | None = "lang",
                    keep: list[str] | None = None, order: int = ORDER) -> DataFrame:
    """``doc``, n_tokens, n_known, train_tokens, base_score and score for every row of ``docs``.

    The model learns from the rows where ``train`` holds; ``kind`` names a column that
    sorts them into models and is not looked at when a text is scored.  Tokens are the
    words, with A-Z lower-cased, and one end for each text; null is an empty text.
    ``score`` is the model's log10 probability of the text, ``base_score`` that of
    single words with 0.1 added to each count; ``n_known`` counts tokens seen in training.
    """
    columns = docs.columns if keep is None else keep
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), row_key(doc_id, text).alias("key"),
                       F.coalesce(train, F.lit(False)).alias("train"), F.col(text).cast("binary").alias("body"),
                       (F.col(kind).cast("string") if kind else F.lit(None).cast("string")).alias("kind"))
    trained = rows.where("train")
    shares = trained.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "kind").limit(KINDS).collect()
    named = {r["kind"]: i for i, r in enumerate(shares)}
    texts = [r["n"] for r in shares]
    others = trained.count() - sum(texts)
    texts = texts + [others] if others or not texts else texts
    kinds = len(texts)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trained: list[Counter] = [Counter() for _ in range(kinds)]
            names: set[bytes] = set()
            for train_, body, k in zip(batch["train"].to_pylist(), batch["body"], batch["kind"].to_pylist()):
                words = (body.as_py() or b"").lower().split() + [END]
                names.update(words)
                if train_:
                    trained[named.get(k, kinds - 1)].update(words)
            listed = list(names)
            yield pa.RecordBatch.from_arrays([pa.array(listed, pa.binary())] + [pa.array([c[w] for w in listed], pa.int64()) for c in trained],
                                             ["word"] + [f"c{i}" for i in range(kinds)])

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = [], []
            for body in batch["body"]:
                words = Counter((body.as_py() or b"").lower().split() + [END])
                hashes.append([xxhash.xxh64_intdigest(w, HASH_SEED) for w in words])
                counts.append(list(words.values()))
            signed = pa.array(hashes, pa.list_(pa.uint64()))
            signed = pa.ListArray.from_arrays(signed.offsets, signed.values.view(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["key"], signed, pa.array(counts, pa.list_(pa.int32()))], ["key", "h", "n"])

    each_kind = [f"c{i}" for i in range(kinds)]
    counted = rows.select("train", "body", "kind").mapInArrow(count_words, "word binary, " + ", ".join(f"{c} long" for c in each_kind))
    words = staged(counted.groupBy("word").agg(*[F.sum(c).alias(c) for c in each_kind]).select("word", F.array(*each_kind).alias("c")), "word-counts")
    total = F.aggregate("c", F.lit(0).cast("long"), lambda a, x: a + x)
    sums = words.agg(F.coalesce(F.sum(total), F.lit(0)).alias("n"), F.count_if(total > 0).alias("v"),
                     *[F.coalesce(F.sum(F.col("c")[i]), F.lit(0)).alias(f"n{i}") for i in range(kinds)],
                     *[F.count_if(F.col("c")[i] > 0).alias(f"v{i}") for i in range(kinds)]).first()
    n, v = sums["n"], sums["v"]
    sizes = [(sums[f"n{i}"], sums[f"v{i}"]) for i in range(kinds)]
    spelled, grams = gram_scores(words, kinds, order)
    spelled = spelled.join(grams, "gram").groupBy("h").agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in range(kinds)])

    def mixed_in(i: int) -> Column:
        """The word as a whole, if it was seen, and what that leaves over for its spelling."""
        c, (held, distinct) = F.col("c")[i], sizes[i]
        spelling = F.col(f"s{i}") + (math.log10(DISCOUNT * distinct / held) if held else 0.0)
        seen = F.log10((c - DISCOUNT) / F.lit(max(held, 1)))
        # Long words are less probable than a float can say, so the sum stays in logarithms.
        return F.when(c > 0, F.greatest(seen, spelling) + F.log10(1 + F.pow(F.lit(10.0), -F.abs(seen - spelling)))).otherwise(spelling)

    scored = staged(words.withColumn("h", F.xxhash64("word")).join(spelled, "h").select(
        "h", (total > 0).alias("known"), F.log10((total + 0.1) / F.lit(n + 0.1 * (v + 1))).alias("base"),
        *[mixed_in(i).alias(f"s{i}") for i in range(kinds)]), "word-scores")
    used = rows.select("key", "body").mapInArrow(list_words, "key long, h array<long>, n array<int>").select(
        "key", F.inline(F.arrays_zip("h", "n")))
    totals = used.join(scored, "h").groupBy("key").agg(
        F.sum("n").alias("tokens"), F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("known"),
        F.sum(F.col("n") * F.col("base")).alias("base"), *[F.sum(F.col("n") * F.col(f"s{i}")).alias(f"s{i}") for i in range(kinds)],
        F.sum(F.when(F.col("h") == F.xxhash64(F.lit(END)), F.col("n")).otherwise(0)).alias("copies"))
    # Equal rows share a key and were summed together.
    each = lambda c: F.col(c) / F.col("copies")
    joint = [each(f"s{i}") + (math.log10(t / sum(texts)) if t else 0.0) for i, t in enumerate(texts)]
    best = F.array_max(F.array(*joint))
    mixed = best + F.log10(sum((F.pow(F.lit(10.0), j - best) for j in joint), F.lit(0.0)))
    return rows.select("doc", "key").join(totals, "key").select(
        "doc", each("tokens").cast("long").alias("n_tokens"), each("known").cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), each("base").alias("base_score"), mixed.alias("score"))
