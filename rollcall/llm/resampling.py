"""Drawing the documents that look most like a target corpus, by importance weights.

Words and word runs are hashed to a fixed number of buckets.  How much commoner a
bucket is in the target than in the documents is its gain, and a document's weight is
the mean gain of its features.  Weights plus Gumbel noise are scores whose highest k are
a sample without replacement.  The k-th score is found by quickselect: random pivots
split the remaining range, exact counts say which part holds it, and only the winners
are ever sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import shuffle_partitions, staged, summed_arrays

BUCKETS = 10_000
#: Pivots that one round of the selection counts at a time.
PIVOTS = 15

#: Bytes of words map to themselves, A-Z in lower case, all others to a blank.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or "a" <= chr(b) <= "z" else b + 32 if "A" <= chr(b) <= "Z" else 32
                   for b in range(256))


def feature_buckets(text: bytes | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of the text, and the bucket of each run of one to ``longest`` words."""
    words = (text or b"").translate(WORD_BYTES).split()
    hashes = last = [crc32(w) for w in words]
    for n in range(1, longest):
        last = [crc32(w, crc32(b" ", h)) for h, w in zip(last, words[n:])]
        hashes = hashes + last
    return len(words), np.array(hashes, np.int64) % buckets


def bucket_counts(docs: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for t in batch.column(0):
                total += np.bincount(feature_buckets(t.as_py(), longest, buckets)[1], minlength=buckets)
        yield pa.RecordBatch.from_pydict({"counts": [total.tolist()]})

    counts = summed_arrays(docs.select(F.col(f"`{text}`").cast("binary")).mapInArrow(count, "counts array<long>"), "counts")
    return counts if len(counts) else np.zeros(buckets, np.int64)


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed frequency in the target to that in the documents, floored."""
    in_docs, in_target = float(docs.sum() + len(docs)), float(target.sum() + len(target))
    return np.array([floor(1000 * log((t + 1.0) * in_docs / ((s + 1.0) * in_target))) for s, t in zip(docs.tolist(), target.tolist())], np.int64)


def _literal(value, kind: T.DataType) -> Column:
    if isinstance(kind, T.StructType):
        return F.struct(*[_literal(value[f.name], f.dataType).alias(f.name) for f in kind.fields])
    return F.lit(value).cast(kind)


def smallest_key(rows: DataFrame, key: str, k: int) -> Column:
    """The k-th smallest value (from 1) of ``key``, a column without nulls or repeats, found without sorting.

    Each round draws random pivots from the range that is left and counts the keys
    before each; the k-th key lies between two neighbours or is a pivot itself.
    """
    kind = rows.schema[key].dataType
    inside, skipped, seed = rows, 0, 0
    low = high = None
    while True:
        drawn = inside.agg(*[F.min_by(key, F.xxhash64(F.col(key), F.lit(seed + i))).alias(f"p{i}") for i in range(PIVOTS)]).first()
        pivots = [_literal(p, kind) for p in dict.fromkeys(drawn)]
        counts = inside.agg(*[F.count_if(F.col(key) < p).alias(f"n{i}") for i, p in enumerate(pivots)]).first()
        # Of the pivots on either side of the k-th key, the nearest ones bound the next round.
        before = max(((skipped + n, i) for i, n in enumerate(counts) if skipped + n < k), default=None)
        after = min(((n, i) for i, n in enumerate(counts) if skipped + n >= k), default=None)
        inside = rows
        if before is not None:
            if before[0] == k - 1:
                return pivots[before[1]]
            low = pivots[before[1]]
            skipped = before[0] + 1
        if after is not None:
            high = pivots[after[1]]
        if low is not None:
            inside = inside.where(F.col(key) > low)
        if high is not None:
            inside = inside.where(F.col(key) < high)
        seed += PIVOTS


def ranked(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``rank`` 1, 2, 3, ... by ``key``: sorted in ranges, each numbered on from those before it."""
    ranges = staged(rows.repartitionByRange(shuffle_partitions(rows.sparkSession), key).withColumn("part", F.spark_partition_id()), "ranges")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(key))
    return ranges.withColumn("place", within).join(F.broadcast(starts), "part").withColumn(
        "rank", F.col("start") + F.col("place")).drop("part", "place", "start")


def resample(docs: DataFrame, target: DataFrame, text: str = "text", doc_id: str = "doc_id", target_text: str = "text",
             percent: int = 25, min_words: int = 20, longest: int = 2, buckets: int = BUCKETS, seed: int = 7,
             keep: list[str] | None = None) -> DataFrame:
    """``doc``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row of ``docs``.

    Of the documents with ``min_words`` words or more, ``percent`` % are drawn, rounded down:
    those with the highest scores, ties to the smaller id, null last.  ``rank`` numbers them
    from the highest score and is null for all others.  ``weight`` is in thousandths of a
    natural logarithm.  Noise depends on ``seed`` and the id alone, so reruns agree.  Null
    texts have no words and weight 0; repeated rows are drawn one by one.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, target_text, longest, buckets))

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        found = []
        for t in texts:
            n_words, features = feature_buckets(t.as_py(), longest, buckets)
            found.append((n_words, len(features), int(gains[features].sum()) // max(len(features), 1)))
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))],
                                          ["n_words", "n_features", "weight"])

    columns = docs.columns if keep is None else keep
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    weighed = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), F.col(f"`{doc_id}`").alias("id"),
                          weigh(F.col(f"`{text}`").cast("binary")).alias("w"))
    scored = staged(weighed.select("doc", "id", "w.*").withColumns({
        "score": F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))), "row": F.monotonically_increasing_id()}), "scores")
    order = F.struct((-F.col("score")).alias("score"), F.col("id").isNull().alias("unnamed"), "id", "row")
    open_ = scored.where(F.col("n_words") >= min_words).select("row", order.alias("order"))
    k = open_.count() * percent // 100
    out = ["doc", "n_words", "n_features", "weight", "score"]
    if k == 0:
        return scored.select(*out, F.lit(None).cast("long").alias("rank"))
    winners = ranked(open_.where(F.col("order") <= smallest_key(open_, "order", k)), "order").select("row", "rank")
    return scored.join(winners, "row", "left").select(*out, "rank")
