"""Removal of repeated passages: fixed blocks as anchors, extended to exact repeats.

A text's words are cut into blocks of ``ANCHOR`` words that do not overlap.  These
blocks are the index; the rolling windows of the same length of all texts probe it.
Any repeat of ``WINDOW`` words contains a whole block of the text it comes from, so
only places around a hit can be part of a repeat.  There, windows of ``WINDOW``
words are compared: those that a document with a smaller id also has are marked,
and marked windows that touch or overlap make up the maximal repeats.

Windows travel between tasks as packed arrays, one row for each group of documents
and hash bucket, which takes a third of the space of one row a window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import row_key, shuffle_partitions, staged

WINDOW = 13
#: The longest block of which any WINDOW words, however they lie, contain a whole one.
ANCHOR = (WINDOW + 1) // 2
#: Words packed together at a time.
PACK_WORDS = 500_000
LAST = np.iinfo(np.int64).max

_PACKED = pa.schema([("bucket", pa.int32()), ("hashes", pa.binary()), ("keys", pa.binary()), ("ranks", pa.binary()), ("starts", pa.binary())])
_PACKED_SQL = "bucket int, hashes binary, keys binary, ranks binary, starts binary"
_PLACES_SQL = "key long, starts array<int>"


def word_hashes(text: bytes | None) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, (text or b"").split()), np.uint64)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words, by its first word."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i:len(words) - length + 1 + i]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ out >> np.uint64(32)


def _planes(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second bytes, ...: small numbers compress better so."""
    return numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.uint32).ravel().astype(np.int64)


def _pack(windows: list[tuple[int, int, np.ndarray, np.ndarray]], buckets: int, kind: type) -> pa.RecordBatch:
    """Rows by hash bucket from (key, rank, starts, hashes) of each document; ``kind`` is how much of a hash is kept."""
    sizes = [len(w[2]) for w in windows]
    keys = np.repeat(np.array([w[0] for w in windows], np.int64), sizes)
    ranks = np.repeat(np.array([w[1] for w in windows], np.int64), sizes)
    starts, hashes = np.concatenate([w[2] for w in windows]), np.concatenate([w[3] for w in windows])
    bucket = ((hashes >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    present, first = np.unique(bucket[order], return_index=True)
    parts = np.split(order, first[1:]) if len(present) else []
    return pa.RecordBatch.from_pydict({
        "bucket": present, "hashes": [hashes[p].astype(kind).tobytes() for p in parts],
        "keys": [keys[p].tobytes() for p in parts],
        "ranks": [ranks[p].tobytes() if kind is np.uint64 else b"" for p in parts],
        "starts": [_planes(starts[p]) for p in parts]}, schema=_PACKED)


def _packed(rows: Iterator[tuple[int, int, np.ndarray, np.ndarray]], buckets: int, kind: type) -> Iterator[pa.RecordBatch]:
    held: list = []
    words = 0
    for row in rows:
        held.append(row)
        words += len(row[2])
        if words >= PACK_WORDS:
            yield _pack(held, buckets, kind)
            held, words = [], 0
    if held:
        yield _pack(held, buckets, kind)


def _places(keys: np.ndarray, starts: np.ndarray) -> pa.Table:
    """(key, starts) with one row a key."""
    order = np.argsort(keys, kind="stable")
    present, first = np.unique(keys[order], return_index=True)
    lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(order)), pa.int32()), pa.array(starts[order], pa.int32()))
    return pa.table({"key": pa.array(present, pa.int64()), "starts": lists})


def _grouped(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Order that sorts a bucket's windows by hash, first place of each hash in it, keys and starts."""
    column = lambda name, as_: np.concatenate([as_(x.as_py()) for x in table[name]])
    hashes = column("hashes", lambda x: np.frombuffer(x, kind))
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return order, first, column("keys", lambda x: np.frombuffer(x, np.int64)), column("starts", _from_planes)


def _anchor_hits(table: pa.Table) -> pa.Table:
    """Places whose words are a block of some text and also stand in another one."""
    order, first, keys, starts = _grouped(table, np.uint32)
    owner = keys[order]
    shared = np.minimum.reduceat(owner, first) != np.maximum.reduceat(owner, first)
    indexed = np.maximum.reduceat(starts[order] % ANCHOR == 0, first)
    hit = order[np.repeat(shared & indexed, np.diff(np.append(first, len(order))))]
    return _places(keys[hit], starts[hit])


def _later_windows(table: pa.Table) -> pa.Table:
    """Places of windows that a document of a smaller rank has too."""
    order, first, keys, starts = _grouped(table, np.uint64)
    rank = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in table["ranks"]])[order]
    least = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(order))))
    later = order[rank > least]
    return _places(keys[later], starts[later])


def _by_key(places: DataFrame) -> DataFrame:
    return places.groupBy("key").agg(F.flatten(F.collect_list("starts")).alias("starts"))


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", keep: list[str] | None = None) -> DataFrame:
    """``doc``, ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by spaces) for every row of ``docs``.

    A word goes if it lies in 13 consecutive words that also stand in a document with
    a smaller id, judged on the texts as given.  Repeats within one document, and
    between rows of the same id, stay.  Documents without an id come after all
    others.  Null text has no words; shorter texts have no window and stay whole.
    """
    buckets = 4 * shuffle_partitions(docs.sparkSession)
    columns = docs.columns if keep is None else keep
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), row_key(doc_id, text).alias("key"),
                       F.coalesce(F.col(doc_id).cast("long"), F.lit(int(LAST))).alias("rank"), F.col(text).cast("binary").alias("body"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def windows():
            for batch in batches:
                for key, body in zip(batch["key"].to_pylist(), batch["body"]):
                    words = word_hashes(body.as_py())
                    if len(words) >= WINDOW:
                        hashes = window_hashes(words, ANCHOR)
                        yield key, 0, np.arange(len(hashes)), hashes
        yield from _packed(windows(), buckets, np.uint32)

    def around_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def windows():
            for batch in batches:
                for key, rank, body, hits in zip(batch["key"].to_pylist(), batch["rank"].to_pylist(), batch["body"], batch["starts"]):
                    hashes = window_hashes(word_hashes(body.as_py()), WINDOW)
                    near = np.zeros(len(hashes) + ANCHOR, np.int64)
                    at = np.unique(hits.values.to_numpy())
                    np.add.at(near, np.maximum(at - (WINDOW - ANCHOR), 0), 1)
                    np.add.at(near, np.minimum(at + 1, len(hashes)), -1)
                    starts = np.flatnonzero(np.cumsum(near)[:len(hashes)])
                    yield key, rank, starts, hashes[starts]
        yield from _packed(windows(), buckets, np.uint64)

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def cut(bodies: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for body, starts in zip(bodies, places):
            words = (body.as_py() or b"").split()
            total = len(words)
            if starts.is_valid:
                edge = np.zeros(total + 1, np.int64)
                at = np.unique(starts.values.to_numpy())
                edge[at] += 1
                edge[at + WINDOW] -= 1
                words = [w for w, gone in zip(words, np.cumsum(edge).tolist()) if not gone]
            out.append((total, total - len(words), b" ".join(words).decode("utf-8", "replace")))
        n_words, n_removed, kept = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                                          ["n_words", "n_removed", "kept"])

    # Rows that are equal have the same places, so one of them stands for all.
    probes = rows.select("key", "body").mapInArrow(anchors, _PACKED_SQL)
    hits = staged(_by_key(probes.groupBy("bucket").applyInArrow(_anchor_hits, _PLACES_SQL)), "anchor-hits")
    near = rows.select("key", "rank", "body").join(hits, "key").mapInArrow(around_hits, _PACKED_SQL)
    later = staged(_by_key(near.groupBy("bucket").applyInArrow(_later_windows, _PLACES_SQL)), "repeated-windows")
    result = rows.join(later, "key", "left").select("doc", cut("body", "starts").alias("c"))
    return result.select("doc", "c.n_words", "c.n_removed", "c.kept")
