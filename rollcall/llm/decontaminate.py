"""Benchmark decontamination with suffix arrays over the training text.

The training text is indexed in shards: each holds the word numbers of some
documents and a suffix array of them, sorted as deep as a window is long.  Every
suffix of every benchmark item is looked up by binary search, which gives all
places where its first words stand verbatim; neighbouring places join into the
longest matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes to words: A-Z in lower case, other letters, digits and all non-ASCII text as they are, the rest as blanks.
WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32
                   for c in range(256))
#: Words in one shard of the training text; a document is never divided.
SHARD_WORDS = 500_000
#: Benchmark text sent to the executors at once; a larger benchmark goes in several blocks.
BLOCK_BYTES = 32 << 20

MATCH = T.StructType([T.StructField("item", T.StringType()), T.StructField("start", T.LongType()), T.StructField("words", T.LongType())])
FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("matches", T.ArrayType(MATCH))])
_FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(pa.struct(
    [("item", pa.string()), ("start", pa.int64()), ("words", pa.int64())])))])


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class BenchmarkSuffixes:
    """The distinct first windows of all benchmark suffixes, as sortable keys."""

    def __init__(self, items: list[tuple[str, bytes]], window: int) -> None:
        self.names = [name for name, _ in items]
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], dict[int, None]] = {}
        for k, (_, text) in enumerate(items):
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[i:i + window]), {})[k] = None
        self.window = window
        self.width = max(1, len(self.numbers) + 1).bit_length()
        self.lengths = np.array([len(w) for w in owners], np.int64)
        self.owner_counts = np.array([len(o) for o in owners.values()], np.int64)
        self.owner_starts = np.cumsum(self.owner_counts) - self.owner_counts
        self.owners = np.array([k for o in owners.values() for k in o], np.int64)
        top = (1 << self.width) - 1
        self.low = self._keys(np.array([w + (0,) * (window - len(w)) for w in owners], np.int64).reshape(-1, window))
        self.high = self._keys(np.array([w + (top,) * (window - len(w)) for w in owners], np.int64).reshape(-1, window))

    def _keys(self, words: np.ndarray) -> list[np.ndarray]:
        """Rows of word numbers packed into as few integer columns as keep their order."""
        per, keys = 63 // self.width, []
        for first in range(0, self.window, per):
            key = np.zeros(len(words), np.int64)
            for i in range(first, min(first + per, self.window)):
                key = key << self.width | words[:, i]
            keys.append(key)
        return keys

    def suffix_array(self, ids: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Suffix starts in sorted order with their keys; those too short to match any window are left out."""
        stops = np.append(np.flatnonzero(ids == 0), len(ids))
        known = stops[np.searchsorted(stops, np.arange(len(ids)))] - np.arange(len(ids))
        starts = np.flatnonzero(known >= self.lengths.min())
        padded = np.append(ids, np.zeros(self.window, np.int64))
        keys = self._keys(np.lib.stride_tricks.sliding_window_view(padded, self.window)[starts])
        order = np.lexsort(keys[::-1])
        return starts[order], [k[order] for k in keys]

    @staticmethod
    def _search(keys: list[np.ndarray], wanted: list[np.ndarray], after: bool) -> np.ndarray:
        """For each wanted key the number of suffixes before it, or with ``after`` up to and with it."""
        low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(keys[0]), np.int64)
        while (open_ := low < high).any():
            middle = (low + high) // 2
            at = np.minimum(middle, len(keys[0]) - 1)
            below = np.full(len(low), after)
            for key, want in zip(keys[::-1], wanted[::-1]):
                below = (key[at] < want) | ((key[at] == want) & below)
            low = np.where(open_ & below, middle + 1, low)
            high = np.where(open_ & ~below, middle, high)
        return low

    def matches(self, texts: list[list[bytes]]) -> list[list[dict]]:
        """For each text its longest verbatim matches by item: first word, and number of words."""
        found: list[list[dict]] = [[] for _ in texts]
        ids = np.fromiter((n for words in texts for n in (*map(self.numbers.get, words, repeat(0)), 0)), np.int64)
        if not len(self.lengths) or not len(ids):
            return found
        starts, keys = self.suffix_array(ids)
        if not len(starts):
            return found
        first, last = self._search(keys, self.low, False), self._search(keys, self.high, True)
        counts = last - first
        window = np.repeat(np.arange(len(counts)), counts)
        place = starts[np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)]
        # One row for each place and item that has the window there.
        owners = self.owner_counts[window]
        item = self.owners[np.arange(owners.sum()) + np.repeat(self.owner_starts[window] - (np.cumsum(owners) - owners), owners)]
        place, end = np.repeat(place, owners), np.repeat(place + self.lengths[window], owners)
        order = np.lexsort((place, item))
        item, place, end = item[order], place[order], end[order]
        breaks = np.flatnonzero(np.append(True, (item[1:] != item[:-1]) | (place[1:] != place[:-1] + 1)))[: len(item)]
        offsets = np.cumsum([0] + [len(words) + 1 for words in texts])
        docs = np.searchsorted(offsets, place[breaks], side="right") - 1
        ends = end[np.append(breaks[1:], len(item)) - 1] if len(breaks) else breaks
        for doc, k, a, b in zip(docs.tolist(), item[breaks].tolist(), place[breaks].tolist(), ends.tolist()):
            found[doc].append({"item": self.names[k], "start": a - int(offsets[doc]), "words": b - a})
        return found


class SentItems:
    """A block of the benchmark as it is sent out; each Python worker indexes it once, for all its tasks."""

    def __init__(self, items: list[tuple[str, bytes]], window: int) -> None:
        self.items, self.window = items, window

    @cached_property
    def suffixes(self) -> BenchmarkSuffixes:
        return BenchmarkSuffixes(self.items, self.window)


def _search_column(spark, items: list[tuple[str, bytes]], window: int):
    sent = spark.sparkContext.broadcast(SentItems(items, window))

    @F.arrow_udf(FOUND)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        suffixes = sent.value.suffixes
        for batch in batches:
            out: list[dict] = []
            shard: list[list[bytes]] = []
            held = 0
            for i, text in enumerate(batch):
                shard.append(words_of(text.as_py()))
                held += len(shard[-1])
                if held >= SHARD_WORDS or i == len(batch) - 1:
                    out += [{"n_words": len(w), "matches": m} for w, m in zip(shard, suffixes.matches(shard))]
                    shard, held = [], 0
            yield pa.array(out, _FOUND_ARROW)

    return search


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                        item_text: str = "text", window: int = 10, keep: list[str] | None = None) -> DataFrame:
    """``doc``, ``n_words``, ``n_hit`` and ``matches`` for every row of ``docs``.

    ``matches`` lists (item, start, words): where at least ``window`` words of an item,
    or all of a shorter one, stand verbatim.  ``n_hit`` counts the words inside matches.
    Null or empty texts and items have no words and match nothing.  The benchmark is
    sent out in blocks of bounded size, each searched for in all documents; items
    without an id count as one item named ''.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("name"),
                             F.col(item_text).cast("binary").alias("text")).where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    columns = docs.columns if keep is None else keep
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), F.col(text).cast("binary").alias("body"))
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).collect()
        search = _search_column(spark, [(r["name"], bytes(r["text"])) for r in rows], window)
        found = found.withColumn(f"found{b}", search("body"))
    matches = F.array_sort(F.concat(*[F.col(f"found{b}.matches") for b in range(blocks)]), lambda x, y: (x["start"] - y["start"]).cast("int"))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    hit = F.aggregate("matches", zero, lambda a, m: F.struct(
        (a["n"] + F.greatest(F.lit(0), m["start"] + m["words"] - F.greatest(a["end"], m["start"]))).alias("n"),
        F.greatest(a["end"], m["start"] + m["words"]).alias("end")), lambda a: a["n"])
    return found.select("doc", F.col("found0.n_words").alias("n_words"), matches.alias("matches")).select(
        "doc", "n_words", hit.alias("n_hit"), "matches")
