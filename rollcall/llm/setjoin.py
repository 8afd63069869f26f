"""Joining documents whose sets of word n-grams nearly coincide, through prefix trees.

All n-grams have one global order, rare ones first.  Two sets of similarity t share one
of their first ``n - ceil(t * n) + 1`` n-grams, so every set is filed under those, and
sets filed under the same n-gram meet.  Where they meet they are stored in a trie: sets
with a common beginning share a path, so a search counts their overlap once, and it
leaves a subtree as soon as the n-grams that remain cannot make up for those missed.

The order rests on counts in a table of fixed size.  Collisions there only make an
n-gram look commoner than it is, which costs time, never a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .common import row_key, staged

#: Bits of an n-gram's hash that select its place in the table of counts (a byte each).  While
#: there are few n-grams for each place, hardly any set is filed under one that another set has.
COUNT_BITS = 24
#: Places that are added up together.
COUNT_CHUNK = 1 << 14
#: Steps of the table's logarithmic scale for each doubling of a count.
COUNT_STEPS = 7
#: N-grams of the sets that meet in one task (8 bytes each), about; a larger meeting is split.
BLOCK_GRAMS = 4_000_000
#: N-grams on the first level of a trie; each level below holds twice as many.
FIRST_STRETCH = 16


def ngrams(text: bytes | None, length: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word n-grams, A-Z lower-cased; a shorter text is one n-gram."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.int64)
    known = {w: xxhash.xxh64_intdigest(w) for w in set(words)}
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    length = min(length, len(words))
    grams = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        grams = (grams ^ hashes[i:i + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(32)
    return np.unique(grams.view(np.int64))


def commonness(texts: DataFrame, length: int) -> np.ndarray:
    """How common the n-grams at each place of the table are among the texts, the only column, on a logarithmic scale."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.uint32)
        for batch in batches:
            for t in batch.column(0):
                places, times = np.unique(_places(ngrams(t.as_py(), length)), return_counts=True)
                total[places] += times.astype(np.uint32)
        for chunk, counts in enumerate(total.reshape(-1, COUNT_CHUNK)):
            yield pa.RecordBatch.from_pydict({"chunk": [chunk], "counts": pa.array([counts.tobytes()], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.uint32).astype(float) for c in table.column("counts"))
        scaled = np.minimum(COUNT_STEPS * np.log2(1 + total), 255).astype(np.uint8)
        return pa.table({"chunk": table.column("chunk")[:1], "counts": pa.array([scaled.tobytes()], pa.binary())})

    schema = "chunk long, counts binary"
    added = texts.mapInArrow(count, schema).groupBy("chunk").applyInArrow(add, schema).toArrow().sort_by("chunk")
    table = b"".join(added.column("counts").to_pylist())
    return np.frombuffer(table, np.uint8) if table else np.zeros(1 << COUNT_BITS, np.uint8)


def _places(grams: np.ndarray) -> np.ndarray:
    return (grams.view(np.uint64) >> np.uint64(64 - COUNT_BITS)).view(np.int64)


def by_rarity(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The n-grams in global order: rare ones first, ties by value."""
    return grams[np.lexsort((grams, counts[_places(grams)]))]


def needed_overlap(a, b, percent: int):
    """What sets of ``a`` and ``b`` n-grams must share to link: the least c with ``100 c >= percent (a + b - c)``."""
    return -(-percent * (a + b) // (100 + percent))


@dataclass
class Level:
    """Nodes of a trie that hold the n-grams from one depth to the next.

    A node stands for the sorted sets ``first`` up to ``end``, which agree down to ``below``.
    """

    first: np.ndarray
    end: np.ndarray
    parent: np.ndarray
    start: np.ndarray
    length: np.ndarray
    below: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray


class PrefixTree:
    """A trie over distinct sets, each an array of rising ranks in the global order, sorted as sequences.

    ``sizes`` holds the full size of each set, of which the array may be the beginning only.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self.sets, self.sizes = sets, sizes
        self.stored = stored = np.array([len(s) for s in sets])
        self.grams = np.concatenate(sets)
        starts = np.cumsum(stored) - stored
        shared = np.zeros(len(sets), np.int64)
        for i, (a, b) in enumerate(zip(sets, sets[1:]), 1):
            m = min(len(a), len(b))
            apart = a[:m] != b[:m]
            shared[i] = apart.argmax() if apart.any() else m
        self.levels: list[Level] = []
        depth, stretch, deep = 0, FIRST_STRETCH, np.arange(len(sets))
        above = np.array([0])
        while len(deep):
            below = np.minimum(stored[deep], depth + stretch)
            agree = np.minimum.reduceat(shared[:deep[-1] + 1], deep[:-1] + 1) if len(deep) > 1 else np.empty(0, np.int64)
            opens = np.flatnonzero(np.concatenate([[True], agree < np.maximum(below[:-1], below[1:])]))
            first = deep[opens]
            self.levels.append(Level(
                first, deep[np.append(opens[1:], len(deep)) - 1] + 1, np.searchsorted(above, first, "right") - 1,
                starts[first] + depth, below[opens] - depth, below[opens],
                np.minimum.reduceat(sizes[deep], opens), np.maximum.reduceat(sizes[deep], opens)))
            depth, stretch, above = depth + stretch, 2 * stretch, first
            deep = deep[stored[deep] > depth]

    def search(self, asking: int, sought: np.ndarray, percent: int) -> np.ndarray:
        """Which of the ``sought`` sets (a mask) link to the set ``asking``, or may link as far as they are stored."""
        own, size = self.sets[asking], self.sizes[asking]
        holds = np.zeros(self.grams.max() + 1, bool)
        holds[own] = True
        passed = np.cumsum(holds)
        left = np.concatenate([[0], np.cumsum(sought)])
        found, overlap, compared, alive = [], np.array([0]), np.array([0]), np.array([True])
        for level in self.levels:
            at = np.flatnonzero(alive[level.parent] & (left[level.end] > left[level.first]))
            if not len(at):
                break
            length = level.length[at]
            begins = np.cumsum(length) - length
            read = self.grams[np.repeat(level.start[at] - begins, length) + np.arange(length.sum())]
            shared = overlap[level.parent[at]] + np.add.reduceat(holds[read], begins, dtype=np.int64)
            within = compared[level.parent[at]] + np.add.reduceat(read <= own[-1], begins, dtype=np.int64)
            rest = size - passed[read[begins + length - 1]]
            first = level.first[at]
            ends = sought[first] & (self.stored[first] == level.below[at])
            reachable = shared + np.minimum(self.sizes[first] - within, rest)
            found.append(first[ends & (reachable >= needed_overlap(size, self.sizes[first], percent))])
            reachable = shared + np.minimum(level.longest[at] - within, rest)
            overlap, compared, alive = (np.zeros(len(level.first), kind) for kind in (np.int64, np.int64, bool))
            overlap[at], compared[at] = shared, within
            alive[at] = reachable >= needed_overlap(size, level.shortest[at], percent)
        return np.concatenate(found) if found else np.empty(0, np.int64)


def linked_sets(sets: list[np.ndarray], percent: int, sizes: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of linked ``sets`` (each in global order, as ranks) that connect them as all linked pairs would.

    With ``sizes``, the sets are the beginnings of larger ones, and pairs that may link count
    as linked.  A search looks only for sets that are not connected yet, so a dense group
    costs little more than its size and yields a tree instead of all pairs.
    """
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
    tree = PrefixTree([sets[i] for i in order], np.array([len(sets[i]) for i in order]) if sizes is None else sizes[order])
    open_, pairs = np.ones(len(sets), bool), []
    for i in range(len(sets)):
        if open_[i]:
            open_[i] = False
            reached = [i]
            while reached and open_.any():
                at = reached.pop()
                near = tree.search(at, open_, percent)
                open_[near] = False
                pairs += [(order[at], order[j]) for j in near.tolist()]
                reached += near.tolist()
    return pairs


def _ranks(sets: pa.ChunkedArray, counts: np.ndarray) -> list[np.ndarray]:
    """The n-grams of each set as rising ranks in the global order of all that occur in ``sets``."""
    given = [g.values.to_numpy(zero_copy_only=False) for g in sets]
    universe = by_rarity(np.unique(np.concatenate(given)), counts)
    by_value = np.argsort(universe)
    return [np.sort(by_value[np.searchsorted(universe, g, sorter=by_value)]) for g in given]


def _possible_meetings(filed: DataFrame, members: DataFrame, counts: Broadcast, percent: int) -> DataFrame:
    """(meeting, row, size): the ``members`` of each meeting in groups that may link, judged by ``filed``."""
    def join(table: pa.Table) -> pa.Table:
        sizes = table.column("size").to_numpy()
        pairs = linked_sets(_ranks(table.column("filed"), counts.value), percent, sizes)
        group = np.arange(len(sizes))
        for a, b in pairs:  # a tree grows from its first set, so the near end has its group already
            group[b] = group[a]
        rows = table.column("row").to_numpy()
        together = np.isin(group, [a for a, _ in pairs])
        return pa.table({"meeting": table.column("meeting").to_numpy()[together], "first": rows[group[together]], "row": rows[together], "size": sizes[together]})

    met = members.select("meeting", "row").join(filed, "row").select("meeting", "row", "size", "filed").groupBy("meeting").applyInArrow(
        join, "meeting long, first long, row long, size long")
    return met.select(F.xxhash64("meeting", "first").alias("meeting"), "row", "size")


def _set_links(places: DataFrame, sets: DataFrame, counts: Broadcast, percent: int) -> DataFrame:
    """(a, b): links among the ``sets`` (row, grams) that ``places`` (row and key columns) bring together."""
    keys = [c for c in places.columns if c != "row"]

    def join(table: pa.Table) -> pa.Table:
        rows = table.column("row").to_pylist()
        pairs = [(rows[a], rows[b]) for a, b in linked_sets(_ranks(table.column("grams"), counts.value), percent)]
        a, b = zip(*pairs) if pairs else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return places.distinct().join(sets, "row").select(*keys, "row", "grams").groupBy(*keys).applyInArrow(join, "a long, b long")


def _meet_once(places: DataFrame) -> DataFrame:
    """``places`` (meeting, row, size) with the meeting's ``total`` size and ``hub``, its first row; of meetings of the same rows one stays."""
    met = places.groupBy("meeting").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("total"), F.min("row").alias("hub"),
        F.bit_xor(F.xxhash64("row")).alias("x"), F.bit_xor(F.xxhash64("row", F.lit(1))).alias("y"))
    first = met.groupBy("n", "x", "y").agg(F.min(F.struct("meeting", "total", "hub")).alias("m")).select("m.*")
    return places.join(first, "meeting")


def candidate_meetings(filed: DataFrame, counts: Broadcast, percent: int, block_grams: int = BLOCK_GRAMS) -> DataFrame:
    """(meeting, row, size): groups of sets outside of which no two sets link.

    ``filed`` has row, size and ``filed``, the rare n-grams a set is filed under.  A set stays in
    an n-gram's meeting only if another one there is of similar size and, unless the meeting
    is too large for one task, if what they are filed under leaves a link possible.
    """
    entries = filed.select("row", "size", F.explode("filed").alias("gram"))
    common = entries.groupBy("gram").count().where("count > 1").select("gram")
    by_size = Window.partitionBy("gram").orderBy("size")
    similar = F.greatest(100 * F.lag("size").over(by_size) - percent * F.col("size"),
                         100 * F.col("size") - percent * F.lead("size").over(by_size)) >= 0
    members = staged(entries.join(common, "gram").withColumn("similar", similar).where("similar").select(
        F.col("gram").alias("meeting"), "row", "size"), "set-members")
    met = staged(_meet_once(members), "first-meetings")
    small = _possible_meetings(filed, met.where(F.col("total") <= block_grams), counts, percent)
    return staged(small.unionByName(met.where(F.col("total") > block_grams).select("meeting", "row", "size")), "set-meetings")


def links_of_meetings(places: DataFrame, sets: DataFrame, counts: Broadcast, percent: int, block_grams: int = BLOCK_GRAMS) -> DataFrame:
    """(a, b): links that connect the ``sets`` (row, grams) as all linked pairs in the meetings of ``places`` would.

    Every set first goes to its largest meeting alone, which connects most copies; then only the
    meetings of sets not connected yet are held.  A meeting of more than about ``block_grams`` is
    split into blocks with one set in all of them, the hub; afterwards only sets not connected
    with the hub are compared with the other blocks.
    """
    block = F.pmod(F.xxhash64("row"), F.col("blocks")).alias("block")
    every = staged(_meet_once(places).withColumn("blocks", F.ceil(F.col("total") / block_grams)), "met-sets")
    largest = every.groupBy("row").agg(F.max(F.struct("total", "meeting", "blocks")).alias("m")).select("row", "m.meeting", "m.blocks")
    first = staged(_set_links(largest.select("meeting", "row", block), sets, counts, percent), "first-links")
    group = connected_components(first, "a", "b").withColumnRenamed("node", "row")
    apart = every.join(group, "row", "left").groupBy("meeting").agg(
        F.min(F.coalesce("component", "row")).alias("low"), F.max(F.coalesce("component", "row")).alias("high")).where("low <> high")
    members = staged(every.join(apart, "meeting", "left_semi"), "open-meetings")

    def each(n: str, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)).alias(name)

    split = members.where("blocks > 1")
    hubs = split.where("row = hub").select("meeting", "row", each("blocks", "block"))
    known = staged(first.unionByName(_set_links(members.select("meeting", "row", block).unionByName(hubs), sets, counts, percent)), "set-links")
    if split.isEmpty():
        return known

    group = connected_components(known, "a", "b")
    of_hub = group.select(F.col("node").alias("hub"), F.col("component").alias("hub_group"))
    apart = split.join(group.withColumnRenamed("node", "row"), "row", "left").join(of_hub, "hub", "left").where(
        "component is null or hub_group is null or component <> hub_group").select("meeting", "row", "size", "blocks")
    rounds = apart.groupBy("meeting").agg(F.ceil(F.sum("size") / block_grams).alias("rounds"))
    asking = apart.join(rounds, "meeting").select(
        "meeting", "row", F.pmod(F.xxhash64("row", F.lit(1)), F.col("rounds")).alias("round"), each("blocks", "block"))
    answering = split.join(rounds, "meeting").select("meeting", "row", each("rounds", "round"), block)
    return known.unionByName(_set_links(asking.unionByName(answering), sets, counts, percent))


def link_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 5, percent: int = 80,
                   keep: list[str] | None = None, block_grams: int = BLOCK_GRAMS) -> DataFrame:
    """``doc``, ``n_shingles``, ``component`` and ``component_id`` for every row of ``docs``.

    Documents link when the sets of their ``shingle``-word n-grams share ``percent`` % of their
    union or more.  A component is what links connect, named by its smallest document id
    (null if it has none).  A text of fewer words is one n-gram.  Texts without words, null
    included, link with nothing; their component holds repeats of the row alone.
    """
    texts = F.col(f"`{text}`").cast("binary")
    counts = docs.sparkSession.sparkContext.broadcast(commonness(docs.select(texts), shingle))

    @F.arrow_udf("struct<size: long, digest: binary, filed: array<long>>")
    def file(texts: pa.Array) -> pa.Array:
        sets = [ngrams(t.as_py(), shingle) for t in texts]
        filed = [by_rarity(s, counts.value)[:len(s) + -percent * len(s) // 100 + 1] if len(s) else s for s in sets]
        return pa.StructArray.from_arrays(
            [pa.array([len(s) for s in sets], pa.int64()), pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
             pa.array(filed, pa.list_(pa.int64()))], ["size", "digest", "filed"])

    columns = docs.columns if keep is None else keep
    key = row_key(f"`{doc_id}`", f"`{text}`").alias("row")
    rows = staged(docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), F.col(f"`{doc_id}`").alias("id"), key,
                              file(texts).alias("s")).select("doc", "id", "row", "s.*"), "filed-sets")
    # Equal sets are joined once, through the first of their rows.
    distinct = staged(rows.where("size > 0").groupBy("digest").agg(
        F.min("id").alias("id"), F.min(F.struct("row", "size", "filed")).alias("one")).select("digest", "id", "one.*"), "distinct-sets")
    places = candidate_meetings(distinct.select("row", "size", "filed"), counts, percent, block_grams)

    @F.arrow_udf("array<long>")
    def grams_of(texts: pa.Array) -> pa.Array:
        return pa.array([ngrams(t.as_py(), shingle) for t in texts], pa.list_(pa.int64()))

    wanted = staged(places.select("row").distinct(), "wanted-sets")
    sets = staged(docs.select(key, texts.alias("text")).join(wanted, "row", "left_semi").dropDuplicates(["row"]).select(
        "row", grams_of("text").alias("grams")), "met-grams")
    linked = connected_components(links_of_meetings(places, sets, counts, percent, block_grams), "a", "b")
    members = staged(distinct.join(linked, F.col("row") == F.col("node"), "left").select(
        "digest", "id", F.coalesce("component", "row").alias("component")), "set-components")
    names = members.groupBy("component").agg(F.min("id").alias("component_id"))
    named = members.select("digest", "component").join(names, "component")
    found = rows.where("size > 0").join(named, "digest").select("doc", F.col("size").alias("n_shingles"), "component", "component_id")
    return found.unionByName(rows.where("size = 0").select(
        "doc", F.col("size").alias("n_shingles"), F.col("row").alias("component"), F.col("id").alias("component_id")))
