"""Near-duplicate documents by SimHash fingerprints, found through an index of their bytes.

A fingerprint has eight bytes.  Two fingerprints that differ in at most four bits
agree in at least four byte positions, so they meet in the inverted index below:
its postings are keyed by three bytes and their positions, for twenty triples of
positions chosen so that any four positions contain one.  Within a posting list a
pair's shared positional bytes are tallied, pairs short of the guaranteed number
are passed over, and the rest are verified by their bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .common import row_key, shuffle_partitions, staged

HASH_SEED = 42
BYTES = 8
#: The largest distance for which two fingerprints surely share four byte positions.
MOST_BITS = 4


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of the text's word shingles as a signed 64-bit integer; 0 without words.

    A-Z are lower-cased; a text of fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def byte_triples() -> list[tuple[int, int, int]]:
    """Twenty triples of byte positions such that any four positions contain one of them.

    The positions fall into three groups; a triple lies within a group, or has two
    positions in one group and the third in the next.
    """
    groups = [[0, 1, 2], [3, 4, 5], [6, 7]]
    triples = [t for g in groups for t in combinations(g, 3)]
    for g, after in zip(groups, groups[1:] + groups[:1]):
        triples += [(*pair, x) for pair in combinations(g, 2) for x in after]
    return triples


def linked_pairs(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Pairs at most ``max_bits`` apart that connect all fingerprints so connected within ``prints``.

    A search from each fingerprint looks only at those not reached yet, so a dense
    group costs little more than its size and yields a tree instead of all pairs.
    """
    pairs, rest = [], prints
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            apart = rest ^ at
            shared = (apart.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
            near = (shared >= BYTES - max_bits) & (np.bitwise_count(apart) <= max_bits)
            pairs += [(int(at), int(x)) for x in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return pairs


def fingerprint_links(prints: DataFrame, max_bits: int = MOST_BITS) -> DataFrame:
    """(a, b): links that connect the distinct fingerprints ``fp`` exactly as all pairs within ``max_bits`` do."""
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MOST_BITS}")
    masks = [sum(0xFF << 8 * i for i in t) for t in byte_triples()]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(k).alias("slot"), F.col("fp").bitwiseAND(F.lit(m)).alias("bytes"))
                     for k, m in enumerate(signed)])
    # Each row becomes twenty, so the rows are spread before that and not by their own small size.
    # They may lie hashed by ``fp`` already, in few tasks; a hash of another value is always dealt anew.
    spread = prints.repartition(shuffle_partitions(prints.sparkSession), F.xxhash64("fp"))
    postings = spread.select("fp", F.explode(keys).alias("key")).groupBy("key").agg(F.collect_list("fp").alias("fps"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int]] = []
            for fps in batch.column("fps"):
                found += linked_pairs(fps.values.to_numpy(zero_copy_only=False), max_bits)
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return postings.where(F.size("fps") > 1).select("fps").mapInArrow(search, "a long, b long").distinct()


def _fingerprinted(docs: DataFrame, text: str, doc_id: str, shingle: int, columns: list[str]) -> DataFrame:
    """``doc``, ``id``, ``key`` and ``fingerprint`` for every row of ``docs``, as a stored table."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return staged(docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc") if columns else F.lit(0).alias("doc"), F.col(doc_id).alias("id"),
                              row_key(doc_id, text).alias("key"),
                              fingerprints(F.col(text).cast("binary")).alias("fingerprint")), "fingerprints")


def _groups(rows: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, component, component_id) for every distinct fingerprint of ``rows``."""
    prints = rows.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("id").alias("id"))
    linked = connected_components(fingerprint_links(prints, max_bits), "a", "b")
    members = staged(prints.join(linked, F.col("fp") == F.col("node"), "left").select(
        "fp", "id", F.coalesce("component", "fp").alias("component")), "fingerprint-components")
    names = members.groupBy("component").agg(F.min("id").alias("component_id"))
    return members.select(F.col("fp").alias("fingerprint"), "component").join(names, "component")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 4,
                    max_bits: int = MOST_BITS, keep: list[str] | None = None) -> DataFrame:
    """``doc``, ``fingerprint`` (long), ``component`` and ``component_id`` for every row of ``docs``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked; a
    component is what links connect, named by its smallest document id (null if it
    has none).  ``doc`` holds the columns named in ``keep``, all when not given.
    Texts without words, null included, have fingerprint 0 and are linked like any other.
    """
    rows = _fingerprinted(docs, text, doc_id, shingle, docs.columns if keep is None else keep)
    return rows.join(_groups(rows, max_bits), "fingerprint").select("doc", "fingerprint", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 4,
                         max_bits: int = MOST_BITS) -> DataFrame:
    """The rows of ``docs``, one for each component of ``near_duplicates``: that with the smallest id.

    A row without an id stays only if no row of its component has one; of equal rows one stays.
    """
    rows = _fingerprinted(docs, text, doc_id, shingle, [])
    order = F.struct(F.col("id").isNull(), "id", "key")
    first = rows.join(_groups(rows, max_bits), "fingerprint").groupBy("component").agg(
        F.min(order).alias("first")).select(F.col("first.key").alias("key"))
    kept = docs.select(F.struct("*").alias("doc"), row_key(doc_id, text).alias("key")).join(first, "key", "left_semi")
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return kept.withColumn("copy", copy).where("copy = 1").select("doc.*")
