"""Line-level deduplication by aligning documents that share lines.

Lines that several documents hold lead from each of them to the first holder.  Lines
that this pair does not take go on to their next earlier holder, until none is left
or no holder is.  Every pair takes at least one of the lines that led to it, so there
are never more pairs than lines.  Short lines lead to a partner together with those
that follow them.

Each pair is aligned as in patience diff: lines that occur once in both, in the
longest order common to both, are fixed points, from which blocks of equal lines
grow; the gaps between blocks are aligned in the same way.  Where no line occurs
once, repeated lines are matched by their number.  The blocks leave the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from .common import staged, text_of

#: Scripts written without blanks, where each character counts as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
LINE_WORD = rf"[{UNSPACED}]|[^\x20\x09-\x0D{UNSPACED}]+"


def line_keys(hashes: Sequence[int], words: Sequence[int], min_words: int) -> tuple[list[int | None], list[int]]:
    """What each line is found by, and how many lines that covers.

    A line of ``min_words`` words or more has its own hash.  A shorter one is hashed
    with the short lines after it, as many as it takes to have that many words; it has
    no key if there are too few, unless they are the whole document.
    """
    keys: list[int | None] = [None] * len(hashes)
    spans = [1] * len(hashes)
    end = total = 0
    whole = sum(words)
    for i, n in enumerate(words):
        if n >= min_words:
            keys[i] = hashes[i]
        if end <= i:
            end, total = i, 0
        while total < min_words and end < len(words) and words[end] < min_words:
            total += words[end]
            end += 1
        if 0 < n < min_words and (total >= min_words or total == whole):
            joined = b"".join(h.to_bytes(8, "little", signed=True) for h in hashes[i:end])
            keys[i], spans[i] = xxhash.xxh64_intdigest(joined) - (1 << 63), end - i
        total -= n
    return keys, spans


def fixed_points(a: Sequence[Hashable], b: Sequence[Hashable], usable: set) -> list[tuple[int, int]]:
    """The longest sequence, rising in both, of places of usable lines that occur once in each."""
    once_a, once_b = Counter(a), Counter(b)
    place = {x: i for i, x in enumerate(a) if once_a[x] == 1}
    pairs = [(place[x], j) for j, x in enumerate(b) if x in usable and once_b[x] == 1 and x in place]
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for k, (i, _) in enumerate(pairs):
        at = bisect_left(tops, i)
        before.append(piles[at - 1] if at else -1)
        if at == len(tops):
            tops.append(i)
            piles.append(k)
        else:
            tops[at], piles[at] = i, k
    out, k = [], piles[-1] if piles else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def _numbered(keys: Sequence[Hashable], usable: set) -> list[Hashable]:
    """Usable keys with how often each came before, so that none repeats; None for the others."""
    seen: Counter = Counter()
    out: list[Hashable] = []
    for x in keys:
        out.append((x, seen[x]) if x in usable else None)
        seen[x] += 1
    return out


def aligned_lines(a: Sequence[int], b: Sequence[int], usable: set[int],
                  keys: tuple[Sequence[int | None], Sequence[int | None]] | None = None) -> list[int]:
    """Lines of ``b`` inside blocks that stand in ``a`` too, in the order of the alignment.

    ``keys`` are what the lines of both are found by, if not the lines themselves.
    """
    keys_a, keys_b = keys or (a, b)
    taken: list[int] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        end_a, last_a, end_b, last_b = gaps.pop()
        part_a, part_b = keys_a[end_a:last_a], keys_b[end_b:last_b]
        shared = usable.intersection(part_a).intersection(part_b)
        if not shared:
            continue
        points = fixed_points(part_a, part_b, shared)
        if not points:
            numbered = _numbered(part_b, shared)
            points = fixed_points(_numbered(part_a, shared), numbered, set(numbered) - {None})
        for i, j in [(i + end_a, j + end_b) for i, j in points]:
            if i < end_a or j < end_b:
                continue
            low = 0
            while i - low > end_a and j - low > end_b and a[i - low - 1] == b[j - low - 1]:
                low += 1
            high = 1
            while i + high < last_a and j + high < last_b and a[i + high] == b[j + high]:
                high += 1
            taken += range(j - low, j + high)
            gaps.append((end_a, i - low, end_b, j - low))
            end_a, end_b = i + high, j + high
        gaps.append((end_a, last_a, end_b, last_b))
    return sorted(taken)


def shared_lines(a: Sequence[int], b: Sequence[int], usable: set[int], keys_a: Sequence[int | None],
                 keys_b: Sequence[int | None], spans: Sequence[int]) -> tuple[list[int], list[int]]:
    """Lines that leave ``b``, and the usable keys that are left; what an aligned block holds leaves ``b`` wherever it is repeated."""
    taken = set(aligned_lines(a, b, usable, (keys_a, keys_b)))
    found = {x for j, x in enumerate(keys_b) if x in usable and taken.issuperset(range(j, j + spans[j]))}
    for j, x in enumerate(keys_b):
        if x in found:
            taken.update(range(j, j + spans[j]))
    return sorted(taken), sorted(usable - found)


def remove_shared_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_words: int = 5,
                        keep: list[str] | None = None) -> DataFrame:
    """``doc``, ``n_lines``, ``removed`` (line numbers from 0) and ``kept`` (the text left) for every row of ``docs``.

    The later of two documents is that with the larger id; rows without an id come
    last, and among equal ids the order of the table decides.  Lines of ``min_words``
    words or more lead to a partner and fix an alignment, and so do successive shorter
    ones that have as many words together or are the whole document; others go where
    they adjoin such lines in both documents.  Null text has one empty line.
    """
    @F.arrow_udf("struct<keys: array<long>, spans: array<int>>")
    def keyed(hashes: pa.Array, words: pa.Array) -> pa.Array:
        found = [line_keys(h, w, min_words) for h, w in zip(hashes.to_pylist(), words.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([k for k, _ in found], pa.list_(pa.int64())),
                                           pa.array([n for _, n in found], pa.list_(pa.int32()))], ["keys", "spans"])

    columns = docs.columns if keep is None else keep
    split = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), F.col(doc_id).alias("id"),
                        F.monotonically_increasing_id().alias("row"), F.split(text_of(text), "\n").alias("lines"))
    hashes = F.transform("lines", lambda line: F.xxhash64(line))
    # Most lines are long, which their first words show; only the others are counted.
    long = rf"^[\x20\x09-\x0D]*+(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]++){{{max(min_words - 1, 0)}}}[^\x20\x09-\x0D]"
    words = F.transform("lines", lambda line: F.when(line.rlike(long), min_words).otherwise(F.regexp_count(line, F.lit(LINE_WORD))))
    rows = staged(split.select("*", hashes.alias("hashes"), keyed(hashes, words).alias("by")).select("doc", "id", "row", "lines", "hashes", "by.*"), "lines")
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    held = rows.select(order.alias("holder"), F.explode(F.array_distinct(F.array_compact("keys"))).alias("line"))
    first = held.groupBy("line").agg(F.min("holder").alias("other"), F.count(F.lit(1)).alias("holders")).where("holders > 1")
    open_ = held.join(first, "line").where("holder <> other").select("line", "holder", "other")
    later = rows.select(F.col("row").alias("later"), "hashes", "keys", "spans")
    earlier = rows.select(F.col("row").alias("earlier"), F.col("hashes").alias("before"), F.col("keys").alias("keys_before"))
    kind = held.schema["holder"].dataType
    schema = StructType([StructField("holder", kind), StructField("other", kind), StructField("removed", ArrayType(IntegerType())),
                         StructField("left", ArrayType(LongType()))])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared_lines(a, b, set(u), *rest) for a, b, u, *rest in zip(*(
                batch[c].to_pylist() for c in ("before", "hashes", "usable", "keys_before", "keys", "spans")))]
            yield pa.RecordBatch.from_arrays([batch["holder"], batch["other"], pa.array([r for r, _ in found], pa.list_(pa.int32())),
                                              pa.array([k for _, k in found], pa.list_(pa.int64()))], ["holder", "other", "removed", "left"])

    aligned = None
    while True:
        pairs = open_.groupBy("holder", "other").agg(F.collect_list("line").alias("usable"))
        both = pairs.join(later, F.col("holder.row") == F.col("later")).join(earlier, F.col("other.row") == F.col("earlier"))
        step = staged(both.select("holder", "other", "before", "hashes", "usable", "keys_before", "keys", "spans").mapInArrow(align, schema), "line-pairs")
        aligned = step if aligned is None else aligned.unionAll(step)
        left = step.select("holder", "other", F.explode("left").alias("line"))
        # All documents that still have a line have tried the same holders of it.
        tried = left.groupBy("line").agg(F.max("other").alias("tried"))
        held = staged(held.join(tried, "line").where("holder > tried").select("holder", "line"), "line-holders")
        following = held.groupBy("line").agg(F.min("holder").alias("next"))
        open_ = staged(left.join(following, "line").where("next < holder").select("line", "holder", F.col("next").alias("other")), "lines-left")
        if open_.isEmpty():
            break
    gone = aligned.groupBy(F.col("holder.row").alias("row")).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("removed")))).alias("removed"))
    # A merge join needs the same disk for each byte of text at every input size.
    result = rows.select("doc", "row", "lines").join(gone.hint("merge"), "row", "left")
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    left = F.transform(places, lambda i: F.get("lines", i))
    return result.select("doc", F.size("lines").cast("long").alias("n_lines"), F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
                         F.array_join(F.when(F.col("removed").isNull(), F.col("lines")).otherwise(left), "\n").alias("kept"))
