"""Names and titles that nearly coincide: typing errors in country names, resolutions brought again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import fold_name
from .graph import checkpointed
from .pairs import block_masks, common

#: A word of a title: letters, marks and digits of any script.
TITLE_WORD = r"[\p{L}\p{M}\p{Nd}]+"


def close_names(names: DataFrame) -> DataFrame:
    """(first, second), first < second: distinct values of ``name`` that a single typing error turns into each other.

    An error adds, drops or replaces one character or swaps two neighbours.  Names are
    found by what is left of them without one character, so no name is compared with all
    others: two of one length share such a rest where a character was replaced (same
    place) or swapped (same character, next place), and a longer one has the shorter as a rest.
    """
    rests = names.where("name <> ''").select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("place")).select(
        "name", "place", F.expr("substr(name, place, 1)").alias("dropped"),
        F.expr("concat(left(name, place - 1), substr(name, place + 1))").alias("rest"))
    a, b = rests.alias("a"), rests.alias("b")
    one_place = F.expr("a.place = b.place or (abs(a.place - b.place) = 1 and a.dropped = b.dropped)")
    same_length = a.join(b, F.expr("a.rest = b.rest and a.name < b.name")).where(one_place).select(
        F.col("a.name").alias("first"), F.col("b.name").alias("second"))
    shorter = names.select(F.col("name").alias("rest")).join(rests, "rest").select(
        F.least("rest", "name").alias("first"), F.greatest("rest", "name").alias("second"))
    return same_length.union(shorter).distinct()


def misspelled_countries(vote: DataFrame) -> DataFrame:
    """(misspelled, likely_name, n_rows, n_likely_rows): countries that are probably a typing error of another.

    Names are compared without regard to case and white space.  Two that both voted on some
    resolution are different countries.  The name with fewer vote rows is the error, of
    equally common ones the greater; a name may appear in several pairs.
    """
    raw = vote.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("n")).withColumn("name", fold_name(F.col("country")))
    names = raw.groupBy("name").agg(F.sum("n").alias("n"))
    pairs = close_names(names)
    wanted = pairs.select(F.explode(F.array("first", "second")).alias("name")).distinct()
    held = block_masks(vote, {"held": F.lit(True)}).join(raw.join(wanted, "name").select("country", "name"), "country").groupBy(
        "blk", "name").agg(F.bit_or("held").alias("held"))
    together = (pairs.join(held.select(F.col("name").alias("first"), "blk", F.col("held").alias("x")), "first")
                .join(held.select(F.col("name").alias("second"), "blk", F.col("held").alias("y")), ["second", "blk"])
                .where(common(F.col("x"), F.col("y")) > 0).select("first", "second").distinct())
    left = pairs.join(together, ["first", "second"], "left_anti")
    known = left.join(names.select(F.col("name").alias("first"), F.col("n").alias("n1")), "first").join(
        names.select(F.col("name").alias("second"), F.col("n").alias("n2")), "second")
    ends = F.array_sort(F.array(F.struct(F.col("n1").alias("n"), (-F.lit(1)).alias("order"), F.col("first").alias("name")),
                                F.struct(F.col("n2").alias("n"), (-F.lit(2)).alias("order"), F.col("second").alias("name"))))
    return known.select(ends.alias("e")).select(
        F.expr("e[0].name").alias("misspelled"), F.expr("e[1].name").alias("likely_name"),
        F.expr("e[0].n").alias("n_rows"), F.expr("e[1].n").alias("n_likely_rows"))


def word_pairs(title: Column) -> Column:
    """The distinct ordered pairs of neighbouring words, in lower case."""
    words = F.regexp_extract_all(F.lower(title), F.lit(TITLE_WORD), F.lit(0))
    return F.array_distinct(F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.when(b.isNotNull(), F.concat_ws(" ", a, b))))


def likely_pairs(sized: DataFrame, threshold: float) -> DataFrame:
    """(a, b), a < b: all rows of ``sized`` (id, items, n) that share ``threshold`` of their union, and few others.

    All items have one order, rare ones first.  Similar sets have two of their first items in
    common, so a set is filed under every two of as many first items as it could miss and two
    more.  Sets that meet are compared by what could still be shared behind the place where
    they met and by the parity of their hashed items, before any set is fetched.
    """
    items = sized.select("id", "n", F.explode("items").alias("item"))
    counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("held"))
    place = F.xxhash64("item")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    odd = [F.bit_xor(F.when(place.bitwiseAND(64) == half, bit).otherwise(F.lit(0).cast("long"))).alias(name) for half, name in ((0, "odd1"), (64, "odd2"))]
    ordered = items.join(counts, "item").groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("held", "item"))).alias("items"), *odd)
    # The small term keeps a product such as 0.8 * 35 from being rounded up past its integer.
    needed = F.ceil(F.col("n") * threshold - 1e-9).cast("int")
    first = ordered.withColumn("needed", needed).withColumn("first", F.expr("slice(items, 1, n - needed + 2)")).withColumn(
        "first", F.expr("filter(transform(first, (x, i) -> struct(x.held, x.item, i AS place)), x -> x.held > 1)"))
    # ``most`` is what two sets can share if these are the first items that they share.
    pairs = "flatten(transform(first, (x, i) -> transform(slice(first, 1, i), y -> struct(xxhash64(y.item, x.item) AS key, n - x.place + 1 AS most))))"
    single = "if(needed < 2, transform(first, x -> struct(xxhash64(x.item) AS key, n - x.place AS most)), array())"
    filed = first.select("id", "n", "odd1", "odd2", F.explode(F.expr(f"concat({pairs}, {single})")).alias("at")).select("id", "n", "odd1", "odd2", "at.*")
    shared_at_least = F.ceil((F.col("x.n") + F.col("y.n")) * (threshold / (1 + threshold)) - 1e-9)
    differ = F.expr("bit_count(x.odd1 ^ y.odd1) + bit_count(x.odd2 ^ y.odd2)")
    return filed.alias("x").join(filed.alias("y").hint("merge"), F.expr("x.key = y.key and x.id < y.id")).where(
        (F.expr("least(x.most, y.most)") >= shared_at_least) & (differ <= F.col("x.n") + F.col("y.n") - 2 * shared_at_least)).select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """(a, b, similarity), a < b: rows of ``sets`` (id, items) that share at least ``threshold`` of their union."""
    sized = sets.withColumn("n", F.size("items"))
    one = sized.select(F.col("id").alias("a"), F.col("items").alias("p"), F.col("n").alias("np")).hint("merge")
    other = sized.select(F.col("id").alias("b"), F.col("items").alias("q"), F.col("n").alias("nq")).hint("merge")
    both = likely_pairs(sized, threshold).join(one, "a").join(other, "b")
    shared = F.size(F.array_intersect("p", "q"))
    return both.select("a", "b", (shared / (F.col("np") + F.col("nq") - shared)).alias("similarity")).where(F.col("similarity") >= threshold)


def retabled_resolutions(resolution: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(earlier_name, later_name, similarity): resolutions put to a vote again later under nearly the same title.

    Titles are compared by their pairs of neighbouring words.  A name stored several times
    has its smallest title and date; names without a date or with fewer than two words are left out.
    """
    named = resolution.where(F.col("resolution_name").isNotNull()).groupBy("resolution_name").agg(
        F.min("title").alias("title"), F.min("vote_date").alias("day")).where("day is not null")
    titled = named.select("resolution_name", "day", F.array_sort(F.array_compact(word_pairs(F.col("title")))).alias("items")).where(F.size("items") > 0)
    # Equal titles are compared with others once, under the smallest of their names.
    sets = titled.groupBy("items").agg(F.min("resolution_name").alias("id"))
    members = titled.join(sets, "items").select("id", "resolution_name", "day")
    links = checkpointed(similar_sets(sets, threshold))
    every = links.union(links.select("b", "a", "similarity")).union(sets.select("id", F.col("id").alias("b"), F.lit(1.0)))
    return (every.join(members.select(F.col("id").alias("a"), F.col("resolution_name").alias("earlier_name"), F.col("day").alias("before")), "a")
            .join(members.select(F.col("id").alias("b"), F.col("resolution_name").alias("later_name"), F.col("day").alias("after")), "b")
            .where("before < after").select("earlier_name", "later_name", "similarity"))
