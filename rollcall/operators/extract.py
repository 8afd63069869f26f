"""Extraction: from fetched record pages to records and decoded ballots.

Only reading HTML leaves the JVM: one Arrow-batched ``mapInArrow`` pass per page
kind (see :mod:`rollcall.functions.html`).  Everything around it - validating urls,
choosing one page per record, typing dates, exploding and decoding ballots - is
built-in Spark, and pages are filtered and projected before the pass because
Catalyst cannot see inside it.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import html as H
from ..functions.text import iso_date, record_id_of
from ..session import work_partitions
from .graph import checkpointed

HOST = "records.example.org"

PARSED_FIELDS = [
    T.StructField("title", T.StringType()),
    T.StructField("agenda", T.StringType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("has_vote", T.BooleanType()),
    T.StructField("ballots", T.ArrayType(T.StringType())),
]

LISTING_FIELDS = [
    T.StructField("hrefs", T.ArrayType(T.StringType())),
    T.StructField("has_next", T.BooleanType()),
]


def identify_records(pages: DataFrame, host: str = HOST) -> DataFrame:
    """Every page row with its record_id (null for an invalid url) and reason: bad_url, bad_status or null."""
    rid = record_id_of(F.col("url"), host)
    return pages.select("url", "status", "fetched_at", rid.alias("record_id"), *[c for c in pages.columns if c not in ("url", "status", "fetched_at")]).withColumn(
        "reason", F.when(F.col("record_id").isNull(), "bad_url").when(F.col("status") != 200, "bad_status")
        .when(F.col("status").isNull(), "bad_status"))


def usable_pages(pages: DataFrame, host: str = HOST) -> DataFrame:
    """Pages with status 200 and a valid record url, with their record_id."""
    return identify_records(pages.where(F.col("status") == 200), host).where(F.col("reason").isNull()).drop("reason")


def winning_pages(pages: DataFrame, host: str = HOST, record_ids: DataFrame | None = None) -> DataFrame:
    """One usable page per record_id: the smallest (url, html).

    A partial ``min`` aggregate, so a record fetched over and over shrinks on the
    map side before its shuffle.  ``record_ids`` (a frame with a record_id column)
    restricts the pages before anything is shuffled or parsed.
    """
    usable = usable_pages(pages, host)
    if record_ids is not None:
        usable = usable.join(record_ids.select("record_id").distinct(), "record_id", "left_semi")
    best = usable.groupBy("record_id").agg(F.min(F.struct("url", "html")).alias("w"))
    return best.select("record_id", F.col("w.url").alias("url"), F.col("w.html").alias("html"))


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.TimestampNTZType):
        return pa.timestamp("us")
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(f"no Arrow type for {dt}")


def _map_html(df: DataFrame, fields: list[T.StructField], reader) -> DataFrame:
    """Replace the ``html`` column by the fields ``reader(html)`` returns, in one Arrow pass.

    Pages are first spread evenly over a fixed number of partitions: parsing is
    CPU-bound, and size-based partition merging would otherwise leave it in a few tasks.
    """
    df = df.repartition(work_partitions(df.sparkSession))
    keep = [f for f in df.schema.fields if f.name != "html"]
    schema = T.StructType(keep + fields)
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])
    keep_names = [f.name for f in keep]
    out_names = [f.name for f in fields]

    def run(batches):
        for batch in batches:
            htmls = batch.column("html").to_pylist()
            parsed = [reader(h) for h in htmls]
            cols = {n: batch.column(n) for n in keep_names}
            for i, n in enumerate(out_names):
                cols[n] = pa.array([p[i] for p in parsed], type=arrow_schema.field(n).type)
            yield pa.RecordBatch.from_pydict(cols, schema=arrow_schema)

    return df.mapInArrow(run, schema)


def read_records(pages: DataFrame) -> DataFrame:
    """Parse record pages: keeps every column but ``html`` and adds title, agenda, date_text, has_vote, ballots."""
    return _map_html(pages, PARSED_FIELDS, H.read_record_page)


def read_listings(pages: DataFrame) -> DataFrame:
    """Parse listing pages: keeps every column but ``html`` and adds hrefs and has_next."""
    return _map_html(pages, LISTING_FIELDS, H.read_listing_page)


FIELD = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("first_child", T.StringType()),
    T.StructField("pieces", T.ArrayType(T.StringType())),
])
FIELDS_FIELDS = [T.StructField("title", T.StringType()), T.StructField("fields", T.ArrayType(FIELD))]
RECORD_LABELS = ("Agenda", "Vote date", "Vote")


def extract_fields(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(titles, fields) of record pages from one Arrow pass.

    titles: (record_id, title).  fields: (record_id, pos, label, value) with value a
    struct of the value element's text, first child text and ballot pieces; pos
    numbers a page's labelled rows from 0 in document order.
    """
    # Both outputs read the parse, so it is materialised once.
    read = checkpointed(_map_html(pages.select("record_id", "html"), FIELDS_FIELDS, _fields_row))
    titles = read.select("record_id", "title")
    fields = read.select("record_id", F.posexplode("fields").alias("pos", "f")).select(
        "record_id", F.col("pos").cast("long").alias("pos"), F.col("f.label").alias("label"),
        F.struct(F.col("f.text").alias("text"), F.col("f.first_child").alias("first_child"),
                 F.col("f.pieces").alias("pieces")).alias("value"))
    return titles, fields


def _fields_row(html):
    title, fields = H.read_fields(html)
    return (title, [{"label": a, "text": b, "first_child": c, "pieces": d} for a, b, c, d in fields])


def assemble_records(titles: DataFrame, fields: DataFrame, labels=RECORD_LABELS) -> DataFrame:
    """Pivot the labelled fields into records; the last repeat of a label wins.

    agenda is the Agenda value's first child text, date_text the Vote date text,
    ballots the Vote pieces; has_vote tells whether a Vote label exists.  Other
    labels are ignored.  Same columns as :func:`read_records`.
    """
    wanted = fields.where(F.col("label").isin(*labels))
    pivoted = wanted.groupBy("record_id").pivot("label", list(labels)).agg(F.max_by("value", "pos"))
    agenda, date, vote = labels
    return titles.join(pivoted, "record_id", "left").select(
        "record_id", "title",
        F.col(f"`{agenda}`.first_child").alias("agenda"),
        F.col(f"`{date}`.text").alias("date_text"),
        F.col(f"`{vote}`").isNotNull().alias("has_vote"),
        F.coalesce(F.col(f"`{vote}`.pieces"), F.array().cast("array<string>")).alias("ballots"))


def typed_records(parsed: DataFrame) -> DataFrame:
    """Add vote_date (valid ISO date or null) and reason: no_agenda, else bad_date, else null."""
    return parsed.withColumn("vote_date", iso_date(F.col("date_text"))).withColumn(
        "reason", F.when(F.col("agenda").isNull(), "no_agenda").when(F.col("vote_date").isNull(), "bad_date"))


def parse_archive(pages: DataFrame, host: str = HOST, record_ids: DataFrame | None = None) -> DataFrame:
    """One parsed record per record_id from its winning page, ballots included.

    ``record_ids`` limits the parse to those records (the parse itself is opaque to
    Catalyst, so the filter must come first).
    """
    return typed_records(read_records(winning_pages(pages, host, record_ids)))


def record_rows(parsed: DataFrame) -> DataFrame:
    return parsed.select("record_id", "title", "agenda", "vote_date", "has_vote", "reason")


def ballot_country(ballot: Column) -> Column:
    voter = F.length(F.substring_index(ballot, " ", 1)) <= 1
    return F.when(voter, ballot.substr(F.lit(3), F.length(ballot))).otherwise(ballot)


def decode_ballots(ballots: DataFrame, col: str = "ballot") -> DataFrame:
    """Add code, country, yes, no and absent from each ballot string.

    The code is the text before the first space.  A code longer than one character
    marks a non-voter whose whole ballot is the country; otherwise the country
    starts at the third character and Y, N or A (case-sensitive) sets a flag.
    """
    b = F.col(col)
    code = F.substring_index(b, " ", 1)
    voter = F.length(code) <= 1
    return ballots.select(
        "*",
        code.alias("code"),
        ballot_country(b).alias("country"),
        (voter & (code == "Y")).alias("yes"),
        (voter & (code == "N")).alias("no"),
        (voter & (code == "A")).alias("absent"),
    )


def explode_ballots(parsed: DataFrame) -> DataFrame:
    """One row per ballot piece of records with a Vote label: record_id, pos, ballot and decoded fields."""
    pieces = parsed.where(F.col("has_vote")).select("record_id", F.posexplode("ballots").alias("pos", "ballot"))
    return decode_ballots(pieces.withColumn("pos", F.col("pos").cast("long")))


def first_ballots(ballots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ballots into the lowest-pos ballot per (record_id, country) and the later repeats."""
    w = Window.partitionBy("record_id", "country").orderBy("pos")
    ranked = ballots.withColumn("_k", F.row_number().over(w))
    return ranked.where("_k = 1").drop("_k"), ranked.where("_k > 1").drop("_k")


def unknown_vote_codes(ballots: DataFrame) -> DataFrame:
    unknown = ballots.where((F.length("code") <= 1) & ~F.col("code").isin("Y", "N", "A"))
    return unknown.groupBy("code").agg(F.count(F.lit(1)).cast("long").alias("n_ballots"),
                                       F.count_distinct("record_id").cast("long").alias("n_records"))


def reject_summary(pages: DataFrame, host: str = HOST) -> DataFrame:
    """Counts of every reason the load would reject a page, a record or a ballot."""
    ident = identify_records(pages.select("url", "status", "fetched_at"), host)
    bad_url = ident.where(F.col("reason") == "bad_url").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("bad_url").alias("reason"), F.lit("page").alias("unit"), "n")
    per_record = ident.where(F.col("record_id").isNotNull()).groupBy("record_id").agg(
        F.bool_or(F.col("status") == 200).alias("ok"))
    unavailable = per_record.where(~F.col("ok")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("unavailable").alias("reason"), F.lit("record").alias("unit"), "n")
    # All counts of parsed records come from one aggregate, so every page is parsed once.
    countries = F.transform("ballots", ballot_country)
    repeats = F.when(F.col("has_vote"), F.size("ballots") - F.size(F.array_distinct(countries))).otherwise(0)
    totals = parse_archive(pages, host).agg(
        F.count_if(F.col("reason") == "no_agenda").alias("no_agenda"), F.count_if(F.col("reason") == "bad_date").alias("bad_date"),
        F.count_if(~F.col("has_vote")).alias("no_vote"), F.coalesce(F.sum(repeats), F.lit(0)).alias("repeated_country"))
    units = {"no_agenda": "record", "bad_date": "record", "no_vote": "record", "repeated_country": "ballot"}
    counts = totals.select(F.inline(F.array(*[
        F.struct(F.lit(reason).alias("reason"), F.lit(unit).alias("unit"), F.col(reason).cast("long").alias("n"))
        for reason, unit in units.items()])))
    out = bad_url.unionByName(unavailable).unionByName(counts)
    return out.where(F.col("n") > 0).select("reason", "unit", F.col("n").cast("long").alias("n"))


def duplicate_fetch_report(pages: DataFrame, host: str = HOST) -> DataFrame:
    """Records fetched two or more times (any status), with distinct bodies and the fetch time span."""
    ident = identify_records(pages, host).where(F.col("record_id").isNotNull())
    per_body = ident.groupBy("record_id", F.xxhash64("html").alias("h"), F.sha2("html", 256).alias("s")).agg(
        F.count(F.lit(1)).alias("n"), F.min("fetched_at").alias("lo"), F.max("fetched_at").alias("hi"))
    out = per_body.groupBy("record_id").agg(
        F.sum("n").cast("long").alias("n_fetches"), F.count(F.lit(1)).cast("long").alias("n_distinct_html"),
        F.min("lo").alias("first_fetched"), F.max("hi").alias("last_fetched"))
    return out.where(F.col("n_fetches") >= 2)


def changed_records(pages: DataFrame, host: str = HOST) -> DataFrame:
    """Records whose usable pages, each parsed on its own, disagree on content.

    Identical bodies of one record are parsed once (with their page count), so a
    record fetched over and over costs one parse per distinct body.
    """
    bodies = usable_pages(pages, host).groupBy("record_id", "html").agg(F.count(F.lit(1)).alias("n"))
    parsed = typed_records(read_records(bodies))
    per_version = parsed.groupBy(
        "record_id", "title", "agenda", "vote_date", F.struct("has_vote", "ballots").alias("bv")).agg(F.sum("n").alias("n"))
    out = per_version.groupBy("record_id").agg(
        F.sum("n").cast("long").alias("n_pages"), F.count(F.lit(1)).cast("long").alias("n_versions"),
        (F.count_distinct(F.coalesce(F.col("title"), F.lit("\u0000null"))) > 1).alias("title_differs"),
        (F.count_distinct(F.struct(F.col("agenda").isNull(), F.coalesce("agenda", F.lit("")))) > 1).alias("agenda_differs"),
        (F.count_distinct(F.struct(F.col("vote_date").isNull(), F.coalesce("vote_date", F.lit("1970-01-01").cast("date")))) > 1).alias("date_differs"),
        (F.count_distinct(F.to_json("bv")) > 1).alias("ballots_differ"))
    return out.where(F.col("n_versions") >= 2)


def late_arrivals(pages_with_order: DataFrame, block_rows: int = 65536) -> DataFrame:
    """Lag of each row behind the latest fetch time of all rows stored before it, bucketed.

    Rows are ordered by (file, row index).  The running maximum is computed in
    blocks: a per-block maximum, a prefix maximum over blocks (one row per block),
    then a window inside each block - so no window spans the whole table.
    """
    df = pages_with_order.select("file", "row_index", "fetched_at").withColumn(
        "blk", F.floor(F.col("row_index") / block_rows).cast("long"))
    blocks = df.groupBy("file", "blk").agg(F.max("fetched_at").alias("bmax"))
    prior = blocks.select("file", "blk", F.max("bmax").over(
        Window.orderBy("file", "blk").rowsBetween(Window.unboundedPreceding, -1)).alias("prior"))
    inner = Window.partitionBy("file", "blk").orderBy("row_index").rowsBetween(Window.unboundedPreceding, -1)
    running = df.withColumn("inner", F.max("fetched_at").over(inner)).join(prior, ["file", "blk"])
    before = F.greatest(F.col("inner"), F.col("prior"))
    lag_us = (F.unix_micros(F.to_timestamp(before)) - F.unix_micros(F.to_timestamp(F.col("fetched_at"))))
    lagged = running.withColumn("lag", F.when(lag_us > 0, lag_us))
    hour = 3_600_000_000
    bucket = (F.when(F.col("lag").isNull(), "on_time").when(F.col("lag") < hour, "under_1h")
              .when(F.col("lag") < 24 * hour, "1h_to_24h").otherwise("over_24h"))
    return lagged.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).cast("long").alias("n_rows"),
                                                      F.max("lag").cast("long").alias("max_lag_us"))
