"""Loading parsed records into the agenda, resolution and vote tables.

A load runs in two phases:

1. **Stage.**  Work out every new row - agendas by exact title, resolutions by
   record id, votes by (resolution, country) - with ids above the stored maxima,
   and write them, plus the rejects, to a staging folder.  Once the staging folder
   is complete it is never recomputed, so ids are fixed before anything is
   appended.
2. **Append.**  Append agenda, then resolution, then vote rows, each skipping rows
   whose key the table already holds.  A load stopped after any append is
   completed by running it again with the same staging folder, and running a
   finished load again appends nothing.

Parquet has no transactions; this order (durable staging, parents first, key
skips) gives the same end state as one uninterrupted run.  It assumes one writer
per store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import number_new_keys
from ..functions.text import record_id_of
from ..sources import fs
from ..sources.store import StoredTables, TableStore
from ..sources.tables import REJECTS, STORED_TABLES, write_table
from .extract import HOST, explode_ballots, first_ballots
from .graph import checkpointed

STAGED = ("agenda", "resolution", "vote", "rejects", "loaded")


def validate_year(year) -> int:
    """A year must be a four-digit integer."""
    text = str(year)
    if isinstance(year, bool) or not text.isdigit() or len(text) != 4:
        raise ValueError(f"year must be a four-digit integer, got {year!r}")
    return int(text)


def max_id(df: DataFrame) -> int:
    """The largest stored id (0 for an empty table): one aggregate, read as a scalar."""
    return int(df.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")).first()[0])


def agenda_lookup(agenda: DataFrame) -> DataFrame:
    """(title, agenda_id): the smallest stored id of every non-null title."""
    return agenda.where(F.col("title").isNotNull() & F.col("id").isNotNull()).groupBy("title").agg(
        F.min("id").alias("agenda_id"))


def new_agendas(texts: DataFrame, agenda: DataFrame) -> DataFrame:
    """(title, id) for every distinct text not yet stored as a title, ids above the stored maximum."""
    fresh = texts.select(F.col("agenda").alias("title")).where("title is not null").distinct() \
        .join(agenda.where(F.col("title").isNotNull()).select("title"), "title", "left_anti")
    return number_new_keys(fresh, ["title"], max_id(agenda), out="id").select("title", "id")


def _reject(df: DataFrame, url: F.Column, rid: F.Column, reason: F.Column, detail: F.Column) -> DataFrame:
    return df.select(url.cast("string").alias("url"), rid.cast("string").alias("record_id"),
                     reason.cast("string").alias("reason"), detail.cast("string").alias("detail"))


@dataclass
class StagedLoad:
    """The staged rows of one load, read back from the staging folder."""

    agenda: DataFrame
    resolution: DataFrame
    vote: DataFrame
    rejects: DataFrame
    loaded: DataFrame


def plan_load(links: DataFrame | None, parsed: DataFrame, pages_ident: DataFrame, store: StoredTables,
              host: str = HOST) -> dict[str, DataFrame]:
    """Compute the new rows of a load (not yet written).

    ``links`` holds the discovered record urls to load (None loads every parsed
    record); ``parsed`` is the parsed archive (one winning page per record id), which
    may lack records that are stored already;
    ``pages_ident`` holds (url, record_id, status) of every fetched page, to tell
    unavailable from missing records.
    """
    agenda, resolution = store.agenda, store.resolution
    rejects = []
    if links is not None:
        keyed = links.select("url", record_id_of(F.col("url"), host).alias("record_id"))
        rejects.append(_reject(keyed.where(F.col("record_id").isNull()), F.col("url"), F.lit(None), F.lit("bad_url"),
                               F.lit("the url names no record")))
        wanted = keyed.where(F.col("record_id").isNotNull())
        first_url = wanted.groupBy("record_id").agg(F.min("url").alias("url"))
        candidates = parsed.drop("url").join(first_url.select("record_id"), "record_id", "left_semi")
        usable = pages_ident.where((F.col("status") == 200) & F.col("record_id").isNotNull())
        absent = first_url.join(usable.select("record_id"), "record_id", "left_anti")
        seen = pages_ident.where(F.col("record_id").isNotNull()).select("record_id").distinct().withColumn("_seen", F.lit(True))
        absent = absent.join(seen, "record_id", "left")
        rejects.append(_reject(absent, F.col("url"), F.col("record_id"), F.lit("unavailable"),
                               F.when(F.col("_seen").isNotNull(), "no usable page").otherwise("no page")))
        urls = first_url
    else:
        candidates = parsed.drop("url")
        urls = pages_ident.where(F.col("record_id").isNotNull()).groupBy("record_id").agg(F.min("url").alias("url"))

    fresh = candidates.join(store.record_ids(), "record_id", "left_anti").join(urls, "record_id", "left")
    bad = fresh.where(F.col("reason").isNotNull())
    rejects.append(_reject(bad, F.col("url"), F.col("record_id"), F.col("reason"), F.coalesce("date_text", F.lit(""))))
    good = fresh.where(F.col("reason").isNull())
    rejects.append(_reject(good.where(~F.col("has_vote")), F.col("url"), F.col("record_id"), F.lit("no_vote"),
                           F.lit("the page has no Vote label")))

    added_agenda = checkpointed(new_agendas(good, agenda))
    lookup = agenda_lookup(agenda).unionByName(added_agenda.select("title", F.col("id").alias("agenda_id")))
    res_ids = number_new_keys(good.select("record_id"), ["record_id"], max_id(resolution), out="id")
    # Every staged table reads these two; checkpointing them keeps the staging
    # writes from re-running the joins above once per table.
    new_res = checkpointed(
        good.join(res_ids, "record_id").join(lookup.withColumnRenamed("title", "agenda"), "agenda", "left")
        .select("id", "title", "agenda_id", F.col("record_id").alias("resolution_name"), "vote_date", "agenda", "url"))
    ballots = checkpointed(explode_ballots(good.select("record_id", "has_vote", "ballots")))
    first, repeats = first_ballots(ballots)
    rejects.append(_reject(repeats.join(urls, "record_id", "left"), F.col("url"), F.col("record_id"),
                           F.lit("repeated_country"), F.concat(F.lit("pos "), F.col("pos").cast("string"), F.lit(": "), F.col("ballot"))))
    new_vote = first.join(new_res.select(F.col("resolution_name").alias("record_id"), "id"), "record_id").select(
        F.col("id").alias("resolution_id"), "country", "yes", "no", "absent")
    loaded = (new_res.join(new_vote.groupBy("resolution_id").agg(F.count(F.lit(1)).alias("n")),
                           new_res["id"] == F.col("resolution_id"), "left")
              .select("resolution_name", "title", "agenda", "vote_date", F.coalesce("n", F.lit(0)).cast("long").alias("n_votes")))
    all_rejects = rejects[0]
    for r in rejects[1:]:
        all_rejects = all_rejects.unionByName(r)
    return {
        "agenda": added_agenda.select("id", "title"),
        "resolution": new_res.select("id", "title", "agenda_id", "resolution_name", "vote_date"),
        "vote": new_vote,
        "rejects": all_rejects,
        "loaded": loaded,
    }


def stage(spark: SparkSession, plan, staging: str) -> StagedLoad:
    """Write the planned rows to ``staging`` unless a complete staging is already there; read them back.

    ``plan`` is a function returning the rows of :func:`plan_load`; it is only
    called when the staging folder is not complete.
    """
    marker = f"{staging}/_staged"
    if not fs.is_complete(spark, marker):
        rows = plan()
        for name in STAGED:
            write_table(rows[name], f"{staging}/{name}", mode="overwrite")
        write_table(spark.createDataFrame([("staged",)], "state string"), marker, mode="overwrite")
    read = {name: spark.read.parquet(f"{staging}/{name}") for name in STAGED}
    return StagedLoad(**read)


def append_staged(store: TableStore, staged: StagedLoad, tables=STORED_TABLES) -> None:
    """Append staged rows parents first, skipping keys each table already holds."""
    keys = {"agenda": ["title"], "resolution": ["resolution_name"], "vote": ["resolution_id", "country"]}
    for name in ("agenda", "resolution", "vote"):
        if name not in tables:
            continue
        rows = getattr(staged, name)
        stored = store.read(name)
        if name == "vote":
            # New resolutions have new ids, so only a repeated append finds any of them stored.
            first, last = rows.agg(F.min("resolution_id"), F.max("resolution_id")).first()
            stored = stored.where(F.col("resolution_id").between(first, last))
        existing = stored.select(*keys[name]).where(
            " and ".join(f"{k} is not null" for k in keys[name])).distinct()
        store.append(name, rows.join(existing, keys[name], "left_anti"))


def empty_rejects(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], REJECTS)
