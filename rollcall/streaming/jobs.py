"""Structured Streaming jobs over tables that grow by new files.

Each job reads its table with ``readStream`` (explicit schema, a bounded number of
files per micro-batch) and keeps its progress in a checkpoint folder, so a
stopped job resumes where it stopped.  Results that must be exact whatever the
arrival order are merged per micro-batch in ``foreachBatch`` into maintained
tables whose writes are idempotent per batch id (see
:mod:`rollcall.operators.incremental`); a replayed batch changes nothing.  The
jobs run with ``availableNow`` triggers: process everything present, then stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import discover as dc
from ..operators import extract as ex
from ..operators import load as ld
from ..operators.incremental import AllianceMatrixStore, MaintainedResult, VoteTallyStore
from ..session import new_work_dir
from ..sources import fs
from ..sources.store import TableStore
from ..sources.tables import LISTING_PAGES, RECORD_PAGES, VOTE, scan_table, table_path, write_table


#: New files that one micro-batch takes, at most.
FILES_PER_BATCH = 100
#: Bytes of new vote files that one micro-batch takes, at most.  Votes often arrive in many small files.
VOTES_PER_BATCH = 1 << 27


def stream_path(spark: SparkSession, root: str, name: str) -> str:
    """A path the file stream source accepts: the table folder, or an exact glob for a single file."""
    path = table_path(spark, root, name)
    if fs.is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, root: str, name: str, schema: T.StructType, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(stream_path(spark, root, name)))


def read_votes(spark: SparkSession, root: str) -> DataFrame:
    """The vote stream in batches of one size, since merging a batch costs about the same for few votes as for many."""
    return spark.readStream.schema(VOTE).option("maxBytesPerTrigger", VOTES_PER_BATCH).parquet(stream_path(spark, root, "vote"))


def run_batches(stream: DataFrame, checkpoint: str, fn) -> None:
    """Run ``fn(batch_df, batch_id)`` over everything available, then stop."""
    query = (stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_alliance_matrix(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Keep the alliance matrix current as vote files arrive; returns the matrix after all of them."""
    work = work or new_work_dir(spark, "stream-alliance-matrix")
    store = AllianceMatrixStore(spark, f"{work}/matrix")
    run_batches(read_votes(spark, root), f"{work}/checkpoint", lambda df, bid: store.apply(df, bid))
    return store.value()


def stream_vote_tally(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Keep per-resolution ballot counts of distinct vote rows current as vote files arrive."""
    work = work or new_work_dir(spark, "stream-vote-tally")
    store = VoteTallyStore(spark, f"{work}/tally")
    run_batches(read_votes(spark, root), f"{work}/checkpoint", lambda df, bid: store.apply(df, bid))
    return store.value()


def stream_fetch_counts_hourly(spark: SparkSession, root: str, work: str | None = None,
                               lateness: str = "1 hour") -> DataFrame:
    """Fetches per hour of fetched_at; rows later than the watermark are dropped by Spark's state store.

    Windows are emitted in update mode and upserted into a maintained table, so
    the last open windows are in the result too when the stream stops.
    """
    work = work or new_work_dir(spark, "stream-fetch-counts")
    value = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                          T.StructField("window_end", T.TimestampNTZType()),
                          T.StructField("n_fetches", T.LongType())])
    table = MaintainedResult(spark, f"{work}/counts", value, value)
    # Watermarks need a zoned timestamp; the stored wall-clock times are read in the session zone.
    counts = (read_stream(spark, root, "record_pages", RECORD_PAGES)
              .select(F.col("fetched_at").cast("timestamp").alias("ts"))
              .withWatermark("ts", lateness)
              .groupBy(F.window("ts", "1 hour")).agg(F.count(F.lit(1)).alias("n_fetches"))
              .select(F.col("window.start").cast("timestamp_ntz").alias("window_start"),
                      F.col("window.end").cast("timestamp_ntz").alias("window_end"), "n_fetches"))

    def merge(df: DataFrame, bid: int) -> None:
        done = table.committed()
        if bid in done:
            return
        changed = df.cache()
        kept = table.value(done).join(changed.select("window_start"), "window_start", "left_anti")
        table.commit(bid, changed, kept.unionByName(changed))
        changed.unpersist()

    query = (counts.writeStream.outputMode("update").foreachBatch(merge)
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return table.value()


def _best_fetch(df: DataFrame) -> DataFrame:
    """Per (url, html): earliest non-null fetched_at (null if none), then smallest status."""
    key = F.struct(F.col("fetched_at").isNull().alias("late"), "fetched_at", "status")
    return (df.groupBy("url", "html").agg(F.min(key).alias("b"))
            .select("url", "html", F.col("b.status").alias("status"), F.col("b.fetched_at").alias("fetched_at")))


def stream_dedupe_pages(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Keep each distinct (url, html) once, with its earliest fetch, from the record-page stream.

    Kept rows go to an append-only table: a page is appended when first seen and
    again only when a later batch brings an earlier fetch of it.  The result reads
    the best row per page from that table.
    """
    work = work or new_work_dir(spark, "stream-dedupe-pages")
    kept = f"{work}/kept"
    row = T.StructType(list(RECORD_PAGES.fields) + [T.StructField("h", T.StringType())])
    table = MaintainedResult(spark, kept, row, row)

    def merge(df: DataFrame, bid: int) -> None:
        done = table.committed()
        if bid in done:
            return
        cand = _best_fetch(df).withColumn("h", F.sha2("html", 256))
        have = table.covered(done).groupBy("url", "h").agg(
            F.min(F.struct(F.col("fetched_at").isNull().alias("late"), "fetched_at", "status")).alias("old"))
        better = (cand.join(have, ["url", "h"], "left")
                  .where(F.col("old").isNull() | (F.struct(F.col("fetched_at").isNull(), "fetched_at", "status") < F.col("old")))
                  .select("url", "html", "status", "fetched_at", "h"))
        write_table(better, f"{kept}/rows/batch={bid}", mode="overwrite")
        write_table(spark.createDataFrame([(bid,)], "batch long"), f"{kept}/commits/batch={bid}", mode="overwrite")

    run_batches(read_stream(spark, root, "record_pages", RECORD_PAGES), f"{work}/checkpoint", merge)
    return _best_fetch(table.covered(table.committed()).drop("h"))


def stream_listing_discovery(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Discovered links per year, kept current as listing pages arrive; a newer fetch replaces a page."""
    work = work or new_work_dir(spark, "stream-listing-discovery")
    pages = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("page_offset", T.LongType()),
                          T.StructField("age", T.LongType()), T.StructField("html", T.StringType()),
                          T.StructField("hrefs", T.ArrayType(T.StringType())), T.StructField("has_next", T.BooleanType())])
    state = MaintainedResult(spark, f"{work}/pages", pages, pages)
    age = F.expr("timestampdiff(MICROSECOND, fetched_at, TIMESTAMP_NTZ'2400-01-01 00:00:00')")

    def winners(df: DataFrame) -> DataFrame:
        best = df.groupBy("year", "page_offset").agg(F.min(F.struct("age", "html", "hrefs", "has_next")).alias("w"))
        return best.select("year", "page_offset", "w.age", "w.html", "w.hrefs", "w.has_next")

    def merge(df: DataFrame, bid: int) -> None:
        done = state.committed()
        if bid in done:
            return
        batch = dc.listing_keys(df).withColumn("age", age)
        best_in_batch = batch.groupBy("year", "page_offset").agg(F.min(F.struct("age", "html")).alias("w")).select(
            "year", "page_offset", "w.age", "w.html")
        fresh = ex.read_listings(best_in_batch).join(best_in_batch.select("year", "page_offset", "html"),
                                                     ["year", "page_offset"])
        merged = winners(state.value(done).unionByName(fresh.select(*[f.name for f in pages.fields])))
        state.commit(bid, fresh.select(*[f.name for f in pages.fields]), merged)

    run_batches(read_stream(spark, root, "listing_pages", LISTING_PAGES), f"{work}/checkpoint", merge)
    return dc.discover_links(state.value().select("year", "page_offset", "hrefs", "has_next"))


def stream_record_ingest(spark: SparkSession, root: str, store: TableStore | None = None,
                         work: str | None = None) -> DataFrame:
    """Load record pages into the store as they arrive; each micro-batch is staged, then appended parents first."""
    work = work or new_work_dir(spark, "stream-record-ingest")
    if store is None:
        store = TableStore(spark, f"{work}/store")
        if not all(fs.is_complete(spark, store.path(n)) for n in ("agenda", "resolution", "vote")):
            TableStore.create(spark, store.root, *(scan_table(spark, root, n, optional=True) for n in ("agenda", "resolution", "vote")),
                              mode="overwrite")

    def load(df: DataFrame, bid: int) -> None:
        staging = f"{work}/staging/batch={bid}"
        ident = ex.identify_records(df)
        write_table(ident.where(F.col("reason").isNotNull()).select("url", "status", "reason"),
                    f"{work}/quarantine/batch={bid}", mode="overwrite")

        def plan():
            usable = ident.where(F.col("reason").isNull()).select("record_id", "url", "html")
            wanted = usable.join(store.record_ids(), "record_id", "left_anti").distinct()
            # All staged tables read the parsed pages, so they are written once.
            write_table(ex.typed_records(ex.read_records(wanted)), f"{staging}/parsed", mode="overwrite")
            parsed = spark.read.parquet(f"{staging}/parsed")
            loadable = parsed.where(F.col("reason").isNull())
            pick = loadable.groupBy("record_id").agg(F.min(F.struct("url", "title", "agenda", "date_text", "vote_date",
                                                                     "has_vote", "ballots", "reason")).alias("p"))
            one = pick.select("record_id", "p.*")
            unloadable = parsed.join(one.select("record_id"), "record_id", "left_anti")
            return ld.plan_load(None, one.unionByName(unloadable.select(*one.columns)),
                                ident.select("url", "record_id", "status"), store)

        staged = ld.stage(spark, plan, staging)
        ld.append_staged(store, staged)

    run_batches(read_stream(spark, root, "record_pages", RECORD_PAGES), f"{work}/checkpoint", load)
    staged_root = f"{work}/staging"
    if not fs.exists(spark, staged_root):
        return spark.createDataFrame([], "resolution_name string, title string, agenda string, vote_date date, n_votes long")
    loaded = spark.read.parquet(f"{staged_root}/*/loaded")
    return loaded.join(store.resolution.select("resolution_name").distinct(), "resolution_name", "left_semi")

