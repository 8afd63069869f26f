"""Named jobs over the history of record pages: correcting the store, and votes as once shown."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import record_id_of
from ..operators import alliances as al
from ..operators import corrections as co
from ..operators import discover as dc
from ..operators import history as hi
from ..operators.load import StagedLoad
from ..session import new_work_dir
from ..sources import fs
from ..sources.store import StoredTables, TableStore
from ..sources.tables import MATRIX, write_table
from .common import Archive, materialize, table_archive
from .loading import linked_records, stage_load


def sync_store_with_archive(spark: SparkSession, root: str, store: StoredTables | None = None, out: str | None = None,
                            archive: Archive | None = None) -> DataFrame:
    """Correct stored resolutions and votes wherever their latest page differs; returns what changed, by resolution id.

    The corrected tables are a new store at ``out``; ``store`` (by default the folder's own
    tables) is only read.  Syncing the new store again finds nothing to correct.
    """
    archive = archive or table_archive(spark, root)
    held = store or StoredTables(spark, root)
    agenda, resolution, vote = held.agenda, held.resolution, held.vote
    stored = materialize(spark, co.stored_once(resolution), "stored-records")
    bodies = materialize(spark, hi.loadable_bodies(archive.pages, archive.host, stored), "page-bodies")
    votes = materialize(spark, hi.body_votes(bodies), "page-votes")
    current = materialize(spark, co.current_pages(hi.page_fetches(archive.pages, archive.host, stored), bodies.drop("has_vote", "ballots")), "current-pages")
    changes = materialize(spark, co.differences(current, votes, stored, agenda, resolution, vote), "corrections")
    TableStore.create(spark, out or new_work_dir(spark, "corrected-store"),
                      **co.corrected_tables(changes, current, votes, agenda, resolution, vote))
    return changes.drop("body")


@dataclass(frozen=True)
class LoadedTables(StoredTables):
    """The stored tables of ``held`` together with the rows of a staged load, before they are written as one."""

    held: StoredTables
    load: StagedLoad

    def read(self, name: str) -> DataFrame:
        return self.held.read(name).unionByName(getattr(self.load, name))


def update_from_archive(spark: SparkSession, root: str, store: TableStore | None = None, out: str | None = None,
                        archive: Archive | None = None) -> DataFrame:
    """Load new records, correct changed ones and bring the alliance matrix up to date, as a new store at ``out``.

    Returns the pairs of countries whose alliance changed.  The new store also keeps
    ``alliance_matrix``, the load's staged rows and rejects under ``load``, and ``handled_pages``,
    the fetches it covers.  Given that store, the next run compares only records with
    fetches it does not list, and recounts only pairs of resolutions whose votes changed.
    """
    archive = archive or table_archive(spark, root)
    held = store or StoredTables(spark, root)
    out = out or new_work_dir(spark, "updated-store")

    def kept(name: str) -> DataFrame | None:
        path = f"{held.root.rstrip('/')}/{name}"
        return spark.read.parquet(path) if store and fs.is_complete(spark, path) else None

    load = stage_load(spark, root, held, linked_records(spark, root, dc.FIRST_YEAR, dc.LAST_YEAR, archive), f"{out}/load", archive=archive)

    fetch = F.xxhash64("url", "html", "status", "fetched_at").alias("fetch")
    fetches = materialize(spark, archive.pages.select(fetch, record_id_of(F.col("url"), archive.host).alias("record_id")).distinct(),
                          "handled-pages", f"{out}/handled_pages")
    handled = kept("handled_pages")
    pages = archive.pages
    if handled is not None:
        # A record just loaded shows its first page, which need not be its latest.
        news = fetches.join(handled, "fetch", "left_anti").select("record_id").unionByName(
            load.resolution.select(F.col("resolution_name").alias("record_id"))).distinct()
        pages = pages.withColumn("record_id", record_id_of(F.col("url"), archive.host)).join(news, "record_id", "left_semi").drop("record_id")
    changes = sync_store_with_archive(spark, root, LoadedTables(spark, held.root, held, load), out, replace(archive, pages=pages))

    before = kept("alliance_matrix")
    if before is None:
        before = materialize(spark, al.alliance_matrix(held.vote), "alliance-matrix")
    touched = changes.where("n_removed + n_added > 0").select("resolution_id").unionByName(
        load.resolution.select(F.col("id").alias("resolution_id"))).distinct()
    old, new = (al.alliance_matrix(votes.join(touched, "resolution_id", "left_semi")) for votes in (held.vote, TableStore(spark, out).vote))
    pair = ["country1", "country2"]
    moves = old.withColumn("alliance", -F.col("alliance")).unionByName(new).groupBy(*pair).agg(F.sum("alliance").alias("move")).where("move <> 0")
    merged = materialize(spark, before.join(moves, pair, "full").select(
        *pair, F.coalesce("alliance", F.lit(0)).alias("alliance_before"), F.coalesce("move", F.lit(0)).alias("move")), "alliance-moves")
    after = (F.col("alliance_before") + F.col("move"))
    write_table(merged.select(*pair, after.alias("alliance")).where("alliance > 0").select(*MATRIX.names), f"{out}/alliance_matrix")
    return merged.where("move <> 0").select(*pair, "alliance_before", after.alias("alliance_after"))


def votes_as_of(spark: SparkSession, root: str, day: dt.date = dt.date(2026, 6, 30), history: str | None = None,
                archive: Archive | None = None) -> DataFrame:
    """Every record's votes as its page showed them at the end of ``day``.

    Writes the whole history of votes to ``history``, from which ``operators.history.votes_on``
    reads any other day.
    """
    archive = archive or table_archive(spark, root)
    votes = materialize(spark, hi.body_votes(hi.loadable_bodies(archive.pages, archive.host)), "page-votes")
    shown = hi.vote_history(hi.page_fetches(archive.pages, archive.host), votes)
    return hi.votes_on(materialize(spark, shown, "vote-history", history), day)
