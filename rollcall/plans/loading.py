"""Named load jobs: year ingest, backfill, agenda upsert, year replacement and matrix refresh.

Loads write into a :class:`~rollcall.sources.store.TableStore`.  Each job takes the
folder of archived pages and stored tables; unless a store is given it first
copies the stored tables into a new writable store under the shared root, so the
archive folder itself is never written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import discover as dc
from ..operators import extract as ex
from ..operators import load as ld
from ..functions.text import record_id_of
from ..operators.incremental import AllianceMatrixStore
from ..session import new_work_dir
from ..sources.dump import copy_blocks, dump_lines, read_dump
from ..sources.store import StoredTables, TableStore
from ..sources.tables import STORED_TABLES, scan_table
from .common import Archive, crawl_archive, materialize, table_archive
from .extraction import parsed_records


def seed_store(spark: SparkSession, root: str, dest: str | None = None) -> TableStore:
    """Copy the stored agenda, resolution and vote tables of ``root`` into a new writable store."""
    agenda, resolution, vote = (scan_table(spark, root, n, optional=True) for n in ("agenda", "resolution", "vote"))
    return TableStore.create(spark, dest or new_work_dir(spark, "store"), agenda, resolution, vote)


def import_dump(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Bring a database's agendas, resolutions and votes into a new store at ``out`` from its plain-text dump.

    Returns every resolution row with the number of its votes by kind.
    """
    blocks = copy_blocks(dump_lines(spark, path))
    store = TableStore.create(spark, out or new_work_dir(spark, "imported-store"), *(read_dump(spark, path, n, blocks) for n in STORED_TABLES))
    kinds = ("yes", "no", "absent")
    counts = store.vote.groupBy(F.col("resolution_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n_votes"), *[F.count_if(k).alias(f"n_{k}") for k in kinds])
    return store.resolution.join(counts, "id", "left").fillna(0, ["n_votes", *[f"n_{k}" for k in kinds]])


def linked_records(spark: SparkSession, root: str, first_year: int, last_year: int, archive: Archive | None = None) -> DataFrame:
    """Discovered links of the years ``first_year`` to ``last_year``, stored once so later steps reuse them."""
    archive = archive or table_archive(spark, root)
    parsed = dc.parsed_listings(archive.listings, (first_year, last_year))
    return materialize(spark, dc.discover_links(parsed, archive.root_url), "links")


def stage_load(spark: SparkSession, root: str, store: StoredTables, links: DataFrame | None, staging: str,
               parsed: DataFrame | None = None, archive: Archive | None = None) -> ld.StagedLoad:
    """Stage (once) the rows that a load would append to ``store``; only records that it lacks are parsed.

    ``parsed`` may hold an already parsed archive (see ``parsed_records``) to share one parse between loads.
    """
    archive = archive or table_archive(spark, root)

    def plan() -> dict[str, DataFrame]:
        records = parsed
        if records is None:
            ids = None
            if links is not None:
                ids = links.select(record_id_of(F.col("url"), archive.host).alias("record_id")).where("record_id is not null")
                ids = ids.join(store.record_ids(), "record_id", "left_anti")
            records = parsed_records(spark, root, record_ids=ids, archive=archive)
        page_ids = ex.identify_records(archive.pages.select("url", "status", "fetched_at"), archive.host)
        return ld.plan_load(links, records, page_ids, store, archive.host)

    return ld.stage(spark, plan, staging)


def run_load(spark: SparkSession, root: str, store: TableStore, links: DataFrame | None, staging: str,
             append_tables=("agenda", "resolution", "vote"), parsed: DataFrame | None = None,
             archive: Archive | None = None) -> ld.StagedLoad:
    """Stage a load (once) and append it; returns the staged rows."""
    staged = stage_load(spark, root, store, links, staging, parsed, archive)
    ld.append_staged(store, staged, append_tables)
    return staged


def ingest_year(spark: SparkSession, root: str, year: int = 2009, store: TableStore | None = None,
                staging: str | None = None, parsed: DataFrame | None = None,
                links: DataFrame | None = None, archive: Archive | None = None) -> DataFrame:
    """Load one year's linked records into the store; rejects are kept in the staging folder.

    ``links`` may hold already discovered links of any years; only ``year``'s are used.
    ``archive`` takes the place of the folder's own pages.
    """
    year = ld.validate_year(year)
    store = store or seed_store(spark, root)
    staging = staging or new_work_dir(spark, f"ingest-{year}")
    year_links = (links.where(F.col("year") == year) if links is not None
                  else linked_records(spark, root, year, year, archive))
    return run_load(spark, root, store, year_links, staging, parsed=parsed, archive=archive).loaded


def load_crawler_archive(spark: SparkSession, folder: str, store: TableStore, year: int, host: str,
                         staging: str | None = None) -> DataFrame:
    """Load one year from the loose page files of a crawl of the site at ``host``."""
    year = ld.validate_year(year)
    return ingest_year(spark, folder, year, store, staging, archive=crawl_archive(spark, folder, host))


def backfill_all_years(spark: SparkSession, root: str, first_year: int = dc.FIRST_YEAR, last_year: int = dc.LAST_YEAR,
                       store: TableStore | None = None, staging: str | None = None) -> DataFrame:
    """Load every year's linked records as one load; a record linked in several years loads once."""
    store = store or seed_store(spark, root)
    staging = staging or new_work_dir(spark, "backfill")
    return run_load(spark, root, store, linked_records(spark, root, first_year, last_year), staging).loaded


def upsert_agendas(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Create agendas for agenda texts of loadable parsed records not yet stored; append them to the store.

    Without a ``store``, the new one holds agendas only: resolutions and votes are neither read nor copied.
    """
    if store is None:
        store = TableStore(spark, new_work_dir(spark, "agenda-store"))
        store.append("agenda", scan_table(spark, root, "agenda", optional=True))
    parsed = parsed_records(spark, root)
    added = materialize(spark, ld.new_agendas(parsed.where(F.col("reason").isNull()), store.agenda), "new_agendas")
    store.append("agenda", added)
    return added.select("title", "id")


def replace_year(spark: SparkSession, root: str, year: int = 2009, store: TableStore | None = None) -> DataFrame:
    """Remove a year's stored resolutions and their votes (into a new store), then ingest the year again."""
    year = ld.validate_year(year)
    store = store or seed_store(spark, root)
    res = store.resolution
    dated = res.where(F.col("vote_date").isNotNull() & (F.year("vote_date") == year))
    ids = dated.where(F.col("id").isNotNull()).select(F.col("id").alias("resolution_id")).distinct()
    keep_res = res.where(~F.coalesce(F.year("vote_date") == year, F.lit(False)))
    reduced = TableStore.create(spark, new_work_dir(spark, f"store-without-{year}"), store.agenda, keep_res,
                                store.vote.join(ids, "resolution_id", "left_anti"))
    return stored_year(reduced, year, ingest_year(spark, root, year, reduced))


def stored_year(store: TableStore, year: int, loaded: DataFrame) -> DataFrame:
    """Every stored resolution dated in ``year``, with its agenda text and stored ballot count.

    Records in ``loaded`` keep the agenda text of their page; an agenda id alone may
    stand for more than one title.
    """
    res = store.resolution.where(F.year("vote_date") == year)
    titles = ld.agenda_lookup(store.agenda).groupBy("agenda_id").agg(F.min("title").alias("agenda"))
    counts = store.vote.groupBy("resolution_id").agg(F.count(F.lit(1)).alias("n"))
    texts = loaded.select("resolution_name", F.col("agenda").alias("page_agenda")).distinct()
    return (res.join(titles, "agenda_id", "left").join(counts, res["id"] == counts["resolution_id"], "left")
            .join(texts, "resolution_name", "left")
            .select("resolution_name", "title", F.coalesce("page_agenda", "agenda").alias("agenda"), "vote_date", F.coalesce("n", F.lit(0)).cast("long").alias("n_votes")))


def refresh_alliance_matrix(spark: SparkSession, root: str, year: int = 2009) -> DataFrame:
    """Keep a stored alliance matrix current across a load: store it, load a year, merge in the new votes."""
    store = seed_store(spark, root)
    matrix = AllianceMatrixStore(spark, new_work_dir(spark, "alliance-matrix"))
    matrix.apply(store.vote, 0)
    year = ld.validate_year(year)
    loaded = run_load(spark, root, store, linked_records(spark, root, year, year), new_work_dir(spark, f"ingest-{year}"))
    matrix.apply(loaded.vote, 1)
    return matrix.value()


def ingest_rejects_report(spark: SparkSession, root: str, year: int = 2009) -> DataFrame:
    """What a year ingest set aside, and why: its rejects (url, record_id, reason, detail).

    Reasons: bad_url, unavailable, no_agenda, bad_date, no_vote, repeated_country.
    Stages the ingest, appends nothing, and returns the staged rejects table.
    """
    year = ld.validate_year(year)
    staging = new_work_dir(spark, f"ingest-{year}")
    return stage_load(spark, root, StoredTables(spark, root), linked_records(spark, root, year, year), staging).rejects
