import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rollcall.operators import extract as ex
from rollcall.operators.alliances import alliance_matrix
from rollcall.operators.discover import discover_links, parsed_listings
from rollcall.operators.incremental import AllianceMatrixStore, VoteTallyStore
from rollcall.operators.tallies import resolution_tally
from rollcall.sources.tables import VOTE, scan_table
from rollcall.streaming import jobs as sj


def split_table(src_root: str, name: str, dest_root: str, parts: int, extra_rows_from: int | None = None):
    """Cut a table into ``parts`` files under dest/name/; optionally repeat some early rows in the last file."""
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    folder = os.path.join(dest_root, name)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    chunks = [table.slice(i * step, step) for i in range(parts)]
    if extra_rows_from is not None:
        import pyarrow as pa
        chunks[-1] = pa.concat_tables([chunks[-1], table.slice(0, extra_rows_from)])
    return folder, chunks


def arrive_and_restart(folder, chunks, run):
    """Write one file at a time and run the stream after each arrival, as a restarted job would."""
    result = None
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))
        result = run()
    return result


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stream_alliance_matrix_survives_restarts(spark, sf01, tmp_dir):
    folder, chunks = split_table(sf01, "vote", tmp_dir, 3, extra_rows_from=500)
    work = os.path.join(tmp_dir, "work")
    got = arrive_and_restart(folder, chunks, lambda: sj.stream_alliance_matrix(spark, tmp_dir, work))
    assert rows(got) == rows(alliance_matrix(scan_table(spark, sf01, "vote")))


def test_stream_vote_tally_counts_repeats_once(spark, sf01, tmp_dir):
    folder, chunks = split_table(sf01, "vote", tmp_dir, 3, extra_rows_from=500)
    work = os.path.join(tmp_dir, "work")
    got = arrive_and_restart(folder, chunks, lambda: sj.stream_vote_tally(spark, tmp_dir, work))
    assert rows(got) == rows(resolution_tally(scan_table(spark, sf01, "vote")))


def test_stream_dedupe_keeps_earliest_fetch(spark, sf01, tmp_dir):
    table = pq.read_table(os.path.join(sf01, "record_pages.parquet"))
    folder = os.path.join(tmp_dir, "record_pages")
    os.makedirs(folder)
    # Later files first: earliest fetches arrive last.
    order = table.sort_by([("fetched_at", "descending")])
    chunks = [order.slice(0, 300), order.slice(300, 300), order.slice(600)]
    work = os.path.join(tmp_dir, "work")
    got = arrive_and_restart(folder, chunks, lambda: sj.stream_dedupe_pages(spark, tmp_dir, work))
    assert rows(got.select("url", "html", "status", "fetched_at")) == rows(sj._best_fetch(scan_table(spark, sf01, "record_pages")))


def test_stream_listing_discovery_latest_fetch_wins(spark, sf01, tmp_dir):
    table = pq.read_table(os.path.join(sf01, "listing_pages.parquet"))
    folder = os.path.join(tmp_dir, "listing_pages")
    os.makedirs(folder)
    order = table.sort_by([("fetched_at", "descending")])
    chunks = [order.slice(0, 40), order.slice(40)]
    work = os.path.join(tmp_dir, "work")
    got = arrive_and_restart(folder, chunks, lambda: sj.stream_listing_discovery(spark, tmp_dir, work))
    assert rows(got) == rows(discover_links(parsed_listings(scan_table(spark, sf01, "listing_pages"))))


def test_stream_record_ingest_loads_each_loadable_record_once(spark, sf01, tmp_dir):
    for name in ("agenda", "resolution", "vote"):
        os.symlink(os.path.join(sf01, f"{name}.parquet"), os.path.join(tmp_dir, f"{name}.parquet"))
    table = pq.read_table(os.path.join(sf01, "record_pages.parquet"))
    folder = os.path.join(tmp_dir, "record_pages")
    os.makedirs(folder)
    chunks = [table.slice(0, 350), table.slice(350)]
    work = os.path.join(tmp_dir, "work")
    got = arrive_and_restart(folder, chunks, lambda: sj.stream_record_ingest(spark, tmp_dir, work=work))
    pages = scan_table(spark, sf01, "record_pages")
    parsed = ex.typed_records(ex.read_records(ex.usable_pages(pages).select("record_id", "html")))
    stored = scan_table(spark, sf01, "resolution").select(F.col("resolution_name").alias("record_id"))
    expected = parsed.where("reason is null").select("record_id").distinct().join(stored, "record_id", "left_anti")
    names = [r.resolution_name for r in got.collect()]
    assert len(names) == len(set(names))
    assert sorted(names) == sorted(r.record_id for r in expected.collect())


def test_hourly_counts_cover_the_fetches(spark, sf001, tmp_dir):
    got = sj.stream_fetch_counts_hourly(spark, sf001, os.path.join(tmp_dir, "work"))
    total = scan_table(spark, sf001, "record_pages").count()
    assert got.agg(F.sum("n_fetches")).first()[0] == total
    assert got.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 HOUR")).count() == 0


def test_later_batches_add_only_their_new_votes(spark, tmp_dir):
    """Made-up votes: a batch repeats some votes, turns one around and adds a country; covered votes are kept as bitmaps."""
    first = [(i, c, i % 3 > 0, i % 3 == 0, None) for i in range(200) for c in "AB"]
    later = first[:50] + [(0, "A", True, False, None)] + [(i, "C", True, False, True) for i in range(150, 260)]
    batches = [spark.createDataFrame(rows, VOTE) for rows in (first, later, later)]
    for store, whole in ((AllianceMatrixStore(spark, f"{tmp_dir}/m"), alliance_matrix), (VoteTallyStore(spark, f"{tmp_dir}/t"), resolution_tally)):
        for i, votes in enumerate(batches):
            store.apply(votes, i)
        assert rows(store.value()) == rows(whole(batches[0].unionByName(batches[1])))
        assert store.covered([0]).count() <= 16 and store.covered([2]).isEmpty()


def test_stream_record_ingest_parses_only_records_that_the_store_lacks(spark, sf001, tmp_dir):
    loaded = sj.stream_record_ingest(spark, sf001, work=tmp_dir)
    parsed = spark.read.parquet(f"{tmp_dir}/staging/*/parsed").select("record_id").distinct()
    stored = scan_table(spark, sf001, "resolution").select(F.col("resolution_name").alias("record_id"))
    assert parsed.join(stored, "record_id", "left_semi").isEmpty()
    assert loaded.select(F.col("resolution_name").alias("record_id")).join(parsed, "record_id", "left_anti").isEmpty() and not loaded.isEmpty()


def test_many_small_vote_files_are_one_batch(spark, tmp_dir):
    """Made-up votes, one in each of 120 files."""
    votes = spark.createDataFrame([(i, "A", True, False, None) for i in range(120)], VOTE)
    votes.repartitionByRange(120, "resolution_id").write.option("maxRecordsPerFile", 1).parquet(f"{tmp_dir}/vote")
    got = sj.stream_vote_tally(spark, tmp_dir, f"{tmp_dir}/work")
    assert rows(got) == rows(resolution_tally(votes))
    assert VoteTallyStore(spark, f"{tmp_dir}/work/tally").committed() == [0]
