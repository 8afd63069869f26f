import json
import os

import pytest
from pyspark.sql import functions as F

from rollcall import load_year
from rollcall.operators import load as ld
from rollcall.operators.alliances import alliance_matrix
from rollcall.plans import loading as jobs
from rollcall.sources.store import TableStore


def snapshot(store):
    return {name: sorted(map(tuple, store.read(name).collect()), key=str) for name in ("agenda", "resolution", "vote")}


def test_year_must_have_four_digits():
    for bad in (209, "20x9", "02009", True, 20091):
        with pytest.raises(ValueError):
            ld.validate_year(bad)
    assert ld.validate_year("2009") == 2009


def test_ingest_twice_adds_nothing_and_keeps_ids(spark, sf01, tmp_dir, monkeypatch):
    store = jobs.seed_store(spark, sf01, os.path.join(tmp_dir, "store"))
    before = snapshot(store)
    base_res = store.resolution.agg(F.max("id")).first()[0]
    base_agenda = store.agenda.agg(F.max("id")).first()[0]
    loaded = jobs.ingest_year(spark, sf01, 2009, store, os.path.join(tmp_dir, "s1")).collect()
    after = snapshot(store)
    assert loaded and all(r.n_votes >= 0 for r in loaded)
    assert set(before["resolution"]) <= set(after["resolution"]) and set(before["agenda"]) <= set(after["agenda"])
    new_res = [r for r in after["resolution"] if r not in set(before["resolution"])]
    assert len(new_res) == len(loaded) and all(r[0] > base_res for r in new_res)
    assert all(r[0] > base_agenda for r in after["agenda"] if r not in set(before["agenda"]))
    votes = {r.resolution_name: r.n_votes for r in loaded}
    stored = {name: n for name, n in store.vote.join(store.resolution.select(F.col("id").alias("resolution_id"), "resolution_name"),
                                                     "resolution_id").groupBy("resolution_name").count().collect()}
    assert all(stored.get(k, 0) == v for k, v in votes.items())
    parses = []
    whole = jobs.parsed_records
    monkeypatch.setattr(jobs, "parsed_records", lambda *a, **k: parses.append(whole(*a, **k)) or parses[-1])
    assert jobs.ingest_year(spark, sf01, 2009, store, os.path.join(tmp_dir, "s2")).count() == 0
    assert snapshot(store) == after
    # Only linked records that no load can store are read again.
    (parsed,) = parses
    assert parsed.where("reason is null").isEmpty() and parsed.count() < len(loaded)


@pytest.mark.parametrize("stop_after", [("agenda",), ("agenda", "resolution")])
def test_resume_equals_one_run(spark, sf01, tmp_dir, stop_after):
    whole = jobs.seed_store(spark, sf01, os.path.join(tmp_dir, "whole"))
    jobs.ingest_year(spark, sf01, 2009, whole, os.path.join(tmp_dir, "stage-whole"))
    parts = jobs.seed_store(spark, sf01, os.path.join(tmp_dir, "parts"))
    links = jobs.linked_records(spark, sf01, 2009, 2009)
    staging = os.path.join(tmp_dir, "stage-parts")
    jobs.run_load(spark, sf01, parts, links, staging, append_tables=stop_after)
    jobs.ingest_year(spark, sf01, 2009, parts, staging)
    assert snapshot(parts) == snapshot(whole)


def test_backfill_equals_years_in_turn(spark, sf001, tmp_dir):
    links = jobs.linked_records(spark, sf001, 1946, 2026)
    years = sorted(r.year for r in links.select("year").distinct().collect())[:4]
    first, last = years[0], years[-1]
    one = jobs.seed_store(spark, sf001, os.path.join(tmp_dir, "one"))
    got = {tuple(r) for r in jobs.backfill_all_years(spark, sf001, first, last, store=one,
                                                      staging=os.path.join(tmp_dir, "b")).collect()}
    each = jobs.seed_store(spark, sf001, os.path.join(tmp_dir, "each"))
    parsed = jobs.parsed_records(spark, sf001)
    rows = set()
    for year in range(first, last + 1):
        rows |= {tuple(r) for r in jobs.ingest_year(spark, sf001, year, each, os.path.join(tmp_dir, f"y{year}"),
                                                   parsed=parsed, links=links).collect()}
    assert got == rows


def test_refreshed_matrix_equals_full_recount(spark, sf01, tmp_dir):
    m = jobs.refresh_alliance_matrix(spark, sf01)
    store = jobs.seed_store(spark, sf01, os.path.join(tmp_dir, "store"))
    jobs.ingest_year(spark, sf01, 2009, store, os.path.join(tmp_dir, "s"))
    assert sorted(map(tuple, m.collect())) == sorted(map(tuple, alliance_matrix(store.vote).collect()))


def test_upsert_then_again_adds_nothing(spark, sf01, tmp_dir):
    store = jobs.seed_store(spark, sf01, os.path.join(tmp_dir, "store"))
    first = jobs.upsert_agendas(spark, sf01, store).collect()
    base = store.agenda.where(~F.col("title").isin([r.title for r in first]) | F.col("title").isNull()).agg(F.max("id")).first()[0]
    assert all(r.id > base for r in first)
    assert jobs.upsert_agendas(spark, sf01, store).count() == 0


def test_new_agendas_leave_votes_alone(spark, sf001, monkeypatch):
    stores = []
    append = TableStore.append
    monkeypatch.setattr(TableStore, "append", lambda self, name, rows: stores.append((self, name)) or append(self, name, rows))
    added = {tuple(r) for r in jobs.upsert_agendas(spark, sf001).select("id", "title").collect()}
    assert {name for _, name in stores} == {"agenda"}
    stored = {tuple(r) for r in jobs.seed_store(spark, sf001).agenda.collect()}
    assert {tuple(r) for r in stores[0][0].agenda.collect()} == stored | added and not stored & added


def test_replace_year_keeps_other_years(spark, sf01, tmp_dir, monkeypatch):
    store = jobs.seed_store(spark, sf01, os.path.join(tmp_dir, "store"))
    before = snapshot(store)
    made = []
    create = TableStore.create
    monkeypatch.setattr(TableStore, "create", lambda *a, **k: made.append(create(*a, **k)) or made[-1])
    out = jobs.replace_year(spark, sf01, 2009, store).collect()
    after = snapshot(made[-1])
    assert out and all(r.vote_date.year == 2009 for r in out)

    def others(tables):
        year = {r[0] for r in tables["resolution"] if r[4] is not None and r[4].year == 2009}
        return [r for r in tables["resolution"] if r[0] not in year], [r for r in tables["vote"] if r[0] not in year]

    assert others(after) == others(before)
    titles = {(r[0], r[1]) for r in after["agenda"]}
    assert set(before["agenda"]) <= titles and {r.agenda for r in out} <= {t for _, t in titles} | {None}
    pages = {r.record_id: (r.title, r.agenda, r.vote_date) for r in jobs.parsed_records(spark, sf01).collect()}
    assert all(pages[r.resolution_name] == (r.title, r.agenda, r.vote_date) for r in out)


def test_rejects_report_agrees_with_the_parse(spark, sf01):
    from rollcall.functions.text import record_id_of
    from rollcall.operators import extract as ex
    from rollcall.sources.tables import scan_table
    rejects = jobs.ingest_rejects_report(spark, sf01, 2009).toPandas()
    assert set(rejects.reason) <= {"bad_url", "unavailable", "no_agenda", "bad_date", "no_vote", "repeated_country"}
    assert rejects[rejects.reason == "bad_url"].record_id.isna().all()
    links = jobs.linked_records(spark, sf01, 2009, 2009)
    ids = links.select(record_id_of(F.col("url")).alias("record_id")).where("record_id is not null").distinct()
    parsed = ex.parse_archive(scan_table(spark, sf01, "record_pages"), record_ids=ids)
    stored = scan_table(spark, sf01, "resolution").select(F.col("resolution_name").alias("record_id"))
    fresh = parsed.join(stored, "record_id", "left_anti")
    bad = {r.reason: r["count"] for r in fresh.where("reason is not null").groupBy("reason").count().collect()}
    for reason, n in bad.items():
        assert (rejects.reason == reason).sum() == n
    _, repeats = ex.first_ballots(ex.explode_ballots(fresh.where("reason is null")))
    assert (rejects.reason == "repeated_country").sum() == repeats.count()
    assert (rejects.reason == "bad_url").sum() == links.where(record_id_of(F.col("url")).isNull()).count()


def test_year_loads_from_loose_files_of_another_site(spark, tmp_dir):
    # The pages of this site are made up for the test.
    host = "votes.example.com"
    record = ("<div class='two-row-metadata value'>Title é</div>"
              "<div class='metadata-row'><span class='title'>Agenda</span><span class='value'><a>Item 1</a></span></div>"
              "<div class='metadata-row'><span class='title'>Vote date</span><span class='value'>2009-05-06</span></div>"
              "<div class='metadata-row'><span class='title'>Vote</span><span class='value'>Y AA<br>N BB</span></div>")
    files = {"a.html": (f"https://{host}/search?fct__3=2009&jrec=1", None, "<a class='moreinfo' href='/record/12?ln=en'>Detailed record</a>"),
             "b.html": (f"https://{host}/record/12?ln=en", 200, record),
             "c.html": ("https://records.example.org/record/13?ln=en", 200, record)}
    os.makedirs(f"{tmp_dir}/crawl/pages")
    os.makedirs(f"{tmp_dir}/crawl/manifest")
    with open(f"{tmp_dir}/crawl/manifest/pages.json", "w") as manifest:
        for name, (url, status, html) in files.items():
            with open(f"{tmp_dir}/crawl/pages/{name}", "w", encoding="utf-8") as page:
                page.write(html)
            manifest.write(json.dumps({"file": name, "url": url, "status": status, "fetched_at": "2026-01-05 01:02:03.000004"}) + "\n")
    arguments = ["--year", "2009", "--host", host, "--archive", f"{tmp_dir}/crawl", "--store", f"{tmp_dir}/store"]
    assert [load_year.main(arguments), load_year.main(arguments)] == [1, 0]
    stored = TableStore(spark, f"{tmp_dir}/store")
    assert [(r.resolution_name, r.title) for r in stored.resolution.collect()] == [("12", "Title é")]
    assert sorted((r.country, r.yes) for r in stored.vote.collect()) == [("AA", True), ("BB", False)]
    with pytest.raises(SystemExit):
        load_year.main(["--year", "209", *arguments[2:]])
