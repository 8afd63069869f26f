import datetime as dt
import os
import re
from collections import Counter

import pandas as pd
import pytest

from oracle import assert_same_rows
from rollcall.functions.html import read_listing_page
from rollcall.operators import discover as dc
from rollcall.plans import discovery as jobs
from rollcall.sources.tables import LISTING_PAGES, scan_table


def crawl_by_hand(listings: pd.DataFrame):
    """Walk each year's pages one by one, as a crawler would: the yardstick for the chain jobs."""
    pages = {}
    for row in listings.itertuples():
        y = re.search(r"[?&]fct__3=([^&#]*)", row.url)
        o = re.search(r"[?&]jrec=([^&#]*)", row.url)
        if not (y and o and re.fullmatch(r"-?\d+", y.group(1)) and re.fullmatch(r"-?\d+", o.group(1))):
            continue
        key = (int(y.group(1)), int(o.group(1)))
        best = pages.get(key)
        if best is None or (row.fetched_at, _neg(row.html)) > (best[0], _neg(best[1])):
            pages[key] = (row.fetched_at, row.html)
    links = []
    for year in sorted({k[0] for k in pages}):
        offset, seq = 1, 0
        while (year, offset) in pages:
            hrefs, has_next = read_listing_page(pages[(year, offset)][1])
            for pos, h in enumerate(hrefs):
                seq += 1
                links.append((year, seq, offset, pos, None if h is None else "https://records.example.org" + h))
            if not has_next:
                break
            offset += 200
    return pages, links


def _neg(s: str):
    return tuple(-ord(c) for c in s) + (1,)


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_discover_links_equals_crawl(spark, folder, request):
    root = request.getfixturevalue(folder)
    listings = pd.read_parquet(os.path.join(root, "listing_pages.parquet"))
    _, expected = crawl_by_hand(listings)
    got = [tuple(r) for r in jobs.discover_links(spark, root).orderBy("year", "seq").collect()]
    assert got == expected


def test_next_requests_and_links_from_winners(spark, sf01):
    listings = pd.read_parquet(os.path.join(sf01, "listing_pages.parquet"))
    pages, _ = crawl_by_hand(listings)
    cands = {(y, 1) for y in range(1946, 2027)}
    n_links = 0
    for (y, o), (_, html) in pages.items():
        hrefs, has_next = read_listing_page(html)
        n_links += len(hrefs)
        if has_next:
            cands.add((y, o + 200))
    expected = sorted(c for c in cands if c not in pages)
    got = jobs.next_requests(spark, sf01).orderBy("year", "page_offset").collect()
    assert [(r.year, r.page_offset) for r in got] == expected
    assert got[0].url == ("https://records.example.org/search?ln=en&cc=Voting%20Data&c=Voting%20Data&fct__9=Vote"
                          f"&fct__2=General%20Assembly&fct__3={got[0].year}&rg=200&sf=latest%2Bfirst&so=a"
                          f"&jrec={got[0].page_offset}")
    assert jobs.extract_links(spark, sf01).count() == n_links


def test_chain_stops_at_gap_and_missing_marker(spark):
    nav = '<div class="rec-navigation"><a href="#"><img src="/i/sn.gif"></a></div>'

    def page(year, offset, n, more, fetched=dt.datetime(2026, 1, 5)):
        body = "".join(f'<a class="moreinfo" href="/record/{offset + k}">Detailed record</a>' for k in range(n))
        url = f"https://records.example.org/search?fct__3={year}&jrec={offset}"
        return (url, body + (nav if more else ""), fetched)

    rows = [page(2000, 1, 2, True), page(2000, 201, 1, True), page(2000, 601, 1, False),
            page(2001, 1, 1, False), page(2001, 201, 3, True),
            page(2002, 1, 1, True, dt.datetime(2026, 1, 5)), page(2002, 1, 2, False, dt.datetime(2026, 1, 6))]
    parsed = dc.parsed_listings(spark.createDataFrame(rows, LISTING_PAGES))
    got = [(r.year, r.seq, r.page_offset, r.pos) for r in dc.discover_links(parsed).orderBy("year", "seq").collect()]
    assert got == [(2000, 1, 1, 0), (2000, 2, 1, 1), (2000, 3, 201, 0), (2001, 1, 1, 0), (2002, 1, 1, 0), (2002, 2, 1, 1)]


@pytest.mark.parametrize("name", ["select_records", "paginate_records", "catalog_reconciliation"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_jobs_match_sql(spark, name, folder, request):
    root = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, root), root, getattr(jobs, f"{name.upper()}_SQL"))


def test_progress_and_refetch_agree_with_links(spark, sf01):
    links = jobs.discover_links(spark, sf01)
    stored = {r.resolution_name for r in scan_table(spark, sf01, "resolution").collect()}
    found, loaded = Counter(), Counter()
    for r in links.collect():
        record = re.search(r".records\.example\.org/record/([0-9]+)", r.url or "")
        found[r.year] += 1
        loaded[r.year] += bool(record) and record[1] in stored
    prog = {r.year: (r.n_found, r.n_loaded, r.n_left) for r in jobs.ingest_progress(spark, sf01).collect()}
    assert prog == {y: (n, loaded[y], n - loaded[y]) for y, n in found.items()} and any(loaded.values())
    reasons = {r.reason for r in jobs.refetch_list(spark, sf01).collect()}
    assert reasons <= {"bad_url", "unavailable", "missing"}


def test_large_offsets_are_kept(spark):
    urls = [f"https://records.example.org/search?fct__3={year}&jrec={at}" for year, at in
            [(2000, 1000000001), (2000, "9" * 20), ("9" * 12, 1), (2000, "1x")]]
    rows = spark.createDataFrame([(u, "", None) for u in urls], "url string, html string, fetched_at timestamp_ntz")
    assert [(r.year, r.page_offset) for r in dc.listing_keys(rows).collect()] == [(2000, 1000000001)]


def test_year_filter_before_parse_keeps_links(spark, sf01):
    listings = scan_table(spark, sf01, "listing_pages")
    everything = dc.discover_links(dc.parsed_listings(listings)).where("year between 1995 and 2001")
    filtered = dc.discover_links(dc.parsed_listings(listings, (1995, 2001)))
    assert sorted(map(tuple, everything.collect())) == sorted(map(tuple, filtered.collect()))
