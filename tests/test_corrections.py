"""Corrections and vote history, compared with plain Python over every page of an archive."""
import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from rollcall.functions.html import read_record_page
from rollcall.plans import corrections as jobs
from rollcall.operators import corrections as co
from rollcall.operators import history as hi
from rollcall.operators.alliances import alliance_matrix
from rollcall.plans.common import Archive, table_archive
from rollcall.sources.store import TableStore
from rollcall.sources.tables import AGENDA, LISTING_PAGES, RECORD_PAGES, RESOLUTION, VOTE, scan_table

FLAGS = {"Y": (True, False, False), "N": (False, True, False), "A": (False, False, True)}
NAMES = {(True, False, False): "yes", (False, True, False): "no", (False, False, True): "abstain", (False, False, False): "nonvote"}


def ballots(pieces):
    """Country -> flags of its first ballot; none if nobody decides or abstains."""
    found, cast = {}, False
    for piece in pieces:
        code = piece.split(" ")[0]
        country, flags = (piece, (False,) * 3) if len(code) > 1 else (piece[2:], FLAGS.get(code, (False,) * 3))
        cast |= any(flags)
        found.setdefault(country, flags)
    return found if cast else {}


def showings(pages):
    """record_id -> [(fetched_at, url, html, title, agenda, date, ballots)] of pages a load would accept."""
    found = defaultdict(set)
    for p in pages:
        head, _, digits = p["url"].rpartition("records.example.org/record/")
        number = digits[:len(digits) - len(digits.lstrip("0123456789"))]
        if p["status"] == 200 and head and number:
            found[number].add((p["fetched_at"], p["url"], p["html"]))
    out = {}
    for number, fetched in found.items():
        for at, url, html in fetched:
            title, agenda, date, has_vote, pieces = read_record_page(html)
            try:
                day = dt.date.fromisoformat((date or "").strip())
            except ValueError:
                continue
            if agenda is not None:
                out.setdefault(number, []).append((at, url, html, title, agenda, day, ballots(pieces) if has_vote else {}))
    return out


@pytest.mark.parametrize("day", [dt.date(2026, 6, 30), dt.date(2026, 12, 31)])
def test_votes_as_of_day(spark, sf001, day):
    want = {}
    for record, shown in showings(scan_table(spark, sf001, "record_pages").collect()).items():
        shown = [s for s in shown if s[6] and s[0].date() <= day]
        shown.sort(key=lambda s: (s[1], s[2]), reverse=True)
        shown.sort(key=lambda s: s[0])
        for country, flags in (shown[-1][6] if shown else {}).items():
            since = None
            for s in reversed(shown):
                if s[6].get(country) != flags:
                    break
                since = s[0]
            want[record, country] = (NAMES[flags], since)
    got = [tuple(r) for r in jobs.votes_as_of(spark, sf001, day).select("record_id", "country", "vote", "since").collect()]
    assert want and {g[:2]: g[2:] for g in got} == want and len(got) == len(want)


PAGE = """<div class="two-row-metadata value">{title}</div><div class="metadata-row"><span class="title">Agenda</span><span><a>{agenda}</a></span></div>
<div class="metadata-row"><span class="title">Vote date</span><span>{date}</span></div>
<div class="metadata-row"><span class="title">Vote</span><span>{votes}</span></div>"""


def page(record, hour, title="Trade", agenda="Item 1", date="2001-02-03", votes="Y ALDOR<br>N BREVIA", status=200):
    """A made-up fetch of a record."""
    return (f"https://records.example.org/record/{record}", PAGE.format(title=title, agenda=agenda, date=date, votes=votes), status,
            dt.datetime(2026, 1, 1, hour))


def test_pages_are_parsed_once_and_keep_their_votes_in_one_row(spark):
    """Made-up pages: the second one decides nothing."""
    pages = [page(1, 1, votes="X BREVIA<br>Y ALDOR<br>N ALDOR<br>CORVA"), page(2, 1, votes="ALDOR")]
    votes = hi.body_votes(hi.loadable_bodies(spark.createDataFrame(pages, RECORD_PAGES)))
    assert votes._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert [r.ballots for r in votes.collect()] == [["Y ALDOR", "- BREVIA", "- CORVA"]]
    assert {tuple(r)[1:] for r in hi.listed_votes(votes).collect()} == {
        ("ALDOR", True, False, False), ("BREVIA", False, False, False), ("CORVA", False, False, False)}


def test_only_ballots_that_differ_leave_the_bitmaps(spark):
    """Made-up ballots: 1 and 70 differ, 2 agrees, 3 has no page."""
    yes, no = (True, False, False), (False, True, False)
    shown = [(1, "ALDOR", *yes), (1, "BREVIA", *no), (2, "ALDOR", *yes), (70, "ALDOR", *yes)]
    stored = [(1, "ALDOR", *no), (1, "BREVIA", *no), (2, "ALDOR", True, False, None), (3, "ALDOR", *yes)]
    got = co.ballot_changes(spark.createDataFrame(shown, VOTE), spark.createDataFrame(stored * 2, VOTE))
    assert {tuple(r) for r in got.collect()} == {(1, 1, 1), (70, 0, 1)}


def test_made_up_corrections(spark, tmp_dir):
    """Made-up pages and store: each record shows one kind of change."""
    day = dt.date(2001, 2, 3)
    pages = [page(1, 1), page(2, 1, title="Old"), page(2, 2, title="New"), page(3, 1), page(3, 5, date="never"),
             page(4, 1, agenda="Item 9", votes="ALDOR<br>BREVIA"), page(5, 1, votes="N ALDOR<br>Y ALDOR<br>A CORVA"), page(6, 1, title="x"), page(7, 3, title="z")]
    resolution = [(1, "Trade", 10, "1", day), (2, "Old", 10, "2", day), (3, "Trade", 10, "3", None), (4, "Trade", 10, "4", day),
                  (5, "Trade", 11, "5", day), (5, "Trade", 10, "5", day), (6, "Trade", 10, "6", day), (66, "Trade", 10, "6", day), (8, "Trade", None, "8", day)]
    stored = [(i, c, y, n, None if i == 1 else False) for i in (1, 2, 3, 4, 5, 6, 77) for c, y, n in (("ALDOR", True, False), ("BREVIA", False, True))]
    archive = Archive(spark.createDataFrame([], LISTING_PAGES), spark.createDataFrame(pages, RECORD_PAGES))
    store = TableStore.create(spark, os.path.join(tmp_dir, "store"), spark.createDataFrame([(10, "Item 1"), (11, "Item 2")], AGENDA),
                              spark.createDataFrame(resolution, RESOLUTION), spark.createDataFrame(stored * 2, VOTE))
    out = os.path.join(tmp_dir, "new")
    got = {tuple(r) for r in jobs.sync_store_with_archive(spark, tmp_dir, store, out, archive).collect()}
    assert got == {(2, "2", True, False, False, 0, 0), (3, "3", False, False, True, 0, 0), (4, "4", False, True, False, 0, 0),
                   (5, "5", False, True, False, 2, 2)}
    new = TableStore(spark, out)
    assert {tuple(r) for r in new.agenda.collect()} == {(10, "Item 1"), (11, "Item 2"), (12, "Item 9")}
    want = Counter(resolution)
    want -= Counter([resolution[1], resolution[2], resolution[3], resolution[4]])
    want += Counter([(2, "New", 10, "2", day), (3, "Trade", 10, "3", day), (4, "Trade", 12, "4", day), (5, "Trade", 10, "5", day)])
    assert Counter(tuple(r) for r in new.resolution.collect()) == want
    kept = Counter(v for v in stored * 2 if v[0] != 5)
    assert Counter(tuple(r) for r in new.vote.collect()) == kept + Counter([(5, "ALDOR", False, True, False), (5, "CORVA", False, False, True)])
    assert jobs.sync_store_with_archive(spark, tmp_dir, new, archive=archive).isEmpty()


def test_corrections_match_plain_python(spark, sf01, tmp_dir):
    out = os.path.join(tmp_dir, "new")
    got = {r["resolution_id"]: tuple(r)[1:] for r in jobs.sync_store_with_archive(spark, sf01, out=out).collect()}
    agenda = {(r["id"], r["title"]) for r in scan_table(spark, sf01, "agenda").collect()}
    names, ids, rows, votes = defaultdict(set), defaultdict(set), defaultdict(set), defaultdict(set)
    for r in scan_table(spark, sf01, "resolution").collect():
        names[r["id"]].add(r["resolution_name"])
        ids[r["resolution_name"]].add(r["id"])
        rows[r["id"]].add((r["title"], r["agenda_id"], r["vote_date"]))
    for r in scan_table(spark, sf01, "vote").collect():
        votes[r["resolution_id"]].add((r["country"], r["yes"], r["no"], bool(r["absent"])))
    want = {}
    for record, shown in showings(scan_table(spark, sf01, "record_pages").collect()).items():
        (i, *others) = ids.get(record, {None})
        if i is None or others or len(names[i]) > 1:
            continue
        latest = max(s[0] for s in shown)
        _, _, _, title, item, day, ballot = min((s for s in shown if s[0] == latest), key=lambda s: s[1:3])
        on_page = {(c, *flags) for c, flags in ballot.items()}
        change = (any(t != title for t, _, _ in rows[i]), any((a, item) not in agenda for _, a, _ in rows[i]), any(d != day for _, _, d in rows[i]),
                  len(votes[i] - on_page) if on_page else 0, len(on_page - votes[i]) if on_page else 0)
        if any(change):
            want[i] = (record, *change)
    assert want and got == want
    assert jobs.sync_store_with_archive(spark, sf01, TableStore(spark, out)).isEmpty()


def pairs(matrix):
    return {(r[0], r[1]): r[2] for r in matrix.collect()}


def test_update_moves_alliances_and_handles_each_page_once(spark, sf001, tmp_dir):
    """The second run gets one made-up page, which turns the votes of a stored record around."""
    first, second, third = (os.path.join(tmp_dir, n) for n in ("first", "second", "third"))
    before = pairs(alliance_matrix(scan_table(spark, sf001, "vote")))
    moved = {(r[0], r[1]): (r[2], r[3]) for r in jobs.update_from_archive(spark, sf001, out=first).collect()}
    store = TableStore(spark, first)
    after = pairs(alliance_matrix(store.vote))
    assert moved == {p: (before.get(p, 0), after.get(p, 0)) for p in before.keys() | after.keys() if before.get(p, 0) != after.get(p, 0)} and moved
    assert pairs(spark.read.parquet(f"{first}/alliance_matrix")) == after

    archive = table_archive(spark, sf001)
    loaded = spark.read.parquet(f"{first}/load/resolution").orderBy("id").first()
    extra = (*page(loaded["resolution_name"], 1, votes="Y ALDOR<br>Y BREVIA")[:3], dt.datetime(2027, 1, 1))
    news = Archive(archive.listings, archive.pages.unionByName(spark.createDataFrame([extra], RECORD_PAGES)))
    moved = {(r[0], r[1]): (r[2], r[3]) for r in jobs.update_from_archive(spark, sf001, store, second, news).collect()}
    assert moved["ALDOR", "BREVIA"] == (after.get(("ALDOR", "BREVIA"), 0), after.get(("ALDOR", "BREVIA"), 0) + 1)
    newer = TableStore(spark, second)
    assert {(r.country, r.yes) for r in newer.vote.where(f"resolution_id = {loaded['id']}").collect()} == {("ALDOR", True), ("BREVIA", True)}
    assert pairs(spark.read.parquet(f"{second}/alliance_matrix")) == pairs(alliance_matrix(newer.vote))

    assert jobs.update_from_archive(spark, sf001, newer, third, news).isEmpty()
    for name in ("agenda", "resolution", "vote"):
        assert Counter(newer.read(name).collect()) == Counter(TableStore(spark, third).read(name).collect())
