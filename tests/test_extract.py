import html as pyhtml
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oracle import assert_same_rows, connect
from rollcall.functions.html import read_listing_page, read_record_page
from rollcall.operators import extract as ex
from rollcall.plans import extraction as jobs
from rollcall.sources.tables import RECORD_PAGES

# Made-up ballots in the site's text form and what the decoder makes of them.
BALLOTS = [
    ("Y ALDOR", "ALDOR", True, False, False),
    ("N NEW BREVIA", "NEW BREVIA", False, True, False),
    ("A CORVA", "CORVA", False, False, True),
    ("DELMAR", "DELMAR", False, False, False),
    ("EL DORA", "EL DORA", False, False, False),
    ("X ALDOR", "ALDOR", False, False, False),
    ("y ALDOR", "ALDOR", False, False, False),
    ("Y", "", True, False, False),
    ("Y  ALDOR", " ALDOR", True, False, False),
    (" Y ALDOR", " ALDOR", False, False, False),
    ("Y\u00a0ALDOR", "Y\u00a0ALDOR", False, False, False),
]


def test_ballot_decoding(spark):
    df = spark.createDataFrame([(b,) for b, *_ in BALLOTS], "ballot string")
    got = [(r.ballot, r.country, r.yes, r.no, r.absent) for r in ex.decode_ballots(df).collect()]
    assert got == BALLOTS


URLS = [
    ("https://records.example.org/record/123", "123"),
    ("https://records.example.org/record/007?ln=en", "007"),
    ("https://records.example.org/record/12abc", "12"),
    ("https://records.example.org/record/1?next=records.example.org/record/22", "22"),
    ("https://records.example.org/record/1?next=records.example.org/record/x", "1"),
    ("records.example.org/record/123", None),
    ("https://records.example.org/record/abc", None),
    ("https://other.example.org/record/123", None),
    ("https://RECORDS.example.org/record/123", None),
]


def test_record_urls(spark):
    df = spark.createDataFrame([(u, 200, None) for u, _ in URLS], "url string, status int, fetched_at timestamp_ntz")
    got = [(r.url, r.record_id) for r in ex.identify_records(df).collect()]
    assert got == URLS


PAGE = """<div class="two-row-metadata value"> Trade &amp; transit </div>
<div class="metadata-row"><span class="title">Agenda</span>
  <span><a href="/a/1">Item 1</a><br><a href="/a/2">Item 2</a></span></div>
<div class="metadata-row"><span class="title">Vote summary</span><span>ignored</span></div>
<div class="metadata-row"><span class="title"> Vote date </span><span>2001-12-04</span></div>
<div class="metadata-row"><span class="title">Vote</span>
  <span>Y ALDOR<br> N <b>NEW BREVIA</b><br/>A C&Ocirc;RVA<br> DELMAR<br></span></div>"""


def test_golden_record_page():
    assert read_record_page(PAGE) == ("Trade & transit", "Item 1", "2001-12-04", True,
                                      ["Y ALDOR", "N NEW BREVIA", "A CÔRVA", "DELMAR"])


def test_record_page_variants():
    no_title = PAGE.replace('class="two-row-metadata value"', 'class="other"')
    assert read_record_page(no_title)[0] == ""
    two = PAGE.replace(" Trade &amp; transit </div>", 'A</div><div class="two-row-metadata value">B</div>', 1)
    assert read_record_page(two)[0] == "AB"
    bare = PAGE.replace('<span><a href="/a/1">Item 1</a><br><a href="/a/2">Item 2</a></span>', "<span>Item 1</span>")
    assert read_record_page(bare)[1] == ""
    again = PAGE + '<div class="metadata-row"><span class="title">Vote date</span><span>2002-01-05</span></div>'
    assert read_record_page(again)[2] == "2002-01-05"
    no_agenda = PAGE.replace(">Agenda<", ">Subject<")
    assert read_record_page(no_agenda)[1] is None
    empty_vote = PAGE.replace("Y ALDOR<br> N <b>NEW BREVIA</b><br/>A C&Ocirc;RVA<br> DELMAR<br>", "")
    assert read_record_page(empty_vote)[3:] == (True, [])
    no_vote = PAGE.replace('<span class="title">Vote</span>', '<span class="title">Votes</span>')
    assert read_record_page(no_vote)[3:] == (False, [])
    classed = PAGE.replace("<br/>A C&Ocirc;RVA", '<br class="x">A C&Ocirc;RVA').replace("<br> DELMAR", "<BR> DELMAR")
    assert read_record_page(classed)[4] == ["Y ALDOR", "N NEW BREVIAA CÔRVA", "DELMAR"]


def test_bad_markup_never_fails():
    # Unclosed tags, a stray end tag and markup inside a script.
    junk = ('<div class="metadata-row"><span class="title">Vote</span><span>Y A<br>N B</div></p>'
            '<script>var s = "</span><div class=\'metadata-row\'>";</script><p><b>unclosed')
    title, agenda, date_text, has_vote, ballots = read_record_page(junk)
    assert has_vote and ballots == ["Y A", "N B"]
    assert read_record_page("") == ("", None, None, False, [])


LISTING = """<a class="moreinfo" href="/record/1?ln=en">Detailed record</a>
<a class="moreinfo" href="/similar/1">Similar records</a>
<a class="moreinfo" href="/record/2"> Detailed record</a>
<a href="/record/3">Detailed record</a>
<a class="moreinfo extra" href="/record/1?ln=en">Detailed record</a>
<a class="moreinfo">Detailed&#32;record</a>
<span class="rec-navigation"><a href="#"><img src="/img/sn.gif"></a></span>"""


def test_golden_listing_page():
    assert read_listing_page(LISTING) == (["/record/1?ln=en", "/record/1?ln=en", None], True)
    assert read_listing_page(LISTING.replace("sn.gif", "sp.gif"))[1] is False
    assert read_listing_page('<span class="rec-navigation"><img src="sn.gif"></span>')[1] is False


def render(record: dict) -> str:
    """A record page in the site's shape for the round trip."""
    ballots = "<br>".join(pyhtml.escape(b) for b in record["ballots"])
    return (f'<html><body><div class="two-row-metadata value">{pyhtml.escape(record["title"])}</div>'
            f'<div class="metadata-row"><span class="title">Agenda</span><span><a href="/a">{pyhtml.escape(record["agenda"])}</a></span></div>'
            f'<div class="metadata-row"><span class="title">Vote date</span><span>{record["date"]}</span></div>'
            f'<div class="metadata-row"><span class="title">Vote</span><span>{ballots}</span></div></body></html>')


def test_round_trip_of_rendered_votes(spark):
    records = [
        {"id": str(1000 + i), "title": f"Motion {i} <on> trade & \"ports\"", "agenda": f"Item {i % 3}",
         "date": f"200{i % 10}-0{1 + i % 9}-1{i % 10}",
         "ballots": [f"{'YNA'[(i + k) % 3]} COUNTRY {k}" for k in range(7)] + [f"ÉTAT {i}"]}
        for i in range(40)
    ]
    pages = spark.createDataFrame(
        [(f"https://records.example.org/record/{r['id']}?ln=en", render(r), 200, None) for r in records], RECORD_PAGES)
    parsed = ex.parse_archive(pages)
    got = {r.record_id: r for r in parsed.collect()}
    ballots = ex.explode_ballots(parsed).collect()
    assert len(got) == 40
    for r in records:
        p = got[r["id"]]
        assert (p.title, p.agenda, str(p.vote_date), p.reason) == (r["title"], r["agenda"], r["date"], None)
    by_record = {}
    for b in ballots:
        by_record.setdefault(b.record_id, []).append((b.pos, b.ballot))
    for r in records:
        assert [x for _, x in sorted(by_record[r["id"]])] == r["ballots"]


def test_shared_pages_table_yields_no_records(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    pages = spark.read.parquet(os.path.join(root, "pages.parquet")).select(
        "url", "html", F.lit(200).alias("status"), F.lit(None).cast(T.TimestampNTZType()).alias("fetched_at"))
    parsed = ex.typed_records(ex.read_records(pages.select(F.col("url").alias("record_id"), "html")))
    assert parsed.where("has_vote or agenda is not null").count() == 0
    assert ex.read_listings(pages.select("url", "html")).where("size(hrefs) > 0 or has_next").count() == 0


@pytest.mark.parametrize("name", ["identify_records", "duplicate_fetch_report", "late_arrivals"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_jobs_match_sql(spark, name, folder, request):
    root = request.getfixturevalue(folder)
    con = connect(root)
    con.execute(f"SET VARIABLE record_pages_path = '{os.path.join(root, 'record_pages.parquet')}'")
    assert_same_rows(getattr(jobs, name)(spark, root), root, getattr(jobs, f"{name.upper()}_SQL"), con=con)


def test_winner_is_smallest_url_then_html(spark):
    rows = [("https://records.example.org/record/5?ln=fr", "<b>x</b>", 200, None),
            ("https://records.example.org/record/5", "<b>z</b>", 200, None),
            ("https://records.example.org/record/5", "<b>y</b>", 200, None),
            ("https://records.example.org/record/5", "<a>", 404, None)]
    w = ex.winning_pages(spark.createDataFrame(rows, RECORD_PAGES)).collect()
    assert [(r.url, r.html) for r in w] == [("https://records.example.org/record/5", "<b>y</b>")]


def test_changed_records_flags(spark):
    a = render({"title": "T", "agenda": "I", "date": "2001-01-01", "ballots": ["Y A", "N B"]})
    b = render({"title": "T", "agenda": "I", "date": "2001-01-02", "ballots": ["Y A", "N B"]})
    rows = [("https://records.example.org/record/7", a, 200, None), ("https://records.example.org/record/7?ln=en", a, 200, None),
            ("https://records.example.org/record/7?x", b, 200, None), ("https://records.example.org/record/8", a, 200, None)]
    got = [tuple(r) for r in ex.changed_records(spark.createDataFrame(rows, RECORD_PAGES)).collect()]
    assert got == [("7", 3, 2, False, False, True, False)]


def test_scan_pages_from_loose_files(spark, tmp_dir):
    from rollcall.sources.pages import scan_pages
    import json
    page_dir = os.path.join(tmp_dir, "pages")
    os.makedirs(page_dir)
    record = {"title": "T", "agenda": "Item 1", "date": "2001-01-01", "ballots": ["Y ÉTAT", "N B"]}
    with open(os.path.join(page_dir, "a.html"), "w", encoding="utf-8") as f:
        f.write(render(record))
    with open(os.path.join(tmp_dir, "manifest.json"), "w") as f:
        f.write(json.dumps({"path": "file:" + os.path.join(page_dir, "a.html"), "url": "https://records.example.org/record/9"}))
    pages = scan_pages(spark, page_dir, "html", os.path.join(tmp_dir, "manifest.json"))
    parsed = ex.parse_archive(pages).collect()
    assert [(p.record_id, p.title, p.agenda) for p in parsed] == [("9", "T", "Item 1")]
    jsonl = os.path.join(tmp_dir, "pages.json")
    pages.write.json(jsonl)
    assert scan_pages(spark, jsonl, "json").count() == 1


def test_fields_and_pivot_equal_the_direct_parse(spark, sf01):
    from rollcall.sources.tables import scan_table
    pages = ex.winning_pages(scan_table(spark, sf01, "record_pages"))
    titles, fields = ex.extract_fields(pages)
    assembled = ex.assemble_records(titles, fields)
    direct = ex.read_records(pages).drop("url")
    cols = ["record_id", "title", "agenda", "date_text", "has_vote", "ballots"]
    a = sorted(map(tuple, assembled.select(*cols).collect()), key=str)
    b = sorted(map(tuple, direct.select(*cols).collect()), key=str)
    assert a == b and len(a) > 0
    again = PAGE + '<div class="metadata-row"><span class="title">Vote date</span><span>2002-01-05</span></div>'
    one = spark.createDataFrame([("1", again)], "record_id string, html string")
    t, f = ex.extract_fields(one)
    assert ex.assemble_records(t, f).collect()[0].date_text == "2002-01-05"


def test_reject_summary_and_codes_agree_with_the_parse(spark, sf01):
    ident = jobs.identify_records(spark, sf01).toPandas()
    recs = jobs.parse_record_pages(spark, sf01).toPandas()
    balls = jobs.extract_ballots(spark, sf01).toPandas()
    got = {r.reason: (r.unit, r.n) for r in jobs.reject_summary(spark, sf01).collect()}
    with_id = ident[ident.record_id.notna()]
    ok = with_id.groupby("record_id").status.apply(lambda s: (s == 200).any())
    expected = {
        "bad_url": ("page", int((ident.reason == "bad_url").sum())),
        "unavailable": ("record", int((~ok).sum())),
        "no_agenda": ("record", int((recs.reason == "no_agenda").sum())),
        "bad_date": ("record", int((recs.reason == "bad_date").sum())),
        "no_vote": ("record", int((~recs.has_vote).sum())),
        "repeated_country": ("ballot", int(len(balls) - len(balls.drop_duplicates(["record_id", "country"])))),
    }
    assert got == {k: v for k, v in expected.items() if v[1] > 0}
    codes = balls.ballot.str.split(" ").str[0]
    unknown = balls[(codes.str.len() <= 1) & ~codes.isin(["Y", "N", "A"])].assign(code=codes)
    want = {c: (len(g), g.record_id.nunique()) for c, g in unknown.groupby("code")}
    got_codes = {r.code: (r.n_ballots, r.n_records) for r in jobs.unknown_vote_codes(spark, sf01).collect()}
    assert got_codes == want


def test_lines_between_plain_br_tags_are_read_at_once():
    """A made-up page: its ballots cost one element, while text, entities and first children stay as they are."""
    from rollcall.functions.html import parse
    lines = "<br>".join(f"Y R&Eacute;P &amp {i}" for i in range(200))
    page = f'<div class="metadata-row"><span class="title">Vote</span><span>{lines}<BR/>N &am<br>p;<br><b>x</b></span></div>'
    assert sum(el.tag == "br" for el in parse(page).elements()) == 1
    assert parse(page).text() == "Vote" + "".join(f"Y RÉP & {i}" for i in range(200)) + "N &amp;x"
    assert read_record_page(page)[3:] == (True, [f"Y RÉP & {i}" for i in range(200)] + ["N &am", "p;", "x"])
