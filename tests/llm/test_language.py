import pytest
from pyspark.sql import functions as F

from rollcall.llm.language import PIECE, identify_languages, trigram_cells, visible_text


def test_held_out_texts(documents):
    """Half of the documents train the model; the others, as bare pages, get their language back."""
    pages = documents.where("doc_id % 2 = 0 AND length(text) > 100").select("doc_id", "lang", F.col("text").alias("html"), F.lit(None).cast("string").alias("url"))
    found = identify_languages(pages, documents.where("doc_id % 2 = 1")).select("doc.lang", "language", "probability").collect()
    assert sum(r["lang"] == r["language"] for r in found) >= 0.95 * len(found)
    assert all(0 < r["probability"] <= 1.000001 for r in found)


@pytest.fixture(scope="module")
def texts(spark):
    # Two made-up languages that share no letter.
    return spark.createDataFrame([("aba bab aab bba " * 50, "xx"), ("oko kok ook kko " * 50, "yy")], "text string, lang string")


def test_other_evidence_decides_where_text_is_silent(spark, texts):
    page = lambda i, host, lang, body: (i, f"https://{host}/p{i}", f'<html lang="{lang}"><script>oko oko</script><p>{body}</p></html>')
    rows = [page(i, "one.example.net", "xx", "aba bab " * 20) for i in range(30)]
    rows += [page(100 + i, "two.example.org", "yy", "oko kok " * 20) for i in range(30)]
    rows += [page(200, "one.example.net", "", ""), page(201, "two.example.org", "", ""), page(202, "new.example.org", "", ""),
             page(203, "", "xx", ""), page(204, "one.example.net", "xx", "oko kok " * 20), (205, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["language"] for r in identify_languages(pages, texts).select("doc.page_id", "language").collect()}
    assert len(got) == len(rows)
    assert [got[i] for i in (0, 100, 200, 201, 202, 203, 204)] == ["xx", "yy", "xx", "yy", "yy", "xx", "yy"]


def test_visible_text(spark):
    html = "<html><style>p{}</style><nav><a>menu</a></nav><!-- x --><p class='a'>Some&nbsp;text<br>here</p></html>"
    assert spark.range(1).select(visible_text(F.lit(html))).first()[0].split() == ["Some", "text", "here"]


def test_without_rows(spark, texts):
    none = spark.createDataFrame([], "page_id long, url string, html string, host string")
    assert identify_languages(none, texts).isEmpty()
    one = spark.createDataFrame([(1, None, "x", "y")], none.schema)
    assert identify_languages(one, texts.limit(0)).first()["language"] is None


def test_long_texts_come_in_pieces_that_lose_no_trigram(spark, texts):
    text = b"oko kok ook kko 12 " * PIECE
    pieces = list(trigram_cells(text))
    assert max(map(len, pieces)) == PIECE and sum(map(len, pieces)) == 16 * PIECE - 1
    pages = spark.createDataFrame([(1, text.decode()), (2, "aba bab")], "page_id long, html string").withColumn("url", F.lit("http://same.example.net/"))
    assert {r["page_id"]: r["text_language"] for r in identify_languages(pages, texts).select("doc.page_id", "text_language").collect()} == {1: "yy", 2: "xx"}
