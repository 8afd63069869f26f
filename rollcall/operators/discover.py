"""Discovery: which records the search site lists for a year, and which listing pages to fetch.

The site serves a year's voted General Assembly records in pages of 200, ordered
by vote date.  A crawl starts at offset 1 and follows a page's next marker to
offset + 200.  Here the archive of fetched listing pages is read as one table:
every page is parsed once, the latest fetch of each (year, offset) wins, and the
page chain of every year is resolved with windows over that year's few pages, so
no step walks pages one by one.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import record_id_of
from .extract import HOST, read_listings, usable_pages

PAGE_SIZE = 200
ROOT_URL = "https://records.example.org"
FIRST_YEAR, LAST_YEAR = 1946, 2026
BODY, COLLECTION = "General Assembly", "Voting Data"
# Search parameters in the order the site's search form sends them; fct__3 is the
# year, jrec the offset of the first result on the page.
SEARCH_PARAMS = [("ln", "en"), ("cc", "Voting Data"), ("c", "Voting Data"), ("fct__9", "Vote"),
                 ("fct__2", "General Assembly"), ("fct__3", None), ("rg", "200"), ("sf", "latest+first"),
                 ("so", "a"), ("jrec", None)]


def select_records(catalog: DataFrame, year: int | None = None, body: str = BODY,
                   collection: str = COLLECTION) -> DataFrame:
    """Catalog rows of one year (all years when ``year`` is None) that match the facets exactly and were voted."""
    cond = (F.col("body") == body) & (F.col("collection") == collection) & F.col("voted")
    cond = cond & (F.col("year") == year) if year is not None else cond & F.col("year").isNotNull()
    return catalog.where(cond)


def paginate_records(catalog: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Rank every year's selected records by (vote_date nulls last, record_id) and cut them into pages.

    The rank is a per-(year, vote_date) count prefix (one row per day) plus a row
    number inside the day, so no window holds a whole year.
    """
    rows = (select_records(catalog).distinct().select("year", "record_id", "vote_date")
            .withColumn("_late", F.col("vote_date").isNull())
            .withColumn("_d", F.coalesce("vote_date", F.lit("9999-12-31").cast("date"))))
    days = rows.groupBy("year", "_late", "_d").agg(F.count(F.lit(1)).alias("_n"))
    w_days = Window.partitionBy("year").orderBy("_late", "_d").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("year", "_late", "_d", F.coalesce(F.sum("_n").over(w_days), F.lit(0)).alias("_before"))
    w_day = Window.partitionBy("year", "_late", "_d").orderBy("record_id")
    ranked = rows.join(before, ["year", "_late", "_d"]).withColumn("rank", F.col("_before") + F.row_number().over(w_day))
    r0 = F.col("rank") - 1
    return ranked.select(
        "year", (F.lit(1) + F.lit(page_size) * F.floor(r0 / page_size)).cast("long").alias("page_offset"),
        (r0 % page_size).cast("long").alias("pos"), "record_id", "vote_date")


def _int_param(url: Column, name: str) -> Column:
    raw = F.regexp_extract(url, f"[?&]{name}=([^&#]*)", 1)
    return F.when(raw.rlike("^-?[0-9]+$"), raw.try_cast("long"))


def listing_keys(listings: DataFrame) -> DataFrame:
    """Listing page rows with integer year (fct__3) and page_offset (jrec); other rows are dropped."""
    keyed = listings.select(_int_param(F.col("url"), "fct__3").try_cast("int").alias("year"),
                            _int_param(F.col("url"), "jrec").alias("page_offset"), "html", "fetched_at")
    return keyed.where(F.col("year").isNotNull() & F.col("page_offset").isNotNull())


def winning_listings(listings: DataFrame, years: tuple[int, int] | None = None) -> DataFrame:
    """The latest fetch of each (year, page_offset), ties by smallest html, as one partial aggregate.

    ``years`` (first, last) keeps only those years' pages.
    """
    age = F.expr("timestampdiff(MICROSECOND, fetched_at, TIMESTAMP_NTZ'2400-01-01 00:00:00')")
    keyed = listing_keys(listings)
    if years is not None:
        keyed = keyed.where(F.col("year").between(*years))
    best = keyed.groupBy("year", "page_offset").agg(F.min(F.struct(age.alias("age"), "html")).alias("w"))
    return best.select("year", "page_offset", F.col("w.html").alias("html"))


def parsed_listings(listings: DataFrame, years: tuple[int, int] | None = None) -> DataFrame:
    """(year, page_offset, hrefs, has_next) of every winning listing page (of ``years`` when given).

    A year's chain only reads that year's pages, so filtering by year before the
    parse changes no link.
    """
    return read_listings(winning_listings(listings, years))


def _link_url(href: Column, root_url: str) -> Column:
    return F.when(href.isNotNull(), F.concat(F.lit(root_url), href))


def extract_links(parsed: DataFrame, root_url: str = ROOT_URL) -> DataFrame:
    links = parsed.select("year", "page_offset", "has_next", F.posexplode("hrefs").alias("pos", "href"))
    return links.select("year", "page_offset", F.col("pos").cast("long").alias("pos"),
                        _link_url(F.col("href"), root_url).alias("url"), "has_next")


def chain_pages(parsed: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Winning pages on each year's chain: offsets 1, 1+size, ... with no gap and a next marker on every earlier page.

    Adds ``link_base``, the number of links on earlier chain pages of the year.
    """
    steps = parsed.where((F.col("page_offset") >= 1) & ((F.col("page_offset") - 1) % page_size == 0)).withColumn(
        "idx", ((F.col("page_offset") - 1) / page_size).cast("long"))
    by_year = Window.partitionBy("year").orderBy("idx")
    earlier = by_year.rowsBetween(Window.unboundedPreceding, -1)
    marked = (steps.withColumn("_rn", F.row_number().over(by_year) - 1)
              .withColumn("_breaks", F.coalesce(F.count_if(~F.col("has_next")).over(earlier), F.lit(0))))
    chain = marked.where((F.col("idx") == F.col("_rn")) & (F.col("_breaks") == 0))
    return chain.withColumn("link_base", F.coalesce(F.sum(F.size("hrefs")).over(earlier), F.lit(0)).cast("long")) \
        .drop("_rn", "_breaks")


def discover_links(parsed: DataFrame, root_url: str = ROOT_URL, page_size: int = PAGE_SIZE) -> DataFrame:
    """Each year's chained links in page order: year, seq (from 1), page_offset, pos (from 0), url."""
    chain = chain_pages(parsed, page_size)
    links = chain.select("year", "page_offset", "link_base", F.posexplode("hrefs").alias("pos", "href"))
    return links.select("year", (F.col("link_base") + F.col("pos") + 1).cast("long").alias("seq"), "page_offset",
                        F.col("pos").cast("long").alias("pos"), _link_url(F.col("href"), root_url).alias("url"))


def search_url(year: Column, page_offset: Column, root_url: str = ROOT_URL) -> Column:
    """The listing url for (year, page_offset), percent-encoded as the crawler sends it."""
    parts: list[Column] = []
    for i, (name, value) in enumerate(SEARCH_PARAMS):
        lead = "?" if i == 0 else "&"
        if name == "fct__3":
            parts += [F.lit(f"{lead}{name}="), year.cast("string")]
        elif name == "jrec":
            parts += [F.lit(f"{lead}{name}="), page_offset.cast("string")]
        else:
            parts.append(F.lit(f"{lead}{name}={quote(value, safe='')}"))
    return F.concat(F.lit(f"{root_url}/search"), *parts)


def next_requests(spark: SparkSession, listings: DataFrame, parsed: DataFrame, first_year: int = FIRST_YEAR,
                  last_year: int = LAST_YEAR, page_size: int = PAGE_SIZE, root_url: str = ROOT_URL) -> DataFrame:
    """Listing pages still to fetch: offset 1 of every year, and the page after each page with a next marker."""
    starts = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"),
                                                             F.lit(1).cast("long").alias("page_offset"))
    follow = parsed.where("has_next").select("year", (F.col("page_offset") + page_size).cast("long").alias("page_offset"))
    archived = listing_keys(listings).select("year", "page_offset").distinct()
    todo = starts.unionByName(follow).distinct().join(archived, ["year", "page_offset"], "left_anti")
    return todo.select("year", "page_offset", search_url(F.col("year"), F.col("page_offset"), root_url).alias("url"))


def ingest_progress(links: DataFrame, resolution: DataFrame, host: str = HOST) -> DataFrame:
    names = resolution.select(F.col("resolution_name").alias("record_id")).where("record_id is not null").distinct()
    keyed = links.select("year", record_id_of(F.col("url"), host).alias("record_id"))
    loaded = keyed.join(names.withColumn("_hit", F.lit(True)), "record_id", "left")
    out = loaded.groupBy("year").agg(F.count(F.lit(1)).cast("long").alias("n_found"),
                                     F.count_if(F.col("_hit").isNotNull()).cast("long").alias("n_loaded"))
    return out.withColumn("n_left", F.col("n_found") - F.col("n_loaded"))


def catalog_reconciliation(catalog: DataFrame, pages: DataFrame, resolution: DataFrame, host: str = HOST) -> DataFrame:
    selected = select_records(catalog).select("year", "record_id").distinct()
    archived = usable_pages(pages.select("url", "status", "fetched_at"), host).select("record_id").distinct() \
        .withColumn("_archived", F.lit(True))
    stored = resolution.select(F.col("resolution_name").alias("record_id")).distinct().withColumn("_stored", F.lit(True))
    flags = selected.join(archived, "record_id", "left").join(stored, "record_id", "left")
    out = flags.groupBy("year").agg(
        F.count(F.lit(1)).cast("long").alias("n_selected"),
        F.count_if(F.col("_archived").isNotNull()).cast("long").alias("n_archived"),
        F.count_if(F.col("_stored").isNotNull()).cast("long").alias("n_stored"),
        F.count_if(F.col("_archived").isNull() & F.col("_stored").isNull()).cast("long").alias("n_missing"))
    return out


def refetch_list(links: DataFrame, pages: DataFrame, host: str = HOST) -> DataFrame:
    """Distinct linked urls with no usable record page, and why: bad_url, unavailable or missing."""
    urls = links.where(F.col("url").isNotNull()).select("url").distinct().withColumn("record_id", record_id_of(F.col("url"), host))
    ident = pages.select("url", "status").withColumn("record_id", record_id_of(F.col("url"), host)).where("record_id is not null")
    per_record = ident.groupBy("record_id").agg(F.bool_or(F.col("status") == 200).alias("_ok"))
    joined = urls.join(per_record, "record_id", "left")
    reason = (F.when(F.col("record_id").isNull(), "bad_url").when(F.col("_ok").isNull(), "missing")
              .when(~F.col("_ok"), "unavailable"))
    return joined.select("url", "record_id", reason.alias("reason")).where(F.col("reason").isNotNull())
