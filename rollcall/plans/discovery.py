"""Named discovery jobs over the catalog, the listing-page archive and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import discover as dc
from .common import materialize, tables

SELECT_RECORDS_SQL = """
SELECT record_id, collection, body, voted, year, vote_date FROM catalog_records
WHERE year = 2009 AND body = 'General Assembly' AND collection = 'Voting Data' AND voted
"""

PAGINATE_RECORDS_SQL = """
WITH s AS (SELECT DISTINCT * FROM catalog_records
           WHERE year IS NOT NULL AND body = 'General Assembly' AND collection = 'Voting Data' AND voted),
r AS (SELECT year, record_id, vote_date,
             row_number() OVER (PARTITION BY year ORDER BY vote_date ASC NULLS LAST, record_id) AS rk FROM s)
SELECT year, CAST(1 + 200 * ((rk - 1) // 200) AS BIGINT) AS page_offset, CAST((rk - 1) % 200 AS BIGINT) AS pos,
       record_id, vote_date
FROM r
"""

CATALOG_RECONCILIATION_SQL = r"""
WITH s AS (SELECT DISTINCT year, record_id FROM catalog_records
           WHERE year IS NOT NULL AND body = 'General Assembly' AND collection = 'Voting Data' AND voted),
a AS (SELECT DISTINCT regexp_extract(url, '(?s)^.+records\.example\.org/record/([0-9]+)', 1) AS record_id
      FROM record_pages WHERE status = 200 AND regexp_matches(url, '(?s)^.+records\.example\.org/record/[0-9]+')),
st AS (SELECT DISTINCT resolution_name AS record_id FROM resolution)
SELECT s.year, CAST(count(*) AS BIGINT) AS n_selected,
       CAST(count(a.record_id) AS BIGINT) AS n_archived, CAST(count(st.record_id) AS BIGINT) AS n_stored,
       CAST(count(*) FILTER (WHERE a.record_id IS NULL AND st.record_id IS NULL) AS BIGINT) AS n_missing
FROM s LEFT JOIN a USING (record_id) LEFT JOIN st USING (record_id)
GROUP BY s.year
"""


def select_records(spark: SparkSession, root: str, year: int = 2009) -> DataFrame:
    (catalog,) = tables(spark, root, "catalog_records")
    return dc.select_records(catalog, year)


def paginate_records(spark: SparkSession, root: str) -> DataFrame:
    (catalog,) = tables(spark, root, "catalog_records")
    return dc.paginate_records(catalog)


def parsed_listings(spark: SparkSession, root: str) -> DataFrame:
    """Winning listing pages parsed once and stored, so later steps never re-read the HTML."""
    (listings,) = tables(spark, root, "listing_pages")
    return materialize(spark, dc.parsed_listings(listings), "parsed_listings")


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    return dc.extract_links(parsed_listings(spark, root))


def discover_links(spark: SparkSession, root: str) -> DataFrame:
    return dc.discover_links(parsed_listings(spark, root))


def next_requests(spark: SparkSession, root: str) -> DataFrame:
    (listings,) = tables(spark, root, "listing_pages")
    return dc.next_requests(spark, listings, parsed_listings(spark, root))


def ingest_progress(spark: SparkSession, root: str) -> DataFrame:
    (resolution,) = tables(spark, root, "resolution")
    return dc.ingest_progress(discover_links(spark, root), resolution)


def catalog_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    catalog, pages, resolution = tables(spark, root, "catalog_records", "record_pages", "resolution")
    return dc.catalog_reconciliation(catalog, pages, resolution)


def refetch_list(spark: SparkSession, root: str) -> DataFrame:
    (pages,) = tables(spark, root, "record_pages")
    return dc.refetch_list(discover_links(spark, root), pages)
