"""Named extraction jobs over the fetched record pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import extract as ex
from ..session import new_work_dir
from ..sources.tables import RECORD_PAGES, table_path, write_table
from .common import Archive, materialize, table_archive, tables

URL_RULE = r"'(?s)^.+records\.example\.org/record/([0-9]+)'"

IDENTIFY_RECORDS_SQL = f"""
SELECT url, status, fetched_at,
       CASE WHEN regexp_matches(url, {URL_RULE}) THEN regexp_extract(url, {URL_RULE}, 1) END AS record_id,
       CASE WHEN NOT regexp_matches(url, {URL_RULE}) THEN 'bad_url'
            WHEN status <> 200 THEN 'bad_status' END AS reason
FROM record_pages
"""

DUPLICATE_FETCH_REPORT_SQL = f"""
WITH p AS (SELECT regexp_extract(url, {URL_RULE}, 1) AS record_id, html, fetched_at FROM record_pages
           WHERE regexp_matches(url, {URL_RULE}))
SELECT record_id, CAST(count(*) AS BIGINT) AS n_fetches, CAST(count(DISTINCT html) AS BIGINT) AS n_distinct_html,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM p GROUP BY record_id HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = """
WITH r AS (SELECT filename, file_row_number, fetched_at FROM read_parquet(getvariable('record_pages_path'),
           filename = true, file_row_number = true)),
l AS (SELECT fetched_at, max(fetched_at) OVER (ORDER BY filename, file_row_number
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r),
g AS (SELECT CASE WHEN prior > fetched_at THEN epoch_us(prior) - epoch_us(fetched_at) END AS lag FROM l)
SELECT CASE WHEN lag IS NULL THEN 'on_time' WHEN lag < 3600000000 THEN 'under_1h'
            WHEN lag < 86400000000 THEN '1h_to_24h' ELSE 'over_24h' END AS bucket,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(max(lag) AS BIGINT) AS max_lag_us
FROM g GROUP BY 1
"""


def identify_records(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Check url and status of every fetched record page; pages with a reason go to a quarantine table."""
    (pages,) = tables(spark, root, "record_pages")
    ident = ex.identify_records(pages.select("url", "status", "fetched_at"))
    write_table(ident.where(F.col("reason").isNotNull()).select("url", "status", "reason"),
                quarantine or new_work_dir(spark, "record_page_quarantine"))
    return ident.select("url", "status", "fetched_at", "record_id", "reason")


def parsed_records(spark: SparkSession, root: str, staging: str | None = None,
                   quarantine: str | None = None, record_ids: DataFrame | None = None,
                   archive: Archive | None = None) -> DataFrame:
    """Parse every record's winning page once into a staging table (ballots included) and return it.

    ``record_ids`` restricts the parse to those records; ``archive`` takes the place of
    the folder's own pages.
    """
    archive = archive or table_archive(spark, root)
    ident = ex.identify_records(archive.pages.select("url", "status", "fetched_at"), archive.host)
    write_table(ident.where(F.col("reason").isNotNull()).select("url", "status", "reason"),
                quarantine or new_work_dir(spark, "record_page_quarantine"))
    return materialize(spark, ex.parse_archive(archive.pages, archive.host, record_ids), "parsed_records", staging)


def parse_record_pages(spark: SparkSession, root: str) -> DataFrame:
    """One parsed record per record id: title, agenda, vote date, Vote label and load reason."""
    return ex.record_rows(parsed_records(spark, root))


def extract_ballots(spark: SparkSession, root: str) -> DataFrame:
    """Every ballot of every parsed record, split, decoded and numbered by position."""
    ballots = ex.explode_ballots(parsed_records(spark, root))
    return ballots.select("record_id", "pos", "ballot", "country", "yes", "no", "absent")


def unknown_vote_codes(spark: SparkSession, root: str) -> DataFrame:
    return ex.unknown_vote_codes(ex.explode_ballots(parsed_records(spark, root)))


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    (pages,) = tables(spark, root, "record_pages")
    return ex.reject_summary(pages)


def changed_records(spark: SparkSession, root: str) -> DataFrame:
    (pages,) = tables(spark, root, "record_pages")
    return ex.changed_records(pages)


def duplicate_fetch_report(spark: SparkSession, root: str) -> DataFrame:
    (pages,) = tables(spark, root, "record_pages")
    return ex.duplicate_fetch_report(pages)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """How far fetch times run behind the rows stored before them, in lag buckets."""
    pages = (spark.read.schema(RECORD_PAGES).parquet(table_path(spark, root, "record_pages"))
             .select("fetched_at", F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.row_index").alias("row_index")))
    return ex.late_arrivals(pages)
