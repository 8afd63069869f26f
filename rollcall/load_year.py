"""Load one year of a crawled site into a store: ``spark-submit rollcall/load_year.py --year 2009 --host HOST --archive DIR --store DIR``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from rollcall.operators.load import validate_year
from rollcall.plans.loading import load_crawler_archive
from rollcall.sources.store import TableStore


def main(arguments: list[str] | None = None) -> int:
    """Returns the number of resolutions stored."""
    parser = argparse.ArgumentParser(description="Load one year of voting records from a crawler's page files.")
    parser.add_argument("--year", required=True, type=validate_year, help="year of the records, four digits")
    parser.add_argument("--host", required=True, help="host name of the crawled site")
    parser.add_argument("--archive", required=True, help="folder with pages/ and manifest/")
    parser.add_argument("--store", required=True, help="folder of the agenda, resolution and vote tables; made by the first load")
    parser.add_argument("--staging", help="folder of the load's new rows and rejects; name it again to resume a stopped load")
    args = parser.parse_args(arguments)
    spark = SparkSession.builder.appName(f"load {args.year}").getOrCreate()
    stored = load_crawler_archive(spark, args.archive, TableStore(spark, args.store), args.year, args.host, args.staging).count()
    print(f"{stored} resolutions stored")
    return stored


if __name__ == "__main__":
    main()
