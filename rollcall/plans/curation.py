"""Named jobs that publish, clean and merge stored votes; each writes its tables to a new location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import curate as cu
from ..session import new_work_dir
from ..sources.store import TableStore
from ..sources.tables import write_table
from .common import materialize, tables

PUBLISH_ROLL_CALLS_SQL = """
WITH names AS (SELECT DISTINCT id, resolution_name FROM resolution WHERE id IS NOT NULL),
kinds AS (SELECT resolution_name, country, CASE WHEN yes AND no THEN 'invalid' WHEN yes THEN 'yes' WHEN no THEN 'no'
                 WHEN absent THEN 'abstain' ELSE 'nonvote' END AS vote
          FROM vote JOIN names ON names.id = vote.resolution_id),
agreed AS (SELECT resolution_name, country, min(vote) AS vote FROM kinds GROUP BY ALL HAVING min(vote) = max(vote) AND min(vote) <> 'invalid'),
facts AS (SELECT resolution_name, min(vote_date) AS vote_date, min(agenda.title) AS agenda
          FROM resolution LEFT JOIN agenda ON agenda.id = resolution.agenda_id GROUP BY resolution_name)
SELECT resolution_name, country, vote_date, agenda, vote FROM agreed JOIN facts USING (resolution_name)
"""

APPLY_COUNTRY_RENAMES_SQL = r"""
WITH names AS (SELECT country, count(*) AS n, lower(trim(regexp_replace(country, '\s+', ' ', 'g'))) AS folded FROM vote GROUP BY country),
current AS (SELECT country, first_value(country) OVER (PARTITION BY folded ORDER BY n DESC, country) AS new_country FROM names),
renamed AS (SELECT resolution_id, country AS old_country, new_country, yes, no, absent FROM vote JOIN current USING (country)),
differing AS (SELECT resolution_id, new_country FROM renamed GROUP BY ALL
              HAVING count(DISTINCT (yes, no, coalesce(CAST(absent AS VARCHAR), 'null'))) > 1)
SELECT old_country, new_country, count(*) AS n_rows, count(DISTINCT differing.resolution_id) AS n_conflicts
FROM renamed LEFT JOIN differing USING (resolution_id, new_country) WHERE old_country <> new_country GROUP BY ALL
"""


def publish_roll_calls(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One clean row per resolution and country, written by year of vote date; what disagrees is quarantined."""
    calls, quarantine = cu.publish_roll_calls(*tables(spark, root, "agenda", "resolution", "vote"))
    base = out or new_work_dir(spark, "roll-calls")
    # Rebalancing gathers each year in few files and still splits a large year.
    by_year = spark.sql("SELECT /*+ REBALANCE(year) */ * FROM (SELECT *, year(vote_date) AS year FROM {calls})", calls=calls)
    by_year.write.partitionBy("year").option("compression", "zstd").parquet(f"{base}/roll_calls")
    write_table(quarantine, f"{base}/quarantine")
    return spark.read.schema(by_year.schema).parquet(f"{base}/roll_calls").drop("year")


def apply_country_renames(spark: SparkSession, root: str, renames: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Give old country names their current one throughout the votes.

    ``renames`` holds old_country and new_country; without it, spellings that differ in
    case or white space alone take the most frequent one.
    """
    (vote,) = tables(spark, root, "vote")
    base = out or new_work_dir(spark, "country-renames")
    renames = materialize(spark, cu.current_names(vote) if renames is None else renames, "renames", f"{base}/renames")
    report, renamed, quarantine = cu.rename_countries(vote, renames)
    write_table(renamed, f"{base}/vote")
    write_table(quarantine, f"{base}/quarantine")
    return materialize(spark, report, "report", f"{base}/report")


def merge_stores(spark: SparkSession, first: dict[str, DataFrame], second: dict[str, DataFrame], out: str | None = None) -> DataFrame:
    """Add what the second store has and the first lacks; the merged tables go to a new store at ``out``."""
    base = out or new_work_dir(spark, "merged-store")
    report, merged = cu.merge_stores(first, second)
    TableStore.create(spark, base, merged["agenda"], merged["resolution"], merged["vote"])
    return materialize(spark, report, "report", f"{base}/added")
