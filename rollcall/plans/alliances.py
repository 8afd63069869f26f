"""Named alliance jobs over a folder holding the vote and resolution tables.

Each function takes ``(spark, root)`` and returns a DataFrame.  The ``*_SQL``
constants state the same results in plain SQL over tables named ``vote`` and
``resolution``; the tests run them in DuckDB against the Spark jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import alliances as al
from ..operators.levels import turning_points
from .common import materialize, tables

MARKS_CTE = """m AS (SELECT DISTINCT resolution_id, country, yes FROM vote WHERE yes OR no)"""

ALLIANCE_MATRIX_SQL = f"""
WITH {MARKS_CTE}
SELECT a.country AS country1, b.country AS country2, CAST(count(*) AS BIGINT) AS alliance
FROM m a JOIN m b ON a.resolution_id = b.resolution_id AND a.yes = b.yes AND a.country <> b.country
GROUP BY a.country, b.country
"""

RANK_ALLIANCES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY alliance DESC, country1, country2) AS BIGINT) AS rank,
       country1, country2, alliance
FROM ({ALLIANCE_MATRIX_SQL}) x
"""

YEARS_CTE = """ry AS (SELECT DISTINCT id AS resolution_id, CAST(year(vote_date) AS INTEGER) AS year
             FROM resolution WHERE vote_date IS NOT NULL AND id IS NOT NULL)"""

ALLIANCE_MATRIX_BY_YEAR_SQL = f"""
WITH {YEARS_CTE},
m AS (SELECT DISTINCT ry.year, v.resolution_id, v.country, v.yes FROM vote v JOIN ry USING (resolution_id)
      WHERE v.yes OR v.no)
SELECT a.year, a.country AS country1, b.country AS country2, CAST(count(*) AS BIGINT) AS alliance
FROM m a JOIN m b ON a.year = b.year AND a.resolution_id = b.resolution_id AND a.yes = b.yes
                 AND a.country <> b.country
GROUP BY a.year, a.country, b.country
"""

ALLIANCE_MATRIX_BY_AGENDA_SQL = """
WITH g AS (SELECT DISTINCT id AS resolution_id, agenda_id FROM resolution WHERE id IS NOT NULL),
m AS (SELECT DISTINCT g.agenda_id, v.resolution_id, v.country, v.yes FROM vote v JOIN g USING (resolution_id)
      WHERE v.yes OR v.no)
SELECT a.agenda_id, a.country AS country1, b.country AS country2, CAST(count(*) AS BIGINT) AS alliance
FROM m a JOIN m b ON a.agenda_id IS NOT DISTINCT FROM b.agenda_id AND a.resolution_id = b.resolution_id
                 AND a.yes = b.yes AND a.country <> b.country
GROUP BY a.agenda_id, a.country, b.country
"""

AGREEMENT_RATE_MATRIX_SQL = f"""
WITH {MARKS_CTE},
al AS ({ALLIANCE_MATRIX_SQL}),
r AS (SELECT DISTINCT resolution_id, country FROM m),
sh AS (SELECT a.country AS country1, b.country AS country2, CAST(count(*) AS BIGINT) AS shared
       FROM r a JOIN r b ON a.resolution_id = b.resolution_id AND a.country <> b.country GROUP BY 1, 2)
SELECT sh.country1, sh.country2, CAST(coalesce(al.alliance, 0) AS BIGINT) AS alliance, sh.shared,
       CAST(coalesce(al.alliance, 0) AS DOUBLE) / sh.shared AS agreement_rate
FROM sh LEFT JOIN al USING (country1, country2)
"""

DISAGREEMENT_MATRIX_SQL = f"""
WITH {MARKS_CTE}
SELECT a.country AS country1, b.country AS country2, CAST(count(*) AS BIGINT) AS opposed
FROM m a JOIN m b ON a.resolution_id = b.resolution_id AND a.yes <> b.yes AND a.country <> b.country
GROUP BY a.country, b.country
"""

CO_ABSTENTION_MATRIX_SQL = """
WITH ab AS (SELECT DISTINCT resolution_id, country FROM vote WHERE absent AND NOT yes AND NOT no)
SELECT a.country AS country1, b.country AS country2, CAST(count(*) AS BIGINT) AS abstained
FROM ab a JOIN ab b ON a.resolution_id = b.resolution_id AND a.country <> b.country
GROUP BY a.country, b.country
"""

TOP_ALLIES_SQL = f"""
SELECT country1, CAST(rank AS INTEGER) AS rank, country2, alliance FROM (
  SELECT *, row_number() OVER (PARTITION BY country1 ORDER BY alliance DESC, country2) AS rank
  FROM ({ALLIANCE_MATRIX_SQL}) x) y
WHERE rank <= 5
"""

ROLLING_ALLIANCE_SQL = f"""
WITH {YEARS_CTE},
ends AS (SELECT DISTINCT ry.year AS end_year FROM vote v JOIN ry USING (resolution_id)),
w AS (SELECT DISTINCT ry.resolution_id, e.end_year FROM ry JOIN ends e
      ON ry.year BETWEEN e.end_year - 2 AND e.end_year),
m AS (SELECT DISTINCT w.end_year, v.resolution_id, v.country, v.yes FROM vote v JOIN w USING (resolution_id)
      WHERE v.yes OR v.no)
SELECT CAST(a.end_year AS INTEGER) AS end_year, a.country AS country1, b.country AS country2,
       CAST(count(*) AS BIGINT) AS alliance
FROM m a JOIN m b ON a.end_year = b.end_year AND a.resolution_id = b.resolution_id AND a.yes = b.yes
                 AND a.country <> b.country
GROUP BY a.end_year, a.country, b.country
"""

ALLIANCE_SHIFT_SQL = """
WITH p AS (SELECT DISTINCT id AS resolution_id, vote_date >= DATE '1991-01-01' AS after
           FROM resolution WHERE vote_date IS NOT NULL AND id IS NOT NULL),
m AS (SELECT DISTINCT p.after, v.resolution_id, v.country, v.yes FROM vote v JOIN p USING (resolution_id)
      WHERE v.yes OR v.no),
pairs AS (SELECT a.after, a.country AS country1, b.country AS country2,
                 count(DISTINCT CASE WHEN a.yes = b.yes THEN a.resolution_id::VARCHAR || ':' || a.yes::VARCHAR END) AS alliance,
                 count(DISTINCT a.resolution_id) AS shared
          FROM m a JOIN m b ON a.after = b.after AND a.resolution_id = b.resolution_id AND a.country <> b.country
          GROUP BY 1, 2, 3)
SELECT b.country1, b.country2,
       CAST(b.alliance AS DOUBLE) / b.shared AS rate_before,
       CAST(f.alliance AS DOUBLE) / f.shared AS rate_after,
       CAST(f.alliance AS DOUBLE) / f.shared - CAST(b.alliance AS DOUBLE) / b.shared AS shift
FROM pairs b JOIN pairs f ON b.country1 = f.country1 AND b.country2 = f.country2 AND NOT b.after AND f.after
"""


def alliance_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Count, per ordered pair of countries, the resolutions where both voted yes or both voted no; stored as a table."""
    (vote,) = tables(spark, root, "vote")
    return materialize(spark, al.alliance_matrix(vote), "alliance_matrix")


def rank_alliances(spark: SparkSession, root: str) -> DataFrame:
    (vote,) = tables(spark, root, "vote")
    return al.rank_alliances(vote)


def alliance_matrix_by_year(spark: SparkSession, root: str) -> DataFrame:
    vote, resolution = tables(spark, root, "vote", "resolution")
    return al.alliance_matrix_by_year(vote, resolution)


def alliance_matrix_by_agenda(spark: SparkSession, root: str) -> DataFrame:
    vote, resolution = tables(spark, root, "vote", "resolution")
    return al.alliance_matrix_by_agenda(vote, resolution)


def agreement_rate_matrix(spark: SparkSession, root: str) -> DataFrame:
    (vote,) = tables(spark, root, "vote")
    return al.agreement_rate_matrix(vote)


def disagreement_matrix(spark: SparkSession, root: str) -> DataFrame:
    (vote,) = tables(spark, root, "vote")
    return al.disagreement_matrix(vote)


def co_abstention_matrix(spark: SparkSession, root: str) -> DataFrame:
    (vote,) = tables(spark, root, "vote")
    return al.co_abstention_matrix(vote)


def top_allies(spark: SparkSession, root: str) -> DataFrame:
    (vote,) = tables(spark, root, "vote")
    return al.top_allies(vote)


def rolling_alliance(spark: SparkSession, root: str) -> DataFrame:
    vote, resolution = tables(spark, root, "vote", "resolution")
    return al.rolling_alliance(vote, resolution)


def alliance_shift(spark: SparkSession, root: str, split: dt.date = dt.date(1991, 1, 1)) -> DataFrame:
    vote, resolution = tables(spark, root, "vote", "resolution")
    return al.alliance_shift(vote, resolution, split)


AGENDA_POLARISATION_SQL = """
WITH g AS (SELECT DISTINCT id AS resolution_id, agenda_id FROM resolution WHERE id IS NOT NULL),
m AS (SELECT DISTINCT g.agenda_id, v.resolution_id, v.country, v.yes FROM vote v JOIN g USING (resolution_id)
      WHERE v.yes OR v.no),
r AS (SELECT DISTINCT agenda_id, resolution_id, country FROM m),
sh AS (SELECT a.agenda_id, a.country AS c1, b.country AS c2, count(*) AS shared
       FROM r a JOIN r b ON a.agenda_id IS NOT DISTINCT FROM b.agenda_id AND a.resolution_id = b.resolution_id
                        AND a.country <> b.country GROUP BY 1, 2, 3),
op AS (SELECT a.agenda_id, a.country AS c1, b.country AS c2, count(*) AS opposed
       FROM m a JOIN m b ON a.agenda_id IS NOT DISTINCT FROM b.agenda_id AND a.resolution_id = b.resolution_id
                        AND a.yes <> b.yes AND a.country <> b.country GROUP BY 1, 2, 3),
p AS (SELECT sh.agenda_id, sum(sh.shared) AS shared, sum(coalesce(op.opposed, 0)) AS opposed, count(*) AS n_pairs
      FROM sh LEFT JOIN op ON sh.agenda_id IS NOT DISTINCT FROM op.agenda_id AND sh.c1 = op.c1 AND sh.c2 = op.c2
      GROUP BY sh.agenda_id),
n AS (SELECT agenda_id, count(DISTINCT resolution_id) AS n_resolutions FROM m GROUP BY agenda_id),
t AS (SELECT id, min(title) AS title FROM agenda WHERE id IS NOT NULL GROUP BY id)
SELECT p.agenda_id, t.title, CAST(n.n_resolutions AS BIGINT) AS n_resolutions, CAST(p.n_pairs AS BIGINT) AS n_pairs,
       CAST(p.opposed AS DOUBLE) / p.shared AS disagreement_rate
FROM p JOIN n ON p.agenda_id IS NOT DISTINCT FROM n.agenda_id LEFT JOIN t ON t.id = p.agenda_id
"""


def agenda_polarisation(spark: SparkSession, root: str) -> DataFrame:
    """Per agenda item, the share of commonly decided pairs that voted opposite: the most divisive topics."""
    vote, resolution, agenda = tables(spark, root, "vote", "resolution", "agenda")
    return al.agenda_polarisation(vote, resolution, agenda)


def alliance_turning_points(spark: SparkSession, root: str, cost: float = 3.0) -> DataFrame:
    """The years in which two countries' agreement moved to a new level, with the rates before and after."""
    return turning_points(*tables(spark, root, "vote", "resolution"), cost)
