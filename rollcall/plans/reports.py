"""Named report jobs over the stored tables and the record catalog, with plain SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import coalitions
from ..operators import tallies as tl
from .common import tables

DISTINCT_VOTES = "dv AS (SELECT DISTINCT resolution_id, country, yes, no, absent FROM vote)"
KINDS = """CAST(count(*) FILTER (WHERE yes) AS BIGINT) AS n_yes,
           CAST(count(*) FILTER (WHERE no) AS BIGINT) AS n_no,
           CAST(count(*) FILTER (WHERE absent AND NOT yes AND NOT no) AS BIGINT) AS n_abstain,
           CAST(count(*) FILTER (WHERE NOT yes AND NOT no AND absent IS NOT TRUE) AS BIGINT) AS n_nonvote"""
YEARS = """ry AS (SELECT DISTINCT id AS resolution_id, CAST(year(vote_date) AS INTEGER) AS year
           FROM resolution WHERE vote_date IS NOT NULL AND id IS NOT NULL)"""
MARKS = "m AS (SELECT DISTINCT resolution_id, country, yes FROM vote WHERE yes OR no)"
MAJORITY = """mj AS (SELECT resolution_id, count(*) FILTER (WHERE yes) > count(*) FILTER (WHERE NOT yes) AS majority
                 FROM m GROUP BY resolution_id
                 HAVING count(*) FILTER (WHERE yes) <> count(*) FILTER (WHERE NOT yes))"""
NAMES = "rn AS (SELECT id AS resolution_id, min(resolution_name) AS resolution_name FROM resolution WHERE id IS NOT NULL GROUP BY id)"

RESOLUTION_TALLY_SQL = f"""
WITH {DISTINCT_VOTES}
SELECT resolution_id, {KINDS}, CAST(count(DISTINCT country) AS BIGINT) AS n_countries
FROM dv GROUP BY resolution_id
"""

COUNTRY_VOTE_PROFILE_SQL = f"""
WITH {DISTINCT_VOTES}
SELECT country, CAST(count(DISTINCT resolution_id) AS BIGINT) AS n_resolutions, {KINDS}
FROM dv GROUP BY country
"""

CLOSE_VOTES_SQL = f"""
WITH {DISTINCT_VOTES}, {NAMES},
t AS (SELECT resolution_id, CAST(count(*) FILTER (WHERE yes) AS BIGINT) AS n_yes,
             CAST(count(*) FILTER (WHERE no) AS BIGINT) AS n_no FROM dv GROUP BY resolution_id),
c AS (SELECT *, abs(n_yes - n_no) AS margin FROM t WHERE n_yes + n_no >= 10)
SELECT CAST(rank AS INTEGER) AS rank, resolution_id, resolution_name, n_yes, n_no, margin FROM (
  SELECT row_number() OVER (ORDER BY margin, resolution_id) AS rank, c.*, rn.resolution_name
  FROM c LEFT JOIN rn USING (resolution_id)) x
WHERE rank <= 20
"""

YEARLY_SUMMARY_SQL = f"""
WITH {DISTINCT_VOTES}, {YEARS},
b AS (SELECT ry.year, CAST(count(*) AS BIGINT) AS n_ballots,
             CAST(count(*) FILTER (WHERE yes) AS BIGINT) AS n_yes, CAST(count(*) FILTER (WHERE no) AS BIGINT) AS n_no
      FROM dv JOIN ry USING (resolution_id) GROUP BY ry.year),
r AS (SELECT year, CAST(count(*) AS BIGINT) AS n_resolutions FROM ry GROUP BY year)
SELECT r.year, r.n_resolutions, coalesce(b.n_ballots, 0) AS n_ballots, coalesce(b.n_yes, 0) AS n_yes,
       coalesce(b.n_no, 0) AS n_no,
       CASE WHEN coalesce(b.n_yes, 0) + coalesce(b.n_no, 0) > 0
            THEN CAST(b.n_yes AS DOUBLE) / (b.n_yes + b.n_no) END AS yes_share
FROM r LEFT JOIN b USING (year)
"""

MAJORITY_ALIGNMENT_SQL = f"""
WITH {MARKS}, {MAJORITY}
SELECT country, CAST(count(*) AS BIGINT) AS n_decisive,
       CAST(count(*) FILTER (WHERE yes = majority) AS BIGINT) AS n_with,
       CAST(count(*) FILTER (WHERE yes = majority) AS DOUBLE) / count(*) AS share
FROM m JOIN mj USING (resolution_id) GROUP BY country
"""

DISSENT_LEADERS_SQL = f"""
WITH {MARKS}, {MAJORITY}, {YEARS},
c AS (SELECT ry.year, m.country, CAST(count(*) AS BIGINT) AS n_minority
      FROM m JOIN mj USING (resolution_id) JOIN ry USING (resolution_id)
      WHERE m.yes <> mj.majority GROUP BY ry.year, m.country)
SELECT year, CAST(rank AS INTEGER) AS rank, country, n_minority FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY n_minority DESC, country) AS rank FROM c) x
WHERE rank <= 3
"""

AGENDA_ACTIVITY_SQL = """
SELECT r.agenda_id, a.title, r.n_resolutions FROM (
  SELECT agenda_id, CAST(count(DISTINCT id) AS BIGINT) AS n_resolutions FROM resolution GROUP BY agenda_id) r
LEFT JOIN (SELECT id, min(title) AS title FROM agenda WHERE id IS NOT NULL GROUP BY id) a ON a.id = r.agenda_id
"""

COUNTRY_PARTICIPATION_SPAN_SQL = f"""
WITH {YEARS}
SELECT v.country, min(ry.year) AS first_year, max(ry.year) AS last_year,
       CAST(count(DISTINCT ry.year) AS BIGINT) AS n_years
FROM vote v JOIN ry USING (resolution_id) GROUP BY v.country
"""

UNANIMOUS_RESOLUTIONS_SQL = f"""
WITH {DISTINCT_VOTES}, {NAMES},
t AS (SELECT resolution_id, {KINDS} FROM dv GROUP BY resolution_id)
SELECT t.resolution_id, rn.resolution_name, t.n_yes, t.n_abstain
FROM t LEFT JOIN rn USING (resolution_id) WHERE t.n_yes >= 1 AND t.n_no = 0
"""

YES_SHARE_ROLLUP_SQL = f"""
WITH {DISTINCT_VOTES},
g AS (SELECT DISTINCT id AS resolution_id, CAST(year(vote_date) AS INTEGER) AS year, agenda_id
      FROM resolution WHERE vote_date IS NOT NULL AND id IS NOT NULL),
p AS (SELECT g.year, g.agenda_id, dv.yes, dv.no FROM dv JOIN g USING (resolution_id)),
r AS (SELECT 'year_agenda' AS level, year, agenda_id, count(*) FILTER (WHERE yes) AS y, count(*) FILTER (WHERE no) AS n
      FROM p GROUP BY year, agenda_id
      UNION ALL SELECT 'year', year, NULL, count(*) FILTER (WHERE yes), count(*) FILTER (WHERE no) FROM p GROUP BY year
      UNION ALL SELECT 'all', NULL, NULL, count(*) FILTER (WHERE yes), count(*) FILTER (WHERE no) FROM p)
SELECT level, year, CAST(agenda_id AS BIGINT) AS agenda_id, CAST(y AS BIGINT) AS n_yes, CAST(n AS BIGINT) AS n_no,
       CASE WHEN y + n > 0 THEN CAST(y AS DOUBLE) / (y + n) END AS yes_share
FROM r
"""

COUNTRY_YES_STREAKS_SQL = """
WITH d AS (SELECT id AS resolution_id, min(vote_date) AS d FROM resolution
           WHERE id IS NOT NULL AND vote_date IS NOT NULL GROUP BY id),
dec AS (SELECT v.country, v.resolution_id, d.d, bool_and(v.yes AND NOT v.no) AS is_yes
        FROM vote v JOIN d USING (resolution_id) WHERE v.yes OR v.no GROUP BY v.country, v.resolution_id, d.d),
n AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY d, resolution_id) AS rn FROM dec),
y AS (SELECT *, rn - row_number() OVER (PARTITION BY country ORDER BY d, resolution_id) AS run FROM n WHERE is_yes),
runs AS (SELECT country, run, count(*) AS len, min(d) AS start_date, max(d) AS end_date,
                min(rn) AS first_rn FROM y GROUP BY country, run),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY country ORDER BY len DESC, first_rn) AS k FROM runs) z
         WHERE k = 1),
tot AS (SELECT country, CAST(count(*) AS BIGINT) AS n_decided FROM dec GROUP BY country)
SELECT tot.country, tot.n_decided, CAST(coalesce(best.len, 0) AS BIGINT) AS longest_run,
       best.start_date, best.end_date
FROM tot LEFT JOIN best USING (country)
"""

VOTES_PER_RESOLUTION_SQL = """
SELECT r.id, r.resolution_name, r.title, CAST(coalesce(c.n, 0) AS BIGINT) AS n_votes
FROM (SELECT DISTINCT id, resolution_name, title FROM resolution) r
LEFT JOIN (SELECT resolution_id, count(*) AS n FROM vote GROUP BY resolution_id) c ON c.resolution_id = r.id
"""

APPROX_DISTINCT_VOTERS_BY_YEAR_EXACT_SQL = f"""
WITH {YEARS}
SELECT ry.year, CAST(count(DISTINCT v.country) AS BIGINT) AS n_countries,
       CAST(count(DISTINCT v.resolution_id) AS BIGINT) AS n_resolutions
FROM vote v JOIN ry USING (resolution_id) GROUP BY ry.year
"""


def resolution_tally(spark: SparkSession, root: str) -> DataFrame:
    (vote,) = tables(spark, root, "vote")
    return tl.resolution_tally(vote)


def country_vote_profile(spark: SparkSession, root: str) -> DataFrame:
    (vote,) = tables(spark, root, "vote")
    return tl.country_vote_profile(vote)


def close_votes(spark: SparkSession, root: str) -> DataFrame:
    vote, resolution = tables(spark, root, "vote", "resolution")
    return tl.close_votes(vote, resolution)


def yearly_summary(spark: SparkSession, root: str) -> DataFrame:
    vote, resolution = tables(spark, root, "vote", "resolution")
    return tl.yearly_summary(vote, resolution)


def majority_alignment(spark: SparkSession, root: str) -> DataFrame:
    (vote,) = tables(spark, root, "vote")
    return tl.majority_alignment(vote)


def dissent_leaders(spark: SparkSession, root: str) -> DataFrame:
    vote, resolution = tables(spark, root, "vote", "resolution")
    return tl.dissent_leaders(vote, resolution)


def agenda_activity(spark: SparkSession, root: str) -> DataFrame:
    resolution, agenda = tables(spark, root, "resolution", "agenda")
    return tl.agenda_activity(resolution, agenda)


def country_participation_span(spark: SparkSession, root: str) -> DataFrame:
    vote, resolution = tables(spark, root, "vote", "resolution")
    return tl.country_participation_span(vote, resolution)


def unanimous_resolutions(spark: SparkSession, root: str) -> DataFrame:
    vote, resolution = tables(spark, root, "vote", "resolution")
    return tl.unanimous_resolutions(vote, resolution)


def yes_share_rollup(spark: SparkSession, root: str) -> DataFrame:
    vote, resolution = tables(spark, root, "vote", "resolution")
    return tl.yes_share_rollup(vote, resolution)


def country_yes_streaks(spark: SparkSession, root: str) -> DataFrame:
    vote, resolution = tables(spark, root, "vote", "resolution")
    return tl.country_yes_streaks(vote, resolution)


def votes_per_resolution(spark: SparkSession, root: str) -> DataFrame:
    resolution, vote = tables(spark, root, "resolution", "vote")
    return tl.votes_per_resolution(resolution, vote)


def country_name_variants(spark: SparkSession, root: str) -> DataFrame:
    (vote,) = tables(spark, root, "vote")
    return tl.country_name_variants(vote)


def catalog_facet_variants(spark: SparkSession, root: str) -> DataFrame:
    (catalog,) = tables(spark, root, "catalog_records")
    return tl.catalog_facet_variants(catalog)


def approx_distinct_voters_by_year(spark: SparkSession, root: str) -> DataFrame:
    vote, resolution = tables(spark, root, "vote", "resolution")
    return tl.approx_distinct_voters_by_year(vote, resolution)


def dissent_coalitions(spark: SparkSession, root: str) -> DataFrame:
    """Groups of three or more countries that often vote no together against the majority."""
    (vote,) = tables(spark, root, "vote")
    return coalitions.dissent_coalitions(vote)
