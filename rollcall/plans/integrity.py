"""Named integrity and repair jobs: each writes its repaired tables to a new location.

The returned DataFrame is the job's report; the repaired tables (and any
quarantine or violations table) are written under a fresh folder below the
shared root, or under ``out`` when given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import integrity as ig
from ..operators import rebuild as rb
from ..operators import repair as rp
from ..session import new_work_dir
from ..sources.store import TableStore
from ..sources.tables import write_table
from .common import materialize, tables

INTEGRITY_AUDIT_SQL = """
WITH nn AS (
  SELECT 'agenda' AS table_name, 'not_null' AS rule, 'id' AS row_key, count(*) FILTER (WHERE id IS NULL) AS n_rows FROM agenda
  UNION ALL SELECT 'agenda', 'not_null', 'title', count(*) FILTER (WHERE title IS NULL) FROM agenda
  UNION ALL SELECT 'resolution', 'not_null', 'id', count(*) FILTER (WHERE id IS NULL) FROM resolution
  UNION ALL SELECT 'resolution', 'not_null', 'title', count(*) FILTER (WHERE title IS NULL) FROM resolution
  UNION ALL SELECT 'resolution', 'not_null', 'resolution_name', count(*) FILTER (WHERE resolution_name IS NULL) FROM resolution
  UNION ALL SELECT 'resolution', 'not_null', 'vote_date', count(*) FILTER (WHERE vote_date IS NULL) FROM resolution
  UNION ALL SELECT 'vote', 'not_null', 'resolution_id', count(*) FILTER (WHERE resolution_id IS NULL) FROM vote
  UNION ALL SELECT 'vote', 'not_null', 'country', count(*) FILTER (WHERE country IS NULL) FROM vote
  UNION ALL SELECT 'vote', 'not_null', 'yes', count(*) FILTER (WHERE yes IS NULL) FROM vote
  UNION ALL SELECT 'vote', 'not_null', 'no', count(*) FILTER (WHERE no IS NULL) FROM vote),
u AS (
  SELECT 'agenda' AS table_name, 'unique' AS rule, 'id:' || CAST(id AS VARCHAR) AS row_key, count(*) AS n_rows
    FROM agenda WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'agenda', 'unique', 'title:' || title, count(*) FROM agenda WHERE title IS NOT NULL
    GROUP BY title HAVING count(*) > 1
  UNION ALL SELECT 'resolution', 'unique', 'id:' || CAST(id AS VARCHAR), count(*) FROM resolution WHERE id IS NOT NULL
    GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'resolution', 'unique', 'resolution_name:' || resolution_name, count(*) FROM resolution
    WHERE resolution_name IS NOT NULL GROUP BY resolution_name HAVING count(*) > 1
  UNION ALL SELECT 'vote', 'unique', 'resolution_id,country:' || CAST(resolution_id AS VARCHAR) || '|' || country, count(*)
    FROM vote WHERE resolution_id IS NOT NULL AND country IS NOT NULL GROUP BY resolution_id, country HAVING count(*) > 1),
fk AS (
  SELECT 'resolution' AS table_name, 'foreign_key' AS rule, 'agenda_id:' || CAST(agenda_id AS VARCHAR) AS row_key,
         count(*) AS n_rows
    FROM resolution WHERE agenda_id IS NOT NULL AND agenda_id NOT IN (SELECT id FROM agenda WHERE id IS NOT NULL)
    GROUP BY agenda_id
  UNION ALL SELECT 'vote', 'foreign_key', 'resolution_id:' || CAST(resolution_id AS VARCHAR), count(*)
    FROM vote WHERE resolution_id IS NOT NULL AND resolution_id NOT IN (SELECT id FROM resolution WHERE id IS NOT NULL)
    GROUP BY resolution_id),
vf AS (
  SELECT 'vote' AS table_name, 'vote_flags' AS rule,
         'resolution_id,country:' || coalesce(CAST(resolution_id AS VARCHAR), '') || '|' || coalesce(country, '') AS row_key,
         count(*) AS n_rows
    FROM vote WHERE yes AND no GROUP BY resolution_id, country)
SELECT table_name, rule, row_key, CAST(n_rows AS BIGINT) AS n_rows FROM nn WHERE n_rows > 0
UNION ALL SELECT table_name, rule, row_key, CAST(n_rows AS BIGINT) FROM u
UNION ALL SELECT table_name, rule, row_key, CAST(n_rows AS BIGINT) FROM fk
UNION ALL SELECT table_name, rule, row_key, CAST(n_rows AS BIGINT) FROM vf
"""

CASCADE_DELETE_RESOLUTIONS_SQL = """
WITH req AS (SELECT DISTINCT resolution_id AS id FROM resolution_fixes WHERE action = 'delete' AND resolution_id IS NOT NULL),
r AS (SELECT id, count(*) AS n FROM resolution WHERE id IN (SELECT id FROM req) GROUP BY id),
v AS (SELECT resolution_id AS id, count(*) AS n FROM vote GROUP BY resolution_id)
SELECT r.id AS resolution_id, CAST(r.n AS BIGINT) AS n_resolution_rows, CAST(coalesce(v.n, 0) AS BIGINT) AS n_vote_rows
FROM r LEFT JOIN v USING (id)
"""

CASCADE_DELETE_AGENDAS_SQL = """
WITH req AS (SELECT DISTINCT agenda_id AS id FROM agenda_fixes WHERE action = 'delete' AND agenda_id IS NOT NULL),
a AS (SELECT id, count(*) AS n FROM agenda WHERE id IN (SELECT id FROM req) GROUP BY id),
r AS (SELECT agenda_id AS id, count(*) AS n FROM resolution WHERE agenda_id IN (SELECT id FROM a) GROUP BY agenda_id),
ri AS (SELECT DISTINCT agenda_id, id AS resolution_id FROM resolution WHERE agenda_id IN (SELECT id FROM a) AND id IS NOT NULL),
v AS (SELECT ri.agenda_id AS id, count(*) AS n FROM vote JOIN ri USING (resolution_id) GROUP BY ri.agenda_id)
SELECT a.id AS agenda_id, CAST(a.n AS BIGINT) AS n_agenda_rows, CAST(coalesce(r.n, 0) AS BIGINT) AS n_resolution_rows,
       CAST(coalesce(v.n, 0) AS BIGINT) AS n_vote_rows
FROM a LEFT JOIN r USING (id) LEFT JOIN v USING (id)
"""


def _rekey_sql(fixes: str, target: str, parent: str, child: str, child_col: str, child_count: str) -> str:
    return f"""
WITH w2 AS (SELECT {target} AS old_id, new_id FROM (
        SELECT *, row_number() OVER (PARTITION BY {target} ORDER BY requested_at DESC, fix_id) AS k
        FROM {fixes} WHERE action = 'rekey' AND {target} IS NOT NULL AND new_id IS NOT NULL) z WHERE k = 1),
p AS (SELECT id, count(*) AS n FROM {parent} WHERE id IS NOT NULL GROUP BY id),
m AS (SELECT w2.old_id, w2.new_id, p.n FROM w2 JOIN p ON p.id = w2.old_id),
c AS (SELECT {child_col} AS id, count(*) AS n FROM {child} WHERE {child_col} IS NOT NULL GROUP BY {child_col}),
after AS (SELECT DISTINCT coalesce(m.new_id, p.id) AS id, p.id AS orig FROM p LEFT JOIN m ON m.old_id = p.id),
h AS (SELECT id, count(*) AS origins FROM after GROUP BY id)
SELECT m.old_id, m.new_id, CAST(m.n AS BIGINT) AS {'n_resolution_rows' if parent == 'resolution' else 'n_agenda_rows'},
       CAST(coalesce(c.n, 0) AS BIGINT) AS {child_count}, coalesce(h.origins, 0) > 1 AS collides
FROM m LEFT JOIN c ON c.id = m.old_id LEFT JOIN h ON h.id = m.new_id
"""


CASCADE_UPDATE_RESOLUTIONS_SQL = _rekey_sql("resolution_fixes", "resolution_id", "resolution", "vote", "resolution_id",
                                            "n_vote_rows")
CASCADE_UPDATE_AGENDAS_SQL = _rekey_sql("agenda_fixes", "agenda_id", "agenda", "resolution", "agenda_id",
                                        "n_resolution_rows")

DEDUPE_VOTE_TABLE_SQL = """
WITH d AS (SELECT DISTINCT resolution_id, country, yes, no, absent FROM vote),
k AS (SELECT resolution_id, country FROM d GROUP BY resolution_id, country HAVING count(*) = 1)
SELECT d.* FROM d JOIN k ON d.resolution_id IS NOT DISTINCT FROM k.resolution_id
                       AND d.country IS NOT DISTINCT FROM k.country
"""

MERGE_DUPLICATE_RESOLUTIONS_SQL = """
WITH ids AS (SELECT DISTINCT resolution_name, id FROM resolution WHERE id IS NOT NULL),
s AS (SELECT resolution_name, min(id) AS survivor_id FROM ids GROUP BY resolution_name),
m AS (SELECT ids.id AS merged_id, ids.resolution_name, s.survivor_id FROM ids JOIN s USING (resolution_name)
      WHERE ids.id <> s.survivor_id),
v AS (SELECT resolution_id, count(*) AS n FROM vote GROUP BY resolution_id)
SELECT m.merged_id, m.resolution_name, m.survivor_id, CAST(coalesce(v.n, 0) AS BIGINT) AS n_vote_rows
FROM m LEFT JOIN v ON v.resolution_id = m.merged_id
"""

COMPACT_RESOLUTION_IDS_SQL = """
SELECT id AS old_id, CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS new_id
FROM (SELECT DISTINCT id FROM resolution WHERE id IS NOT NULL) t
"""

REPAIR_STORE_SQL = """
WITH facts AS (SELECT resolution_name, coalesce(min(resolution.title) FILTER (resolution.title <> ''), '') AS title, min(agenda.title) AS agenda,
                      min(vote_date) AS vote_date
               FROM resolution LEFT JOIN agenda ON agenda.id = resolution.agenda_id
               WHERE resolution_name IS NOT NULL GROUP BY resolution_name HAVING min(vote_date) IS NOT NULL),
names AS (SELECT DISTINCT id, resolution_name FROM resolution WHERE id IS NOT NULL),
kinds AS (SELECT resolution_name, country, CASE WHEN yes AND no THEN 'invalid' WHEN yes THEN 'yes' WHEN no THEN 'no'
                 WHEN absent THEN 'abstain' ELSE 'nonvote' END AS kind
          FROM vote JOIN names ON names.id = vote.resolution_id),
agreed AS (SELECT resolution_name, country FROM kinds GROUP BY ALL HAVING min(kind) = max(kind) AND min(kind) <> 'invalid')
SELECT resolution_name, title, agenda, vote_date, count(country) AS n_votes
FROM facts LEFT JOIN agreed USING (resolution_name) GROUP BY ALL
"""


def _out(spark: SparkSession, name: str, out: str | None) -> str:
    return out or new_work_dir(spark, name)


def integrity_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every violation of the stored tables' declared constraints, written as a violations table."""
    agenda, resolution, vote = tables(spark, root, "agenda", "resolution", "vote")
    return materialize(spark, ig.integrity_audit(agenda, resolution, vote), "violations", out)


def cascade_delete_resolutions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    fixes, resolution, vote = tables(spark, root, "resolution_fixes", "resolution", "vote")
    report, new_res, new_vote = rp.cascade_delete_resolutions(fixes, resolution, vote)
    base = _out(spark, "cascade_delete_resolutions", out)
    report = materialize(spark, report, "report", f"{base}/report")
    write_table(new_res, f"{base}/resolution")
    write_table(new_vote, f"{base}/vote")
    return report


def cascade_delete_agendas(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    fixes, agenda, resolution, vote = tables(spark, root, "agenda_fixes", "agenda", "resolution", "vote")
    report, new_agenda, new_res, new_vote = rp.cascade_delete_agendas(fixes, agenda, resolution, vote)
    base = _out(spark, "cascade_delete_agendas", out)
    report = materialize(spark, report, "report", f"{base}/report")
    write_table(new_agenda, f"{base}/agenda")
    write_table(new_res, f"{base}/resolution")
    write_table(new_vote, f"{base}/vote")
    return report


def cascade_update_resolutions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    fixes, resolution, vote = tables(spark, root, "resolution_fixes", "resolution", "vote")
    report, new_res, new_vote, violations = rp.cascade_update_resolutions(fixes, resolution, vote)
    base = _out(spark, "cascade_update_resolutions", out)
    report = materialize(spark, report, "report", f"{base}/report")
    write_table(new_res, f"{base}/resolution")
    write_table(new_vote, f"{base}/vote")
    write_table(violations, f"{base}/violations")
    return report


def cascade_update_agendas(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    fixes, agenda, resolution = tables(spark, root, "agenda_fixes", "agenda", "resolution")
    report, new_agenda, new_res, violations = rp.cascade_update_agendas(fixes, agenda, resolution)
    base = _out(spark, "cascade_update_agendas", out)
    report = materialize(spark, report, "report", f"{base}/report")
    write_table(new_agenda, f"{base}/agenda")
    write_table(new_res, f"{base}/resolution")
    write_table(violations, f"{base}/violations")
    return report


def apply_resolution_fixes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    fixes, resolution, vote = tables(spark, root, "resolution_fixes", "resolution", "vote")
    report, new_res, new_vote = rp.apply_resolution_fixes(fixes, resolution, vote)
    base = _out(spark, "apply_resolution_fixes", out)
    report = materialize(spark, report, "report", f"{base}/report")
    write_table(new_res, f"{base}/resolution")
    write_table(new_vote, f"{base}/vote")
    return report


def dedupe_vote_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    (vote,) = tables(spark, root, "vote")
    kept, quarantined = rp.dedupe_vote_table(vote)
    base = _out(spark, "dedupe_vote_table", out)
    write_table(quarantined, f"{base}/quarantine")
    return materialize(spark, kept, "vote", f"{base}/vote")


def merge_duplicate_resolutions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    resolution, vote = tables(spark, root, "resolution", "vote")
    report, new_res, new_vote = rp.merge_duplicate_resolutions(resolution, vote)
    base = _out(spark, "merge_duplicate_resolutions", out)
    report = materialize(spark, report, "report", f"{base}/report")
    write_table(new_res, f"{base}/resolution")
    write_table(new_vote, f"{base}/vote")
    return report


def compact_resolution_ids(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    resolution, vote = tables(spark, root, "resolution", "vote")
    mapping, new_res, new_vote, orphans = rp.compact_resolution_ids(resolution, vote)
    base = _out(spark, "compact_resolution_ids", out)
    mapping = materialize(spark, mapping, "map", f"{base}/map")
    write_table(new_res, f"{base}/resolution")
    write_table(new_vote, f"{base}/vote")
    write_table(orphans, f"{base}/quarantine")
    return mapping


def repair_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Repair the stored tables so that a database would accept them; returns the kept resolutions.

    The repaired tables are a new store at ``out``, beside what was set aside and the audit
    of the written tables, which finds nothing.
    """
    base = _out(spark, "repaired-store", out)
    report, repaired = rb.repair_store(*tables(spark, root, "agenda", "resolution", "vote"))
    store = TableStore.create(spark, base, repaired["agenda"], repaired["resolution"], repaired["vote"])
    for name in ("resolution_quarantine", "vote_quarantine"):
        write_table(repaired[name], f"{base}/{name}")
    materialize(spark, ig.integrity_audit(store.agenda, store.resolution, store.vote), "violations", f"{base}/violations")
    return materialize(spark, report, "report", f"{base}/report")
