"""Repairing damaged stores, and importing stores from database dumps."""
import datetime as dt
import os
from collections import Counter

import pytest

from oracle import assert_same_rows
from rollcall.operators.rebuild import repair_store
from rollcall.plans import integrity as jobs
from rollcall.plans.loading import import_dump
from rollcall.sources import tables as tb
from rollcall.sources.store import TableStore

DAY, LATER = dt.date(2001, 2, 3), dt.date(2002, 2, 3)


def counted(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_repaired_store_has_no_violation_and_stays_as_it_is(spark, folder, request, tmp_dir):
    root, once, twice = request.getfixturevalue(folder), os.path.join(tmp_dir, "once"), os.path.join(tmp_dir, "twice")
    assert_same_rows(jobs.repair_store(spark, root, once), root, jobs.REPAIR_STORE_SQL)
    assert spark.read.parquet(f"{once}/violations").isEmpty()
    jobs.repair_store(spark, once, twice)
    for name in ("agenda", "resolution", "vote"):
        assert counted(TableStore(spark, once).read(name)) == counted(TableStore(spark, twice).read(name))
    assert all(spark.read.parquet(f"{twice}/{name}_quarantine").isEmpty() for name in ("resolution", "vote"))


def test_repaired_votes_are_written_without_another_shuffle(spark, sf001):
    _, made = repair_store(*(tb.scan_table(spark, sf001, name) for name in ("agenda", "resolution", "vote")))
    assert "Exchange" not in made["vote"]._jdf.queryExecution().executedPlan().toString()


def test_made_up_damage(spark):
    """Made-up rows: ids with two titles or names, names with two ids, undated names, contradicting and orphan votes."""
    agenda = [(1, "a"), (1, "b"), (2, "c"), (3, "c"), (None, "d"), (5, None)]
    resolution = [(1, "", 1, "r1", None), (1, "t", 1, "r1", LATER), (4, "u", 9, "r1", DAY), (2, "v", 3, "r2", DAY), (2, "v", 3, "r3", DAY),
                  (6, "w", None, "r4", None), (7, None, None, None, DAY)]
    vote = [(1, "X", True, False, None), (4, "X", True, False, True), (1, "Y", True, False, None), (4, "Y", False, True, None),
            (4, "Z", False, False, None), (2, "X", True, True, None), (2, "Y", None, True, False), (6, "X", True, False, None), (99, "X", True, False, None)]
    report, made = repair_store(spark.createDataFrame(agenda, tb.AGENDA), spark.createDataFrame(resolution, tb.RESOLUTION), spark.createDataFrame(vote, tb.VOTE))
    assert counted(report) == Counter([("r1", "t", "a", DAY, 2), ("r2", "v", "c", DAY, 1), ("r3", "v", "c", DAY, 1)])
    titles = {r["title"]: r["id"] for r in made["agenda"].collect()}
    assert (titles["a"], titles["c"]) == (1, 2) and sorted((titles["b"], titles["d"])) == [10, 11] and len(titles) == 4
    assert counted(made["resolution"].select("id", "title", "agenda_id", "resolution_name", "vote_date")) == Counter(
        [(1, "t", 1, "r1", DAY), (2, "v", 2, "r2", DAY), (100, "v", 2, "r3", DAY)])
    assert counted(made["vote"]) == Counter([(1, "X", True, False, None), (1, "Z", False, False, None), (2, "Y", False, True, False), (100, "Y", False, True, False)])
    assert {(r["resolution_id"], r["country"], r["reason"]) for r in made["vote_quarantine"].collect()} == {
        (1, "Y", "conflict"), (4, "Y", "conflict"), (2, "X", "conflict"), (6, "X", "no resolution"), (99, "X", "no resolution")}
    assert {(r["id"], r["vote_date"], r["reason"]) for r in made["resolution_quarantine"].collect()} == {
        (1, LATER, "replaced"), (4, DAY, "replaced"), (6, None, "undated"), (7, DAY, "undated")}


DUMP = r"""-- a made-up dump
CREATE TABLE public.vote (resolution_id bigint);
COPY public.notes (body) FROM stdin;
COPY public.vote (resolution_id, country) FROM stdin;
a note that looks like a row	1
\.
COPY public.vote (country, "yes", no, absent, resolution_id) FROM stdin;
ALDOR	t	f	\N	1
ALDOR	t	f	\N	1
tab\there	f	t	f	1
\\N	f	f	t	2
\.
COPY public.agenda (id, title) FROM stdin;
10	back\\nslash\nand line\\\\\r
11	
\.

COPY resolution (id, title, resolution_name, agenda_id, vote_date) FROM stdin;
1	COPY public.vote (country) FROM stdin;	r1	10	2001-02-03
1	COPY public.vote (country) FROM stdin;	r1	10	2001-02-03
3	é\\	r3	\N	\N
\.
SELECT 1;
"""


@pytest.mark.parametrize("pieces", [1, 5])
def test_dump_import(spark, tmp_dir, pieces):
    """The dump is read in splits of 64 bytes, as one file and as a folder of pieces."""
    source, lines = os.path.join(tmp_dir, "dump"), DUMP.splitlines(keepends=True)
    os.mkdir(source)
    step = -(-len(lines) // pieces)
    for i in range(pieces):
        with open(os.path.join(source, f"piece{i}.sql"), "w", encoding="utf-8", newline="") as f:
            f.writelines(lines[i * step:(i + 1) * step])
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        got = counted(import_dump(spark, source, os.path.join(tmp_dir, "store")))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
    title = "COPY public.vote (country) FROM stdin;"
    assert got == Counter({(1, title, 10, "r1", DAY, 3, 2, 1, 0): 2, (3, "é\\", None, "r3", None, 0, 0, 0, 0): 1})
    store = TableStore(spark, os.path.join(tmp_dir, "store"))
    assert counted(store.agenda) == Counter([(10, "back\\nslash\nand line\\\\\r"), (11, "")])
    assert counted(store.vote) == Counter([(1, "ALDOR", True, False, None)] * 2 + [(1, "tab\there", False, True, False), (2, "\\N", False, False, True)])


def test_cut_off_dump_is_refused(spark, tmp_dir):
    path = os.path.join(tmp_dir, "dump.sql")
    with open(path, "w") as f:
        f.write(DUMP[:DUMP.rindex("\\.")])
    with pytest.raises(ValueError, match="cut off"):
        import_dump(spark, path, os.path.join(tmp_dir, "store"))
