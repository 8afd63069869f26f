"""Tables and stores behind a file system that only Spark can open."""

import os

import pytest
from pyspark.errors import AnalysisException

from rollcall import session
from rollcall.operators.graph import connected_components
from rollcall.plans import alliances, loading
from rollcall.sources.store import TableStore
from rollcall.sources.tables import scan_table
from rollcall.streaming.jobs import stream_record_ingest


@pytest.fixture()
def mounted(spark, sf001, tmp_dir, monkeypatch):
    """The data folder and a folder to write to, mounted as viewfs://shelf; intermediate tables go there too."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.viewfs.mounttable.shelf.link./data", f"file://{os.path.dirname(sf001)}")
    conf.set("fs.viewfs.mounttable.shelf.link./work", f"file://{tmp_dir}")
    monkeypatch.setattr(session, "shared_root", lambda spark: "viewfs://shelf/work")
    return "viewfs://shelf/data/sf0.001"


def rows(df):
    return sorted(map(repr, df.collect()))


def test_same_results_by_url(spark, sf001, mounted):
    assert rows(alliances.alliance_matrix(spark, mounted)) == rows(alliances.alliance_matrix(spark, sf001)) != []


def test_loads_by_url(spark, sf001, mounted, monkeypatch):
    by_url = [rows(loading.ingest_year(spark, mounted)), rows(stream_record_ingest(spark, mounted))]
    monkeypatch.undo()
    assert by_url == [rows(loading.ingest_year(spark, sf001)), rows(stream_record_ingest(spark, sf001))]


def test_missing_tables(spark, tmp_dir):
    with pytest.raises(AnalysisException):
        scan_table(spark, tmp_dir, "record_pages").count()
    assert TableStore(spark, f"{tmp_dir}/new").vote.isEmpty()


def test_long_chain_is_one_component(spark):
    links = spark.range(2000).selectExpr("(id * 7919) % 2003 AS src", "((id + 1) * 7919) % 2003 AS dst")
    found = connected_components(links)
    assert found.count() == 2001 and found.select("component").distinct().count() == 1
