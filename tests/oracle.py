"""Compare a Spark result with a DuckDB query over the same Parquet tables.

The Spark result is written to Parquet and both sides are diffed inside DuckDB with
EXCEPT ALL, so large results never pass through Python row by row.  Doubles are
rounded to 9 decimals on both sides.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pandas as pd

TABLES = ("agenda", "resolution", "vote", "catalog_records", "listing_pages", "record_pages",
          "agenda_fixes", "resolution_fixes")


def connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck(root: str, sql: str) -> pd.DataFrame:
    return connect(root).execute(sql).fetchdf()


def _select_list(df) -> str:
    parts = []
    for f in df.schema.fields:
        name = f'"{f.name}"'
        if f.dataType.typeName() in ("double", "float"):
            parts.append(f"ROUND({name}, 9) AS {name}")
        else:
            parts.append(name)
    return ", ".join(parts)


def assert_same_rows(spark_df, root: str, sql: str, ordered: bool = False, con=None):
    """Assert that the Spark result and the SQL result hold the same multiset of rows."""
    out = tempfile.mkdtemp(prefix="rollcall-oracle-")
    spark_df.write.mode("overwrite").parquet(out)
    con = con or connect(root)
    cols = _select_list(spark_df)
    con.execute(f"CREATE OR REPLACE VIEW got AS SELECT {cols} FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE OR REPLACE VIEW exp AS SELECT {cols} FROM ({sql}) q")
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_exp = con.execute("SELECT count(*) FROM exp").fetchone()[0]
    missing = con.execute("SELECT * FROM (SELECT * FROM exp EXCEPT ALL SELECT * FROM got) LIMIT 5").fetchall()
    extra = con.execute("SELECT * FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM exp) LIMIT 5").fetchall()
    assert n_got == n_exp and not missing and not extra, (
        f"{n_got} rows vs {n_exp} expected; missing {missing}; unexpected {extra}")
    if ordered:
        got_rows = spark_df.collect()
        assert got_rows == sorted(got_rows, key=lambda r: r[0]), "result is not in key order"
