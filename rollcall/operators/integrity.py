"""Integrity audits of the stored tables against their declared constraints.

Parquet enforces no keys, so each declared constraint is a job that reports its
violations as rows of (table_name, rule, row_key, n_rows).  Counting repeats is a
grouped count with a partial aggregate, so a key repeated millions of times costs
one row per map task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUIRED = {
    "agenda": ["id", "title"],
    "resolution": ["id", "title", "resolution_name", "vote_date"],
    "vote": ["resolution_id", "country", "yes", "no"],
}
UNIQUE = [("agenda", ["id"]), ("agenda", ["title"]), ("resolution", ["id"]), ("resolution", ["resolution_name"]),
          ("vote", ["resolution_id", "country"])]


def _key_text(cols: list[str]) -> F.Column:
    return F.concat(F.lit(",".join(cols) + ":"), F.concat_ws("|", *[F.col(c).cast("string") for c in cols]))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_not_null(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(F.explode(F.array(*[F.struct(F.lit(c).alias("row_key"), F.col(c).alias("n_rows"))
                                                for c in columns])).alias("v")).select("v.*")
    return stacked.where(F.col("n_rows") > 0).select(
        F.lit(table).alias("table_name"), F.lit("not_null").alias("rule"), "row_key", F.col("n_rows").cast("long"))


def check_unique(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    repeats = df.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1")
    return repeats.select(F.lit(table).alias("table_name"), F.lit("unique").alias("rule"),
                          _key_text(keys).alias("row_key"), F.col("n_rows").cast("long"))


def check_foreign_key(child: DataFrame, table: str, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    keys = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull()).distinct()
    orphans = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows")) \
        .join(keys, column, "left_anti")
    return orphans.select(F.lit(table).alias("table_name"), F.lit("foreign_key").alias("rule"),
                          F.concat(F.lit(f"{column}:"), F.col(column).cast("string")).alias("row_key"),
                          F.col("n_rows").cast("long"))


def check_vote_flags(vote: DataFrame) -> DataFrame:
    both = vote.where(F.col("yes") & F.col("no")).groupBy("resolution_id", "country").agg(F.count(F.lit(1)).alias("n_rows"))
    return both.select(F.lit("vote").alias("table_name"), F.lit("vote_flags").alias("rule"),
                       _key_text(["resolution_id", "country"]).alias("row_key"), F.col("n_rows").cast("long"))


def vote_checks(vote: DataFrame, resolution: DataFrame) -> DataFrame:
    """All vote rules from one grouped pass per (resolution_id, country).

    The per-key counts feed the unique, vote_flags and foreign-key rules (and the
    null counts of yes and no), so the vote table - the large one - is scanned and
    shuffled once; Spark reuses that exchange in every branch of the union.
    """
    key = ["resolution_id", "country"]
    per_key = vote.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("yes") & F.col("no")).alias("both"),
        F.count_if(F.col("yes").isNull()).alias("yes_null"), F.count_if(F.col("no").isNull()).alias("no_null"))
    nulls = per_key.agg(
        F.sum(F.when(F.col("resolution_id").isNull(), F.col("n")).otherwise(0)).alias("resolution_id"),
        F.sum(F.when(F.col("country").isNull(), F.col("n")).otherwise(0)).alias("country"),
        F.sum("yes_null").alias("yes"), F.sum("no_null").alias("no"))
    not_null = nulls.select(F.explode(F.array(*[F.struct(F.lit(c).alias("row_key"), F.col(c).alias("n_rows"))
                                               for c in REQUIRED["vote"]])).alias("v")).select("v.*").where(
        F.col("n_rows") > 0).select(F.lit("vote").alias("table_name"), F.lit("not_null").alias("rule"), "row_key",
                                    F.col("n_rows").cast("long"))
    present = F.col("resolution_id").isNotNull() & F.col("country").isNotNull()
    unique = per_key.where(present & (F.col("n") > 1)).select(
        F.lit("vote").alias("table_name"), F.lit("unique").alias("rule"), _key_text(key).alias("row_key"),
        F.col("n").cast("long").alias("n_rows"))
    flags = per_key.where(F.col("both") > 0).select(
        F.lit("vote").alias("table_name"), F.lit("vote_flags").alias("rule"), _key_text(key).alias("row_key"),
        F.col("both").cast("long").alias("n_rows"))
    per_id = per_key.where(F.col("resolution_id").isNotNull()).groupBy("resolution_id").agg(F.sum("n").alias("n_rows"))
    ids = resolution.select(F.col("id").alias("resolution_id")).where("resolution_id is not null").distinct()
    orphans = per_id.join(ids, "resolution_id", "left_anti").select(
        F.lit("vote").alias("table_name"), F.lit("foreign_key").alias("rule"),
        F.concat(F.lit("resolution_id:"), F.col("resolution_id").cast("string")).alias("row_key"),
        F.col("n_rows").cast("long"))
    return _union([not_null, unique, flags, orphans])


def integrity_audit(agenda: DataFrame, resolution: DataFrame, vote: DataFrame) -> DataFrame:
    tables = {"agenda": agenda, "resolution": resolution}
    parts = [check_not_null(tables[t], t, cols) for t, cols in REQUIRED.items() if t != "vote"]
    parts += [check_unique(tables[t], t, keys) for t, keys in UNIQUE if t != "vote"]
    parts.append(check_foreign_key(resolution, "resolution", "agenda_id", agenda, "id"))
    parts.append(vote_checks(vote, resolution))
    return _union(parts)
