"""Incrementally maintained results: the alliance matrix and per-resolution tallies.

A maintained result keeps, under its root folder:

* ``rows/batch=<id>``   - the input rows it already covers (votes as bitmaps over 64 resolutions each),
* ``value/v=<id>``      - one full version of the result per applied batch,
* ``commits/batch=<id>`` - a marker written last, after both of the above.

Applying a batch is idempotent: a batch id with a commit marker is skipped, and
a batch that failed half way rewrites its own folders.  Only committed batches
count as covered, so a crash between writes never loses or doubles rows.  This
is what lets a streaming ``foreachBatch`` sink replay a micro-batch after a
restart without changing the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import fs
from ..sources.tables import VOTE, write_table
from .alliances import shared_side, decisive_masks
from .pairs import BLOCK_BITS, pair_counts
from .tallies import ballot_counts, vote_masks

MARK_MASKS = T.StructType([
    T.StructField("blk", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("y", T.LongType()),
    T.StructField("n", T.LongType()),
])

ROW_MASKS = T.StructType([T.StructField("blk", T.LongType()), *[f for f in VOTE.fields if f.name != "resolution_id"], T.StructField("held", T.LongType())])


ROW_BUCKETS = 256


class MaintainedResult:
    """Covered input rows, versioned result values and commit markers under one root.

    With a ``bucket_key`` the covered rows are written partitioned by a hash bucket
    of that column, so a batch can read back only the buckets its new rows touch.
    """

    def __init__(self, spark: SparkSession, root: str, row_schema: T.StructType, value_schema: T.StructType,
                 bucket_key: str | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.row_schema, self.value_schema = row_schema, value_schema
        self.bucket_key = bucket_key

    def bucket_of(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", F.pmod(F.xxhash64(self.bucket_key), F.lit(ROW_BUCKETS)).cast("int"))

    def touched_buckets(self, new_rows: DataFrame) -> list[int]:
        """The distinct buckets of ``new_rows`` (at most ROW_BUCKETS small integers)."""
        return [r.bucket for r in self.bucket_of(new_rows).select("bucket").distinct().collect()]

    def committed(self) -> list[int]:
        path = f"{self.root}/commits"
        if not fs.exists(self.spark, path):
            return []
        return sorted(r.batch for r in self.spark.read.parquet(path).select("batch").distinct().collect())

    def covered(self, batches: list[int], buckets: list[int] | None = None) -> DataFrame:
        """Covered rows of the given committed batches (only ``buckets`` when given)."""
        if not batches:
            return self.spark.createDataFrame([], self.row_schema)
        extra = [T.StructField("batch", T.LongType())]
        if self.bucket_key is not None:
            extra.append(T.StructField("bucket", T.IntegerType()))
        with_batch = T.StructType(list(self.row_schema.fields) + extra)
        rows = self.spark.read.schema(with_batch).parquet(f"{self.root}/rows").where(F.col("batch").isin(batches))
        if self.bucket_key is not None and buckets is not None:
            rows = rows.where(F.col("bucket").isin(buckets))
        return rows.drop("batch", "bucket")

    def value(self, batches: list[int] | None = None) -> DataFrame:
        batches = self.committed() if batches is None else batches
        if not batches:
            return self.spark.createDataFrame([], self.value_schema)
        return self.spark.read.schema(self.value_schema).parquet(f"{self.root}/value/v={max(batches)}")

    def commit(self, batch: int, new_rows: DataFrame, new_value: DataFrame) -> None:
        write_table(new_value, f"{self.root}/value/v={batch}", mode="overwrite")
        if self.bucket_key is not None:
            # One task for each bucket, so that a batch adds one file to it.
            self.bucket_of(new_rows).repartition("bucket").write.mode("overwrite").option("compression", "zstd").partitionBy(
                "bucket").parquet(f"{self.root}/rows/batch={batch}")
        else:
            write_table(new_rows, f"{self.root}/rows/batch={batch}", mode="overwrite")
        write_table(self.spark.createDataFrame([(batch,)], "batch long"), f"{self.root}/commits/batch={batch}",
                    mode="overwrite")


def with_covered(masks: DataFrame, covered: DataFrame, channels: list[str]) -> DataFrame:
    """Per key of the masks: the bits that are covered, as ``old_<channel>``, and those that ``masks`` add, as ``new_<channel>``."""
    keys = [c for c in masks.columns if c not in channels]
    none = F.lit(0).cast("long")
    both = masks.select(*keys, *[F.col(c).alias(f"new_{c}") for c in channels], *[none.alias(f"old_{c}") for c in channels]).unionByName(
        covered.select(*keys, *[none.alias(f"new_{c}") for c in channels], *[F.col(c).alias(f"old_{c}") for c in channels]))
    met = both.groupBy(*keys).agg(*[F.bit_or(f"{age}_{c}").alias(f"{age}_{c}") for age in ("old", "new") for c in channels])
    return met.withColumns({f"new_{c}": F.expr(f"new_{c} & ~old_{c}") for c in channels})


class AllianceMatrixStore(MaintainedResult):
    """An alliance matrix kept current by merging in the pairs that new marks create."""

    def __init__(self, spark: SparkSession, root: str):
        value = T.StructType([T.StructField("country1", T.StringType()), T.StructField("country2", T.StringType()),
                              T.StructField("alliance", T.LongType())])
        super().__init__(spark, root, MARK_MASKS, value, bucket_key="blk")

    def apply(self, vote_rows: DataFrame, batch: int) -> None:
        """Merge the effect of ``vote_rows`` (any vote rows, repeats welcome) as batch ``batch``.

        Only the covered marks in the hash buckets of the batch's resolutions are read, and
        pairs are counted only in blocks of resolutions with a new mark, once with and once
        without the new marks.
        """
        done = self.committed()
        if batch in done:
            return
        marks = decisive_masks(vote_rows).cache()
        met = with_covered(marks, self.covered(done, self.touched_buckets(marks) if done else None), ["y", "n"]).cache()
        try:
            new = met.where("new_y <> 0 or new_n <> 0").select("blk", "country", F.col("new_y").alias("y"), F.col("new_n").alias("n"))
            changed = met.join(new.select("blk").distinct(), "blk", "left_semi").select(
                "blk", "country", "old_y", "old_n", F.expr("old_y | new_y").alias("y"), F.expr("old_n | new_n").alias("n"))
            delta = pair_counts(changed, {"d": lambda a, b: shared_side(a, b) - shared_side(lambda c: a(f"old_{c}"), lambda c: b(f"old_{c}"))})
            merged = self.value(done).join(delta, ["country1", "country2"], "full")
            value = merged.select("country1", "country2", (F.coalesce("alliance", F.lit(0)) + F.coalesce("d", F.lit(0))).cast("long").alias("alliance"))
            self.commit(batch, new, value.where("alliance > 0"))
        finally:
            met.unpersist()
            marks.unpersist()


class VoteTallyStore(MaintainedResult):
    """Per-resolution tallies of distinct vote rows, kept current batch by batch."""

    def __init__(self, spark: SparkSession, root: str):
        value = T.StructType([T.StructField(n, T.LongType()) for n in
                              ("resolution_id", "n_yes", "n_no", "n_abstain", "n_nonvote", "n_countries")])
        super().__init__(spark, root, ROW_MASKS, value, bucket_key="blk")

    def apply(self, vote_rows: DataFrame, batch: int) -> None:
        """Merge ``vote_rows`` as batch ``batch``; only blocks of resolutions with a new row are counted again."""
        done = self.committed()
        if batch in done:
            return
        rows_in = vote_masks(vote_rows).cache()
        met = with_covered(rows_in, self.covered(done, self.touched_buckets(rows_in) if done else None), ["held"]).cache()
        try:
            new = met.where("new_held <> 0").withColumnRenamed("new_held", "held").drop("old_held")
            touched = new.select(F.col("blk").alias("_blk")).distinct()
            rows = met.join(touched, F.col("blk").eqNullSafe(F.col("_blk")), "left_semi").withColumn("held", F.expr("old_held | new_held")).drop("old_held", "new_held")
            untouched = self.value(done).join(touched, F.shiftright("resolution_id", BLOCK_BITS).eqNullSafe(F.col("_blk")), "left_anti")
            self.commit(batch, new, untouched.unionByName(ballot_counts(rows).drop("n_rows")))
        finally:
            met.unpersist()
            rows_in.unpersist()
