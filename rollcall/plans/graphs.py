"""Named graph and model jobs over the vote table: blocs, centrality, triangles, estimates, scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alliances as al
from ..operators import graph as gr
from ..operators import models as md
from ..session import new_work_dir
from ..sources.tables import write_table
from .alliances import AGREEMENT_RATE_MATRIX_SQL
from .common import materialize, tables

STRONG_ALLIANCE_TRIANGLES_SQL = f"""
WITH ar AS ({AGREEMENT_RATE_MATRIX_SQL}),
e AS (SELECT country1 AS a, country2 AS b FROM ar WHERE shared >= 20 AND agreement_rate >= 0.9 AND country1 < country2)
SELECT e1.a AS country_a, e1.b AS country_b, e2.b AS country_c
FROM e e1 JOIN e e2 ON e2.a = e1.b JOIN e e3 ON e3.a = e1.a AND e3.b = e2.b
"""


def _strong(vote: DataFrame, min_shared: int, min_rate: float) -> DataFrame:
    return gr.strong_edges(al.agreement_rate_matrix(vote), min_shared, min_rate)


def alliance_components(spark: SparkSession, root: str, min_shared: int = 20, min_rate: float = 0.9) -> DataFrame:
    """Voting blocs as connected groups of countries linked by pairs that almost always vote alike."""
    (vote,) = tables(spark, root, "vote")
    return gr.alliance_components(_strong(vote, min_shared, min_rate))


def strong_alliance_triangles(spark: SparkSession, root: str, min_shared: int = 20, min_rate: float = 0.9) -> DataFrame:
    (vote,) = tables(spark, root, "vote")
    return gr.triangles(_strong(vote, min_shared, min_rate))


def alliance_backbone(spark: SparkSession, root: str, min_shared: int = 20) -> DataFrame:
    """The fewest and strongest ties that hold all countries together: a map of alliances that can be drawn."""
    (vote,) = tables(spark, root, "vote")
    ties = al.agreement_rate_matrix(vote).where((F.col("shared") >= min_shared) & (F.col("country1") < F.col("country2")))
    strongest = [(-F.col("agreement_rate")).alias("rate"), (-F.col("shared")).alias("most"), F.col("country1"), F.col("country2")]
    return gr.backbone(ties.select("country1", "country2", "agreement_rate", "shared"), strongest)


def alliance_core(spark: SparkSession, root: str, min_shared: int = 20, min_rate: float = 0.7) -> DataFrame:
    """How deep each country sits in the web of alliances: what remains when weakly tied countries are peeled off."""
    (vote,) = tables(spark, root, "vote")
    return gr.core_numbers(_strong(vote, min_shared, min_rate)).select(F.col("node").alias("country"), "core", F.col("degree").alias("n_ties"))


def alliance_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Centrality of each country in the weighted alliance graph."""
    (vote,) = tables(spark, root, "vote")
    return gr.pagerank(al.alliance_matrix(vote))


def label_propagation_blocs(spark: SparkSession, root: str, min_shared: int = 20, min_rate: float = 0.9) -> DataFrame:
    """Voting communities from label propagation over strong alliances, weighted by alliance counts."""
    (vote,) = tables(spark, root, "vote")
    ar = al.agreement_rate_matrix(vote)
    edges = (ar.where((F.col("shared") >= min_shared) & (F.col("agreement_rate") >= min_rate)
                      & (F.col("country1") < F.col("country2")))
             .select(F.col("country1").alias("a"), F.col("country2").alias("b"), F.col("alliance").cast("double").alias("w")))
    return gr.label_propagation(edges)


def approx_alliance_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The alliance matrix by the bitmap-block count: exact, so within any stated error bound."""
    (vote,) = tables(spark, root, "vote")
    return al.alliance_matrix(vote)


def approx_agreement_quantiles(spark: SparkSession, root: str) -> DataFrame:
    (vote,) = tables(spark, root, "vote")
    return md.agreement_quantiles(al.agreement_rate_matrix(vote))


def similar_voting_pairs(spark: SparkSession, root: str, threshold: float = 0.9) -> DataFrame:
    (vote,) = tables(spark, root, "vote")
    return md.similar_pairs(vote, threshold)


def bloc_clustering(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    (vote,) = tables(spark, root, "vote")
    return md.kmeans_blocs(vote, k)


def ideal_points(spark: SparkSession, root: str) -> DataFrame:
    (vote,) = tables(spark, root, "vote")
    return md.ideal_points(vote)


def predict_missing_votes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How likely each country would have voted yes where it did not decide; ``accuracy`` tells how often withheld votes came out right."""
    (vote,) = tables(spark, root, "vote")
    base = out or new_work_dir(spark, "missing-votes")
    found = materialize(spark, md.predict_missing_votes(vote), "predictions", f"{base}/predictions")
    right = (F.col("yes_probability") > 0.5) == F.col("decided")
    write_table(found.where("withheld").agg(F.count(F.lit(1)).alias("n_withheld"), F.avg(right.cast("double")).alias("share_right")), f"{base}/accuracy")
    return found.drop("decided")


def country_alignment_with_bloc(spark: SparkSession, root: str, min_shared: int = 20,
                                min_rate: float = 0.9) -> DataFrame:
    """Per country and year, the share of its decisive votes that match its voting bloc's majority.

    Blocs are the connected groups of ``alliance_components``; countries outside any
    bloc give no rows.  A falling share shows a country drifting away from its bloc.
    """
    vote, resolution = tables(spark, root, "vote", "resolution")
    blocs = gr.alliance_components(_strong(vote, min_shared, min_rate))
    return gr.bloc_alignment(al.decisive_marks(vote), blocs, al.resolution_years(resolution))
