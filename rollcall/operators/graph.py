"""Graph jobs over small derived graphs: connected components, PageRank, triangles, label propagation.

Each is an iterative DataFrame job.  Every round is a join of the edge list with
the current node values and a grouped aggregate, and the node values are
checkpointed to the shared checkpoint folder after every round, so the lineage
stays short and a lost executor only repeats the last round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, new_work_dir
from ..sources.tables import write_table


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table of its own, so that later joins know its size."""
    path = new_work_dir(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) where component is the smallest node of the node's connected component.

    Alternating star contraction: each round links every node's larger neighbours
    to its smallest one, then every node's smaller neighbours likewise, so paths
    shorten by a constant factor a round and each component ends as one star.  It
    runs until a round changes nothing; edges with a null end are ignored.
    """
    given = checkpointed(edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).dropna().distinct())
    links = given.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        outer = both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = outer.groupBy("u").agg(F.min("v").alias("m"))
        inner = outer.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = checkpointed(inner.unionByName(smallest.withColumnRenamed("m", "v")).distinct())
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    nodes = given.select(F.col("u").alias("node")).union(given.select("v")).distinct()
    return (nodes.join(links.withColumnRenamed("u", "node"), "node", "left")
            .select("node", F.coalesce("v", "node").alias("component")))


def strong_edges(agreement: DataFrame, min_shared: int = 20, min_rate: float = 0.9) -> DataFrame:
    """(a, b), a < b, for pairs that shared at least ``min_shared`` resolutions and agreed on ``min_rate`` of them."""
    return (agreement.where((F.col("shared") >= min_shared) & (F.col("agreement_rate") >= min_rate)
                            & (F.col("country1") < F.col("country2")))
            .select(F.col("country1").alias("a"), F.col("country2").alias("b")))


def alliance_components(edges: DataFrame) -> DataFrame:
    """(country, component, size): component is the smallest name in the country's connected group."""
    comp = connected_components(edges, "a", "b")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("country"), "component", "size")


def triangles(edges: DataFrame) -> DataFrame:
    """Every (country_a, country_b, country_c), a < b < c, with all three edges present."""
    ab = edges.select(F.col("a").alias("country_a"), F.col("b").alias("country_b"))
    bc = edges.select(F.col("a").alias("country_b"), F.col("b").alias("country_c"))
    ac = edges.select(F.col("a").alias("country_a"), F.col("b").alias("country_c"))
    return ab.join(bc, "country_b").join(ac, ["country_a", "country_c"]).select("country_a", "country_b", "country_c")


def pagerank(matrix: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_rounds: int = 200) -> DataFrame:
    """(country, score): PageRank of the weighted directed alliance graph, scores summing to 1.

    Power iteration on the edge list: each round joins the scores with the
    normalised edges and sums per target; it stops when no score moves by more
    than ``tol``.
    """
    out_w = matrix.groupBy("country1").agg(F.sum("alliance").alias("w")).where("w > 0")
    edges = checkpointed(matrix.join(out_w, "country1")
                         .select(F.col("country1").alias("src"), F.col("country2").alias("dst"),
                                 (F.col("alliance") / F.col("w")).alias("p")))
    nodes = checkpointed(matrix.select(F.col("country1").alias("country")).union(
        matrix.select(F.col("country2").alias("country"))).distinct())
    n = nodes.count()
    scores = checkpointed(nodes.withColumn("score", F.lit(1.0 / n)))
    for _ in range(max_rounds):
        flow = edges.join(scores.withColumnRenamed("country", "src"), "src").groupBy(F.col("dst").alias("country")).agg(
            F.sum(F.col("score") * F.col("p")).alias("inflow"))
        new = checkpointed(nodes.join(flow, "country", "left").select(
            "country", (F.lit((1 - damping) / n) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("score")))
        moved = new.join(scores.withColumnRenamed("score", "old"), "country").agg(
            F.max(F.abs(F.col("score") - F.col("old")))).first()[0]
        scores = new
        if moved is None or moved <= tol:
            return scores
    raise RuntimeError(f"PageRank did not settle within {max_rounds} rounds")


def label_propagation(edges: DataFrame, weight: str = "w", max_rounds: int = 30) -> DataFrame:
    """(country, bloc, size): weighted label propagation over strong alliance edges.

    Each round every node adopts the label with the largest total edge weight
    among its neighbours and itself (a node backs its own label with the weight
    of its strongest edge, which stops two nodes from swapping labels forever);
    ties go to the smallest label.  It stops when no label changes or after
    ``max_rounds`` rounds.
    """
    both = checkpointed(edges.select(F.col("a").alias("node"), F.col("b").alias("nbr"), F.col(weight).alias("w"))
                        .unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("nbr"), F.col(weight).alias("w"))))
    labels = checkpointed(both.select("node").distinct().withColumn("label", F.col("node")))
    own = checkpointed(both.groupBy("node").agg(F.max("w").alias("w")))
    by_node = Window.partitionBy("node").orderBy(F.desc("score"), F.asc("label"))
    for _ in range(max_rounds):
        offered = both.join(labels.withColumnRenamed("node", "nbr"), "nbr").select("node", "label", "w")
        kept = own.join(labels, "node").select("node", "label", "w")
        votes = offered.unionByName(kept).groupBy("node", "label").agg(F.sum("w").alias("score"))
        new = checkpointed(votes.withColumn("_r", F.row_number().over(by_node)).where("_r = 1").select("node", "label"))
        changed = (new.join(labels.withColumnRenamed("label", "_old"), "node")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = new
        if not changed:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("country"), F.col("label").alias("bloc"), "size")


def bloc_alignment(marks: DataFrame, blocs: DataFrame, years: DataFrame) -> DataFrame:
    """Per (country, year): how often its decisive marks match its bloc's majority.

    ``marks`` are distinct (resolution_id, country, yes); ``blocs`` maps country to
    component; ``years`` maps resolution_id to year.  A bloc's majority on a
    resolution is yes when its members cast more yes marks than no marks there,
    no when fewer; ties are left out.
    """
    member = marks.join(blocs.select("country", "component"), "country")
    majority = (member.groupBy("component", "resolution_id")
                .agg(F.count_if("yes").alias("y"), F.count_if(~F.col("yes")).alias("n"))
                .where(F.col("y") != F.col("n"))
                .select("component", "resolution_id", (F.col("y") > F.col("n")).alias("majority")))
    scored = member.join(majority, ["component", "resolution_id"]).join(years, "resolution_id")
    out = scored.groupBy("country", "component", "year").agg(
        F.count(F.lit(1)).cast("long").alias("n_decisive"),
        F.count_if(F.col("yes") == F.col("majority")).cast("long").alias("n_with"))
    return out.withColumn("share", (F.col("n_with") / F.col("n_decisive")).cast("double"))


def backbone(ties: DataFrame, order: list[Column], a: str = "country1", b: str = "country2") -> DataFrame:
    """The rows of ``ties`` that connect all their ends, each the first in ``order`` to do so (Borůvka's rounds).

    ``order`` must rank every tie differently.  Each round takes the first tie that leads out of
    every connected group, so the groups at least halve and no tie closes a ring.
    """
    rest = checkpointed(ties.select(F.struct(*order, F.struct(*ties.columns).alias("tie")).alias("ranked"), F.col(a).alias("a"), F.col(b).alias("b")))
    taken = checkpointed(rest.limit(0))
    while not rest.isEmpty():
        out = rest.select("a", "ranked").unionByName(rest.select(F.col("b").alias("a"), "ranked"))
        chosen = checkpointed(out.groupBy("a").agg(F.min("ranked").alias("ranked")).select("ranked").distinct().join(rest, "ranked"))
        taken = taken.unionByName(chosen)
        group = connected_components(chosen, "a", "b")
        for end in ("a", "b"):
            rest = rest.join(group.select(F.col("node").alias(end), F.col("component").alias("to")), end).withColumn(end, F.col("to")).drop("to")
        rest = checkpointed(rest.where("a <> b"))
    return taken.select("ranked.tie.*")


def core_numbers(edges: DataFrame) -> DataFrame:
    """(node, core, degree): the largest k for which a group holds the node and ties each member to k others of it.

    ``edges`` holds each pair of neighbours once, as a and b.  A node's value starts as its degree
    and becomes the largest h for which h neighbours have a value of h or more; the values
    fall to the core numbers, and the rounds end when none changes.
    """
    both = checkpointed(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    degree = both.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    values = checkpointed(degree.withColumn("core", F.col("degree")))
    from_top = Window.partitionBy("a").orderBy(F.desc("core"))
    while True:
        around = both.join(values.select(F.col("node").alias("b"), "core"), "b").groupBy("a", "core").count()
        reached = around.select("a", F.least("core", F.sum("count").over(from_top)).alias("h")).groupBy("a").agg(F.max("h").alias("h"))
        new = checkpointed(values.join(reached, F.col("node") == F.col("a")).select("node", "degree", F.col("h").alias("core"), (F.col("h") < F.col("core")).alias("fell")))
        values = new.drop("fell")
        if new.where("fell").isEmpty():
            return values
