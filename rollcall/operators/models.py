"""Models over vote data: agreement quantiles, similar yes-sets, voting blocs and ideal points.

All of them run as DataFrame jobs in long format - one row per (country,
resolution) or per pair - so no country's vote vector is ever gathered into one
row or one task; iterative ones checkpoint their small state every round.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import dense_rank_ids
from .alliances import decisive_marks, decisive_masks, pair_agreement
from .graph import checkpointed
from .pairs import block_masks, common


def agreement_quantiles(agreement: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per country1: approximate 10th, 50th and 90th percentiles of its agreement rates (Greenwald-Khanna)."""
    q = F.percentile_approx("agreement_rate", [0.1, 0.5, 0.9], accuracy)
    return agreement.groupBy("country1").agg(q.alias("q")).select(
        "country1", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def yes_sets(vote: DataFrame) -> DataFrame:
    return vote.where(F.col("yes")).select("country", "resolution_id").distinct()


def minhash_signatures(sets: DataFrame, n_hashes: int = 128, seed: int = 17) -> DataFrame:
    """(country, sig array<bigint>): one min-hash per seeded hash function, as a single partial aggregate."""
    mins = [F.min(F.xxhash64(F.col("resolution_id"), F.lit(seed + i))).alias(f"h{i}") for i in range(n_hashes)]
    sig = sets.groupBy("country").agg(*mins)
    return sig.select("country", F.array(*[f"h{i}" for i in range(n_hashes)]).alias("sig"))


def similar_pairs(vote: DataFrame, threshold: float = 0.9, n_hashes: int = 128, rows_per_band: int = 4) -> DataFrame:
    """Country pairs (country1 < country2) whose yes-sets have Jaccard similarity >= ``threshold``.

    Candidates come from min-hash banding (pairs sharing any band); each
    candidate's Jaccard is then computed exactly from 64-bit resolution bitmaps,
    so every reported value is exact.  With 32 bands of 4 rows a pair at 0.95 is
    missed with probability below 1e-20.
    """
    sets = yes_sets(vote)
    sig = minhash_signatures(sets, n_hashes)
    n_bands = n_hashes // rows_per_band
    bands = sig.select("country", F.posexplode(F.array(*[
        F.xxhash64(*[F.col("sig")[b * rows_per_band + r] for r in range(rows_per_band)]) for b in range(n_bands)
    ])).alias("band", "bucket"))
    a = bands.select("band", "bucket", F.col("country").alias("country1"))
    b = bands.select("band", "bucket", F.col("country").alias("country2"))
    cands = (a.join(b, ["band", "bucket"]).where(F.col("country1") < F.col("country2"))
             .select("country1", "country2").distinct())
    masks = block_masks(sets.withColumn("yes", F.lit(True)), {"y": F.col("yes")})
    sizes = sets.groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    m1 = masks.select("blk", F.col("country").alias("country1"), F.col("y").alias("y1"))
    m2 = masks.select("blk", F.col("country").alias("country2"), F.col("y").alias("y2"))
    inter = (cands.join(m1, "country1").join(m2, ["country2", "blk"])
             .groupBy("country1", "country2").agg(F.sum(common(F.col("y1"), F.col("y2"))).alias("i")))
    scored = (inter.join(sizes.select(F.col("country").alias("country1"), F.col("n").alias("n1")), "country1")
              .join(sizes.select(F.col("country").alias("country2"), F.col("n").alias("n2")), "country2")
              .withColumn("jaccard", F.col("i") / (F.col("n1") + F.col("n2") - F.col("i"))))
    return scored.where(F.col("jaccard") >= threshold).select("country1", "country2", "jaccard")


def vote_values(vote: DataFrame) -> DataFrame:
    """(country, resolution_id, v): +1 for a yes mark, -1 for a no mark, their mean when a country holds both."""
    marks = decisive_marks(vote)
    return marks.groupBy("country", "resolution_id").agg(F.avg(F.when(F.col("yes"), 1.0).otherwise(-1.0)).alias("v"))


def vote_products(masks: DataFrame) -> DataFrame:
    """(c1, c2, g): the dot product of every two countries' vote vectors, and of each with itself.

    A vector holds +1 for a yes, -1 for a no and 0 otherwise, so the product is the
    resolutions they agreed on less those they opposed each other on.
    """
    pairs = pair_agreement(masks).select(
        F.col("country1").alias("c1"), F.col("country2").alias("c2"), (F.col("alliance") - F.col("opposed")).cast("double").alias("g"))
    squares = masks.groupBy("country").agg(F.sum(F.bit_count(F.col("y").bitwiseXOR(F.col("n")))).cast("double").alias("g"))
    return pairs.unionByName(squares.select(F.col("country").alias("c1"), F.col("country").alias("c2"), "g"))


def kmeans_blocs(vote: DataFrame, k: int = 5, rounds: int = 15) -> DataFrame:
    """(country, bloc, distance): k-means on vote vectors (+1 yes, -1 no, 0 otherwise).

    Starting centres are the countries at evenly spaced ranks of mean vote value
    (a window over one row per country).  A centre is the mean of its members, so its
    distance to a country follows from the dot products of countries: the votes are
    read once, and a round joins only the products with the members of the blocs.
    """
    masks = checkpointed(decisive_masks(vote))
    yes, no = F.col("y"), F.col("n")
    lean = F.sum(F.bit_count(yes).cast("long") - F.bit_count(no)) / F.sum(F.bit_count(yes.bitwiseOR(no)))
    products = checkpointed(vote_products(masks))
    norms = checkpointed(masks.groupBy("country").agg(lean.alias("mean")).join(
        products.where("c1 = c2").select(F.col("c1").alias("country"), F.col("g").alias("xx")), "country"))
    n = norms.count()
    k = max(1, min(k, n))
    ranked = norms.withColumn("_r", F.row_number().over(Window.orderBy("mean", "country")) - 1)
    picks = [int(i * (n - 1) / max(1, k - 1)) if k > 1 else 0 for i in range(k)]
    members = checkpointed(ranked.where(F.col("_r").isin(picks)).select("country", F.dense_rank().over(Window.orderBy("_r")).alias("bloc")))
    assign = None
    for _ in range(rounds):
        sizes = members.groupBy("bloc").agg(F.count(F.lit(1)).alias("m"))
        dots = (products.join(members.withColumnRenamed("country", "c2"), "c2").groupBy(F.col("c1").alias("country"), "bloc")
                .agg(F.sum("g").alias("s")).join(sizes, "bloc").select("country", "bloc", "m", (F.col("s") / F.col("m")).alias("xc")))
        cc = sizes.join(dots.join(members, ["country", "bloc"]).groupBy("bloc").agg((F.sum("xc") / F.first("m")).alias("cc")), "bloc").select("bloc", "cc")
        dist = norms.select("country", "xx").crossJoin(cc).join(dots, ["country", "bloc"], "left").select(
            "country", "bloc", (F.col("xx") + F.col("cc") - 2 * F.coalesce("xc", F.lit(0.0))).alias("d2"))
        best = Window.partitionBy("country").orderBy("d2", "bloc")
        new_assign = checkpointed(dist.withColumn("_r", F.row_number().over(best)).where("_r = 1").select("country", "bloc", "d2"))
        members = new_assign.select("country", "bloc")
        if assign is not None:
            moved = new_assign.join(assign.withColumnRenamed("bloc", "_old").drop("d2"), "country").where(
                F.col("bloc") != F.col("_old")).limit(1).count()
            assign = new_assign
            if not moved:
                break
        assign = new_assign
    return assign.select("country", F.col("bloc").cast("int").alias("bloc"),
                         F.sqrt(F.greatest(F.col("d2"), F.lit(0.0))).alias("distance"))


def ideal_points(vote: DataFrame, rounds: int = 60, tol: float = 1e-9) -> DataFrame:
    """(country, position, n_votes): a one-dimensional scale, the first principal axis of the vote matrix.

    M is the country x resolution matrix (+1 yes, -1 no, 0 otherwise), centred per
    resolution over all countries: M' = M - 1 mu.  Positions are the leading
    eigenvector of M' M't, found by power iteration.  M Mt holds agreements minus
    disagreements of two countries and comes from the bitmap pair counts; the
    centring is applied inside each step as rank-one corrections
    (y = G x - s X - (s.x) 1 + S X 1 with s_i = sum_r mu_r M_ir, S = sum_r mu_r^2,
    X = sum x), so no dense matrix is ever built.  Positions are standardised
    (mean 0, unit variance) and oriented so that frequent yes voters score positive.
    """
    values = checkpointed(vote_values(vote))
    pairs = pair_agreement(decisive_masks(vote)).select(
        F.col("country1").alias("c1"), F.col("country2").alias("c2"),
        (F.col("alliance") - F.col("opposed")).cast("double").alias("g"))
    diagonal = values.where(F.col("v") != 0).groupBy("country").agg(F.count(F.lit(1)).cast("double").alias("g")).select(
        F.col("country").alias("c1"), F.col("country").alias("c2"), "g")
    gram = checkpointed(pairs.unionByName(diagonal))
    n_countries = values.select("country").distinct().count()
    mu = values.groupBy("resolution_id").agg((F.sum("v") / F.lit(n_countries)).alias("mu"))
    big_s = mu.agg(F.sum(F.col("mu") * F.col("mu"))).first()[0] or 0.0
    stats = checkpointed(values.join(mu, "resolution_id").groupBy("country").agg(
        F.count(F.lit(1)).cast("long").alias("n_votes"), F.avg("v").alias("lean"),
        F.sum(F.col("mu") * F.col("v")).alias("s")))
    x = checkpointed(stats.select("country", (F.lit(1.0) + F.col("lean") * F.lit(0.5) + F.length("country") * F.lit(1e-3)).alias("x")))
    for _ in range(rounds):
        sums = x.join(stats, "country").agg(F.sum("x").alias("X"), F.sum(F.col("x") * F.col("s")).alias("sx")).first()
        gx = gram.join(x.withColumnRenamed("country", "c2"), "c2").groupBy(F.col("c1").alias("country")).agg(
            F.sum(F.col("g") * F.col("x")).alias("gx"))
        y = stats.join(gx, "country", "left").select(
            "country", (F.coalesce("gx", F.lit(0.0)) - F.col("s") * F.lit(sums["X"]) - F.lit(sums["sx"])
                        + F.lit(big_s * sums["X"])).alias("y"))
        norm = y.agg(F.sqrt(F.sum(F.col("y") * F.col("y")))).first()[0] or 1.0
        new = checkpointed(y.select("country", (F.col("y") / F.lit(norm)).alias("x")))
        moved = new.join(x.withColumnRenamed("x", "old"), "country").agg(F.max(F.abs(F.col("x") - F.col("old")))).first()[0]
        x = new
        if moved is not None and moved < tol:
            break
    scored = x.join(stats, "country")
    moments = scored.agg(F.avg("x").alias("mu"), F.stddev_pop("x").alias("sd"), F.corr("x", "lean").alias("r")).first()
    sign = -1.0 if (moments["r"] or 0) < 0 else 1.0
    sd = moments["sd"] or 1.0
    return scored.select("country", (F.lit(sign) * (F.col("x") - F.lit(moments["mu"])) / F.lit(sd)).alias("position"),
                         "n_votes")


def predict_missing_votes(vote: DataFrame, rank: int = 8, rounds: int = 8, penalty: float = 0.05, folds: int = 10, seed: int = 7) -> DataFrame:
    """resolution_id, country, withheld, yes_probability and ``decided`` (null if the country did not decide).

    Countries and resolutions get a few factors each, fitted by alternating least
    squares to the decided votes, so that allies come to lie close together.  One in
    ``folds`` decided votes is withheld from the fit to measure it.  A resolution
    without any vote to learn from takes the share of yes votes overall.  Countries
    that said both yes and no on a resolution are left out.
    """
    keys = vote.groupBy("resolution_id", "country").agg(F.coalesce(F.max("yes"), F.lit(False)).alias("yes"), F.coalesce(F.max("no"), F.lit(False)).alias("no"))
    # As many rows as there are countries.
    numbers = vote.select("country").distinct().withColumn("number", F.row_number().over(Window.orderBy("country")))
    places = dense_rank_ids(vote.select("resolution_id"), "resolution_id", "place")
    known = checkpointed(keys.where("not (yes and no)").join(numbers, "country").join(places, "resolution_id").select(
        "resolution_id", "country", "number", F.col("place").cast("int").alias("place"), F.when(F.col("yes") | F.col("no"), F.col("yes")).alias("decided"),
        ((F.col("yes") | F.col("no")) & ((F.col("number") - F.col("resolution_id")) % folds == 0)).alias("withheld")))
    lesson = known.where("decided is not null and not withheld")
    share = lesson.agg(F.avg(F.col("decided").cast("double"))).first()[0]
    asked = known.where("decided is null or withheld")
    if share is None:
        return asked.select("resolution_id", "country", "withheld", F.lit(0.5).alias("yes_probability"), "decided")
    model = ALS(userCol="number", itemCol="place", ratingCol="lean", rank=rank, maxIter=rounds, regParam=penalty, seed=seed).fit(
        lesson.select("number", "place", (F.col("decided").cast("double") - share).alias("lean")))
    lean = F.coalesce(F.nanvl(F.col("prediction").cast("double"), F.lit(0.0)), F.lit(0.0))
    return model.transform(asked).select("resolution_id", "country", "withheld", F.least(F.greatest(lean + share, F.lit(0.0)), F.lit(1.0)).alias("yes_probability"), "decided")
