from pyspark.sql import functions as F

from rollcall.operators.models import predict_missing_votes
from rollcall.plans import graphs as jobs
from rollcall.sources import tables as tb


def test_withheld_votes_are_predicted_better_than_by_the_common_answer(spark, sf01, tmp_dir):
    found = jobs.predict_missing_votes(spark, sf01, tmp_dir + "/out")
    assert found.where("yes_probability is null or yes_probability not between 0 and 1").isEmpty()
    truth = spark.read.parquet(f"{tmp_dir}/out/predictions").where("withheld").agg(F.count_if("decided"), F.count_if(~F.col("decided"))).first()
    accuracy = spark.read.parquet(f"{tmp_dir}/out/accuracy").first()
    assert accuracy.n_withheld == sum(truth)
    assert (1 - accuracy.share_right) * sum(truth) <= 0.75 * min(truth)


def test_only_undecided_and_withheld_votes_are_predicted(spark):
    # A is number 1, B is 2; resolution 11 withholds A's vote.
    vote = spark.createDataFrame([(11, "A", True, False, None), (11, "B", True, False, None), (11, "B", True, False, None), (12, "A", False, False, True),
                                  (12, "B", True, False, None), (12, "B", False, True, None), (13, "A", True, True, None), (13, "B", False, False, None),
                                  (13, "B", False, True, None)], tb.VOTE)
    found = {(r.resolution_id, r.country): r.withheld for r in predict_missing_votes(vote).collect()}
    assert found == {(11, "A"): True, (12, "A"): False}
    assert predict_missing_votes(vote.limit(0)).isEmpty()
