import pytest

from rollcall.functions.keys import number_new_keys


@pytest.mark.parametrize("bucket_keys", [7, 1000, 10**6])
def test_ids_are_dense_whatever_the_buckets(spark, bucket_keys):
    keys = spark.range(2500).selectExpr("concat('k', id % 1000) AS key")
    got = number_new_keys(keys, ["key"], 40, bucket_keys=bucket_keys)
    assert sorted(r.id for r in got.collect()) == list(range(41, 1041))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, number_new_keys(keys.repartition(5), ["key"], 40, bucket_keys=bucket_keys).collect()))
    assert number_new_keys(keys.limit(0), ["key"], 40).isEmpty()
