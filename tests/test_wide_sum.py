"""Tests for sums that overflow a 64-bit integer."""

from pyspark.sql import functions as F

from chainring.functions.numeric import exact_long_sum


def test_exact_long_sum_matches_decimal_sum_value_and_hash(spark):
    groups = [[2**63 - 1] * 3, [-(2**63)] * 3, [-1, 1, -(2**32), 5]]
    df = spark.createDataFrame(
        [(key, x) for key, group in enumerate(groups) for x in group],
        "key INT, x BIGINT",
    )
    exact_sum = exact_long_sum(F.col("x"))
    decimal_sum = F.sum(F.col("x").cast("decimal(38, 0)"))
    result_df = df.groupBy("key").agg(
        exact_sum, F.xxhash64(exact_sum) == F.xxhash64(decimal_sum)
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (key, sum(group), True) for key, group in enumerate(groups)
    ]
