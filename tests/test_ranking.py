import pytest

from ridedemand.operators.ranking import add_global_row_number


@pytest.mark.parametrize("count", [0, 1, 3, 1000])
def test_row_numbers_are_contiguous_across_range_partitions(spark, set_conf, count):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(count).selectExpr("-id AS value")
    numbered_df = add_global_row_number(df, ["value"], "place")
    assert numbered_df.dtypes == [("value", "bigint"), ("place", "bigint")]
    assert sorted(map(tuple, numbered_df.collect())) == [
        (n + 1 - count, n) for n in range(count)
    ]
