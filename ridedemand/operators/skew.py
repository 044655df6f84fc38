"""Skew mitigation helpers that spread hot keys and expensive rows across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_KEYS = 1_000_000

_PARTITION_COUNT_UPPER_BOUND = 1_000_000
_SAMPLE_FRACTION = 0.001
_MIN_SAMPLE_COUNT = 10
_SALT_BUCKETS_PER_TASK = 4


def allow_skew_split(df: DataFrame) -> DataFrame:
    """Hide the hash partitioning from Spark's planner without changing rows or partitions.

    Adaptive query execution splits a skewed join partition only if both sides come directly from
    a shuffle and no downstream operator relies on the join's partitioning. Call this between a join
    and an aggregation on the same key to meet either condition.
    """
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def repartition_across_cluster(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across the whole cluster, by ``keys`` or round-robin if there are none.

    Use this for small but compute-heavy rows, which Spark would otherwise pack into a few tasks.
    """
    return df.repartition(_target_parallelism(df), *keys)


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the non-null values of ``key`` estimated to fill a shuffle partition on their own.

    There are at most as many hot keys as partitions. They are estimated from a sample, so they may
    be used to choose a query plan, but must never affect a result.
    """
    sample = df.select(key).dropna().sample(_SAMPLE_FRACTION, seed=0)
    # The rollup puts the grand total under the null key. No count exceeds it, so it sorts first.
    top_counts = (
        sample.rollup(key)
        .count()
        .orderBy(F.desc("count"), key)
        .limit(_target_parallelism(df) + 1)
    )
    counts = dict(top_counts.collect())
    threshold = max(counts.pop(None, 0) / _target_parallelism(df), _MIN_SAMPLE_COUNT)
    return [value for value, count in counts.items() if count >= threshold]


def salted_join(
    left: DataFrame, right: DataFrame, key: str, hot_keys: Sequence
) -> DataFrame:
    """Inner join on ``key``, salting ``hot_keys`` to spread their output evenly across tasks.

    Each hot-key row in ``left`` gets one salt bucket; those in ``right`` are replicated to all.
    """
    if not hot_keys:
        return left.join(right, key)
    num_salts = F.when(
        F.col(key).isin(*hot_keys), _target_parallelism(left) * _SALT_BUCKETS_PER_TASK
    ).otherwise(1)
    left = left.withColumn("_lane", F.pmod(F.hash(*left.columns), num_salts))
    right = right.withColumn("_lane", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    join_keys = [key, "_lane"]
    return (
        repartition_across_cluster(left, *join_keys)
        .join(repartition_across_cluster(right, *join_keys), join_keys)
        .drop("_lane")
    )


def skew_safe_anti_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return ``left`` rows whose key is null or not in ``right``, tolerating skew on both sides."""
    distinct_keys = allow_skew_split(right.select(*keys).distinct())
    return allow_skew_split(left.join(distinct_keys, list(keys), "left_anti"))


def broadcast_if_small(keys_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small enough; otherwise let it shuffle."""
    return F.broadcast(keys_df) if row_count <= MAX_BROADCAST_KEYS else keys_df


def _target_parallelism(df: DataFrame) -> int:
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
