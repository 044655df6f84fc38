"""As-of and interval joins that bucket by time to avoid a Cartesian product within each key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridedemand.functions.clock import to_microseconds, time_bucket

_MAX_TIME_BUCKETS = 1024
_MAX_LONG = 2**63 - 1


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    ts: str,
    output_col: str,
    strictly_before: bool = False,
) -> DataFrame:
    """Add the struct ``output_col`` with the latest version of each row's key as of its timestamp.

    Both tables have the ``keys`` and the timestamp ``ts``, which together identify a version. The
    struct holds the version's non-key columns, ``ts`` first, and is null if no version exists yet.

    A version is valid until the next one for its key. Time is split into buckets with about one
    version per key, and each version is replicated to the buckets it overlaps. ``df`` is then joined
    once, on key and bucket, so each row is compared with only a few versions.
    """
    value_cols = [column for column in versions.columns if column not in (*keys, ts)]
    boundaries = _compute_bucket_boundaries(versions, keys, ts)
    valid_from = F.unix_micros(ts) + int(strictly_before)
    intervals = versions.select(
        *(F.col(key).alias(f"_key_{key}") for key in keys),
        valid_from.alias("_since"),
        F.lead(valid_from, 1, _MAX_LONG)
        .over(Window.partitionBy(*keys).orderBy(ts))
        .alias("_until"),
        F.struct(ts, *value_cols).alias(output_col),
    )
    intervals = _with_time_bucket(intervals, "_first", F.col("_since"), boundaries)
    intervals = _with_time_bucket(intervals, "_last", F.col("_until") - 1, boundaries)
    exploded = intervals.withColumn(
        "_reached", F.explode_outer(F.sequence("_first", "_last"))
    )

    equi_conditions = [F.col(key) == F.col(f"_key_{key}") for key in keys] + [
        F.expr("_span = _reached")
    ]
    range_condition = F.expr(
        f"unix_micros({ts}) >= _since AND unix_micros({ts}) < _until"
    )
    bucketed = _with_time_bucket(df, "_span", F.unix_micros(ts), boundaries)
    return bucketed.join(exploded, [*equi_conditions, range_condition], "left").select(
        *df.columns, output_col
    )


def interval_join(
    earlier: DataFrame,
    later: DataFrame,
    key: str,
    earlier_ts: str,
    later_ts: str,
    max_delay: timedelta,
) -> DataFrame:
    """Join on ``key`` where ``later_ts`` follows ``earlier_ts`` by 0 to ``max_delay``, inclusive.

    The join key includes a time bucket of length ``max_delay``, so each earlier row is compared
    only with rows in its own bucket and the next.
    """
    bucket = time_bucket(earlier_ts, max_delay)
    exploded = earlier.withColumn("_bucket", F.explode(F.array(bucket, bucket + 1)))
    bucketed = later.withColumn("_bucket", time_bucket(later_ts, max_delay))
    joined = exploded.join(bucketed, [key, "_bucket"])
    delay = F.unix_micros(later_ts) - F.unix_micros(earlier_ts)
    return joined.filter(delay.between(0, to_microseconds(max_delay))).drop("_bucket")


def _compute_bucket_boundaries(
    versions: DataFrame, keys: Sequence[str], ts: str
) -> list[int]:
    """Return boundaries for equal-frequency time buckets, about as many as versions per key."""
    levels = ", ".join(f"{i / _MAX_TIME_BUCKETS}D" for i in range(1, _MAX_TIME_BUCKETS))
    version_count, key_count, quantiles = versions.agg(
        F.count("*"),
        F.approx_count_distinct(F.xxhash64(*keys)),
        F.expr(f"percentile_approx(unix_micros({ts}), array({levels}))"),
    ).first()
    stride = max(1, _MAX_TIME_BUCKETS * key_count // max(2 * version_count, 1))
    return sorted(set((quantiles or [])[stride - 1 :: stride]))


def _with_time_bucket(
    df: DataFrame, output_col: str, ts_micros: Column, boundaries: Sequence[int]
) -> DataFrame:
    """Add the bucket index (the number of ``boundaries`` <= ``ts_micros``) using binary search."""
    num_steps = len(boundaries).bit_length()
    padded = [*boundaries, *[_MAX_LONG] * (2**num_steps - len(boundaries))]
    boundary_array = F.expr(
        f"array({', '.join(f'{boundary}L' for boundary in padded)})"
    )
    df = df.withColumn(output_col, F.lit(0))
    bucket = F.col(output_col)
    for step in (2**power for power in reversed(range(num_steps))):
        is_at_or_after = boundary_array[bucket + (step - 1)] <= ts_micros
        df = df.withColumn(
            output_col, bucket + F.when(is_at_or_after, step).otherwise(0)
        )
    return df
