"""Look up a batch of keys in a large stored table without a full scan or shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridedemand.operators.skew import broadcast_if_small, allow_skew_split

_MAX_RANGES = 32
# Keys with a density of at least 1 / _DENSITY_FACTOR over their range leave no gaps worth skipping.
_DENSITY_FACTOR = 8


def filter_by_key_ranges(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to a few ranges that cover all values of the integer ``key`` in ``keys_df``.

    The ranges are pushed down to the scan, which skips files and pages outside them. This avoids
    a full scan if the table is sorted by key or keys increase over time. ``keys_df`` is read twice.
    """
    return df.filter(_build_range_filter(keys_df, key)[0])


def lookup_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, *extra_keys: str
) -> DataFrame:
    """Return only the rows whose keys are in ``keys_df``, which should be stored or checkpointed.

    ``df`` is filtered without a shuffle unless ``keys_df`` is too large to broadcast.
    """
    join_keys = [key, *extra_keys]
    range_filter, key_count = _build_range_filter(keys_df, key)
    lookup_df = broadcast_if_small(
        keys_df.select(join_keys).dropna(subset=key), key_count
    )
    return allow_skew_split(
        df.filter(range_filter).join(lookup_df, join_keys, "left_semi")
    )


def _build_range_filter(keys_df: DataFrame, key: str) -> tuple[Column, int]:
    """Return a range predicate covering all non-null values of ``key``, and their count."""
    keys_df = keys_df.select(key).dropna()
    min_key, max_key, key_count = keys_df.agg(
        F.min(key), F.max(key), F.count("*")
    ).first()
    if key_count == 0:
        return F.lit(False), 0
    if max_key - min_key < _DENSITY_FACTOR * key_count:
        return F.col(key).between(min_key, max_key), key_count
    bucket = F.shiftright(
        F.col(key).cast("bigint"), ((max_key - min_key) // _MAX_RANGES).bit_length()
    )
    ranges = sorted(keys_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect())
    return (
        F.expr(
            " OR ".join(
                f"{key} >= {low}L AND {key} <= {high}L" for _, low, high in ranges
            )
        ),
        key_count,
    )
