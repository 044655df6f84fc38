"""Shared helpers for operators on ``vec_id`` and ``embedding`` columns."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_valid_vector(vector: Column) -> Column:
    """Return false if the vector is null, empty or all zeros, or has a null or non-finite value."""
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.coalesce(all_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def most_common_dimension(df: DataFrame) -> tuple[int, int]:
    """Return the most common ``vector`` dimension and its row count, or (0, 0) for empty input."""
    dimension_counts = df.groupBy(F.size("vector").alias("length")).count()
    return tuple(dimension_counts.orderBy(F.desc("count"), "length").first() or (0, 0))


def bounded_sample(df: DataFrame, row_count: int, max_rows: int, seed: int) -> pa.Table:
    """Sample up to ``max_rows`` of the ``row_count`` rows, selected and ordered by row hash."""
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *df.columns), 12) / 2.0**52
    # Filter before the limit so that each partition does not send ``max_rows`` rows of its own.
    return (
        df.filter(row_hash < (1.1 * max_rows + 50) / row_count)
        .orderBy(row_hash)
        .limit(max_rows)
        .toArrow()
    )
