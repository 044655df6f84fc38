"""Rank, deduplicate and number rows without sorting a whole table or hot key in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridedemand.runtime import checkpoint_df


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int = 1,
    rank_name: str | None = None,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in ``rank_name`` if given.

    Spark also applies the limit before the shuffle, so each task sends at most ``k`` rows per key.
    """
    rank_col = rank_name or "_rank"
    window = Window.partitionBy(*keys).orderBy(*order_by)
    top_k_df = df.withColumn(rank_col, F.row_number().over(window)).filter(
        f"{rank_col} <= {k}"
    )
    return top_k_df if rank_name else top_k_df.drop(rank_col)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by`` descending, with nulls last."""
    return top_k_per_group(
        df, keys, [F.expr(expr).desc_nulls_last() for expr in order_by]
    )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 0-based global row number. ``order_by`` must be a unique sort key.

    Range partitions are sorted in parallel, and only one count per partition is collected to
    compute their offsets.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint_df(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )
    partition_stats = sorted(
        indexed_df.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets, cumulative_count = {}, 0
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = cumulative_count - first_id
        cumulative_count += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    return indexed_df.selectExpr(
        *df.columns, f"_id + array({offsets_sql})[_range] AS {output_col}"
    )
