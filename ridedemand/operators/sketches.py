"""Approximate aggregates that use bounded memory per group, regardless of group size."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridedemand.operators.skew import repartition_across_cluster

_SKETCH_ENTRIES_PER_POINT = 10
_SKETCH_MERGE_GROUPS = 256


@dataclass(frozen=True)
class QuantileSummaries:
    """Summarises a group's values as a ``row_count`` and ``points`` at evenly spaced ranks.

    Each step adds a rank error of at most ``step_error``, as a fraction of the rows. A summary has
    enough points to meet that bound, but never more points than input values.
    """

    step_error: float

    @property
    def resolution(self) -> int:
        # A value is at most half an interval from its summary point, plus the sketch's own error.
        return math.ceil((0.5 + 1 / _SKETCH_ENTRIES_PER_POINT) / self.step_error)

    def of(self, df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
        """Build a quantile summary of ``value_col`` for each group."""
        return self._sketched(df, keys, value_col, "count(*) AS row_count").drop(
            "values"
        )

    def of_differences(
        self, end_summaries: DataFrame, start_summaries: DataFrame, key: str
    ) -> DataFrame:
        """Summarise the pairwise differences (end - start) between summaries joined on ``key``."""
        starts = start_summaries.withColumnsRenamed(
            {"points": "starts", "row_count": "times"}
        )
        differences_sql = (
            "flatten(transform(points, end -> transform(starts, start -> end - start)))"
        )
        return (
            repartition_across_cluster(end_summaries.join(starts, key))
            .withColumn("points", F.expr(f"sort_array({differences_sql})"))
            .withColumn("points", F.expr(self._thinned("size(points)")))
            .withColumn("row_count", F.expr("row_count * times"))
            .drop("starts", "times")
        )

    def quantiles(
        self, summaries: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
    ) -> DataFrame:
        """Merge each group's summaries into its exact ``row_count`` and one column per quantile."""

        def explode_weighted_points(df: DataFrame) -> DataFrame:
            # Summaries are never empty, but a plain explode would make Spark recompute each to check.
            return df.selectExpr(
                *keys,
                "row_count",
                "row_count / size(points) AS weight",
                "posexplode_outer(points) AS (place, value)",
            )

        # The sketch does not support weights, so points of equal weight are merged first.
        row_count_sql = "sum(if(place = 0, row_count, 0)) AS row_count"
        merged = explode_weighted_points(
            self._sketched(
                explode_weighted_points(summaries),
                [*keys, "weight"],
                "value",
                row_count_sql,
            )
        )
        window = Window.partitionBy(*keys)
        rank = F.sum("weight").over(window.orderBy("value")) / F.sum("weight").over(
            window
        )
        quantile_exprs = [
            f"min(if(rank >= {level}D, value, NULL)) AS {name}"
            for name, level in levels.items()
        ]
        return (
            merged.withColumn("rank", rank)
            .groupBy(*keys)
            .agg(*map(F.expr, [row_count_sql, *quantile_exprs]))
        )

    def _sketched(
        self, df: DataFrame, keys: Sequence[str], value_col: str, row_count_sql: str
    ) -> DataFrame:
        midpoints = ", ".join(
            f"{(i + 0.5) / self.resolution}D" for i in range(self.resolution)
        )
        accuracy = self.resolution * _SKETCH_ENTRIES_PER_POINT
        summaries = df.groupBy(*keys).agg(
            F.expr(
                f"percentile_approx({value_col}, array({midpoints}), {accuracy}) AS points"
            ),
            F.count("*").alias("values"),
            F.expr(row_count_sql),
        )
        return summaries.withColumn("points", F.expr(self._thinned("values")))

    def _thinned(self, value_count_sql: str) -> str:
        """Return SQL that downsamples sorted ``points`` to the midpoints of equal-frequency bins."""
        num_bins = f"int(least({value_count_sql}, {self.resolution}))"
        midpoint_index = f"int((2L * i + 1) * size(points) DIV (2 * {num_bins}))"
        return f"transform(sequence(0, {num_bins} - 1), i -> points[{midpoint_index}])"


def frequent_values(
    df: DataFrame, column: str, min_support: float, error: float
) -> DataFrame:
    """Find the heavy hitters: non-null values of ``column`` in at least a ``min_support`` fraction
    of the rows, each with a count ``estimate`` accurate to within ``error`` of all rows.

    There are no false negatives, and no value below ``min_support - error`` is reported. Each task
    keeps one frequent-items sketch, so only sketches are shuffled. They are merged in two stages.
    """
    max_tracked = math.ceil(10 / error)
    max_results = math.ceil(1 / (min_support - error))
    merge_group = F.pmod(F.spark_partition_id(), F.lit(_SKETCH_MERGE_GROUPS))
    partial_sketches = (
        df.filter(F.col(column).isNotNull())
        .groupBy(merge_group)
        .agg(
            F.expr(f"approx_top_k_accumulate({column}, {max_tracked}) AS sketch"),
            F.count("*").alias("n"),
        )
    )
    # Group by a constant: on empty input, a global aggregate would have to merge zero sketches.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("n").alias("n"),
    )
    top_items = merged.selectExpr(
        "n", f"inline(approx_top_k_estimate(sketch, {max_results}))"
    )
    frequent = top_items.filter(
        F.col("count") >= F.col("n") * (min_support - error / 2)
    )
    return frequent.selectExpr(f"item AS {column}", "count AS estimate")
