"""Regression metrics, min-max scaling and row counts, implemented with built-in aggregates."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mae(label: str, prediction: str) -> Column:
    """Compute the mean absolute error."""
    return F.expr(f"avg(abs({label} - {prediction})) AS mae")


def rmse(label: str, prediction: str) -> Column:
    """Compute the root mean squared error."""
    return F.expr(f"sqrt(avg(pow({label} - {prediction}, 2))) AS rmse")


def r2(label: str, prediction: str) -> Column:
    """Compute the coefficient of determination (R-squared) for an integer ``label``.

    A constant label gives 1 for a perfect fit and 0 otherwise, and a single row gives NaN. The
    variance is computed from exact integer sums, so rounding does not produce a negative score
    for a fit that is as good as predicting the mean.
    """
    sse = f"sum(pow({label} - {prediction}, 2))"
    decimal_label = f"cast({label} AS decimal(19, 0))"
    scaled_variance = f"count(*) * sum({decimal_label} * {decimal_label}) - sum({decimal_label}) * sum({decimal_label})"
    return F.expr(f"""
        CASE
            WHEN count(*) < 2 THEN double('NaN')
            WHEN min({label}) = max({label}) THEN double({sse} = 0)
            ELSE 1 - count(*) * {sse} / double({scaled_variance})
        END AS r2
    """)


def fit_metrics(label: str, prediction: str) -> list[Column]:
    """Return the ``mae``, ``rmse`` and ``r2`` expressions for a global or grouped aggregation."""
    return [metric(label, prediction) for metric in (mae, rmse, r2)]


def add_quality_flag(
    metrics: DataFrame, has_holdout: Column | bool = True
) -> DataFrame:
    """Add ``low_quality``, true if the forecast is worse than predicting the mean on a holdout."""
    return metrics.withColumn("low_quality", (F.col("r2") < 0) & has_holdout)


def correlation(left: str, right: str) -> Column:
    """Compute the Pearson correlation; null if either column is constant, as with a single row."""
    return F.expr(f"""
        CASE WHEN min({left}) < max({left}) AND min({right}) < max({right})
        THEN try_divide(covar_pop({left}, {right}), stddev_pop({left}) * stddev_pop({right})) END
    """)


def value_range(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the minimum (``lowest``) and maximum (``highest``) of ``column``."""
    return df.agg(F.min(column).alias("lowest"), F.max(column).alias("highest"))


def min_max_scale_weights(df: DataFrame, column: str) -> DataFrame:
    """Add ``weight``: ``column`` min-max scaled to [0, 1] over all rows, or 1 if it is constant.

    ``df`` is read twice, so pass a stored or checkpointed table.
    """
    bounds = value_range(df, column).selectExpr("struct(lowest, highest)").scalar()
    scaled_sql = f"try_divide({column} - bounds.lowest, bounds.highest - bounds.lowest)"
    with_bounds = df.withColumn("bounds", bounds)
    return with_bounds.selectExpr(*df.columns, f"coalesce({scaled_sql}, 1D) AS weight")


def stage_counts(dfs_by_stage: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count (``table_rows``) of each ``stage``, computed in a single job."""
    counts = [
        df.agg(F.lit(stage).alias("stage"), F.count("*").alias("table_rows"))
        for stage, df in dfs_by_stage.items()
    ]
    return reduce(DataFrame.unionByName, counts)
