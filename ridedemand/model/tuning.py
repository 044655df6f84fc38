"""Hyperparameter grid search on a single train/test split."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.config import DEFAULT_MODEL, ModelSettings
from ridedemand.model.boosting import fit_demand_model
from ridedemand.model.features import build_training_data
from ridedemand.runtime import checkpoint_df, run_concurrently, create_small_df

DEPTHS = (2, 4, 6)
TREE_COUNTS = (50, 100)

_SCHEMA = """
    max_depth int, trees int, train_rows bigint, test_rows bigint,
    train_rmse double, test_rmse double, is_best boolean
"""


class _Trial(NamedTuple):
    max_depth: int
    trees: int
    train_rows: int
    test_rows: int
    train_rmse: float
    test_rmse: float


def tune_demand_model(
    demand: DataFrame,
    depths: Sequence[int] = DEPTHS,
    tree_counts: Sequence[int] = TREE_COUNTS,
    settings: ModelSettings = DEFAULT_MODEL,
) -> DataFrame:
    """Return the train and test RMSE for each depth and tree count. The best trial has the lowest
    test RMSE, with ties going to the smaller model.

    A boosted model with fewer trees is a prefix of one with more, so each depth is trained only
    once. All depths are trained concurrently.
    """
    spark = demand.sparkSession
    features_df = checkpoint_df(build_training_data(demand))
    train_df = features_df.filter("in_train")
    test_df = features_df.filter("in_test")
    split_sizes = features_df.agg(F.count_if("in_train"), F.count_if("in_test")).first()
    if not any(split_sizes):
        return create_small_df(spark, [], _SCHEMA)

    def evaluate_depth(depth: int) -> list[_Trial]:
        model = fit_demand_model(
            train_df, replace(settings, depth=depth, trees=max(tree_counts))
        )
        train_rmse = model.rmse_by_tree_count(train_df)
        test_rmse = model.rmse_by_tree_count(test_df)
        return [
            _Trial(depth, n, *split_sizes, train_rmse[n], test_rmse[n])
            for n in tree_counts
        ]

    trials = [
        trial
        for depth_trials in run_concurrently(spark, evaluate_depth, depths)
        for trial in depth_trials
    ]
    best_trial = min(
        trials, key=lambda trial: (trial.test_rmse, trial.max_depth, trial.trees)
    )
    return create_small_df(
        spark, [(*trial, trial is best_trial) for trial in trials], _SCHEMA
    )
