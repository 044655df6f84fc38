"""Gradient-boosted regression trees for demand cells, trained with MLlib."""

import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame

from ridedemand.config import DEFAULT_MODEL, ModelSettings
from ridedemand.model.features import FEATURES, LABEL
from ridedemand.runtime import checkpoint_df


@dataclass(frozen=True)
class DemandModel:
    trees: GBTRegressionModel

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, the unclipped predicted pickup count."""
        return self.trees.transform(assemble_features(df)).drop("features")

    def importances(self) -> dict[str, float]:
        """Return normalized feature importances by name; all are 0 if no tree has a split."""
        return dict(
            zip(FEATURES, self.trees.featureImportances.toArray().tolist(), strict=True)
        )

    def rmse_by_tree_count(self, df: DataFrame) -> dict[int, float]:
        """Compute the RMSE on ``df`` after each boosting iteration, in a single pass."""
        mse_per_iteration = self.trees.evaluateEachIteration(
            assemble_features(df), "squared"
        )
        return {
            num_trees: math.sqrt(mse)
            for num_trees, mse in enumerate(mse_per_iteration, start=1)
        }


def assemble_features(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector. All four are treated as continuous, even the encoded stand id."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)


def fit_demand_model(
    train_df: DataFrame, settings: ModelSettings = DEFAULT_MODEL
) -> DemandModel:
    """Train with squared-error loss. The same data and seed give the same model on any cluster."""
    num_partitions = math.ceil(train_df.count() / settings.rows_per_task)
    if num_partitions == 0:
        raise ValueError("there are no rows to train on")
    # Subsampling depends on partitioning and row order, so derive both from the data alone.
    columns = [*FEATURES, LABEL]
    partitioned_df = (
        train_df.select(columns)
        .repartition(num_partitions, *columns)
        .sortWithinPartitions(columns)
    )
    regressor = GBTRegressor(
        labelCol=LABEL,
        lossType="squared",
        maxIter=settings.trees,
        maxDepth=settings.depth,
        # MLlib fits each tree to twice the residual, so halve the step to match the learning rate.
        stepSize=settings.learning_rate / 2,
        subsamplingRate=settings.subsample,
        seed=settings.seed,
        maxBins=settings.max_bins,
    )
    return DemandModel(regressor.fit(checkpoint_df(assemble_features(partitioned_df))))
