"""Nightly model: train once on a day's demand, then evaluate and derive weights."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.config import DEFAULT_MODEL, ModelSettings
from ridedemand.model.boosting import fit_demand_model
from ridedemand.model.features import LABEL, build_training_data
from ridedemand.operators.metrics import fit_metrics, add_quality_flag
from ridedemand.plans.weights import build_weights_from_scores
from ridedemand.runtime import checkpoint_df, create_small_df
from ridedemand.schemas import CELL_KEY


@dataclass(frozen=True)
class DemandFit:
    """Training result: each demand cell with its ``prediction``, plus the feature importances.

    If the input is empty, no model is trained and all output tables are empty.
    """

    scored: DataFrame
    importances: dict[str, float]

    @property
    def is_empty(self) -> bool:
        return not self.importances

    def predictions(self) -> DataFrame:
        """Return each cell's demand, unscaled prediction and ``residual``."""
        return self.scored.selectExpr(
            *CELL_KEY,
            LABEL,
            "in_train",
            "in_test",
            "prediction",
            f"{LABEL} - prediction AS residual",
        )

    def metrics(self) -> DataFrame:
        """Return a single row of evaluation metrics for the test set."""
        train_count = self.scored.agg(F.count_if("in_train")).scalar()
        test_metrics = self.scored.filter("in_test").agg(
            F.count("*").alias("test_rows"),
            F.expr("NOT bool_or(in_train) AS has_holdout"),
            *fit_metrics(LABEL, "prediction"),
        )
        summary_df = test_metrics.filter("test_rows > 0").select(
            train_count.alias("train_rows"), "*"
        )
        return add_quality_flag(summary_df, F.col("has_holdout"))

    def feature_importance(self) -> DataFrame:
        rows = [
            (name, i, importance)
            for i, (name, importance) in enumerate(self.importances.items())
        ]
        return create_small_df(
            self.scored.sparkSession,
            rows,
            "feature string, feature_no int, importance double",
        )

    def weights(self, stands: DataFrame, run_at: datetime) -> DataFrame:
        """Build the weights snapshot from the predictions."""
        return build_weights_from_scores(self.scored, "prediction", stands, run_at)


def fit_demand(demand: DataFrame, settings: ModelSettings = DEFAULT_MODEL) -> DemandFit:
    """Fit a model on the training set only, then use it to score all rows."""
    features_df = checkpoint_df(build_training_data(demand))
    if features_df.isEmpty():
        return DemandFit(features_df.selectExpr("*", "0D AS prediction"), {})
    model = fit_demand_model(features_df.filter("in_train"), settings)
    return DemandFit(checkpoint_df(model.predict(features_df)), model.importances())
