"""Build weight snapshots from per-cell scores, and convert between snapshot and history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.functions.clock import timestamp_literal
from ridedemand.operators.metrics import min_max_scale_weights
from ridedemand.operators.ranking import latest_per_key
from ridedemand.runtime import checkpoint_df
from ridedemand.schemas import CELL_KEY, SNAPSHOT, WEIGHT_TYPES


def attach_coordinates(weights: DataFrame, stands: DataFrame) -> DataFrame:
    """Add each stand's coordinates. Weights for unknown stands are kept, with null coordinates."""
    coordinates = stands.selectExpr("id AS stand_id", "latitude", "longitude")
    return weights.join(coordinates, "stand_id", "left")


def with_run_timestamp(weights: DataFrame, run_at: datetime) -> DataFrame:
    """Set the same ``updated_at`` on all rows to identify the run."""
    return weights.withColumn("updated_at", timestamp_literal(run_at))


def build_weights_from_scores(
    scores: DataFrame, score_column: str, stands: DataFrame, run_at: datetime
) -> DataFrame:
    """Build a snapshot whose weights are ``score_column`` min-max scaled to [0, 1]."""
    weights = attach_coordinates(min_max_scale_weights(scores, score_column), stands)
    return with_run_timestamp(weights, run_at).selectExpr(*SNAPSHOT.columns)


def build_weights_from_counts(
    demand: DataFrame, stands: DataFrame, run_at: datetime
) -> DataFrame:
    """Build a snapshot directly from observed demand, as a fallback that needs no model."""
    return build_weights_from_scores(checkpoint_df(demand), "demand", stands, run_at)


def snapshot_to_history(snapshot: DataFrame) -> DataFrame:
    return snapshot.withColumnRenamed("updated_at", "created_at")


def history_to_snapshot(history: DataFrame) -> DataFrame:
    return history.selectExpr(*WEIGHT_TYPES, "created_at AS updated_at")


def get_latest_run(history: DataFrame) -> DataFrame:
    """Return the latest run as a snapshot."""
    latest_run_at = history.agg(F.max("created_at")).scalar()
    return history_to_snapshot(history.filter(F.col("created_at") == latest_run_at))


def get_latest_weights(history: DataFrame) -> DataFrame:
    """Return the latest weight per cell for the whole week. One run covers only two days of it."""
    return latest_per_key(history_to_snapshot(history), CELL_KEY, ["updated_at"])


def refresh_coordinates(weights: DataFrame, stands: DataFrame) -> DataFrame:
    """Update stored weights with current stand coordinates, and flag missing or moved stands."""
    stored = weights.withColumnsRenamed(
        {"latitude": "old_latitude", "longitude": "old_longitude"}
    )
    current_stands = stands.select("id", "latitude", "longitude")
    same_location_expr = "latitude <=> old_latitude AND longitude <=> old_longitude"
    return stored.join(current_stands, F.expr("stand_id = id"), "left").selectExpr(
        *WEIGHT_TYPES,
        "id IS NOT NULL AS is_known",
        f"id IS NOT NULL AND NOT ({same_location_expr}) AS has_moved",
    )
