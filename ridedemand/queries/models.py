"""Queries that fit, evaluate and apply demand models."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ridedemand.config import DEFAULT_MODEL, ModelSettings
from ridedemand.jobs import weights as weight_jobs
from ridedemand.jobs.demand import backfill_daily_demand
from ridedemand.model import features, tuning, week
from ridedemand.model.nightly import fit_demand
from ridedemand.plans.demand import (
    compute_cell_demand,
    daily_demand,
    compute_stand_demand,
    compute_weekly_demand,
)
from ridedemand.queries.inputs import (
    AS_OF,
    create_empty_store,
    read_rides,
    create_seeded_store,
)
from ridedemand.queries.sql_parts import DAILY_CTES, DEMAND_CTES
from ridedemand.schemas import DAILY_KEY, HISTORY, SNAPSHOT, WEIGHT_TYPES


def training_frame(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last day's demand with features and a deterministic 80/20 train/test split."""
    return features.build_training_data(
        compute_stand_demand(read_rides(spark, folder), as_of)
    )


TRAINING_FRAME_SQL = f"""
WITH {DEMAND_CTES}, numbered AS (
    SELECT *, row_number() OVER (ORDER BY day_of_week, time_zone, stand_id) - 1 AS row_no,
        count(*) OVER () AS n
    FROM demand)
SELECT row_no, stand_id, time_zone, day_of_week, is_weekend,
    (dense_rank() OVER (ORDER BY first_row) - 1)::INT AS stand_id_encoded, demand,
    n < 50 OR row_no < n * 4 // 5 AS in_train, n < 50 OR row_no >= n * 4 // 5 AS in_test
FROM (SELECT *, min(row_no) OVER (PARTITION BY stand_id) AS first_row FROM numbered)
"""


def stand_weights(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    settings: ModelSettings = DEFAULT_MODEL,
) -> DataFrame:
    """Fit the nightly model, store its weights as snapshot and history, and return the snapshot.

    Test errors and feature importances go to the log and the store's model log. Nothing is
    written if there is no demand.
    """
    store = create_empty_store(spark)
    rides = read_rides(spark, folder)
    demand = compute_stand_demand(rides, as_of)
    weight_jobs.train_and_store_weights(store, demand, rides.stands, as_of, settings)
    return store.read(SNAPSHOT)


def demand_predictions(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    settings: ModelSettings = DEFAULT_MODEL,
) -> DataFrame:
    """Return the nightly model's unscaled prediction and error for every demand cell."""
    return fit_demand(
        compute_stand_demand(read_rides(spark, folder), as_of), settings
    ).predictions()


def model_metrics(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    settings: ModelSettings = DEFAULT_MODEL,
) -> DataFrame:
    """Return the nightly model's test set error metrics, with a flag for a poor fit."""
    return fit_demand(
        compute_stand_demand(read_rides(spark, folder), as_of), settings
    ).metrics()


def feature_importance(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    settings: ModelSettings = DEFAULT_MODEL,
) -> DataFrame:
    """Return the nightly model's feature importances."""
    return fit_demand(
        compute_stand_demand(read_rides(spark, folder), as_of), settings
    ).feature_importance()


def tune_demand_model(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    tree_counts: Sequence[int] = tuning.TREE_COUNTS,
) -> DataFrame:
    """Compare tree depths and tree counts on the last week's demand."""
    demand = compute_weekly_demand(read_rides(spark, folder), as_of)
    return tuning.tune_demand_model(demand, tree_counts=tree_counts)


def full_week_weights(
    spark: SparkSession, folder: str, settings: ModelSettings = DEFAULT_MODEL
) -> DataFrame:
    """Train on the full history and return weights for all 35 time slots of every stand."""
    rides = read_rides(spark, folder)
    return week.full_week_weights(compute_cell_demand(rides), rides.stands, settings)


def forecast_demand(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last week's actual demand with a forecast based on the preceding days."""
    return week.forecast_demand(read_rides(spark, folder), as_of)


def baseline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily error metrics for the seasonal naive baseline (same demand as last week)."""
    return week.baseline_metrics(daily_demand(read_rides(spark, folder)))


BASELINE_METRICS_SQL = f"""
WITH {DAILY_CTES}, errors AS (
    SELECT d.service_day, d.demand, d.demand - coalesce(e.demand, 0) AS error
    FROM daily d LEFT JOIN daily e ON e.service_day + 7 = d.service_day AND e.stand_id = d.stand_id
        AND e.day_of_week = d.day_of_week AND e.time_zone = d.time_zone
    WHERE d.service_day - 7 IN (SELECT service_day FROM daily))
SELECT service_day, count(*) AS cells, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
    CASE WHEN cells = 1 THEN 'NaN'::DOUBLE WHEN min(demand) = max(demand) THEN (mae = 0)::DOUBLE
        ELSE 1 - avg(error * error) / var_pop(demand) END AS r2,
    r2 < -1e-12 AS low_quality
FROM errors GROUP BY service_day
"""


def backfill_weights(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    settings: ModelSettings = DEFAULT_MODEL,
) -> DataFrame:
    """Backfill missed nightly runs into a copy of the history, and return the new rows.

    A service day is missed if no run falls in the following service day. A separate model is
    trained on each missed day's demand.
    """
    store = create_seeded_store(spark, folder, HISTORY)
    rides = read_rides(spark, folder)
    daily = backfill_daily_demand(store, rides)
    backfilled_days = weight_jobs.backfill_weights(
        store, daily, rides.stands, as_of, settings=settings
    )
    return (
        store.read(HISTORY)
        .join(backfilled_days.withColumnRenamed("ended_at", "created_at"), "created_at")
        .join(daily, DAILY_KEY)
        .select("service_day", *WEIGHT_TYPES, "demand", "created_at")
    )
