"""Full-week models: weights for every slot, a demand forecast, and a baseline for both."""

import logging
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.config import DEFAULT_MODEL, ModelSettings
from ridedemand.functions.clock import timestamp_literal, seconds_between
from ridedemand.model.boosting import fit_demand_model
from ridedemand.model.features import LABEL, cross_join_time_slots
from ridedemand.operators.metrics import (
    fit_metrics,
    add_quality_flag,
    min_max_scale_weights,
)
from ridedemand.operators.rides import Rides
from ridedemand.plans.demand import count_demand
from ridedemand.runtime import checkpoint_df
from ridedemand.schemas import CELL_KEY, DAILY_KEY, SLOT_KEY

log = logging.getLogger(__name__)

_STAND_BINS = 2048
_WEEK_SECONDS = timedelta(days=7).total_seconds()
_FORECAST_FEATURES = ["own_rate", "pooled_rate"]


def full_week_weights(
    demand: DataFrame, stands: DataFrame, settings: ModelSettings = DEFAULT_MODEL
) -> DataFrame:
    """Return a prediction and weight for each stand's 35 slots, treating missing demand as 0.

    Stands are target-encoded by total demand, so a split on that feature separates high-demand
    from low-demand stands. There are enough bins to keep terminals apart from ordinary stands.
    """
    demand = checkpoint_df(demand.select(*CELL_KEY, LABEL))
    if demand.isEmpty():
        return demand.selectExpr("*", "0D AS prediction", "0D AS weight")
    stand_totals = demand.groupBy("stand_id").agg(
        F.sum(LABEL).alias("stand_id_encoded")
    )
    encoded_stands = stands.selectExpr("id AS stand_id").join(
        stand_totals, "stand_id", "left"
    )
    cells = checkpoint_df(
        cross_join_time_slots(encoded_stands).join(demand, CELL_KEY, "left").fillna(0)
    )
    model = fit_demand_model(
        cells, replace(settings, max_bins=max(settings.max_bins, _STAND_BINS))
    )
    predictions = model.predict(cells)
    return min_max_scale_weights(
        checkpoint_df(predictions.select(*CELL_KEY, LABEL, "prediction")), "prediction"
    )


def forecast_demand(rides: Rides, as_of: datetime) -> DataFrame:
    """Return each cell's ``actual`` demand for the week before ``as_of``, along with a ``forecast``
    based only on pickups before that week.

    A cell's historical share of demand is noisy, while its stand's share times its slot's share is
    smooth but misses stand-slot interactions. A linear regression learns to blend the two by
    predicting the latest week of history from earlier weeks. The model is then applied to the full
    history, scaled to the latest week's volume. All pickups count in full, even one-off spikes.
    """
    weeks_back = F.ceil(
        seconds_between("created_at", timestamp_literal(as_of)) / _WEEK_SECONDS
    )
    past_rides = rides.during(until=as_of)
    pickups = past_rides.pickups_by([weeks_back.alias("weeks_back"), *past_rides.slot])
    weekly_demand = checkpoint_df(count_demand(pickups, per=["weeks_back"]))
    cells = cross_join_time_slots(rides.stands.selectExpr("id AS stand_id")).select(
        CELL_KEY
    )

    forecast_df = _forecast_cells(cells, weekly_demand.filter("weeks_back > 1"))
    actual_df = weekly_demand.filter("weeks_back = 1").selectExpr(
        *CELL_KEY, f"{LABEL} AS actual"
    )
    joined_df = forecast_df.join(actual_df, CELL_KEY, "left").fillna(0, "actual")
    result_df = checkpoint_df(joined_df.select(*CELL_KEY, "actual", "forecast"))
    log.info(
        "held-out week: %s",
        result_df.agg(*fit_metrics("actual", "forecast")).first().asDict(),
    )
    return result_df


def baseline_metrics(daily_demand: DataFrame) -> DataFrame:
    """Compute error metrics per service day for a seasonal naive baseline.

    Each observed cell is predicted by its demand seven days earlier. Days with no demand at all
    seven days earlier are not scored.
    """
    daily_demand = checkpoint_df(daily_demand)
    lagged_df = daily_demand.selectExpr(
        "service_day + 7 AS service_day", *CELL_KEY, f"{LABEL} AS prediction"
    )
    daily_metrics = (
        daily_demand.join(lagged_df, DAILY_KEY, "left")
        .fillna(0, "prediction")
        .groupBy("service_day")
        .agg(F.count("*").alias("cells"), *fit_metrics(LABEL, "prediction"))
    )
    return add_quality_flag(
        daily_metrics.join(lagged_df.select("service_day").distinct(), "service_day")
    )


def _forecast_cells(cells: DataFrame, history: DataFrame) -> DataFrame:
    latest_week, num_weeks = history.agg(
        F.min("weeks_back"), F.count_distinct("weeks_back")
    ).first()
    if num_weeks == 0:
        return cells.selectExpr("*", "0D AS forecast")
    target_df = history.filter(F.col("weeks_back") == latest_week).select(
        *CELL_KEY, LABEL
    )
    volume = target_df.agg(F.sum(LABEL)).first()[0]

    # With only one week of history, that week has to supply both the features and the labels.
    feature_history = (
        history.filter(F.col("weeks_back") > latest_week) if num_weeks > 1 else history
    )
    train_df = (
        _estimate_rates(cells, feature_history, volume)
        .join(target_df, CELL_KEY, "left")
        .fillna(0, LABEL)
    )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=_FORECAST_FEATURES, outputCol="features"),
            LinearRegression(labelCol=LABEL, regParam=1e-3, solver="normal"),
        ]
    ).fit(checkpoint_df(train_df))
    predictions = model.transform(_estimate_rates(cells, history, volume))
    return predictions.selectExpr(*CELL_KEY, "greatest(prediction, 0D) AS forecast")


def _estimate_rates(cells: DataFrame, history: DataFrame, volume: int) -> DataFrame:
    """Return the cell-level and pooled demand estimates for a week with ``volume`` pickups."""
    total_demand = history.agg(F.sum(LABEL)).first()[0]
    shares = cells
    for level, keys in {
        "cell": CELL_KEY,
        "stand": ["stand_id"],
        "slot": SLOT_KEY,
    }.items():
        level_shares = history.groupBy(keys).agg(
            (F.sum(LABEL) / total_demand).alias(f"{level}_share")
        )
        shares = shares.join(level_shares, keys, "left")
    return shares.selectExpr(
        *CELL_KEY,
        f"coalesce(cell_share * {volume}, 0) AS own_rate",
        f"coalesce(stand_share * slot_share * {volume}, 0) AS pooled_rate",
    )
