"""Write weights to the snapshot and history tables, and backfill missed nightly runs."""

import logging
import operator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import MapType

from ridedemand.config import DEFAULT_MODEL, LOCAL_ZONE, ModelSettings
from ridedemand.functions.clock import as_utc
from ridedemand.model.nightly import DemandFit, fit_demand
from ridedemand.operators.filters import filter_partitions
from ridedemand.plans.weight_history import find_missed_days
from ridedemand.plans.weights import snapshot_to_history, history_to_snapshot
from ridedemand.runtime import checkpoint_df, run_concurrently, create_small_df
from ridedemand.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    HISTORY,
    LOAD_ID,
    SNAPSHOT,
    STRING,
    TIMESTAMP,
    Table,
)
from ridedemand.sources.store import Store

log = logging.getLogger(__name__)

MODEL_LOG = Table(
    "model_log",
    {
        "run_at": TIMESTAMP,
        "train_rows": BIGINT,
        "test_rows": BIGINT,
        "has_holdout": BOOLEAN,
        "mae": DOUBLE,
        "rmse": DOUBLE,
        "r2": DOUBLE,
        "low_quality": BOOLEAN,
        "importances": MapType(STRING, DOUBLE),
    },
    day_column="run_at",
)


def run_id(run_at: datetime) -> str:
    """Return a deterministic load id for a run, so that reruns do not duplicate rows."""
    return f"run-{as_utc(run_at):%Y%m%dT%H%M%S.%fZ}"


def read_run_snapshot(store: Store, run_at: datetime) -> DataFrame:
    """Read the snapshot for ``run_at`` from the history table; empty if there is none."""
    return history_to_snapshot(
        filter_partitions(store.read(HISTORY), LOAD_ID, [run_id(run_at)])
    )


def store_weights(store: Store, weights_df: DataFrame, run_at: datetime) -> int:
    """Append a run's weights to the history, overwrite the snapshot, and return the row count.

    The snapshot is read back from the history to keep the two consistent. Empty input leaves both
    tables unchanged.
    """
    weights_df = checkpoint_df(weights_df)
    row_count = weights_df.count()
    if row_count:
        store.append(HISTORY, snapshot_to_history(weights_df), run_id(run_at))
        store.replace(SNAPSHOT, read_run_snapshot(store, run_at))
    return row_count


def log_fit_metrics(store: Store, fit: DemandFit, run_at: datetime) -> None:
    """Log a model's test metrics and feature importances, and append them to the model log.

    A poor fit logs a warning but never fails the run.
    """
    metrics = fit.metrics().first().asDict() | {"importances": fit.importances}
    log.info("demand model of %s: %s", run_at, metrics)
    if metrics["low_quality"]:
        log.warning(
            "holdout R2 is %.4f: the model does worse than a constant", metrics["r2"]
        )
    entry = [as_utc(run_at), *(metrics[name] for name in MODEL_LOG.columns[1:])]
    store.append(
        MODEL_LOG,
        create_small_df(store.spark, [entry], MODEL_LOG.schema),
        run_id(run_at),
    )


def train_and_store_weights(
    store: Store,
    demand_df: DataFrame,
    stands_df: DataFrame,
    run_at: datetime,
    settings: ModelSettings = DEFAULT_MODEL,
) -> int:
    """Train the nightly model, log its metrics, store its weights and return their row count."""
    fit = fit_demand(demand_df, settings)
    if fit.is_empty:
        log.info("there is no demand, so the stored weights stay")
        return 0
    steps = (
        lambda: log_fit_metrics(store, fit, run_at),
        lambda: store_weights(store, fit.weights(stands_df, run_at), run_at),
    )
    _, row_count = run_concurrently(store.spark, operator.call, steps)
    return row_count


def backfill_weights(
    store: Store,
    daily_demand_df: DataFrame,
    stands_df: DataFrame,
    as_of: datetime,
    tz: str = LOCAL_ZONE,
    settings: ModelSettings = DEFAULT_MODEL,
) -> DataFrame:
    """Backfill the history with one run per missed service day, timestamped at the day's end.

    Trains one model per day, several concurrently. Each day is written as soon as it completes,
    so a rerun skips it. The snapshot is not modified. Returns the backfilled days with their
    ``ended_at``.
    """
    missed_days_df = checkpoint_df(
        find_missed_days(daily_demand_df, store.read(HISTORY), as_of, tz)
    )

    def backfill_day(day: Row) -> None:
        run_at = datetime.fromtimestamp(day.end_seconds, UTC)
        fit = fit_demand(
            filter_partitions(daily_demand_df, "service_day", [day.service_day]),
            settings,
        )
        log_fit_metrics(store, fit, run_at)
        store.append(
            HISTORY, snapshot_to_history(fit.weights(stands_df, run_at)), run_id(run_at)
        )

    days = missed_days_df.selectExpr(
        "service_day", "unix_seconds(ended_at) AS end_seconds"
    ).collect()
    run_concurrently(store.spark, backfill_day, days)
    return missed_days_df
