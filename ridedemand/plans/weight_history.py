"""Weight history analysis. A run is the set of history rows with the same ``created_at``."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridedemand.config import LOCAL_ZONE
from ridedemand.functions.clock import (
    timestamp_literal,
    local_date,
    service_day,
    service_day_end,
    time_slot_columns,
)
from ridedemand.operators.metrics import correlation
from ridedemand.operators.skew import allow_skew_split
from ridedemand.operators.time_joins import as_of_join
from ridedemand.schemas import CELL_KEY, SLOT_KEY


def build_run_calendar(history: DataFrame, tz: str = LOCAL_ZONE) -> DataFrame:
    """Return one row per local date from the first run to the last, including dates with no run.

    A flat run gives all its cells the same weight, so it carries no signal for placing cars.
    """
    runs = history.groupBy("created_at").agg(
        F.count("*").alias("weight_rows"),
        F.expr("min(weight) = max(weight) AS is_flat"),
    )
    daily_runs = runs.groupBy(local_date("created_at", tz).alias("night")).agg(
        F.count("*").alias("runs"),
        F.sum("weight_rows").alias("weight_rows"),
        F.count_if("is_flat").alias("flat_runs"),
        F.max("created_at").alias("last_run_at"),
    )
    # The unpartitioned window is safe: its input is already aggregated to one row per date.
    gap_end = F.coalesce(F.lead("night").over(Window.orderBy("night")) - 1, "night")
    dates = daily_runs.withColumn("gap_end", gap_end).selectExpr(
        "*", "explode(sequence(0, datediff(gap_end, night))) AS days_later"
    )
    count_exprs = (
        f"if(days_later = 0, {c}, 0) AS {c}"
        for c in ("runs", "weight_rows", "flat_runs")
    )
    return dates.selectExpr(
        "night + days_later AS run_date", *count_exprs, "last_run_at"
    )


def find_missed_days(
    daily_demand: DataFrame, history: DataFrame, as_of: datetime, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Return service days with demand that ended by ``as_of`` and had no run the following day."""
    days = daily_demand.select("service_day").distinct()
    with_end_times = days.withColumn("ended_at", service_day_end("service_day", tz))
    ended_days = with_end_times.filter(F.col("ended_at") <= timestamp_literal(as_of))
    processed_days = history.select(
        (service_day("created_at", tz) - 1).alias("service_day")
    ).distinct()
    return ended_days.join(processed_days, "service_day", "left_anti")


def compute_weight_drift(history: DataFrame) -> DataFrame:
    """Summarise each run's absolute change from each cell's previous weight, regardless of age."""
    previous_weight = F.lag("weight").over(
        Window.partitionBy(*CELL_KEY).orderBy("created_at")
    )
    changes = history.withColumn("change", F.abs(F.col("weight") - previous_weight))
    return changes.groupBy("created_at").agg(
        F.count("*").alias("cells"),
        F.count_if(F.isnull("change")).alias("new_cells"),
        F.avg("change").alias("mean_abs_change"),
        F.max("change").alias("max_abs_change"),
    )


def join_weights_as_of_dispatch(
    dispatches: DataFrame, history: DataFrame, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Join each dispatch to the weight for its own stand and time slot as of the dispatch time."""
    dispatch_slots = dispatches.select(
        "dispatch_id", "stand_id", "created_at", *time_slot_columns("created_at", tz)
    )
    weights = history.select(*CELL_KEY, "created_at", "weight")
    return as_of_join(
        dispatch_slots, weights, CELL_KEY, "created_at", "run"
    ).selectExpr(
        "dispatch_id",
        "stand_id",
        "created_at",
        *SLOT_KEY,
        "run.weight",
        "run.created_at AS weight_at",
    )


def backtest_weights(
    history: DataFrame, daily_demand: DataFrame, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Compare each run's weights with demand over the seven days starting on its service day.

    ``daily_demand`` is read twice, so pass a stored or checkpointed table. It is pre-aggregated
    into weeks, so each history row joins to at most one row however many runs share its day.
    """
    weeks = daily_demand.selectExpr("*", "explode(sequence(0, 6)) AS days_back")
    weeks = weeks.withColumn("week_start", F.expr("service_day - days_back"))
    cell_totals = weeks.groupBy("week_start", *CELL_KEY).agg(
        F.sum("demand").alias("actual")
    )
    weekly_totals = weeks.groupBy("week_start").agg(
        F.sum("demand").alias("total_demand")
    )
    runs = (
        history.withColumn("week_start", service_day("created_at", tz))
        .join(allow_skew_split(cell_totals), ["week_start", *CELL_KEY], "left")
        .fillna(0, "actual")
        .groupBy("created_at", "week_start")
        .agg(
            F.count("*").alias("cells"),
            F.sum("actual").alias("covered_demand"),
            correlation("weight", "actual").alias("correlation"),
        )
    )
    with_totals = runs.join(weekly_totals, "week_start", "left").fillna(
        0, "total_demand"
    )
    return with_totals.select(
        "created_at", "cells", "covered_demand", "total_demand", "correlation"
    )
