"""Data quality audits for dropped, overcounted and unobserved demand."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.config import LOOKBACK_HOURS
from ridedemand.functions.clock import (
    HOUR_SECONDS,
    seconds_between,
    service_day,
    time_slot_columns,
)
from ridedemand.functions.geo import in_bbox
from ridedemand.operators.rides import START, Rides, join_requests
from ridedemand.operators.skew import allow_skew_split
from ridedemand.schemas import CELL_KEY, SLOT_KEY


def compute_demand_funnel(rides: Rides) -> DataFrame:
    """Count, per service day, the dispatches included in demand and those dropped because their
    request is missing or starts outside the bounding box."""
    starts_in_box = rides.requests.groupBy("request_id").agg(
        F.count_if(in_bbox(*START, rides.box)).alias("starts_in_box")
    )
    dispatches = rides.dispatches.select(
        "request_id", service_day("created_at", rides.tz).alias("service_day")
    )
    return (
        dispatches.groupBy("request_id", "service_day")
        .agg(F.count("*").alias("n"))
        .join(allow_skew_split(starts_in_box), "request_id", "left")
        .groupBy("service_day")
        .agg(
            F.expr("sum(n) AS dispatch_rows"),
            F.expr("sum(if(starts_in_box IS NULL, n, 0)) AS without_request"),
            F.expr("sum(if(starts_in_box = 0, n, 0)) AS outside_box"),
            F.expr("sum(if(starts_in_box > 0, n, 0)) AS counted"),
            F.expr("sum(n * coalesce(starts_in_box, 0)) AS pickups"),
        )
    )


def compute_deduplicated_demand(rides: Rides) -> DataFrame:
    """Compute each cell's demand, distinct dispatch and request counts, and demand per request.

    A dispatch id nearly always maps to one request within a time slot. Counts of these ids are
    additive, so they are pre-aggregated before the join. Only ids shared by several requests are
    carried through the join, for a distinct count per cell.
    """
    by_dispatch = rides.dispatch_counts([*rides.slot, "dispatch_id"])
    shared_ids = (
        by_dispatch.groupBy("dispatch_id", *SLOT_KEY)
        .agg(F.count("*").alias("requests"))
        .filter("requests > 1")
        .selectExpr("dispatch_id", *SLOT_KEY, "dispatch_id AS shared_id")
    )
    by_request = (
        by_dispatch.join(
            allow_skew_split(shared_ids), ["dispatch_id", *SLOT_KEY], "left"
        )
        .groupBy("request_id", *SLOT_KEY, "shared_id")
        .agg(
            F.expr("sum(dispatch_rows) AS dispatch_rows"),
            F.expr(
                "count_if(dispatch_id IS NOT NULL AND shared_id IS NULL) AS own_ids"
            ),
        )
    )
    cells = (
        join_requests(by_request, rides.request_stands())
        .groupBy(CELL_KEY)
        .agg(
            F.expr("sum(pickups) AS demand"),
            F.expr("sum(own_ids) + count(DISTINCT shared_id) AS distinct_dispatches"),
            F.expr("count(DISTINCT request_id) AS distinct_requests"),
        )
    )
    return cells.withColumn("inflation", F.expr("demand / distinct_requests"))


def compare_demand_by_timezone(rides: Rides, timezones: Mapping[str, str]) -> DataFrame:
    """Compute cell demand in several time zones. ``timezones`` maps output columns to time zones."""
    tz_indices = range(len(timezones))
    slot_cols = {
        f"{name}_{tz_index}": column
        for tz_index, tz in enumerate(timezones.values())
        for name, column in zip(
            SLOT_KEY, time_slot_columns("created_at", tz), strict=True
        )
    }
    pickups = rides.pickups_by(
        [column.alias(name) for name, column in slot_cols.items()]
    )
    totals = pickups.groupBy("stand_id", *slot_cols).agg(F.sum("pickups").alias("n"))
    stack_args = ", ".join(f"{i}, day_of_week_{i}, time_zone_{i}" for i in tz_indices)
    unpivoted = totals.selectExpr(
        "stand_id",
        "n",
        f"stack({len(tz_indices)}, {stack_args}) AS (clock, day_of_week, time_zone)",
    )
    demand_cols = (
        F.expr(f"sum(if(clock = {i}, n, 0))").alias(name)
        for i, name in enumerate(timezones)
    )
    return unpivoted.groupBy(CELL_KEY).agg(*demand_cols)


def count_late_dispatches(
    exported_dispatches: DataFrame, hours: float = LOOKBACK_HOURS
) -> DataFrame:
    """Count, per export, the dispatches already older than the lookback window when fetched."""
    delay = seconds_between("created_at", "fetched_at")
    return exported_dispatches.groupBy("export_id").agg(
        F.count("*").alias("valid_rows"),
        F.count_if(delay > hours * HOUR_SECONDS).alias("late_rows"),
        F.count_if(delay < 0).alias("future_rows"),
        F.max(delay).alias("max_delay_seconds"),
    )


def count_unserved_requests(rides: Rides) -> DataFrame:
    """Count distinct requests and those never dispatched, per cell based on request time."""
    request_slots = rides.starts().select(
        "request_id", *START, *time_slot_columns("requested_at", rides.tz)
    )
    requests = rides.locate(request_slots).select("request_id", *CELL_KEY).distinct()
    cells = (
        requests.join(allow_skew_split(rides.dispatch_counts()), "request_id", "left")
        .groupBy(CELL_KEY)
        .agg(
            F.count("*").alias("requests"),
            F.expr("count_if(dispatch_rows IS NULL) AS unserved"),
        )
    )
    return cells.withColumn("unserved_share", F.expr("unserved / requests"))
