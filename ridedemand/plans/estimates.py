"""Approximate metrics with stated error bounds, for cases too costly to compute exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.operators.rides import Rides
from ridedemand.operators.sketches import QuantileSummaries, frequent_values

WAIT_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p95_seconds": 0.95}

_WAIT_KEY = ["stand_id", "time_zone"]
# The error budget is split across the two input summaries, their differences and the merge.
_WAIT_STEPS = 4


def estimate_riders_per_stand(rides: Rides, relative_error: float = 0.02) -> DataFrame:
    """Return exact ``pickups`` and a HyperLogLog estimate of distinct ``riders`` per stand."""
    return (
        rides.locate(rides.dispatched_requests("user_id"))
        .groupBy("stand_id")
        .agg(
            F.sum("pickups").alias("pickups"),
            F.approx_count_distinct("user_id", relative_error).alias("riders"),
        )
    )


def estimate_wait_quantiles(rides: Rides, rank_error: float = 0.01) -> DataFrame:
    """Estimate request-to-dispatch wait quantiles per stand and time band, within ``rank_error``.

    A wait time needs both timestamps, so rows cannot be reduced to counts before the join.
    Instead, each side builds a quantile summary per request id, and only the summaries are joined.
    """
    summaries = QuantileSummaries(rank_error / _WAIT_STEPS)
    dispatches, requests = _get_event_times(rides)
    dispatch_summaries = summaries.of(dispatches, ["request_id", "time_zone"], "sent")
    request_summaries = summaries.of(requests, ["request_id", "stand_id"], "asked")
    wait_summaries = summaries.of_differences(
        dispatch_summaries, request_summaries, "request_id"
    )
    seconds_exprs = (f"{name} / 1e6 AS {name}" for name in WAIT_QUANTILES)
    wait_quantiles = summaries.quantiles(wait_summaries, _WAIT_KEY, WAIT_QUANTILES)
    return wait_quantiles.selectExpr(*_WAIT_KEY, "row_count AS pickups", *seconds_exprs)


def find_frequent_addresses(
    requests: DataFrame, min_share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Return pickup addresses with at least ``min_share`` of requests, with estimated counts."""
    addresses = frequent_values(requests, "start_location", min_share, error)
    return addresses.withColumnRenamed("estimate", "request_rows")


def _get_event_times(rides: Rides) -> tuple[DataFrame, DataFrame]:
    """Return dispatch times (``sent``) with bands and request times (``asked``) with stands."""
    _, time_band = rides.slot
    dispatches = rides.dispatches.select(
        "request_id", time_band, F.unix_micros("created_at").alias("sent")
    )
    requests = rides.locate(rides.starts()).select(
        "request_id", "stand_id", F.unix_micros("requested_at").alias("asked")
    )
    return dispatches, requests
