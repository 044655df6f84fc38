"""Origin-destination flows between stands. A trip is a pickup that also ends in the service box."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.functions.clock import is_weekend
from ridedemand.functions.geo import haversine_km
from ridedemand.operators.filters import filter_by_bbox
from ridedemand.operators.graphs import pagerank
from ridedemand.operators.rides import END, START, Rides, join_requests

_ROUTE_KEY = ["from_stand_id", "to_stand_id"]


def compute_stand_flows(rides: Rides) -> DataFrame:
    """Compute trip count and mean haversine distance by nearest origin and destination stand."""
    trips = _with_route_stands(rides, rides.dispatched_requests(*END))
    return (
        trips.withColumn("direct_km", haversine_km(*START, *END))
        .groupBy(_ROUTE_KEY)
        .agg(
            F.sum("pickups").alias("trips"),
            F.expr("sum(direct_km * pickups) / sum(pickups) AS mean_direct_km"),
        )
    )


def compute_stand_imbalance(rides: Rides) -> DataFrame:
    """Compare arrivals with departures per stand and time band, split by weekday and weekend."""
    weekday, time_band = rides.slot
    dispatch_counts = rides.dispatch_counts(
        [is_weekend(weekday).alias("is_weekend"), time_band]
    )
    routes = _with_route_stands(
        rides, rides.starts().select("request_id", *START, *END)
    )
    routes = routes.groupBy("request_id", *_ROUTE_KEY).agg(
        F.count("*").alias("request_rows")
    )
    endpoints = join_requests(dispatch_counts, routes).selectExpr(
        "is_weekend",
        "time_zone",
        "stack(2, from_stand_id, pickups, 0L, to_stand_id, 0L, pickups) AS (stand_id, gone, come)",
    )
    totals = endpoints.groupBy("stand_id", "is_weekend", "time_zone").agg(
        F.sum("gone").alias("departures"), F.sum("come").alias("arrivals")
    )
    return totals.withColumn("surplus", F.expr("arrivals - departures"))


def compute_stand_pagerank(flows: DataFrame, damping_factor: float = 0.85) -> DataFrame:
    """Compute each stand's long-run share of cars by PageRank over :func:`compute_stand_flows`."""
    edges = flows.select(*_ROUTE_KEY, "trips").toDF("source", "target", "weight")
    return pagerank(edges, damping_factor).toDF(
        "stand_id", "trips_out", "trips_in", "car_share"
    )


def _with_route_stands(rides: Rides, requests: DataFrame) -> DataFrame:
    with_origin = rides.locate(
        filter_by_bbox(requests, *END, rides.box), START, "from_stand"
    )
    return rides.locate(with_origin, END, "to_stand")
