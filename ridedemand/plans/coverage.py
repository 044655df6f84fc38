"""Stand coverage: how well the stands serve riders' pickup locations."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.config import SERVICE_BBOX, BoundingBox
from ridedemand.functions.geo import finite_or_null, haversine_km
from ridedemand.operators.filters import filter_by_bbox
from ridedemand.operators.nearest import StandLocator
from ridedemand.operators.rides import START, Rides
from ridedemand.operators.skew import salted_join

WALKING_KM = 0.5


def find_nearest_stand(
    requests: DataFrame, stands: DataFrame, box: BoundingBox = SERVICE_BBOX
) -> DataFrame:
    """Find the nearest stand for every request row, including those outside the bounding box."""
    locator = StandLocator(stands, box=box, worldwide=True)
    return locator.nearest(requests.select("request_id", *START), *START)


def find_k_nearest_stands(
    requests: DataFrame, stands: DataFrame, k: int = 3, box: BoundingBox = SERVICE_BBOX
) -> DataFrame:
    """Find the ``k`` nearest stands for each distinct pickup point in the bounding box."""
    points = filter_by_bbox(requests, *START, box).select(*START).distinct()
    return StandLocator(stands, k, box).ranked(points, *START)


def find_approx_nearest_stand(
    requests: DataFrame,
    stands: DataFrame,
    tolerance_km: float = 0.05,
    box: BoundingBox = SERVICE_BBOX,
) -> DataFrame:
    """Find the nearest stand, to within ``tolerance_km``, for each distinct pickup point in ``box``."""
    starts = filter_by_bbox(requests, *START, box)
    points = starts.groupBy(*START).agg(F.count("*").alias("request_rows"))
    return StandLocator(stands, box=box, tolerance_km=tolerance_km).nearest(
        points, *START
    )


def compute_stand_coverage(rides: Rides, far_km: float = WALKING_KM) -> DataFrame:
    """Compute the pickup count and pickup distance statistics for every stand."""
    stand_stats = (
        rides.locate(rides.dispatched_requests())
        .groupBy("stand_id")
        .agg(
            F.sum("pickups").alias("pickups"),
            F.expr("sum(stand_distance_km * pickups) / sum(pickups) AS mean_km"),
            F.max("stand_distance_km").alias("max_km"),
            F.expr(
                f"sum(if(stand_distance_km > {far_km}D, pickups, 0)) AS far_pickups"
            ),
        )
    )
    all_stands = rides.stands.selectExpr("id AS stand_id")
    return all_stands.join(stand_stats, "stand_id", "left").fillna(
        0, ["pickups", "far_pickups"]
    )


def compare_assigned_to_nearest(rides: Rides) -> DataFrame:
    """Report how often each assigned stand was the nearest, with the mean distance to both."""
    points = rides.counted(rides.starts().select("request_id", *START), "request_rows")
    assignments = rides.dispatch_counts([F.col("stand_id").alias("assigned_stand_id")])
    stand_lookup = rides.stands.select(
        F.col("id").alias("assigned_stand_id"),
        F.lit(True).alias("is_known"),
        *(finite_or_null(name).alias(name) for name in ("latitude", "longitude")),
    )
    assignments_with_coords = assignments.join(
        stand_lookup, "assigned_stand_id", "left"
    )
    return (
        salted_join(
            rides.locate(points),
            assignments_with_coords,
            "request_id",
            rides.crowded_ids,
        )
        .withColumn("pickups", F.expr("dispatch_rows * request_rows"))
        .withColumn("assigned_km", haversine_km(*START, "latitude", "longitude"))
        .groupBy("assigned_stand_id", F.expr("is_known IS NOT NULL AS is_known"))
        .agg(
            F.sum("pickups").alias("pickups"),
            F.expr("sum(if(stand_id = assigned_stand_id, pickups, 0)) AS from_nearest"),
            F.expr("sum(assigned_km * pickups) / sum(pickups) AS mean_assigned_km"),
            F.expr(
                "sum(stand_distance_km * pickups) / sum(pickups) AS mean_nearest_km"
            ),
        )
    )


def compute_stand_change_impact(rides: Rides, new_stands: DataFrame) -> DataFrame:
    """Count the pickups each of ``new_stands`` would gain and lose relative to the current stands."""
    with_old_stand = rides.locate(rides.dispatched_requests(), name="old")
    with_both_stands = replace(rides, stands=new_stands).locate(
        with_old_stand, name="new"
    )
    transitions = with_both_stands.groupBy("old_id", "new_id").agg(
        F.sum("pickups").alias("n")
    )
    unpivoted = transitions.selectExpr(
        "old_id <> new_id AS has_moved",
        "stack(2, old_id, n, 0L, new_id, 0L, n) AS (stand_id, had, has)",
    )
    totals = unpivoted.groupBy("stand_id").agg(
        F.expr("sum(had) AS pickups_before"),
        F.expr("sum(has) AS pickups_after"),
        F.expr("sum(if(has_moved, has, 0)) AS gained"),
        F.expr("sum(if(has_moved, had, 0)) AS lost"),
    )
    return (
        new_stands.selectExpr("id AS stand_id")
        .join(totals, "stand_id", "left")
        .fillna(0)
    )
