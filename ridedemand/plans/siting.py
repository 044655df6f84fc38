"""Stand placement: optimise existing stand locations and find areas without coverage."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.operators.filters import filter_without_pushdown
from ridedemand.operators.graphs import connected_components
from ridedemand.operators.nearest import stands_with_coordinates
from ridedemand.operators.rides import START, Rides
from ridedemand.plans.coverage import WALKING_KM
from ridedemand.runtime import cached, checkpoint_df

SQUARES_PER_DEGREE = 512


def recentre_stands(rides: Rides, num_iterations: int = 5) -> DataFrame:
    """Iteratively move each stand to the centroid of its assigned pickups (Lloyd's algorithm).

    Stands with identical coordinates are deduplicated to the smallest id, and a stand without
    pickups does not move. The rides are joined once; each iteration then scans only the distinct
    pickup points.
    """
    by_location = stands_with_coordinates(rides.stands).groupBy("latitude", "longitude")
    deduplicated = by_location.agg(F.min("id").alias("id"))
    stands = checkpoint_df(
        deduplicated.selectExpr("id", "latitude", "longitude", "0L AS pickups")
    )
    points = (
        rides.dispatched_requests()
        .groupBy(*START)
        .agg(F.sum("pickups").alias("pickups"))
    )
    with cached(points):
        for _ in range(num_iterations):
            assignments = replace(rides, stands=stands).locate(points)
            totals = _sum_pickup_coordinates(
                assignments.withColumnRenamed("stand_id", "id"), "id"
            )
            stands = checkpoint_df(
                stands.drop("pickups")
                .join(totals, "id", "left")
                .selectExpr(
                    "id",
                    "coalesce(latitude_sum / pickups, latitude) AS latitude",
                    "coalesce(longitude_sum / pickups, longitude) AS longitude",
                    "coalesce(pickups, 0) AS pickups",
                )
            )
    return stands.withColumnRenamed("id", "stand_id")


def find_uncovered_hotspots(
    rides: Rides, radius_km: float = WALKING_KM, threshold_divisor: int = 5000
) -> DataFrame:
    """Find connected areas with many pickups that have no stand within ``radius_km``.

    A grid square is dense if it holds at least ``1 / threshold_divisor`` of all uncovered pickups.
    Dense squares that share a side or corner form a hotspot, identified by its smallest
    ``(grid_y, grid_x)``.
    """
    located = rides.locator.nearest(rides.dispatched_requests(), *START)
    uncovered = filter_without_pushdown(
        located, f"(stand_distance_km <= {radius_km}D) IS NOT TRUE"
    ).selectExpr(
        "*",
        f"int(floor({SQUARES_PER_DEGREE} * start_latitude)) AS grid_y",
        f"int(floor({SQUARES_PER_DEGREE} * start_longitude)) AS grid_x",
    )
    squares = checkpoint_df(_sum_pickup_coordinates(uncovered, "grid_y", "grid_x"))
    total_uncovered = squares.agg(F.sum("pickups")).first()[0] or 0
    dense_squares = squares.filter(
        F.col("pickups") * threshold_divisor >= total_uncovered
    )
    dense_squares = dense_squares.withColumn("node", F.struct("grid_y", "grid_x"))

    neighbours_sql = ", ".join(
        f"struct(grid_y + {dy} AS grid_y, grid_x + {dx} AS grid_x)"
        for dy in (-1, 0, 1)
        for dx in (-1, 0, 1)
    )
    edges = dense_squares.selectExpr(
        "node", f"explode(array({neighbours_sql})) AS neighbour"
    ).join(dense_squares.selectExpr("node AS neighbour"), "neighbour", "left_semi")
    hotspots = (
        dense_squares.join(connected_components(edges), "node")
        .groupBy("component")
        .agg(
            F.count("*").alias("squares"),
            F.sum("pickups").alias("pickups"),
            F.expr("sum(latitude_sum) / sum(pickups) AS latitude"),
            F.expr("sum(longitude_sum) / sum(pickups) AS longitude"),
        )
    )
    return hotspots.select("component.*", "squares", "pickups", "latitude", "longitude")


def _sum_pickup_coordinates(points: DataFrame, *keys: str) -> DataFrame:
    return points.groupBy(*keys).agg(
        F.sum("pickups").alias("pickups"),
        F.expr("sum(start_latitude * pickups) AS latitude_sum"),
        F.expr("sum(start_longitude * pickups) AS longitude_sum"),
    )
