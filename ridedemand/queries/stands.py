"""Queries for stand coverage, stand placement and trip flows between stands."""

from pyspark.sql import DataFrame, SparkSession

from ridedemand.plans import coverage, flows, siting
from ridedemand.plans.stand_imports import apply_stand_upserts
from ridedemand.queries.inputs import STAND_IMPORTS, read_rides, read_table
from ridedemand.queries.sql_parts import (
    PICKUPS_CTE,
    UPSERTED_STANDS_CTES,
    finite_sql,
    in_box_sql,
    haversine_km_sql,
    nearest_sql,
    points_sql,
)
from ridedemand.runtime import checkpoint_df
from ridedemand.schemas import REQUESTS, STANDS

_STANDS_WITH_COORDINATES = (
    "(FROM taxi_stands WHERE isfinite(latitude) AND isfinite(longitude))"
)
_PICKUP_JOIN_CONDITION = "n.lat = start_latitude AND n.lon = start_longitude"
_TRIPS_CTES = f"""{PICKUPS_CTE}, trips AS (
    SELECT pickups.*, stand_id AS from_stand_id, n.id AS to_stand_id FROM pickups
    JOIN {nearest_sql(points_sql("end"))} n ON n.lat = end_latitude AND n.lon = end_longitude)"""


def nearest_stand(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's nearest stand and the distance to it, with no distance limit."""
    requests, stands = (
        read_table(spark, folder, table) for table in (REQUESTS, STANDS)
    )
    return coverage.find_nearest_stand(requests, stands)


_VALID_PICKUP_POINTS = """(SELECT DISTINCT start_latitude AS lat, start_longitude AS lon
    FROM dispatch_requests WHERE abs(lat) <= 90 AND abs(lon) <= 180)"""
NEAREST_STAND_SQL = f"""
SELECT request_id, start_latitude, start_longitude, n.id AS stand_id, n.km AS stand_distance_km
FROM dispatch_requests LEFT JOIN {nearest_sql(_VALID_PICKUP_POINTS, _STANDS_WITH_COORDINATES)} n ON {_PICKUP_JOIN_CONDITION}
"""


def backup_stands(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three nearest stands per pickup point, in case the nearest is closed or empty."""
    requests, stands = (
        read_table(spark, folder, table) for table in (REQUESTS, STANDS)
    )
    return coverage.find_k_nearest_stands(requests, stands)


BACKUP_STANDS_SQL = f"""
SELECT lat AS start_latitude, lon AS start_longitude,
    row_number() OVER (PARTITION BY lat, lon ORDER BY km, id)::INT AS stand_rank,
    id AS stand_id, km AS stand_distance_km
FROM (SELECT lat, lon, id, {haversine_km_sql("lat", "lon", "latitude", "longitude")} AS km
    FROM {points_sql()}, {_STANDS_WITH_COORDINATES})
QUALIFY stand_rank <= 3
"""


def stand_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return pickup counts and distance statistics per stand, including stands with no pickups.

    ``far_pickups`` counts pickups more than 0.5 km from their nearest stand.
    """
    return coverage.compute_stand_coverage(read_rides(spark, folder))


STAND_COVERAGE_SQL = f"""
WITH {PICKUPS_CTE}
SELECT id AS stand_id, count(request_id) AS pickups, avg(km) AS mean_km, max(km) AS max_km,
    count(*) FILTER (km > 0.5) AS far_pickups
FROM taxi_stands LEFT JOIN pickups ON id = pickups.stand_id GROUP BY id
"""


def assigned_stand_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each dispatch's assigned stand with the stand nearest to its pickup."""
    return coverage.compare_assigned_to_nearest(read_rides(spark, folder))


ASSIGNED_STAND_CHECK_SQL = f"""
WITH {PICKUPS_CTE}
SELECT assigned_stand_id, id IS NOT NULL AS is_known, count(*) AS pickups,
    count(*) FILTER (stand_id = assigned_stand_id) AS from_nearest,
    avg({haversine_km_sql("start_latitude", "start_longitude", "latitude", "longitude")}) AS mean_assigned_km,
    avg(km) AS mean_nearest_km
FROM pickups LEFT JOIN (SELECT id, {finite_sql("latitude", "longitude")} FROM taxi_stands)
    ON id = assigned_stand_id
GROUP BY ALL
"""


def stand_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the historical pickups each stand would gain or lose if the import were applied."""
    rides = read_rides(spark, folder)
    upserted_stands = apply_stand_upserts(
        rides.stands, read_table(spark, folder, STAND_IMPORTS)
    )
    return coverage.compute_stand_change_impact(rides, checkpoint_df(upserted_stands))


STAND_CHANGE_IMPACT_SQL = f"""
WITH {PICKUPS_CTE}, {UPSERTED_STANDS_CTES}, moves AS MATERIALIZED (
    SELECT stand_id AS old_id, n.id AS new_id
    FROM pickups JOIN {nearest_sql(points_sql(), "upserted")} n ON {_PICKUP_JOIN_CONDITION})
SELECT id AS stand_id,
    (SELECT count(*) FROM moves WHERE old_id = id) AS pickups_before,
    (SELECT count(*) FROM moves WHERE new_id = id) AS pickups_after,
    (SELECT count(*) FROM moves WHERE new_id = id AND old_id <> new_id) AS gained,
    (SELECT count(*) FROM moves WHERE old_id = id AND old_id <> new_id) AS lost
FROM upserted
"""


def stand_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trips by the stands nearest to their pickup and destination."""
    return flows.compute_stand_flows(read_rides(spark, folder))


STAND_FLOWS_SQL = f"""
WITH {_TRIPS_CTES}
SELECT from_stand_id, to_stand_id, count(*) AS trips,
    avg({haversine_km_sql("start_latitude", "start_longitude", "end_latitude", "end_longitude")})
        AS mean_direct_km
FROM trips GROUP BY ALL
"""


def stand_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the surplus or shortage of cars per stand and time band.

    ``surplus`` is arrivals minus departures, both counted at dispatch time.
    """
    return flows.compute_stand_imbalance(read_rides(spark, folder))


STAND_IMBALANCE_SQL = f"""
WITH {_TRIPS_CTES}
SELECT stand_id, is_weekend, time_zone, count(*) FILTER (cars = -1) AS departures,
    count(*) FILTER (cars = 1) AS arrivals, sum(cars)::BIGINT AS surplus
FROM (SELECT from_stand_id AS stand_id, is_weekend, time_zone, -1 AS cars FROM trips
    UNION ALL SELECT to_stand_id, is_weekend, time_zone, 1 FROM trips)
GROUP BY ALL
"""


def stand_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the long-run distribution of cars with PageRank, assuming no relocation."""
    return flows.compute_stand_pagerank(
        flows.compute_stand_flows(read_rides(spark, folder))
    )


def recentre_stands(spark: SparkSession, folder: str) -> DataFrame:
    """Move each stand to the centroid of its pickups over five k-means (Lloyd) iterations."""
    return siting.recentre_stands(read_rides(spark, folder))


_LLOYD_ITERATION_CTES = ", ".join(f"""moved_{iteration + 1} AS MATERIALIZED (
    SELECT s.id, coalesce(avg(start_latitude), s.latitude) AS latitude,
        coalesce(avg(start_longitude), s.longitude) AS longitude, count(request_id) AS pickups
    FROM moved_{iteration} s LEFT JOIN (
        SELECT n.id, request_id, start_latitude, start_longitude
        FROM pickups JOIN {nearest_sql(points_sql(), f"moved_{iteration}")} n ON {_PICKUP_JOIN_CONDITION}) USING (id)
    GROUP BY s.id, s.latitude, s.longitude)""" for iteration in range(5))
RECENTRE_STANDS_SQL = f"""
WITH {PICKUPS_CTE},
moved_0 AS (SELECT min(id) AS id, latitude, longitude FROM {_STANDS_WITH_COORDINATES} GROUP BY latitude, longitude),
{_LLOYD_ITERATION_CTES}
SELECT id AS stand_id, latitude, longitude, pickups FROM moved_5
"""


def uncovered_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Find candidate sites for new stands: connected areas with many pickups far from any stand."""
    return siting.find_uncovered_hotspots(read_rides(spark, folder))


UNCOVERED_HOTSPOTS_SQL = f"""
WITH RECURSIVE busy AS MATERIALIZED (
    SELECT floor(512 * start_latitude)::INT AS y, floor(512 * start_longitude)::INT AS x,
        count(*) AS n, sum(start_latitude) AS latitudes, sum(start_longitude) AS longitudes
    FROM dispatches JOIN dispatch_requests USING (request_id)
    WHERE {in_box_sql("start")} AND NOT EXISTS (
        FROM {nearest_sql(points_sql())} n WHERE {_PICKUP_JOIN_CONDITION} AND km <= 0.5)
    GROUP BY y, x QUALIFY n * 5000 >= sum(n) OVER ()),
links AS MATERIALIZED (
    SELECT a.y, a.x, b.y AS next_y, b.x AS next_x
    FROM busy a, busy b WHERE abs(a.y - b.y) <= 1 AND abs(a.x - b.x) <= 1),
reached AS (
    SELECT y, x, [y, x] AS origin FROM busy
    UNION SELECT next_y, next_x, origin FROM reached JOIN links USING (y, x)
    WHERE origin < [next_y, next_x])
SELECT origin[1] AS grid_y, origin[2] AS grid_x, count(*) AS squares, sum(n)::BIGINT AS pickups,
    sum(latitudes) / sum(n) AS latitude, sum(longitudes) / sum(n) AS longitude
FROM busy JOIN (SELECT y, x, min(origin) AS origin FROM reached GROUP BY ALL) USING (y, x)
GROUP BY origin
"""
