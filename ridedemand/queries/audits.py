"""Queries that audit the demand count for dropped, duplicated and unobserved demand."""

from pyspark.sql import DataFrame, SparkSession

from ridedemand.jobs.ingest import LINEAGE_COLUMNS
from ridedemand.operators.conform import valid_rows
from ridedemand.plans import demand_audit
from ridedemand.queries.inputs import DISPATCH_ROWS, read_rides, read_table
from ridedemand.queries.sql_parts import (
    PICKUPS_CTE,
    in_box_sql,
    nearest_sql,
    points_sql,
    service_day_sql,
    slot_sql,
    valid_rows_sql,
)
from ridedemand.schemas import DISPATCHES


def demand_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Report per service day how many dispatches count as demand and where the rest are dropped.

    Each dispatch row is ``without_request``, ``outside_box`` or ``counted``. ``pickups`` exceeds
    ``counted`` when a request has multiple rows.
    """
    return demand_audit.compute_demand_funnel(read_rides(spark, folder))


DEMAND_FUNNEL_SQL = f"""
SELECT {service_day_sql("created_at")} AS service_day, count(*) AS dispatch_rows,
    count(*) FILTER (found = 0) AS without_request,
    count(*) FILTER (found > 0 AND inside = 0) AS outside_box,
    count(*) FILTER (inside > 0) AS counted, sum(inside)::BIGINT AS pickups
FROM dispatches d, LATERAL (
    SELECT count(*) AS found, count(*) FILTER {in_box_sql("start")} AS inside
    FROM dispatch_requests r WHERE r.request_id = d.request_id)
GROUP BY ALL
"""


def demand_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much reloads and repeated dispatches inflate each cell's demand."""
    return demand_audit.compute_deduplicated_demand(read_rides(spark, folder))


DEMAND_WITHOUT_REPEATS_SQL = f"""
WITH {PICKUPS_CTE}
SELECT stand_id, day_of_week, time_zone, count(*) AS demand,
    count(DISTINCT dispatch_id) AS distinct_dispatches,
    count(DISTINCT request_id) AS distinct_requests, demand / distinct_requests AS inflation
FROM pickups GROUP BY stand_id, day_of_week, time_zone
"""


def demand_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each cell's demand in Seoul time and UTC to show the effect of a wrong time zone."""
    timezones = {"demand_seoul": "Asia/Seoul", "demand_utc": "UTC"}
    return demand_audit.compare_demand_by_timezone(read_rides(spark, folder), timezones)


DEMAND_BY_ZONE_SQL = f"""
WITH {PICKUPS_CTE}
SELECT stand_id, day_of_week, time_zone,
    count(*) FILTER (is_local) AS demand_seoul, count(*) FILTER (NOT is_local) AS demand_utc
FROM (SELECT stand_id, true AS is_local, day_of_week, is_weekend, time_zone FROM pickups
    UNION ALL SELECT stand_id, false, {slot_sql("created_at", "UTC")} FROM pickups)
GROUP BY ALL
"""


def late_dispatches(spark: SparkSession, folder: str) -> DataFrame:
    """Count the dispatches in each export that arrived too late for any nightly window."""
    valid_dispatches = valid_rows(
        read_table(spark, folder, DISPATCH_ROWS), DISPATCHES, LINEAGE_COLUMNS
    )
    return demand_audit.count_late_dispatches(valid_dispatches)


LATE_DISPATCHES_SQL = f"""
SELECT export_id, count(*) AS valid_rows, count(*) FILTER (delay > 86400) AS late_rows,
    count(*) FILTER (delay < 0) AS future_rows, max(delay) AS max_delay_seconds
FROM (SELECT export_id, (epoch_us(fetched_at) - epoch_us(created_at)) / 1e6 AS delay
    FROM {valid_rows_sql(DISPATCH_ROWS, DISPATCHES)})
GROUP BY ALL
"""


def unserved_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Count the requests in each cell that were never dispatched.

    The demand count is based on dispatches, so it excludes these requests.
    """
    return demand_audit.count_unserved_requests(read_rides(spark, folder))


UNSERVED_REQUESTS_SQL = f"""
SELECT stand_id, day_of_week, time_zone, count(DISTINCT request_id) AS requests,
    count(DISTINCT request_id) FILTER (NOT is_served) AS unserved,
    unserved / requests AS unserved_share
FROM (SELECT request_id, n.id AS stand_id, {slot_sql("requested_at")},
        EXISTS (FROM dispatches d WHERE d.request_id = r.request_id) AS is_served
    FROM dispatch_requests r
    JOIN {nearest_sql(points_sql())} n ON n.lat = start_latitude AND n.lon = start_longitude
    WHERE request_id IS NOT NULL)
GROUP BY stand_id, day_of_week, time_zone
"""
