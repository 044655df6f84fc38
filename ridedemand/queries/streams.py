"""Queries that replay tables through the streaming jobs and return the stored output.

Rows arrive out of order in three batches, and the stream is restarted between batches.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedemand.jobs.demand import DAILY_DEMAND
from ridedemand.queries.inputs import (
    EXPORT_RESPONSES,
    get_api_headers,
    create_empty_store,
    read_rides,
    read_table,
)
from ridedemand.queries.sql_parts import PICKUPS_CTE, service_day_sql
from ridedemand.runtime import new_scratch_path
from ridedemand.schemas import (
    DISPATCHES,
    EVENT_DATE,
    EXPORT_TABLES,
    HISTORY,
    REQUESTS,
    SNAPSHOT,
)
from ridedemand.sources import landing
from ridedemand.sources.store import Store
from ridedemand.streaming import (
    demand,
    ingest,
    matches,
    request_status,
    sessions,
    snapshot,
)
from ridedemand.streaming.runner import StreamConfig, replay


def stream_ingest_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each streamed export exactly once and summarize both tables by day."""
    store = create_empty_store(spark)
    replay(
        partial(ingest.ingest_exports, store),
        read_table(spark, folder, EXPORT_RESPONSES),
    )
    return _summarize_loaded_days(store)


def ingest_new_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Write exports to a landing folder, ingest the new files and summarize by day."""
    store = create_empty_store(spark)
    landing_path = new_scratch_path(spark, "landing")
    service = landing.ExportService(
        get_api_headers(spark), transport=landing.as_recorded
    )
    landing.fetch_exports(
        read_table(spark, folder, EXPORT_RESPONSES), landing_path, service
    )
    ingest.ingest_new_exports(
        store, landing_path, StreamConfig(new_scratch_path(spark, "progress"))
    )
    return _summarize_loaded_days(store)


def stream_daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate demand per service day from the dispatch stream."""
    store = create_empty_store(spark)
    rides = read_rides(spark, folder)
    request_stands = demand.stage_request_stands(rides)
    job = partial(demand.keep_daily_demand, store, request_stands=request_stands)
    replay(job, rides.dispatches.select("request_id", "created_at"))
    return store.read(DAILY_DEMAND)


def stream_rolling_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate streamed dispatches into demand per stand over 24-hour windows sliding by 6 hours."""
    store = create_empty_store(spark)
    rides = read_rides(spark, folder)
    request_stands = demand.stage_request_stands(rides)
    job = partial(demand.keep_rolling_demand, store, request_stands=request_stands)
    replay(job, rides.dispatches.select("request_id", "created_at"))
    return store.read(demand.ROLLING_DEMAND).drop("end_date")


ROLLING_DEMAND_SQL = f"""
WITH {PICKUPS_CTE}
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, stand_id, count(*) AS demand
FROM (SELECT stand_id, timezone('Asia/Seoul', time_bucket(INTERVAL 6 HOUR,
        timezone('Asia/Seoul', created_at), INTERVAL 2 HOUR) - to_hours(back)) AS window_start
    FROM pickups, unnest([0, 6, 12, 18]) steps(back))
GROUP BY ALL
"""


def stream_request_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Join requests to their dispatches within the next 30 minutes, keeping unmatched requests."""
    store = create_empty_store(spark)
    replay(
        partial(matches.match_requests, store),
        read_table(spark, folder, REQUESTS).select("request_id", "requested_at"),
        read_table(spark, folder, DISPATCHES).select(
            "request_id", "dispatch_id", "created_at"
        ),
    )
    return matches.request_matches(store)


REQUEST_MATCHES_SQL = """
SELECT r.request_id, requested_at, dispatch_id, created_at,
    (epoch_us(created_at) - epoch_us(requested_at)) / 1e6 AS wait_seconds
FROM dispatch_requests r LEFT JOIN dispatches d ON r.request_id = d.request_id
    AND created_at BETWEEN requested_at AND requested_at + INTERVAL 30 MINUTE
"""


def stream_distinct_dispatches(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate reloaded rows in the dispatch stream and return the stored table."""
    store = create_empty_store(spark)
    replay(
        partial(ingest.store_distinct_dispatches, store),
        read_table(spark, folder, DISPATCHES),
    )
    return store.read(DISPATCHES).selectExpr(*DISPATCHES.columns)


DISTINCT_DISPATCHES_SQL = "SELECT DISTINCT * FROM dispatches"


def stream_request_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests by service day and latest status from a stream of request updates."""
    store = create_empty_store(spark)
    request_updates = read_table(spark, folder, REQUESTS).select(
        "request_id", "updated_at", "status", "requested_at"
    )
    replay(partial(request_status.track_request_status, store), request_updates)
    return request_status.count_requests_by_status(store)


REQUEST_STATUS_SQL = f"""
SELECT {service_day_sql("requested_at")} AS service_day, status, count(*) AS requests
FROM (FROM dispatch_requests WHERE request_id IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY request_id
    ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST, requested_at DESC) = 1)
GROUP BY ALL
"""


def stream_rider_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each rider's requests so that rapid retries count as one attempt to get a car."""
    store = create_empty_store(spark)
    requests = read_table(spark, folder, REQUESTS).select(
        "user_id", "requested_at", "request_id"
    )
    replay(partial(sessions.track_rider_sessions, store), requests)
    return sessions.read_rider_sessions(store)


RIDER_SESSIONS_SQL = """
WITH paused AS (
    SELECT user_id, requested_at, request_id, epoch_us(requested_at)
        - lag(epoch_us(requested_at)) OVER (PARTITION BY user_id ORDER BY requested_at) AS pause
    FROM dispatch_requests WHERE user_id IS NOT NULL)
SELECT user_id, min(requested_at) AS first_at, max(requested_at) AS last_at,
    count(*) AS request_rows, count(DISTINCT request_id) AS requests
FROM (SELECT *, count(*) FILTER (pause > 600e6) OVER (PARTITION BY user_id ORDER BY requested_at)
        AS session_no
    FROM paused)
GROUP BY user_id, session_no
"""


def stream_weight_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the current weight snapshot from history rows that may arrive out of order."""
    store = create_empty_store(spark)
    replay(
        partial(snapshot.keep_weight_snapshot, store),
        read_table(spark, folder, HISTORY),
    )
    return store.read(SNAPSHOT)


WEIGHT_SNAPSHOT_SQL = """
SELECT stand_id, time_zone, day_of_week, weight, latitude, longitude, created_at AS updated_at
FROM stand_weight_history QUALIFY created_at = max(created_at) OVER ()
"""


def _summarize_loaded_days(store: Store) -> DataFrame:
    table_dfs = (
        store.read(table).selectExpr(
            f"'{kind}' AS kind", EVENT_DATE, "request_id", f"{table.day_column} AS ts"
        )
        for kind, table in EXPORT_TABLES.items()
    )
    return (
        reduce(DataFrame.union, table_dfs)
        .groupBy("kind", EVENT_DATE)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("request_id").alias("distinct_requests"),
            F.min("ts").alias("first_at"),
            F.max("ts").alias("last_at"),
        )
    )
