"""Incrementally update demand aggregates from a stream of dispatches.

Each micro-batch looks up its request IDs in the output of :func:`stage_request_stands`, so requests
of any age can match. Its increments are logged under its load ID and the affected days are
recomputed from that log, which makes batches idempotent. No watermark is needed, so a future-dated
dispatch cannot cause earlier ones to be dropped as late data.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridedemand.config import LOCAL_ZONE, SERVICE_DAY_START_HOUR
from ridedemand.functions.clock import service_day, time_slot_columns, utc_date
from ridedemand.jobs.demand import DAILY_DEMAND
from ridedemand.operators.filters import filter_date_range, filter_partitions
from ridedemand.operators.lookup import lookup_by_keys
from ridedemand.operators.rides import Rides, join_requests
from ridedemand.plans.demand import count_demand
from ridedemand.runtime import checkpoint_df, stage_as_parquet
from ridedemand.schemas import BIGINT, DATE, STRING, TIMESTAMP, Table
from ridedemand.sources.store import Store, collect_distinct_values
from ridedemand.streaming.runner import StreamConfig

ROLLING_DEMAND = Table(
    "rolling_demand",
    {
        "window_start": TIMESTAMP,
        "window_end": TIMESTAMP,
        "stand_id": STRING,
        "demand": BIGINT,
        "end_date": DATE,
    },
    partition_column="end_date",
)


def stage_request_stands(rides: Rides) -> DataFrame:
    """Match requests to stands once and stage the result in shared storage, sorted by request ID."""
    return stage_as_parquet(
        rides.request_stands().orderBy("request_id"), "request-stands"
    )


def keep_daily_demand(
    store: Store,
    dispatches: DataFrame,
    run: StreamConfig,
    request_stands: DataFrame,
    tz: str = LOCAL_ZONE,
) -> None:
    """Maintain demand per service day. Each micro-batch rewrites only the affected days."""
    service_day_col = service_day("created_at", tz).alias("service_day")

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        pickups = _count_pickups(
            request_stands,
            batch_df,
            service_day_col,
            *time_slot_columns("created_at", tz),
        )
        _update_demand_totals(
            store, DAILY_DEMAND, count_demand(pickups, per=["service_day"]), load_id
        )

    run.write(dispatches, process_batch)


def keep_rolling_demand(
    store: Store,
    dispatches: DataFrame,
    run: StreamConfig,
    request_stands: DataFrame,
    tz: str = LOCAL_ZONE,
    length: timedelta = timedelta(hours=24),
    step: timedelta = timedelta(hours=6),
) -> None:
    """Maintain demand per stand in local-time sliding windows aligned to service days."""
    if length % step:
        raise ValueError("the window's length must be a multiple of its step")
    offset = timedelta(hours=SERVICE_DAY_START_HOUR) % step

    def build_window(local_time: Column | str, duration: timedelta) -> Column:
        intervals = (
            f"{interval.total_seconds():.0f} seconds"
            for interval in (duration, step, offset)
        )
        return F.window(local_time, *intervals)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        # Pre-aggregate dispatches per step so only the counts are expanded into sliding windows.
        bucketed = batch_df.withColumn(
            "step", build_window(F.from_utc_timestamp("created_at", tz), step)
        )
        increments = (
            _count_pickups(
                request_stands, bucketed, F.col("step.start").alias("step_start")
            )
            .groupBy(build_window("step_start", length), "stand_id")
            .agg(F.sum("pickups").alias("demand"))
            .select(
                F.to_utc_timestamp("window.start", tz).alias("window_start"),
                F.to_utc_timestamp("window.end", tz).alias("window_end"),
                "stand_id",
                "demand",
            )
            .withColumn("end_date", utc_date("window_end"))
        )
        _update_demand_totals(store, ROLLING_DEMAND, increments, load_id)

    run.write(dispatches, process_batch)


def _update_demand_totals(
    store: Store, totals_table: Table, increments: DataFrame, load_id: str
) -> None:
    """Log all of a batch's increments under its latest date, then recompute the affected days."""
    log_table = Table(
        f"{totals_table.name}_additions",
        {**totals_table.types, "last_day": DATE},
        "last_day",
    )
    increments = checkpoint_df(increments)
    if days := collect_distinct_values(increments, totals_table.partition_column):
        store.append(
            log_table,
            increments.selectExpr("*", f"DATE '{days[-1]}' AS last_day"),
            load_id,
        )
        log_entries = filter_date_range(store.read(log_table), first=days[0])
        group_keys = [name for name in totals_table.columns if name != "demand"]
        grouped = filter_partitions(
            log_entries, totals_table.partition_column, days
        ).groupBy(group_keys)
        store.replace_partitions(
            totals_table, grouped.agg(F.sum("demand").alias("demand"))
        )


def _count_pickups(
    request_stands: DataFrame, dispatches: DataFrame, *group_keys: Column
) -> DataFrame:
    grouped = dispatches.filter("request_id IS NOT NULL").groupBy(
        "request_id", *group_keys
    )
    counts = checkpoint_df(grouped.agg(F.count("*").alias("dispatch_rows")))
    return join_requests(counts, lookup_by_keys(request_stands, counts, "request_id"))
