"""Queries that store weights and analyze their history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedemand.jobs import upserts
from ridedemand.jobs import weights as jobs
from ridedemand.operators.filters import during
from ridedemand.plans import weight_history
from ridedemand.plans import weights as plans
from ridedemand.plans.demand import daily_demand, compute_stand_demand
from ridedemand.plans.stand_imports import apply_stand_upserts
from ridedemand.queries.inputs import (
    AS_OF,
    STAND_IMPORTS,
    create_empty_store,
    read_rides,
    read_table,
    create_seeded_store,
)
from ridedemand.queries.sql_parts import (
    AS_OF_SQL,
    DAILY_CTES,
    DEMAND_CTES,
    LATEST_WEIGHTS_CTE,
    UPSERTED_STANDS_CTES,
    service_day_sql,
    slot_sql,
)
from ridedemand.runtime import checkpoint_df
from ridedemand.schemas import DISPATCHES, HISTORY, SNAPSHOT, STANDS


def count_weights(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Min-max scale the last 24 hours of demand into weights, as a fallback that needs no model."""
    rides = read_rides(spark, folder)
    return plans.build_weights_from_counts(
        compute_stand_demand(rides, as_of), rides.stands, as_of
    )


COUNT_WEIGHTS_SQL = f"""
WITH {DEMAND_CTES}
SELECT stand_id, time_zone, day_of_week,
    if(lowest = highest, 1, (demand - lowest) / (highest - lowest)) AS weight,
    latitude, longitude, {AS_OF_SQL} AS updated_at
FROM (SELECT *, min(demand) OVER () AS lowest, max(demand) OVER () AS highest FROM demand)
LEFT JOIN taxi_stands ON id = stand_id
"""


def store_weights(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write :func:`count_weights` to the snapshot and history tables and summarize both by run."""
    store = create_seeded_store(spark, folder, HISTORY, SNAPSHOT)
    jobs.store_weights(store, count_weights(spark, folder, as_of), as_of)
    snapshot = store.read(SNAPSHOT).withColumn("table_name", F.lit(SNAPSHOT.name))
    history = plans.history_to_snapshot(store.read(HISTORY)).withColumn(
        "table_name", F.lit(HISTORY.name)
    )
    return (
        snapshot.unionByName(history)
        .groupBy("table_name", F.col("updated_at").alias("run_at"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum("weight").alias("weight_sum"),
            F.expr(
                "count_if(latitude IS NULL OR longitude IS NULL) AS without_coordinates"
            ),
        )
    )


STORE_WEIGHTS_SQL = f"""
WITH fresh AS MATERIALIZED ({COUNT_WEIGHTS_SQL})
SELECT table_name, updated_at AS run_at, count(*) AS row_count, sum(weight) AS weight_sum,
    count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS without_coordinates
FROM (SELECT unnest(['stand_weight', 'stand_weight_history']) AS table_name, * FROM fresh
    UNION ALL SELECT 'stand_weight_history', * FROM stand_weight_history
    UNION ALL SELECT 'stand_weight', * FROM stand_weight_history
    WHERE NOT EXISTS (FROM fresh) QUALIFY created_at = max(created_at) OVER ())
GROUP BY ALL
"""


def weekly_weight_table(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest weight per cell by loading older runs, then merging the last week's runs.

    A snapshot covers only two days of the week; this table covers all seven. An older run never
    overwrites a newer one.
    """
    store = create_empty_store(spark)
    history = read_table(spark, folder, HISTORY)
    week_ago = as_of - timedelta(days=7)
    upserts.merge_weekly_weights(store, during(history, "created_at", until=week_ago))
    upserts.merge_weekly_weights(store, during(history, "created_at", start=week_ago))
    return store.read(upserts.WEEKLY_WEIGHTS)


WEEKLY_WEIGHT_TABLE_SQL = f"WITH {LATEST_WEIGHTS_CTE} SELECT * FROM latest"


def refresh_weight_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest weight per cell with stand coordinates updated from the import."""
    stands, imports = (
        read_table(spark, folder, table) for table in (STANDS, STAND_IMPORTS)
    )
    weights = plans.get_latest_weights(read_table(spark, folder, HISTORY))
    return plans.refresh_coordinates(weights, apply_stand_upserts(stands, imports))


REFRESH_WEIGHT_COORDINATES_SQL = f"""
WITH {LATEST_WEIGHTS_CTE}, {UPSERTED_STANDS_CTES}
SELECT stand_id, time_zone, day_of_week, weight, s.latitude, s.longitude,
    id IS NOT NULL AS is_known,
    is_known AND (s.latitude, s.longitude) IS DISTINCT FROM (w.latitude, w.longitude) AS has_moved
FROM latest w LEFT JOIN upserted s ON id = stand_id
"""


def missed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Build a nightly calendar showing missed runs, repeated runs and runs with constant weights."""
    return weight_history.build_run_calendar(read_table(spark, folder, HISTORY))


MISSED_RUNS_SQL = """
WITH nightly AS (
    SELECT created_at, timezone('Asia/Seoul', created_at)::DATE AS night, count(*) AS size,
        count(DISTINCT weight) = 1 AS is_flat
    FROM stand_weight_history GROUP BY created_at)
SELECT run_date, count(*) FILTER (night = run_date) AS runs,
    sum(if(night = run_date, size, 0))::BIGINT AS weight_rows,
    count(*) FILTER (night = run_date AND is_flat) AS flat_runs, max(created_at) AS last_run_at
FROM (SELECT unnest(generate_series(min(night), max(night), INTERVAL 1 DAY))::DATE AS run_date
    FROM nightly)
JOIN nightly ON night <= run_date GROUP BY run_date
"""


def weight_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much each run's weights changed from their previous values."""
    return weight_history.compute_weight_drift(read_table(spark, folder, HISTORY))


WEIGHT_DRIFT_SQL = """
SELECT created_at, count(*) AS cells, count(*) - count(change) AS new_cells,
    avg(change) AS mean_abs_change, max(change) AS max_abs_change
FROM (SELECT created_at, abs(weight - lag(weight) OVER (
        PARTITION BY stand_id, time_zone, day_of_week ORDER BY created_at)) AS change
    FROM stand_weight_history)
GROUP BY created_at
"""


def weight_at_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    """Join each dispatch to its stand's weight as of the dispatch time."""
    dispatches, history = (
        read_table(spark, folder, table) for table in (DISPATCHES, HISTORY)
    )
    return weight_history.join_weights_as_of_dispatch(dispatches, history)


WEIGHT_AT_DISPATCH_SQL = f"""
SELECT dispatch_id, d.stand_id, d.created_at, d.day_of_week, d.time_zone, weight,
    h.created_at AS weight_at
FROM (SELECT *, {slot_sql("created_at")} FROM dispatches) d
ASOF LEFT JOIN stand_weight_history h ON d.stand_id = h.stand_id AND d.time_zone = h.time_zone
    AND d.day_of_week = h.day_of_week AND d.created_at >= h.created_at
"""


def weight_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each stored run's weights against the following week's demand.

    ``covered_demand`` is the part of the week's ``total_demand`` that falls in the run's cells, and
    ``correlation`` is the Pearson correlation between the weights and that demand.
    """
    daily_df = checkpoint_df(daily_demand(read_rides(spark, folder)))
    return weight_history.backtest_weights(read_table(spark, folder, HISTORY), daily_df)


WEIGHT_BACKTEST_SQL = f"""
WITH {DAILY_CTES}, scored AS (
    SELECT created_at, weight,
        (SELECT coalesce(sum(demand), 0) FROM daily d WHERE service_day - first_day BETWEEN 0 AND 6
            AND d.stand_id = h.stand_id AND d.day_of_week = h.day_of_week
            AND d.time_zone = h.time_zone) AS actual,
        (SELECT coalesce(sum(demand), 0) FROM daily WHERE service_day - first_day BETWEEN 0 AND 6)
            AS total
    FROM (SELECT *, {service_day_sql("created_at")} AS first_day FROM stand_weight_history) h)
SELECT created_at, count(*) AS cells, sum(actual)::BIGINT AS covered_demand,
    max(total)::BIGINT AS total_demand,
    CASE WHEN count(DISTINCT weight) > 1 AND count(DISTINCT actual) > 1
        THEN corr(weight, actual) END AS correlation
FROM scored GROUP BY created_at
"""
