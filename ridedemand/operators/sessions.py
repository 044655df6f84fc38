"""Sessionization of each rider's requests that tolerates heavily skewed accounts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridedemand.functions.clock import to_microseconds, time_bucket


def sessionize(
    requests: DataFrame, gap: timedelta, previous_sessions: DataFrame | None = None
) -> DataFrame:
    """Return one row per rider session, splitting wherever inactivity exceeds ``gap``.

    ``requests`` has ``user_id``, ``requested_at``, ``request_id`` and their ``request_rows``.
    Rows in the same time bucket of length ``gap`` always share a session, so only buckets are
    sorted. A rider's bucket count is bounded by the time range, regardless of row count.

    ``previous_sessions``, an earlier result of this function, is extended and merged incrementally
    without its source rows. If an id counted there occurs again, ``requests`` must also include it
    at its earlier timestamps with ``request_rows`` set to 0, so that it is counted only once.
    """
    intervals = requests.selectExpr(
        "user_id",
        "requested_at AS first_at",
        "requested_at AS last_at",
        "request_rows",
        "request_id",
        "bigint(NULL) AS requests",
    )
    if previous_sessions is not None:
        intervals = intervals.unionByName(previous_sessions, allowMissingColumns=True)
    bucketed = intervals.withColumn("slice", time_bucket("first_at", gap))
    buckets = bucketed.groupBy("user_id", "slice").agg(
        F.expr("unix_micros(min(first_at)) AS opens"),
        F.expr("unix_micros(max(last_at)) AS closes"),
        F.expr("count(requests) AS summaries"),
    )
    user_window = Window.partitionBy("user_id").orderBy("slice")
    previous_end = F.max("closes").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_sessions = buckets.withColumn("pause", F.col("opens") - previous_end).select(
        "user_id",
        "slice",
        F.count_if(F.col("pause") > to_microseconds(gap))
        .over(user_window)
        .alias("session"),
        F.sum("summaries").over(user_window).alias("summary"),
    )
    already_counted_sql = (
        "count(DISTINCT request_id, if(request_rows = 0, summary, NULL))"
    )
    return (
        bucketed.join(bucket_sessions, ["user_id", "slice"])
        .groupBy("user_id", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("request_rows").alias("request_rows"),
            F.expr(
                f"coalesce(sum(requests), 0) + count(DISTINCT request_id) - {already_counted_sql}"
            ).alias("requests"),
        )
        .filter("request_rows > 0")
        .drop("session")
    )
