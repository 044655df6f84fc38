"""Match streaming requests to their subsequent dispatches.

A stream-stream outer join emits an unmatched request only after the watermark passes, and drops
late data. Here either side may be days late, so both sides are stored partitioned by day, and
each micro-batch is joined only to the rows that share its ids and are close to it in time.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.functions.clock import (
    to_microseconds,
    seconds_between,
    time_bucket,
    utc_date,
)
from ridedemand.operators.filters import filter_near_dates
from ridedemand.operators.lookup import lookup_by_keys
from ridedemand.operators.skew import skew_safe_anti_join
from ridedemand.operators.time_joins import interval_join
from ridedemand.runtime import checkpoint_df
from ridedemand.schemas import BIGINT, BOOLEAN, LOAD_ID, TIMESTAMP, Table
from ridedemand.sources.store import Store, collect_distinct_values
from ridedemand.streaming.runner import StreamConfig

ARRIVALS = Table(
    "match_arrivals",
    {
        "is_request": BOOLEAN,
        "request_id": BIGINT,
        "dispatch_id": BIGINT,
        "happened_at": TIMESTAMP,
    },
    day_column="happened_at",
)
MATCHES = Table(
    "request_matches",
    {
        "request_id": BIGINT,
        "requested_at": TIMESTAMP,
        "dispatch_id": BIGINT,
        "created_at": TIMESTAMP,
    },
    day_column="requested_at",
)


def match_requests(
    store: Store,
    requests: DataFrame,
    dispatches: DataFrame,
    run: StreamConfig,
    limit: timedelta = timedelta(minutes=30),
) -> None:
    """Append each request-dispatch match within ``limit`` once both rows have arrived."""
    events = requests.selectExpr("true", "request_id", "NULL", "requested_at").union(
        dispatches.selectExpr("false", "request_id", "dispatch_id", "created_at")
    )

    def join_arrivals(request_side: DataFrame, dispatch_side: DataFrame) -> DataFrame:
        left = _select_requests(request_side)
        right = _select_dispatches(dispatch_side)
        return interval_join(
            left, right, "request_id", "requested_at", "created_at", limit
        )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        store.append(ARRIVALS, batch, load_id)
        arrivals = store.read(ARRIVALS)
        is_new = F.col(LOAD_ID) == load_id
        new = arrivals.filter(is_new)
        nearby = checkpoint_df(_find_match_candidates(arrivals, new, limit))
        matches = join_arrivals(new, nearby).unionByName(
            join_arrivals(nearby.filter(~is_new), new)
        )
        store.append(MATCHES, matches, load_id)

    run.write(events.toDF(*ARRIVALS.columns), process_batch)


def request_matches(store: Store) -> DataFrame:
    """Return all matches so far with their ``wait_seconds``, plus the unmatched requests."""
    matches = store.read(MATCHES).select(MATCHES.columns)
    requests = _select_requests(store.read(ARRIVALS))
    unmatched = skew_safe_anti_join(requests, matches, "request_id", "requested_at")
    result = matches.unionByName(unmatched, allowMissingColumns=True)
    return result.withColumn(
        "wait_seconds", seconds_between("requested_at", "created_at")
    )


def _find_match_candidates(
    arrivals: DataFrame, new: DataFrame, limit: timedelta
) -> DataFrame:
    """Return arrivals that share an id with a ``new`` row in the same or an adjacent time bucket."""
    shifted_times = F.array(
        *(F.unix_micros("happened_at") + n * to_microseconds(limit) for n in (-1, 0, 1))
    )
    lookup_keys = new.select("request_id", F.explode(shifted_times).alias("moment"))
    lookup_keys = lookup_keys.withColumn("moment", F.timestamp_micros("moment"))
    days = collect_distinct_values(
        lookup_keys.select(utc_date("moment").alias("day")), "day"
    )
    candidates = filter_near_dates(arrivals, days, reach=limit.days)
    return lookup_by_keys(
        candidates.withColumn("bucket", time_bucket("happened_at", limit)),
        lookup_keys.withColumn("bucket", time_bucket("moment", limit)),
        "request_id",
        "bucket",
    )


def _select_requests(arrivals: DataFrame) -> DataFrame:
    return arrivals.filter("is_request").selectExpr(
        "request_id", "happened_at AS requested_at"
    )


def _select_dispatches(arrivals: DataFrame) -> DataFrame:
    return arrivals.filter("NOT is_request").selectExpr(
        "request_id", "dispatch_id", "happened_at AS created_at"
    )
