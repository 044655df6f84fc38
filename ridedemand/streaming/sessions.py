"""Incremental sessionization of streaming rider requests.

Without a watermark, Spark's session windows re-emit every session on each micro-batch, and they
put all of a rider's rows in one task. Here an arbitrarily late row may merge two sessions, and the
data can be heavily skewed towards one account. So each batch is merged with the summaries of the
stored sessions it could affect, and the difference is appended to a changelog. Historical rows are
looked up only for the ids that could otherwise be double-counted.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.functions.clock import to_microseconds
from ridedemand.operators.filters import filter_date_range
from ridedemand.operators.lookup import lookup_by_keys
from ridedemand.operators.sessions import sessionize
from ridedemand.runtime import checkpoint_df
from ridedemand.schemas import BIGINT, EVENT_DATE, LOAD_ID, TIMESTAMP, Table
from ridedemand.sources.store import Store
from ridedemand.streaming.runner import StreamConfig

_REQUEST_KEY = ("request_id", "user_id")
_SESSION_TYPES = {
    "user_id": BIGINT,
    "first_at": TIMESTAMP,
    "last_at": TIMESTAMP,
    "request_rows": BIGINT,
    "requests": BIGINT,
}

RIDER_REQUESTS = Table(
    "rider_requests",
    {
        "user_id": BIGINT,
        "requested_at": TIMESTAMP,
        "request_id": BIGINT,
        "request_rows": BIGINT,
    },
    day_column="requested_at",
)
# Request ids that a rider has used at times far enough apart to fall in different sessions.
RECURRING_IDS = Table(
    "rider_recurring_ids",
    {"user_id": BIGINT, "request_id": BIGINT, "last_at": TIMESTAMP},
    day_column="last_at",
)
# Changelog: +1 inserts a session, and -1 retracts it when it grows or is merged with another.
SESSION_CHANGES = Table(
    "rider_session_changes", {**_SESSION_TYPES, "change": BIGINT}, day_column="last_at"
)


def track_rider_sessions(
    store: Store,
    requests: DataFrame,
    run: StreamConfig,
    gap: timedelta = timedelta(minutes=10),
) -> None:
    """Maintain per-rider sessions in which consecutive requests are at most ``gap`` apart."""

    def process_batch(batch: DataFrame, load_id: str) -> None:
        counts = batch.groupBy("user_id", "requested_at", "request_id").count()
        store.append(
            RIDER_REQUESTS, counts.withColumnRenamed("count", "request_rows"), load_id
        )
        stored = store.read(RIDER_REQUESTS)
        incoming = stored.filter(F.col(LOAD_ID) == load_id)
        first_day = incoming.agg(F.min(EVENT_DATE)).first()[0]
        if first_day is None:
            return

        def read_prior_loads(table: Table) -> DataFrame:
            return store.read(table).filter(F.col(LOAD_ID) != load_id)

        time_ranges = checkpoint_df(_compute_time_ranges(incoming, "user_id"))
        candidates = filter_date_range(
            read_prior_loads(SESSION_CHANGES), first_day, reach=gap.days + 1
        )
        affected = _filter_sessions_within_gap(
            lookup_by_keys(candidates, time_ranges, "user_id"), time_ranges, gap
        )
        reopened = checkpoint_df(_get_current_sessions(affected))

        # An id can be double-counted if it is in the batch or in two sessions the batch may merge.
        multi_session_riders = reopened.groupBy("user_id").count().filter("count > 1")
        recurring = lookup_by_keys(
            read_prior_loads(RECURRING_IDS),
            checkpoint_df(multi_session_riders),
            "user_id",
        )
        keys = checkpoint_df(
            incoming.select(*_REQUEST_KEY).union(recurring.select(*_REQUEST_KEY))
        )
        history = checkpoint_df(
            lookup_by_keys(read_prior_loads(RIDER_REQUESTS), keys, *_REQUEST_KEY)
        )
        combined = incoming.unionByName(history.withColumn("request_rows", F.lit(0)))

        exceeds_gap = (
            f"unix_micros(last_at) - unix_micros(first_at) > {to_microseconds(gap)}"
        )
        store.append(
            RECURRING_IDS,
            _compute_time_ranges(combined, *_REQUEST_KEY).dropna().filter(exceeds_gap),
            load_id,
        )
        merged = sessionize(combined, gap, reopened).withColumn("change", F.lit(1))
        changes = _compute_net_changes(
            merged.unionByName(reopened.withColumn("change", F.lit(-1)))
        )
        store.append(SESSION_CHANGES, changes, load_id)

    run.write(requests.filter("user_id IS NOT NULL"), process_batch)


def read_rider_sessions(store: Store) -> DataFrame:
    """Return the current sessions, including those that are still open."""
    return _get_current_sessions(store.read(SESSION_CHANGES))


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    totals = changes.groupBy(*_SESSION_TYPES).agg(F.sum("change").alias("change"))
    return totals.filter("change <> 0")


def _get_current_sessions(changes: DataFrame) -> DataFrame:
    return _compute_net_changes(changes).drop("change")


def _compute_time_ranges(df: DataFrame, *keys: str) -> DataFrame:
    """Return the first and last request time for each key."""
    return df.groupBy(*keys).agg(
        F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at")
    )


def _filter_sessions_within_gap(
    sessions: DataFrame, time_ranges: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the sessions within ``gap`` of their rider's time range."""
    condition = f"""
        user_id = rider
        AND unix_micros(last_at) >= unix_micros(opens) - {to_microseconds(gap)}
        AND unix_micros(first_at) <= unix_micros(closes) + {to_microseconds(gap)}
    """
    return sessions.join(
        time_ranges.toDF("rider", "opens", "closes"), F.expr(condition), "left_semi"
    )
