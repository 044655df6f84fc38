"""Streaming count of requests by their latest status.

The store keeps every version that was at some point a request's latest. Each micro-batch looks up
the stored versions of its own ids, so its cost does not depend on how the ids are distributed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.config import LOCAL_ZONE
from ridedemand.functions.clock import service_day
from ridedemand.operators.lookup import lookup_by_keys
from ridedemand.runtime import checkpoint_df
from ridedemand.schemas import BIGINT, DATE, LOAD_ID, STRING, TIMESTAMP, Table
from ridedemand.sources.store import Store
from ridedemand.streaming.runner import StreamConfig

VERSIONS = Table(
    "request_versions",
    {
        "request_id": BIGINT,
        "updated_at": TIMESTAMP,
        "status": STRING,
        "requested_at": TIMESTAMP,
    },
    day_column="requested_at",
)
STATUS_CHANGES = Table(
    "request_status_changes",
    {"service_day": DATE, "status": STRING, "change": BIGINT},
    day_column="service_day",
)

# Sort order that determines the latest version. Nulls sort lowest.
_VERSION_ORDER_COLUMNS = ("updated_at", "status", "requested_at")


def track_request_status(
    store: Store, requests: DataFrame, run: StreamConfig, tz: str = LOCAL_ZONE
) -> None:
    """Append each batch's count deltas; a newer version retracts the one it supersedes."""

    def process_batch(batch: DataFrame, load_id: str) -> None:
        incoming = checkpoint_df(_get_latest_versions(batch, "version"))
        history = store.read(VERSIONS).filter(F.col(LOAD_ID) != load_id)
        current = _get_latest_versions(
            lookup_by_keys(history, incoming, "request_id"), "beaten"
        )
        updates = checkpoint_df(
            incoming.join(current, "request_id", "left").filter(
                "beaten IS NULL OR version > beaten"
            )
        )
        store.append(VERSIONS, updates.select("request_id", "version.*"), load_id)

        changes = updates.selectExpr(
            "stack(2, version, 1L, beaten, -1L) AS (counted, change)"
        )
        net_changes = (
            changes.filter("counted IS NOT NULL")
            .groupBy(
                service_day("counted.requested_at", tz).alias("service_day"),
                "counted.status",
            )
            .agg(F.sum("change").alias("change"))
        )
        store.append(STATUS_CHANGES, net_changes.filter("change <> 0"), load_id)

    run.write(requests.filter("request_id IS NOT NULL"), process_batch)


def count_requests_by_status(store: Store) -> DataFrame:
    """Count ``requests`` by the service day and status of their latest version."""
    grouped = store.read(STATUS_CHANGES).groupBy("service_day", "status")
    return grouped.agg(F.sum("change").alias("requests")).filter("requests > 0")


def _get_latest_versions(versions: DataFrame, output_col: str) -> DataFrame:
    return versions.groupBy("request_id").agg(
        F.max(F.struct(*_VERSION_ORDER_COLUMNS)).alias(output_col)
    )
