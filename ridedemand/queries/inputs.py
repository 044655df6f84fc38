"""Shared inputs for the predefined queries: table readers, scratch stores and settings."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType

from ridedemand.config import LOCAL_ZONE
from ridedemand.operators.rides import Rides
from ridedemand.plans.weights import get_latest_run
from ridedemand.runtime import run_concurrently, new_scratch_path
from ridedemand.schemas import (
    BIGINT,
    DISPATCHES,
    HISTORY,
    INT,
    REQUESTS,
    SNAPSHOT,
    STANDS,
    STRING,
    TIMESTAMP,
    Table,
)
from ridedemand.sources.http import API_KEY_HEADER
from ridedemand.sources.store import Store

# Default run timestamp for queries: 02:00 on 30 May in Seoul.
AS_OF = datetime(2026, 5, 29, 17, tzinfo=UTC)

API_KEY_SETTING = "spark.ridedemand.api.secret"
API_HEADER_SETTING = "spark.ridedemand.api.header"

STAND_IMPORTS = Table("stand_imports", STANDS.types)
EXPORT_RESPONSES = Table(
    "export_responses",
    {
        "export_id": BIGINT,
        "kind": STRING,
        "url": STRING,
        "fetched_at": TIMESTAMP,
        "http_status": INT,
        "body": BinaryType(),
    },
)
_LINEAGE_TYPES = {"export_id": BIGINT, "line_no": BIGINT, "fetched_at": TIMESTAMP}
REQUEST_ROWS = Table(
    "request_export_rows", _LINEAGE_TYPES | dict.fromkeys(REQUESTS.columns, STRING)
)
DISPATCH_ROWS = Table(
    "dispatch_export_rows", _LINEAGE_TYPES | dict.fromkeys(DISPATCHES.columns, STRING)
)


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the table stored at ``<folder>/<name>.parquet``."""
    return spark.read.schema(table.schema).parquet(f"{folder}/{table.name}.parquet")


def read_rides(spark: SparkSession, folder: str, tz: str = LOCAL_ZONE) -> Rides:
    return Rides(
        *(read_table(spark, folder, table) for table in (DISPATCHES, REQUESTS, STANDS)),
        tz,
    )


def create_empty_store(spark: SparkSession) -> Store:
    return Store(spark, new_scratch_path(spark, "store"))


def create_seeded_store(spark: SparkSession, folder: str, *tables: Table) -> Store:
    """Create a store with copies of ``tables``. The snapshot is the history's latest run."""
    store = create_empty_store(spark)
    copy_tables(store, folder, tables)
    return store


def copy_tables(store: Store, folder: str, tables: Sequence[Table]) -> None:
    def copy_table(table: Table) -> None:
        if table is SNAPSHOT:
            store.replace(
                table, get_latest_run(read_table(store.spark, folder, HISTORY))
            )
        elif table.day_column:
            store.append(table, read_table(store.spark, folder, table), "initial")
        else:
            store.replace(table, read_table(store.spark, folder, table))

    run_concurrently(store.spark, copy_table, tables)


def get_api_headers(spark: SparkSession) -> dict[str, str]:
    """Return the API key header from the session config, or an empty dict if no key is set."""
    api_key = spark.conf.get(API_KEY_SETTING, None)
    return (
        {spark.conf.get(API_HEADER_SETTING, API_KEY_HEADER): api_key} if api_key else {}
    )
