"""Builders for small test inputs. All data is synthetic."""

import gzip
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ridedemand.operators.rides import Rides
from ridedemand.runtime import create_small_df
from ridedemand.schemas import DISPATCHES, REQUESTS, STANDS, Table


def parse_ts(text: str) -> datetime:
    """Parse an ISO timestamp into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def make_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing columns with null."""
    values = [[row.get(name) for name in table.columns] for row in rows]
    return create_small_df(spark, values, table.schema)


def stand(stand_id, latitude=None, longitude=None, **overrides) -> dict:
    return {"id": stand_id, "latitude": latitude, "longitude": longitude, **overrides}


def make_request(
    request_id, latitude=37.5, longitude=127.0, when="2026-05-10 00:00", **overrides
) -> dict:
    start = {"start_latitude": latitude, "start_longitude": longitude}
    return {
        "request_id": request_id,
        **start,
        "requested_at": parse_ts(when),
        **overrides,
    }


def make_dispatch(request_id, when="2026-05-29 03:00", **overrides) -> dict:
    return {"request_id": request_id, "created_at": parse_ts(when), **overrides}


def weight(stand_id, when, value=1.0, **overrides) -> dict:
    key = {"stand_id": stand_id, "time_zone": 1, "day_of_week": 4}
    return {
        **key,
        "weight": value,
        "created_at": parse_ts(when),
        "updated_at": parse_ts(when),
        **overrides,
    }


def make_export(
    export_id, content, kind="requests", when="2026-05-29 17:01", **overrides
) -> dict:
    """Build a download record. Text is gzipped; bytes or None are used as the body unchanged."""
    return {
        "export_id": export_id,
        "kind": kind,
        "url": f"https://exports.invalid/{export_id}",
        "fetched_at": parse_ts(when),
        "http_status": 200,
        "body": (
            gzip.compress(content.encode()) if isinstance(content, str) else content
        ),
        **overrides,
    }


def make_rides(spark: SparkSession, dispatches, requests, stands, **options) -> Rides:
    inputs = zip((DISPATCHES, REQUESTS, STANDS), (dispatches, requests, stands))
    return Rides(*(make_df(spark, table, rows) for table, rows in inputs), **options)


def list_data_files(folder: str | Path) -> set[str]:
    """List the Parquet files under a folder. A file's name changes whenever it is rewritten."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
