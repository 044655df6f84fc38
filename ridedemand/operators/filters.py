"""DataFrame filters. The time and bounding-box filters support predicate pushdown."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.config import LOOKBACK_HOURS, SERVICE_BBOX, BoundingBox
from ridedemand.functions.clock import as_utc, timestamp_literal, lookback_start
from ridedemand.functions.geo import in_bbox
from ridedemand.schemas import EVENT_DATE


def during(
    df: DataFrame,
    ts_col: str,
    start: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Filter to rows from ``start`` (inclusive) to ``until`` (exclusive). Both are optional.

    On a date-partitioned table, the bounds are also applied to the date for partition pruning.
    """
    first_day = last_day = None
    if start is not None:
        df = df.filter(F.col(ts_col) >= timestamp_literal(start))
        first_day = as_utc(start).date()
    if until is not None:
        df = df.filter(F.col(ts_col) < timestamp_literal(until))
        last_day = (as_utc(until) - timedelta(microseconds=1)).date()
    return (
        filter_date_range(df, first_day, last_day) if EVENT_DATE in df.columns else df
    )


def filter_recent(
    df: DataFrame,
    ts_col: str,
    as_of: datetime,
    hours: float = LOOKBACK_HOURS,
    until: datetime | None = None,
) -> DataFrame:
    """Filter to rows at most ``hours`` old at ``as_of``. Only ``until`` sets an upper bound."""
    return during(df, ts_col, lookback_start(as_of, hours), until)


def filter_partitions(df: DataFrame, partition_col: str, values: Iterable) -> DataFrame:
    """Filter to rows whose ``partition_col``, such as the day or load, is in ``values``."""
    return df.filter(F.col(partition_col).cast("string").isin(sorted(map(str, values))))


def filter_date_range(
    df: DataFrame, first: date | None = None, last: date | None = None, reach: int = 0
) -> DataFrame:
    """Filter to date partitions from ``first`` to ``last`` inclusive, padded by ``reach`` days."""
    if first is not None:
        df = df.filter(f"{EVENT_DATE} >= DATE '{first}' - {reach}")
    if last is not None:
        df = df.filter(f"{EVENT_DATE} <= DATE '{last}' + {reach}")
    return df


def filter_near_dates(df: DataFrame, days: Iterable[date], reach: int) -> DataFrame:
    """Filter to date partitions within ``reach`` days of any date in ``days``."""
    epoch = date(1970, 1, 1)
    epoch_days = {
        (day - epoch).days + offset
        for day in days
        for offset in range(-reach, reach + 1)
    }
    return df.filter(F.unix_date(EVENT_DATE).isin(sorted(epoch_days)))


def filter_by_bbox(
    df: DataFrame, lat: str, lon: str, box: BoundingBox = SERVICE_BBOX
) -> DataFrame:
    """Filter to rows whose coordinates are inside ``box`` or on its boundary."""
    return df.filter(in_bbox(lat, lon, box))


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Apply ``df.where(condition)`` without predicate pushdown, for expensive derived columns.

    Spark pushes a regular filter below the projection by inlining the column expressions, which
    evaluates them twice. A generator that emits zero or one row is not pushed down.
    """
    return df.selectExpr(
        "*", f"explode(if({condition}, array(1), NULL)) AS _kept"
    ).drop("_kept")
