"""Join dispatches to their requests to produce pickups, the basis of all demand metrics.

A pickup is a dispatch row joined to a request row that has the same ``request_id`` and starts
in the service bounding box. It takes its time from the dispatch and its location from the request.
Neither table has a unique key, so duplicates fan out, and an id duplicated on both sides would
make the join quadratic. To avoid materialising every pickup, rows are pre-aggregated to counts
before the join, and the counts are multiplied.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridedemand.config import LOCAL_ZONE, SERVICE_BBOX, BoundingBox
from ridedemand.functions.clock import time_slot_columns
from ridedemand.operators.filters import during, filter_by_bbox
from ridedemand.operators.lookup import filter_by_key_ranges
from ridedemand.operators.nearest import StandLocator
from ridedemand.operators.skew import find_hot_keys, allow_skew_split
from ridedemand.runtime import run_concurrently

START = ("start_latitude", "start_longitude")
END = ("end_latitude", "end_longitude")


@dataclass(frozen=True, eq=False)
class Rides:
    """The three input tables for demand, with the city's time zone and bounding box."""

    dispatches: DataFrame
    requests: DataFrame
    stands: DataFrame
    tz: str = LOCAL_ZONE
    box: BoundingBox = SERVICE_BBOX

    def only(self, dispatches: DataFrame) -> "Rides":
        """Restrict to ``dispatches`` and the requests in their id ranges, regardless of age."""
        requests = filter_by_key_ranges(self.requests, dispatches, "request_id")
        return replace(self, dispatches=dispatches, requests=requests)

    def during(
        self, start: datetime | None = None, until: datetime | None = None
    ) -> "Rides":
        """Return the rides dispatched from ``start`` (inclusive) to ``until`` (exclusive)."""
        return self.only(during(self.dispatches, "created_at", start, until))

    @cached_property
    def slot(self) -> list[Column]:
        """Column expressions for a dispatch's local ``day_of_week`` and ``time_zone``."""
        return time_slot_columns("created_at", self.tz)

    @cached_property
    def locator(self) -> StandLocator:
        return StandLocator(self.stands, box=self.box)

    @cached_property
    def crowded_ids(self) -> list[int]:
        """Hot keys: the request ids with too many rows for a single task."""
        ids = self.dispatches.select("request_id").union(
            self.requests.select("request_id")
        )
        return find_hot_keys(ids, "request_id")

    def starts(self) -> DataFrame:
        """Return the request rows that have a non-null id and start in the bounding box."""
        return filter_by_bbox(
            self.requests.filter("request_id IS NOT NULL"), *START, self.box
        )

    def locate(
        self, df: DataFrame, coord_cols: tuple[str, str] = START, name: str = "stand"
    ) -> DataFrame:
        """Add the nearest stand's ``<name>_id`` and ``<name>_distance_km`` to rows in the box.

        Stands without coordinates rank last, so one is chosen only if no stand has coordinates;
        the distance is then null. If there are no stands, the result is empty.
        """
        located = self.locator.nearest(df, *coord_cols, name)
        if self.locator.has_placed_stands:
            # Every row has a stand, so make the id non-nullable. Otherwise a later join on the id
            # adds a null check that re-evaluates the whole nearest-stand search.
            out_of_bounds_error = F.raise_error("only points in the box can be located")
            return located.withColumn(
                f"{name}_id", F.coalesce(f"{name}_id", out_of_bounds_error, F.lit(""))
            )
        fallback_id = self.stands.agg(F.min("id")).first()[0]
        if fallback_id is None:
            return located.filter(F.lit(False))
        return located.withColumn(f"{name}_id", F.lit(fallback_id))

    def request_stands(self) -> DataFrame:
        """Count ``request_rows`` per request id and nearest stand, with one row for each pair."""
        located = self.locate(self.starts().select("request_id", *START))
        return self.counted(located.select("request_id", "stand_id"), "request_rows")

    def dispatch_counts(self, group_cols: Sequence[Column | str] = ()) -> DataFrame:
        """Count ``dispatch_rows`` per request id and ``group_cols``."""
        with_request_id = self.dispatches.filter("request_id IS NOT NULL")
        return self.counted(
            with_request_id.select("request_id", *group_cols), "dispatch_rows"
        )

    def counted(self, df: DataFrame, name: str) -> DataFrame:
        """Return the distinct rows with their count as ``name``, ready to join on ``request_id``.

        One shuffle by id serves both the aggregation and the join. If there are hot keys, rows are
        aggregated first, which costs a second shuffle but avoids sending a hot key to one task.
        """
        count = F.count("*").alias(name)
        if self.crowded_ids:
            return allow_skew_split(df.groupBy(df.columns).agg(count))
        return df.repartition("request_id").groupBy(df.columns).agg(count)

    def pickups_by(self, group_cols: Sequence[Column | str]) -> DataFrame:
        """Count ``pickups`` per request, nearest ``stand_id`` and the dispatch's ``group_cols``."""
        # These cached properties trigger independent Spark jobs, so compute them concurrently.
        run_concurrently(
            self.stands.sparkSession, partial(getattr, self), ["crowded_ids", "locator"]
        )
        return join_requests(self.dispatch_counts(group_cols), self.request_stands())

    def dispatched_requests(self, *columns: str) -> DataFrame:
        """Return each dispatched request row's start point, ``columns`` and ``pickups`` count."""
        starts = self.starts().select("request_id", *START, *columns)
        counts = self.dispatch_counts().withColumnRenamed("dispatch_rows", "pickups")
        return starts.join(counts, "request_id").drop("request_id")


def join_requests(dispatch_counts: DataFrame, request_counts: DataFrame) -> DataFrame:
    """Join dispatch counts to request counts and multiply them to get ``pickups``."""
    joined = dispatch_counts.join(request_counts, "request_id")
    return joined.selectExpr("*", "dispatch_rows * request_rows AS pickups")
