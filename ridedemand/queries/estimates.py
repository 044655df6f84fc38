"""Approximate queries that trade a stated error for lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from ridedemand.plans import estimates
from ridedemand.plans.coverage import find_approx_nearest_stand
from ridedemand.queries.inputs import read_rides, read_table
from ridedemand.schemas import REQUESTS, STANDS


def approx_nearest_stand(spark: SparkSession, folder: str) -> DataFrame:
    """Match each pickup point to a stand that is at most 50 metres farther than the nearest."""
    requests, stands = (
        read_table(spark, folder, table) for table in (REQUESTS, STANDS)
    )
    return find_approx_nearest_stand(requests, stands)


def approx_riders_per_stand(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct riders per stand, to distinguish broad demand from one heavy user."""
    return estimates.estimate_riders_per_stand(read_rides(spark, folder))


def approx_wait_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of wait time per stand and time band."""
    return estimates.estimate_wait_quantiles(read_rides(spark, folder))


def approx_busy_places(spark: SparkSession, folder: str) -> DataFrame:
    """Find the addresses with at least 0.2% of all requests, without counting every address."""
    return estimates.find_frequent_addresses(read_table(spark, folder, REQUESTS))
