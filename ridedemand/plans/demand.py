"""Demand aggregations: pickup counts per cell (nearest stand, day of week and time band)."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridedemand.config import LOOKBACK_HOURS
from ridedemand.functions.clock import hour_of_day, is_weekend, service_day
from ridedemand.operators.filters import filter_recent
from ridedemand.operators.ranking import top_k_per_group
from ridedemand.operators.rides import START, Rides
from ridedemand.schemas import CELL_KEY, DEMAND, SLOT_KEY

WEEK_HOURS = 7 * 24


def count_demand(pickups: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sum ``pickups`` into ``demand``, grouped by the ``per`` columns and observed cell."""
    cells = pickups.groupBy(*per, *CELL_KEY).agg(F.sum("pickups").alias("demand"))
    with_weekend_flag = cells.withColumn("is_weekend", is_weekend(F.col("day_of_week")))
    return with_weekend_flag.selectExpr(*per, *DEMAND.columns)


def compute_cell_demand(rides: Rides) -> DataFrame:
    """Compute demand per cell over all the given rides."""
    return count_demand(rides.pickups_by(rides.slot))


def compute_stand_demand(
    rides: Rides,
    as_of: datetime,
    hours: float = LOOKBACK_HOURS,
    until: datetime | None = None,
) -> DataFrame:
    """Compute demand for the last ``hours``. Future-dated dispatches count unless ``until`` is set."""
    return compute_cell_demand(
        rides.only(filter_recent(rides.dispatches, "created_at", as_of, hours, until))
    )


def compute_weekly_demand(rides: Rides, as_of: datetime) -> DataFrame:
    """Compute demand for the seven days before ``as_of``, excluding later dispatches."""
    return compute_stand_demand(rides, as_of, WEEK_HOURS, until=as_of)


def daily_demand(rides: Rides) -> DataFrame:
    """Compute demand for every ``service_day`` in a single pass."""
    day = service_day("created_at", rides.tz).alias("service_day")
    return count_demand(rides.pickups_by([day, *rides.slot]), per=["service_day"])


def build_pickup_facts(rides: Rides) -> DataFrame:
    """Return one row per pickup, with its nearest stand and local calendar fields."""
    located_requests = rides.locate(rides.starts().select("request_id", *START))
    dispatch_times = rides.dispatches.select(
        "dispatch_id", "request_id", "created_at", *rides.slot
    )
    return dispatch_times.join(located_requests, "request_id").select(
        "dispatch_id",
        "request_id",
        "created_at",
        "stand_id",
        "day_of_week",
        hour_of_day("created_at", rides.tz).alias("hour"),
        is_weekend(F.col("day_of_week")).alias("is_weekend"),
        "time_zone",
    )


def rollup_district_demand(demand: DataFrame, stands: DataFrame) -> DataFrame:
    """Cube demand by district and time band. ``grain`` distinguishes subtotals from null districts."""
    grain = "element_at(array('district_band', 'district', 'band', 'city'), int(grouping_id()) + 1)"
    totals = (
        demand.join(stands.selectExpr("id AS stand_id", "district"), "stand_id")
        .cube("district", "time_zone")
        .agg(
            F.expr(grain).alias("grain"),
            F.sum("demand").alias("demand"),
            F.expr("sum(demand * is_weekend) AS weekend_demand"),
            F.count_distinct("stand_id").alias("active_stands"),
        )
    )
    return totals.select(
        "grain", "district", "time_zone", "demand", "weekend_demand", "active_stands"
    )


def get_top_stands(demand: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` busiest stands per day of week and time band, with their demand share."""
    slot_total = F.sum("demand").over(Window.partitionBy(*SLOT_KEY))
    shares = demand.withColumn("demand_share", F.col("demand") / slot_total)
    top_stands = top_k_per_group(
        shares, SLOT_KEY, [F.desc("demand"), "stand_id"], k, "stand_rank"
    )
    return top_stands.select(
        *SLOT_KEY, "stand_rank", "stand_id", "demand", "demand_share"
    )
