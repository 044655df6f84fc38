"""Tests for demand aggregation: hand-computed results, query plans and hot-key handling."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from ridedemand.operators.rides import Rides
from ridedemand.operators.skew import find_hot_keys, salted_join
from ridedemand.plans.coverage import compute_stand_coverage
from ridedemand.plans.demand import daily_demand, compute_stand_demand
from ridedemand.plans.demand_audit import compute_deduplicated_demand
from ridedemand.queries.inputs import AS_OF, read_rides
from ridedemand.schemas import STANDS
from tests.build import (
    parse_ts,
    make_dispatch,
    make_df,
    get_physical_plan,
    make_request,
    make_rides,
    stand,
)
from tests.compare import assert_same_rows, collect_rows

SATURDAY = parse_ts("2024-01-06 02:00+09:00")
STAND_ROWS = [
    stand("A", 37.5, 127.0),
    stand("C", 37.6, 127.1),
    stand("B", 37.6, 127.1),
    stand("N"),
]
REQUEST_ROWS = [
    make_request(1),
    make_request(2, 37.51, 127.01),
    make_request(3, 37.6, 127.1),
    make_request(4, 37.4, 126.8),
    make_request(5, 37.7, 127.2),
    make_request(6, 37.3999),
    make_request(7, None),
    make_request(8),
    *[make_request(9, 37.59, 127.09)] * 2,
    make_request(10),
    make_request(11),
    make_request(None),
]
DISPATCH_ROWS = [
    make_dispatch(1, "2024-01-05 07:00+09:00", stand_id="B"),
    make_dispatch(2, "2024-01-05 09:59:59+09:00", status="CANCELLED"),
    make_dispatch(3, "2024-01-05 10:00+09:00"),
    make_dispatch(4, "2024-01-05 02:00+09:00"),
    make_dispatch(5, "2024-01-06 00:00+09:00"),
    *(
        make_dispatch(invalid_id, "2024-01-05 12:00+09:00")
        for invalid_id in (6, 7, 99, None)
    ),
    *[make_dispatch(9, "2024-01-05 21:00+09:00")] * 2,
    make_dispatch(10, "2024-01-05 01:59:59+09:00"),
    make_dispatch(11, "2024-01-06 17:00+09:00"),
]
EXPECTED_PAST_DEMAND = [
    ("A", 4, 0, 0, 2),
    ("A", 4, 0, 4, 1),
    ("B", 4, 0, 1, 1),
    ("B", 4, 0, 3, 4),
    ("B", 5, 1, 4, 1),
]
EXPECTED_FUTURE_DEMAND = [("A", 5, 1, 2, 1)]


def test_demand_handles_boundaries_ties_and_duplicates(spark):
    rides = make_rides(spark, DISPATCH_ROWS, REQUEST_ROWS, STAND_ROWS)
    assert_same_rows(
        compute_stand_demand(rides, SATURDAY),
        EXPECTED_PAST_DEMAND + EXPECTED_FUTURE_DEMAND,
    )
    assert_same_rows(
        compute_stand_demand(rides, SATURDAY, until=SATURDAY), EXPECTED_PAST_DEMAND
    )


def test_timezone_and_lookback_are_configurable(spark):
    rides = make_rides(spark, DISPATCH_ROWS, REQUEST_ROWS, STAND_ROWS, tz="UTC")
    assert_same_rows(
        compute_stand_demand(rides, SATURDAY, hours=2),
        [("B", 4, 0, 1, 1), ("A", 5, 1, 0, 1)],
    )


@pytest.mark.parametrize(
    ("stands", "expected"), [([], []), ([stand("b"), stand("Z")], [("Z", 4, 0, 1, 1)])]
)
def test_returns_smallest_id_or_no_rows_when_no_stand_has_coordinates(
    spark, stands, expected
):
    rides = make_rides(spark, [make_dispatch(1)], [make_request(1)], stands)
    assert collect_rows(compute_stand_demand(rides, AS_OF)) == expected


def test_scans_use_predicate_pushdown_and_column_pruning(spark, folder, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(compute_stand_demand(read_rides(spark, folder), AS_OF))
    assert "GreaterThanOrEqual(created_at," in plan
    assert "LessThanOrEqual(start_latitude,37.7)" in plan
    assert not any(
        text in plan for text in ("route_path", "NestedLoop", "Cartesian", "Python")
    )


def test_stand_join_does_not_recompute_nearest_stand(spark, folder):
    assert (
        get_physical_plan(compute_stand_coverage(read_rides(spark, folder))).count(
            "array_min("
        )
        == 1
    )


def make_skewed_rides(spark, num_rows: int) -> Rides:
    """Build rides where a third of the dispatches and requests share one request ID."""
    ids = spark.range(num_rows, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS request_id"
    )
    return Rides(
        ids.selectExpr(
            "request_id",
            "id AS dispatch_id",
            "timestamp'2026-05-29 03:00:00Z' AS created_at",
        ),
        ids.selectExpr(
            "request_id",
            "37.5D + id / 1e9 AS start_latitude",
            "127D AS start_longitude",
        ),
        make_df(spark, STANDS, STAND_ROWS),
    )


def test_counts_hot_key_on_both_sides_without_join_explosion(spark):
    rides = make_skewed_rides(spark, 300_000)
    expected_pickups = 100_000**2 + 200_000
    assert collect_rows(compute_stand_demand(rides, AS_OF)) == [
        ("A", 4, 0, 1, expected_pickups)
    ]
    assert collect_rows(compute_deduplicated_demand(rides).drop("inflation")) == [
        ("A", 4, 1, expected_pickups, 300_000, 200_001)
    ]


@pytest.mark.parametrize(
    "analysis", [daily_demand, lambda rides: compute_stand_demand(rides, AS_OF)]
)
def test_shuffles_each_side_once_unless_keys_are_skewed(
    spark, data_dir, set_conf, analysis
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    unskewed_plan = get_physical_plan(
        analysis(read_rides(spark, str(data_dir / "sf0.001")))
    )
    assert unskewed_plan.count("Exchange hashpartitioning") == 3
    # With a hot key, rows must be pre-aggregated before any shuffle on the request ID alone.
    assert "REPARTITION_BY_COL" not in get_physical_plan(
        analysis(make_skewed_rides(spark, 60_000))
    )


def test_window_id_range_is_pushed_down_to_request_scan(spark, folder, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "10000")
    plan = get_physical_plan(compute_stand_demand(read_rides(spark, folder), AS_OF))
    assert "GreaterThanOrEqual(request_id," in plan


@pytest.mark.parametrize(
    "key, crowded",
    [("id", []), ("bigint(NULL)", []), ("if(id % 4 < 3, id % 4 div 2, id)", [0, 1])],
)
def test_only_partition_sized_keys_are_hot(spark, key, crowded):
    assert (
        find_hot_keys(spark.range(400_000).selectExpr(f"{key} AS key"), "key")
        == crowded
    )


def test_salted_join_balances_hot_key_without_aqe(spark, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    rides = make_skewed_rides(spark, 60_000)
    assert rides.crowded_ids == [0]
    cars = spark.range(50).selectExpr("greatest(id - 48, 0) AS request_id", "id AS car")
    joined_df = salted_join(rides.requests, cars, "request_id", rides.crowded_ids)
    partition_sizes = [
        count
        for _, count in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 20_000 * 49 + 1 and max(
        partition_sizes
    ) < 0.35 * sum(partition_sizes)


def test_aqe_splits_skewed_partition_in_unaggregated_join(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    result = compute_stand_coverage(make_skewed_rides(spark, 60_000))
    result.collect()
    assert "skew=true" in get_physical_plan(result)
