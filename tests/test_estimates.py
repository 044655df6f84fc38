"""Tests that approximate results stay within their documented error bounds."""

import math
import random
from datetime import timedelta

import numpy as np

from ridedemand.operators.rides import Rides
from ridedemand.plans.estimates import (
    WAIT_QUANTILES,
    find_frequent_addresses,
    estimate_riders_per_stand,
    estimate_wait_quantiles,
)
from ridedemand.queries import estimates
from ridedemand.queries.sql_parts import PICKUPS_CTE, nearest_sql, points_sql
from ridedemand.schemas import REQUESTS, STANDS
from tests.brute_force import distance_km
from tests.build import (
    parse_ts,
    make_dispatch,
    make_df,
    make_request,
    make_rides,
    stand,
)
from tests.compare import collect_rows, run_sql


def assert_rank_error_within_one_percent(actual: tuple, waits: list[float]) -> None:
    pickups, *quantiles = actual
    sorted_waits = np.sort(waits)
    assert pickups == len(sorted_waits) and quantiles == sorted(quantiles)
    for level, value in zip(WAIT_QUANTILES.values(), quantiles, strict=True):
        min_rank = max(math.floor((level - 0.01) * pickups), 1)
        max_rank = min(math.ceil((level + 0.01) * pickups), pickups)
        assert (
            sorted_waits[min_rank - 1] - 1e-9
            <= value
            <= sorted_waits[max_rank - 1] + 1e-9
        )


def assert_heavy_hitter_estimates(
    actual: dict[str, int], exact_counts: dict[str, int]
) -> None:
    total = sum(exact_counts.values())
    assert {
        address for address, count in exact_counts.items() if count >= 0.002 * total
    } <= set(actual)
    for address, estimate in actual.items():
        assert exact_counts[address] >= 0.001 * total
        assert abs(estimate - exact_counts[address]) <= math.ceil(0.001 * total)


def test_approx_nearest_stand_error_is_within_50_metres(spark, folder):
    exact_sql = f"""
        SELECT lat, lon, count(*), min(km) FROM dispatch_requests
        JOIN {nearest_sql(points_sql())} ON lat = start_latitude AND lon = start_longitude
        GROUP BY ALL ORDER BY ALL
    """
    stand_coords = {
        row[0]: row[1:3] for row in collect_rows(run_sql(folder, "FROM taxi_stands"))
    }
    actual = sorted(collect_rows(estimates.approx_nearest_stand(spark, folder)))
    for row, expected in zip(
        actual, collect_rows(run_sql(folder, exact_sql)), strict=True
    ):
        lat, lon, _, stand_id, km = row
        assert row[:3] == expected[:3] and km <= expected[3] + 0.05
        assert math.isclose(
            km, distance_km(lat, lon, *stand_coords[stand_id]), abs_tol=1e-9
        )


def test_approx_riders_per_stand_within_error_bounds(spark, folder):
    exact_sql = f"""
        WITH {PICKUPS_CTE}
        SELECT stand_id, count(*), count(DISTINCT user_id) FROM pickups GROUP BY ALL ORDER BY ALL
    """
    actual = sorted(collect_rows(estimates.approx_riders_per_stand(spark, folder)))
    num_within_tolerance = 0
    for row, (*exact_fields, riders) in zip(
        actual, collect_rows(run_sql(folder, exact_sql)), strict=True
    ):
        assert list(row[:2]) == exact_fields and abs(row[2] - riders) <= max(
            0.15 * riders, 3
        )
        num_within_tolerance += abs(row[2] - riders) <= max(0.05 * riders, 2)
    assert num_within_tolerance >= 0.95 * len(actual)


def test_rider_estimate_with_high_cardinality_and_one_hot_user(spark):
    ids = spark.range(90_000).selectExpr("id AS request_id")
    requests = ids.selectExpr(
        "request_id",
        "greatest(request_id, 30000) AS user_id",
        "37.5D AS start_latitude",
        "127D AS start_longitude",
    )
    rides = Rides(ids, requests, make_df(spark, STANDS, [stand("A", 37.5, 127.0)]))
    ((_, pickups, riders),) = collect_rows(estimate_riders_per_stand(rides))
    assert pickups == 90_000 and abs(riders - 60_000) <= 3000


def test_approx_wait_quantiles_within_error_bounds(spark, folder):
    exact_sql = f"""
        WITH {PICKUPS_CTE}
        SELECT stand_id, time_zone, list((epoch_us(created_at) - epoch_us(requested_at)) / 1e6)
        FROM pickups GROUP BY ALL ORDER BY stand_id, time_zone
    """
    actual = sorted(collect_rows(estimates.approx_wait_quantiles(spark, folder)))
    for row, expected in zip(
        actual, collect_rows(run_sql(folder, exact_sql)), strict=True
    ):
        assert row[:2] == expected[:2]
        assert_rank_error_within_one_percent(row[2:], expected[2])


def test_wait_quantiles_with_hot_keys_and_duplicates(spark):
    rng = random.Random(1)
    noon = parse_ts("2026-05-29 03:00")
    requests, dispatches, waits = [], [], []
    for request_id, (num_requests, num_dispatches, num_copies) in enumerate(
        [(900, 700, 1), (40, 150, 30), (2000, 90, 2)]
    ):
        request_offsets = [
            round(rng.expovariate(1 / 300)) for _ in range(num_requests)
        ] * num_copies
        dispatch_offsets = [
            round(rng.triangular(0, 4000)) for _ in range(num_dispatches)
        ]
        requests += [
            make_request(request_id, when=str(noon + timedelta(seconds=s)))
            for s in request_offsets
        ]
        dispatches += [
            make_dispatch(request_id, str(noon + timedelta(seconds=s)))
            for s in dispatch_offsets
        ]
        waits += np.subtract.outer(dispatch_offsets, request_offsets).ravel().tolist()
    (row,) = collect_rows(
        estimate_wait_quantiles(
            make_rides(spark, dispatches, requests, [stand("A", 37.5, 127.0)])
        )
    )
    assert_rank_error_within_one_percent(row[2:], waits)


def test_wait_quantiles_avoid_join_explosion_for_hot_key_on_both_sides(spark):
    events = spark.range(100_000).selectExpr(
        "0L AS request_id",
        "timestamp_micros(id * 1000) AS requested_at",
        "timestamp_micros(id * 1000) AS created_at",
        "37.5D AS start_latitude",
        "127D AS start_longitude",
    )
    rides = Rides(events, events, make_df(spark, STANDS, [stand("A", 37.5, 127.0)]))
    ((_, _, pickups, *quantiles),) = collect_rows(
        estimate_wait_quantiles(rides, rank_error=0.004)
    )
    assert pickups == 10**10
    # The difference of two times that are uniform over 100 seconds has a triangular distribution.
    for level, wait in zip(WAIT_QUANTILES.values(), quantiles, strict=True):
        assert abs(1 - (1 - wait / 100) ** 2 / 2 - level) <= 0.004


def test_approx_busy_places_within_error_bounds(spark, folder):
    exact_sql = "SELECT start_location, count(start_location) FROM dispatch_requests GROUP BY ALL"
    actual = dict(collect_rows(estimates.approx_busy_places(spark, folder)))
    assert_heavy_hitter_estimates(
        actual, dict(collect_rows(run_sql(folder, exact_sql)))
    )


def test_finds_frequent_addresses_when_cardinality_exceeds_sketch_capacity(spark):
    address_expr = "if(id % 2 = 0, 'rare ' || id, '역 ' || int(sqrt(id)))"
    requests = spark.range(200_000, numPartitions=5).selectExpr(
        f"{address_expr} AS start_location"
    )
    actual = dict(collect_rows(find_frequent_addresses(requests)))
    assert actual
    assert_heavy_hitter_estimates(
        actual, dict(collect_rows(requests.groupBy("start_location").count()))
    )


def test_null_addresses_return_no_frequent_addresses(spark):
    assert (
        collect_rows(
            find_frequent_addresses(make_df(spark, REQUESTS, [make_request(1)]))
        )
        == []
    )
