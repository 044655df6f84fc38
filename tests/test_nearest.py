"""Tests for the nearest-stand join against a brute-force reference."""

import math
import random

import pytest

from ridedemand.operators.nearest import StandLocator
from ridedemand.operators.stand_grid import tile_size
from ridedemand.runtime import create_small_df
from ridedemand.schemas import STANDS
from tests.brute_force import distance_km
from tests.build import make_df, get_physical_plan, stand
from tests.compare import assert_same_rows, collect_rows

CITY_BBOX = (37.4, 37.7, 126.8, 127.2)
BLOCK_BBOX = (37.5, 37.504, 127.0, 127.004)
REGION_BBOX = (35.0, 40.0, 124.0, 130.0)
WORLD_BBOX = (-90.0, 90.0, -180.0, 180.0)


def generate_random_points(
    bbox: tuple, count: int, seed: int
) -> list[tuple[float, float]]:
    uniform = random.Random(seed).uniform
    return [(uniform(*bbox[:2]), uniform(*bbox[2:])) for _ in range(count)]


def get_bbox_corners(bbox: tuple) -> list[tuple[float, float]]:
    return [(lat, lon) for lat in bbox[:2] for lon in bbox[2:]]


CITY_POINTS = (
    generate_random_points(CITY_BBOX, 1000, 1)
    + generate_random_points(BLOCK_BBOX, 300, 2)
    + get_bbox_corners(CITY_BBOX)
    + [(37.5, 127.0)]
)
FAR_POINTS = (
    generate_random_points(REGION_BBOX, 500, 3)
    + generate_random_points(WORLD_BBOX, 500, 4)
    + get_bbox_corners(WORLD_BBOX)
)
WORLD_POINTS = CITY_POINTS[-400:] + FAR_POINTS
STAND_LAYOUTS = {
    "crowded block": generate_random_points(CITY_BBOX, 100, 5)
    + generate_random_points(BLOCK_BBOX, 40, 6)
    + [(37.6, 127.1)] * 5,
    "a third at one point": generate_random_points(CITY_BBOX, 60, 11)
    + [(37.55, 127.0)] * 30,
    "all far away": generate_random_points((-40.0, -30.0, -60.0, -50.0), 20, 7),
    "around the globe": generate_random_points(WORLD_BBOX, 150, 8)
    + [(127.0, 37.5), (10.0, 179.99)],
    "fewer than asked for": [(37.5, 127.0), (0.0, 0.0)],
}


def make_input_dfs(spark, stand_coords, points):
    stands_df = make_df(
        spark,
        STANDS,
        [stand(f"s{i}", *coords) for i, coords in enumerate(stand_coords)],
    )
    return stands_df, create_small_df(spark, points, "lat double, lon double")


def best(stand_coords, points, k) -> list[tuple]:
    rows = []
    for point in points:
        ranked = sorted(
            (distance_km(*point, *coords), f"s{i}")
            for i, coords in enumerate(stand_coords)
        )
        rows += [
            (*point, rank, stand_id, km)
            for rank, (km, stand_id) in enumerate(ranked[:k], start=1)
        ]
    return rows


@pytest.mark.parametrize("layout", STAND_LAYOUTS)
def test_nearest_stand_matches_brute_force_worldwide(spark, layout):
    stands_df, points_df = make_input_dfs(spark, STAND_LAYOUTS[layout], WORLD_POINTS)
    expected = [
        (lat, lon, stand_id, km)
        for lat, lon, _, stand_id, km in best(STAND_LAYOUTS[layout], WORLD_POINTS, 1)
    ]
    assert_same_rows(
        StandLocator(stands_df, worldwide=True).nearest(points_df, "lat", "lon"),
        expected,
    )


@pytest.mark.parametrize("layout", STAND_LAYOUTS)
def test_three_nearest_stands_match_brute_force(spark, layout):
    stands_df, points_df = make_input_dfs(spark, STAND_LAYOUTS[layout], CITY_POINTS)
    result_df = StandLocator(stands_df, k=3).ranked(points_df, "lat", "lon")
    assert_same_rows(result_df, best(STAND_LAYOUTS[layout], CITY_POINTS, 3))


def test_join_above_broadcast_threshold_matches_brute_force(spark):
    stand_coords = (
        STAND_LAYOUTS["around the globe"]
        + generate_random_points(REGION_BBOX, 70, 9)
        + [(37.6, 127.1)] * 100
    )
    stands_df, points_df = make_input_dfs(spark, stand_coords, WORLD_POINTS)
    locator = StandLocator(stands_df, k=2, worldwide=True, max_broadcast_stands=10)
    assert_same_rows(
        locator.ranked(points_df, "lat", "lon"), best(stand_coords, WORLD_POINTS, 2)
    )


def test_shuffle_join_preserves_all_rows_with_skewed_points(spark):
    stand_coords = STAND_LAYOUTS["crowded block"]
    skewed_points = CITY_POINTS + [(37.5, 127.0)] * 600
    stands_df, points_df = make_input_dfs(
        spark, stand_coords, [*skewed_points, (None, None)]
    )
    expected = [
        (lat, lon, stand_id, km)
        for lat, lon, _, stand_id, km in best(stand_coords, skewed_points, 1)
    ]
    result_df = StandLocator(stands_df, max_broadcast_stands=10).nearest(
        points_df, "lat", "lon"
    )
    assert_same_rows(result_df, [*expected, (None,) * 4])


def test_approximation_error_is_nonzero_and_within_tolerance(spark):
    stand_coords = STAND_LAYOUTS["crowded block"]
    points = generate_random_points(CITY_BBOX, 4000, 10)
    stands_df, points_df = make_input_dfs(spark, stand_coords, points)
    exact_km = {(lat, lon): km for lat, lon, _, _, km in best(stand_coords, points, 1)}
    result_rows = collect_rows(
        StandLocator(stands_df, tolerance_km=0.3).nearest(points_df, "lat", "lon")
    )
    assert (
        0.001 < max(km - exact_km[lat, lon] for lat, lon, _, km in result_rows) <= 0.3
    )


@pytest.mark.parametrize("tolerance_km", [0.05, 3.0])
def test_broadcast_and_shuffle_joins_assign_stand_nearest_to_tile_centre(
    spark, tolerance_km
):
    stand_coords = STAND_LAYOUTS["crowded block"]
    tile_deg = tile_size(tolerance_km)
    stands_df, points_df = make_input_dfs(spark, stand_coords, CITY_POINTS)
    centres = [
        tuple((degrees // tile_deg + 0.5) * tile_deg for degrees in point)
        for point in CITY_POINTS
    ]
    expected = [
        (*point, row[3])
        for point, row in zip(CITY_POINTS, best(stand_coords, centres, 1))
    ]
    for broadcast_threshold in (10, 1000):
        locator = StandLocator(
            stands_df,
            tolerance_km=tolerance_km,
            max_broadcast_stands=broadcast_threshold,
        )
        result_df = locator.nearest(points_df, "lat", "lon")
        assert_same_rows(result_df.drop("stand_distance_km"), expected)
        assert "array_min(" not in get_physical_plan(result_df)


def test_points_with_invalid_coordinates_are_kept_with_null_stand(spark):
    invalid_points = [
        (None, 127.0),
        (math.nan, 127.0),
        (37.5, math.inf),
        (127.0, 37.5),
        (1e300, 0.0),
    ] * 2
    stands_df, points_df = make_input_dfs(spark, [(37.5, 127.0)], invalid_points)
    result_df = StandLocator(stands_df, worldwide=True).nearest(points_df, "lat", "lon")
    assert_same_rows(result_df, [(*point, None, None) for point in invalid_points])


def test_stands_without_coordinates_are_never_matched(spark):
    stands_df, points_df = make_input_dfs(
        spark, [(None, 127.0), (math.nan, 127.0)], [(37.5, 127.0)]
    )
    locator = StandLocator(stands_df)
    assert collect_rows(locator.nearest(points_df, "lat", "lon")) == [
        (37.5, 127.0, None, None)
    ]
    assert collect_rows(locator.ranked(points_df, "lat", "lon")) == []


def test_plan_uses_broadcast_join_without_shuffle_or_python_udf(spark):
    stands_df, points_df = make_input_dfs(
        spark, STAND_LAYOUTS["crowded block"], CITY_POINTS
    )
    plan = get_physical_plan(StandLocator(stands_df).nearest(points_df, "lat", "lon"))
    assert "BroadcastHashJoin" in plan
    assert not any(
        operator in plan
        for operator in ("hashpartitioning", "NestedLoop", "Cartesian", "Python")
    )
