"""Test time joins and sessionization against brute-force results, with many ties and duplicates."""

import itertools
import random
from datetime import timedelta

import pytest

from ridedemand.operators.sessions import sessionize
from ridedemand.operators.time_joins import as_of_join, interval_join
from ridedemand.runtime import create_small_df
from tests.build import parse_ts
from tests.compare import assert_same_rows

GAP = timedelta(minutes=10)


def generate_events(count: int, seed: int) -> list[tuple]:
    """Generate (key, timestamp) rows on a five-minute grid around the epoch, skewed to key 1."""
    rng = random.Random(seed)
    epoch = parse_ts("1970-01-01")
    return [
        (rng.choice([1, 1, 1, 2, 3, None]), epoch + rng.randint(-150, 150) * GAP / 2)
        for _ in range(count)
    ]


@pytest.mark.parametrize("strictly_before", [False, True])
def test_as_of_join(spark, strictly_before):
    rows = generate_events(1500, 1)
    versions = sorted(set(generate_events(120, 2)), key=str)

    def find_version_as_of(key, event_time):
        times = [
            t for k, t in versions if k == key and key is not None and t <= event_time
        ]
        return max(
            (t for t in times if t < event_time or not strictly_before), default=None
        )

    left_df, right_df = (
        create_small_df(spark, side, "k int, t timestamp") for side in (rows, versions)
    )
    joined_df = as_of_join(left_df, right_df, ["k"], "t", "version", strictly_before)
    expected = [(*row, find_version_as_of(*row)) for row in rows]
    assert_same_rows(joined_df.selectExpr("k", "t", "version.t AS since"), expected)


def test_interval_join(spark):
    left_rows = generate_events(500, 3)
    right_rows = generate_events(500, 4)
    expected = [
        (left_key, start, end)
        for (left_key, start), (right_key, end) in itertools.product(
            left_rows, right_rows
        )
        if left_key == right_key
        and left_key is not None
        and start <= end <= start + GAP
    ]
    left_df = create_small_df(spark, left_rows, "k int, a timestamp")
    right_df = create_small_df(spark, right_rows, "k int, b timestamp")
    assert_same_rows(interval_join(left_df, right_df, "k", "a", "b", GAP), expected)


def test_sessionize(spark):
    request_ids = itertools.cycle([1, 2, 3, None])
    rows = [
        (*event, next(request_ids), 2)
        for event in sorted(e for e in generate_events(600, 5) if e[0])
    ]
    sessions = []
    for row in rows:
        if (
            not sessions
            or sessions[-1][-1][0] != row[0]
            or row[1] - sessions[-1][-1][1] > GAP
        ):
            sessions.append([])
        sessions[-1].append(row)
    expected = [
        (s[0][0], s[0][1], s[-1][1], 2 * len(s), len({row[2] for row in s} - {None}))
        for s in sessions
    ]
    schema = "user_id int, requested_at timestamp, request_id int, request_rows bigint"
    assert_same_rows(sessionize(create_small_df(spark, rows, schema), GAP), expected)
