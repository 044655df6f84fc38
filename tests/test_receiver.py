"""Tests for publishing weights. The API key is fake."""

import json
import math
import os
import uuid
from collections import Counter
from pathlib import Path

import pytest

from ridedemand.queries import publishing
from ridedemand.queries.sql_parts import LATEST_WEIGHTS_CTE, finite_sql
from ridedemand.schemas import SNAPSHOT
from ridedemand.sources import http, receiver
from ridedemand.sources.receiver import (
    Receiver,
    create_folder_receiver,
    publish_weights,
)
from tests.build import make_df, weight
from tests.compare import assert_matches_sql, collect_rows, run_sql

RUN_TIMESTAMP = "2026-05-28 17:05:09.12"


def make_recording_receiver(calls_dir: Path, get_failure) -> Receiver:
    """Create a receiver that records each request body under ``calls_dir``.

    The receiver raises the exception returned by ``get_failure(records, attempt)``, if any.
    """

    def transport(url, headers, timeout, chunks):
        assert (headers["X-Api-Key"], timeout) == ("made-up-key", 10)
        batch_dir = calls_dir / headers["Idempotency-Key"]
        batch_dir.mkdir(exist_ok=True)
        body = b"".join(chunks)
        (batch_dir / uuid.uuid4().hex).write_bytes(body)
        if failure := get_failure(
            json.loads(body)["weights"], len(list(batch_dir.iterdir()))
        ):
            raise failure

    return Receiver(
        "https://receiver.invalid", {"X-Api-Key": "made-up-key"}, transport=transport
    )


@pytest.fixture
def waits(monkeypatch) -> list[float]:
    retry_delays = []
    monkeypatch.setattr(receiver, "sleep", retry_delays.append)
    return retry_delays


def test_payload_preserves_types_and_includes_nulls(spark, tmp_path):
    weights_df = make_df(
        spark, SNAPSHOT, [weight("007", RUN_TIMESTAMP, 0.1 + 0.2, latitude=math.nan)]
    )
    assert (
        publish_weights(
            weights_df, create_folder_receiver(spark, str(tmp_path))
        ).row_count
        == 1
    )
    (payload_path,) = tmp_path.iterdir()
    assert payload_path.read_text() == (
        '{"weights":[{"stand_id":"007","time_zone":1,"day_of_week":4,"weight":0.30000000000000004,'
        '"latitude":null,"longitude":null,"updated_at":"2026-05-28 17:05:09.120000"}]}'
    )


def test_large_snapshot_is_published_as_single_payload(spark, tmp_path):
    publish_weights(spark.range(120_000), create_folder_receiver(spark, str(tmp_path)))
    (payload_path,) = tmp_path.iterdir()
    records = json.loads(payload_path.read_text())["weights"]
    assert sorted(record["id"] for record in records) == list(range(120_000))


def test_empty_snapshot_raises_and_sends_nothing(spark, tmp_path):
    with pytest.raises(ValueError, match="no weights"):
        publish_weights(
            make_df(spark, SNAPSHOT, []), create_folder_receiver(spark, str(tmp_path))
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("failure", "argument"),
    [
        (http.TransferTimeout, "slow"),
        (http.TransferConnectionError, "refused"),
        (http.TransferStatusError, 503),
    ],
)
def test_publish_retries_three_times_then_raises(
    spark, tmp_path, waits, failure, argument
):
    failing_receiver = make_recording_receiver(
        tmp_path, lambda records, attempt: failure(argument)
    )
    with pytest.raises(failure, match=str(argument)):
        publish_weights(
            make_df(spark, SNAPSHOT, [weight("A", RUN_TIMESTAMP)]), failing_receiver
        )
    assert [len(list(batch_dir.iterdir())) for batch_dir in tmp_path.iterdir()] == [4]
    assert waits == [600, 600, 600]


def test_only_failed_batches_are_retried(spark, tmp_path, waits):
    def fail_first_batch_once(records, attempt):
        return (
            attempt == 1
            and records[0]["stand_id"] == "A"
            and http.TransferStatusError(500)
        )

    weights_df = make_df(
        spark, SNAPSHOT, [weight(stand_id, RUN_TIMESTAMP) for stand_id in "ABCDE"]
    )
    delivery = publish_weights(
        weights_df,
        make_recording_receiver(tmp_path, fail_first_batch_once),
        batch_size=2,
    )
    assert sorted(
        len(list(batch_dir.iterdir())) for batch_dir in tmp_path.iterdir()
    ) == [1, 1, 2]
    assert Counter(collect_rows(delivery.attempts.select("attempt", "outcome"))) == {
        (1, "delivered"): 2,
        (1, "http_error"): 1,
        (2, "delivered"): 1,
    }


def test_task_retry_resends_same_payload_and_idempotency_key(spark, tmp_path):
    crashing_receiver = make_recording_receiver(
        tmp_path, lambda records, attempt: attempt == 1 and os._exit(1)
    )
    publish_weights(
        make_df(
            spark, SNAPSHOT, [weight(stand_id, RUN_TIMESTAMP) for stand_id in "ABC"]
        ),
        crashing_receiver,
    )
    (batch_dir,) = tmp_path.iterdir()
    first_payload, second_payload = (path.read_bytes() for path in batch_dir.iterdir())
    assert first_payload == second_payload


def test_batches_respect_size_limit_and_contain_each_row_once(spark, folder):
    delivered_df = publishing.publish_weight_batches(spark, folder, batch_size=3)
    assert max(Counter(collect_rows(delivered_df.select("batch_id"))).values()) == 3
    expected_sql = f"""
        WITH {LATEST_WEIGHTS_CTE}
        SELECT stand_id, time_zone, day_of_week, {finite_sql("weight", "latitude", "longitude")},
            strftime(timezone('UTC', updated_at), '%Y-%m-%d %H:%M:%S.%f') AS updated_at
        FROM latest
    """
    assert_matches_sql(delivered_df.drop("batch_id"), folder, expected_sql)


def test_live_publish_without_url_is_dry_run(spark, folder):
    snapshot_size = len(run_sql(folder, publishing.PUBLISH_WEIGHTS_SQL))
    attempts = collect_rows(publishing.publish_to_live_receiver(spark, folder))
    assert attempts == [(1, "dry_run", None, snapshot_size, False)]
