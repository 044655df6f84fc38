"""Tests for streaming output after each micro-batch, with every batch failed once and replayed."""

import gzip
import itertools
import os
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from ridedemand.jobs.ingest import EXPORT_LOGS
from ridedemand.operators.sessions import sessionize
from ridedemand.queries import streams
from ridedemand.queries.inputs import EXPORT_RESPONSES
from ridedemand.queries.nightly import PlannedStop, with_stop_after_write
from ridedemand.schemas import DISPATCHES, HISTORY, REQUESTS, SNAPSHOT
from ridedemand.streaming import (
    demand,
    ingest,
    matches,
    request_status,
    sessions,
    snapshot,
)
from ridedemand.streaming.runner import StreamConfig
from tests import brute_force
from tests.build import (
    parse_ts,
    list_data_files,
    make_dispatch,
    make_export,
    make_df,
    make_request,
    make_rides,
    stand,
    weight,
)
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def feeder(spark, store, tmp_path):
    """Return a factory for functions that feed a streaming job one list of rows per input table.

    The job is interrupted just after writing ``last_table``, when its output is persisted but the
    batch is not yet committed to the checkpoint, and is then restarted.
    """

    def make_feeder(job, last_table, *tables):
        config = StreamConfig(str(tmp_path / "checkpoint"))

        def feed_batch(*rows_per_table):
            input_streams = []
            for table, rows in zip(tables, rows_per_table, strict=True):
                input_dir = str(tmp_path / table.name)
                make_df(spark, table, rows).coalesce(2).write.mode("append").parquet(
                    input_dir
                )
                input_streams.append(
                    spark.readStream.schema(table.schema).parquet(input_dir)
                )
            with pytest.raises(StreamingQueryException, match="PlannedStop"):
                job(with_stop_after_write(store, last_table), *input_streams, config)
            job(store, *input_streams, config)
            return partial(job, store, *input_streams, config)

        return feed_batch

    return make_feeder


def timestamp_at_minute(minute: int) -> str:
    return f"2026-05-29 03:{minute:02}"


@pytest.mark.parametrize(
    "query", [streams.stream_ingest_exports, streams.ingest_new_exports]
)
def test_streamed_exports_match_reference_implementation(spark, folder, query):
    assert_same_rows(
        query(spark, folder),
        brute_force.expected_daily_summary(brute_force.read_downloads(folder)),
    )


def test_stream_with_trigger_interval_keeps_processing_new_files(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    processed_rows = []

    def sink(batch, load_id):
        processed_rows.extend(collect_rows(batch))
        if len(processed_rows) == 2:
            raise PlannedStop
        spark.range(1, 2, numPartitions=1).write.mode("append").parquet(input_dir)

    spark.range(1, numPartitions=1).write.parquet(input_dir)
    config = StreamConfig(str(tmp_path / "checkpoint"), interval="100 milliseconds")
    with pytest.raises(StreamingQueryException, match="PlannedStop"):
        config.write(spark.readStream.schema("id bigint").parquet(input_dir), sink)
    assert processed_rows == [(0,), (1,)]


def test_each_export_is_ingested_exactly_once(store, feeder):
    csv_text = "request_id,requested_at\n1,2026-05-29 03:00:00\n"
    feed_batch = feeder(
        ingest.ingest_exports, EXPORT_LOGS["requests"], EXPORT_RESPONSES
    )
    feed_batch([make_export(1, csv_text), make_export(2, b"made-up damage")])
    rerun_job = feed_batch([make_export(1, csv_text), make_export(3, csv_text)])
    files = list_data_files(store.root)
    rerun_job()
    assert list_data_files(store.root) == files and store.read(REQUESTS).count() == 2
    log_df = store.read(EXPORT_LOGS["requests"]).select("export_id", "verdict")
    assert_same_rows(log_df, [(1, "ok"), (2, "unreadable"), (3, "ok")])


def test_landing_files_are_ingested_once_or_logged_with_rejection_reason(
    spark, store, tmp_path
):
    landing_dir = tmp_path / "landing zone"
    config = StreamConfig(str(tmp_path / "checkpoint"))
    valid_gzip = gzip.compress(b"request_id,requested_at\n1,2026-05-29 03:00:00\n")
    batches = [
        {
            "kind=requests/2026-05-01.csv.gz": (valid_gzip, "ok"),
            "kind=requests/latest.csv.gz": (valid_gzip, "ok"),
            "kind=requests/7.csv.gz": (valid_gzip, "ok"),
            "kind=requests/notes.txt": (b"made-up notes", "unreadable"),
            "8.csv.gz": (valid_gzip, "misplaced"),
            "kind=cars/9.csv.gz": (b"", "misplaced"),
        },
        {"kind=requests/10.csv.gz": (b"", "unreadable")},
        {
            "kind=requests/2026-06-01.csv.gz": (valid_gzip, "ok"),
            "kind=requests/007.csv.gz": (valid_gzip, "ok"),
            "kind=requests/old/7.csv.gz": (valid_gzip, "ok"),
        },
    ]
    expected = []
    for age_years, batch in enumerate(batches):
        for name, (content, verdict) in batch.items():
            (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (landing_dir / name).write_bytes(content)
            os.utime(
                landing_dir / name,
                (0, parse_ts(f"{2026 - age_years}-01-01").timestamp()),
            )
            expected.append((f"file:{landing_dir / name}", verdict))
        ingest.ingest_new_exports(store, str(landing_dir), config)
        log_dfs = (
            store.read(table)
            for table in (EXPORT_LOGS["requests"], ingest.MISPLACED_LOG)
        )
        assert_same_rows(
            [r for df in log_dfs for r in collect_rows(df["path", "verdict"])], expected
        )
    assert store.read(REQUESTS).count() == 6


def test_pickup_is_counted_in_four_rolling_windows(spark, store, feeder):
    request_stands_df = make_rides(
        spark, [], [make_request(1)], [stand("A", 37.5, 127.0)]
    ).request_stands()
    job = partial(demand.keep_rolling_demand, request_stands=request_stands_df)
    feed_batch = feeder(job, demand.ROLLING_DEMAND, DISPATCHES)
    feed_batch([make_dispatch(1, "2026-05-29 02:00+09:00")])
    feed_batch([make_dispatch(1, "2026-05-29 01:59:59.999999+09:00")])
    demand_by_window_end = {"29 02": 1, "29 08": 2, "29 14": 2, "29 20": 2, "30 02": 1}
    assert_same_rows(
        store.read(demand.ROLLING_DEMAND).select("window_end", "demand"),
        [
            (parse_ts(f"2026-05-{end}:00+09:00"), count)
            for end, count in demand_by_window_end.items()
        ],
    )


def test_dispatches_are_deduplicated_across_restarts(store, feeder):
    feed_batch = feeder(ingest.store_distinct_dispatches, DISPATCHES, DISPATCHES)
    feed_batch([make_dispatch(1), make_dispatch(1), make_dispatch(None)])
    feed_batch([make_dispatch(1), make_dispatch(None), make_dispatch(1, status="")])
    assert_same_rows(
        store.read(DISPATCHES).select("request_id", "status"),
        [(1, None), (None, None), (1, "")],
    )


def test_requests_match_dispatches_regardless_of_arrival_order(store, feeder):
    feed_batch = feeder(matches.match_requests, matches.MATCHES, REQUESTS, DISPATCHES)

    def read_wait_times():
        return matches.request_matches(store).select("request_id", "wait_seconds")

    feed_batch(
        [make_request(1, when="2026-05-28 23:45")],
        [make_dispatch(2, timestamp_at_minute(1))],
    )
    assert_same_rows(read_wait_times(), [(1, None)])
    dispatches = [
        make_dispatch(1, "2026-05-29 00:15"),
        make_dispatch(1, "2026-05-29 00:15:00.000001"),
    ]
    feed_batch(
        [make_request(2, when=timestamp_at_minute(0))] * 2
        + [make_request(2, when=timestamp_at_minute(2))],
        dispatches,
    )
    assert_same_rows(read_wait_times(), [(1, 1800.0), (2, 60.0), (2, 60.0), (2, None)])


def test_newer_request_version_retracts_previous_status_count(store, feeder):
    feed_batch = feeder(
        request_status.track_request_status, request_status.STATUS_CHANGES, REQUESTS
    )

    def make_version(request_id, status, updated_minute):
        return make_request(
            request_id,
            status=status,
            updated_at=updated_minute and parse_ts(timestamp_at_minute(updated_minute)),
        )

    def read_status_counts():
        return dict(
            collect_rows(
                request_status.count_requests_by_status(store).drop("service_day")
            )
        )

    feed_batch(
        [
            make_version(1, "OPEN", None),
            make_version(2, None, 5),
            make_version(-(2**63), "", 5),
        ]
    )
    assert read_status_counts() == {"OPEN": 1, None: 1, "": 1}
    feed_batch(
        [
            make_version(1, "DONE", 2),
            make_version(1, "CAR", 2),
            make_version(2, "OLD", 1),
            make_version(-(2**63), None, 5),
        ]
    )
    assert read_status_counts() == {"DONE": 1, None: 1, "": 1}


def test_late_event_merges_two_sessions_across_midnight(store, feeder):
    feed_batch = feeder(
        sessions.track_rider_sessions, sessions.SESSION_CHANGES, REQUESTS
    )
    times = [
        f"2026-05-{time}"
        for time in ("28 23:40", "28 23:50", "29 00:10", "29 00:20", "29 00:30:01")
    ]
    feed_batch(
        [
            make_request(i, when=time, user_id=7)
            for i, time in zip(itertools.cycle([1, 2]), times)
        ]
    )
    assert sessions.read_rider_sessions(store).count() == 3
    feed_batch(
        [
            make_request(None, when="2026-05-29 00:00", user_id=7),
            make_request(9, when=times[0]),
        ]
    )
    assert_same_rows(
        sessions.read_rider_sessions(store),
        [
            (7, parse_ts(times[0]), parse_ts(times[3]), 5, 2),
            (7, parse_ts(times[4]), parse_ts(times[4]), 1, 1),
        ],
    )


def test_merged_sessions_count_shared_request_ids_once(store, feeder):
    feed_batch = feeder(
        sessions.track_rider_sessions, sessions.SESSION_CHANGES, REQUESTS
    )
    feed_batch(
        [
            make_request(n, when=timestamp_at_minute(m), user_id=7)
            for n, m in [(1, 0), (2, 1), (2, 55)]
        ]
    )
    feed_batch(
        [
            make_request(n, when=timestamp_at_minute(m), user_id=7)
            for n, m in [(1, 20), (2, 2)]
        ]
    )
    feed_batch([make_request(3, when=timestamp_at_minute(11), user_id=7)])
    counts_df = sessions.read_rider_sessions(store).select("request_rows", "requests")
    assert_same_rows(counts_df, [(5, 3), (1, 1)])


def test_long_running_session_is_updated_incrementally(store, feeder, monkeypatch):
    feed_batch = feeder(
        sessions.track_rider_sessions, sessions.SESSION_CHANGES, REQUESTS
    )
    times = [
        str(parse_ts("2026-05-28") + timedelta(seconds=30 * n)) for n in range(5001)
    ]
    requests = [make_request(n, when=time, user_id=7) for n, time in enumerate(times)]
    feed_batch(requests[:-1])

    input_counts = set()

    def sessionize_spy(rows, gap, earlier):
        input_counts.add((rows.count(), earlier.count()))
        return sessionize(rows, gap, earlier)

    monkeypatch.setattr(sessions, "sessionize", sessionize_spy)
    feed_batch(requests[-1:])
    assert input_counts == {(1, 1)}
    assert collect_rows(sessions.read_rider_sessions(store)) == [
        (7, parse_ts(times[0]), parse_ts(times[-1]), 5001, 5001)
    ]


def test_snapshot_accumulates_latest_run_and_ignores_older_runs(store, feeder):
    feed_batch = feeder(snapshot.keep_weight_snapshot, SNAPSHOT, HISTORY)
    steps = [
        (
            [
                weight("A", timestamp_at_minute(2)),
                weight("old", timestamp_at_minute(1)),
            ],
            "A",
        ),
        ([weight("B", timestamp_at_minute(2))], "AB"),
        ([weight("older", "2026-05-01")], "AB"),
        ([weight("C", timestamp_at_minute(3))], "C"),
    ]
    for rows, expected in steps:
        feed_batch(rows)
        assert_same_rows(store.read(SNAPSHOT).select("stand_id"), list(zip(expected)))
