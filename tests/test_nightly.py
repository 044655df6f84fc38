"""Tests for nightly pipeline outcomes and recovery. The corrupt exports are synthetic."""

import json
import shutil
import threading
from datetime import timedelta
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridedemand.config import ModelSettings
from ridedemand.jobs.nightly import RUN_LOG, run_nightly_pipeline
from ridedemand.queries import nightly
from ridedemand.queries.inputs import AS_OF, EXPORT_RESPONSES
from ridedemand.schemas import (
    DEMAND,
    DISPATCHES,
    EXPORT_TABLES,
    HISTORY,
    REQUESTS,
    SNAPSHOT,
    STANDS,
)
from ridedemand.sources.http import TransferTimeout
from ridedemand.sources.receiver import Receiver, create_folder_receiver
from ridedemand.sources.store import Store
from tests import brute_force
from tests.build import parse_ts, make_export, make_df, stand
from tests.compare import assert_same_rows, collect_rows, run_sql

FAST_MODEL_SETTINGS = ModelSettings(trees=2)
REQUEST_CSV = """request_id,start_latitude,start_longitude,requested_at
1,37.5,127,2026-05-29 03:00:00
"""
DISPATCH_CSV = (
    "request_id,created_at\n"
    + "1,2026-05-29 03:00:00\n" * 3
    + "1,2026-05-29 13:00:00\n"
)
EXPORTS = [
    make_export(1, REQUEST_CSV, when="2026-05-29 17:00"),
    make_export(2, DISPATCH_CSV, "dispatches"),
    make_export(3, b"of the night before", when="2026-05-29 16:59:59"),
    make_export(4, b"of the night after", when="2026-05-30 17:00"),
]
EXPECTED_SUCCESS_RESULTS = [
    ("done", 1),
    ("done", 4),
    ("done", 2),
    ("done", 2),
    ("done", 2),
]


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def night(spark, store, inbox):
    """Seed one stand and return a pipeline runner that reports (outcome, row count) per stage."""
    store.replace(STANDS, make_df(spark, STANDS, [stand("A", 37.5, 127.0)]))

    def run_pipeline(exports=EXPORTS, as_of=AS_OF, target_store=store):
        downloads_df = make_df(spark, EXPORT_RESPONSES, exports)
        receiver = create_folder_receiver(spark, str(inbox))
        return collect_rows(
            run_nightly_pipeline(
                target_store,
                downloads_df,
                receiver,
                as_of,
                settings=FAST_MODEL_SETTINGS,
            ).select("outcome", "row_count")
        )

    return run_pipeline


def documents(inbox) -> list[dict]:
    return [json.loads(path.read_text()) for path in inbox.glob("*.json")]


def test_run_without_demand_republishes_previous_snapshot(store, night, inbox):
    assert night() == EXPECTED_SUCCESS_RESULTS
    results = night(as_of=AS_OF + timedelta(days=30))
    assert results == [
        ("skipped", 0),
        ("skipped", 0),
        ("done", 0),
        ("skipped", 0),
        ("done", 2),
    ]
    demand_df = store.spark.read.parquet(store.current_path(DEMAND))
    assert (demand_df.columns, demand_df.count(), store.read(HISTORY).count()) == (
        DEMAND.columns,
        0,
        2,
    )
    first_payload, second_payload = documents(inbox)
    assert first_payload == second_payload


def test_failed_export_blocks_downstream_stages_until_replaced(store, night, inbox):
    results = night([*EXPORTS, make_export(5, b"cut off")])
    assert results == [("failed", 1), ("done", 4), *[("not_run", 0)] * 3]
    assert not documents(inbox)
    assert all(store.read(table).isEmpty() for table in (DEMAND, SNAPSHOT, HISTORY))

    assert night([*EXPORTS, make_export(6, REQUEST_CSV)]) == EXPECTED_SUCCESS_RESULTS
    assert (store.read(REQUESTS).count(), store.read(DISPATCHES).count()) == (2, 4)


def test_run_interrupted_after_any_write_resumes_without_duplicates(
    spark, store, night, inbox
):
    writes = []

    def interrupt_on_first_write(table):
        writes.append(table.name)
        if writes.count(table.name) == 1:
            raise nightly.PlannedStop

    run_with_interruptions = partial(
        night, target_store=Store(spark, store.root, interrupt_on_first_write)
    )
    while SNAPSHOT.name not in writes:
        with pytest.raises(nightly.PlannedStop):
            run_with_interruptions()
    assert run_with_interruptions() == EXPECTED_SUCCESS_RESULTS
    assert (store.read(REQUESTS).count(), store.read(DISPATCHES).count()) == (1, 4)
    assert writes.count(HISTORY.name) == 1
    assert_same_rows(store.read(SNAPSHOT), store.read(HISTORY).select(HISTORY.columns))

    writes_before_rerun = list(writes)
    assert run_with_interruptions() == EXPECTED_SUCCESS_RESULTS
    assert writes == writes_before_rerun and len(documents(inbox)) == 1


def test_out_of_order_run_executes_only_load_stages(store, night, inbox):
    night()
    late_exports = [make_export(7, DISPATCH_CSV, "dispatches", when="2026-05-28 17:00")]
    results = night(late_exports, AS_OF - timedelta(days=1))
    assert results == [("skipped", 0), ("done", 4), *[("not_run", 0)] * 3]
    assert set(collect_rows(store.read(SNAPSHOT).select("updated_at"))) == {(AS_OF,)}
    assert len(documents(inbox)) == 1


def test_publish_failure_logs_cause_and_does_not_roll_back(spark, store, night, inbox):
    def raise_timeout(url, headers, timeout, chunks):
        raise TransferTimeout("timed out")

    failing_receiver = Receiver(
        "https://receiver.invalid", transport=raise_timeout, retry_delay_seconds=0
    )
    report_df = run_nightly_pipeline(
        store,
        make_df(spark, EXPORT_RESPONSES, EXPORTS),
        failing_receiver,
        AS_OF,
        settings=FAST_MODEL_SETTINGS,
    )
    for stages_df in (report_df, store.read(RUN_LOG)):
        failures_df = stages_df.filter("outcome <> 'done'").select(
            "stage", "outcome", "cause"
        )
        assert collect_rows(failures_df) == [("publish", "failed", "timeout")]
    assert night() == EXPECTED_SUCCESS_RESULTS
    assert (store.read(HISTORY).count(), len(documents(inbox))) == (2, 1)


def test_loads_run_concurrently_and_parse_naive_timestamps_in_source_timezone(
    spark, store, inbox
):
    load_barrier = threading.Barrier(2, timeout=60)

    def wait_for_other_load(table):
        if table in (REQUESTS, DISPATCHES):
            load_barrier.wait()

    exports_df = make_df(spark, EXPORT_RESPONSES, EXPORTS)
    instrumented_store = Store(spark, store.root, wait_for_other_load)
    run_nightly_pipeline(
        instrumented_store,
        exports_df,
        create_folder_receiver(spark, str(inbox)),
        AS_OF,
        source_tz="Asia/Seoul",
    )
    assert collect_rows(store.read(REQUESTS).select("requested_at")) == [
        (parse_ts("2026-05-28 18:00"),)
    ]


def test_publishing_an_empty_snapshot_fails(night, inbox):
    assert night([])[-1] == ("failed", 0)
    assert not documents(inbox)


@pytest.mark.parametrize("ids", [["A", "A"], [None]])
def test_duplicate_or_null_stand_ids_abort_run_before_loading(spark, store, night, ids):
    store.replace(STANDS, make_df(spark, STANDS, [stand(stand_id) for stand_id in ids]))
    with pytest.raises(ValueError, match="stand ids"):
        night()
    assert store.read(REQUESTS).isEmpty()


def get_load_stats(folder: str, as_of) -> dict[str, tuple[int, int, int]]:
    """Return the expected (appended rows, failed exports, final row count) per load stage."""
    window_end = as_of + timedelta(days=1)
    downloads = [
        d
        for d in brute_force.read_downloads(folder)
        if as_of <= d["fetched_at"] < window_end
    ]
    stats = {}
    for kind, table in EXPORT_TABLES.items():
        appended_count = len(brute_force.expected_loaded_rows(downloads, kind))
        statuses = [
            brute_force.validate_download(d)[0] for d in downloads if d["kind"] == kind
        ]
        failed_count = sum(status not in ("ok", "empty") for status in statuses)
        stats[f"load_{kind}"] = (
            appended_count,
            failed_count,
            appended_count + len(run_sql(folder, f"FROM {table.name}")),
        )
    return stats


def test_run_with_failed_export_reports_expected_stage_results(spark, folder):
    report = {
        stage: rest
        for stage, *rest in collect_rows(
            nightly.nightly_run_failed_export(spark, folder)
        )
    }
    for stage, (appended_count, failed_count, final_count) in get_load_stats(
        folder, nightly.NIGHT_OF_FAILED_EXPORT
    ).items():
        outcome = "failed" if failed_count else "done" if appended_count else "skipped"
        assert report[stage] == [outcome, appended_count, failed_count, final_count]
    assert report["demand"] == ["not_run", 0, None, 0]
    assert report["weights"] == [
        "not_run",
        0,
        None,
        len(run_sql(folder, "FROM stand_weight_history")),
    ]
