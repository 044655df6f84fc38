"""Tests for table storage, incremental loads and upserts."""

import math
from pathlib import Path

import pytest

from ridedemand.jobs import upserts
from ridedemand.jobs.ingest import append_new_dispatches
from ridedemand.jobs.weights import store_weights
from ridedemand.operators.filters import filter_recent
from ridedemand.schemas import DISPATCHES, HISTORY, REQUESTS, SNAPSHOT, STANDS
from tests.build import (
    parse_ts,
    list_data_files,
    make_dispatch,
    make_df,
    make_request,
    stand,
    weight,
)
from tests.compare import assert_same_rows, collect_rows


def test_new_store_has_six_empty_tables_and_supports_sql_views(spark, store):
    store.create()
    assert_same_rows(
        store.describe().select("table_name", "day_column", "row_count"),
        [
            ("dispatch_requests", "requested_at", 0),
            ("dispatches", "created_at", 0),
            ("stand_weight_history", "created_at", 0),
            ("taxi_stands", None, 0),
            ("demand_aggregated", None, 0),
            ("stand_weight", None, 0),
        ],
    )
    store.append(DISPATCHES, make_df(spark, DISPATCHES, [make_dispatch(1)]))
    store.create_views()
    assert collect_rows(spark.sql("SELECT request_id FROM dispatches")) == [(1,)]


def test_time_range_filter_prunes_date_partitions(spark, store):
    times = [
        "2026-05-27 23:59",
        "2026-05-28 00:00",
        "2026-05-28 23:59",
        "2026-05-29 00:00",
    ]
    store.append(
        DISPATCHES,
        make_df(spark, DISPATCHES, [make_dispatch(i, t) for i, t in enumerate(times)]),
    )
    # Corrupt the out-of-range partitions so the read fails unless both are pruned.
    for path in Path(store.path(DISPATCHES)).glob(
        "event_date=2026-05-2[79]/*/*.parquet"
    ):
        path.write_bytes(b"spoilt")
    end = parse_ts("2026-05-29 00:00")
    filtered_df = filter_recent(store.read(DISPATCHES), "created_at", end, until=end)
    assert_same_rows(filtered_df.select("request_id"), [(1,), (2,)])


def test_append_keeps_duplicates_and_is_idempotent_per_load_id(spark, store):
    df = make_df(spark, DISPATCHES, [make_dispatch(1), make_dispatch(1)])
    for load_id in ("a", "b", "a"):
        store.append(DISPATCHES, df, load_id)
    assert store.read(DISPATCHES).count() == 4


def test_null_timestamp_fails_entire_append(spark, store):
    with pytest.raises(Exception, match="created_at must not be null"):
        store.append(
            DISPATCHES,
            make_df(spark, DISPATCHES, [make_dispatch(1), {"request_id": 2}]),
        )
    assert store.read(DISPATCHES).isEmpty()


def test_rerunning_load_removes_its_stale_partitions(spark, store):
    store.append(
        DISPATCHES,
        make_df(spark, DISPATCHES, [make_dispatch(0, "2026-05-01")]),
        "other",
    )
    for days in ([1, 2], [2, 3], []):
        rows = [make_dispatch(day, f"2026-05-0{day}") for day in days]
        store.append(DISPATCHES, make_df(spark, DISPATCHES, rows), "again")
        assert_same_rows(
            store.read(DISPATCHES).select("request_id"), list(zip([0, *days]))
        )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_failed_replace_leaves_table_unchanged(spark, store, set_conf, adaptive):
    set_conf("spark.sql.adaptive.enabled", adaptive)
    for stand_id in "ABC":
        valid_df = make_df(spark, SNAPSHOT, [weight(stand_id, "2026-05-01")])
        store.replace(SNAPSHOT, valid_df)
        failing_df = valid_df.repartition(2).selectExpr(
            "* EXCEPT (weight)", "double(raise_error('lost')) AS weight"
        )
        with pytest.raises(Exception, match="lost"):
            store.replace(SNAPSHOT, failing_df)
        assert_same_rows(store.read(SNAPSHOT), valid_df)


def test_plain_parquet_directory_can_be_read_and_replaced(spark, store):
    make_df(spark, STANDS, [stand("A"), stand("B")]).write.parquet(store.path(STANDS))
    store.replace(STANDS, store.read(STANDS).filter("id = 'B'"))
    assert collect_rows(store.read(STANDS).select("id")) == [("B",)]


def test_store_weights_replaces_snapshot_and_ignores_empty_input(spark, store):
    runs = {"2026-05-01": ["A", "B"], "2026-05-02": ["C"], "2026-05-03": []}
    for run_date, stand_ids in runs.items():
        store_weights(
            store,
            make_df(
                spark, SNAPSHOT, [weight(stand_id, run_date) for stand_id in stand_ids]
            ),
            parse_ts(run_date),
        )
    snapshot_df = store.read(SNAPSHOT).select("stand_id", "updated_at")
    assert collect_rows(snapshot_df) == [("C", parse_ts("2026-05-02"))]
    assert_same_rows(store.read(HISTORY).select("stand_id"), [("A",), ("B",), ("C",)])


def test_append_new_dispatches_is_idempotent(spark, store):
    store.append(
        DISPATCHES, make_df(spark, DISPATCHES, [make_dispatch(1), make_dispatch(1)])
    )
    initial_files = list_data_files(store.root)
    incoming_df = make_df(
        spark,
        DISPATCHES,
        [make_dispatch(1), *[make_dispatch(1, status="")] * 2, make_dispatch(None)],
    )
    append_new_dispatches(store, incoming_df)
    files = list_data_files(store.root)
    append_new_dispatches(store, incoming_df)
    assert initial_files < files == list_data_files(store.root)
    assert store.read(DISPATCHES).count() == 4


def test_merge_requests_rewrites_only_changed_partitions_and_is_idempotent(
    spark, store
):
    existing_rows = [
        make_request(1, when="2026-05-01"),
        make_request(2, when="2026-05-02", updated_at=parse_ts("2026-05-09")),
    ]
    upserts.merge_requests(
        store, make_df(spark, REQUESTS, existing_rows), origin="stored"
    )
    unchanged_files = {
        name for name in list_data_files(store.root) if "2026-05-02" in name
    }

    # The update moves request 1 to another date partition, leaving its old partition empty.
    incoming_df = make_df(
        spark,
        REQUESTS,
        [make_request(1, when="2026-05-03"), make_request(2), make_request(None)],
    )
    upserts.merge_requests(store, incoming_df)
    files = list_data_files(store.root)
    upserts.merge_requests(store, incoming_df)
    assert unchanged_files < files == list_data_files(store.root)
    assert_same_rows(
        store.read(upserts.LATEST_REQUESTS).select(
            "request_id", "requested_at", "origin"
        ),
        [
            (1, parse_ts("2026-05-03"), "incoming"),
            (2, parse_ts("2026-05-02"), "stored"),
        ],
    )


def test_merge_weekly_weights_ignores_repeated_and_older_runs(spark, store):
    latest_df = make_df(spark, HISTORY, [weight("A", "2026-05-08", 0.5)])
    upserts.merge_weekly_weights(store, latest_df)
    files = list_data_files(store.root)
    upserts.merge_weekly_weights(store, latest_df)
    upserts.merge_weekly_weights(
        store, make_df(spark, HISTORY, [weight("A", "2026-05-01")])
    )
    assert list_data_files(store.root) == files


def test_upsert_stands_quarantines_invalid_rows_and_is_idempotent(spark, store):
    store.replace(STANDS, make_df(spark, STANDS, [stand("A", 1.0, 1.0), stand("B")]))
    rows = [
        stand("A"),
        stand("a"),
        stand("B"),
        stand("B"),
        stand(None),
        stand("C", name="n" * 256),
    ]
    incoming_df = make_df(spark, STANDS, rows)
    result_df = upserts.upsert_stands(store, incoming_df)
    assert_same_rows(
        result_df.select("id", "action"),
        [("A", "updated"), ("a", "inserted"), ("B", "unchanged")],
    )
    assert set(
        collect_rows(upserts.upsert_stands(store, incoming_df).select("action"))
    ) == {("unchanged",)}
    assert_same_rows(store.read(STANDS), result_df.drop("action"))
    assert_same_rows(
        store.read(upserts.REJECTED_STANDS).select("id", "reason"),
        [
            ("B", "repeated_id"),
            ("B", "repeated_id"),
            (None, "null_id"),
            ("C", "name_too_long"),
        ],
    )
