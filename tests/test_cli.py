"""Tests for the CLI and the shared working directory used by all jobs."""

from datetime import datetime
from types import SimpleNamespace
from zoneinfo import ZoneInfo

import pytest

from ridedemand import cli
from ridedemand.queries.tables import STAND_KEY_VIOLATIONS_SQL
from ridedemand.runtime import new_scratch_path, get_shared_folder
from ridedemand.schemas import SNAPSHOT, STANDS
from tests.build import parse_ts, make_df, weight
from tests.compare import assert_matches_sql


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)


def test_query_command_writes_result(spark, folder, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(["query", "stand_key_violations", folder, "--output", output_path])
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path), folder, STAND_KEY_VIOLATIONS_SQL
    )


def test_exit_code_reflects_nightly_run_status(spark, store, folder, tmp_path, capsys):
    assert cli.main(["import-stands", store.root, f"{folder}/taxi_stands.parquet"]) == 0
    assert_matches_sql(store.read(STANDS), folder, "FROM taxi_stands")

    nightly_args = [
        "night",
        store.root,
        "--receiver-folder",
        str(tmp_path / "inbox"),
        "--as-of",
        "2026-05-30T02:00+09:00",
    ]
    assert cli.main(nightly_args) == 1
    store.replace(SNAPSHOT, make_df(spark, SNAPSHOT, [weight("A", "2026-05-01")]))
    assert cli.main(nightly_args) == 0
    assert cli.main([*nightly_args[:-1], "2026-05-29T02:00+09:00"]) == 1
    assert "overtaken" in capsys.readouterr().out
    assert len(list((tmp_path / "inbox").iterdir())) == 1


@pytest.mark.parametrize(
    ("hour", "night"), [(1, "2026-05-29"), (2, "2026-05-30"), (23, "2026-05-30")]
)
def test_current_service_day_starts_at_most_recent_2am(hour, night):
    now = datetime(2026, 5, 30, hour, 30, tzinfo=ZoneInfo("Asia/Seoul"))
    assert cli.current_service_day_start(now) == parse_ts(f"{night} 02:00+09:00")


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
