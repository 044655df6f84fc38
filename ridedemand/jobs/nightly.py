"""The nightly pipeline as one Spark application: load, count demand, train, store and publish."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.config import DEFAULT_MODEL, LOCAL_ZONE, LOOKBACK_HOURS, ModelSettings
from ridedemand.functions.clock import as_utc, timestamp_literal
from ridedemand.jobs.demand import replace_demand
from ridedemand.jobs.ingest import load_exports
from ridedemand.jobs.weights import run_id, read_run_snapshot, train_and_store_weights
from ridedemand.operators.filters import during
from ridedemand.plans.stand_imports import find_key_violations
from ridedemand.runtime import run_concurrently, create_small_df
from ridedemand.schemas import (
    BIGINT,
    DEMAND,
    DISPATCHES,
    EXPORT_TABLES,
    HISTORY,
    REQUESTS,
    SNAPSHOT,
    STANDS,
    STRING,
    TIMESTAMP,
    Table,
)
from ridedemand.sources.http import TransferError
from ridedemand.sources.receiver import (
    EmptyPayloadError,
    Receiver,
    classify_failure,
    publish_weights,
)
from ridedemand.sources.store import Store

# Stages in execution order, each mapped to the table that reflects its result.
STAGES = {
    "load_requests": REQUESTS,
    "load_dispatches": DISPATCHES,
    "demand": DEMAND,
    "weights": HISTORY,
    "publish": SNAPSHOT,
}

RUN_LOG = Table(
    "run_log",
    {
        "as_of": TIMESTAMP,
        "stage": STRING,
        "outcome": STRING,
        "row_count": BIGINT,
        "failed_exports": BIGINT,
        "cause": STRING,
    },
    day_column="as_of",
)


class StageResult(NamedTuple):
    """``outcome`` is 'done', 'skipped', 'failed' or 'not_run'. The last two have a ``cause``:
    'failed_export', 'overtaken', 'nothing_to_publish', or the type of delivery failure.
    """

    outcome: str
    row_count: int = 0
    failed_exports: int | None = None
    cause: str | None = None


def run_nightly_pipeline(
    store: Store,
    exports: DataFrame,
    receiver: Receiver,
    as_of: datetime,
    tz: str = LOCAL_ZONE,
    lookback_hours: float = LOOKBACK_HOURS,
    settings: ModelSettings = DEFAULT_MODEL,
    source_tz: str = "UTC",
) -> DataFrame:
    """Process the exports fetched in the 24 hours from ``as_of`` and return one row per stage.

    The two loads run concurrently and parse timestamps without an offset in ``source_tz``.
    If an export fails, the valid ones are still loaded, but nothing is computed or published from
    incomplete data. A run with no demand keeps the existing weights and republishes them.

    Progress is tracked in the store's run log. Rerunning with the same ``as_of`` skips completed
    stages and resumes from the interrupted or failed one. Once a later run has computed demand,
    an earlier run is 'overtaken' and only loads data, so it cannot overwrite newer weights.
    A run is successful if no stage has a ``cause``.
    """
    as_of = as_utc(as_of)
    store.create()
    if violation := find_key_violations(store.read(STANDS)).first():
        raise ValueError(
            f"stand ids must be unique and not null, but {violation.id!r} is not"
        )

    run_exports_df = during(exports, "fetched_at", as_of, as_of + timedelta(days=1))
    run_state = _RunState(store, as_of)

    def run_load(kind: str) -> StageResult:
        return run_state.run(
            f"load_{kind}",
            partial(_run_load_stage, store, run_exports_df, kind, source_tz),
        )

    results = run_concurrently(store.spark, run_load, EXPORT_TABLES)
    blocking_causes = [result.cause for result in results] + [
        "overtaken"
    ] * run_state.is_overtaken
    if cause := next(filter(None, blocking_causes), None):
        not_run_result = StageResult("not_run", cause=cause)
        results += [
            run_state.finished(stage) or not_run_result
            for stage in list(STAGES)[len(results) :]
        ]
    else:
        results += [
            run_state.run(
                "demand", lambda _: _run_demand_stage(store, as_of, lookback_hours, tz)
            ),
            run_state.run(
                "weights", lambda _: _run_weights_stage(store, as_of, settings)
            ),
            run_state.run("publish", lambda _: _run_publish_stage(store, receiver)),
        ]
    rows = [
        (as_of, stage, *result) for stage, result in zip(STAGES, results, strict=True)
    ]
    return create_small_df(store.spark, rows, RUN_LOG.schema)


class _RunState:
    """State of one nightly run, collected from the run log, which has only a few rows per run."""

    def __init__(self, store: Store, as_of: datetime) -> None:
        self._store, self._as_of = store, as_of
        run_log_df = during(store.read(RUN_LOG), "as_of", as_of)
        entries = run_log_df.withColumn(
            "is_later", F.col("as_of") > timestamp_literal(as_of)
        ).collect()
        self._entries = [entry for entry in entries if not entry.is_later]
        self.is_overtaken = any(
            entry.is_later and entry.stage == "demand" for entry in entries
        )

    def finished(self, stage: str) -> StageResult | None:
        for entry in self._entries:
            if entry.stage == stage and entry.outcome != "failed":
                return StageResult(entry.outcome, entry.row_count, entry.failed_exports)
        return None

    def run(self, stage: str, stage_fn: Callable[[str], StageResult]) -> StageResult:
        """Return the logged result if the stage has completed; otherwise run and log it.

        ``stage_fn`` receives a load id. An attempt interrupted before it was logged is retried
        with the same id, which overwrites any partial output.
        """
        if logged_result := self.finished(stage):
            return logged_result
        attempt = 1 + sum(entry.stage == stage for entry in self._entries)
        load_id = f"{run_id(self._as_of)}-{stage}-{attempt}"
        result = stage_fn(load_id)
        entry_df = create_small_df(
            self._store.spark, [(self._as_of, stage, *result)], RUN_LOG.schema
        )
        self._store.append(RUN_LOG, entry_df, load_id)
        return result


def _run_load_stage(
    store: Store, exports: DataFrame, kind: str, source_tz: str, load_id: str
) -> StageResult:
    report = load_exports(store, exports, kind, load_id, source_tz)
    if report.failed_exports:
        return StageResult(
            "failed", report.records, report.failed_exports, "failed_export"
        )
    return StageResult("done" if report.records else "skipped", report.records, 0)


def _run_demand_stage(
    store: Store, as_of: datetime, lookback_hours: float, tz: str
) -> StageResult:
    return StageResult(
        "done", replace_demand(store, store.rides(tz), as_of, lookback_hours).count()
    )


def _run_weights_stage(
    store: Store, as_of: datetime, settings: ModelSettings
) -> StageResult:
    demand_df = store.read(DEMAND)
    cell_count = demand_df.count()
    if cell_count == 0:
        return StageResult("skipped")
    previous_attempt_df = read_run_snapshot(store, as_of)
    if previous_attempt_df.count() == cell_count:
        store.replace(SNAPSHOT, previous_attempt_df)
    else:
        train_and_store_weights(store, demand_df, store.read(STANDS), as_of, settings)
    return StageResult("done", cell_count)


def _run_publish_stage(store: Store, receiver: Receiver) -> StageResult:
    try:
        return StageResult(
            "done", publish_weights(store.read(SNAPSHOT), receiver).row_count
        )
    except EmptyPayloadError:
        return StageResult("failed", cause="nothing_to_publish")
    except TransferError as exc:
        return StageResult("failed", cause=classify_failure(exc))
