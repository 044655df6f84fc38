"""End-to-end nightly runs on a copy of the tables: normal, failed export, no demand and restart."""

from contextlib import suppress
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ridedemand.config import DEFAULT_MODEL, LOCAL_ZONE, ModelSettings
from ridedemand.jobs.nightly import STAGES, run_nightly_pipeline
from ridedemand.operators.metrics import stage_counts
from ridedemand.queries.inputs import (
    AS_OF,
    EXPORT_RESPONSES,
    read_table,
    create_seeded_store,
)
from ridedemand.queries.publishing import create_stub_receiver
from ridedemand.runtime import checkpoint_df
from ridedemand.schemas import (
    CORE_TABLES,
    DISPATCHES,
    HISTORY,
    REQUESTS,
    SNAPSHOT,
    STANDS,
    Table,
)
from ridedemand.sources.store import Store

NIGHT_OF_FAILED_EXPORT = datetime(2026, 5, 20, 17, tzinfo=UTC)
NIGHT_WITHOUT_RIDES = datetime(2026, 6, 30, 17, tzinfo=UTC)


class PlannedStop(Exception):
    """Injected failure that interrupts a run to exercise recovery."""


def nightly_run(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    tz: str = LOCAL_ZONE,
    settings: ModelSettings = DEFAULT_MODEL,
) -> DataFrame:
    """Load the night's exports, count demand, train, store and publish. Return a row per stage."""
    report = _run_pipeline(
        _create_initial_store(spark, folder), folder, as_of, settings, tz
    )
    return report.select("stage", "outcome", "row_count")


def nightly_run_failed_export(
    spark: SparkSession,
    folder: str,
    as_of: datetime = NIGHT_OF_FAILED_EXPORT,
    settings: ModelSettings = DEFAULT_MODEL,
) -> DataFrame:
    """Run the pipeline with a failed download. Return each stage's failures and table row count."""
    store = _create_initial_store(spark, folder)
    return _with_row_counts(store, _run_pipeline(store, folder, as_of, settings)).drop(
        "as_of", "cause"
    )


def nightly_run_without_demand(
    spark: SparkSession, folder: str, settings: ModelSettings = DEFAULT_MODEL
) -> DataFrame:
    """Run the pipeline normally and then with no rides, which republishes the previous snapshot."""
    store = _create_initial_store(spark, folder)
    normal_report = _with_row_counts(
        store, _run_pipeline(store, folder, AS_OF, settings)
    )
    no_demand_report = _with_row_counts(
        store, _run_pipeline(store, folder, NIGHT_WITHOUT_RIDES, settings)
    )
    return normal_report.union(no_demand_report).select(
        "as_of", "stage", "outcome", "row_count", "table_rows"
    )


def nightly_run_restart(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    settings: ModelSettings = DEFAULT_MODEL,
) -> DataFrame:
    """Interrupt a run twice, resume it, and return each table's row count and latest timestamp.

    Failures are injected at the two riskiest points: after a load's rows are written but before
    the load is logged, and after the new run is written to the history but not the snapshot.
    """
    store = _create_initial_store(spark, folder)
    for tables in ((REQUESTS, DISPATCHES), (HISTORY,)):
        with suppress(PlannedStop):
            _run_pipeline(
                with_stop_after_write(store, *tables), folder, as_of, settings
            )
    _run_pipeline(store, folder, as_of, settings)

    def summarise_table(table: Table) -> DataFrame:
        timestamp_expr = (
            "updated_at" if table is SNAPSHOT else table.day_column or "timestamp(NULL)"
        )
        return store.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"max({timestamp_expr}) AS newest_at",
        )

    return reduce(DataFrame.union, map(summarise_table, CORE_TABLES))


def with_stop_after_write(store: Store, *tables: Table) -> Store:
    """Return a store on the same root that raises :class:`PlannedStop` after a ``tables`` write."""

    def inject_failure(written_table: Table) -> None:
        if written_table in tables:
            raise PlannedStop(f"stopped after writing {written_table.name}")

    return Store(store.spark, store.root, after_write=inject_failure)


def _create_initial_store(spark: SparkSession, folder: str) -> Store:
    return create_seeded_store(
        spark, folder, REQUESTS, DISPATCHES, STANDS, HISTORY, SNAPSHOT
    )


def _run_pipeline(
    store: Store,
    folder: str,
    as_of: datetime,
    settings: ModelSettings,
    tz: str = LOCAL_ZONE,
) -> DataFrame:
    exports = read_table(store.spark, folder, EXPORT_RESPONSES)
    return run_nightly_pipeline(
        store, exports, create_stub_receiver(store.spark), as_of, tz, settings=settings
    )


def _with_row_counts(store: Store, report: DataFrame) -> DataFrame:
    """Add each stage's current table row count, checkpointed so later runs cannot change it."""
    row_counts = stage_counts(
        {stage: store.read(table) for stage, table in STAGES.items()}
    )
    return checkpoint_df(report.join(row_counts, "stage"))
