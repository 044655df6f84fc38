"""Exactly-once streaming ingestion of exports and dispatches."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.functions.rows import fingerprint
from ridedemand.jobs.ingest import EXPORT_LOGS, load_exports
from ridedemand.runtime import checkpoint_df, run_concurrently
from ridedemand.schemas import (
    DISPATCHES,
    EXPORT_TABLES,
    LOAD_ID,
    STRING,
    TIMESTAMP,
    Table,
)
from ridedemand.sources.landing import list_empty_files, read_landing_stream
from ridedemand.sources.store import Store
from ridedemand.streaming.combine import deduplicate_locally
from ridedemand.streaming.runner import StreamConfig

# Logs landed files outside any known kind= directory, which belong in neither export log.
MISPLACED_LOG = Table(
    "misplaced_export_log",
    {"path": STRING, "fetched_at": TIMESTAMP, "verdict": STRING},
    day_column="fetched_at",
)


def ingest_exports(store: Store, exports: DataFrame, run: StreamConfig) -> None:
    """Load a stream of exports using the same tables and rules as the nightly run.

    The export logs record failed exports and prevent either job from loading an export twice.
    """
    run.write(exports, partial(_load_all_export_kinds, store))


def ingest_new_exports(store: Store, landing: str, run: StreamConfig) -> None:
    """Load the export files that have landed since the last run.

    Each file gets one verdict, keyed by path, in the export log for its kind or in the misplaced
    file log. A bad file does not block the others.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        empty_files = list_empty_files(store.spark, landing)
        for log_table in (*EXPORT_LOGS.values(), MISPLACED_LOG):
            already_logged = store.read(log_table).filter(
                (F.col(LOAD_ID) != load_id) & (F.col("verdict") != "ok")
            )
            empty_files = empty_files.join(already_logged, "path", "left_anti")
        exports = checkpoint_df(empty_files.unionByName(batch_df))
        misplaced = exports.filter(~F.col("kind").isin(*EXPORT_TABLES))
        if not misplaced.isEmpty():
            log_entries = misplaced.withColumn("verdict", F.lit("misplaced"))
            store.append(MISPLACED_LOG, log_entries, load_id)
        _load_all_export_kinds(store, exports, load_id)

    run.write(read_landing_stream(store.spark, landing), process_batch)


def store_distinct_dispatches(
    store: Store, dispatches: DataFrame, run: StreamConfig
) -> None:
    """Append the first occurrence of each dispatch row, dropping duplicates however late.

    Reloads can arrive arbitrarily late, so there is no watermark and the state store retains
    every row's fingerprint.
    """
    fingerprinted = dispatches.withColumn("fingerprint", fingerprint(DISPATCHES))
    deduplicated = deduplicate_locally(fingerprinted, "fingerprint").dropDuplicates(
        ["fingerprint"]
    )
    run.write(deduplicated, partial(store.append, DISPATCHES), large_state=True)


def _load_all_export_kinds(store: Store, exports: DataFrame, load_id: str) -> None:
    run_concurrently(
        store.spark,
        partial(load_exports, store, exports, load_id=load_id),
        EXPORT_TABLES,
    )
