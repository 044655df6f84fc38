"""Maintain the weight snapshot from a stream of history rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.functions.clock import utc_date
from ridedemand.operators.filters import filter_date_range
from ridedemand.plans.weights import snapshot_to_history, get_latest_run
from ridedemand.schemas import HISTORY, SNAPSHOT, Table
from ridedemand.sources.store import Store
from ridedemand.streaming.runner import StreamConfig

# The latest run in each micro-batch. A run can span batches, so its rows are accumulated here.
RUN_PARTS = Table("snapshot_run_parts", HISTORY.types, day_column="created_at")


def keep_weight_snapshot(store: Store, history: DataFrame, run: StreamConfig) -> None:
    """After each batch, overwrite the snapshot with all rows received so far for the latest run."""

    def process_batch(batch: DataFrame, load_id: str) -> None:
        latest_day = batch.agg(utc_date(F.max("created_at"))).first()[0]
        if latest_day is None:
            return
        store.append(RUN_PARTS, snapshot_to_history(get_latest_run(batch)), load_id)
        candidates = filter_date_range(store.read(RUN_PARTS), first=latest_day)
        store.replace(SNAPSHOT, get_latest_run(candidates))

    run.write(history, process_batch)
