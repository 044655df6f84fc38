"""Upsert into keyed tables, rewriting only the partitions that contain changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.functions.clock import utc_date
from ridedemand.operators.filters import filter_partitions
from ridedemand.operators.ranking import latest_per_key
from ridedemand.plans.stand_imports import validate_imports, apply_stand_upserts
from ridedemand.plans.weights import history_to_snapshot
from ridedemand.runtime import checkpoint_df, stage_as_parquet
from ridedemand.schemas import (
    CELL_KEY,
    DATE,
    EVENT_DATE,
    REQUESTS,
    SNAPSHOT,
    STANDS,
    STRING,
    Table,
)
from ridedemand.sources.store import Store, collect_distinct_values

LATEST_REQUESTS = Table(
    "latest_requests",
    {**REQUESTS.types, "origin": STRING, EVENT_DATE: DATE},
    partition_column=EVENT_DATE,
)
WEEKLY_WEIGHTS = Table("weekly_weights", SNAPSHOT.types, partition_column="day_of_week")
REJECTED_STANDS = Table("rejected_stands", {**STANDS.types, "reason": STRING})


def merge_latest(
    store: Store,
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> None:
    """Upsert ``df``, keeping the row with the greatest ``order_by`` values for each key.

    Ties keep the existing row, so merging identical or older rows writes nothing. An updated row
    may belong to a different partition than the row it replaces.
    """
    keys = list(keys)
    partition_col = table.partition_column
    incoming_df = latest_per_key(df.selectExpr(*table.columns), keys, order_by)
    if not store.has(table):
        store.replace_partitions(table, incoming_df)
        return

    incoming_df = stage_as_parquet(incoming_df, "incoming")
    existing_df = store.read(table)
    upserts_df = checkpoint_df(
        _select_rows_to_upsert(incoming_df, existing_df, keys, partition_col, order_by)
    )
    upsert_partitions = set(collect_distinct_values(upserts_df, partition_col))
    if not upsert_partitions:
        return
    delete_only_partitions = (
        set(collect_distinct_values(upserts_df, "rival_partition")) - upsert_partitions
    )
    unchanged_df = filter_partitions(
        existing_df, partition_col, upsert_partitions | delete_only_partitions
    ).join(upserts_df, keys, "left_anti")
    non_empty_partitions = collect_distinct_values(
        filter_partitions(unchanged_df, partition_col, delete_only_partitions),
        partition_col,
    )
    merged_df = unchanged_df.unionByName(upserts_df.drop("rival_partition"))
    store.replace_partitions(
        table, merged_df, emptied=delete_only_partitions - set(non_empty_partitions)
    )


def merge_requests(
    store: Store, requests_df: DataFrame, origin: str = "incoming"
) -> None:
    """Upsert typed request rows, keeping one row per ``request_id``.

    Keeps the row with the latest ``updated_at``. Ties prefer an ``origin`` of 'incoming', then the
    greater column values. This is a total order, so the result is independent of arrival order.
    """
    incoming_df = requests_df.filter("request_id IS NOT NULL").withColumns(
        {"origin": F.lit(origin), EVENT_DATE: utc_date("requested_at")}
    )
    order_by = ["unix_micros(updated_at)", "origin = 'incoming'", *REQUESTS.columns]
    merge_latest(store, LATEST_REQUESTS, incoming_df, ["request_id"], order_by)


def merge_weekly_weights(store: Store, history_df: DataFrame) -> None:
    """Upsert run history into the weekly weights table, keeping the latest weight per cell."""
    merge_latest(
        store, WEEKLY_WEIGHTS, history_to_snapshot(history_df), CELL_KEY, ["updated_at"]
    )


def upsert_stands(store: Store, imports_df: DataFrame) -> DataFrame:
    """Upsert imported stands and return all stands with the ``action`` taken on each.

    Overwrites the rejected stands table with this import's rejected rows and their reasons.
    """
    merged_df = checkpoint_df(apply_stand_upserts(store.read(STANDS), imports_df))
    store.replace(
        REJECTED_STANDS, validate_imports(imports_df).filter("reason IS NOT NULL")
    )
    if not merged_df.filter("action <> 'unchanged'").isEmpty():
        store.replace(STANDS, merged_df)
    return merged_df


def _select_rows_to_upsert(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    keys: list[str],
    partition_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Return new or higher-ranked incoming rows; ``rival_partition`` locates the replaced row."""
    # Scan only the key columns first to prune partitions before comparing full rows.
    matched_partitions = collect_distinct_values(
        existing_df.join(incoming_df, keys, "left_semi"), partition_col
    )
    sort_key = f"struct({', '.join(order_by)})"
    matched_df = (
        filter_partitions(existing_df, partition_col, matched_partitions)
        .join(incoming_df, keys, "left_semi")
        .selectExpr(
            *keys, f"{sort_key} AS rival", f"{partition_col} AS rival_partition"
        )
    )
    joined_df = incoming_df.join(matched_df, keys, "left")
    return joined_df.filter(f"rival IS NULL OR {sort_key} > rival").drop("rival")
