"""Balanced sharding using longest-processing-time (LPT) scheduling (Graham, 1969).

Groups of rows that must be co-located are assigned, largest first, to the least-loaded shard in a
min-heap. Groups of equal size are interchangeable, so the scheduler needs only a size histogram,
which has at most sqrt(2 x total size) rows. Groups are then joined to the schedule in parallel.
The resulting loads are identical to those from scheduling the groups one at a time.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ridedemand.llm.documents import PassthroughColumns, digest
from ridedemand.llm.ranks import add_group_row_number
from ridedemand.llm.staging import materialize

NUM_SHARDS = 16

# Starting at rank ``first``, groups of the same size are assigned round-robin to the listed shards.
_ROUND_ROBIN_TYPE = pa.struct({"first": pa.int64(), "shards": pa.list_(pa.int32())})
_SCHEDULE_SCHEMA = pa.schema({"load": pa.int64(), "turns": pa.list_(_ROUND_ROBIN_TYPE)})


def assign_shards(
    df: DataFrame,
    group_key: Column,
    size: Column,
    shards: int = NUM_SHARDS,
    id_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive zero-based ``slot`` within it.

    Rows with the same ``group_key``, which can be any length, share a shard; a null key is treated
    as an empty string. A ``size`` that is null or below 1 is treated as 1. Load ties go to the
    lowest shard id, and groups of equal size are assigned in hash order. Slots are ordered by a
    hash of ``id_cols``, which may contain nulls, and duplicate rows each get their own slot. Other
    columns are preserved, but an existing ``shard`` or ``slot`` is overwritten. ``df`` is read
    three times.
    """
    if shards < 1:
        raise ValueError(f"there must be at least one shard, not {shards}")
    passthrough = PassthroughColumns(df)
    items = passthrough.beside(
        digest(F.coalesce(group_key.cast("string"), F.lit(""))).alias("group"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
        F.xxhash64(*id_cols).alias("identity"),
    )
    groups = materialize(
        items.groupBy("group").agg(F.sum("size").alias("load")), "shard-groups"
    )
    schedule = (
        groups.groupBy("load")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("load"))
        .mapInArrow(
            partial(_build_schedule, shards=shards), from_arrow_schema(_SCHEDULE_SCHEMA)
        )
    )
    assignments = (
        add_group_row_number(groups, "load", ["group"], "rank")
        .join(materialize(schedule, "shard-schedule"), "load")
        .withColumn(
            "turn", F.expr("element_at(filter(turns, turn -> turn.first <= rank), -1)")
        )
        .selectExpr(
            "group",
            "turn.shards[int((rank - turn.first) % size(turn.shards))] AS shard",
        )
    )
    sharded = items.join(materialize(assignments, "shard-places"), "group")
    numbered = add_group_row_number(sharded, "shard", ["identity", "group"], "slot")
    return passthrough.restore(numbered, shard=F.col("shard"), slot=F.col("slot"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write Parquet to a new ``path``, partitioned by shard and sorted by slot across files."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _build_schedule(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    heap = [(0, shard) for shard in range(shards)]
    for batch in batches:
        sizes, counts = batch["load"].to_pylist(), batch["count"].to_pylist()
        assignments = [
            list(_assign_round_robin(heap, size, count))
            for size, count in zip(sizes, counts)
        ]
        yield pa.record_batch({"load": sizes, "turns": assignments}, _SCHEDULE_SCHEMA)


def _assign_round_robin(
    heap: list[tuple[int, int]], size: int, num_groups: int
) -> Iterator[tuple[int, list[int]]]:
    """Assign ``num_groups`` groups of equal ``size`` to a (load, shard) heap, many rounds at once.

    Shards whose load is within ``size`` of the minimum keep the same order in every round, until
    their load catches up with the next shard in the heap.
    """
    num_assigned = 0
    while num_assigned < num_groups:
        active_shards = [heappop(heap)]
        threshold = (active_shards[0][0] + size, active_shards[0][1])
        while (
            heap
            and heap[0] < threshold
            and num_assigned + len(active_shards) < num_groups
        ):
            active_shards.append(heappop(heap))
        batch_size = num_groups - num_assigned
        if heap:
            (last_load, last_shard), (next_load, next_shard) = (
                active_shards[-1],
                heap[0],
            )
            num_rounds = (next_load - last_load - (last_shard > next_shard)) // size + 1
            batch_size = min(batch_size, num_rounds * len(active_shards))
        yield num_assigned, [shard for _, shard in active_shards]
        for i, (load, shard) in enumerate(active_shards):
            heappush(
                heap,
                (load + size * len(range(i, batch_size, len(active_shards))), shard),
            )
        num_assigned += batch_size
