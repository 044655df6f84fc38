"""Pack chunks into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Each sequence is filled greedily with the longest chunks that fit. Its shortest chunk is then
replaced with two unpacked chunks if that leaves less unused capacity. Chunks of equal length are
interchangeable, so the whole corpus is planned from its length histogram, whose size is bounded by
the sequence length. Chunks are then joined to the plan to get their positions in parallel.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.llm.documents import PassthroughColumns
from ridedemand.llm.ranks import add_group_row_number
from ridedemand.llm.staging import materialize
from ridedemand.llm.tokens import SEQUENCE_LENGTH
from ridedemand.operators.skew import broadcast_if_small
from ridedemand.runtime import create_small_df

# Each row maps a rank range of equal-length chunks to consecutive sequences, per_sequence in each.
_PLACEMENT_SCHEMA = (
    "place_length long, first_rank long, end_rank long, per_sequence long,"
    " first_sequence long, first_offset long"
)


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    id_cols: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in it, both zero-based with no gaps.

    Raises ValueError if a ``length`` is null or outside 1 to ``capacity``. Chunks of equal length
    are ordered by a hash of ``id_cols``, which may contain nulls, and duplicate rows each get their
    own position. Other columns are preserved, but an existing ``sequence_id`` or ``offset`` is
    overwritten. Empty input gives no rows.
    """
    passthrough = PassthroughColumns(chunks)
    items = passthrough.beside(
        F.col("length").cast("long"), F.xxhash64(*id_cols).alias("identity")
    )
    items = materialize(items, "pieces")
    placements = list(_plan_placements(_length_histogram(items, capacity)))
    placements_df = broadcast_if_small(
        create_small_df(chunks.sparkSession, placements, _PLACEMENT_SCHEMA),
        len(placements),
    )
    assigned = add_group_row_number(items, "length", ["identity"], "rank").join(
        placements_df,
        F.expr("length = place_length AND rank >= first_rank AND rank < end_rank"),
    )
    # Assign consecutive ranks to different sequences to keep duplicate chunks apart.
    num_sequences_sql = "((end_rank - first_rank) div per_sequence)"
    return passthrough.restore(
        assigned,
        sequence_id=F.expr(
            f"first_sequence + (rank - first_rank) % {num_sequences_sql}"
        ),
        offset=F.expr(
            f"first_offset + (rank - first_rank) div {num_sequences_sql} * length"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with binary ``ids``, chunk ``doc_ids`` and ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    sequences = packed.groupBy("sequence_id").agg(chunks)
    return sequences.withColumn("ids", token_ids).selectExpr(
        "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def best_two_fit(histogram: np.ndarray) -> Iterator[tuple[list[int], int]]:
    """Yield each packing pattern as (chunk lengths in descending order, number of sequences).

    ``histogram[n]`` is the number of chunks of length n, for n up to the capacity.
    """
    remaining = histogram.copy()
    while remaining.any():
        available = remaining.copy()
        lengths, free_space = _fill_greedily(available)
        if free_space and len(lengths) > 1:
            pair = _best_fit_pair(available, lengths[-1] + free_space)
            if sum(pair) > lengths[-1]:
                np.subtract.at(available, pair, 1)
                lengths = sorted([*lengths[:-1], *pair], reverse=True)
        # The same pattern repeats as long as enough chunks of every length it involves remain.
        used_lengths, used_counts = np.unique(lengths, return_counts=True)
        repeats = int((available[used_lengths] // used_counts).min()) + 1
        remaining[used_lengths] -= repeats * used_counts
        yield lengths, repeats


def _fill_greedily(available: np.ndarray) -> tuple[list[int], int]:
    """Remove the longest chunks that fit from ``available``; return (lengths, unused capacity)."""
    lengths, free_space = [], len(available) - 1
    while len(candidate_lengths := np.flatnonzero(available[: free_space + 1])):
        longest = int(candidate_lengths[-1])
        count = min(int(available[longest]), free_space // longest)
        lengths += [longest] * count
        available[longest] -= count
        free_space -= longest * count
    return lengths, free_space


def _best_fit_pair(available: np.ndarray, capacity: int) -> list[int]:
    """Return the two chunk lengths with the largest sum up to ``capacity``, or [] if no pair fits.

    Ties go to the pair whose lengths differ the most.
    """
    lengths = np.flatnonzero(available[:capacity])
    longer_idx = np.arange(len(lengths))[::-1]
    max_fit_idx = np.searchsorted(lengths, capacity - lengths[longer_idx], "right") - 1
    shorter_idx = np.minimum(
        max_fit_idx, longer_idx - (available[lengths[longer_idx]] < 2)
    )
    sums = np.where(shorter_idx >= 0, lengths[longer_idx] + lengths[shorter_idx], 0)
    if not sums.any():
        return []
    return [
        int(lengths[indices[sums.argmax()]]) for indices in (longer_idx, shorter_idx)
    ]


def _length_histogram(chunks: DataFrame, capacity: int) -> np.ndarray:
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in chunks.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _plan_placements(histogram: np.ndarray) -> Iterator[tuple[int, ...]]:
    next_rank, sequence_id = [0] * len(histogram), 0
    for lengths, repeats in best_two_fit(histogram):
        offset = 0
        for length, group in groupby(lengths):
            count = len(list(group))
            first_rank = next_rank[length]
            next_rank[length] += count * repeats
            yield length, first_rank, next_rank[length], count, sequence_id, offset
            offset += count * length
        sequence_id += repeats
