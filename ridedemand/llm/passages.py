"""Split texts into passages so that identical windows can be grouped without enumerating them.

A window is a fixed-length substring. Its anchor (minimizer) is a shorter substring determined only
by the window's content: the one whose leading bytes have the smallest hash, with ties going to the
leftmost. Identical windows therefore have the same anchor at the same offset. A passage is a run
of consecutive windows that share an anchor.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ridedemand.llm.arrays import to_bytes_and_offsets, split_batch_by_bytes, runs
from ridedemand.llm.documents import digest
from ridedemand.llm.staging import materialize
from ridedemand.operators.skew import allow_skew_split

_SOURCE_COLUMNS = ["document", "start"]
_BATCH_BYTES = 4 << 20
# The hash and position are packed into 32 bits so that a single minimum finds both.
_POSITION_BITS = 14
MAX_WINDOW = 1 << (_POSITION_BITS - 1)


def find_candidate_passages(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return passages whose anchor occurs more than once; only these can hold a duplicate window.

    Both ``texts`` and the result have a binary ``text``, located by ``document`` and ``start``.
    Each passage also has a ``size``, a ``digest``, an ``anchor`` hash and the anchor offset
    ``anchor_at``, which is null if the passage is periodic and has several anchor positions.

    Passages overlap, so only their positions are extracted first and the bytes are joined in later.
    """
    schema = texts.select(_SOURCE_COLUMNS).schema.add("anchor", "long")
    for name in ("first", "size", "anchor_at"):
        schema.add(name, "integer")
    extract = partial(_extract_passages, window=window, anchor_bytes=anchor_bytes)
    spans = materialize(
        texts.filter(F.length("text") >= window).mapInArrow(extract, schema), "anchors"
    )

    occurrence_count = F.expr("sum(if(anchor_at IS NULL, 2, 1)) AS sightings")
    repeated_anchors = (
        spans.groupBy("anchor").agg(occurrence_count).filter("sightings > 1")
    )
    candidate_spans = (
        spans.join(allow_skew_split(repeated_anchors), "anchor", "left_semi")
        .repartition(*_SOURCE_COLUMNS)
        .groupBy(_SOURCE_COLUMNS)
        .agg(
            F.collect_set(F.struct("first", "size", "anchor", "anchor_at")).alias(
                "wanted"
            )
        )
    )
    passages = texts.join(
        allow_skew_split(candidate_spans), _SOURCE_COLUMNS
    ).selectExpr(
        "document",
        """inline(transform(sort_array(wanted), it -> struct(
            start + it.first AS start, it.size, it.anchor, it.anchor_at,
            substring(text, it.first + 1, it.size) AS text
        )))""",
    )
    return materialize(passages.withColumn("digest", digest(F.col("text"))), "passages")


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for texts in (
        part
        for batch in batches
        for part in split_batch_by_bytes(batch, "text", _BATCH_BYTES)
    ):
        data, offsets = to_bytes_and_offsets(texts["text"])
        change_points, positions = _find_anchor_positions(data, window, anchor_bytes)

        # Also split runs where a window would extend past the end of a text.
        boundaries = np.sort(
            np.concatenate([change_points, offsets, offsets[1:] - window + 1])
        )
        starts, ends = boundaries[:-1], boundaries[1:]
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        is_valid = (starts < ends) & (starts + window <= offsets[text_idx + 1])
        starts, ends, text_idx = starts[is_valid], ends[is_valid], text_idx[is_valid]
        positions = positions[np.searchsorted(change_points, starts, "right") - 1]
        view = memoryview(data)
        hashes = (
            xxh64_intdigest(view[pos : pos + anchor_bytes])
            for pos in positions.tolist()
        )
        anchors = np.fromiter(hashes, np.uint64).view(np.int64)

        # Periodic text repeats the same anchor. Merge those runs, up to a bounded length.
        should_merge = (
            (np.diff(anchors) == 0)
            & (np.diff(text_idx) == 0)
            & (np.diff(starts // window) == 0)
        )
        first_run, end_run = runs(np.concatenate([[0], np.cumsum(~should_merge)]))
        starts, ends, text_idx = (
            starts[first_run],
            ends[end_run - 1],
            text_idx[first_run],
        )
        yield pa.record_batch(
            {
                **{name: texts[name].take(text_idx) for name in _SOURCE_COLUMNS},
                "anchor": anchors[first_run],
                "first": pa.array(starts - offsets[text_idx], pa.int32()),
                "size": pa.array(ends - starts + window - 1, pa.int32()),
                "anchor_at": pa.array(
                    positions[first_run] - starts,
                    pa.int32(),
                    mask=end_run - first_run > 1,
                ),
            }
        )


def _find_anchor_positions(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the window offsets in ``data`` where the anchor moves, and its new position at each.

    The data is processed in blocks small enough to fit in the CPU cache.
    """
    ngrams_per_window = window - anchor_bytes + 1
    block_size = 1 << _POSITION_BITS
    ngrams = np.ndarray(
        len(data) - anchor_bytes + 1, "<u8", np.pad(data, (0, 8)), strides=1
    )
    # Odd golden-ratio multiplier, shifted so that bytes past a short anchor do not affect the hash.
    multiplier = np.uint64((0x9E3779B97F4A7C15 << 8 * max(8 - anchor_bytes, 0)) % 2**64)
    block_offsets = np.arange(block_size, dtype=np.uint32)
    change_points, positions = [], []
    for block_start in range(
        0, len(ngrams) - ngrams_per_window + 1, block_size - ngrams_per_window + 1
    ):
        hashes = (ngrams[block_start : block_start + block_size] * multiplier).view(
            "<u4"
        )[1::2]
        minima = (
            ~hashes >> _POSITION_BITS << _POSITION_BITS | block_offsets[: len(hashes)]
        )
        width = 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        run_starts, _ = runs(minima)
        change_points.append(block_start + run_starts)
        positions.append(
            block_start + (minima[run_starts] % block_size).astype(np.int64)
        )
    change_points = np.concatenate(change_points)
    positions = np.concatenate(positions)
    run_starts, _ = runs(positions)
    return change_points[run_starts], positions[run_starts]
