"""Exact substring deduplication by merging per-shard Burrows-Wheeler transforms (BWTs).

Building one BWT for the whole corpus would shuffle every suffix in every merge pass. Instead,
windows (substrings of the minimum repeat length) are first partitioned into buckets:

1. Texts are split into passages, which are bucketed by anchor. Identical passages are shuffled
   once, weighted by their count. Passages with a skewed anchor are split again using longer
   anchors, up to the full window length, at which each anchor has only one passage.
2. Identical windows are aligned on their anchor. A passage can therefore be encoded as symbols of
   up to eight bytes, aligned to the anchor, which reduces the suffix count by up to eight times.
3. A bucket's shards are transformed independently and their BWTs are merged. Rows whose common
   prefix is one symbol shorter than a window form an interval. Each row represents the windows
   that extend this prefix with flanking bytes, and these are compared within repeated intervals.

Hashes only determine how passages are partitioned. Repeats are detected from the merged BWTs.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ridedemand.llm import bwt
from ridedemand.llm.arrays import lengths_to_offsets, runs
from ridedemand.llm.documents import document_key, text_bytes
from ridedemand.llm.passages import MAX_WINDOW, find_candidate_passages
from ridedemand.llm.spans import merge_spans, replace_spans
from ridedemand.llm.staging import materialize
from ridedemand.operators.skew import repartition_across_cluster

MIN_REPEAT_BYTES = 400

# Anchor length at each level, as a fraction of the window.
_ANCHOR_FRACTIONS = (0.4, 0.92, 1.0)
# Each passage is left-padded with ``lead`` bytes to align its anchor to a symbol boundary.
_PASSAGE_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "size": pa.int32(),
        "lead": pa.int32(),
        "weight": pa.int64(),
    }
)
_SHARD_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "symbols": pa.binary(),
        "heads": pa.list_(pa.int64()),
        "passages": pa.list_(_PASSAGE_TYPE),
    }
)


@dataclass(frozen=True)
class MergeSettings:
    """Target bucket size and shard count for each merge task. Neither affects the result."""

    bucket_bytes: int = 1 << 20
    shards: int = 4


def remove_repeated_substrings(
    documents: DataFrame,
    window: int = MIN_REPEAT_BYTES,
    settings: MergeSettings | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``removed`` spans and remaining ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a ``window``-byte substring that also occurs
    at another position, in the same or another document. All occurrences are removed, and repeats
    are detected on the original input. Spans are maximal ``[start, end)`` ranges and may split a
    multibyte character. A ``window`` that is a multiple of eight is the most efficient.

    Texts are never truncated, and null is treated as empty. Each row is a separate document, even
    with a null or duplicate id, so duplicate rows count as repeats. Other columns are ignored.
    """
    if not 2 <= window <= MAX_WINDOW:
        raise ValueError(f"window must be from 2 to {MAX_WINDOW} bytes, not {window}")
    settings = settings or MergeSettings()
    texts = documents.select(
        document_key().alias("document"), text_bytes().alias("text")
    )
    spans = _find_repeated_spans(texts.withColumn("start", F.lit(0)), window, settings)
    merged = merge_spans(F.collect_set(F.struct("start", "end"))).alias("removed")
    removed = materialize(
        spans.repartition("document").groupBy("document").agg(merged), "repeats"
    )
    return (
        texts.join(removed, "document", "left")
        .withColumn("removed", F.coalesce("removed", F.array()))
        .select(
            "document.doc_id",
            F.length("text").cast("long").alias("n_bytes"),
            "removed",
            replace_spans(F.col("text"), F.col("removed"), "").alias("kept"),
        )
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, settings: MergeSettings
) -> DataFrame:
    """Return the ``start`` and ``end`` of each run of repeated windows per ``document``."""
    passages_by_level = []
    for fraction in _ANCHOR_FRACTIONS:
        passages = find_candidate_passages(texts, window, math.ceil(fraction * window))
        distinct_passages = passages.select("anchor", "digest", "size").distinct()
        anchor_sizes = distinct_passages.groupBy("anchor").sum("size")
        is_skewed = (F.col("sum(size)") > settings.bucket_bytes) & F.lit(fraction < 1)
        skewed_anchors = materialize(
            anchor_sizes.where(is_skewed).select("anchor"), "crowded-anchors"
        )
        passages_by_level.append(passages.join(skewed_anchors, "anchor", "left_anti"))
        if skewed_anchors.isEmpty():
            break
        texts = passages.join(skewed_anchors, "anchor", "left_semi").select(
            "document", "text", "start"
        )
    passages = reduce(DataFrame.union, passages_by_level)
    repeats = passages.join(_merge_buckets(passages, window, settings), "digest")
    return repeats.selectExpr(
        "document", "start + first AS start", "start + end AS end"
    )


def _merge_buckets(
    passages: DataFrame, window: int, settings: MergeSettings
) -> DataFrame:
    """Return the ``[first, end)`` byte ranges of repeated windows in each distinct passage."""
    width = _symbol_bytes(window)
    num_buckets = (
        1 + (passages.agg(F.sum("size")).first()[0] or 0) // settings.bucket_bytes
    )
    passage_counts = passages.groupBy(
        "anchor", "anchor_at", "digest", "size", "text"
    ).count()
    padding_expr = f"if(anchor_at IS NULL, sequence(0, {width - 1}), array(pmod(-anchor_at, {width})))"
    bucketed = passage_counts.selectExpr(
        f"pmod(anchor, {num_buckets}L) AS bucket",
        f"pmod(hash(digest), {settings.shards}) AS shard",
        "text",
        "digest",
        "size",
        f"explode({padding_expr}) AS lead",
        "count AS weight",
    )
    shards = repartition_across_cluster(bucketed, "bucket", "shard").groupBy(
        "bucket", "shard"
    )
    transforms = shards.applyInArrow(
        lambda shard: _transform_shard(shard, width), from_arrow_schema(_SHARD_SCHEMA)
    )
    by_bucket = repartition_across_cluster(transforms, "bucket").groupBy("bucket")
    return by_bucket.applyInArrow(
        lambda bucket: _find_repeats_in_bucket(bucket, window),
        "digest binary, first int, end int",
    )


def _symbol_bytes(window: int) -> int:
    return min(math.gcd(window, 8), window // 2)


def _transform_shard(shard: pa.Table, width: int) -> pa.Table:
    padded = [
        bytes(left_pad) + text + bytes(-(left_pad + len(text)) % width)
        for left_pad, text in zip(shard["lead"].to_numpy(), shard["text"].to_numpy())
    ]
    data = np.frombuffer(b"".join(padded), f">u{width}").astype(f"<u{width}")
    symbols, heads = bwt.transform(
        data, lengths_to_offsets(list(map(len, padded))) // width
    )
    passages = shard.select(_PASSAGE_TYPE.names).to_struct_array().combine_chunks()
    columns = [shard["bucket"][:1], [symbols.tobytes()], [heads]]
    return pa.table(
        [*columns, pa.ListArray.from_arrays([0, len(shard)], passages)], _SHARD_SCHEMA
    )


def _find_repeats_in_bucket(shards: pa.Table, window: int) -> pa.Table:
    width = _symbol_bytes(window)
    prefix_length = window // width - 1
    transforms = [
        bwt.BurrowsWheelerTransform(
            np.frombuffer(symbols.as_py(), f"<u{width}"), heads.values.to_numpy()
        )
        for symbols, heads in zip(shards["symbols"], shards["heads"])
    ]
    digests, *numeric_columns = shards["passages"].combine_chunks().flatten().flatten()
    sizes, left_pads, weights = (column.to_numpy() for column in numeric_columns)
    merged = bwt.merge(transforms, prefix_length)

    intervals = np.cumsum(merged.common_prefix < prefix_length)
    rows = np.flatnonzero(np.bincount(intervals, weights[merged.text])[intervals] > 1)
    text_ids = merged.text[rows]
    intervals = intervals[rows]
    preceding = merged.transform.symbols[rows]
    following = _symbols_at_offset(merged, prefix_length)[rows]
    prefix_start = merged.offset[rows] * width - left_pads[text_ids]

    offsets = lengths_to_offsets(sizes)
    is_repeated = np.zeros(offsets[-1], bool)
    for bytes_before in range(width):
        start = prefix_start - bytes_before
        in_bounds = np.flatnonzero((start >= 0) & (start + window <= sizes[text_ids]))
        byte_mask = preceding.dtype.type(256**bytes_before - 1)
        flanks = (preceding & byte_mask | following & ~byte_mask)[in_bounds]
        matches = in_bounds[
            _find_repeated_rows(
                intervals[in_bounds], flanks, weights[text_ids[in_bounds]]
            )
        ]
        is_repeated[offsets[text_ids[matches]] + start[matches]] = True

    starts, ends = runs(is_repeated)
    starts, ends = starts[is_repeated[starts]], ends[is_repeated[starts]]
    passage_indices = np.searchsorted(offsets, starts, "right") - 1
    return pa.table(
        {
            "digest": digests.take(passage_indices),
            "first": pa.array(starts - offsets[passage_indices], pa.int32()),
            "end": pa.array(ends - 1 + window - offsets[passage_indices], pa.int32()),
        }
    )


def _symbols_at_offset(merged: bwt.MergedTransform, offset: int) -> np.ndarray:
    """Return the symbol at ``offset`` in each row's suffix; valid only if it is long enough."""
    positions = (
        lengths_to_offsets(np.bincount(merged.text))[merged.text] + merged.offset
    )
    symbols = np.zeros(len(positions) + offset, merged.first.dtype)
    symbols[positions] = merged.first
    return symbols[positions + offset]


def _find_repeated_rows(
    intervals: np.ndarray, flanks: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return indices of rows whose (interval, flanks) group has a total weight of at least two."""
    order = np.lexsort((flanks, intervals))
    group_ids = np.zeros(len(order), np.int64)
    group_ids[1:] = np.cumsum(
        (np.diff(intervals[order]) != 0) | (np.diff(flanks[order]) != 0)
    )
    return order[np.bincount(group_ids, weights[order])[group_ids] > 1]
