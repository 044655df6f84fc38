"""Build Burrows-Wheeler transforms (BWTs) for shards of texts and merge them.

Texts are arrays of unsigned symbols. A BWT has one row per suffix, in sorted order, and stores
the symbol preceding each suffix. Every text ends in a unique terminator that sorts before all
symbols, so matches never cross text boundaries.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from ridedemand.llm.arrays import lengths_to_offsets


class BurrowsWheelerTransform(NamedTuple):
    """The BWT ``symbols``, plus ``heads``: the row index of each full text, in text order."""

    symbols: np.ndarray
    heads: np.ndarray


class MergedTransform(NamedTuple):
    """The merged ``transform``, with each row's ``text`` index, ``offset`` in that text, ``first``
    symbol, and longest common prefix (LCP) length with the previous row (``common_prefix``).
    """

    transform: BurrowsWheelerTransform
    text: np.ndarray
    offset: np.ndarray
    first: np.ndarray
    common_prefix: np.ndarray


def transform(data: np.ndarray, offsets: np.ndarray) -> BurrowsWheelerTransform:
    """Build the BWT of the texts delimited by ``offsets`` in ``data``, using prefix doubling."""
    num_texts = len(offsets) - 1
    keys = np.insert(
        num_texts + np.unique_inverse(data).inverse_indices,
        offsets[1:],
        np.arange(num_texts),
    )
    suffix_array = np.arange(len(keys))
    rank = np.zeros(len(keys), np.int64)
    unresolved, prefix_len = suffix_array.copy(), 1
    while len(unresolved):
        unresolved, _, _ = _split_blocks(
            suffix_array, rank, unresolved, keys, np.argsort(keys)
        )
        suffixes = suffix_array[unresolved]
        keys = rank[suffixes] << 32 | rank[suffixes + prefix_len]
        prefix_len *= 2
    preceding_symbols = np.insert(data, offsets[1:], 0)[suffix_array - 1]
    return BurrowsWheelerTransform(
        preceding_symbols, rank[offsets[:-1] + np.arange(num_texts)]
    )


def merge(shards: Sequence[BurrowsWheelerTransform], depth: int) -> MergedTransform:
    """Merge BWTs by iteratively refining their interleave (Holt and McMillan, 2014).

    The interleave lists the rows of all shards, preserving the order within each shard. A block
    groups rows that share their first ``prefix_len`` symbols. Each pass splits the blocks by the
    rank of the remaining suffix, which only merges runs already sorted within the shards, and
    doubles ``prefix_len``. Resolved rows are skipped, and each new block boundary yields an LCP
    value (Egidi and Manzini, 2017). Rows that share their first ``depth`` symbols stay in shard
    order, and their LCP is capped at ``depth``.
    """
    symbols, heads, next_row, is_terminator = _concat_shards(shards)
    text_ids, offsets = _locate_suffixes(heads, next_row, is_terminator)
    first_symbols = symbols[next_row]
    positions = lengths_to_offsets(np.bincount(text_ids))[text_ids] + offsets
    row_by_position = np.empty_like(positions)
    row_by_position[positions] = np.arange(len(positions))

    interleave = np.arange(len(positions))
    block_ids = np.zeros(len(positions), np.int64)
    lcp = np.full(len(positions), depth, np.min_scalar_type(depth))
    keys = np.where(
        is_terminator,
        text_ids,
        len(heads)
        + np.searchsorted(
            first_symbols[_argsort_sorted_runs(first_symbols)], first_symbols
        ),
    )
    unresolved, block_starts, _ = _split_blocks(
        interleave, block_ids, interleave.copy(), keys, _argsort_sorted_runs(keys)
    )
    lcp[block_starts] = 0

    prefix_len = 1
    while prefix_len < depth and len(unresolved):
        step = min(prefix_len, depth - prefix_len)
        rows = interleave[unresolved]
        keys = (
            block_ids[rows] << 32 | block_ids[row_by_position[positions[rows] + step]]
        )
        unresolved, block_starts, keys = _split_blocks(
            interleave, block_ids, unresolved, keys, _argsort_sorted_runs(keys)
        )
        new_blocks = np.flatnonzero(lcp[block_starts] == depth)
        suffix_ranks = keys & 0xFFFFFFFF
        lcp[block_starts[new_blocks]] = step + _range_minima(
            lcp, suffix_ranks[new_blocks - 1] + 1, suffix_ranks[new_blocks] + 1
        )
        prefix_len += step

    inverse_interleave = np.empty_like(interleave)
    inverse_interleave[interleave] = np.arange(len(interleave))
    merged = BurrowsWheelerTransform(symbols[interleave], inverse_interleave[heads])
    return MergedTransform(
        merged,
        text_ids[interleave],
        offsets[interleave],
        first_symbols[interleave],
        lcp,
    )


def _argsort_sorted_runs(keys: np.ndarray) -> np.ndarray:
    """Argsort ``keys`` made up of sorted runs. NumPy's stable sort merges such runs."""
    return np.argsort(keys, kind="stable")


def _split_blocks(
    order: np.ndarray,
    block_ids: np.ndarray,
    indices: np.ndarray,
    keys: np.ndarray,
    key_order: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort ``order[indices]`` by key and set ``block_ids`` to each equal-key block's start index.

    Returns the indices that are still tied, and the start index and key of every block.
    """
    rows = order[indices][key_order]
    keys = keys[key_order]
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    boundaries = np.flatnonzero(is_boundary)
    block_starts = indices[boundaries[:-1]]
    order[indices] = rows
    block_ids[rows] = np.repeat(block_starts, np.diff(boundaries))
    return (
        indices[~(is_boundary[:-1] & is_boundary[1:])],
        block_starts,
        keys[boundaries[:-1]],
    )


def _concat_shards(shards: Sequence[BurrowsWheelerTransform]) -> list[np.ndarray]:
    """Concatenate shards into symbols, heads, the inverse LF mapping and a terminator mask.

    The k-th row starting with a symbol maps to the k-th row preceded by that symbol.
    """
    parts, row_offset = [], 0
    for symbols, heads in shards:
        rows = np.arange(len(symbols))
        non_heads = np.delete(rows, heads)
        next_row = np.concatenate(
            [heads, non_heads[np.argsort(symbols[non_heads], kind="stable")]]
        )
        parts.append(
            (symbols, row_offset + heads, row_offset + next_row, rows < len(heads))
        )
        row_offset += len(symbols)
    return [np.concatenate(column) for column in zip(*parts)]


def _locate_suffixes(
    heads: np.ndarray, next_row: np.ndarray, is_terminator: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each row's text index and offset by traversing all texts from their heads at once."""
    text_ids = np.empty_like(next_row)
    offsets = np.empty_like(next_row)
    rows = heads
    active_ids = np.arange(len(heads))
    offset = 0
    while len(rows):
        text_ids[rows], offsets[rows] = active_ids, offset
        has_next = ~is_terminator[rows]
        rows = next_row[rows[has_next]]
        active_ids = active_ids[has_next]
        offset = offset + 1
    return text_ids, offsets


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each ``min(values[start:end])`` using two overlapping power-of-two windows."""
    minima = np.empty(len(starts), values.dtype)
    pending, width = np.arange(len(starts)), 1
    while len(pending):
        fits = ends[pending] - starts[pending] < 2 * width
        ready, pending = pending[fits], pending[~fits]
        minima[ready] = np.minimum(values[starts[ready]], values[ends[ready] - width])
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima
