import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridedemand.llm import bwt
from ridedemand.llm.arrays import to_bytes_and_offsets
from ridedemand.llm.queries import repeated_substrings
from ridedemand.llm.substring_dedup import MergeSettings, remove_repeated_substrings
from tests.llm.build import (
    to_multiset,
    documents,
    make_random_text,
    with_conflicting_columns,
)

TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(b"\x00a\xff"), max_size=25).map(bytes), min_size=1
)


def reference_substring_dedup(rows, window):
    """Yield (doc_id, n_bytes, removed spans, retained bytes) by counting every byte window."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                removal_mask[i : i + window] = b"\1" * window
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_dedup_matches_reference(spark, rows, window, merge_settings=None):
    result = remove_repeated_substrings(
        with_conflicting_columns(documents(spark, rows), "kept"), window, merge_settings
    )
    assert to_multiset(
        (doc_id, size, tuple(map(tuple, spans)), retained_bytes)
        for doc_id, size, spans, retained_bytes in result.collect()
    ) == to_multiset(reference_substring_dedup(rows, window))


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(TEXTS_STRATEGY, min_size=1, max_size=4), st.integers(1, 30))
def test_bwt_merge_matches_naive_suffix_order_and_lcp(shards, depth):
    merged = bwt.merge(
        [bwt.transform(*to_bytes_and_offsets(pa.array(texts))) for texts in shards],
        depth,
    )
    texts = [text for shard in shards for text in shard]
    prefixes = [
        texts[text_index][offset:][:depth]
        for text_index, offset in zip(merged.text, merged.offset)
    ]
    assert prefixes == sorted(
        text[i:][:depth] for text in texts for i in range(len(text) + 1)
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert merged.common_prefix.tolist() == expected_lcp
    if depth > max(map(len, texts)):
        unsharded_bwt = bwt.transform(*to_bytes_and_offsets(pa.array(texts)))
        assert all(map(np.array_equal, merged.transform, unsharded_bwt))


def test_removes_only_repeats_of_at_least_400_bytes(spark):
    shared_text = make_random_text(1, 200)
    repeated_text = make_random_text(2, 100)
    rows = [
        (1, f"A{shared_text[:399]}B"),
        (2, f"C{shared_text[:399]}D"),
        (3, f"E{shared_text[500:900]}F"),
        (4, shared_text[500:900]),
        (5, f"{repeated_text}|{repeated_text}"),
        (6, "x" * 400),
        (7, "y" * 401),
        (8, make_random_text(3, 99)[:200]),
        (9, make_random_text(3, 99)[200:]),
        (10, make_random_text(3, 99)),
        (11, f"é{make_random_text(4, 99)}é"),
        (12, f"ĩ{make_random_text(4, 99)}è"),
    ]
    removed_spans = {row[0]: row[2] for row in reference_substring_dedup(rows, 400)}
    assert [doc_id for doc_id, spans in removed_spans.items() if spans] == [
        3,
        4,
        5,
        7,
        11,
        12,
    ]
    assert_dedup_matches_reference(spark, rows, 400)


def test_handles_edge_case_rows_and_long_or_periodic_texts(spark):
    long_text = make_random_text(5, 40_000)
    duplicate_text = make_random_text(6, 150)
    rows = [
        *[
            (1, None),
            (2, ""),
            (None, long_text[-500:]),
            (None, "short"),
            (3, duplicate_text),
            (3, duplicate_text),
        ],
        *[
            (3, long_text),
            (4, "ab" * 40_000),
            (5, f"<{make_random_text(7, 30) * 3}>"),
            (6, make_random_text(8, 50) * 3),
        ],
    ]
    assert_dedup_matches_reference(spark, rows, 400)


@pytest.mark.parametrize("window", [24, 25])
def test_splitting_oversized_anchor_buckets_finds_all_repeats(spark, window):
    rng = random.Random(9)

    def make_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 30)))

    rows = [
        (doc_id, f"{make_noise()}a common line{make_noise()}") for doc_id in range(300)
    ]
    assert_dedup_matches_reference(
        spark, rows, window, MergeSettings(bucket_bytes=100, shards=3)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


def test_query_matches_reference_implementation(spark, tables, stored):
    expected = reference_substring_dedup(stored("documents", "doc_id", "text"), 400)
    assert to_multiset(repeated_substrings(spark, tables)) == to_multiset(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in expected
    )
