import os
import zlib
from collections import defaultdict
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ridedemand.llm.packing import assemble_sequences, best_two_fit, pack_chunks
from ridedemand.llm.queries import TOKENIZER_FILE, packed_sequences
from ridedemand.llm.tokens import CachingTokenizer, tokenize_and_chunk
from ridedemand.runtime import create_small_df
from tests.llm.build import (
    CONFLICTING_COLUMNS,
    to_multiset,
    documents,
    make_random_text,
    with_conflicting_columns,
)

EDGE_CASE_STRINGS = [
    *" \n\t\r.,'!1aZsé×한😀\x00\x1f\x85\xa0\u2003",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return CachingTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_pack(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    sequences = []
    while remaining:
        selected = []
        for length in list(remaining):
            if sum(selected) + length <= capacity:
                selected.append(length)
                remaining.remove(length)
        free_space = capacity - sum(selected[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if selected[-1] < sum(pair) <= free_space
        ]
        if pairs and len(selected) > 1:
            remaining.append(selected.pop())
            for length in max(pairs, key=lambda pair: (sum(pair), pair)):
                selected.append(length)
                remaining.remove(length)
            remaining.sort(reverse=True)
        sequences.append(sorted(selected, reverse=True))
    return sequences


def pack_from_histogram(lengths, capacity):
    histogram = np.bincount(np.array(lengths, int), minlength=capacity + 1)
    return [
        pattern for pattern, repeats in best_two_fit(histogram) for _ in range(repeats)
    ]


def expected_chunks(rows, tokenizer_file, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        boundaries = [0, *range(len(ids), 0, -max_length)[::-1]]
        for chunk_index, (start, end) in enumerate(pairwise(boundaries)):
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def collect_sequences(packed, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sum(chunk.length for chunk in sequences[row.sequence_id])
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_swapping_one_chunk_for_two_reduces_sequence_count():
    # Greedy packing alone gives [5, 4], [4, 3, 2] and [2].
    assert pack_from_histogram([5, 4, 4, 3, 2, 2], 10) == [[5, 3, 2], [4, 4, 2]]


@settings(deadline=None, database=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12), max_size=8))
def test_histogram_packing_matches_sequential_reference(counts):
    lengths = [length for length, count in counts.items() for _ in range(count)]
    assert pack_from_histogram(lengths, 30) == reference_pack(lengths, 30)


def test_edge_case_documents_are_chunked_packed_and_assembled_losslessly(
    spark, tokenizer_file
):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, make_random_text(1, 20_000)),
        (4, " the" * 63),
    ]
    rows += [(5, "a repeated row")] * 40 + [
        (n, make_random_text(n, n)) for n in range(6, 60)
    ]
    chunks = tokenize_and_chunk(
        with_conflicting_columns(documents(spark, rows)), tokenizer_file, 64
    )
    input_df = with_conflicting_columns(
        chunks.withColumnRenamed("start", "before"), "offset"
    )
    packed = pack_chunks(input_df, 64)
    actual = packed.collect()
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        expected_chunks(rows, tokenizer_file, 64)
    )
    assert all(actual[0][name] == name for name in CONFLICTING_COLUMNS)
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    } == {
        sequence_id: b"".join(row.ids for row in sequence_chunks)
        for sequence_id, sequence_chunks in collect_sequences(actual, 64).items()
    }


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_chunks(
            create_small_df(
                spark, [(1, 0, length)], "doc_id long, piece int, length int"
            ),
            10,
        )


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert pack_chunks(
        tokenize_and_chunk(documents(spark, []), tokenizer_file)
    ).isEmpty()


def test_query_packs_all_tokens_near_optimally(spark, tables, stored, tokenizer_file):
    expected = list(
        expected_chunks(stored("documents", "doc_id", "text"), tokenizer_file, 1024)
    )
    actual = packed_sequences(spark, tables).collect()
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    lower_bound = max(
        sum(chunk[3] for chunk in expected) / 1024,
        sum(chunk[3] > 512 for chunk in expected),
    )
    assert len(collect_sequences(actual, 1024)) <= 1.02 * lower_bound
