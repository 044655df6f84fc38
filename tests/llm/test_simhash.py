import random
import re

import pytest
from xxhash import xxh64_intdigest

from ridedemand.llm.queries import simhash_duplicates
from ridedemand.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    find_simhash_duplicates,
)
from ridedemand.runtime import create_small_df
from tests.llm.build import (
    to_multiset,
    brute_force_components,
    documents,
    least,
    make_random_text,
    with_conflicting_columns,
)


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def brute_force_dedup(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = brute_force_components(
        len(rows), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    return [
        (doc_id, fingerprint, least(rows[member][0] for member in members))
        for (doc_id, _), fingerprint, members in zip(rows, fingerprints, components)
    ]


EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " \t\x0b\n"),
        (4, "One"),
        (5, "oNE "),
        (6, "É two"),
        (7, "é two"),
    ],
    *[
        (8, "a\xa0b c d"),
        (9, "a b c d"),
        (9, "a b c d"),
        (9, "another text under that id"),
    ],
    *[
        (None, "a b\r\nc d"),
        (None, "nameless"),
        (10, make_random_text(1, 70_000)),
        (11, make_random_text(1, 69_999)),
    ],
]


def test_fingerprints_and_components_match_brute_force_on_edge_cases(spark):
    actual = find_simhash_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "fingerprint")
    ).collect()
    assert to_multiset(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in actual
    ) == to_multiset(brute_force_dedup(EDGE_CASE_ROWS))


def test_keeps_one_row_per_component(spark):
    input_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    expected = [EDGE_CASE_ROWS[n] for n in (0, 3, 5, 6, 7, 8, 10, 12, 13)]
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(0, 4096), (2, 4096), (2, 20), (3, 150)]
)
def test_splitting_oversized_buckets_preserves_components(spark, distance, bucket_size):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [
        values[0] ^ sum(1 << 4 * b for b in rng.sample(range(16), 5))
        for _ in range(200)
    ]
    for _ in range(200):
        bits_to_flip = rng.sample(range(64), rng.randint(1, 4))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits_to_flip))
    values = sorted(set(values))

    signed_df = create_small_df(
        spark, [(value - 2**63,) for value in values], "value long"
    )
    edges = find_hamming_edges(signed_df, distance, bucket_size).collect()
    pairs = {frozenset(value + 2**63 for value in edge) for edge in edges}
    assert brute_force_components(
        len(values), lambda a, b: frozenset((values[a], values[b])) in pairs
    ) == (
        brute_force_components(
            len(values), lambda a, b: (values[a] ^ values[b]).bit_count() <= distance
        )
    )


def test_empty_input_returns_no_rows(spark):
    assert find_simhash_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, tables, stored):
    expected = brute_force_dedup(stored("documents", "doc_id", "text"))
    assert to_multiset(simhash_duplicates(spark, tables)) == to_multiset(
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    )
