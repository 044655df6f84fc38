"""SimHash near-duplicate detection with pigeonhole blocking (Manku et al., 2007).

If fingerprints are split into d + 2 bit blocks, any two within Hamming distance d match exactly
on at least two blocks. Each pair of blocks is therefore used as a blocking key, and only
fingerprints in the same bucket are compared.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ridedemand.llm.components import union, with_component_min
from ridedemand.llm.documents import PassthroughColumns, document_key, text_bytes
from ridedemand.llm.staging import materialize
from ridedemand.operators.ranking import top_k_per_group
from ridedemand.operators.skew import allow_skew_split

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_SIZE = 4096
HASH_SEED = 42

_BITS = 64
_SHARED_BLOCKS = 2
_HASH_BATCH_SIZE = 1 << 16


def find_simhash_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is
    the smallest id in the connected component. ``bucket_size`` limits the work per task and does
    not affect the result.

    Texts are not truncated. Null and blank texts have fingerprint 0 and are matched like any
    other. Duplicate rows are preserved. ``component_id`` is null only if every id in the component
    is null. Other columns are ignored.
    """
    clusters = _cluster_documents(documents, shingle_words, max_distance, bucket_size)
    return clusters.selectExpr(
        "document.doc_id",
        "node AS fingerprint",
        "keeper.document.doc_id AS component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_simhash_duplicates` component.

    The row with the smallest id is kept. Ties are broken by a hash of the row's values.
    """
    clusters = _cluster_documents(documents, shingle_words, max_distance, bucket_size)
    canonical_keys = (
        clusters.filter("document = keeper.document").select("document").distinct()
    )
    passthrough = PassthroughColumns(documents)
    row_hash = F.xxhash64(F.struct(*passthrough.names).cast("string"))
    # Cast to the stored key's exact type so the join can reuse the deduplication shuffle.
    key = (
        document_key()
        .cast(canonical_keys.schema["document"].dataType)
        .alias("document")
    )
    deduplicated = top_k_per_group(passthrough.beside(key), ["document"], [row_hash])
    return passthrough.restore(
        deduplicated.join(canonical_keys, "document", "left_semi")
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of UTF-8 ``text``: the bits set in over half its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text)


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return enough edges to connect all values of a long column within ``max_distance`` bits.

    Buckets with more than ``bucket_size`` distinct values are split recursively by applying
    pigeonhole blocking to their unmasked bits. This bounds bucket size without missing matches.
    """
    if not 0 <= max_distance <= _BITS - _SHARED_BLOCKS:
        raise ValueError(f"cannot search at a distance of {max_distance} bits")
    # A bucket with too few unmasked bits to split again holds at most this many values.
    bucket_size = max(bucket_size, 2 ** (max_distance + _SHARED_BLOCKS - 1))
    pending = (
        fingerprints.toDF("node").distinct().withColumn("mask", F.lit(0).cast("long"))
    )
    masks, edge_dfs = [0], []
    while masks:
        refined_masks = F.create_map(
            *(
                item
                for mask in masks
                for item in (
                    _signed_long_literal(mask),
                    F.array(
                        *map(_signed_long_literal, _refine_masks(mask, max_distance))
                    ),
                )
            )
        )
        keyed = pending.select(
            "node", F.explode(refined_masks[F.col("mask")]).alias("mask")
        )
        keyed = keyed.withColumn("blocks", F.expr("node & mask"))
        shared_buckets = keyed.groupBy("mask", "blocks").count().filter("count > 1")
        candidates = materialize(
            keyed.join(allow_skew_split(shared_buckets), ["mask", "blocks"]),
            "simhash-buckets",
        )

        within_limit = F.col("count") <= bucket_size
        buckets = (
            candidates.filter(within_limit)
            .groupBy("mask", "blocks")
            .agg(F.collect_set("node").alias("all"))
        )
        verify = partial(_verify_buckets, max_distance=max_distance)
        edge_dfs.append(
            buckets.select("all").mapInArrow(verify, "node long, root long")
        )

        pending = candidates.filter(~within_limit).select("node", "mask").distinct()
        masks = [row.mask for row in pending.select("mask").distinct().collect()]
    return reduce(DataFrame.union, edge_dfs)


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    fingerprints = documents.select(
        document_key().alias("document"),
        fingerprint(text_bytes(), shingle_words).alias("node"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    edges = find_hamming_edges(fingerprints.select("node"), max_distance, bucket_size)
    sort_key = F.struct(F.isnull("document.doc_id").alias("nameless"), "document")
    return with_component_min(
        fingerprints.withColumn("claim", sort_key), edges, "claim", "keeper"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _refine_masks(mask: int, max_distance: int) -> list[int]:
    """Split the unmasked bits into blocks and return ``mask`` extended by each pair of blocks."""
    free_bits = [1 << bit for bit in range(_BITS) if not mask >> bit & 1]
    num_blocks = max_distance + _SHARED_BLOCKS
    blocks = [sum(free_bits[i::num_blocks]) for i in range(num_blocks)]
    return [mask | sum(selected) for selected in combinations(blocks, _SHARED_BLOCKS)]


def _signed_long_literal(bits: int) -> Column:
    return F.lit((bits + 2**63) % 2**64 - 2**63).cast("long")


def _verify_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare pairs in each bucket, vectorized per batch, and yield a spanning forest of matches."""
    for batch in batches:
        sizes = batch["all"].value_lengths().to_numpy()
        values = batch["all"].flatten().to_numpy()
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        nodes, node_indices = np.unique(values, return_inverse=True)
        bits = values.view(np.uint64)
        roots = np.arange(len(nodes))
        left = np.arange(len(values))
        for offset in range(1, sizes.max(initial=0)):
            left = left[left + offset < bucket_end[left]]
            matches = left[
                np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
            ]
            union(roots, node_indices[matches], node_indices[matches + offset])
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[has_parent], "root": nodes[roots[has_parent]]}
        )
