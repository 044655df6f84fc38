"""Builders for this package's small test inputs. All data is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedemand.runtime import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "document node root count group size load rank identity draw origin rate copies first start"
    " end kind bin verdict anchor digest vector leaf content payload _lane _carried_0 a.b"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame with ``DOCUMENT_SCHEMA``, padding short rows with null."""
    padded = [(*row, *[None] * (5 - len(row))) for row in rows]
    return create_small_df(spark, padded, DOCUMENT_SCHEMA).repartition(3)


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(
        spark, rows, "vec_id long, embedding array<float>"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def make_random_text(seed: int, num_words: int, letters: str = "etaoinshrdlu") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def brute_force_components(num_nodes: int, has_edge) -> list[set[int]]:
    """Return each node's connected component, found by checking every pair."""
    components = [{node} for node in range(num_nodes)]
    for a in range(num_nodes):
        for b in range(a):
            if components[a] is not components[b] and has_edge(a, b):
                merged = components[a] | components[b]
                for node in merged:
                    components[node] = merged
    return components


def least(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
