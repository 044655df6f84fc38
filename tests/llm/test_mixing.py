import math
from collections import Counter
from itertools import accumulate, count, product

import pytest
from pyspark.sql import functions as F

from ridedemand.llm.mixing import mix_sources, poisson_quantile, source_rates
from ridedemand.llm.queries import mixed_sources
from ridedemand.runtime import create_small_df
from tests.llm.build import (
    CONFLICTING_COLUMNS,
    to_multiset,
    documents,
    with_conflicting_columns,
)


def poisson_pmf(k, mean):
    return math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))


def test_poisson_quantile_inverts_cdf(spark):
    cases = list(product((1e-9, 0.1, 0.5, 0.9, 0.999999), (0.01, 1.0, 7.5, 2000.0)))
    df = create_small_df(spark, [*cases, (0.99, 0.0)], "p double, mean double")
    expected = [
        (p, mean, next(k for k, cumulative in enumerate(cdf) if cumulative >= p))
        for p, mean in cases
        for cdf in [accumulate(poisson_pmf(k, mean) for k in count())]
    ]
    actual = df.withColumn("k", poisson_quantile(F.col("p"), F.col("mean")))
    assert to_multiset(actual) == to_multiset([*expected, (0.99, 0.0, 0)])


def test_sampling_rates_give_each_source_its_target_share(spark):
    df = documents(spark, [(1, "é" * 4, None, "big"), (2, None), (3, "abc", None, "x")])
    weighted = source_rates(df, {"big": 1, None: 3, "absent": 5}, epochs=2)
    assert {source: rest for source, *rest in weighted.collect()} == {
        "big": pytest.approx([9, 0.25, 7 / 9]),
        None: pytest.approx([1, 0.75, 21]),
        "x": [4, 0, 0],
    }
    temperature_shares = dict(source_rates(df).select("source", "share").collect())
    assert temperature_shares == pytest.approx({"big": 3 / 6, None: 1 / 6, "x": 2 / 6})
    with pytest.raises(ValueError):
        source_rates(df, {"big": -1})


def test_mix_has_poisson_counts_and_target_shares_and_ignores_input_order(spark):
    df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'same text' AS text", "if(id < 18000, 'hot', 'rare') AS source"
    )
    rates = source_rates(df, {"hot": 1, "rare": 1})
    mixed = mix_sources(df, rates).collect()
    for part in (mixed[:4000], mixed[-4000:], mixed):
        assert sum(row.source == "rare" for row in part) / len(part) == pytest.approx(
            0.5, abs=0.03
        )
    copies = Counter(row.doc_id for row in mixed)
    histogram = Counter(copies[doc_id] for doc_id in range(18_000))
    assert all(
        histogram[k] / 18_000 == pytest.approx(poisson_pmf(k, 5 / 9), abs=0.01)
        for k in range(5)
    )
    assert sum(a.doc_id == b.doc_id for a, b in zip(mixed, mixed[1:])) < 15
    assert mix_sources(df.repartition(5), rates).collect() == mixed
    assert mix_sources(df, rates, seed=1).head(20) != mixed[:20]


def test_edge_case_rows_are_replicated_intact_at_high_sampling_rates(spark):
    rows = [
        (None, None),
        (1, "", None, "a"),
        (1, "", None, "a"),
        (2, "é" * 500_000, None, "b"),
    ]
    rate_by_source = {None: 1000.0, "a": 30.0, "b": 9.0}
    rates = create_small_df(spark, rate_by_source.items(), "source string, rate double")
    input_df = with_conflicting_columns(
        documents(spark, [*rows, (3, "left out", None, "c")]), "copy"
    )
    mixed = mix_sources(input_df, rates).collect()
    assert {(row.doc_id, row.text) for row in mixed} == {row[:2] for row in rows}
    assert all(mixed[0][name] == name for name in CONFLICTING_COLUMNS)
    null_id_copies = sorted(row["copy"] for row in mixed if row.doc_id is None)
    assert (
        null_id_copies == list(range(len(null_id_copies)))
        and 850 < len(null_id_copies) < 1150
    )
    assert set(Counter(row["copy"] for row in mixed if row.doc_id == 1).values()) == {2}


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert mix_sources(empty_df, source_rates(empty_df)).isEmpty()


def test_query_returns_about_one_epoch_of_unchanged_documents(spark, tables, stored):
    rows = stored("documents", "doc_id", "text", "lang", "source", "n_chars")
    mixed = mixed_sources(spark, tables).collect()
    assert {row[:5] for row in mixed} <= set(rows)
    assert len(mixed) == pytest.approx(len(rows), rel=0.25)
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
