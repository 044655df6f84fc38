"""Mix sources to target weights using Poisson resampling.

A source whose target share is twice its current share gets a sampling rate of 2. Each document's
copy count is drawn from a Poisson distribution with that mean. The draw depends only on the
document and the seed, so it needs no per-source sort or count and is deterministic across retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridedemand.llm.documents import PassthroughColumns, text_bytes
from ridedemand.llm.staging import materialize
from ridedemand.operators.skew import broadcast_if_small, repartition_across_cluster
from ridedemand.runtime import create_small_df

TEMPERATURE = 2.0

_COPY_BATCH_SIZE = 256


def source_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = TEMPERATURE,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the ``size``, target ``share`` and sampling ``rate`` of each ``source``.

    A document's size is its UTF-8 byte length plus one for the trailing separator. Shares are the
    ``weights`` normalized over the sources present; a source without a weight gets 0. If
    ``weights`` is None, shares are proportional to ``size ** (1 / temperature)``, which upsamples
    small sources. The mix is ``epochs`` times the input size. Null is treated as its own source.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    if not temperature > 0:
        raise ValueError(f"temperature must be positive, not {temperature}")
    sizes = documents.groupBy("source").agg(
        F.sum(F.length(text_bytes()) + 1).alias("size")
    )
    sizes = materialize(sizes, "source-sizes")
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_small_df(
            documents.sparkSession, weight_rows, "listed string, weight double"
        )
        weighted = sizes.join(weights_df, F.expr("source <=> listed"), "left").fillna(
            {"weight": 0.0}
        )

    def sum_column(name: str) -> Column:
        return weighted.agg(F.sum(name)).scalar()

    share = F.coalesce(F.try_divide(F.col("weight"), sum_column("weight")), F.lit(0.0))
    rate = share * epochs * sum_column("size") / F.col("size")
    return weighted.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample documents at the ``rate`` of their ``source`` and shuffle them globally.

    Adds a zero-based ``copy`` index and the ``shuffle_key`` the result is sorted by, overwriting
    columns with those names and preserving all others. Sources missing from ``rates`` are dropped.
    Ids, sources and texts may be null, and texts are never truncated. Duplicate rows are each
    sampled and get the same copy count.
    """
    rates = materialize(
        rates.select(F.xxhash64("source").alias("origin"), "rate"), "source-rates"
    )
    num_sources, max_rate = rates.agg(F.count("*"), F.max("rate")).first()
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "source", text_bytes())
    passthrough = PassthroughColumns(documents)
    hashed_df = passthrough.beside(
        F.xxhash64("source").alias("origin"), doc_hash.alias("draw")
    )
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / 2.0**52
    with_copy_counts = hashed_df.join(
        broadcast_if_small(rates, num_sources), "origin"
    ).select(
        *passthrough.names,
        "draw",
        poisson_quantile(uniform, F.col("rate")).alias("copies"),
    )

    copy_batches = with_copy_counts.selectExpr(
        "*",
        f"explode(if(copies > 0, sequence(0, copies - 1, {_COPY_BATCH_SIZE}), NULL)) AS first",
    )
    if (max_rate or 0) > _COPY_BATCH_SIZE:
        # Avoid skew: a small source with a large weight would otherwise be exploded in one task.
        copy_batches = repartition_across_cluster(copy_batches, "draw", "first")
    copies = copy_batches.selectExpr(
        "*",
        f"explode(sequence(first, least(first + {_COPY_BATCH_SIZE}, copies) - 1)) AS copy",
    )
    mixed = passthrough.restore(
        copies, copy=F.col("copy"), shuffle_key=F.xxhash64("draw", "copy")
    )
    return mixed.orderBy("shuffle_key")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson(``mean``) CDF is at least ``probability``.

    The PMF is computed in log space because its first terms underflow for a mean above 700.
    """
    # The tail probability beyond this count is less than 1e-18.
    max_count = F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int")

    def make_state(count: Column, log_mass: Column, previous_cdf: Column) -> Column:
        cdf = previous_cdf + F.exp(log_mass)
        return F.struct(
            count.alias("k"), log_mass.alias("log_mass"), cdf.alias("reached")
        )

    def step(acc: Column, count: Column) -> Column:
        next_state = make_state(count, acc.log_mass + F.log(mean / count), acc.reached)
        return F.when(acc.reached < probability, next_state).otherwise(acc)

    initial_state = make_state(F.lit(0), -mean.cast("double"), F.lit(0.0))
    return F.aggregate(
        F.sequence(F.lit(1), max_count), initial_state, step, lambda acc: acc.k
    )
