"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All but the last preserve the input columns. Any value may be null, texts may be empty or very
long, and rows may be duplicated. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from ridedemand.llm.documents import PassthroughColumns
from ridedemand.llm.language import filter_by_language_score, build_language_profiles
from ridedemand.llm.mixing import mix_sources, source_rates
from ridedemand.llm.queries import build_packing_plan
from ridedemand.llm.secret_scan import redact_secrets
from ridedemand.llm.simhash import drop_near_duplicates
from ridedemand.llm.staging import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    Language profiles are built from all labelled documents, then each document is scored on its
    text alone. If there are no labels, all documents are dropped.
    """
    return filter_by_language_score(docs, build_language_profiles(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` for modified texts. No rows are dropped."""
    return redact_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source is weighted by the square root of its size.

    The output is shuffled and roughly the size of the input. Upsampled rows keep their original id.
    """
    passthrough = PassthroughColumns(docs)
    mixed_df = mix_sources(
        passthrough.beside("doc_id", "source", "text"), source_rates(docs)
    )
    return passthrough.restore(mixed_df)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all chunks of every row, including duplicates, into 1,024-token sequences."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each),
    ("secret_scans", hide_secrets),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
