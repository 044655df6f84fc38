"""Queries that run each operator on a directory's ``documents``, ``embeddings`` or ``pages`` table.

When an operator's output is as large as the corpus, the query returns digests instead.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedemand.llm.documents import digest, text_bytes
from ridedemand.llm.embedding_dedup import find_embedding_duplicates
from ridedemand.llm.language import identify_language, build_language_profiles
from ridedemand.llm.mixing import mix_sources, source_rates
from ridedemand.llm.neighbours import nearest_neighbours
from ridedemand.llm.packing import pack_chunks
from ridedemand.llm.secret_scan import STRONG_KINDS, scan_secrets
from ridedemand.llm.sharding import assign_shards
from ridedemand.llm.simhash import find_simhash_duplicates
from ridedemand.llm.staging import materialize
from ridedemand.llm.substring_dedup import remove_repeated_substrings
from ridedemand.llm.tokens import tokenize_and_chunk
from ridedemand.llm.warc_reader import build_catalogue, read_archives
from ridedemand.llm.warc_writer import write_archives
from ridedemand.runtime import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the strong kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(spans, ",")

    return scan_secrets(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return their catalogue."""
    pages = _read_table(spark, data_dir, "pages")
    files = write_archives(
        pages, new_scratch_path(spark, "archives"), datetime.now(UTC)
    )
    return build_catalogue(read_archives(files)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "status",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    document_sizes = _read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        digest(text_bytes()).alias("content"),
    )
    assigned = assign_shards(
        materialize(document_sizes, "text-sizes"), F.col("content"), F.col("size")
    )
    return assigned.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its cluster and whether it is kept."""
    return find_embedding_duplicates(_read_table(spark, data_dir, "embeddings"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once."""
    zero = F.lit(0).cast("long")
    return remove_repeated_substrings(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate(
            "removed", zero, lambda acc, span: acc + span.end - span.start
        ).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = _read_table(spark, data_dir, "documents")
    profiles = build_language_profiles(documents.filter(~_is_holdout()))
    predictions = identify_language(documents.select("doc_id", "text"), profiles)
    return predictions.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing document chunks into sequences of 1,024 tokens."""
    return build_packing_plan(_read_table(spark, data_dir, "documents"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate cluster (Hamming distance up to 2)."""
    clusters = find_simhash_duplicates(_read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch with each source weighted by the square root of its size."""
    documents = _read_table(spark, data_dir, "documents")
    return mix_sources(documents, source_rates(documents))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each vector whose id is a multiple of 100."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"))


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize, chunk and pack ``documents``, replacing each chunk's token ids with a checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_and_chunk(documents, tokenizer_path)
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
