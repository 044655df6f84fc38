"""Read WARC archives: reassemble segmented records, decode bodies and resolve revisits.

A record's segments may be spread across files in any order. They are grouped by origin id, sorted
by segment number and validated against the total length declared by the last segment. Unsegmented
records are never shuffled. Corrupt data does not fail the job; it is reported in ``status``:

- ``ok``
- ``missing_segment``: the first, last or an intermediate segment is missing.
- ``conflicting_segments``: two different segments have the same number.
- ``length_mismatch``: the segment lengths do not sum to the declared length.
- ``oversized``: the combined segments exceed the maximum record size.
- ``bad_http``: the HTTP headers or chunked encoding are malformed.
- ``digest_mismatch``: the payload's SHA-1 does not match the declared digest.
- ``missing_original``: a revisit does not refer to a valid record in these archives.
- ``unreadable``: a placeholder row for the unparseable remainder of the file at ``path``.
"""

import gzip
import io
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ridedemand.llm.documents import digest
from ridedemand.llm.staging import materialize
from ridedemand.llm.warc_format import (
    encode_base32,
    extract_http_payload,
    parse_records,
    sha1_digest,
)
from ridedemand.llm.warc_writer import PAGE_ID_HEADER
from ridedemand.operators.ranking import top_k_per_group
from ridedemand.operators.skew import allow_skew_split, repartition_across_cluster
from ridedemand.sources.files import SharedFile

MAX_RECORD_BYTES = 1 << 30

# Map column names to the WARC headers they are read from.
_STRING_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to_record": "warc-refers-to",
    "content_type": "content-type",
    "declared_digest": "warc-payload-digest",
    "origin_id": "warc-segment-origin-id",
}
_INTEGER_HEADERS = {
    "page_id": PAGE_ID_HEADER.lower(),
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_RAW_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["path", "status", *_STRING_HEADERS], pa.string())
    | dict.fromkeys(_INTEGER_HEADERS, pa.int64())
    | {"block": pa.binary()}
)
_METADATA_COLUMNS = [
    "path",
    "record_id",
    "record_type",
    "page_id",
    "url",
    "date",
    "refers_to_record",
]
_HEADER_COLUMNS = [*_METADATA_COLUMNS, "content_type", "declared_digest"]
_BODY_TYPE = pa.struct(
    {"status": pa.string(), "payload": pa.binary(), "payload_digest": pa.string()}
)
_DECODED_SCHEMA = pa.schema(
    [*map(_RAW_RECORD_SCHEMA.field, _METADATA_COLUMNS), *_BODY_TYPE]
)
_BATCH_BYTES = 4 << 20
_GZIP_MAGIC = b"\x1f\x8b"


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """List the ``path`` of every ``.warc`` and ``.warc.gz`` file under ``directory``."""
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.{warc,warc.gz}"}
    files = spark.read.load(directory, "binaryFile", **options)
    return files.select("path")


def read_archives(
    files: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the gzipped or uncompressed archive at each ``path`` into one row per logical record.

    Each row has a ``status`` and the main headers, with null for missing ones. Valid non-revisit
    records also have ``payload``, ``payload_bytes`` and ``payload_digest`` (base32 SHA-1).
    Segments are deduplicated, but duplicate unsegmented records are preserved. Files are streamed
    twice: once for segments and once for unsegmented records.
    """
    files = repartition_across_cluster(files.select("path").where("path IS NOT NULL"))

    def scan_records(segmented: bool) -> DataFrame:
        return files.mapInArrow(
            partial(_scan_archives, segmented=segmented),
            from_arrow_schema(_RAW_RECORD_SCHEMA),
        )

    reassembled = _reassemble_segments(
        materialize(scan_records(segmented=True), "warc-segments"), max_record_bytes
    )
    records = (
        scan_records(segmented=False).select(*reassembled.columns).union(reassembled)
    )
    decoded = records.mapInArrow(_decode_records, from_arrow_schema(_DECODED_SCHEMA))
    return decoded.withColumn("payload_bytes", F.length("payload").cast("long"))


def build_catalogue(records: DataFrame) -> DataFrame:
    """Return ``records`` without payloads. Revisits inherit the original record's payload size
    and digest, and its page id as ``refers_to``."""
    metadata = materialize(records.drop("payload"), "warc-catalogue")
    original_fields = F.max(
        F.struct("page_id", "payload_bytes", "payload_digest")
    ).alias("original")
    valid_records = metadata.where("status = 'ok' AND payload_digest IS NOT NULL")
    originals = valid_records.groupBy(F.col("record_id").alias("refers_to_record")).agg(
        original_fields
    )
    is_revisit = F.expr("record_type <=> 'revisit' AND status = 'ok'")
    revisits = metadata.where(is_revisit).join(
        allow_skew_split(originals), "refers_to_record", "left"
    )
    resolved = revisits.withColumns(
        {
            "payload_bytes": F.col("original.payload_bytes"),
            "payload_digest": F.col("original.payload_digest"),
            "refers_to": F.col("original.page_id"),
            "status": F.expr("if(original IS NULL, 'missing_original', status)"),
        }
    )
    return metadata.where(~is_revisit).unionByName(resolved.drop("original"), True)


def _reassemble_segments(segments: DataFrame, max_record_bytes: int) -> DataFrame:
    """Concatenate segments by origin id, validating them first to bound the size of each group."""
    segments = segments.withColumn(
        "origin", F.coalesce("origin_id", "record_id", F.lit(""))
    )
    segments = top_k_per_group(
        segments.withColumn("content", digest(F.col("block"))),
        ["origin", "segment", "total_length", "content"],
        ["path"],
    )
    statuses = segments.groupBy("origin").agg(
        F.min(F.struct("segment", *_HEADER_COLUMNS)).alias("head"),
        F.expr(f"""CASE
                WHEN count(DISTINCT segment) < count(segment) THEN 'conflicting_segments'
                WHEN NOT (min(segment) <=> 1 AND max(segment) <=> count(segment))
                    OR count(segment) < count(*)
                    OR max_by(total_length, segment) IS NULL THEN 'missing_segment'
                WHEN max_by(total_length, segment) <> sum(length(block)) THEN 'length_mismatch'
                WHEN sum(length(block)) > {max_record_bytes} THEN 'oversized'
                ELSE 'ok'
            END AS status"""),
    )
    statuses = materialize(statuses, "warc-verdicts")
    sorted_blocks = F.sort_array(F.collect_list(F.struct("segment", "block"))).block
    blocks = (
        segments.join(statuses.where("status = 'ok'"), "origin", "left_semi").groupBy(
            "origin"
        )
        # The casts only reinterpret the bytes, so binary content is preserved.
        .agg(
            F.array_join(sorted_blocks.cast("array<string>"), "")
            .cast("binary")
            .alias("block")
        )
    )
    records = statuses.join(blocks, "origin", "left").select(
        "head.*", "origin", "status", "block"
    )
    return records.withColumn("record_id", F.col("origin")).select(
        *_HEADER_COLUMNS, "status", "block"
    )


def _scan_archives(
    batches: Iterator[pa.RecordBatch], segmented: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for row in _read_raw_records(path):
            is_segment = (
                row.get("segment") is not None
                or row.get("record_type") == "continuation"
            )
            if is_segment == segmented:
                rows.append(row)
                buffered_bytes += len(path) + len(row.get("block", b""))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RAW_RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RAW_RECORD_SCHEMA)


def _read_raw_records(path: str) -> Iterator[dict]:
    """Yield the raw records in a file. Storage errors propagate so the task can be retried."""
    with io.BufferedReader(SharedFile(path).open(), _BATCH_BYTES) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw) if raw.peek().startswith(_GZIP_MAGIC) else raw
        )
        try:
            for headers, block in parse_records(stream):
                yield {
                    "path": path,
                    "status": "ok",
                    **{
                        column: headers.get(name)
                        for column, name in _STRING_HEADERS.items()
                    },
                    **{
                        column: _parse_long(headers.get(name))
                        for column, name in _INTEGER_HEADERS.items()
                    },
                    "block": block,
                }
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile):
            yield {"path": path, "status": "unreadable"}


def _parse_long(text: str | None) -> int | None:
    is_number = text and len(text) <= 20 and text.removeprefix("-").isdecimal()
    return int(text) if is_number and -(2**63) <= int(text) < 2**63 else None


def _decode_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    input_columns = (
        "status",
        "record_type",
        "content_type",
        "declared_digest",
        "block",
    )
    for batch in batches:
        columns = (batch[name].to_numpy(zero_copy_only=False) for name in input_columns)
        bodies = pa.array(list(map(_decode_body, *columns)), _BODY_TYPE)
        yield pa.record_batch(
            [*batch.select(_METADATA_COLUMNS).columns, *bodies.flatten()],
            schema=_DECODED_SCHEMA,
        )


def _decode_body(
    status: str,
    record_type: str | None,
    content_type: str | None,
    declared: str | None,
    block: bytes,
) -> tuple[str, bytes | None, str | None]:
    if status != "ok" or record_type == "revisit":
        return status, None, None
    try:
        is_http = (content_type or "").lower().startswith("application/http")
        payload = extract_http_payload(block) if is_http else block
    except ValueError:
        return "bad_http", None, None
    sha1 = sha1_digest(payload)
    payload_digest = encode_base32(sha1)
    algorithm, _, expected_digest = (declared or "").upper().partition(":")
    if algorithm == "SHA1" and expected_digest not in (
        payload_digest,
        sha1.hex().upper(),
    ):
        return "digest_mismatch", None, None
    return status, payload, payload_digest
