"""Write pages to WARC archives, deduplicating payloads and segmenting large records."""

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.llm.documents import digest, text_bytes
from ridedemand.llm.staging import materialize
from ridedemand.llm.warc_format import (
    encode_base32,
    encode_chunked,
    serialize_record,
    build_http_header,
    sha1_digest,
)
from ridedemand.operators.ranking import top_k_per_group
from ridedemand.operators.skew import allow_skew_split
from ridedemand.sources.files import SharedFile, exists, qualify_path

PAGE_ID_HEADER = "WARC-Page-ID"

# Values defined by the WARC 1.1 specification.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"

_HTML_CONTENT_TYPE = "text/html; charset=utf-8"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for serializing pages as WARC records.

    Bodies use chunked transfer encoding with chunks of ``chunk_bytes``; 0 disables chunking. Blocks
    larger than ``segment_bytes`` are split into continuation records. Files roll over once they
    reach ``file_bytes``, even between segments of one record. Only payloads of at least
    ``min_revisit_bytes`` are deduplicated.
    """

    chunk_bytes: int = 4 << 10
    segment_bytes: int = 16 << 10
    file_bytes: int = 256 << 20
    min_revisit_bytes: int = 0
    gzip_level: int = 1


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    settings: ArchiveSettings | None = None,
) -> DataFrame:
    """Write one record per row to gzip archives in a new ``output_dir`` and return each ``path``.

    ``pages`` must have ``page_id``, ``url`` and ``html``; other columns are ignored. The payload is
    the full HTML in UTF-8, or empty if null. Among pages with identical payloads, the one with the
    largest id becomes the response record; the rest, including duplicate rows, become revisit
    records. Null ids rank lowest. Headers for null ids and URLs are omitted. Empty input writes no
    files.

    Files get their final names only once complete, and a retried task writes the same names.
    """
    settings = settings or ArchiveSettings()
    if settings.segment_bytes < 1:
        raise ValueError(
            f"segment_bytes must be positive, not {settings.segment_bytes}"
        )
    if exists(pages.sparkSession, output_dir):
        raise FileExistsError(output_dir)
    qualified_dir = qualify_path(pages.sparkSession, output_dir)
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gzip_members = (
            zlib.compress(record, settings.gzip_level, _GZIP_WBITS)
            for batch in batches
            for capture in batch.to_pylist()
            for record in _serialize_capture(capture, warc_date, settings)
        )
        for file_index, first_member in enumerate(gzip_members):
            path = f"{qualified_dir}/pages-{TaskContext.get().partitionId():06}-{file_index:04}.warc.gz"
            SharedFile(path).write(
                _until(settings.file_bytes, chain([first_member], gzip_members))
            )
            yield pa.record_batch({"path": [path]})

    captures = _build_captures(pages, settings.min_revisit_bytes)
    return materialize(
        captures.mapInArrow(write_partition, "path string"), "archive-list"
    )


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per page, with ``payload`` set for responses and ``original`` for revisits.

    Pages are identified by a digest of their values; duplicate rows differ by ``copy`` number.
    """
    payload = text_bytes("html")
    payloads = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        digest(payload).alias("content"),
    )
    page_digest = digest(F.to_json(F.struct("page_id", "url", "content")))
    hashed_pages = payloads.withColumn("identity", page_digest)
    is_small = F.length("payload") < min_revisit_bytes

    # Only small payloads, which are never deduplicated, are shuffled with the page metadata.
    page_counts = hashed_pages.groupBy(
        "page_id",
        "url",
        "identity",
        F.when(~is_small, F.col("content")).alias("content"),
        F.when(is_small, F.col("payload")).alias("payload"),
        F.unhex(F.sha1("payload")).alias("sha1"),
    ).count()
    page_counts = materialize(page_counts, "page-list")
    originals = page_counts.groupBy("content").agg(
        F.max(F.struct("page_id", "identity", "url")).alias("original")
    )
    revisits_and_small_pages = (
        page_counts.join(allow_skew_split(originals), "content", "left")
        .withColumn("copy", F.expr("explode(sequence(1, count))"))
        .filter("NOT (identity <=> original.identity AND copy = 1)")
    )
    responses = top_k_per_group(
        hashed_pages.filter(~is_small),
        ["content"],
        [F.desc("page_id"), F.desc("identity")],
    ).withColumn("copy", F.lit(1))
    return revisits_and_small_pages.unionByName(
        responses, allowMissingColumns=True
    ).drop("content", "count")


def _serialize_capture(
    capture: dict, warc_date: str, settings: ArchiveSettings
) -> Iterator[bytes]:
    """Yield the WARC record for one page, followed by any continuation records."""
    record_id = _record_id(capture["identity"], capture["copy"])
    common_headers = {"WARC-Date": warc_date, "WARC-Target-URI": capture["url"]}
    original = capture["original"]
    payload = capture["payload"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        **common_headers,
        PAGE_ID_HEADER: capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{encode_base32(capture['sha1'] or sha1_digest(payload))}",
        "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
    }
    if original:
        revisit_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["identity"], copy=1),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": warc_date,
        }
        yield serialize_record(
            headers | revisit_headers,
            build_http_header(_HTML_CONTENT_TYPE, chunked=False),
        )
        return

    body = (
        encode_chunked(payload, settings.chunk_bytes)
        if settings.chunk_bytes
        else payload
    )
    block = (
        build_http_header(_HTML_CONTENT_TYPE, chunked=bool(settings.chunk_bytes)) + body
    )
    if len(block) <= settings.segment_bytes:
        yield serialize_record(headers, block)
        return
    for segment_number, start in enumerate(
        range(0, len(block), settings.segment_bytes), 1
    ):
        end = start + settings.segment_bytes
        if segment_number > 1:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(
                    capture["identity"], capture["copy"], segment_number
                ),
                **common_headers,
                "WARC-Segment-Origin-ID": record_id,
                "WARC-Segment-Total-Length": len(block) if end >= len(block) else None,
            }
        yield serialize_record(
            headers | {"WARC-Segment-Number": segment_number}, block[start:end]
        )


def _record_id(page_digest: bytes, copy: int, segment_number: int = 1) -> str:
    return (
        f"<{uuid.uuid5(uuid.UUID(bytes=page_digest), f'{copy}/{segment_number}').urn}>"
    )


def _until(remaining_bytes: int, gzip_members: Iterator[bytes]) -> Iterator[bytes]:
    """Yield ``gzip_members`` up to and including the one that exhausts ``remaining_bytes``."""
    for member in gzip_members:
        yield member
        if (remaining_bytes := remaining_bytes - len(member)) <= 0:
            return
