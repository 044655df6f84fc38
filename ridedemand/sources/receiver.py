"""Publish weights to the relocation service from the executors.

Delivery is at-least-once: a task that fails after sending will resend on retry. Each document uses
the same ``Idempotency-Key`` header across attempts, so the service can deduplicate requests.
"""

import itertools
import logging
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import itemgetter
from time import sleep

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ridedemand.runtime import checkpoint_df
from ridedemand.schemas import INT, STRING, build_schema
from ridedemand.sources import files, http
from ridedemand.sources.weight_json import weights_to_json

log = logging.getLogger(__name__)

# Takes a URL, headers, a timeout and the request body in chunks. Raises a
# TransferError if the document was not accepted.
Transport = Callable[[str, Mapping[str, str], float, Iterator[bytes]], None]

IDEMPOTENCY_HEADER = "Idempotency-Key"

_RECORDS_PER_CHUNK = 50_000
_BATCHES_PER_GROUP = 20
_OUTCOME_SCHEMA = build_schema(
    {"batch_id": STRING, "outcome": STRING, "http_status": INT, "detail": STRING}
)


class EmptyPayloadError(ValueError):
    """Raised instead of sending an empty document, which would erase the service's weights."""


@dataclass(frozen=True)
class Receiver:
    """Endpoint and retry settings for delivery. ``headers`` contains the API key."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 10
    retries: int = 3
    retry_delay_seconds: float = 600
    transport: Transport = http.post


@dataclass(frozen=True)
class DeliveryResult:
    """The number of weights sent, and one row per document and attempt with its ``outcome``."""

    row_count: int
    attempts: DataFrame


def create_folder_receiver(spark: SparkSession, folder: str, **settings) -> Receiver:
    """Create a receiver that writes each document to a shared directory instead of using HTTP."""
    return Receiver(
        files.qualify_path(spark, folder), transport=_save_document, **settings
    )


def publish_weights(
    weights: DataFrame, receiver: Receiver, batch_size: int | None = None
) -> DeliveryResult:
    """Publish ``{"weights": [...]}`` as one document, or in batches of up to ``batch_size`` rows.

    A single document is the default because the service may replace its state on each call. It
    uses one connection, but is streamed rather than fully buffered in memory. Batches are sent in
    parallel.

    Only failed documents are retried, and the retry delay does not block executors. Once retries
    are exhausted, the last failure is raised as the matching ``TransferError`` subclass.
    """
    records = checkpoint_df(weights_to_json(weights))
    row_count = records.count()
    if row_count == 0:
        raise EmptyPayloadError("there are no weights to publish")

    pending = _assign_batch_ids(records, row_count, batch_size)
    send_fn = partial(
        _send_partition, receiver, uuid.uuid4().hex, to_arrow_schema(_OUTCOME_SCHEMA)
    )
    attempts = []
    while True:
        documents = pending.repartition("batch_id").sortWithinPartitions(
            "batch_id", "record"
        )
        outcomes = checkpoint_df(documents.mapInArrow(send_fn, _OUTCOME_SCHEMA))
        attempts.append(outcomes.withColumn("attempt", F.lit(len(attempts) + 1)))
        failed_batches = outcomes.where("outcome <> 'delivered'")
        failure = failed_batches.first()
        if failure is None:
            log.info("published %d weights", row_count)
            return DeliveryResult(row_count, reduce(DataFrame.unionByName, attempts))
        log.warning(
            "delivery attempt %d: %s, %s",
            len(attempts),
            failure.outcome,
            failure.detail,
        )
        if len(attempts) > receiver.retries:
            raise {
                "timeout": http.TransferTimeout(failure.detail),
                "connection_error": http.TransferConnectionError(failure.detail),
                "http_error": http.TransferStatusError(failure.http_status),
            }[failure.outcome]
        pending = pending.join(failed_batches, "batch_id", "left_semi")
        sleep(receiver.retry_delay_seconds)


def classify_failure(error: http.TransferError) -> str:
    """Classify a transfer error as 'timeout', 'http_error' or 'connection_error'."""
    if isinstance(error, http.TransferTimeout):
        return "timeout"
    return (
        "http_error"
        if isinstance(error, http.TransferStatusError)
        else "connection_error"
    )


def _assign_batch_ids(
    records: DataFrame, row_count: int, batch_size: int | None
) -> DataFrame:
    """Add a deterministic ``batch_id`` by hashing records into small buckets and batching each."""
    if batch_size is None:
        return records.withColumn("batch_id", F.lit("all"))
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    bucket = f"pmod(xxhash64(record), {math.ceil(row_count / (batch_size * _BATCHES_PER_GROUP))})"
    row_index = f"row_number() OVER (PARTITION BY {bucket} ORDER BY record) - 1"
    return records.selectExpr(
        "record", f"{bucket} || '-' || (({row_index}) DIV {batch_size}) AS batch_id"
    )


def _send_partition(
    receiver: Receiver,
    publication: str,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for batch_id, batch_rows in itertools.groupby(rows, itemgetter("batch_id")):
        outcome = _send_document(
            receiver, f"{publication}-{batch_id}", map(itemgetter("record"), batch_rows)
        )
        yield pa.RecordBatch.from_pylist([outcome | {"batch_id": batch_id}], schema)


def _send_document(
    receiver: Receiver, document_id: str, records: Iterable[str]
) -> dict:
    headers = {
        **receiver.headers,
        "Content-Type": "application/json",
        IDEMPOTENCY_HEADER: document_id,
    }
    try:
        receiver.transport(
            receiver.url,
            headers,
            receiver.timeout_seconds,
            _serialize_document(records),
        )
    except http.TransferError as error:
        status = error.status if isinstance(error, http.TransferStatusError) else None
        return {
            "outcome": classify_failure(error),
            "http_status": status,
            "detail": str(error),
        }
    return {"outcome": "delivered"}


def _serialize_document(records: Iterable[str]) -> Iterator[bytes]:
    chunks = map(",".join, itertools.batched(records, _RECORDS_PER_CHUNK))
    text = '{"weights":[' + next(chunks)
    for chunk in chunks:
        yield text.encode()
        text = "," + chunk
    yield (text + "]}").encode()


def _save_document(
    folder: str, headers: Mapping[str, str], timeout: float, chunks: Iterator[bytes]
) -> None:
    files.SharedFile(f"{folder}/{headers[IDEMPOTENCY_HEADER]}.json").write(chunks)
