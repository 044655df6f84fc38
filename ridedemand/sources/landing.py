"""Download exports to a landing directory on the executors."""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ridedemand.operators.skew import repartition_across_cluster
from ridedemand.runtime import checkpoint_df, create_small_df
from ridedemand.schemas import BIGINT, INT, STRING, TIMESTAMP, build_schema
from ridedemand.sources import files
from ridedemand.sources.http import (
    FIRST_ERROR_STATUS,
    TransferConnectionError,
    TransferStatusError,
    TransferError,
    network_errors,
    open_url,
)

# Takes a download row, headers and a timeout. Yields the response body in chunks, or
# raises a TransferError.
Transport = Callable[
    [dict, Mapping[str, str], float], AbstractContextManager[Iterable[bytes]]
]

_CHUNK_BYTES = 1 << 20
_HTTP_OK = 200
_MAX_FILE_AGE = "365000d"
_LISTING_SCHEMA = build_schema({"path": STRING, "modificationTime": TIMESTAMP})
_REPORT_SCHEMA = build_schema(
    {
        "export_id": BIGINT,
        "kind": STRING,
        "fetched_at": TIMESTAMP,
        "http_status": INT,
        "outcome": STRING,
        "file_name": STRING,
        "path": STRING,
        "byte_count": BIGINT,
        "sha256": STRING,
    }
)


@contextmanager
def over_http(
    download: dict, headers: Mapping[str, str], timeout: float
) -> Iterator[Iterable[bytes]]:
    """Stream the response body from the download's ``url``."""

    def iter_chunks() -> Iterator[bytes]:
        with network_errors():
            yield from iter(partial(response.read, _CHUNK_BYTES), b"")
        if response.length:
            raise TransferConnectionError("the answer ended early")

    with open_url(download["url"], headers, timeout) as response:
        yield iter_chunks()


@contextmanager
def as_recorded(
    download: dict, headers: Mapping[str, str], timeout: float
) -> Iterator[Iterable[bytes]]:
    """Replay the ``http_status`` and ``body`` recorded in the download row."""
    status = download["http_status"]
    if status is None:
        raise TransferConnectionError("no answer was recorded")
    if status >= FIRST_ERROR_STATUS:
        raise TransferStatusError(status)
    yield [download["body"] or b""]


@dataclass(frozen=True)
class ExportService:
    """Connection settings for the export service. ``headers`` contains the API key."""

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60
    transport: Transport = over_http


def fetch_exports(
    downloads: DataFrame, landing: str, service: ExportService
) -> DataFrame:
    """Download each export to ``<landing>/kind=<kind>/<export_id>.csv.gz`` and return a report.

    ``downloads`` has ``export_id``, ``kind``, ``url`` and ``fetched_at``. The ``outcome`` is
    'landed', 'http_error' or 'no_response', and only successful downloads create a file. Existing
    files are not downloaded again. The report is an exports DataFrame, ready to load.
    """
    spark = downloads.sparkSession
    download_fn = partial(
        _download_partition,
        files.qualify_path(spark, landing),
        service,
        to_arrow_schema(_REPORT_SCHEMA),
    )
    return checkpoint_df(
        repartition_across_cluster(downloads, "export_id").mapInArrow(
            download_fn, _REPORT_SCHEMA
        )
    )


def read_landing_stream(
    spark: SparkSession, landing: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Return a streaming exports DataFrame with one row per landed file.

    Files are only listed here; their contents are read at load time. Spark ignores names starting
    with a dot or an underscore, which excludes temporary files. A zero-byte file triggers a
    micro-batch but produces no row: see :func:`list_empty_files`.
    """
    files.make_folder(spark, landing)
    listing = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
        # Spark would otherwise skip files that are moved in with an old modification time.
        .option("maxFileAge", _MAX_FILE_AGE)
        .load(landing)
    )
    return _listing_to_exports(listing, files.qualify_path(spark, landing))


def list_empty_files(spark: SparkSession, landing: str) -> DataFrame:
    """List zero-byte landed files, which Spark's readers skip, as an exports DataFrame."""
    root = files.qualify_path(spark, landing)
    schema = to_arrow_schema(_LISTING_SCHEMA)

    def find_empty_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for relative_path, file_info in files.SharedFile(root).files_below():
            if file_info.size == 0 and not any(
                part[0] in "._" for part in relative_path.split("/")
            ):
                yield pa.record_batch(
                    [[f"{root}/{relative_path}"], [file_info.mtime]], schema=schema
                )

    root_df = create_small_df(spark, [(root,)], "root string").coalesce(1)
    return _listing_to_exports(
        root_df.mapInArrow(find_empty_files, _LISTING_SCHEMA), root
    )


def _listing_to_exports(listing: DataFrame, root: str) -> DataFrame:
    """Convert a file listing to an exports DataFrame.

    ``export_id`` is parsed from paths in the :func:`fetch_exports` layout; otherwise it is a hash
    of the relative path. ``kind`` comes from the enclosing ``kind=`` directory, or is empty.
    """
    relative_path = F.substr("path", F.lit(len(root) + 2))
    parsed_id = F.regexp_extract(
        relative_path, r"\Akind=[^/]*/(0|-?[1-9]\d*)\.csv\.gz\z", 1
    ).try_cast(BIGINT)
    return listing.select(
        F.coalesce(parsed_id, F.xxhash64(relative_path)).alias("export_id"),
        F.regexp_extract(relative_path, "(?:^|/)kind=([^/]*)/", 1).alias("kind"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(_HTTP_OK).alias("http_status"),
        "path",
    )


def _download_partition(
    landing: str,
    service: ExportService,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        report = [
            download | _download_export(landing, service, download)
            for download in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(report, schema)


def _download_export(landing: str, service: ExportService, download: dict) -> dict:
    file_name = (
        f"kind={quote(download['kind'], safe='')}/{download['export_id']}.csv.gz"
    )
    path = f"{landing}/{file_name}"
    file = files.SharedFile(path)
    try:
        if not file.exists():
            with service.transport(
                download, service.headers, service.timeout_seconds
            ) as body:
                file.write(body)
    except TransferStatusError as error:
        return {"outcome": "http_error", "http_status": error.status}
    except TransferError:
        return {"outcome": "no_response", "http_status": None}

    digest, size = hashlib.sha256(), 0
    with file.open() as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            digest.update(chunk)
            size += len(chunk)
    return {
        "outcome": "landed",
        "http_status": _HTTP_OK,
        "file_name": file_name,
        "path": path,
        "byte_count": size,
        "sha256": digest.hexdigest(),
    }
