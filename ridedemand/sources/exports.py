"""Parse gzip CSV exports and validate them before loading.

An exports DataFrame has ``export_id``, ``kind``, ``fetched_at``, ``http_status`` and either the
``body`` or the ``path`` of a landed file.

Spark's CSV reader tolerates input that must be rejected here: it replaces invalid UTF-8, closes an
unterminated quote at EOF and maps columns by position. Instead, each task only decompresses an
export and parses it into string columns with Arrow, one block at a time. Casting, validation and
counting run after a shuffle, which distributes even a single large export across the cluster.
"""

import codecs
import csv
import gzip
import io
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import chain

import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ridedemand.operators.conform import validate_rows, conform
from ridedemand.operators.skew import repartition_across_cluster
from ridedemand.runtime import create_small_df
from ridedemand.schemas import (
    BIGINT,
    DISPATCHES,
    EXPORT_TABLES,
    REQUESTS,
    STRING,
    Table,
    build_schema,
)
from ridedemand.sources import files
from ridedemand.sources.http import FIRST_ERROR_STATUS

_BLOCK_BYTES = 4 << 20
_CORRUPT_FILE_ERRORS = (
    gzip.BadGzipFile,
    EOFError,
    zlib.error,
    UnicodeDecodeError,
    csv.Error,
    pa.ArrowInvalid,
)

# A field is quoted (with embedded quotes doubled), unquoted or empty.
_FIELD_PATTERN = rb'(?:(?:"[^"]*+")++|[^",\r\n][^,\r\n]*+|)'
_RECORD_RE = re.compile(rb"%b(?:,%b)*+[\r\n]" % (_FIELD_PATTERN, _FIELD_PATTERN))
_RECORDS_RE = re.compile(rb"(?:%b)*+" % _RECORD_RE.pattern)


def parse_exports(exports: DataFrame, table: Table) -> DataFrame:
    """Parse exports into one row of strings per record, mapped to ``table``'s columns by header.

    Each export ends with a status row whose ``line_no`` is null and whose ``file_state`` is
    'unreadable', 'bad_header' or 'sound'. Records parsed before any corruption are still returned.
    """
    schema = build_schema(
        {"export_id": BIGINT, "line_no": BIGINT, "file_state": STRING}
        | dict.fromkeys(table.columns, STRING)
    )
    if "body" in exports.columns:
        sources = exports.select("export_id", "body")
    else:
        sources = repartition_across_cluster(
            exports.select("export_id", "path"), "export_id"
        )
    records = sources.mapInArrow(
        partial(_parse_partition, table, to_arrow_schema(schema)), schema
    )
    return records.repartition("export_id", "line_no")


def validate_records(
    exports: DataFrame, table: Table, source_tz: str = "UTC"
) -> DataFrame:
    """Run :func:`parse_exports` on successful downloads, cast the fields and add ``is_valid``."""
    records = parse_exports(
        exports.where(F.col("http_status") < FIRST_ERROR_STATUS), table
    )
    validated = validate_rows(
        records, table, ["export_id", "line_no", "file_state"], source_tz
    )
    return validated.drop("raw_fields", "faults")


def compute_verdicts(exports: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each export's ``verdict`` from :func:`validate_records`. Only 'ok' is loadable."""
    export_stats = records.groupBy("export_id").agg(
        F.expr("count(line_no) AS found"),
        F.expr("count_if(line_no IS NOT NULL AND NOT is_valid) AS invalid"),
        F.expr("bool_or(file_state = 'unreadable') AS is_unreadable"),
        F.expr("bool_or(file_state = 'bad_header') AS has_bad_header"),
    )
    verdict_expr = """
        CASE
            WHEN found IS NULL THEN 'http_error'
            WHEN is_unreadable THEN 'unreadable'
            WHEN found = 0 THEN 'empty'
            WHEN has_bad_header THEN 'bad_header'
            WHEN invalid > 0 THEN 'bad_record'
            ELSE 'ok'
        END
    """
    path_expr = "path" if "path" in exports.columns else "string(NULL) AS path"
    export_metadata = exports.selectExpr("export_id", "kind", "fetched_at", path_expr)
    return (
        export_metadata.join(export_stats, "export_id", "left")
        .withColumn("verdict", F.expr(verdict_expr))
        .selectExpr(
            *export_metadata.columns,
            "verdict",
            "if(verdict <> 'unreadable', found, NULL) AS records",
            "if(verdict IN ('bad_record', 'ok'), invalid, NULL) AS bad_records",
        )
    )


def validate_exports(exports: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """Validate all request and dispatch exports and return one verdict per export."""
    verdicts = []
    for kind, table in EXPORT_TABLES.items():
        kind_exports = exports.where(F.col("kind") == kind)
        verdicts.append(
            compute_verdicts(
                kind_exports, validate_records(kind_exports, table, source_tz)
            )
        )
    return reduce(DataFrame.unionByName, verdicts).drop("path")


def has_failed() -> Column:
    """Return a predicate for verdicts that indicate missing data. Empty exports are not failures."""
    return F.expr("verdict NOT IN ('ok', 'empty')")


def read_export(
    spark: SparkSession, paths: Sequence[str], table: Table, source_tz: str = "UTC"
) -> DataFrame:
    """Read typed records from export files. Headers may differ; invalid input fails the job."""
    indexed_paths = enumerate(files.qualify_path(spark, path) for path in paths)
    records = parse_exports(
        create_small_df(spark, indexed_paths, "export_id bigint, path string"), table
    )
    error_expr = "raise_error(file_state || ' export at position ' || export_id)"
    data_rows = records.where(
        f"if(file_state <> 'sound', {error_expr}, line_no IS NOT NULL)"
    )
    return conform(data_rows.selectExpr(*table.columns), table, source_tz)


def read_request_export(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return read_export(spark, paths, REQUESTS)


def read_dispatch_export(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return read_export(spark, paths, DISPATCHES)


def _parse_partition(
    table: Table, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for export in (row for batch in batches for row in batch.to_pylist()):
        for block in _parse_export(export, table):
            columns = dict(zip(block.column_names, block.columns))
            columns["export_id"] = pa.repeat(export["export_id"], len(block))
            arrays = [
                columns.get(field.name, pa.nulls(len(block), field.type))
                for field in schema
            ]
            yield from pa.table(arrays, schema).to_batches()


def _parse_export(export: dict, table: Table) -> Iterator[pa.Table]:
    """Yield blocks of numbered records, then a status row. Missing columns are omitted."""
    try:
        blocks = filter(
            None, (block.lstrip(b"\r\n") for block in _iter_record_blocks(export))
        )
        first_block = next(blocks, b"")
        if not (header_match := _RECORD_RE.match(first_block)):
            raise csv.Error("no header")
        csv.field_size_limit(2**31 - 1)
        [header] = csv.reader([header_match[0].decode()])
        column_indices = {
            name: header.index(name) for name in table.columns if name in header
        }
        record_count = 0
        for block in chain([first_block[header_match.end() :]], blocks):
            parsed = _parse_csv_block(block, len(header))
            line_no = pa.arange(record_count + 1, record_count + 1 + len(parsed))
            yield pa.table(
                {"line_no": line_no}
                | {name: parsed[i] for name, i in column_indices.items()}
            )
            record_count += len(parsed)
        is_valid_header = (
            len(column_indices) == len(header) and table.day_column in column_indices
        )
        state = "sound" if is_valid_header or record_count == 0 else "bad_header"
    except _CORRUPT_FILE_ERRORS:
        state = "unreadable"
    yield pa.table({"file_state": [state]})


def _iter_record_blocks(export: dict) -> Iterator[bytes]:
    """Decompress an export and yield blocks aligned to record boundaries."""
    path = export.get("path")
    source = (
        files.SharedFile(path).open() if path else io.BytesIO(export.get("body") or b"")
    )
    with source, gzip.open(source) as stream:
        buffer = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
        while chunk := stream.read(max(_BLOCK_BYTES, len(buffer))):
            buffer += chunk
            end = _RECORDS_RE.match(buffer).end()
            yield buffer[:end]
            buffer = buffer[end:]
    if not _RECORDS_RE.fullmatch(buffer + b"\n"):
        raise csv.Error("a quote is open or misplaced")
    yield buffer + b"\n"


def _parse_csv_block(block: bytes, num_columns: int) -> pa.Table:
    """Parse a CSV block into string columns. Raise on invalid UTF-8 or a wrong field count."""
    names = list(map(str, range(num_columns)))
    # Prepend a blank line so Arrow does not treat the start of a record as a byte order mark.
    return arrow_csv.read_csv(
        pa.BufferReader(b"\n" + block),
        arrow_csv.ReadOptions(
            column_names=names, block_size=len(block) + 2, use_threads=False
        ),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(column_types=dict.fromkeys(names, pa.string())),
    )
