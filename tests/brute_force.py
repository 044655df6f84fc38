"""Python reference implementations for what SQL cannot express, sharing no logic with the library."""

import csv
import gzip
import io
import json
import math
import re
import zlib
from collections import defaultdict

import pyarrow.parquet as pq

from ridedemand.schemas import BIGINT, DOUBLE, EXPORT_TABLES, INT, TIMESTAMP, Table
from tests.build import parse_ts

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d(:\d\d)?)?"
)


def distance_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    def to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(
            min(
                math.dist(to_unit_vector(lat1, lon1), to_unit_vector(lat2, lon2)) / 2, 1
            )
        )
    )


def parse_field(table: Table, name: str, text: str):
    """Parse a field into its column's type. Raise ValueError if it is invalid for the table."""
    data_type = table.types[name]
    stripped = text.strip(" ")
    if not text and name != table.day_column:
        return None
    if data_type in (BIGINT, INT) and re.fullmatch(r"[+-]?[0-9]+(\.0+)?", stripped):
        limit = 2**63 if data_type == BIGINT else 2**31
        if -limit <= (number := int(stripped.partition(".")[0])) < limit:
            return number
    if (
        data_type == DOUBLE
        and re.fullmatch(r"[0-9eE.+-]+", stripped)
        and math.isfinite(float(stripped))
    ):
        return float(stripped)
    if data_type == TIMESTAMP and re.fullmatch(_TIMESTAMP_PATTERN, stripped):
        return parse_ts(stripped)
    if name in table.json_columns:
        json.loads(text, parse_constant=int)
        return text
    if 0 < len(text) <= table.max_lengths.get(name, 0):
        return text
    raise ValueError(text)


def validate_download(
    download: dict,
) -> tuple[str, int | None, int | None, list[tuple]]:
    """Return a download's validation status, record count, bad record count and rows to load."""
    table = EXPORT_TABLES[download["kind"]]
    if download["http_status"] is None or download["http_status"] >= 400:
        return "http_error", None, None, []
    csv.field_size_limit(2**31 - 1)
    try:
        text = gzip.decompress(download["body"] or b"").decode("utf-8-sig")
        header, *records = (
            r for r in csv.reader(io.StringIO(text, newline=""), strict=True) if r
        )
        record_dicts = [dict(zip(header, record, strict=True)) for record in records]
    except (OSError, EOFError, ValueError, csv.Error, zlib.error):
        return "unreadable", None, None, []
    if not records:
        return "empty", 0, None, []
    names = set(header)
    if (
        len(names) < len(header)
        or names - set(table.columns)
        or table.day_column not in names
    ):
        return "bad_header", len(records), None, []
    rows = []
    for record in record_dicts:
        try:
            rows.append(
                tuple(
                    parse_field(table, name, record.get(name, ""))
                    for name in table.columns
                )
            )
        except ValueError:
            continue
    if len(rows) < len(records):
        return "bad_record", len(records), len(records) - len(rows), []
    return "ok", len(records), 0, rows


def read_downloads(folder: str) -> list[dict]:
    downloads = pq.read_table(f"{folder}/export_responses.parquet").to_pylist()
    return [download for download in downloads if download["kind"] in EXPORT_TABLES]


def expected_loaded_rows(downloads: list[dict], kind: str) -> list[tuple]:
    """Return the rows expected to load for one export kind, each with its UTC date."""
    table = EXPORT_TABLES[kind]
    ts_index = table.columns.index(table.day_column)
    return [
        (*row, row[ts_index].date())
        for d in downloads
        if d["kind"] == kind
        for row in validate_download(d)[3]
    ]


def expected_daily_summary(downloads: list[dict]) -> list[tuple]:
    """Summarize loaded rows by kind and day: row count, distinct requests, min and max timestamp."""
    groups = defaultdict(list)
    for kind, table in EXPORT_TABLES.items():
        for *values, day in expected_loaded_rows(downloads, kind):
            row = dict(zip(table.columns, values))
            groups[kind, day].append((row["request_id"], row[table.day_column]))
    summary = []
    for key, rows in groups.items():
        ids, timestamps = zip(*rows)
        summary.append(
            (*key, len(rows), len(set(ids) - {None}), min(timestamps), max(timestamps))
        )
    return summary
