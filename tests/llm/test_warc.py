"""The pages and intentionally corrupted archives in this file are synthetic test data."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime
from pathlib import Path

import pytest

from ridedemand.llm.queries import archived_pages
from ridedemand.llm.warc_format import extract_http_payload
from ridedemand.llm.warc_reader import build_catalogue, list_archives, read_archives
from ridedemand.llm.warc_writer import ArchiveSettings, write_archives
from ridedemand.runtime import create_small_df
from tests.llm.build import to_multiset, make_random_text, with_conflicting_columns

NOON = datetime(2026, 5, 1, 12, tzinfo=UTC)
CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def pages(spark, rows):
    return create_small_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)


def get_payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(block, **headers):
    header_lines = "".join(
        f"WARC-{key.replace('_', '-')}: {value}\r\n" for key, value in headers.items()
    )
    return (
        f"WARC/1.0\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def segment(origin_id, number, block, total=None):
    if number == 1:
        return record(block, Type="resource", Record_ID=origin_id, Segment_Number=1)
    final_headers = {} if total is None else {"Segment_Total_Length": total}
    return record(
        block,
        Type="continuation",
        Segment_Origin_ID=origin_id,
        Segment_Number=number,
        **final_headers,
    )


def test_edge_case_pages_round_trip_with_small_chunks_segments_and_files(
    spark, tmp_path
):
    long_html = make_random_text(1, 30_000, "aé한😀")
    warc_like_html = "0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    rows = [
        (1, "http://a.invalid/", long_html),
        (2, "http://b.invalid/\r\nWARC-Type: x", warc_like_html),
        (3, None, None),
        (4, "http://c.invalid/", ""),
        *[(5, "http://d.invalid/", "same")] * 2,
        (-6, "http://e.invalid/é", "same"),
        (None, "http://f.invalid/", "same"),
        (None, None, "nameless"),
    ]
    settings = ArchiveSettings(chunk_bytes=7, segment_bytes=100, file_bytes=200_000)
    output_dir = str(tmp_path / "with space")
    files = write_archives(
        with_conflicting_columns(pages(spark, rows)), output_dir, NOON, settings
    )
    assert files.count() > 5

    records = read_archives(list_archives(spark, output_dir))
    payloads = dict(
        records.filter("page_id IN (1, 2)").select("page_id", "payload").collect()
    )
    assert payloads == {1: long_html.encode(), 2: warc_like_html.encode()}
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    catalogue = build_catalogue(records)
    assert to_multiset(
        catalogue.filter("status = 'ok'").select(columns)
    ) == to_multiset(
        [
            (1, *get_payload_length_and_digest(long_html), "response", None),
            (2, *get_payload_length_and_digest(warc_like_html), "response", None),
            (3, *get_payload_length_and_digest(""), "revisit", 4),
            (4, *get_payload_length_and_digest(""), "response", None),
            (5, *get_payload_length_and_digest("same"), "response", None),
            *(
                (page_id, *get_payload_length_and_digest("same"), "revisit", 5)
                for page_id in (5, -6, None)
            ),
            (None, *get_payload_length_and_digest("nameless"), "response", None),
        ]
    )
    assert catalogue.select("record_id").distinct().count() == len(rows)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (4, "u", "abc"),
    ]
    settings = ArchiveSettings(chunk_bytes=0, min_revisit_bytes=3)
    files = write_archives(pages(spark, rows), str(tmp_path / "new"), NOON, settings)
    assert to_multiset(
        read_archives(files).select("page_id", "payload")
    ) == to_multiset([(1, b"ab"), (2, b"ab"), (2, b"ab"), (3, None), (4, b"abc")])
    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in Path(tmp_path).rglob("*.gz")
    )
    assert warc_bytes.count(b"WARC-Date: 2026-05-01T12:00:00Z\r\n") == 5
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, rows), str(tmp_path / "new"), NOON)


def test_reassembles_segments_across_files_and_reports_corruption_status(
    spark, tmp_path
):
    first_file_records = [
        segment("sound", 3, b"\xff!", total=6),
        segment("sound", 1, b"ab"),
        *(
            segment(record_id, 1, b"ab")
            for record_id in ("gap", "endless", "short", "forked", "large")
        ),
        record(
            b"x",
            Type="resource",
            Record_ID="altered",
            Payload_Digest="sha1:" + "A" * 32,
        ),
        record(b"", Type="revisit", Record_ID="lonely", Refers_To="nowhere"),
    ]
    second_file_records = [
        *[segment("sound", 2, b"cd")] * 2,
        segment("gap", 3, b"ef", total=6),
        segment("endless", 2, b"cd"),
        segment("headless", 2, b"cd", total=4),
        segment("short", 2, b"c", total=4),
        segment("forked", 2, b"cd", total=4),
        segment("forked", 2, b"CD", total=4),
        segment("large", 2, b"0123456789", total=12),
        record(b"cut off here", Type="resource", Record_ID="cut")[:-9],
    ]
    (tmp_path / "1.warc.gz").write_bytes(
        b"".join(map(gzip.compress, first_file_records))
    )
    (tmp_path / "2.warc").write_bytes(b"".join(second_file_records))
    records = read_archives(list_archives(spark, str(tmp_path)), max_record_bytes=10)
    assert records.filter("record_id = 'sound'").first().payload == b"abcd\xff!"
    assert to_multiset(
        build_catalogue(records).select("record_id", "status")
    ) == to_multiset(
        [
            ("sound", "ok"),
            *(
                (record_id, "missing_segment")
                for record_id in ("gap", "endless", "headless")
            ),
            ("short", "length_mismatch"),
            ("forked", "conflicting_segments"),
            ("large", "oversized"),
            ("altered", "digest_mismatch"),
            ("lonely", "missing_original"),
            (None, "unreadable"),
        ]
    )


def test_payload_excludes_chunk_extensions_and_trailers():
    body = b"4;name=value\r\nab\r\n\r\nA\r\n0123456789\r\n0\r\nExpires: never\r\n\r\n"
    assert extract_http_payload(CHUNKED_RESPONSE_HEADERS + body) == b"ab\r\n0123456789"


@pytest.mark.parametrize(
    "body", [b"", b"2\r\nab\r\n", b"5\r\nab\r\n0\r\n\r\n", b"f" * 30 + b"\r\n"]
)
def test_rejects_malformed_chunks(body):
    with pytest.raises(ValueError):
        extract_http_payload(CHUNKED_RESPONSE_HEADERS + body)


def test_empty_input_returns_no_records(spark, tmp_path):
    files = write_archives(pages(spark, []), str(tmp_path / "new"), NOON)
    assert build_catalogue(read_archives(files)).isEmpty()


def test_query_round_trips_all_pages(spark, tables, stored):
    rows = sorted(stored("pages", "page_id", "html"))
    max_id_by_html = {html: page_id for page_id, html in rows}
    assert to_multiset(archived_pages(spark, tables)) == to_multiset(
        (
            (page_id, *get_payload_length_and_digest(html), "response", None, "ok")
            if max_id_by_html[html] == page_id
            else (
                page_id,
                *get_payload_length_and_digest(html),
                "revisit",
                max_id_by_html[html],
                "ok",
            )
        )
        for page_id, html in rows
    )
