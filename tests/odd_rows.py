"""Synthetic edge-case rows to append to the source tables."""

from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.build import (
    parse_ts,
    make_dispatch,
    make_export,
    make_request,
    stand,
    weight,
)

MAX_INT64_ID = 2**63 - 1


def _make_raw_row(line_no: int, **fields) -> dict:
    return {
        "export_id": 1,
        "line_no": line_no,
        "fetched_at": parse_ts("2026-05-29 17:00"),
        **fields,
    }


EDGE_CASE_ROWS = {
    "taxi_stands": [
        stand("", 37.69, 127.19, district=""),
        stand("not a number", nan, 127.0),
        stand("endless", 37.5, inf),
        stand("swapped", 127.0, 37.5),
        stand("west twin", 37.625, 126.875 - 2**-14),
        stand("east twin", 37.625, 126.875 + 2**-14),
        # The first of these IDs sorts lower by code point but higher by UTF-16 code unit.
        stand("\uff5e", 37.4, 126.8),
        stand("\U0001f695", 37.4, 126.8),
    ],
    "stand_imports": [
        stand("", 37.69, 127.19, district=None),
        stand("not a number", nan, 127.0),
        stand("\U0001f695" * 50, 37.45, 126.85),
        stand("\U0001f695" * 51, 37.45, 126.85),
        stand("east twin"),
    ],
    "dispatch_requests": [
        make_request(1, 37.4, 126.8, end_latitude=37.7, end_longitude=127.2, user_id=1),
        make_request(1, 37.4, 126.8, end_latitude=37.7, end_longitude=127.2, user_id=1),
        make_request(
            1,
            37.7,
            127.2,
            "2026-05-10 00:10",
            end_latitude=nan,
            end_longitude=127.0,
            user_id=1,
        ),
        make_request(
            2, 37.625, 126.875, "2026-05-10 00:20:00.000001", user_id=1, status=""
        ),
        make_request(3, nan, 127.0),
        make_request(4, 37.5, -inf),
        make_request(5, 90.0, -180.0),
        make_request(6, -37.5, -53.0),
        make_request(-7, 37.69, 127.19, "1969-12-31 23:59:59.5", user_id=-1),
        make_request(None, user_id=-1, when="1970-01-01 00:09:59.6"),
        make_request(9, user_id=-1, when="0900-01-01 00:00"),
        make_request(
            MAX_INT64_ID,
            37.4,
            126.8,
            updated_at=parse_ts("2026-05-10 00:00"),
            status="B",
        ),
        make_request(
            MAX_INT64_ID,
            37.4,
            126.8,
            "2026-05-12 00:00",
            updated_at=parse_ts("2026-05-10 00:00"),
        ),
    ],
    "dispatches": [
        make_dispatch(1, "2026-05-28 17:00", dispatch_id=1, stand_id="endless"),
        make_dispatch(1, "2026-05-28 17:00", dispatch_id=1, stand_id="endless"),
        make_dispatch(MAX_INT64_ID, "2026-05-28 17:00", dispatch_id=1, stand_id=""),
        make_dispatch(1, "2026-05-28 16:59:59.999999", stand_id="swapped"),
        make_dispatch(1, "2026-05-10 00:30", car_number="a", stand_id=None),
        make_dispatch(1, "2026-05-10 00:30", car_number=None, stand_id="a"),
        make_dispatch(2, "2026-05-29 17:00"),
        make_dispatch(2, "2026-05-22 17:00"),
        make_dispatch(2, "2026-05-15 03:00", stand_id=""),
        make_dispatch(2, "2026-05-15 02:59:59.999999", stand_id=""),
        make_dispatch(3),
        make_dispatch(9, "0900-01-01 00:00"),
        # Deliberately has no matching request: as a pickup, it would fall in the open-ended window of every later nightly run.
        make_dispatch(99, "9999-01-01 00:00"),
        make_dispatch(4),
        make_dispatch(8, "2026-04-01 00:00"),
        make_dispatch(-7, "1970-01-01 00:29:59.5"),
    ],
    "stand_weight_history": [
        weight("", "2026-05-15 03:00", 0.1 + 0.2, latitude=nan, longitude=inf),
        weight("", "2026-05-15 02:30", 1e-300),
        weight('quote " and \\', "2026-03-01 00:00"),
    ],
    "request_export_rows": [
        _make_raw_row(
            1,
            request_id="8",
            requested_at="2026-04-01 00:00:00",
            start_latitude="3.75E+1",
            start_longitude="127.",
        ),
        _make_raw_row(
            2,
            request_id="-7.00",
            requested_at="2026-05-03T09:00:00+09",
            updated_at="2026-05-04 00:00:00Z",
        ),
        _make_raw_row(
            3,
            request_id=f"+000{MAX_INT64_ID}",
            requested_at="2026-05-01 00:00:00",
            updated_at="2026-05-10 00:00:00",
        ),
        _make_raw_row(
            4,
            request_id="1\n",
            fare=" ",
            distance_km="1e999",
            status="x" * 51,
            route_path="1,2",
        ),
    ],
    "dispatch_export_rows": [
        _make_raw_row(
            1, request_id="3", created_at="2026-05-29 12:00:00+09:00", status=""
        ),
        _make_raw_row(2, request_id="2", created_at="2026-05-28 17:00:00"),
        _make_raw_row(3, request_id="2", created_at="2026-05-28 16:59:59.999999"),
        _make_raw_row(
            4,
            estimated_ride_time="2147483648",
            created_at="2026-05-28",
            pickup_route_path="NaN",
        ),
    ],
    "export_responses": [
        make_export(1, "requested_at\n2026-05-03 00:00:00\n", when="2026-05-03 17:00"),
        make_export(2, "id\n1\n", kind="../stands", when="2026-05-03 17:00"),
        make_export(3, None, when="2026-05-03 17:00", http_status=399),
    ],
}


def write_with_edge_case_rows(source_dir: Path, target_dir: Path) -> None:
    for name, rows in EDGE_CASE_ROWS.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        combined_table = pa.concat_tables(
            [source_table, pa.Table.from_pylist(rows, source_table.schema)]
        )
        pq.write_table(combined_table, target_dir / f"{name}.parquet")
