"""Query tests on a small synthetic dataset with hand-computed expected results.

All points lie on one meridian, so distance is the latitude difference times KM_PER_DEGREE.
"""

import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from ridedemand.plans.demand import get_top_stands
from ridedemand.plans.siting import find_uncovered_hotspots
from ridedemand.queries import stands, weights
from ridedemand.queries.inputs import DISPATCH_ROWS, STAND_IMPORTS
from ridedemand.runtime import create_small_df
from ridedemand.schemas import DEMAND, DISPATCHES, HISTORY, REQUESTS, STANDS
from tests.build import parse_ts, make_dispatch, make_request, make_rides, stand, weight
from tests.compare import assert_same_rows

KM_PER_DEGREE = 6371 * math.pi / 180


def seoul_timestamp(day_and_time: str) -> str:
    """Return a Seoul timestamp string in May 2026, when the 22nd and 29th are Fridays."""
    return f"2026-05-{day_and_time}+09:00"


def may(day: int) -> date:
    return date(2026, 5, day)


def make_trip_request(request_id, start_lat, end_lat, local_time) -> dict:
    return make_request(
        request_id,
        start_lat,
        when=seoul_timestamp(local_time),
        end_latitude=end_lat,
        end_longitude=127.0,
    )


def make_rush_hour_weight(stand_id, run_at, value, latitude=None) -> dict:
    coordinates = {"latitude": latitude, "longitude": latitude and 127.0}
    return weight(stand_id, str(run_at), value, time_zone=0, **coordinates)


def make_export_record(export_id, line_no, created_at) -> dict:
    lineage = {
        "export_id": export_id,
        "line_no": line_no,
        "fetched_at": parse_ts("2026-05-29 17:00"),
    }
    return lineage | {"created_at": created_at}


WEEK_BEFORE, EIGHT, RUSH_END, TEN, DAY_END, NEXT_DAY = (
    parse_ts(seoul_timestamp(time))
    for time in (
        "22 07:00",
        "29 08:00",
        "29 09:59:59",
        "29 10:00",
        "30 01:59:59",
        "30 02:00",
    )
)
RUN_1 = WEEK_BEFORE
RUN_2 = parse_ts(seoul_timestamp("25 00:00"))
RUN_3 = parse_ts(seoul_timestamp("25 23:00"))
RUN_4 = TEN

TOWN_TABLES = [
    (
        STANDS,
        [
            stand("A", 37.5, 127.0, district="North"),
            stand("C", 37.6, 127.0),
            stand("B", 37.6, 127.0, district="North "),
            stand("D", 37.69, 127.0),
            stand("N", district="North"),
        ],
    ),
    (
        STAND_IMPORTS,
        [
            stand("E", 37.52, 127.0),
            stand("B", 37.55, 127.0),
            *[stand("D", 37.4, 127.0)] * 2,
        ],
    ),
    (
        REQUESTS,
        [
            make_trip_request(1, 37.5, 37.6, "22 06:59"),
            *[make_trip_request(2, 37.52, 37.51, "29 07:00")] * 2,
            make_trip_request(3, 37.61, None, "29 07:00"),
            make_trip_request(4, 37.7, 37.4, "30 01:00"),
            make_trip_request(5, 37.71, 37.5, "30 01:00"),
            make_trip_request(6, 37.5, 37.6, "29 09:59"),
            make_trip_request(None, 37.5, 37.6, "29 07:00"),
        ],
    ),
    (
        DISPATCHES,
        [
            make_dispatch(
                request_id, str(created_at), dispatch_id=dispatch_id, stand_id=stand_id
            )
            for dispatch_id, request_id, created_at, stand_id in [
                (10, 1, WEEK_BEFORE, "A"),
                *[(11, 2, RUSH_END, "B")] * 2,
                (None, 3, TEN, "a"),
                (13, 4, DAY_END, None),
                (14, 5, NEXT_DAY, "A"),
                (15, 99, NEXT_DAY, "N"),
                (16, None, EIGHT, "A"),
            ]
        ],
    ),
    (
        HISTORY,
        [
            make_rush_hour_weight("A", RUN_1, 0.2, 37.5),
            make_rush_hour_weight("B", RUN_1, 0.8, 37.6),
            make_rush_hour_weight("A", RUN_2, 1.0, math.nan),
            make_rush_hour_weight("007", RUN_2, 1.0, 1.0),
            make_rush_hour_weight("A", RUN_3, 0.5, 37.5),
            make_rush_hour_weight("N", RUN_3, 0.0),
            make_rush_hour_weight("B", RUN_3, 0.7, 37.6),
            make_rush_hour_weight("B", RUN_4, 0.1, 37.6),
        ],
    ),
    (
        DISPATCH_ROWS,
        [
            make_export_record(1, 1, "2026-05-28 17:00:00"),
            make_export_record(1, 2, "2026-05-28 16:59:59.5"),
            make_export_record(1, 3, "2026-05-29T01:59:59.5+09:00"),
            make_export_record(1, 4, "never"),
            make_export_record(2, 1, "2026-05-29 17:00:01"),
            make_export_record(3, 1, None),
        ],
    ),
]


def write_tables(folder, tables) -> str:
    for table, rows in tables:
        arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(table.schema))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def test_top_stands_breaks_ties_by_id_and_computes_share_over_all_stands(spark):
    cells = [
        (stand_id, 4, 0, 0, 9 if stand_id == "z" else 1) for stand_id in "zjihgfedcbaZ"
    ]
    assert_same_rows(
        get_top_stands(create_small_df(spark, cells, DEMAND.schema)).drop(
            "day_of_week", "time_zone"
        ),
        [
            (1, "z", 9, 0.45),
            *(
                (rank, stand_id, 1, 0.05)
                for rank, stand_id in enumerate("Zabcdefgh", 2)
            ),
        ],
    )


def test_diagonally_adjacent_grid_cells_form_one_hotspot(spark):
    requests = [
        make_request(n, (19200 + n) / 512, (65024 + n) / 512) for n in (0, 1, 3)
    ]
    rides = make_rides(
        spark,
        [make_dispatch(n) for n in (0, 1, 3)],
        requests,
        [stand("A", 37.7, 127.0)],
    )
    assert_same_rows(
        find_uncovered_hotspots(rides).drop("longitude"),
        [(19200, 65024, 2, 2, 19200.5 / 512), (19203, 65027, 1, 1, 19203 / 512)],
    )
