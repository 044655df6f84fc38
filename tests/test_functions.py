"""Tests for date/time, distance and field-parsing expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ridedemand.config import BoundingBox
from ridedemand.functions import clock, fields
from ridedemand.functions.geo import haversine_km, in_bbox
from ridedemand.runtime import create_small_df
from tests.build import parse_ts
from tests.compare import collect_rows


def evaluate(spark, expression, inputs, data_type="string") -> dict:
    input_df = create_small_df(
        spark, [(value,) for value in inputs], f"value {data_type}"
    )
    return dict(collect_rows(input_df.select("value", expression.alias("result"))))


def test_day_of_week_starts_on_monday_and_uses_local_time(spark):
    expected = {
        parse_ts("2024-01-01 00:00"): 0,
        parse_ts("2024-01-05 14:59:59"): 4,
        parse_ts("2024-01-05 15:00"): 5,
    }
    assert (
        evaluate(spark, clock.day_of_week("value"), expected, "timestamp") == expected
    )
    weekend_flags = evaluate(spark, clock.is_weekend(F.col("value")), range(7), "int")
    assert [day for day, flag in weekend_flags.items() if flag] == [5, 6]


def test_maps_each_hour_to_time_band(spark):
    bands = evaluate(spark, clock.time_band(F.col("value")), range(24), "int")
    assert [bands[hour] for hour in range(24)] == [4] * 7 + [0] * 3 + [1] * 7 + [
        2
    ] * 4 + [3] * 3


def test_hour_of_day_handles_dst_and_pre_epoch_timestamps(spark):
    expected = {
        parse_ts("2026-03-29 00:59:59"): 1,
        parse_ts("2026-03-29 01:00"): 3,
        parse_ts("1969-12-31 22:59:59.5"): 23,
    }
    hour_expr = clock.hour_of_day("value", "Europe/Berlin")
    assert evaluate(spark, hour_expr, expected, "timestamp") == expected


def test_service_day_rolls_over_at_2am(spark):
    cutoff = parse_ts("2026-05-30 02:00+09:00")
    expected_days = {
        parse_ts("2026-05-30 01:59:59.999999+09:00"): date(2026, 5, 29),
        cutoff: date(2026, 5, 30),
    }
    assert (
        evaluate(spark, clock.service_day("value"), expected_days, "timestamp")
        == expected_days
    )
    expected_ends = {date(2026, 5, 29): cutoff}
    assert (
        evaluate(spark, clock.service_day_end("value"), expected_ends, "date")
        == expected_ends
    )


def test_timestamp_text_is_utc_during_session_timezone_dst_gap(spark):
    expected = {
        parse_ts("2026-05-28 17:05:09.12"): "2026-05-28 17:05:09.120000",
        parse_ts("2026-03-08 02:30"): "2026-03-08 02:30:00.000000",
        parse_ts("1969-12-31 23:59:59.5"): "1969-12-31 23:59:59.500000",
    }
    assert (
        evaluate(spark, clock.timestamp_text("value"), expected, "timestamp")
        == expected
    )


def test_lookback_start_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        clock.lookback_start(datetime(2026, 5, 29))


def test_haversine_distances(spark):
    distances = evaluate(
        spark,
        haversine_km("0D", "0D", "0D", "value"),
        [0.0, 1.0, 180.0, None],
        "double",
    )
    assert distances == pytest.approx(
        {0.0: 0, 1.0: 111.194927, 180.0: 20015.086796, None: None}
    )


def test_bounding_box_bounds_are_inclusive(spark):
    expected = {37.4: True, 37.7: True, 37.3999999: False, None: None}
    assert evaluate(spark, in_bbox("value", "127.2D"), expected, "double") == expected
    with pytest.raises(ValueError, match="globe"):
        BoundingBox(south=38, north=37, west=0, east=1)


def test_parse_integer_accepts_only_exact_integers(spark):
    expected = {
        "12.0": 12,
        " +007 ": 7,
        "-0": 0,
        "9007199254740993.00": 2**53 + 1,
        str(-(2**63)): -(2**63),
    }
    expected |= dict.fromkeys(
        ["12.5", "12.", "1e3", "4,800", " ", "", "1\n", "\t1", "１２", str(2**63)]
    )
    assert evaluate(spark, fields.parse_integer("value"), expected) == expected


def test_parse_double_accepts_only_finite_decimals(spark):
    expected = {"1.25e1": 12.5, " -.5 ": -0.5, "3.": 3.0}
    expected |= dict.fromkeys(
        ["NaN", "Infinity", "1e999", "1.5d", "0x1p3", "37,5", ".", " "]
    )
    assert evaluate(spark, fields.parse_double("value"), expected) == expected


def test_parse_timestamp_uses_offset_or_falls_back_to_source_timezone(spark):
    expected = {
        "2026-05-02T07:41:22.5Z": parse_ts("2026-05-02 07:41:22.5"),
        "2026-05-02 07:41:22-03:30": parse_ts("2026-05-02 11:11:22"),
        "2026-05-02 07:41:22+01": parse_ts("2026-05-02 06:41:22"),
        " 2026-05-02 09:00:00 ": parse_ts("2026-05-02 00:00"),
    }
    expected |= dict.fromkeys(
        [
            "2026-02-30T10:00:00Z",
            "2026-05-02 24:00:00",
            "2026-05-02 10:00:60",
            "2026-05-02 10:00",
            "2026-05-02 10:00:00.1234567",
            "2026-05-02 10:00:00+0900",
            "0000-01-01 00:00:00",
            "yesterday",
        ]
    )
    assert (
        evaluate(spark, fields.parse_timestamp("value", "Asia/Seoul"), expected)
        == expected
    )


def test_validate_json_accepts_only_standard_json(spark):
    valid = [
        "null",
        '"direct"',
        " -0.5E+3 ",
        '{"a": 1, "a": [2]}',
        "[\n{}\r\n]",
        '{"closed": false}',
    ]
    # Intentionally malformed; some inputs try to close the wrapper added by the validator.
    malformed = [
        "[] []",
        "[1, 2,]",
        "{'a': 1}",
        "NaN",
        "01",
        '"a\tb"',
        '"\\q"',
        " ",
        "[1",
        "1,2",
    ]
    malformed += ['1,"a":2', '1,"closed":true}', '1],"closed":true}']
    valid += [r'"\\u, \u00e9"']
    malformed += [r'"\u00٣9"']
    expected = {text: text for text in valid} | dict.fromkeys(malformed)
    assert evaluate(spark, fields.validate_json("value"), expected) == expected


def test_validate_json_handles_deeply_nested_and_long_inputs(spark):
    def make_nested_json(inner: str, closing: str = "]}") -> str:
        return '{"a": 1, "b": [0, ' * 2500 + inner + "]}" * 2499 + closing

    long_key_prefix = '{"' + r"k\n" * 50_000
    valid = [
        make_nested_json(inner)
        for inner in ("1", "{ }", '[[], "]", false, -0.5e+7]', r'"é\\"')
    ]
    valid += ["9" * 5000, long_key_prefix + '": null}']
    # Intentionally malformed, with one syntax error per input.
    invalid_fragments = (
        "",
        "1,",
        "01",
        "1 2",
        "tru",
        '"a": 1',
        '{"a"}',
        '{"a": 1, 2}',
        "{1: 2}",
        r'"\x"',
    )
    malformed = [make_nested_json(inner) for inner in (*invalid_fragments, "v")]
    malformed += [
        make_nested_json("1", closing) for closing in ("}]", "]", "]}}", "]},1")
    ]
    malformed += ["0" + "9" * 5000, long_key_prefix + ": null}"]
    actual = evaluate(spark, fields.validate_json("value"), valid + malformed)
    assert [actual[text] == text for text in valid] == [True] * len(valid)
    assert [actual[text] is None for text in malformed] == [True] * len(malformed)


def test_validate_text_measures_length_in_code_points(spark):
    expected = {"\U0001f695" * 3: "\U0001f695" * 3, "abcd": None, " ": " ", "": None}
    assert evaluate(spark, fields.validate_text("value", 3), expected) == expected
