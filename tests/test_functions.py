from __future__ import annotations

import sys
from datetime import UTC, date, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from signalbox.functions import codes, geo, numbers, text, times


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column expression maps each key of a dictionary to its value."""

    def assert_cases(function, cases: dict):
        df = spark.createDataFrame(pa.table({"value": list(cases)}))
        assert (
            dict(
                zip(cases, df.select(function(F.col("value"))).toArrow()[0].to_pylist())
            )
            == cases
        )

    return assert_cases


def test_clean_text_strips_the_same_whitespace_as_python(check):
    spaces = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    cases = {f"{space}a{space}b{space}": f"a{space}b" for space in spaces} | {
        "".join(spaces): None,
        None: None,
    }
    cases |= {
        unchanged: unchanged for unchanged in ("\N{ZERO WIDTH SPACE}a", "\x00a", "NULL")
    }
    check(text.clean_text, cases)
    check(lambda value: text.clean_text(text.clean_text(value)), cases)


def test_only_ascii_letters_are_lowercased(check):
    check(
        text.ascii_lower,
        {"GARE Élysée": "gare Élysée", "\N{KELVIN SIGN}": "\N{KELVIN SIGN}"},
    )


def test_to_bigint_parses_valid_integers_only(check):
    valid = {
        "7": 7,
        "+007": 7,
        "-3.0": -3,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    check(
        numbers.to_bigint,
        valid
        | dict.fromkeys(["3.00", "3.", "2.5", "1e3", "7L", "-", "1\n", str(2**63)]),
    )


def test_to_double_parses_valid_decimals_only(check):
    valid = {"4.25": 4.25, "-.5": -0.5, "5.": 5.0, "+1E-2": 0.01}
    check(
        numbers.to_double,
        valid
        | dict.fromkeys(["north", "-21,4", "NaN", "Infinity", "1d", "0x1p3", "."]),
    )


def test_percentage_rounds_half_up(check):
    cases = {
        (201, 20000): 1.01,
        (1, 800): 0.13,
        (2, 3): 66.67,
        (0, 5): 0.0,
        (0, 0): None,
    }
    check(lambda pair: numbers.percentage(pair[0], pair[1]), cases)


def test_floor_division_is_exact_for_large_and_negative_numbers(check):
    check(
        lambda value: numbers.floor_div(value, 10),
        {number: number // 10 for number in (-11, -10, 9, 2**62 + 19)},
    )


def test_service_seconds_parses_valid_times_only(check):
    valid = {"7:05:00": 25500, "07:05:09": 25509, "25:10:00": 90600, "99:59:59": 359999}
    check(
        times.service_seconds,
        valid
        | dict.fromkeys(["08:15", "12:60:00", "100:00:00", "8:00:00\n", "", None]),
    )


def test_hour_of_day_parses_leading_digits(check):
    check(
        times.hour_of_day,
        {
            "25:05:00": 1,
            "7:05:00": 7,
            "17h40": 17,
            "123:00": 12,
            "tbd": 0,
            "": 0,
            None: None,
        },
    )


def test_service_date_parses_valid_dates_only(check):
    valid = {
        "20240229": date(2024, 2, 29),
        "15821010": date(1582, 10, 10),
        "99991231": date.max,
    }
    invalid = ["20260229", "00000101", "2026-03-01", "202604", "20260101\n", None]
    check(times.service_date, valid | dict.fromkeys(invalid))


def test_service_day_starts_twelve_hours_before_noon_across_dst_transitions(check):
    cases = {
        date(2026, 3, 28): datetime(2026, 3, 27, 23, tzinfo=UTC),
        date(2026, 3, 29): datetime(2026, 3, 28, 22, tzinfo=UTC),
        date(2026, 10, 25): datetime(2026, 10, 24, 23, tzinfo=UTC),
    }
    check(lambda day: F.timestamp_seconds(times.service_day_start(day)), cases)


def test_decode_epoch_accepts_supported_formats_only(check):
    valid = {"1767603590": 1767603590, "-5": -5, '{"low":17,"high":0}': 17}
    check(
        times.decode_epoch,
        valid
        | dict.fromkeys(["1.0", "true", " 5", "[5]", '{"high":1}', '{"low":1.5}', ""]),
    )


def test_out_of_range_codes_are_labelled_unspecified(check):
    cases = {1: "unknown", 12: "medical_emergency"} | dict.fromkeys(
        [0, -1, 13, 2**40, None], "unspecified"
    )
    check(lambda code: codes.code_label(code, codes.CAUSES), cases)


def test_great_circle_distances(check):
    def distance_km(point):
        return F.round(
            geo.great_circle_km(
                geo.position(F.lit(0), F.lit(90)), geo.position(point[0], point[1])
            )
        )

    invalid = [(0.0, 0.0), (91.0, 0.0), (float("inf"), 1.0), (None, 1.0)]
    check(
        distance_km,
        {(90.0, 0.0): 10008.0, (0.0, -90.0): 20015.0, (0.0, 90.0): 0.0}
        | dict.fromkeys(invalid),
    )
