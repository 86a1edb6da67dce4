from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridmix.functions import times
from gridmix.functions.national_grid import with_lat_lon
from gridmix.functions.strict_json import is_json
from gridmix.functions.text import name_key
from tests import brute_force
from tests.awkward import BAD_DATES, BAD_TIMES
from tests.builders import utc_datetime, create_dataframe, naive_utc_datetime
from tests.compare import rows


def evaluate_column_function(spark, function, values, data_type="string") -> list:
    df = create_dataframe(spark, f"n int, value {data_type}", list(enumerate(values)))
    return [result for _, result in rows(df.select("n", function(F.col("value"))))]


def test_parse_date_requires_valid_date_in_exact_format(spark):
    parsed = evaluate_column_function(
        spark, times.parse_date, ["2024-02-29", "0000-01-01", *BAD_DATES]
    )
    assert parsed == [date(2024, 2, 29)] + [None] * (len(BAD_DATES) + 1)


def test_parse_feed_time_requires_valid_timestamp_in_exact_format(spark):
    parsed = evaluate_column_function(
        spark, times.parse_feed_time, ["2024-02-29T23:59:59Z", *BAD_TIMES]
    )
    assert parsed == [naive_utc_datetime("2024-02-29T23:59:59")] + [None] * len(
        BAD_TIMES
    )


def test_parse_weather_time_requires_explicit_zero_offset(spark):
    inputs = [
        f"2025-01-28T09:00:00{zone}" for zone in ("+00:00", "Z", "+01:00", "-00:00")
    ]
    parsed = evaluate_column_function(spark, times.parse_weather_time, inputs)
    assert parsed == [naive_utc_datetime("2025-01-28T09:00"), None, None, None]


def test_zoned_timestamps_are_formatted_in_utc(spark):
    inputs = [
        "2025-01-01T00:30:00+01:00",
        "1969-12-31T20:29:59-03:30",
        "2025-01-01T00:30:00+25:00",
    ]
    formatted = evaluate_column_function(
        spark,
        lambda column: times.format_feed_time(times.parse_zoned_timestamp(column)),
        inputs,
    )
    assert formatted == ["2024-12-31T23:30:00Z", "1969-12-31T23:59:59Z", None]


def test_settlement_periods_follow_uk_daylight_saving_time(spark):
    expected = {
        "2024-01-01T23:59:59": (date(2024, 1, 1), 48),
        "2024-03-31T22:59:59": (date(2024, 3, 31), 46),
        "2024-03-31T23:00:00": (date(2024, 4, 1), 1),
        "2024-10-27T01:00:00": (date(2024, 10, 27), 5),
        "2024-10-27T23:30:00": (date(2024, 10, 27), 50),
    }
    timestamps = [utc_datetime(text) for text in expected]
    days = evaluate_column_function(
        spark, times.settlement_day, timestamps, "timestamp"
    )
    periods = evaluate_column_function(
        spark, times.settlement_period, timestamps, "timestamp"
    )
    assert list(zip(days, periods)) == list(expected.values())


@pytest.mark.parametrize(
    "value", ["2025-01-01T00:00:00Z", date(2025, 1, 1), datetime(2025, 1, 1), 90]
)
def test_require_aware_datetime_rejects_naive_and_non_datetime_values(value):
    with pytest.raises(ValueError, match="start must be a datetime with a time zone"):
        times.require_aware_datetime(value, "start")


def test_name_keys_ignore_case_and_padding_only(spark):
    names = ["\xa0 ÉA  Hill ", "\tEa", " \xa0", None]
    assert evaluate_column_function(spark, name_key, names) == [
        "éa  hill",
        "\tea",
        None,
        None,
    ]


def test_json_must_be_exactly_one_complete_value(spark):
    valid = ["null", "1", '"a"', ' \n[{"a": {"b": []}}] ', '{"a": 1, "a": 2}']
    # Synthetic, deliberately malformed inputs.
    invalid = [
        None,
        "",
        "[1",
        "[] []",
        "[],[]",
        "[]]}",
        "[]x",
        "[1,]",
        "{'a': 1}",
        "[NaN]",
        "[01]",
    ]
    assert evaluate_column_function(spark, is_json, valid + invalid) == [True] * len(
        valid
    ) + [False] * len(invalid)


def convert_to_lat_lon(spark, positions) -> list[tuple]:
    indexed_positions = [(n, *position) for n, position in enumerate(positions)]
    df = create_dataframe(
        spark, "n int, x_coordinate double, y_coordinate double", indexed_positions
    )
    return [row[1:] for row in rows(with_lat_lon(df), "n", "latitude", "longitude")]


def test_lat_lon_matches_published_example(spark):
    (lat_lon,) = convert_to_lat_lon(spark, [(651409.903, 313177.270)])
    assert lat_lon == pytest.approx((52.657979, 1.716052), abs=1e-6)


def test_lat_lon_matches_iterative_method_across_grid(spark):
    eastings, northings = (
        np.mgrid[0:800001:50000, 0:1300001:50000].reshape(2, -1).astype(float)
    )
    expected = np.column_stack(brute_force.grid_to_degrees(eastings, northings))
    assert (
        np.abs(
            np.array(convert_to_lat_lon(spark, zip(eastings, northings))) - expected
        ).max()
        < 1e-6
    )


def test_lat_lon_is_null_for_missing_and_finite_for_out_of_range_coordinates(spark):
    lat_lons = convert_to_lat_lon(
        spark, [(None, 1.0), (1.0, None), (1e300, -1e300), (-4e9, 0.0)]
    )
    assert lat_lons[:2] == [(None, None), (None, None)]
    assert np.isfinite(lat_lons[2:]).all()
