"""Tests for feed and weather response validation. The malformed bodies are synthetic."""

import json

import pytest

from gridmix.generation.jobs import generation_mix
from gridmix.sources import jobs
from gridmix.sources.feed_files import FeedArchive
from gridmix.weather.jobs import weather_forecast, weather_history
from tests.builders import (
    utc_datetime,
    make_feed_body,
    hour,
    naive_utc_datetime,
    make_snapshot,
)
from tests.compare import physical_plan, rows

FEED_VALIDATION_CASES = {
    "[]": ("ok", 0),
    ' [\n{}, {"fuelType": null, "extra": {"fuelType": 1}, "Generation": "x"}\n]\n': (
        "ok",
        2,
    ),
    '[{"generation": -9223372036854775808, "settlementPeriod": 2147483647}]': ("ok", 1),
    None: ("bad_json", None),
    '[{"generation": 1}, {"gener': ("bad_json", None),
    '[{"generation": "x"}, {"gener': ("bad_json", None),
    '[{"generation": 1}] trailing': ("bad_json", None),
    '[{"extra": "line\nbreak"}]': ("bad_json", None),
    '[{"generation": 1}]],"x":[1': ("bad_json", None),
    '[{"generation": 1}]],"x":[[]': ("bad_json", None),
    '[{"generation": 1}]],"closed":true} junk': ("bad_json", None),
    '[{"generation": 1}]],"values":[[]': ("bad_json", None),
    '[{"generation": 1}]],"x":[]}} junk': ("bad_json", None),
    "null": ("not_array", None),
    '"[]"': ("not_array", None),
    '{"generation": 1}': ("not_array", None),
    "[{}, null]": ("not_array", None),
    '[{"generation": "x"}, [], {}]': ("not_array", None),
    '[""]': ("not_array", None),
    '[{"generation": "1"}]': ("bad_type", None),
    '[{"generation": ""}]': ("bad_type", None),
    '[{"generation": 1e3}]': ("bad_type", None),
    '[{"generation": {"a": [1]}}, {}]': ("bad_type", None),
    '[{"generation": 9223372036854775808}]': ("bad_type", None),
    '[{"settlementPeriod": 2147483648}]': ("bad_type", None),
    '[{"fuelType": true}]': ("bad_type", None),
    '[{}, {"startTime": ["2025"]}]': ("bad_type", None),
}


def body(*overrides: dict) -> str:
    return json.dumps(
        {"hours": [hour("2025-01-01") | override for override in overrides]}
    )


WEATHER_VALIDATION_CASES = {
    body(): ("ok", None, 0),
    body({}, {"windSpeed": {"sg": None}}, {"wavePeriod": 3}): ("ok", None, 3),
    body({"pressure": {"other": [{}], "sg": 1e300}}): ("ok", None, 1),
    body({})[:-1]: ("bad_json", None, None),
    body({}) * 2: ("bad_json", None, None),
    '{"hours":[]}],"x":[1': ("bad_json", None, None),
    f"[{body({})}]": ("no_hours", None, None),
    '{"Hours": []}': ("no_hours", None, None),
    '{"hours": {}}': ("no_hours", None, None),
    '{"hours": [3]}': ("bad_time", None, None),
    '{"hours": [null]}': ("bad_time", None, None),
    body({"pressure": None}, {"time": "2025-01-01T01:00:00+01:00"}): (
        "bad_time",
        None,
        None,
    ),
    body({"windSpeed": {"other": 1}}, {"pressure": None}): (
        "missing_metric",
        "pressure",
        None,
    ),
    body({"windSpeed": 7.5}): ("missing_metric", "windSpeed", None),
    body({"windSpeed": [{"sg": 7.5}]}): ("missing_metric", "windSpeed", None),
    body({"windSpeed": {"sg": "7.5"}}): ("missing_metric", "windSpeed", None),
    body({"windSpeed": {"sg": "NaN"}}): ("missing_metric", "windSpeed", None),
    body({"windSpeed": {"sg": ""}}): ("missing_metric", "windSpeed", None),
    body({"windDirection": {"sg": True}}): ("missing_metric", "windDirection", None),
}


def test_feed_load_is_idempotent_and_partitioned_by_date(spark, tmp_path):
    inbox = tmp_path / "in box"
    archive = tmp_path / "archive"
    inbox.mkdir()
    first_body, second_body = (
        make_feed_body(make_snapshot(day, WIND=1))
        for day in ("2025-01-01", "2025-01-02")
    )
    files = {
        "1": first_body.replace(",", ",\n"),
        "2": second_body[:-1],
        "3": "",
        "notes": second_body,
    }
    for name, text in files.items():
        (inbox / f"{name}.json").write_text(text)

    def load():
        return jobs.generation_feed_load(
            spark, "", inbox=str(inbox), folder=str(archive)
        )

    assert rows(load()) == rows(load()) and load().count() == 1
    rejected_df = FeedArchive(spark, str(archive)).refused_files.read()
    assert rows(rejected_df) == [
        ("2.json", 2, "bad_json", second_body[:-1]),
        ("3.json", 3, "bad_json", ""),
        ("notes.json", None, "bad_name", second_body),
    ]

    (inbox / "2.json").write_text(second_body)
    single_day_df = load().filter("settlement_date = DATE '2025-01-02'")
    assert rows(single_day_df, "response_id", "start_time") == [
        (2, naive_utc_datetime("2025-01-02"))
    ]
    assert "PartitionFilters: [isnotnull(settlement_date" in physical_plan(
        single_day_df
    )
