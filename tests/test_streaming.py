"""Streaming jobs converge to their batch results regardless of input batching or interruptions."""

import random
from datetime import date, timedelta

import pytest

from gridmix import catalog
from gridmix.operators.joins import HotKeys
from gridmix.streaming import jobs
from gridmix.streaming.base import read_inbox_stream
from gridmix.streaming.generation import DistinctReadings, LowWindFlags, SnapshotShares
from gridmix.streaming.weather import CalmSpells, LatestForecast, find_forecast_misses
from tests.builders import (
    utc_datetime,
    write_table_file,
    create_dataframe,
    hour,
    make_weather_response,
)
from tests.compare import assert_tables_equal, max_partition_rows, rows, run_sql

STREAMING_JOBS = [name for name in catalog.jobs() if name.startswith("stream_")]


def test_forecast_join_distributes_hot_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    schema = "response_id int, point_id int, hour_time timestamp, lead_hours int, wind_speed double"
    noon = utc_datetime("2025-01-01T12")
    forecasts_df = create_dataframe(
        spark, schema, [(n, max(n - 399, 0), noon, 1, 9.0) for n in range(402)]
    )
    observations = [
        (1, 0, noon, None, 7.0),
        (2, 0, noon, None, 7.1),
        (3, 1, noon, None, 12.0),
    ]
    hot_keys = HotKeys(forecasts_df, ["point_id", "hour_time"], rows_per_task=10)
    misses_df = find_forecast_misses(
        forecasts_df, create_dataframe(spark, schema, observations), hot_keys
    )
    pairs = rows(misses_df, "forecast_id", "observation_id")
    assert pairs == [*((n, 1) for n in range(400)), (400, 3)]
    assert max_partition_rows(misses_df) < 150


def test_long_calm_spells_are_updated_incrementally_from_affected_days(spark, tmp_path):
    # Hour offsets from the first midnight. Later batches fill gaps at and next to day boundaries.
    batches = [
        [*range(5, 72), *range(73, 119), *range(120, 200), *range(230, 300)],
        [119],
        [72],
        [400],
        [200, 229],
    ]
    data_dir = str(tmp_path / "data")
    view_dir = f"{tmp_path}/view"
    for batch_id, offsets in enumerate(batches):
        hours = [
            hour(utc_datetime("2025-01-01") + timedelta(hours=offset), 3 - batch_id / 2)
            for offset in offsets
        ]
        write_table_file(
            data_dir, "weather_responses", [make_weather_response(batch_id, hours)]
        )
        write_table_file(data_dir, "forecast_responses", [])
        spells_df = jobs.stream_calm_spells(spark, data_dir, folder=view_dir)
        assert_tables_equal(
            spells_df,
            run_sql(catalog.get_sql_definitions()["stream_calm_spells"], data_dir),
        )
    fourth_batch_df = CalmSpells(spark, view_dir).spells.read(label="delivery-3")
    assert rows(fourth_batch_df, "hour_count") == [(1,)]


def test_running_query_merges_calm_spells_when_late_hour_fills_gap(spark, tmp_path):
    write_table_file(tmp_path, "weather_responses", [])
    view = CalmSpells(spark, f"{tmp_path}/view")
    spell_lengths = []
    query = view.start(
        read_inbox_stream(
            spark, f"{tmp_path}/weather_responses.parquet", "weather_responses"
        )
    )
    try:
        for times in (["01T22", "01T23", "02T01"], ["02T00"]):
            calm_response = make_weather_response(
                1, [hour(f"2025-01-{time}", 1.0) for time in times]
            )
            write_table_file(tmp_path, "weather_responses", [calm_response])
            query.processAllAvailable()
            spell_lengths.append(rows(view.read(), "hour_count"))
    finally:
        query.stop()
    assert spell_lengths == [[(1,), (2,)], [(4,)]]


@pytest.mark.parametrize(
    ("job", "view", "validation", "feed"),
    [
        (jobs.stream_feed_ingest, DistinctReadings, "feed_response_validation", "true"),
        (
            jobs.stream_latest_forecast,
            LatestForecast,
            "weather_response_validation",
            "feed = 'forecast'",
        ),
    ],
)
def test_rejected_responses_accumulate_across_batches(
    spark, medium_data, tmp_path, job, view, validation, feed
):
    job(spark, medium_data, folder=str(tmp_path))
    rejected_table = view(spark, str(tmp_path)).refused
    validation_sql = catalog.get_sql_definitions()[validation]
    expected = run_sql(
        f"FROM ({validation_sql}) WHERE verdict <> 'ok' AND {feed}", medium_data
    )
    columns = ("response_id", "verdict")
    assert rows(rejected_table.read(), *columns) == rows(expected, *columns)
    assert len(rejected_table.labels) == 3
