"""Streaming jobs that process all available input, update a view and return its contents.

Each job stores its tables and checkpoint under ``folder``. When rerun with the same folder, it
resumes from the checkpoint and processes only the files added to the input table since then.
"""

from pyspark.sql import DataFrame, SparkSession

from gridmix.generation.daily import LOW_WIND_SHARE
from gridmix.sources.tables import read_register, read_table
from gridmix.storage.workspace import new_work_dir
from gridmix.streaming import generation, weather
from gridmix.streaming.base import replay_table
from gridmix.streaming.register import RegionalCapacity


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Parse feed responses into readings, removing duplicates caused by retries and overlaps."""
    view = generation.DistinctReadings(
        spark, folder or new_work_dir(spark, "feed-ingest")
    )
    return view.catch_up(replay_table(spark, data_dir, "feed_responses", view.folder))


def stream_snapshot_shares(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Incrementally update each snapshot's totals and wind share as its readings arrive."""
    fuels = read_table(spark, data_dir, "fuel_types")
    view = generation.SnapshotShares(
        spark, folder or new_work_dir(spark, "snapshots"), fuels
    )
    return view.catch_up(replay_table(spark, data_dir, "fuel_readings", view.folder))


def stream_rolling_generation(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Maintain min, mean and max generation per fuel in one-hour windows with a 30-minute slide."""
    fuels = read_table(spark, data_dir, "fuel_types")
    view = generation.RollingGeneration(
        spark, folder or new_work_dir(spark, "rolling"), fuels
    )
    return view.catch_up(replay_table(spark, data_dir, "fuel_readings", view.folder))


def stream_low_wind_days(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    threshold: float = LOW_WIND_SHARE,
) -> DataFrame:
    """Maintain a low-wind flag for each day. Late-arriving readings can set or clear it."""
    fuels = read_table(spark, data_dir, "fuel_types")
    view = generation.LowWindFlags(
        spark, folder or new_work_dir(spark, "low-wind"), fuels, threshold
    )
    return view.catch_up(replay_table(spark, data_dir, "fuel_readings", view.folder))


def stream_register_capacity(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Maintain each region's wind capacity as register records are inserted and updated."""
    view = RegionalCapacity(spark, folder or new_work_dir(spark, "regional-capacity"))
    view.start_from(read_register(spark, data_dir))
    return view.catch_up(replay_table(spark, data_dir, "register_changes", view.folder))


def stream_latest_forecast(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Maintain the latest forecast for each point and hour, regardless of arrival order."""
    view = weather.LatestForecast(
        spark, folder or new_work_dir(spark, "latest-forecast")
    )
    return view.catch_up(
        replay_table(spark, data_dir, "forecast_responses", view.folder)
    )


def stream_forecast_misses(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Find wind forecasts with a lead time of up to two days and an error of at least 2 m/s.

    Forecasts and observations may arrive in either order.
    """
    view = weather.ForecastMisses(
        spark, folder or new_work_dir(spark, "forecast-misses")
    )
    forecasts = replay_table(spark, data_dir, "forecast_responses", view.folder)
    observations = replay_table(spark, data_dir, "weather_responses", view.folder)
    return view.catch_up(weather.union_reported_speeds(forecasts, observations))


def stream_calm_spells(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Track each point's spells of wind below cut-in speed. Late data can merge two spells."""
    view = weather.CalmSpells(spark, folder or new_work_dir(spark, "calm-spells"))
    return view.catch_up(
        replay_table(spark, data_dir, "weather_responses", view.folder)
    )
