"""Jobs that process weather responses.

An observation is the latest record for a point and hour across all valid responses.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.functions.times import require_aware_datetime
from gridmix.sources import weather
from gridmix.sources.planning import get_history_ranges
from gridmix.sources.tables import read_payloads, read_table
from gridmix.storage.report import RejectionReport
from gridmix.storage.workspace import checkpoint, new_work_dir, stored
from gridmix.weather import areas, gaps, summaries
from gridmix.weather.observations import (
    POINT_HOUR,
    HourlyWeatherStore,
    read_observations,
)
from gridmix.weather.weibull import fit_weibull_by_point


def _parse_valid_hours(
    responses: DataFrame, metrics: weather.Metrics, report: RejectionReport
) -> DataFrame:
    decoded = weather.decode_hours(
        weather.validate_weather_responses(responses, metrics), metrics
    )
    decoded = stored(decoded, "decoded-weather", split_by=["verdict"])
    report.refuse("refused_responses", weather.select_rejected_weather(decoded))
    return weather.select_accepted_hours(decoded, metrics)


def weather_history(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime | None = None,
    report: RejectionReport | None = None,
) -> DataFrame:
    """Flatten raw historical weather responses into hourly rows with ingestion time ``now``.

    ``now`` defaults to the current time. A response with any invalid hour is rejected in full and
    reported with its missing metric.
    """
    responses = read_payloads(spark, data_dir, "weather_responses")
    hours = _parse_valid_hours(
        responses, weather.HISTORY_METRICS, report or RejectionReport()
    )
    return weather.with_ingest_time(hours, now)


def weather_forecast(
    spark: SparkSession, data_dir: str, *, report: RejectionReport | None = None
) -> DataFrame:
    """Flatten raw forecast responses into hourly rows with sea state and lead times.

    A response with any invalid hour is rejected in full and reported with its missing metric.
    """
    responses = read_payloads(spark, data_dir, "forecast_responses")
    hours = _parse_valid_hours(
        responses, weather.FORECAST_METRICS, report or RejectionReport()
    )
    return weather.with_lead_hours(hours)


def weather_history_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    cutover: datetime | None = None,
) -> DataFrame:
    """Upsert overlapping and revised responses into the observations table.

    If ``cutover`` is set, responses fetched before it form the first batch and the rest a second.
    """
    responses = read_payloads(spark, data_dir, "weather_responses")
    store = HourlyWeatherStore(spark, folder or new_work_dir(spark, "observations"))
    if cutover is not None:
        before_cutover = F.col("fetched_at") < require_aware_datetime(
            cutover, "cutover"
        )
        store.merge(weather.parse_observed_hours(responses.filter(before_cutover)))
        responses = responses.filter(~before_cutover)
    store.merge(weather.parse_observed_hours(responses))
    return store.read()


def weather_backfill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the requested weather history, so a backfill only pays for missing data."""
    requested_ranges = get_history_ranges(
        read_table(spark, data_dir, "download_requests")
    )
    observed = weather.parse_observed_hours(
        read_payloads(spark, data_dir, "weather_responses")
    )
    return gaps.find_missing_ranges(requested_ranges, observed)


def weather_gap_fill(
    spark: SparkSession, data_dir: str, *, max_age_hours: int = 6
) -> DataFrame:
    """Expand each point's observed days to 24 hours, forward-filling short gaps in wind speed."""
    speeds = checkpoint(
        read_observations(spark, data_dir).select(*POINT_HOUR, "wind_speed")
    )
    return gaps.forward_fill_days(speeds, max_age_hours)


def daily_weather_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather by point and UTC day. Winds from 350 and 10 degrees average to north."""
    return summaries.compute_daily_weather(read_observations(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's wind frequency by speed band across twelve direction sectors."""
    return summaries.compute_wind_rose(read_observations(spark, data_dir))


def wind_speed_weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution to each point's wind speeds for yield estimation."""
    return fit_weibull_by_point(read_observations(spark, data_dir))


def area_wind_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate wind between areas to show whether dispersed sites would offset calm periods."""
    hours = weather.parse_observed_hours(
        read_payloads(spark, data_dir, "weather_responses")
    )
    return areas.correlate_area_pairs(checkpoint(areas.compute_area_speeds(hours)))


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind forecast error metrics by lead time."""
    forecasts = weather.parse_forecast_hours(
        read_payloads(spark, data_dir, "forecast_responses")
    )
    return summaries.compute_forecast_errors(
        forecasts, read_observations(spark, data_dir)
    )
