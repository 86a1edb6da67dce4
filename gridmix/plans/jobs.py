"""Jobs that read more than one of the generation, site and weather datasets."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.functions.national_grid import with_lat_lon
from gridmix.functions.times import datetime_or_now, is_feed_time, parse_date
from gridmix.generation.current import compute_hourly_mean_output
from gridmix.generation.daily import LOW_WIND_SHARE, is_low, compute_daily_wind_peaks
from gridmix.generation.fuels import WIND, domestic_only, only_fuels, with_fuel_names
from gridmix.generation.jobs import LOOKBACK_DAYS
from gridmix.generation.shares import SNAPSHOT_KEYS, Snapshots, compute_snapshot_totals
from gridmix.plans import lookback, wind_capacity, wind_weather
from gridmix.plans.lake import Lake
from gridmix.sites.clusters import CLUSTER_COUNT, MAX_ITERATIONS
from gridmix.sites.jobs import capacity_curve, cluster_centres
from gridmix.sites.register import read_wind_sites
from gridmix.sources.tables import read_payloads, read_readings, read_table
from gridmix.sources.weather import parse_forecast_hours
from gridmix.storage.report import RejectionReport
from gridmix.storage.workspace import checkpoint, new_work_dir
from gridmix.weather.observations import read_observations


def _read_hourly_wind_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    readings, fuels = read_readings(spark, data_dir)
    return compute_hourly_mean_output(readings, only_fuels(fuels, WIND))


def wind_vs_capacity(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    report: RejectionReport | None = None,
) -> DataFrame:
    """Compute daily wind output, domestic share and peak-to-capacity ratio (the main job).

    Capacity is computed up to ``as_of``, by default today. ``start`` and ``end``, given together,
    filter the readings by publish time. Undated readings are recorded in ``report``.
    """
    publish_range = (start, end) if start or end else None
    snapshots = Snapshots(*read_readings(spark, data_dir), published=publish_range)
    (report or RejectionReport()).set_aside("undated_readings", snapshots.undated())
    return wind_capacity.build_daily_wind_view(
        snapshots, read_wind_sites(spark, data_dir), as_of
    )


def wind_lookback_report(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = LOOKBACK_DAYS,
    now: datetime | None = None,
    threshold: float = LOW_WIND_SHARE,
    report: RejectionReport | None = None,
) -> DataFrame:
    """Summarise wind output for the ``days`` up to ``now`` and each earlier period of that length.

    ``report`` receives the latest period's daily ``wind_view``, and the snapshots rejected for
    an invalid publish time or settlement date.
    """
    report = report or RejectionReport()
    periods = lookback.LookbackPeriods(datetime_or_now(now, "now"), days)
    (readings, fuels), today = read_readings(spark, data_dir), periods.now.date()
    latest_snapshots = Snapshots(readings, fuels, published=periods.latest)
    view = wind_capacity.build_daily_wind_view(
        latest_snapshots, read_wind_sites(spark, data_dir), today
    )
    report.enclose("wind_view", view)

    totals = checkpoint(
        compute_snapshot_totals(with_fuel_names(readings, domestic_only(fuels)))
    )
    has_valid_times = (
        is_feed_time(F.col("publish_time"))
        & parse_date(F.col("settlement_date")).isNotNull()
    )
    report.set_aside(
        "unplaced_readings",
        totals.filter(~has_valid_times).select(*SNAPSHOT_KEYS, "reading_count"),
    )
    curve = capacity_curve(spark, data_dir, as_of=today)
    return lookback.summarise_wind_by_period(totals, curve, periods, threshold)


def lake_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Refresh the lake at ``folder`` from the raw downloads, and return its daily wind view.

    Reruns are incremental: they only process new downloads and resume interrupted stages.
    """
    lake = Lake(spark, folder or new_work_dir(spark, "lake"))
    input_tables = ("feed_responses", "register_workbooks", "fuel_types")
    lake.refresh(*[read_table(spark, data_dir, name) for name in input_tables], as_of)
    return lake.wind_view.read().orderBy("settlement_date")


def monthly_load_factor(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Compute the wind fleet's monthly load factor over the hours with data."""
    curve = capacity_curve(spark, data_dir, as_of=as_of)
    return wind_capacity.compute_load_factors(
        _read_hourly_wind_levels(spark, data_dir), curve
    )


def wind_vs_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly wind output and total supply to the mean weather across all points."""
    hourly_output = compute_hourly_mean_output(*read_readings(spark, data_dir))
    return wind_weather.join_hourly_weather(
        hourly_output, read_observations(spark, data_dir)
    )


def fleet_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and spread of fleet-wide wind output per wind speed bin."""
    observations = read_observations(spark, data_dir)
    hours = wind_weather.join_hourly_weather(
        _read_hourly_wind_levels(spark, data_dir), observations
    )
    return wind_weather.compute_power_curve(hours)


def wind_curtailment_hours(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Find hours with wind output far below the power curve, indicating curtailment or outages."""
    observations = read_observations(spark, data_dir)
    hours = wind_weather.join_hourly_weather(
        _read_hourly_wind_levels(spark, data_dir), observations
    )
    return wind_weather.filter_hours_below_curve(hours, threshold)


def day_ahead_wind_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the day-ahead forecast of hourly wind output with the actual output."""
    forecasts = parse_forecast_hours(
        read_payloads(spark, data_dir, "forecast_responses")
    )
    hourly_output = checkpoint(_read_hourly_wind_levels(spark, data_dir))
    return wind_weather.forecast_day_ahead_output(
        forecasts, hourly_output, read_observations(spark, data_dir)
    )


def low_wind_day_weather(
    spark: SparkSession, data_dir: str, *, threshold: float = LOW_WIND_SHARE
) -> DataFrame:
    """Summarise the weather on each low-wind day, to show whether low wind coincides with cold."""
    low_wind_days = compute_daily_wind_peaks(*read_readings(spark, data_dir)).filter(
        is_low(threshold)
    )
    return wind_weather.join_daily_weather(
        low_wind_days.select("settlement_date", "peak_share"),
        read_observations(spark, data_dir),
    )


def capacity_weighted_wind_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly wind speed, weighting each weather point by the capacity nearest to it."""
    return wind_weather.compute_fleet_wind_speed(
        with_lat_lon(read_wind_sites(spark, data_dir)),
        read_table(spark, data_dir, "weather_points"),
        read_observations(spark, data_dir),
    )


def cluster_weather_request_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    cluster_count: int = CLUSTER_COUNT,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Plan one historical weather request per cluster centre and month of feed data."""
    centres = cluster_centres(
        spark, data_dir, cluster_count=cluster_count, max_iterations=max_iterations
    )
    return wind_weather.plan_monthly_weather_calls(
        centres, read_table(spark, data_dir, "fuel_readings")
    )
