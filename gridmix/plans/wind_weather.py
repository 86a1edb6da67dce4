"""Analyses that combine wind output and wind sites with weather data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions import times
from gridmix.generation.current import aggregate_hourly_wind_supply
from gridmix.operators.columns import with_non_null_columns
from gridmix.operators.nearest import join_nearest_point
from gridmix.sources.planning import metric_params
from gridmix.sources.weather import HISTORY_METRICS
from gridmix.weather.observations import newest_hours, compute_hourly_mean_weather

POWER_CURVE_QUANTILES = {"p10_wind_mw": 0.1, "median_wind_mw": 0.5, "p90_wind_mw": 0.9}

# A shortfall smaller than this is rounding error.
_NEGLIGIBLE_MW = 1e-6


def join_hourly_weather(hourly_output: DataFrame, observations: DataFrame) -> DataFrame:
    """Join wind output and total supply to the mean weather at the start of the same hour."""
    weather = compute_hourly_mean_weather(observations).withColumnRenamed(
        "hour_time", "hour_start"
    )
    return aggregate_hourly_wind_supply(hourly_output).join(weather, "hour_start")


def _speed_bin(speed_col: str) -> Column:
    # Round first, so that floating-point error (e.g. 6.9999999999) does not change the bin.
    return F.floor(F.round(speed_col, 6)).cast("int").alias("speed_bin")


def compute_power_curve(hours: DataFrame) -> DataFrame:
    """Compute exact wind output quantiles per 1 m/s bin from ``join_hourly_weather`` rows.

    There is one input row per hour, so a bin's size does not depend on the size of the feed.
    """
    quantiles = F.percentile("wind_mw", list(POWER_CURVE_QUANTILES.values()))
    return hours.groupBy(_speed_bin("mean_wind_speed")).agg(
        F.count("*").alias("hour_count"),
        *[
            quantiles[index].alias(name)
            for index, name in enumerate(POWER_CURVE_QUANTILES)
        ],
    )


def filter_hours_below_curve(hours: DataFrame, threshold: float) -> DataFrame:
    """Keep ``join_hourly_weather`` rows with output below ``threshold`` times the bin median."""
    bin_window = Window.partitionBy("speed_bin")
    actual = F.col("wind_mw")
    expected = F.col("expected_wind_mw")
    return (
        hours.select("*", _speed_bin("mean_wind_speed"))
        .select(
            "hour_start",
            "mean_wind_speed",
            "speed_bin",
            F.count("*").over(bin_window).alias("bin_hour_count"),
            actual,
            F.median(actual).over(bin_window).alias("expected_wind_mw"),
        )
        .filter((expected > 0) & (threshold * expected - actual > _NEGLIGIBLE_MW))
        .withColumns(
            {"shortfall_mw": expected - actual, "output_ratio": actual / expected}
        )
    )


def forecast_day_ahead_output(
    forecasts: DataFrame, hourly_output: DataFrame, observations: DataFrame
) -> DataFrame:
    """Predict wind output for each forecast hour using the power curve of all earlier days.

    Only forecasts issued before the hour's UTC day are used. The window holds one row per hour.
    """
    is_day_ahead = F.col("fetched_at") < times.utc_midnight(times.utc_date("hour_time"))
    forecast_speeds = compute_hourly_mean_weather(
        newest_hours(forecasts.filter(is_day_ahead))
    )
    forecast_speeds = forecast_speeds.select(
        "hour_time", "point_count", "mean_wind_speed"
    )
    history = join_hourly_weather(hourly_output, observations).select(
        F.col("hour_start").alias("hour_time"), "mean_wind_speed", "wind_mw"
    )
    prior_days_window = (
        Window.partitionBy("speed_bin")
        .orderBy(times.epoch_period_index("hour_time", times.DAY))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    quantiles = F.percentile("wind_mw", list(POWER_CURVE_QUANTILES.values())).over(
        prior_days_window
    )
    quantile_columns = ("low_wind_mw", "expected_wind_mw", "high_wind_mw")
    predictions = (
        forecast_speeds.unionByName(history, allowMissingColumns=True)
        .select("*", _speed_bin("mean_wind_speed"))
        .withColumns(
            {
                "history_hours": F.count("wind_mw").over(prior_days_window),
                "range": quantiles,
            }
        )
        .dropna(subset="point_count")
        .select(
            "hour_time",
            "point_count",
            F.col("mean_wind_speed").alias("forecast_wind_speed"),
            "history_hours",
            *[
                F.col("range")[index].alias(name)
                for index, name in enumerate(quantile_columns)
            ],
        )
    )
    actuals = aggregate_hourly_wind_supply(hourly_output).select(
        F.col("hour_start").alias("hour_time"), "wind_mw"
    )
    joined = predictions.join(actuals, "hour_time", "left")
    return joined.withColumn("error_mw", F.col("expected_wind_mw") - F.col("wind_mw"))


def join_daily_weather(df: DataFrame, observations: DataFrame) -> DataFrame:
    """Left-join weather aggregates per settlement day, keeping days without observations."""
    weather = observations.groupBy(
        times.settlement_day("hour_time").alias("settlement_date")
    ).agg(
        F.count("*").alias("observation_count"),
        F.count_distinct("point_id").alias("point_count"),
        F.avg("wind_speed").alias("mean_wind_speed"),
        F.max("wind_speed").alias("max_wind_speed"),
        F.min("air_temperature").alias("min_air_temperature"),
        F.avg("pressure").alias("mean_pressure"),
    )
    joined = df.join(weather, "settlement_date", "left")
    return joined.fillna(0, subset=["observation_count", "point_count"])


def compute_fleet_wind_speed(
    sites: DataFrame, weather_points: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compute hourly wind speed, weighting each point by its nearest sites' capacity at the time."""
    site_capacities = sites.select(
        "date_operational", "installed_capacity_mw", "latitude", "longitude"
    )
    capacity_additions = (
        join_nearest_point(site_capacities, weather_points)
        .groupBy("point_id", times.utc_midnight("date_operational").alias("hour_time"))
        .agg(F.sum("installed_capacity_mw").alias("added_mw"))
    )
    speeds = observations.select("point_id", "hour_time", "wind_speed")

    # A point has at most one row per day of additions and one per observed hour. The range frame
    # includes rows with equal timestamps, so capacity added on a day counts from 00:00 that day.
    running_window = Window.partitionBy("point_id").orderBy("hour_time")
    weighted_mean = F.try_divide(
        F.sum(F.col("weight") * F.col("wind_speed")), F.sum("weight")
    )
    return (
        speeds.unionByName(capacity_additions, allowMissingColumns=True)
        .withColumn("weight", F.zeroifnull(F.sum("added_mw").over(running_window)))
        .dropna(subset="wind_speed")
        .groupBy("hour_time")
        .agg(
            F.count("*").alias("point_count"),
            F.avg("wind_speed").alias("mean_wind_speed"),
            F.sum("weight").alias("covered_capacity_mw"),
            weighted_mean.alias("weighted_wind_speed"),
        )
    )


def plan_monthly_weather_calls(centres: DataFrame, readings: DataFrame) -> DataFrame:
    """Plan one historical weather request per cluster centre and UTC month in the readings."""
    raw_start_times = readings.select("start_time").distinct()
    start_times = with_non_null_columns(
        raw_start_times, start_time=times.parse_feed_time(F.col("start_time"))
    )
    months = start_times.agg(F.collect_set(times.utc_month("start_time"))).first()[0]
    month_start = F.explode(F.lit(months).cast("array<date>"))
    last_hour = times.midnight_epoch(F.add_months("month_start", 1)) - times.HOUR
    return centres.withColumn("month_start", month_start).select(
        "cluster",
        "month_start",
        "latitude",
        "longitude",
        "site_count",
        metric_params(HISTORY_METRICS),
        times.midnight_epoch("month_start").alias("start_epoch"),
        last_hour.alias("end_epoch"),
    )
