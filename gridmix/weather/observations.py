"""Deduplicate overlapping and revised responses to one observation per point and hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.functions.times import utc_date
from gridmix.operators.ranking import latest
from gridmix.sources.tables import read_payloads
from gridmix.sources.weather import FORECAST_METRICS, parse_observed_hours
from gridmix.storage.table import Table, slice_by_day

POINT_HOUR = ("point_id", "hour_time")

# Minimum wind speed, in m/s, at which a turbine operates.
CUT_IN_SPEED = 3.5


def newest_hours(hours: DataFrame, alongside: Sequence[str] = ()) -> DataFrame:
    """Keep the most recently fetched row per point and hour, including any null values."""
    metric_cols = [name for name in FORECAST_METRICS.values() if name in hours.columns]
    lineage_cols = ["response_id", "fetched_at", "hour_index"]
    projected = hours.select(*POINT_HOUR, *lineage_cols, *metric_cols, *alongside)
    return latest(projected, POINT_HOUR, ["fetched_at", "response_id", "hour_index"])


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated observations from the stored weather responses."""
    return newest_hours(
        parse_observed_hours(read_payloads(spark, data_dir, "weather_responses"))
    )


def compute_hourly_mean_weather(observations: DataFrame) -> DataFrame:
    """Compute unweighted hourly means across the points that reported a wind speed."""
    return (
        observations.dropna(subset="wind_speed")
        .groupBy("hour_time")
        .agg(
            F.count("*").alias("point_count"),
            F.avg("wind_speed").alias("mean_wind_speed"),
            F.avg("air_temperature").alias("mean_air_temperature"),
            F.avg("pressure").alias("mean_pressure"),
        )
    )


class HourlyWeatherStore:
    """Table of the latest observed or forecast values for each point and hour."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(spark, folder, slice_by=slice_by_day(utc_date("hour_time")))

    def merge(self, hours: DataFrame, label: str = "") -> None:
        """Upsert hourly rows. The result is independent of batch order and size."""
        self.table.merge(newest_hours(hours), newest_hours, label)

    def read(self) -> DataFrame:
        """Return the stored values with each row's source response."""
        return self.table.read().drop("hour_index")
