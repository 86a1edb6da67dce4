"""Streaming views of observed and forecast weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.functions.times import HOUR, utc_date
from gridmix.operators.joins import HotKeys
from gridmix.operators.runs import find_runs
from gridmix.sources import weather
from gridmix.sources.verdicts import clear_accepted_bodies
from gridmix.storage.table import slice_by_day
from gridmix.storage.workspace import cached
from gridmix.streaming.base import StreamingView
from gridmix.weather.observations import CUT_IN_SPEED, POINT_HOUR, HourlyWeatherStore

MISS_SPEED_THRESHOLD = 2.0
MAX_LEAD_HOURS = 48
FORECASTS_PER_TASK = 1000

_SPEED_BAND_WIDTH = 0.25


class LatestForecast(StreamingView):
    """Maintains the latest forecast per point and hour, and records rejected forecast responses."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.forecasts = HourlyWeatherStore(spark, f"{folder}/forecasts")
        self.refused = self._table("refused_responses")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clear_accepted_bodies(
            weather.validate_weather_responses(stream, weather.FORECAST_METRICS)
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            self.refused.append(weather.select_rejected_weather(batch_df), label)
            self.forecasts.merge(
                weather.explode_hours(batch_df, weather.FORECAST_METRICS), label
            )

    def read(self) -> DataFrame:
        return self.forecasts.read()


def _min_speed_per_point_hour(hours: DataFrame) -> DataFrame:
    return hours.groupBy(*POINT_HOUR).agg(F.min("wind_speed").alias("wind_speed"))


class CalmSpells(StreamingView):
    """Tracks each point's runs of consecutive hours that any weather response reported as calm."""

    def __init__(
        self, spark: SparkSession, folder: str, calm_below: float = CUT_IN_SPEED
    ):
        super().__init__(spark, folder)
        self.calm_below = calm_below
        self.calm_hours = self._table("calm_hours", slice_by_day(utc_date("hour_time")))
        self.spells = self._table("spells", slice_by_day(utc_date("first_hour")))

    def prepare(self, stream: DataFrame) -> DataFrame:
        calm_df = weather.parse_observed_hours(stream).filter(
            F.col("wind_speed") < self.calm_below
        )
        return calm_df.select(*POINT_HOUR, "wind_speed")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.calm_hours.merge(
            _min_speed_per_point_hour(batch_df), _min_speed_per_point_hour, label
        )
        start_days, days_to_read = self._days_to_redo(
            set(self.calm_hours.slices_from(label))
        )
        runs = find_runs(
            self.calm_hours.read(days_to_read),
            "hour_time",
            keys=["point_id"],
            max_step=HOUR,
            measures={"wind_speed": F.min},
        )
        spells = runs.toDF(
            "point_id", "first_hour", "last_hour", "hour_count", "min_wind_speed"
        )
        self.spells.replace(start_days, spells, label)

    def read(self) -> DataFrame:
        return self.spells.read()

    def _days_to_redo(self, affected_days: set[int]) -> tuple[set[int], set[int]]:
        """Return the start days of spells that may change and the days needed to recompute them."""
        end_by_start = {}
        if self.spells.exists():
            start = slice_by_day(utc_date("first_hour"))
            end = slice_by_day(utc_date("last_hour"))
            end_by_start = dict(
                self.spells.read().groupBy(start).agg(F.max(end)).collect()
            )
        # A new hour can extend a spell that starts the next day or one that ends the previous day.
        start_days = affected_days | {day + 1 for day in affected_days}
        start_days |= {
            day
            for day in end_by_start
            if not affected_days.isdisjoint(range(day, end_by_start[day] + 2))
        }
        # Include the previous day to check whether an hour starts a spell or continues one.
        day_ranges = [
            range(day - 1, end_by_start.get(day, day) + 1) for day in start_days
        ]
        return start_days, set().union(*day_ranges)


def union_reported_speeds(
    forecast_responses: DataFrame, weather_responses: DataFrame
) -> DataFrame:
    """Union hourly forecast and observed wind speeds. ``lead_hours`` is null for observations."""
    columns = ["response_id", *POINT_HOUR, "hour_index", "wind_speed"]
    forecasts = weather.parse_forecast_hours(forecast_responses).select(
        *columns, "lead_hours"
    )
    return forecasts.filter(F.col("lead_hours").between(0, MAX_LEAD_HOURS)).unionByName(
        weather.parse_observed_hours(weather_responses).select(*columns),
        allowMissingColumns=True,
    )


def find_forecast_misses(
    forecasts: DataFrame, observed: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Join forecasts to observations by point and hour, keeping the pairs that are misses.

    A miss is a wind speed difference of at least ``MISS_SPEED_THRESHOLD``. Observations are binned
    into narrow speed bands, and each forecast is joined only to bands that can contain a miss. The
    cost of a heavily reported hour therefore scales with its misses rather than all of its pairs.
    Forecasts for ``hot_keys`` are spread across tasks to mitigate skew.
    """
    binned_df = observed.select(
        *POINT_HOUR,
        F.floor(F.col("wind_speed") / _SPEED_BAND_WIDTH).alias("band"),
        F.col("response_id").alias("observation_id"),
        F.col("wind_speed").alias("observed_speed"),
    )
    bands = binned_df.select(*POINT_HOUR, "band").distinct()
    midpoint_distance = F.abs(
        F.col("wind_speed") - (F.col("band") + 0.5) * _SPEED_BAND_WIDTH
    )
    error = F.round(F.col("wind_speed") - F.col("observed_speed"), 6)
    candidates = hot_keys.join(forecasts, bands, POINT_HOUR, F.col("response_id"))
    candidates = candidates.filter(
        midpoint_distance >= MISS_SPEED_THRESHOLD - _SPEED_BAND_WIDTH
    )
    return (
        hot_keys.join(
            candidates, binned_df, [*POINT_HOUR, "band"], F.col("response_id")
        )
        .filter(F.abs(error) >= MISS_SPEED_THRESHOLD)
        .select(
            F.col("response_id").alias("forecast_id"),
            "observation_id",
            "hour_time",
            "point_id",
            "lead_hours",
            F.col("wind_speed").alias("forecast_speed"),
            "observed_speed",
            error.alias("speed_error"),
        )
    )


class ForecastMisses(StreamingView):
    """Finds forecast-observation pairs in ``union_reported_speeds`` with a large speed error."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.speeds = self._table("speeds", slice_by_day(utc_date("hour_time")))
        self.misses = self._table("misses")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        deduplicated_df = batch_df.groupBy(
            "response_id", *POINT_HOUR, "lead_hours"
        ).agg(
            F.max_by("wind_speed", "hour_index").alias("wind_speed"),
            F.lit(label).alias("delivery"),
        )
        self.speeds.append(deduplicated_df.dropna(subset="wind_speed"), label)

        # Each pair is emitted exactly once, by the micro-batch in which its second side arrives.
        speeds = self.speeds.read(self.speeds.slices_from(label))
        forecasts = speeds.dropna(subset="lead_hours")
        observed = speeds.filter("lead_hours IS NULL")
        is_new = F.col("delivery") == label
        hot_keys = HotKeys(forecasts, POINT_HOUR, FORECASTS_PER_TASK)
        new_forecast_misses = find_forecast_misses(
            forecasts.filter(is_new), observed, hot_keys
        )
        new_observation_misses = find_forecast_misses(
            forecasts.filter(~is_new), observed.filter(is_new), hot_keys
        )
        self.misses.append(new_forecast_misses.union(new_observation_misses), label)

    def read(self) -> DataFrame:
        return self.misses.read()
