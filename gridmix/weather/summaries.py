"""Per-point weather summaries and forecast accuracy metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions.numbers import angle_between
from gridmix.functions.times import utc_date
from gridmix.operators.joins import join_summary
from gridmix.weather.observations import POINT_HOUR

SECTOR_DEGREES = 30

# Lower bounds, in m/s, of the second, third and fourth wind rose speed bands.
SPEED_BANDS = (4, 8, 12)

# A wind vector sum below this magnitude is treated as zero, so its direction is undefined.
_ZERO_VECTOR_TOLERANCE = 1e-6


def compute_daily_weather(observations: DataFrame) -> DataFrame:
    """Aggregate weather by point and UTC day, using a speed-weighted vector mean for direction.

    The median buffers only one observation per hour, regardless of how often a point was fetched.
    """
    speed = F.col("wind_speed")
    direction = F.radians("wind_direction")
    east = F.sum(speed * F.sin(direction))
    north = F.sum(speed * F.cos(direction))
    bearing = F.round(F.pmod(F.degrees(F.atan2(east, north)), 360), 3) % 360
    return observations.groupBy(
        "point_id", utc_date("hour_time").alias("weather_date")
    ).agg(
        F.count("*").alias("hour_count"),
        F.min(speed).alias("min_wind_speed"),
        F.median(speed).alias("median_wind_speed"),
        F.max(speed).alias("max_wind_speed"),
        F.avg("air_temperature").alias("mean_air_temperature"),
        F.avg("pressure").alias("mean_pressure"),
        F.when(F.hypot(east, north) >= _ZERO_VECTOR_TOLERANCE, bearing).alias(
            "mean_wind_direction"
        ),
    )


def compute_wind_rose(observations: DataFrame) -> DataFrame:
    """Count hours by point, direction sector and speed band. Sector 0 is centred on north."""
    shifted_direction = F.pmod(F.col("wind_direction") + SECTOR_DEGREES / 2, 360)
    sector = F.floor(shifted_direction / SECTOR_DEGREES).cast("int")
    band = sum(
        (F.col("wind_speed") >= lower_bound).cast("int") for lower_bound in SPEED_BANDS
    )
    total_hours = F.sum("hour_count").over(Window.partitionBy("point_id"))
    return (
        observations.dropna(subset=["wind_speed", "wind_direction"])
        .groupBy("point_id", sector.alias("sector"), band.alias("speed_band"))
        .agg(F.count("*").alias("hour_count"))
        .withColumn("frequency", F.col("hour_count") / total_hours)
    )


def compute_forecast_errors(
    forecasts: DataFrame, observations: DataFrame, bucket_hours: int = 6
) -> DataFrame:
    """Compute wind speed bias, MAE and RMSE, and direction MAE, per lead time bucket."""
    observed = observations.dropna(subset="wind_speed").select(
        *POINT_HOUR,
        F.col("wind_speed").alias("observed_speed"),
        F.col("wind_direction").alias("observed_direction"),
    )
    lead = F.col("lead_hours")
    speed_error = F.col("wind_speed") - F.col("observed_speed")
    direction_error = angle_between(
        F.col("wind_direction"), F.col("observed_direction")
    )
    return (
        join_summary(
            forecasts.filter(lead >= 0).dropna(subset="wind_speed"),
            observed,
            POINT_HOUR,
        )
        .groupBy((lead - lead % bucket_hours).alias("lead_from_hours"))
        .agg(
            F.count("*").alias("pair_count"),
            F.avg(speed_error).alias("speed_bias"),
            F.avg(F.abs(speed_error)).alias("speed_mae"),
            F.sqrt(F.avg(speed_error * speed_error)).alias("speed_rmse"),
            F.avg(direction_error).alias("direction_mae"),
        )
    )
