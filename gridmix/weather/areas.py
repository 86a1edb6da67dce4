"""Wind speed correlation between areas, defined as one-degree grid cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmix.operators.nearest import EARTH_RADIUS_KM
from gridmix.weather.observations import CUT_IN_SPEED, newest_hours

# Speeds with a smaller range are constant up to rounding error, so correlation is undefined.
_MIN_SPAN = 1e-6


def compute_area_speeds(hours: DataFrame) -> DataFrame:
    """Compute mean observed ``speed`` per ``hour_time`` and area, keyed by south-west corner."""
    area_keys = [
        F.floor(name).cast("int").alias(name) for name in ("latitude", "longitude")
    ]
    observed = newest_hours(hours, alongside=["latitude", "longitude"]).dropna(
        subset="wind_speed"
    )
    return observed.groupBy("hour_time", *area_keys).agg(
        F.avg("wind_speed").alias("speed")
    )


def _km_between_centres() -> Column:
    lat_a, lat_b = (F.radians(F.col(f"latitude_{side}") + 0.5) for side in "ab")
    dlon = F.radians(F.col("longitude_b") - F.col("longitude_a"))
    haversine = (
        F.sin((lat_b - lat_a) / 2) ** 2
        + F.cos(lat_a) * F.cos(lat_b) * F.sin(dlon / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def correlate_area_pairs(
    speeds: DataFrame, calm_threshold: float = CUT_IN_SPEED
) -> DataFrame:
    """Compute distance, calm hours and correlation for each pair of areas with shared hours.

    The grid bounds the number of areas per hour regardless of the point count. Pairs are partially
    aggregated in the join task, so only partial aggregates per area pair are shuffled.
    """
    left, right = (
        speeds.toDF("hour_time", f"latitude_{side}", f"longitude_{side}", side)
        for side in "ab"
    )
    keys = ["latitude_a", "longitude_a", "latitude_b", "longitude_b"]
    pairs = left.join(right, "hour_time").filter(
        F.array(*keys[:2]) < F.array(*keys[2:])
    )
    calm_a, calm_b = (F.round(side, 6) < calm_threshold for side in "ab")
    both_vary = F.least(*[F.max(side) - F.min(side) for side in "ab"]) >= _MIN_SPAN
    correlation = F.try_divide(
        F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")
    )
    return pairs.groupBy(*keys).agg(
        _km_between_centres().alias("distance_km"),
        F.count("*").alias("hour_count"),
        F.count_if(calm_a | calm_b).alias("either_calm_hours"),
        F.count_if(calm_a & calm_b).alias("both_calm_hours"),
        F.when(both_vary, correlation).alias("correlation"),
    )
