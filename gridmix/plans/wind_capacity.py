"""Wind output relative to the capacity installed at the time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmix.functions.times import utc_date
from gridmix.generation.daily import daily_stats
from gridmix.generation.fuels import WIND, is_wind
from gridmix.generation.shares import Snapshots
from gridmix.sites.capacity import CUMULATIVE_CAPACITY, compute_installed_capacity


def with_capacity(df: DataFrame, capacity_curve: DataFrame) -> DataFrame:
    """Add each settlement day's installed capacity, or null outside the curve's date range."""
    capacity = capacity_curve.withColumnRenamed("calendar_date", "settlement_date")
    return df.join(capacity, "settlement_date", "left")


def wind_view(stats: DataFrame, capacity_curve: DataFrame) -> DataFrame:
    """Return daily wind statistics in date order, with the peak as a fraction of capacity."""
    peak_ratio = F.try_divide("max_generation", CUMULATIVE_CAPACITY)
    return (
        with_capacity(stats.filter(is_wind()), capacity_curve)
        .withColumn("max_generation_as_percentage_of_installed_capacity", peak_ratio)
        .orderBy("settlement_date")
    )


def build_daily_wind_view(
    snapshots: Snapshots, sites: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Build ``wind_view`` from snapshots and wind sites, with capacity computed up to ``as_of``."""
    return wind_view(
        daily_stats(snapshots, [WIND]), compute_installed_capacity(sites, as_of)
    )


def compute_load_factors(
    hourly_output: DataFrame, capacity_curve: DataFrame
) -> DataFrame:
    """Compute monthly wind energy as a fraction of full-capacity output over the same hours."""
    hourly_wind = hourly_output.filter(is_wind()).withColumn(
        "calendar_date", utc_date("hour_start")
    )
    return (
        hourly_wind.join(
            capacity_curve.filter(F.col(CUMULATIVE_CAPACITY) > 0), "calendar_date"
        )
        .groupBy(F.trunc("calendar_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("hour_count"),
            F.sum("level").alias("wind_mwh"),
            F.sum(CUMULATIVE_CAPACITY).alias("possible_mwh"),
        )
        .withColumn("load_factor", F.col("wind_mwh") / F.col("possible_mwh"))
    )
