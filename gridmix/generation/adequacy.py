"""Analyses of whether wind could meet demand, using total supply as a proxy for demand."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridmix.functions.numbers import positive_part
from gridmix.functions.times import HOUR, epoch_period_index, utc_date, utc_month
from gridmix.generation.current import (
    aggregate_supply_by_time,
    aggregate_hourly_wind_supply,
)

# Deficits below this tolerance are treated as rounding error rather than a shortfall.
_TOLERANCE_MW = 1e-6


def get_wind_at_peak_demand(current_df: DataFrame) -> DataFrame:
    """Return wind output and share at each UTC day's peak supply, taking the earliest on ties."""
    tiebreaker = -F.unix_seconds("start_time")
    peak_struct = F.struct("supply_mw", tiebreaker, "start_time", "wind_mw")
    return (
        aggregate_supply_by_time(current_df)
        .groupBy(utc_date("start_time").alias("peak_date"))
        .agg(F.max(peak_struct).alias("peak"))
        .select("peak_date", "peak.start_time", "peak.supply_mw", "peak.wind_mw")
        .withColumnRenamed("start_time", "peak_time")
        .withColumn("residual_mw", F.col("supply_mw") - F.col("wind_mw"))
        .withColumn("wind_share", F.try_divide("wind_mw", "supply_mw"))
    )


def compute_seasonal_profile(hourly_df: DataFrame) -> DataFrame:
    """Compute mean wind, minimum wind and mean supply by UTC month of year and hour of day."""
    return (
        aggregate_hourly_wind_supply(hourly_df)
        .groupBy(
            F.month(utc_date("hour_start")).alias("month_of_year"),
            F.pmod(epoch_period_index("hour_start", HOUR), 24)
            .cast("int")
            .alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("hour_count"),
            F.min("wind_mw").alias("min_wind_mw"),
            F.avg("wind_mw").alias("mean_wind_mw"),
            F.avg("supply_mw").alias("mean_supply_mw"),
        )
        .withColumn("wind_share", F.try_divide("mean_wind_mw", "mean_supply_mw"))
    )


def _compute_hourly_deficits(
    hourly_df: DataFrame, wind_multiples: Sequence[int]
) -> DataFrame:
    net_demand = F.col("supply_mw") - F.col("wind_multiple") * F.col("wind_mw")
    return (
        aggregate_hourly_wind_supply(hourly_df)
        .withColumn("wind_multiple", F.explode(F.lit(sorted(set(wind_multiples)))))
        .select("wind_multiple", "hour_start", net_demand.alias("gap"))
    )


def compute_monthly_shortfall(
    hourly_df: DataFrame, wind_multiples: Sequence[int]
) -> DataFrame:
    """Compute the monthly frequency and size of shortfalls for each multiple of wind output."""
    net_demand = F.col("gap")
    return (
        _compute_hourly_deficits(hourly_df, wind_multiples)
        .groupBy("wind_multiple", utc_month("hour_start").alias("month_start"))
        .agg(
            F.count("*").alias("hour_count"),
            F.count_if(net_demand > _TOLERANCE_MW).alias("short_hours"),
            F.sum(positive_part(net_demand)).alias("shortfall_mwh"),
            F.sum(positive_part(-net_demand)).alias("surplus_mwh"),
            F.max(net_demand).alias("worst_gap_mw"),
        )
    )


def compute_storage_requirement(
    hourly_df: DataFrame, wind_multiples: Sequence[int]
) -> DataFrame:
    """Compute the daily state of storage that covers hourly shortfalls and recharges on surpluses.

    The deficit is floored at 0 and resets whenever cumulative net demand reaches a new minimum.
    Between resets it is a cumulative sum. The window partitions contain one row per hour.
    """

    def cumulative_window(*keys: str, order_by: str = "hour_start") -> WindowSpec:
        window = Window.partitionBy("wind_multiple", *keys).orderBy(order_by)
        return window.rowsBetween(Window.unboundedPreceding, 0)

    is_full = F.col("balance") <= F.least(
        F.min("balance").over(cumulative_window()), F.lit(0.0)
    )
    net_discharge = F.when(F.col("full"), 0.0).otherwise(F.col("gap"))
    return (
        _compute_hourly_deficits(hourly_df, wind_multiples)
        .withColumn("balance", F.sum("gap").over(cumulative_window()))
        .withColumn("full", is_full)
        .withColumn("cycle", F.count_if("full").over(cumulative_window()))
        .withColumn(
            "deficit",
            F.greatest(
                F.sum(net_discharge).over(cumulative_window("cycle")), F.lit(0.0)
            ),
        )
        .groupBy("wind_multiple", utc_date("hour_start").alias("deficit_date"))
        .agg(
            F.max("deficit").alias("peak_deficit_mwh"),
            F.max_by("deficit", "hour_start").alias("closing_deficit_mwh"),
        )
        .withColumn(
            "storage_needed_mwh",
            F.max("peak_deficit_mwh").over(cumulative_window(order_by="deficit_date")),
        )
    )
