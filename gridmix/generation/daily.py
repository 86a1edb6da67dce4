"""Daily generation statistics and low-wind day detection.

Days use the settlement date reported by the feed. Readings without a valid date are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions.times import DAY, parse_date, utc_date, utc_midnight
from gridmix.generation.fuels import domestic_only, with_fuel_names
from gridmix.generation.shares import (
    Snapshots,
    day_partition_key,
    compute_snapshot_totals,
)
from gridmix.operators import quantiles
from gridmix.operators.columns import with_non_null_columns
from gridmix.operators.quantiles import with_quantile_inputs
from gridmix.operators.runs import find_runs
from gridmix.storage.workspace import stored

LOW_WIND_SHARE = 0.1

_DAILY_FUEL_KEYS = ("settlement_date", "fuel_group", "fuel_name")
_SHARE_COLUMN = "percentage_of_total_generation"
_OUTPUT_MEDIAN_COLUMNS = {"for_median_generation": "generation"}
_MEDIAN_COLUMNS = _OUTPUT_MEDIAN_COLUMNS | {"for_median_share": _SHARE_COLUMN}


def _output_aggregations() -> list[Column]:
    return [
        F.max("generation").alias("max_generation"),
        F.median("for_median_generation").alias("median_generation"),
        F.min("generation").alias("min_generation"),
    ]


def _all_aggregations() -> list[Column]:
    return [
        *_output_aggregations(),
        F.min(_SHARE_COLUMN).alias("min_percentage_of_total_generation"),
        F.max(_SHARE_COLUMN).alias("max_percentage_of_total_generation"),
        F.median("for_median_share").alias("median_percentage_of_total_generation"),
        F.count("*").alias("row_count"),
    ]


def daily_stats(snapshots: Snapshots, fuel_names: Sequence[str] = ()) -> DataFrame:
    """Compute the daily min, exact median and max of each domestic fuel's output and share.

    ``fuel_names`` filters the result without affecting the totals used to compute shares.

    Small days are partitioned by date, so shares and statistics need only one shuffle. Other days
    are distributed across all tasks to compute shares, then aggregated in a second shuffle.
    """
    fuel_filter = F.col("fuel_name").isin(*fuel_names) if fuel_names else F.lit(True)
    median_inputs = {alias: F.col(source) for alias, source in _MEDIAN_COLUMNS.items()}
    skewed_days = snapshots.crowded_days(fuel_filter, quantiles.PLAIN_GROUP_ROWS)
    # Partitioning by date shuffles every fuel, which is wasteful when only a subset is requested.
    small_days = set() if fuel_names else snapshots.small_days() - set(skewed_days)
    remaining_days = (
        sorted(snapshots.day_sizes.keys() - small_days) if small_days else None
    )

    shares_df = (
        snapshots.shares(remaining_days)
        .dropna(subset="settlement_date")
        .filter(fuel_filter)
    )
    if skewed_days:
        skewed_df = (
            snapshots.shares(skewed_days)
            .filter(fuel_filter)
            .select(*_DAILY_FUEL_KEYS, *_MEDIAN_COLUMNS.values())
        )
        shares_df = with_quantile_inputs(
            shares_df,
            _DAILY_FUEL_KEYS,
            _MEDIAN_COLUMNS,
            [0.5],
            stored(skewed_df, "hot-days"),
        )
    else:
        shares_df = shares_df.withColumns(median_inputs)
    stats_df = shares_df.groupBy(*_DAILY_FUEL_KEYS).agg(*_all_aggregations())
    if not small_days:
        return stats_df

    small_days_df = snapshots.shares(sorted(small_days), whole_days=True).withColumns(
        median_inputs
    )
    small_stats_df = small_days_df.groupBy(day_partition_key(), *_DAILY_FUEL_KEYS).agg(
        *_all_aggregations()
    )
    return stats_df.union(small_stats_df.select(*stats_df.columns))


def compute_daily_output_stats(readings: DataFrame, fuels: DataFrame) -> DataFrame:
    """Compute only the generation columns of ``daily_stats``, which need no snapshot totals."""
    enriched_df = with_fuel_names(readings, fuels)
    inputs_df = with_quantile_inputs(
        enriched_df, _DAILY_FUEL_KEYS, _OUTPUT_MEDIAN_COLUMNS, [0.5]
    )
    daily_df = inputs_df.groupBy(*_DAILY_FUEL_KEYS).agg(*_output_aggregations())
    return with_non_null_columns(
        daily_df, settlement_date=parse_date(F.col("settlement_date"))
    )


def aggregate_daily_peaks(
    totals_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate snapshot totals into a daily wind reading count, peak share and peak output.

    ``totals_df`` comes from ``compute_snapshot_totals``. ``within`` lists additional grouping columns.
    """
    # When the total is negative, the lowest reading has the highest share.
    max_share = F.greatest(
        F.try_divide("highest_wind", "domestic_generation"),
        F.try_divide("lowest_wind", "domestic_generation"),
    )
    daily_df = totals_df.groupBy(*within, "settlement_date").agg(
        F.sum("wind_readings").alias("wind_readings"),
        F.max(max_share).alias("peak_share"),
        F.max("highest_wind").alias("max_generation"),
    )
    valid_df = with_non_null_columns(
        daily_df, settlement_date=parse_date(F.col("settlement_date"))
    )
    return valid_df.filter(F.col("wind_readings") > 0).select(*daily_df.columns)


def compute_daily_wind_peaks(readings: DataFrame, fuels: DataFrame) -> DataFrame:
    """Compute peak wind output and share of domestic generation for each day with wind data."""
    return aggregate_daily_peaks(
        compute_snapshot_totals(with_fuel_names(readings, domestic_only(fuels)))
    )


def is_low(threshold: float = LOW_WIND_SHARE) -> Column:
    """Check whether a day's ``peak_share`` is non-null and strictly below the threshold."""
    return F.coalesce(F.col("peak_share") < threshold, F.lit(False))


def low_days(peaks_df: DataFrame, threshold: float = LOW_WIND_SHARE) -> DataFrame:
    """Return the low-wind days, with their total count on every row."""
    # The unpartitioned window holds only one row per day, regardless of feed size.
    return peaks_df.filter(is_low(threshold)).select(
        "settlement_date",
        F.col("peak_share").alias("max_percentage_of_total_generation"),
        "max_generation",
        F.count("*").over(Window.partitionBy()).alias("low_day_count"),
    )


def count_low_wind_days(
    peaks_df: DataFrame, threshold_percents: Sequence[int]
) -> DataFrame:
    """Count low-wind days at each threshold, ignoring days with a null peak share."""
    counts = [
        F.struct(
            F.lit(percent).alias("threshold_percent"),
            F.count("peak_share").alias("day_count"),
            F.count_if(is_low(percent / 100)).alias("low_day_count"),
        )
        for percent in threshold_percents
    ]
    return (
        peaks_df.agg(F.array(*counts).alias("counts"))
        .select(F.inline("counts"))
        .withColumn("low_day_fraction", F.try_divide("low_day_count", "day_count"))
    )


def find_low_wind_spells(
    peaks_df: DataFrame, threshold: float = LOW_WIND_SHARE
) -> DataFrame:
    """Find runs of consecutive low-wind days and the maximum wind share in each."""
    low_days_df = peaks_df.filter(is_low(threshold)).withColumn(
        "midnight", utc_midnight("settlement_date")
    )
    runs_df = find_runs(
        low_days_df,
        "midnight",
        max_step=DAY,
        measures={"peak_share": F.max},
        block_seconds=365 * DAY,
    )
    return runs_df.select(
        utc_date("first_time").alias("first_date"),
        utc_date("last_time").alias("last_date"),
        F.col("time_count").alias("day_count"),
        F.col("peak_share").alias("best_share"),
    )
