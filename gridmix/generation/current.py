"""Deduplicated generation readings and the time series derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from gridmix.functions.times import parse_date, parse_feed_time, utc_date, utc_hour
from gridmix.generation.fuels import is_domestic, is_wind
from gridmix.generation.slots import FuelSlots
from gridmix.operators.columns import with_non_null_columns


def pack_reading_versions(
    readings: DataFrame, slots: FuelSlots, within: Sequence[str] = ()
) -> DataFrame:
    """Pack readings into one row per valid start and publish time, keeping each fuel's maximum.

    ``within`` lists additional grouping columns.
    """
    time_cols = ("start_time", "publish_time")
    versions_df = slots.pack(
        readings, [*within, *time_cols], generation="max(generation)"
    )
    return with_non_null_columns(
        versions_df, **{name: parse_feed_time(F.col(name)) for name in time_cols}
    )


def _pack_current_readings(
    readings: DataFrame, slots: FuelSlots, within: Sequence[str] = ()
) -> DataFrame:
    non_null_filter = " FILTER (WHERE generation[{slot}] IS NOT NULL)"
    return slots.group(
        pack_reading_versions(readings, slots, within), *within, "start_time"
    ).agg(
        slots.each("max(publish_time)" + non_null_filter).alias("publish_time"),
        slots.each("max_by(generation[{slot}], publish_time)" + non_null_filter).alias(
            "generation"
        ),
    )


def current_readings(
    readings: DataFrame, fuels: DataFrame, arranged: bool = False
) -> DataFrame:
    """Return the latest published value per known fuel and start time, taking the highest on ties.

    Readings with a null value or malformed time are dropped. Both time columns become timestamps.
    If ``arranged`` is true, the output is clustered by UTC date and sorted by time for writing.
    """
    slots = FuelSlots(fuels)
    current_df = _pack_current_readings(readings, slots)
    if arranged:
        # Shuffle before unpacking. The rebalance hint splits a skewed day across multiple tasks.
        rebalanced_df = current_df.withColumn("day", utc_date("start_time")).hint(
            "rebalance", "day"
        )
        current_df = rebalanced_df.drop("day").sortWithinPartitions("start_time")
    return slots.unpack(current_df, "generation", "publish_time")


def _compute_mean_output(grouped: GroupedData, slots: FuelSlots) -> DataFrame:
    means_df = grouped.agg(
        slots.each("avg(generation[{slot}])").alias("level"),
        slots.each("count(generation[{slot}])").alias("reading_count"),
    )
    return slots.unpack(means_df, "level", "reading_count")


def compute_hourly_mean_output(readings: DataFrame, fuels: DataFrame) -> DataFrame:
    """Compute mean MW (``level``) per fuel and ``hour_start``, which equals the hour's MWh."""
    slots = FuelSlots(fuels)
    hour_start = utc_hour("start_time").alias("hour_start")
    return _compute_mean_output(
        slots.group(_pack_current_readings(readings, slots), hour_start), slots
    )


def compute_period_mean_output(readings: DataFrame, fuels: DataFrame) -> DataFrame:
    """Compute each fuel's mean MW (``level``) by the feed's reported settlement date and period."""
    slots = FuelSlots(fuels)
    period_keys = ["settlement_date", "settlement_period"]
    current_df = _pack_current_readings(
        readings.dropna(subset=period_keys), slots, within=period_keys
    )
    valid_df = with_non_null_columns(
        current_df, settlement_date=parse_date(F.col("settlement_date"))
    )
    return _compute_mean_output(slots.group(valid_df, *period_keys), slots)


def _aggregate_supply(df: DataFrame, time_col: str, value_col: str) -> DataFrame:
    return df.groupBy(time_col).agg(
        F.sum(F.when(is_wind(), F.col(value_col))).alias("wind_mw"),
        F.sum(F.when(is_domestic(), F.col(value_col))).alias("domestic_mw"),
        F.sum(value_col).alias("supply_mw"),
    )


def aggregate_supply_by_time(current_df: DataFrame) -> DataFrame:
    """Sum wind, domestic generation and total supply (a proxy for demand) per start time."""
    return _aggregate_supply(current_df, "start_time", "generation")


def aggregate_hourly_wind_supply(hourly_df: DataFrame) -> DataFrame:
    """Sum wind output and total supply per hour, dropping hours with no wind data."""
    return (
        _aggregate_supply(hourly_df, "hour_start", "level")
        .drop("domestic_mw")
        .dropna(subset="wind_mw")
    )
