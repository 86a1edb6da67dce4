"""Comparison of the latest lookback period with every earlier period of the same length."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmix.functions.times import DAY, parse_feed_time
from gridmix.generation.daily import is_low, aggregate_daily_peaks
from gridmix.operators.columns import with_non_null_columns
from gridmix.plans.wind_capacity import with_capacity
from gridmix.sites.capacity import CUMULATIVE_CAPACITY


@dataclass(frozen=True)
class LookbackPeriods:
    """Periods of ``days``, indexed backwards from 0. Only period 0 includes its end, ``now``."""

    now: datetime
    days: int

    def __post_init__(self):
        if self.days < 1:
            raise ValueError("a look-back needs at least one day")

    @property
    def latest(self) -> tuple[datetime, datetime]:
        """The inclusive start and end timestamps of period 0."""
        return self.now - timedelta(days=self.days), self.now

    def index_of(self, timestamp: Column) -> Column:
        """Return the index of the period containing ``timestamp``, or null if after ``now``."""
        age_micros = F.unix_micros(F.lit(self.now)) - F.unix_micros(timestamp)
        index = F.call_function("div", age_micros - 1, F.lit(self.days * DAY * 10**6))
        return F.when(age_micros >= 0, index.cast("int"))

    def start_of(self, index: Column) -> Column:
        """Return the start timestamp of a period."""
        period_micros = F.lit(self.days * DAY * 10**6)
        return F.timestamp_micros(
            F.unix_micros(F.lit(self.now)) - (index + 1) * period_micros
        )


def summarise_wind_by_period(
    totals: DataFrame,
    capacity_curve: DataFrame,
    periods: LookbackPeriods,
    threshold: float,
) -> DataFrame:
    """Aggregate daily wind peaks per lookback period, assigning snapshots by publish time.

    ``totals`` is the output of ``compute_snapshot_totals`` for domestic fuels.
    """
    parsed_totals = with_non_null_columns(
        totals, published=parse_feed_time(F.col("publish_time"))
    )
    totals_with_period = with_non_null_columns(
        parsed_totals, period_index=periods.index_of(F.col("published"))
    )
    daily_peaks = with_capacity(
        aggregate_daily_peaks(totals_with_period, within=["period_index"]),
        capacity_curve,
    )
    period_start = periods.start_of(F.col("period_index")).alias("publish_from")
    return daily_peaks.groupBy("period_index", period_start).agg(
        F.count("*").alias("day_count"),
        F.count_if(is_low(threshold)).alias("low_day_count"),
        F.median("peak_share").alias("median_peak_share"),
        F.max("max_generation").alias("max_generation"),
        F.max(F.try_divide("max_generation", CUMULATIVE_CAPACITY)).alias(
            "max_capacity_ratio"
        ),
    )
