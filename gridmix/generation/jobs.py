"""Batch jobs for the generation feed."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gridmix.functions.times import HOUR, datetime_or_now, require_aware_datetime
from gridmix.generation import (
    adequacy,
    charts,
    daily,
    energy,
    estimates,
    quality,
    shares,
    variability,
)
from gridmix.generation.current import (
    current_readings,
    compute_hourly_mean_output,
    compute_period_mean_output,
)
from gridmix.generation.daily import LOW_WIND_SHARE
from gridmix.generation.fuels import (
    WIND,
    domestic_only,
    is_interconnector,
    is_wind,
    only_fuels,
)
from gridmix.generation.stores import CurrentReadingStore, DailyStatsStore
from gridmix.sources import feed
from gridmix.sources.tables import read_payloads, read_readings, read_table, table_path
from gridmix.storage.report import RejectionReport
from gridmix.storage.workspace import checkpoint, new_work_dir, stored

LOOKBACK_DAYS = 90

# The feed has no data before this date, so earlier timestamps are placeholders such as 1970.
EARLIEST_PUBLICATION = datetime(2000, 1, 1, tzinfo=UTC)


def _load_current_domestic_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    readings, fuels = read_readings(spark, data_dir)
    return current_readings(readings, domestic_only(fuels))


def generation_mix(
    spark: SparkSession, data_dir: str, *, report: RejectionReport | None = None
) -> DataFrame:
    """Parse raw feed responses into domestic readings with their share of total supply.

    Interconnectors and pumped storage count towards the totals but are then filtered out, so shares
    may not sum to 1. Rejected responses and readings with an invalid settlement date are reported.
    """
    report = report or RejectionReport()
    decoded = feed.decode_snapshots(read_payloads(spark, data_dir, "feed_responses"))
    decoded = stored(decoded, "decoded-feed", split_by=["verdict"])
    report.refuse("refused_responses", feed.refused_responses(decoded))
    snapshots = feed.select_feed_snapshots(decoded)
    fuels = read_table(spark, data_dir, "fuel_types")
    invalid = shares.explode_known_fuel_readings(
        snapshots.filter(shares.has_invalid_date()), fuels
    )
    report.set_aside("invalid_dates", domestic_only(invalid))
    return shares.compute_response_shares(snapshots, fuels)


def generation_mix_lookback(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = LOOKBACK_DAYS,
    start: datetime | None = None,
    end: datetime | None = None,
    report: RejectionReport | None = None,
) -> DataFrame:
    """Compute total and domestic shares for the domestic readings published in a time range.

    ``end`` defaults to now, and ``start`` defaults to ``days`` before ``end``. Both bounds are
    inclusive and must be timezone-aware. Readings with an invalid settlement date are dropped and
    reported; those with a null settlement date are kept.
    """
    end = datetime_or_now(end, "end")
    start = end - timedelta(days=days) if start is None else start
    snapshots = shares.Snapshots(*read_readings(spark, data_dir), "all", (start, end))
    invalid = snapshots.undated().dropna(subset="settlement_date")
    (report or RejectionReport()).set_aside("invalid_dates", invalid)
    return snapshots.shares()


def daily_fuel_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    basis: str = "domestic",
    report: RejectionReport | None = None,
) -> DataFrame:
    """Compute the daily min, median and max of each domestic fuel's output and domestic share.

    Readings without a valid settlement date are reported.
    """
    snapshots = shares.Snapshots(*read_readings(spark, data_dir), basis)
    (report or RejectionReport()).set_aside("undated_readings", snapshots.undated())
    return daily.daily_stats(snapshots)


def daily_supply_stats(
    spark: SparkSession, data_dir: str, *, report: RejectionReport | None = None
) -> DataFrame:
    """Compute daily fuel stats with shares of total supply, including imports and pumped storage.

    Compare with ``daily_fuel_stats`` to see how the choice of denominator affects a fuel's share.
    """
    return daily_fuel_stats(spark, data_dir, basis="all", report=report)


def low_wind_days(
    spark: SparkSession, data_dir: str, *, threshold: float = LOW_WIND_SHARE
) -> DataFrame:
    """Find days on which wind's share of domestic generation stayed below the threshold."""
    return daily.low_days(
        daily.compute_daily_wind_peaks(*read_readings(spark, data_dir)), threshold
    )


def low_wind_day_count(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold_percents: Sequence[int] = range(5, 51, 5),
) -> DataFrame:
    """Count low-wind days at several thresholds, as a sensitivity analysis."""
    peaks = daily.compute_daily_wind_peaks(*read_readings(spark, data_dir))
    return daily.count_low_wind_days(peaks, threshold_percents)


def low_wind_spells(
    spark: SparkSession, data_dir: str, *, threshold: float = LOW_WIND_SHARE
) -> DataFrame:
    """Group consecutive low-wind days into spells to show how long low wind persists."""
    return daily.find_low_wind_spells(
        daily.compute_daily_wind_peaks(*read_readings(spark, data_dir)), threshold
    )


def stacked_generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bands of a stacked chart of the domestic fuel mix at each start time."""
    readings, fuels = read_readings(spark, data_dir)
    return charts.stacked_mix(readings, domestic_only(fuels))


def fuel_stat_series(
    spark: SparkSession, data_dir: str, *, names: Sequence[str] = charts.SERIES_FUELS
) -> DataFrame:
    """Build line chart series of daily max, median and min output for the selected fuels."""
    readings, fuels = read_readings(spark, data_dir)
    return charts.statistic_series(
        daily.compute_daily_output_stats(readings, only_fuels(fuels, *names))
    )


def settlement_period_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy per fuel and settlement period, the half-hour electricity trading interval."""
    return energy.compute_period_energy(
        compute_period_mean_output(*read_readings(spark, data_dir))
    )


def hourly_fuel_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per UTC hour with mean output per fuel, net imports and total supply."""
    return energy.pivot_hourly_output(
        compute_hourly_mean_output(*read_readings(spark, data_dir))
    )


def monthly_energy_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate domestic energy by UTC month and fuel, with group subtotals and monthly shares."""
    readings, fuels = read_readings(spark, data_dir)
    return energy.compute_monthly_mix(
        compute_hourly_mean_output(readings, domestic_only(fuels))
    )


def interconnector_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare imports and exports per interconnector and UTC day with mean wind output."""
    readings, fuels = read_readings(spark, data_dir)
    return energy.compute_interconnector_flows(
        compute_hourly_mean_output(
            readings, fuels.filter(is_interconnector() | is_wind())
        )
    )


def fuel_record_days(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return each fuel's highest daily peaks and when they occurred."""
    return energy.rank_daily_peaks(
        current_readings(*read_readings(spark, data_dir)), count
    )


def wind_displacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in each other source's output per additional MW of wind, by month."""
    return energy.compute_wind_displacement(
        compute_hourly_mean_output(*read_readings(spark, data_dir))
    )


def wind_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-hour change in wind output at each reading, which other sources must balance.

    The earlier reading may be up to 90 minutes old. The ramp is null if there is no such reading.
    """
    readings, fuels = read_readings(spark, data_dir)
    return variability.compute_wind_ramps(
        current_readings(readings, only_fuels(fuels, WIND))
    )


def rolling_wind_share(
    spark: SparkSession, data_dir: str, *, hours: int = 24
) -> DataFrame:
    """Compute wind's share of domestic generation over a trailing window at each start time."""
    return variability.compute_rolling_wind_share(
        _load_current_domestic_readings(spark, data_dir), hours * HOUR
    )


def wind_lulls(
    spark: SparkSession, data_dir: str, *, threshold: float = LOW_WIND_SHARE
) -> DataFrame:
    """Find continuous periods of low wind share, including those that span midnight."""
    return variability.find_wind_lulls(
        _load_current_domestic_readings(spark, data_dir), threshold
    )


def wind_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wind output and share met or exceeded for each percentage of time, by year."""
    return variability.compute_duration_curves(
        _load_current_domestic_readings(spark, data_dir)
    )


def wind_at_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wind output and residual demand at each day's demand peak."""
    return adequacy.get_wind_at_peak_demand(
        current_readings(*read_readings(spark, data_dir))
    )


def wind_seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare typical wind output and demand by month of year and hour of day."""
    return adequacy.compute_seasonal_profile(
        compute_hourly_mean_output(*read_readings(spark, data_dir))
    )


def wind_only_shortfall(
    spark: SparkSession, data_dir: str, *, multiples: Sequence[int] = (1, 2, 3, 5, 10)
) -> DataFrame:
    """Compute shortfall hours and unserved energy if scaled-up wind were the only supply."""
    return adequacy.compute_monthly_shortfall(
        compute_hourly_mean_output(*read_readings(spark, data_dir)), multiples
    )


def wind_only_storage_need(
    spark: SparkSession, data_dir: str, *, multiples: Sequence[int] = (3, 5, 10)
) -> DataFrame:
    """Compute the running deficit with scaled-up wind alone; its peak is the storage required."""
    return adequacy.compute_storage_requirement(
        compute_hourly_mean_output(*read_readings(spark, data_dir)), multiples
    )


def approx_fuel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of output per fuel and month."""
    return estimates.estimate_monthly_quantiles(*read_readings(spark, data_dir))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct timestamps the feed covers and how often they were published."""
    return estimates.estimate_feed_coverage(
        read_table(spark, data_dir, "fuel_readings")
    )


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored feed by fuel code, counting data quality issues that distort shares."""
    return quality.profile_by_fuel_code(*read_readings(spark, data_dir))


def incomplete_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots whose totals are wrong because a fuel is missing or duplicated."""
    return quality.find_invalid_snapshots(*read_readings(spark, data_dir))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages longer than an hour in each fuel's time series, as candidates for backfill."""
    return quality.find_outages(*read_readings(spark, data_dir))


def feed_backfill_request_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = EARLIEST_PUBLICATION,
    end: datetime | None = None,
    report: RejectionReport | None = None,
) -> DataFrame:
    """Plan requests to backfill feed outages: at most one per UTC day, covering all fuels.

    Only outages between ``start`` and ``end`` (default: now) are included. An outage that extends
    beyond this range is most likely caused by a misdated reading, so it is reported instead.
    """
    gaps = checkpoint(feed_gaps(spark, data_dir))
    in_range = quality.is_outage_in_range(
        require_aware_datetime(start, "start"), datetime_or_now(end, "end")
    )
    (report or RejectionReport()).set_aside("gaps_out_of_range", gaps.filter(~in_range))
    return quality.plan_backfill_requests(gaps.filter(in_range))


def reading_spikes(
    spark: SparkSession, data_dir: str, *, jump_mw: int = 3000
) -> DataFrame:
    """Find single-reading spikes and dips that could be mistaken for daily extremes."""
    return quality.find_spikes(
        current_readings(*read_readings(spark, data_dir)), jump_mw
    )


def settlement_calendar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose settlement date or period does not match their UK local start time."""
    return quality.find_settlement_mismatches(
        read_table(spark, data_dir, "fuel_readings")
    )


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that the feed revised, to show how long values take to stabilise."""
    return quality.find_revisions(*read_readings(spark, data_dir))


def generation_upsert(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Upsert downloaded feed responses into a table holding the latest value of each reading.

    A new ``folder`` is first seeded from the stored feed. Each row indicates whether the merge
    inserted it, updated it or left it unchanged.
    """
    readings, fuels = read_readings(spark, data_dir)
    store = CurrentReadingStore(
        spark, folder or new_work_dir(spark, "current-readings")
    )
    if not store.table.exists():
        store.merge(readings, fuels)
    decoded = feed.decode_feed(read_payloads(spark, data_dir, "feed_responses"))
    store.merge(feed.select_feed_readings(decoded), fuels)
    return store.read()


def daily_stats_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    cutover: datetime | None = None,
) -> DataFrame:
    """Create or incrementally refresh the daily fuel statistics, recomputing only affected days.

    A day is affected if an input file added, modified or deleted since the last run contains, or
    contained, a domestic reading for it. With a ``cutover``, a new ``folder`` is loaded in two
    batches: the readings published before the cutover, then the rest.
    """
    store = DailyStatsStore(spark, folder or new_work_dir(spark, "daily-stats"))
    fuels = read_table(spark, data_dir, "fuel_types")
    store.follow(table_path(data_dir, "fuel_readings"), fuels, cutover)
    return store.read()
