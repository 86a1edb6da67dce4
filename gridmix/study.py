"""Date-dependent jobs pinned to fixed dates for the winter 2024/25 study.

Jobs default to the current time, so their results change from day to day. These wrappers are
reproducible and match the SQL reference definitions.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from gridmix.generation import jobs as generation
from gridmix.plans import jobs as plans
from gridmix.sites import jobs as sites
from gridmix.sources import jobs as sources
from gridmix.weather import jobs as weather

NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)

# Register extract date, and therefore the last date with known capacity.
AS_OF = date(2025, 1, 31)
FEED_END = datetime(2025, 2, 1, tzinfo=UTC)

# Logical run time of the study.
STUDY_TIME = datetime(2025, 2, 3, tzinfo=UTC)


def wind_vs_capacity(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build the daily wind view with capacity up to the register extract date."""
    return plans.wind_vs_capacity(spark, data_dir, as_of=AS_OF, **options)


def wind_lookback_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare the lookback window ending at ``FEED_END`` with earlier periods."""
    return plans.wind_lookback_report(spark, data_dir, now=FEED_END, **options)


def lake_refresh(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Refresh the lake's wind view with capacity up to the register extract date."""
    return plans.lake_refresh(spark, data_dir, as_of=AS_OF, **options)


def monthly_load_factor(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute monthly load factors up to the register extract date."""
    return plans.monthly_load_factor(spark, data_dir, as_of=AS_OF, **options)


def generation_mix_lookback(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute generation shares for the lookback window ending at ``FEED_END``."""
    return generation.generation_mix_lookback(spark, data_dir, end=FEED_END, **options)


def daily_stats_refresh(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build daily statistics up to ``NEW_YEAR``, then refresh them with later readings."""
    return generation.daily_stats_refresh(spark, data_dir, cutover=NEW_YEAR, **options)


def capacity_curve(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute installed capacity up to the register extract date."""
    return sites.capacity_curve(spark, data_dir, as_of=AS_OF, **options)


def regional_capacity_curves(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compute regional capacity up to the register extract date."""
    return sites.regional_capacity_curves(spark, data_dir, as_of=AS_OF, **options)


def register_status_history(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build each record's validity periods from the register extract date onwards."""
    return sites.register_status_history(spark, data_dir, base_date=AS_OF, **options)


def register_status_transitions(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return status transitions after the register extract date."""
    return sites.register_status_transitions(
        spark, data_dir, base_date=AS_OF, **options
    )


def weather_history(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return hourly weather with ``STUDY_TIME`` as the ingestion time."""
    return weather.weather_history(spark, data_dir, now=STUDY_TIME, **options)


def weather_history_upsert(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load observations fetched before ``NEW_YEAR``, then upsert the remaining responses."""
    return weather.weather_history_upsert(spark, data_dir, cutover=NEW_YEAR, **options)


def weather_horizon_request_plan(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Plan forecast requests with horizons relative to ``STUDY_TIME``."""
    return sources.weather_horizon_request_plan(
        spark, data_dir, now=STUDY_TIME, **options
    )
