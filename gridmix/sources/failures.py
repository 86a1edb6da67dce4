"""Reporting of failed service calls and their error messages."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions.times import HOUR, epoch_period_index
from gridmix.operators.joins import join_summary
from gridmix.sources.feed import validate_feed_responses
from gridmix.sources.verdicts import (
    null_if_rejected,
    was_downloaded,
    clear_accepted_bodies,
)
from gridmix.sources.weather import (
    FORECAST_METRICS,
    HISTORY_METRICS,
    validate_weather_responses,
)
from gridmix.storage.workspace import stored

# The last two are error responses returned with HTTP 200.
FAILURE_VERDICTS = ("bad_status", "not_array", "no_hours")

_PUBLISH_RANGE_COLUMNS = ("publish_from", "publish_to")


def _with_recoveries(validated: DataFrame) -> DataFrame:
    """Add ``recovered_by``, the first accepted response for the same range at or after each call.

    Calls are partitioned by publish range and fetch hour, and only each hour's first success is
    propagated across hours. This avoids partition skew when a range is requested repeatedly.
    """
    calls = clear_accepted_bodies(validated).drop("items")
    calls = stored(
        calls.withColumn("hour", epoch_period_index("fetched_at", HOUR)), "feed-calls"
    )
    success = null_if_rejected(F.struct("fetched_at", "response_id"))
    later_hours_window = Window.partitionBy(*_PUBLISH_RANGE_COLUMNS).orderBy(
        F.desc("hour")
    )
    later_hours_window = later_hours_window.rowsBetween(Window.unboundedPreceding, -1)
    hourly = calls.groupBy(*_PUBLISH_RANGE_COLUMNS, "hour").agg(
        F.min(success).alias("later")
    )
    hourly = hourly.withColumn("later", F.min("later").over(later_hours_window))
    rest_of_hour_window = Window.partitionBy(*_PUBLISH_RANGE_COLUMNS, "hour").orderBy(
        F.desc("fetched_at"), F.desc("response_id")
    )
    recovered_by = F.coalesce(F.min(success).over(rest_of_hour_window), "later")[
        "response_id"
    ]
    return join_summary(calls, hourly, [*_PUBLISH_RANGE_COLUMNS, "hour"]).withColumn(
        "recovered_by", recovered_by
    )


def find_failed_calls(
    generation: DataFrame,
    register: DataFrame,
    history: DataFrame,
    forecast: DataFrame,
    credential: str | None = None,
) -> DataFrame:
    """Return one row per failed call in the four download tables, with the body as its message.

    The message is null if the body is not valid UTF-8, and ``credential`` is redacted from it.
    """
    failed_downloads = register.filter(~was_downloaded()).withColumn(
        "verdict", F.lit("bad_status")
    )
    calls_by_feed = {
        "generation": _with_recoveries(validate_feed_responses(generation)),
        "register": failed_downloads.withColumnRenamed("workbook_id", "response_id"),
        "history": validate_weather_responses(history, HISTORY_METRICS),
        "forecast": validate_weather_responses(forecast, FORECAST_METRICS),
    }
    message = F.try_validate_utf8(F.col("body").cast("string"))
    if credential:
        message = F.replace(message, F.lit(credential))
    failures = [
        calls.filter(F.col("verdict").isin(*FAILURE_VERDICTS)).select(
            F.lit(feed).alias("feed"),
            F.col("response_id").alias("call_id"),
            "http_status",
            "verdict",
            message.alias("service_message"),
            *(["recovered_by"] if feed == "generation" else []),
        )
        for feed, calls in calls_by_feed.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), failures
    )
