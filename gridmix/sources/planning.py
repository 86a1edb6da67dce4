"""Convert analysts' download requests into API calls."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmix.functions import times
from gridmix.operators.columns import computed_once
from gridmix.operators.joins import join_totals
from gridmix.sources.weather import FORECAST_METRICS, HISTORY_METRICS, PROVIDER, Metrics
from gridmix.storage.workspace import checkpoint


class RequestPlan(NamedTuple):
    """Planned API calls, and rejected requests with their ``reason``."""

    calls: DataFrame
    refused: DataFrame


def _with_bounds(
    requests: DataFrame, kind: str, start: Column, end: Column
) -> DataFrame:
    return computed_once(
        requests.filter(F.col("request_kind") == kind), start=start, end=end
    )


def _bounds_error(null_reason: str = "invalid_bound") -> Column:
    start, end = F.col("start"), F.col("end")
    return F.when(start.isNull() | end.isNull(), null_reason).when(
        start > end, "reversed_bounds"
    )


def _split_valid_and_rejected(
    ranges: DataFrame, reason: Column, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    rejected = ranges.filter(reason.isNotNull()).select(
        *requests.columns, reason.alias("reason")
    )
    return ranges.filter(reason.isNull()), rejected


def split_by_utc_day(ranges: DataFrame) -> DataFrame:
    """Split inclusive ``start``/``end`` ranges into one row per UTC day, with a ``slice_index``."""
    days = F.sequence(
        *[times.epoch_period_index(bound, times.DAY) for bound in ("start", "end")]
    )
    midnight = F.timestamp_seconds(F.col("_day") * times.DAY)
    clamped_bounds = {
        "start": F.greatest("start", midnight),
        "end": F.least("end", times.add_seconds(midnight, times.DAY - 1)),
    }
    exploded = ranges.select("*", F.posexplode(days).alias("slice_index", "_day"))
    return exploded.withColumns(clamped_bounds).drop("_day")


def format_feed_calls(ranges: DataFrame) -> DataFrame:
    """Format ``start`` and ``end`` as the feed's publish bounds and query string."""
    query_template = "publishDateTimeFrom=%s&publishDateTimeTo=%s"
    return (
        ranges.withColumn("publish_from", times.format_feed_time(F.col("start")))
        .withColumn("publish_to", times.format_feed_time(F.col("end")))
        .withColumn(
            "query_string",
            F.format_string(query_template, "publish_from", "publish_to"),
        )
        .drop("start", "end")
    )


def plan_generation_requests(requests: DataFrame) -> RequestPlan:
    """Split each requested publish range into one call per UTC day, without gaps or overlaps."""
    bounds = [
        times.parse_zoned_timestamp(F.col(name)) for name in ("start_text", "end_text")
    ]
    ranges = _with_bounds(requests, "generation", *bounds)
    valid, rejected = _split_valid_and_rejected(ranges, _bounds_error(), requests)
    slices = split_by_utc_day(valid.select("request_id", "start", "end"))
    return RequestPlan(format_feed_calls(slices), rejected)


def metric_params(metrics: Metrics) -> Column:
    """Return the comma-separated metric names as the ``params`` column of a weather call."""
    return F.lit(",".join(metrics)).alias("params")


def _plan_weather(
    requests: DataFrame,
    ranges: DataFrame,
    points: DataFrame,
    reason: Column,
    metrics: Metrics,
) -> RequestPlan:
    request_counts = ranges.groupBy("point_id").agg(F.count("*").alias("request_count"))
    requested_points = checkpoint(request_counts.join(points, "point_id", "left"))
    joined = join_totals(ranges, requested_points, ["point_id"], "request_count")
    valid, rejected = _split_valid_and_rejected(
        joined, reason.when(F.isnull("latitude"), "unknown_point"), requests
    )
    calls = valid.select(
        "request_id",
        "point_id",
        "latitude",
        "longitude",
        metric_params(metrics),
        F.unix_seconds("start").alias("start_epoch"),
        F.unix_seconds("end").alias("end_epoch"),
    )
    return RequestPlan(calls, rejected)


def _plan_forecasts(
    requests: DataFrame, ranges: DataFrame, points: DataFrame, reason: Column
) -> RequestPlan:
    calls, rejected = _plan_weather(requests, ranges, points, reason, FORECAST_METRICS)
    return RequestPlan(calls.withColumn("source", F.lit(PROVIDER)), rejected)


def get_history_ranges(requests: DataFrame) -> DataFrame:
    """Return historical weather requests with ``start`` and ``end`` parsed as UTC midnights."""
    dates = [times.parse_date(F.col(name)) for name in ("start_text", "end_text")]
    return _with_bounds(requests, "history", *map(times.utc_midnight, dates))


def plan_history_requests(requests: DataFrame, points: DataFrame) -> RequestPlan:
    """Plan one historical weather call per requested date range at a known point."""
    ranges = get_history_ranges(requests)
    return _plan_weather(requests, ranges, points, _bounds_error(), HISTORY_METRICS)


def plan_forecast_requests(requests: DataFrame, points: DataFrame) -> RequestPlan:
    """Plan one forecast call per requested time range at a known point."""
    bounds = [
        times.parse_zoned_timestamp(F.col(name)) for name in ("start_text", "end_text")
    ]
    ranges = _with_bounds(requests, "forecast", *bounds)
    return _plan_forecasts(requests, ranges, points, _bounds_error())


def plan_horizon_requests(
    requests: DataFrame, points: DataFrame, now: datetime | None = None
) -> RequestPlan:
    """Plan one forecast call per request, for the timestamp ``hours_in_future`` after ``now``."""
    horizon_seconds = F.col("hours_in_future").cast("long") * times.HOUR
    target_time = times.add_seconds(
        F.lit(times.datetime_or_now(now, "now")), horizon_seconds
    )
    ranges = _with_bounds(requests, "horizon", target_time, target_time)
    return _plan_forecasts(requests, ranges, points, _bounds_error("no_horizon"))
