"""Parse and validate weather API responses, which hold hourly metric values keyed by provider."""

import operator
from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmix.functions.strict_json import is_json, is_number_or_null, parse_json_strict
from gridmix.functions.times import HOUR, datetime_or_now, parse_weather_time
from gridmix.operators.columns import computed_once
from gridmix.sources.verdicts import (
    OK,
    filter_accepted,
    null_if_rejected,
    refused,
    was_downloaded,
    clear_accepted_bodies,
)

# Requested metrics, mapping API field names to column names.
HISTORY_METRICS = {
    "airTemperature": "air_temperature",
    "pressure": "pressure",
    "windSpeed": "wind_speed",
    "windDirection": "wind_direction",
}
FORECAST_METRICS = HISTORY_METRICS | {
    "currentSpeed": "current_speed",
    "currentDirection": "current_direction",
    "waveDirection": "wave_direction",
    "waveHeight": "wave_height",
    "wavePeriod": "wave_period",
}

# Only values from this provider are used.
PROVIDER = "sg"

Metrics = Mapping[str, str]


def _parse_hours(body: Column, metrics: Metrics) -> Column:
    """Parse ``hours`` into structs of ``time`` and a provider map per metric. Null on failure."""
    fields = ", ".join(f"{metric}: map<string, double>" for metric in metrics)
    typed_hours = parse_json_strict(
        body, f"struct<hours: array<struct<time: string, {fields}>>>"
    )["hours"]

    def parse_variant_hour(hour: Column) -> Column:
        def build_provider_map(metric: str) -> Column:
            value = F.try_variant_get(hour, f"$.{metric}.{PROVIDER}", "variant")
            provider_map = F.create_map(F.lit(PROVIDER), value.try_cast("double"))
            return F.when(is_number_or_null(value), provider_map).alias(metric)

        time = F.try_variant_get(hour, "$.time", "string").alias("time")
        return F.struct(time, *map(build_provider_map, metrics))

    # A type mismatch may come from an unused provider. The few bodies that have one fall back to
    # slower, field-by-field variant parsing.
    variant_hours = parse_json_strict(body, "struct<hours: array<variant>>")["hours"]
    return F.coalesce(typed_hours, F.transform(variant_hours, parse_variant_hour))


def _has_all_metrics(*metrics: str) -> Column:
    def hour_has_metrics(hour: Column) -> Column:
        return reduce(
            operator.and_,
            [F.map_contains_key(hour[name], PROVIDER) for name in metrics],
        )

    return F.forall("hours", hour_has_metrics).eqNullSafe(True)


def validate_weather_responses(responses: DataFrame, metrics: Metrics) -> DataFrame:
    """Add each response's ``verdict``, first missing ``metric``, ``hour_count`` and ``hours``.

    The verdict is ``ok``, or the first of ``bad_status``, ``bad_json``, ``no_hours``, ``bad_time``
    and ``missing_metric`` that applies. A single invalid hour rejects the whole response. Null
    metric values are allowed.
    """
    body = F.col("body")
    has_bad_time = F.exists(
        "hours", lambda hour: parse_weather_time(hour["time"]).isNull()
    )
    verdict = (
        F.when(~was_downloaded(), "bad_status")
        .when(
            F.isnull("hours"), F.when(is_json(body), "no_hours").otherwise("bad_json")
        )
        .when(has_bad_time, "bad_time")
        .when(_has_all_metrics(*metrics), OK)
        .otherwise("missing_metric")
    )
    first_missing = F.coalesce(
        *[F.when(~_has_all_metrics(metric), metric) for metric in metrics]
    )
    detail_columns = {
        "metric": F.when(F.col("verdict") == "missing_metric", first_missing),
        "hour_count": null_if_rejected(F.size("hours").cast("long")),
    }
    return (
        responses.transform(computed_once, hours=_parse_hours(body, metrics))
        .transform(computed_once, verdict=verdict)
        .withColumns(detail_columns)
    )


def select_rejected_weather(validated: DataFrame) -> DataFrame:
    """Return the raw rejected responses with their ``verdict`` and missing ``metric``."""
    parsed_columns = [
        "hours",
        "hour_count",
        "hour_index",
        "hour_time",
        *FORECAST_METRICS.values(),
    ]
    return refused(validated).drop(*parsed_columns)


def decode_hours(validated: DataFrame, metrics: Metrics) -> DataFrame:
    """Explode responses into one row per accepted hour, plus one per rejected or empty response.

    Split the result with ``select_accepted_hours`` and ``select_rejected_weather``.
    """
    response_columns = validated.drop("hours", "hour_count").columns
    hour = F.col("hour")
    hours = F.posexplode_outer(null_if_rejected(F.col("hours"))).alias(
        "hour_index", "hour"
    )
    return (
        clear_accepted_bodies(validated)
        .select(*response_columns, hours)
        .select(
            *response_columns,
            "hour_index",
            hour["time"].cast("timestamp_ltz").alias("hour_time"),
            *[hour[metric][PROVIDER].alias(name) for metric, name in metrics.items()],
        )
    )


def select_accepted_hours(decoded: DataFrame, metrics: Metrics) -> DataFrame:
    """Select the accepted hourly rows with their point details and one column per metric."""
    metadata_columns = ["point_id", "latitude", "longitude", "fetched_at"]
    hours = filter_accepted(decoded).dropna(subset="hour_index")
    return hours.select(
        "response_id", "hour_index", *metadata_columns, "hour_time", *metrics.values()
    )


def explode_hours(validated: DataFrame, metrics: Metrics) -> DataFrame:
    """Explode accepted responses into one row per hour, with one column per metric."""
    return select_accepted_hours(decode_hours(validated, metrics), metrics)


def with_ingest_time(hours: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add a constant ``ingested_at`` column, defaulting to the current time."""
    return hours.withColumn("ingested_at", F.lit(datetime_or_now(now, "now")))


def with_lead_hours(hours: DataFrame) -> DataFrame:
    """Insert ``lead_hours``, the forecast lead time in whole hours, after ``hour_time``."""
    lead = F.floor(
        (F.unix_micros("hour_time") - F.unix_micros("fetched_at")) / (HOUR * 10**6)
    )
    index = hours.columns.index("hour_time") + 1
    return hours.select(
        *hours.columns[:index], lead.alias("lead_hours"), *hours.columns[index:]
    )


def parse_observed_hours(responses: DataFrame) -> DataFrame:
    """Parse valid historical responses into hourly rows, keeping duplicates and revisions."""
    return explode_hours(
        validate_weather_responses(responses, HISTORY_METRICS), HISTORY_METRICS
    )


def parse_forecast_hours(responses: DataFrame) -> DataFrame:
    """Parse valid forecast responses into hourly rows with lead times."""
    validated = validate_weather_responses(responses, FORECAST_METRICS)
    return with_lead_hours(explode_hours(validated, FORECAST_METRICS))
