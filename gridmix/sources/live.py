"""Download data from the three public services and read the stored responses."""

from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridmix.sources import planning
from gridmix.sources.download import ingest
from gridmix.sources.fetching import Service
from gridmix.sources.tables import SCHEMAS
from gridmix.storage.report import RejectionReport
from gridmix.storage.table import Table

_OUTCOME_COLUMNS = (
    "url",
    "attempt_count",
    "http_status",
    "succeeded",
    "body_bytes",
    "body_sha256",
    "service_message",
)


@dataclass(frozen=True)
class Endpoints:
    """Public service URLs. Each register extract has its own URL."""

    generation: str = "https://data.elexon.co.uk/bmrs/api/v1/datasets/FUELINST/stream"
    weather: str = "https://api.stormglass.io/v2/weather/point"
    register: str = (
        "https://assets.publishing.service.gov.uk/media/673b218149ce28002166a940/repd-q3-oct-2024.xlsx"
    )
    register_extract_date: date = date(2024, 10, 31)


def build_generation_requests(
    planned_calls: DataFrame, endpoints: Endpoints
) -> DataFrame:
    """Build a request with a ``url`` for each planned generation feed call."""
    return planned_calls.select(
        F.concat(F.lit(f"{endpoints.generation}?"), "query_string").alias("url"),
        F.col("publish_from").cast("timestamp"),
        F.col("publish_to").cast("timestamp"),
    )


def build_weather_requests(planned_calls: DataFrame, endpoints: Endpoints) -> DataFrame:
    """Build a request with a ``url`` for each planned historical or forecast weather call."""
    query_params = {
        "lat": F.col("latitude").cast("decimal(10, 6)"),
        "lng": F.col("longitude").cast("decimal(10, 6)"),
        "params": F.col("params"),
        "start": F.col("start_epoch"),
        "end": F.col("end_epoch"),
    }
    if "source" in planned_calls.columns:
        query_params["source"] = F.col("source")
    pairs = [
        F.concat(F.lit(f"{name}="), value.cast("string"))
        for name, value in query_params.items()
    ]
    url = F.concat(F.lit(f"{endpoints.weather}?"), F.concat_ws("&", *pairs))
    return planned_calls.select(url.alias("url"), "point_id", "latitude", "longitude")


def build_register_request(spark: SparkSession, endpoints: Endpoints) -> DataFrame:
    """Build a single-row DataFrame with the request for the register extract."""
    url = endpoints.register
    row = (url, url.rpartition("/")[2], endpoints.register_extract_date)
    return spark.createDataFrame(
        [row], "url string, source_file string, extract_date date"
    )


def download_all(
    requests: DataFrame,
    points: DataFrame,
    folder: str,
    report: RejectionReport,
    service: Service = Service(),
    endpoints: Endpoints = Endpoints(),
    now: datetime | None = None,
) -> DataFrame:
    """Plan and fetch all requested downloads into ``folder``, and return the outcome of each call.

    ``service.credential`` is the weather API key and is sent only to the weather service.
    """
    generation = planning.plan_generation_requests(requests)
    history = planning.plan_history_requests(requests, points)
    forecast = planning.plan_forecast_requests(requests, points)
    horizon = planning.plan_horizon_requests(requests, points, now)
    rejected = [plan.refused for plan in (generation, history, forecast, horizon)]
    report.refuse("refused_requests", reduce(DataFrame.unionByName, rejected))

    no_auth_service = replace(service, credential=None)
    forecast_calls = forecast.calls.unionByName(horizon.calls)
    downloads = {
        "feed_responses": (
            build_generation_requests(generation.calls, endpoints),
            no_auth_service,
        ),
        "register_workbooks": (
            build_register_request(requests.sparkSession, endpoints),
            no_auth_service,
        ),
        "weather_responses": (
            build_weather_requests(history.calls, endpoints),
            service,
        ),
        "forecast_responses": (
            build_weather_requests(forecast_calls, endpoints),
            service,
        ),
    }
    outcomes = [
        ingest(calls, feed_service, f"{folder}/{name}").select(
            F.lit(name).alias("feed"), *_OUTCOME_COLUMNS
        )
        for name, (calls, feed_service) in downloads.items()
    ]
    return reduce(DataFrame.unionByName, outcomes)


def read_downloads(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read responses stored by ``download_all``, cast to the schema of input table ``name``.

    As in the input tables, the body of a failed call holds the service's error message.
    """
    body = F.coalesce("body", F.col("service_message").cast("binary"))
    responses = Table(spark, f"{folder}/{name}").read()
    responses = responses.withColumns(
        {"workbook_id": F.col("response_id"), "body": body}
    )
    schema = StructType.fromDDL(SCHEMAS[name])
    return responses.select(
        *[F.col(field.name).cast(field.dataType) for field in schema]
    )
