"""Jobs that plan and run downloads, then validate and load the responses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.sources import planning, weather, workbooks
from gridmix.sources.download import report_failures
from gridmix.sources.failures import find_failed_calls
from gridmix.sources.feed import validate_feed_responses
from gridmix.sources.feed_files import FeedArchive, export_feed_files, read_feed_files
from gridmix.sources.fetching import Service
from gridmix.sources.live import Endpoints, download_all, read_downloads
from gridmix.sources.tables import read_payloads, read_table
from gridmix.sources.verdicts import refused, clear_accepted_bodies
from gridmix.storage.report import RejectionReport
from gridmix.storage.workspace import new_work_dir, stored


def _report_rejected_requests(
    plan: planning.RequestPlan, report: RejectionReport | None
) -> DataFrame:
    (report or RejectionReport()).refuse("refused_requests", plan.refused)
    return plan.calls


def _read_requests_and_points(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    requests = read_table(spark, data_dir, "download_requests")
    return requests, read_table(spark, data_dir, "weather_points")


def _quarantine_rejected(
    verdicts: DataFrame, report: RejectionReport | None
) -> DataFrame:
    """Quarantine rejected responses with their bodies, materialising so validation runs once."""
    verdicts = stored(clear_accepted_bodies(verdicts), "verdicts")
    (report or RejectionReport()).refuse("quarantine", refused(verdicts))
    return verdicts


def generation_request_plan(
    spark: SparkSession, data_dir: str, *, report: RejectionReport | None = None
) -> DataFrame:
    """Plan one generation feed call per UTC day of each requested publish range.

    Daily calls keep responses small and can be fetched in parallel. Requests with unparseable or
    reversed bounds are reported.
    """
    requests = read_table(spark, data_dir, "download_requests")
    return _report_rejected_requests(
        planning.plan_generation_requests(requests), report
    )


def weather_history_request_plan(
    spark: SparkSession, data_dir: str, *, report: RejectionReport | None = None
) -> DataFrame:
    """Plan historical weather calls, each for one point between two UTC midnights.

    Requests with invalid dates or an unknown point are reported.
    """
    return _report_rejected_requests(
        planning.plan_history_requests(*_read_requests_and_points(spark, data_dir)),
        report,
    )


def weather_forecast_request_plan(
    spark: SparkSession, data_dir: str, *, report: RejectionReport | None = None
) -> DataFrame:
    """Plan forecast calls, each for one point between two timestamps.

    Requests with invalid bounds or an unknown point are reported.
    """
    requests, points = _read_requests_and_points(spark, data_dir)
    return _report_rejected_requests(
        planning.plan_forecast_requests(requests, points), report
    )


def weather_horizon_request_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime | None = None,
    report: RejectionReport | None = None,
) -> DataFrame:
    """Plan forecast calls, each for one point a given number of hours ahead.

    The horizon is relative to ``now``, which defaults to the current time. Requests with a missing
    horizon or an unknown point are reported.
    """
    requests, points = _read_requests_and_points(spark, data_dir)
    return _report_rejected_requests(
        planning.plan_horizon_requests(requests, points, now), report
    )


def live_source_download(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    service: Service = Service(),
    endpoints: Endpoints = Endpoints(),
    now: datetime | None = None,
    report: RejectionReport | None = None,
) -> DataFrame:
    """Download the requested generation, weather and register data and return each call's outcome.

    Raw payloads are stored under ``folder``. A rerun with the same folder skips calls that already
    succeeded. Rejected requests and failed calls are reported.
    """
    report = report or RejectionReport()
    requests, points = _read_requests_and_points(spark, data_dir)
    folder = folder or new_work_dir(spark, "downloads")
    outcomes = download_all(requests, points, folder, report, service, endpoints, now)
    report_failures(outcomes, report)
    return outcomes


def download_failure_report(
    spark: SparkSession,
    data_dir: str,
    *,
    downloads: str | None = None,
    credential: str | None = None,
) -> DataFrame:
    """List each failed call with its service message and any call that recovered its feed range.

    ``downloads`` is the folder of a download run to read instead of the stored tables. If given,
    ``credential`` is redacted from all messages.
    """
    table_names = (
        "feed_responses",
        "register_workbooks",
        "weather_responses",
        "forecast_responses",
    )
    if downloads is None:
        tables = [read_payloads(spark, data_dir, name) for name in table_names]
    else:
        tables = [read_downloads(spark, downloads, name) for name in table_names]
    return find_failed_calls(*tables, credential)


def generation_feed_load(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Incrementally load feed files into a typed readings table that supports single-day reads.

    ``inbox`` is the input folder. If omitted, the stored responses are first exported to a work
    folder. Previously loaded files are skipped, and rejected files are listed alongside the table.
    """
    if inbox is None:
        inbox = new_work_dir(spark, "feed-files")
        export_feed_files(read_payloads(spark, data_dir, "feed_responses"), inbox)
    archive = FeedArchive(spark, folder or new_work_dir(spark, "feed-archive"))
    archive.load(read_feed_files(spark, inbox))
    return archive.readings.read()


def register_workbook_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    report: RejectionReport | None = None,
) -> DataFrame:
    """Read the records of all register workbooks into one typed table.

    ``inbox`` is a folder of XLSX files to read instead of the stored workbooks. Rejected
    workbooks are reported with their missing sheet or header.
    """
    files = workbooks.read_workbooks(spark, data_dir, inbox)
    return workbooks.read_records(files, report or RejectionReport())


def feed_response_validation(
    spark: SparkSession, data_dir: str, *, report: RejectionReport | None = None
) -> DataFrame:
    """Validate generation feed responses and quarantine rejected ones in full."""
    validated = validate_feed_responses(
        read_payloads(spark, data_dir, "feed_responses")
    )
    verdicts = _quarantine_rejected(validated.drop("items"), report)
    return verdicts.select("response_id", "http_status", "verdict", "reading_count")


def weather_response_validation(
    spark: SparkSession, data_dir: str, *, report: RejectionReport | None = None
) -> DataFrame:
    """Validate historical and forecast weather responses and quarantine rejected ones in full."""

    def validate_table(
        feed: str, table_name: str, metrics: weather.Metrics
    ) -> DataFrame:
        validated = weather.validate_weather_responses(
            read_payloads(spark, data_dir, table_name), metrics
        )
        return validated.drop("hours").withColumn("feed", F.lit(feed))

    history = validate_table("history", "weather_responses", weather.HISTORY_METRICS)
    forecast = validate_table(
        "forecast", "forecast_responses", weather.FORECAST_METRICS
    )
    verdicts = _quarantine_rejected(history.unionByName(forecast), report)
    return verdicts.select("feed", "response_id", "verdict", "metric", "hour_count")


def register_workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each register workbook's HTTP status, file integrity, sheet and headers."""
    decoded = workbooks.decode_workbooks(
        read_payloads(spark, data_dir, "register_workbooks")
    )
    return workbooks.select_workbook_verdicts(decoded).drop(
        "extract_date", "http_status"
    )
