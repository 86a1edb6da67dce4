"""Jobs that train a model, score every row, and report metrics on the holdout set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.functions.times import utc_date
from gridmix.generation.current import compute_hourly_mean_output
from gridmix.generation.daily import LOW_WIND_SHARE, is_low, compute_daily_wind_peaks
from gridmix.generation.fuels import WIND, only_fuels
from gridmix.models import low_wind, site_capacity, wind_output
from gridmix.models.holdout import TRAIN, hold_out_latest_days, filter_split
from gridmix.plans.wind_weather import join_hourly_weather
from gridmix.sites.register import is_wind_site
from gridmix.sources.tables import read_payloads, read_readings, read_register
from gridmix.sources.weather import parse_forecast_hours
from gridmix.storage.report import RejectionReport
from gridmix.storage.workspace import new_work_dir
from gridmix.weather.observations import read_observations


def site_capacity_imputation(
    spark: SparkSession, data_dir: str, *, report: RejectionReport | None = None
) -> DataFrame:
    """Estimate each wind site's capacity to show the impact of treating missing values as 0.

    Reports the test error of the model and a rule-based baseline, and the total imputed capacity.
    """
    sites = site_capacity.with_split(
        read_register(spark, data_dir).filter(is_wind_site())
    )
    estimates = site_capacity.with_estimates(sites)
    (report or RejectionReport()).note("scores", site_capacity.scores(estimates))
    return estimates.select(
        "ref_id", "data_split", "installed_capacity_mw", "estimated_capacity_mw"
    )


def wind_output_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model_folder: str | None = None,
    report: RejectionReport | None = None,
) -> DataFrame:
    """Train an hourly wind output model on observed weather and evaluate it on the latest days.

    Saves the model to ``model_folder`` and reports its test error against a linear baseline.
    """
    readings, fuels = read_readings(spark, data_dir)
    hourly_output = compute_hourly_mean_output(readings, only_fuels(fuels, WIND))
    dataset = join_hourly_weather(hourly_output, read_observations(spark, data_dir))
    dataset = hold_out_latest_days(dataset, utc_date("hour_start"))

    model = wind_output.fit_output_model(filter_split(dataset, TRAIN))
    model.save(model_folder or new_work_dir(spark, "wind-output-model"))
    predictions = model.transform(dataset).select(
        "hour_start", "data_split", "mean_wind_speed", "wind_mw", "predicted_wind_mw"
    )
    (report or RejectionReport()).note("scores", wind_output.scores(predictions))
    return predictions


def low_wind_day_model(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = LOW_WIND_SHARE,
    model_folder: str | None = None,
    report: RejectionReport | None = None,
) -> DataFrame:
    """Train a low-wind day classifier on forecasts and evaluate it on the latest days.

    Saves the model to ``model_folder`` and reports its test AUC against a speed-only baseline.
    """
    peaks = compute_daily_wind_peaks(*read_readings(spark, data_dir)).dropna(
        subset="peak_share"
    )
    forecasts = parse_forecast_hours(
        read_payloads(spark, data_dir, "forecast_responses")
    )
    labels = peaks.select("settlement_date", is_low(threshold).alias("is_low"))
    dataset = labels.join(
        low_wind.build_day_ahead_wind_features(forecasts), "settlement_date"
    )
    dataset = hold_out_latest_days(dataset, F.col("settlement_date"))

    model = low_wind.fit_low_wind_model(filter_split(dataset, TRAIN))
    model.save(model_folder or new_work_dir(spark, "low-wind-model"))
    predictions = low_wind.with_low_wind_probability(dataset, model)
    (report or RejectionReport()).note("scores", low_wind.scores(predictions))
    return predictions.select(
        "settlement_date",
        "data_split",
        "forecast_wind_speed",
        "is_low",
        "low_probability",
    )
