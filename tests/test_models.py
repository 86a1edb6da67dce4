"""Tests that evaluate each model against a simple baseline on held-out data."""

from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from gridmix.models import jobs, low_wind
from gridmix.storage.report import RejectionReport
from tests.builders import utc_datetime, create_dataframe, hour
from tests.compare import assert_rows_equal, rows


def get_train_test_splits(df):
    pdf = df.toArrow().to_pandas()
    return pdf, pdf[pdf.data_split == "train"], pdf[pdf.data_split == "test"]


def test_capacity_imputation_beats_baseline(spark, large_data):
    report = RejectionReport()
    predictions_df = jobs.site_capacity_imputation(spark, large_data, report=report)
    register_df = spark.read.parquet(f"{large_data}/site_register.parquet")
    baseline_col = (F.col("turbine_capacity_mw") * F.col("number_of_turbines")).alias(
        "rule"
    )
    pdf, train, test = get_train_test_splits(
        predictions_df.join(register_df.select("ref_id", baseline_col), "ref_id")
    )

    model_mae = (test.estimated_capacity_mw - test.installed_capacity_mw).abs().mean()
    baseline = test.rule.fillna(train.installed_capacity_mw.median())
    baseline_mae = (baseline - test.installed_capacity_mw).abs().mean()
    imputed = pdf[pdf.data_split == "missing"].estimated_capacity_mw
    assert model_mae < baseline_mae
    assert pdf.estimated_capacity_mw.between(0, 1e4).all()
    expected = (len(test), model_mae, baseline_mae, len(imputed), imputed.sum())
    assert tuple(report["scores"].first()) == pytest.approx(expected, rel=1e-3)


def test_wind_output_model_beats_linear_baseline_and_can_be_reloaded(
    spark, large_data, tmp_path
):
    report = RejectionReport()
    model_path = f"{tmp_path}/model"
    predictions_df = jobs.wind_output_model(
        spark, large_data, model_folder=model_path, report=report
    )
    pdf, train, test = get_train_test_splits(predictions_df)

    days = [
        split.hour_start.dt.tz_convert("UTC").dt.date for split in (pdf, train, test)
    ]
    assert days[1].max() < days[2].min() and days[2].nunique() == np.ceil(
        days[0].nunique() / 5
    )
    baseline = np.polyval(
        np.polyfit(train.mean_wind_speed, train.wind_mw, 1), test.mean_wind_speed
    )
    rmses = [
        np.sqrt(((y_pred - test.wind_mw) ** 2).mean())
        for y_pred in (test.predicted_wind_mw, baseline)
    ]
    assert rmses[0] < rmses[1] and (pdf.predicted_wind_mw >= 0).all()
    assert tuple(report["scores"].first()) == pytest.approx((len(test), *rmses))

    rescored_df = PipelineModel.load(model_path).transform(
        predictions_df.select("hour_start", "mean_wind_speed")
    )
    columns = ("hour_start", "predicted_wind_mw")
    assert_rows_equal(rows(rescored_df, *columns), rows(predictions_df, *columns))


def area_under_roc(scores: np.ndarray, is_positive: np.ndarray) -> float:
    return (
        np.sign(scores[is_positive][:, None] - scores[~is_positive][None, :]).mean() + 1
    ) / 2


def test_low_wind_model_auc_is_comparable_to_wind_speed_baseline(
    spark, large_data, tmp_path
):
    report = RejectionReport()
    model_path = f"{tmp_path}/model"
    pdf, train, test = get_train_test_splits(
        jobs.low_wind_day_model(
            spark, large_data, model_folder=model_path, report=report
        )
    )

    is_low = test.is_low.to_numpy()
    scores = (test.low_probability, -test.forecast_wind_speed)
    aucs = [area_under_roc(score.to_numpy(), is_low) for score in scores]
    assert aucs[0] > aucs[1] - 0.05 and pdf.low_probability.between(0, 1).all()
    assert train.settlement_date.max() < test.settlement_date.min()
    assert tuple(report["scores"].first()) == pytest.approx(
        (len(test), is_low.sum(), *aucs)
    )

    forecasts_df = create_dataframe(
        spark,
        "forecast_wind_speed double, forecast_peak_speed double",
        [(1, 2), (15, 20)],
    )
    calm_day, stormy_day = rows(
        low_wind.with_low_wind_probability(forecasts_df, PipelineModel.load(model_path))
    )
    assert calm_day[-1] > 0.5 > stormy_day[-1]
