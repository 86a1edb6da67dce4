"""Predict the wind fleet's hourly output from mean wind speed.

Output follows an S-shaped power curve, modelled as a piecewise linear function with fixed knots.
"""

from itertools import pairwise

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmix.models.holdout import TEST, TRAIN, filter_split
from gridmix.models.stages import build_add_columns_stage

# Wind speeds (m/s) at which the slope can change. The curve is flat beyond the last knot.
KNOTS = (0, 3, 6, 9, 12, 15, 20)


def fit_output_model(train_df: DataFrame) -> PipelineModel:
    """Fit a model of ``wind_mw`` that reads ``mean_wind_speed`` and adds ``predicted_wind_mw``."""
    if train_df.isEmpty():
        return PipelineModel(
            [build_add_columns_stage(predicted_wind_mw="CAST(NULL AS DOUBLE)")]
        )
    segment_features = {
        f"speed_from_{low}": f"least(greatest(mean_wind_speed, {low}), {high}) - {low}"
        for low, high in pairwise(KNOTS)
    }
    stages = [
        build_add_columns_stage(**segment_features),
        VectorAssembler(inputCols=list(segment_features), outputCol="features"),
        LinearRegression(labelCol="wind_mw", regParam=1.0, solver="normal"),
        build_add_columns_stage(predicted_wind_mw="greatest(prediction, 0)"),
    ]
    return Pipeline(stages=stages).fit(train_df)


def scores(predictions: DataFrame) -> DataFrame:
    """Return one row with the test RMSE of the model and a linear baseline fit on training data."""
    speed = F.col("mean_wind_speed")
    baseline_aggs = [F.regr_slope("wind_mw", speed), F.avg(speed), F.avg("wind_mw")]
    slope, mean_speed, mean_mw = (
        filter_split(predictions, TRAIN).agg(*baseline_aggs).first()
    )

    def compute_rmse(estimate: Column) -> Column:
        return F.sqrt(F.avg(F.pow(estimate - F.col("wind_mw"), 2)))

    return filter_split(predictions, TEST).agg(
        F.count("*").alias("test_hours"),
        compute_rmse(F.col("predicted_wind_mw")).alias("model_rmse_mw"),
        compute_rmse((speed - mean_speed) * (slope or 0.0) + mean_mw).alias(
            "straight_line_rmse_mw"
        ),
    )
