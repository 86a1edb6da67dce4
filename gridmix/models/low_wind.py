"""Predict the probability of a low-wind day from day-ahead forecasts."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions.times import utc_date, utc_midnight
from gridmix.models.holdout import TEST, filter_split
from gridmix.models.stages import build_add_columns_stage


def build_day_ahead_wind_features(forecasts: DataFrame) -> DataFrame:
    """Compute each day's mean and peak hourly wind speed from forecasts fetched before that day."""
    day = utc_date("hour_time")
    return (
        forecasts.dropna(subset="wind_speed")
        .filter(F.col("fetched_at") < utc_midnight(day))
        .groupBy("hour_time")
        .agg(F.sum("wind_speed").alias("speed_sum"), F.count("*").alias("forecasts"))
        .groupBy(day.alias("settlement_date"))
        .agg(
            (F.sum("speed_sum") / F.sum("forecasts")).alias("forecast_wind_speed"),
            F.max(F.col("speed_sum") / F.col("forecasts")).alias("forecast_peak_speed"),
        )
    )


def fit_low_wind_model(train_df: DataFrame) -> PipelineModel:
    """Fit a classifier for ``is_low`` on the features from ``build_day_ahead_wind_features``.

    Falls back to a constant, Laplace-smoothed base rate unless both classes are present.
    """
    num_days, num_low_days = train_df.agg(F.count("*"), F.count_if("is_low")).first()
    if num_low_days in (0, num_days):
        return PipelineModel(
            [
                build_add_columns_stage(
                    low_probability=f"{(num_low_days + 1) / (num_days + 2)}D"
                )
            ]
        )
    feature_cols = ["forecast_wind_speed", "forecast_peak_speed"]
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(regParam=0.02),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("label", F.col("is_low").cast("double"))
    )


def with_low_wind_probability(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``low_probability`` to rows with the features from ``build_day_ahead_wind_features``."""
    predictions = model.transform(df)
    if "probability" in predictions.columns:
        predictions = predictions.withColumn(
            "low_probability", vector_to_array("probability")[1]
        )
    return predictions.select(*df.columns, "low_probability")


def scores(predictions: DataFrame) -> DataFrame:
    """Return one row with the test ROC AUC of the model and of a speed-only baseline."""

    def mid_rank(score: Column) -> Column:
        # The window holds one row per test day.
        window = Window.partitionBy("data_split").orderBy(score)
        return (F.rank().over(window) + F.count("*").over(window)) / 2

    ranks = {
        "model_auc": mid_rank(F.col("low_probability")),
        "speed_alone_auc": mid_rank(-F.col("forecast_wind_speed")),
    }
    num_pos = F.count_if("is_low")
    num_neg = F.count_if(~F.col("is_low"))

    def compute_auc(rank_col: str) -> Column:
        u_statistic = (
            F.sum(F.when(F.col("is_low"), F.col(rank_col)))
            - num_pos * (num_pos + 1) / 2
        )
        return F.try_divide(u_statistic, num_pos * num_neg).alias(rank_col)

    ranked = filter_split(predictions, TEST).withColumns(ranks)
    return ranked.agg(
        F.count("*").alias("test_days"),
        num_pos.alias("low_days"),
        *map(compute_auc, ranks),
    )
