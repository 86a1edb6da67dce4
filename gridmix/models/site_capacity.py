"""Estimate a wind site's capacity from its turbine attributes.

Capacity is approximately turbine size times turbine count, so the model is linear in log space.
Each missing-value pattern of these two factors has its own coefficients. When either is missing,
height, year and an offshore flag serve as proxy features.
"""

import itertools
import sys

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmix.functions.numbers import total
from gridmix.models.holdout import TEST, TRAIN, filter_split
from gridmix.operators.quantiles import with_quantile_inputs
from gridmix.sites.register import is_offshore

MISSING_SPLIT = "missing"

# Hold out sites commissioned in the first days of a month: about 20% of sites, across all ages.
_LAST_TEST_DAY = 6


def with_split(sites: DataFrame) -> DataFrame:
    """Add ``data_split``: ``missing`` if capacity is null, otherwise ``test`` or ``train``."""
    is_test = F.dayofmonth("date_operational") <= _LAST_TEST_DAY
    split = (
        F.when(F.isnull("installed_capacity_mw"), MISSING_SPLIT)
        .when(is_test, TEST)
        .otherwise(TRAIN)
    )
    return sites.withColumn("data_split", split)


def _feature_vector() -> Column:
    log_size = F.ln("turbine_capacity_mw")
    log_count = F.ln("number_of_turbines")
    log_height = F.ln("turbine_height_m")
    proxies = [
        log_height,
        log_height.isNull(),
        is_offshore(),
        (F.year("date_operational") - 2010) / 10,
    ]
    terms = []
    for has_size, has_count in itertools.product((True, False), repeat=2):
        matches_pattern = (log_size.isNotNull() == has_size) & (
            log_count.isNotNull() == has_count
        )
        factors = [
            factor
            for factor, present in ((log_size, has_size), (log_count, has_count))
            if present
        ]
        for term in [F.lit(1), *factors, *([] if has_size and has_count else proxies)]:
            terms.append(
                F.coalesce(F.when(matches_pattern, term.cast("double")), F.lit(0.0))
            )
    return array_to_vector(F.array(*terms))


def with_estimates(sites: DataFrame) -> DataFrame:
    """Fit on the ``train`` split and add ``estimated_capacity_mw``, null if that split is empty."""
    dataset = sites.withColumns(
        {"features": _feature_vector(), "label": F.ln("installed_capacity_mw")}
    )
    train_df = filter_split(dataset, TRAIN).dropna(subset="label")
    if train_df.isEmpty():
        estimate = F.lit(None if filter_split(sites, TRAIN).isEmpty() else 0.0).cast(
            "double"
        )
    else:
        model = LinearRegression(regParam=1e-6, solver="normal").fit(train_df)
        dataset = model.transform(dataset)
        estimate = F.least(F.exp("prediction"), F.lit(sys.float_info.max))
    return dataset.select(*sites.columns, estimate.alias("estimated_capacity_mw"))


def scores(estimates: DataFrame) -> DataFrame:
    """Return one row with the test MAE of the model and a baseline, and the total imputed capacity.

    The baseline is turbine size times count, falling back to the training set's median capacity.
    """
    actual = F.col("installed_capacity_mw")
    split = F.col("data_split")
    quantile_cols = {"for_median": "installed_capacity_mw"}
    train_df = with_quantile_inputs(
        filter_split(estimates, TRAIN), ["data_split"], quantile_cols, [0.5]
    )
    median = train_df.agg(F.median("for_median")).first()[0]
    baseline = F.coalesce(
        F.col("turbine_capacity_mw") * F.col("number_of_turbines"), F.lit(median)
    )
    estimate = F.col("estimated_capacity_mw")
    return estimates.agg(
        F.count_if(split == TEST).alias("test_sites"),
        F.avg(F.when(split == TEST, F.abs(estimate - actual))).alias("model_mae_mw"),
        F.avg(F.when(split == TEST, F.abs(baseline - actual))).alias(
            "plain_rule_mae_mw"
        ),
        F.count_if(split == MISSING_SPLIT).alias("missing_sites"),
        total(F.when(split == MISSING_SPLIT, estimate)).alias("missing_capacity_mw"),
    )
