"""Maximum-likelihood Weibull fits of wind speed, the standard model for wind resource assessment.

The likelihood depends only on each speed's *deficit*, defined per point as ln(max speed / speed).
Spark aggregates the deficits into a histogram per point, and each histogram is fitted in a task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridmix.functions.numbers import has_multiple_values
from gridmix.operators.joins import join_summary
from gridmix.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_HOURS = 24

# Reciprocal of the relative bin width. At this resolution all possible deficits fit in under a
# million bins, and approximating each bin by its mean changes the fit by less than 1e-9.
_BIN_RESOLUTION = 20_000

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-13
_FIT_SCHEMA = pa.schema(
    [
        ("point_id", pa.int64()),
        ("hour_count", pa.int64()),
        ("mean_wind_speed", pa.float64()),
        ("weibull_shape", pa.float64()),
        ("weibull_scale", pa.float64()),
    ]
)


def fit_weibull(deficits: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Estimate shape and scale (as a fraction of the maximum speed) from a deficit histogram.

    The shape is the unique root of an increasing function. It is found by Newton's method, falling
    back to bisection when a step would leave the bracketing interval. Raises ``ArithmeticError``
    if the fit does not converge.
    """
    mean_deficit = np.average(deficits, weights=counts)
    shape, low, high = 1 / mean_deficit, 0.0, np.inf
    for _ in range(_MAX_ITERATIONS):
        weights = counts * np.exp(-shape * deficits)
        weighted_mean = weights @ deficits / weights.sum()
        weighted_variance = weights @ (deficits - weighted_mean) ** 2 / weights.sum()
        residual = mean_deficit - weighted_mean - 1 / shape
        step = residual / (weighted_variance + shape**-2)
        if min(abs(step), high - low) <= _TOLERANCE * shape:
            break
        low, high = (low, shape) if residual > 0 else (shape, high)
        shape = shape - step if low < shape - step < high else (low + high) / 2
    else:
        raise ArithmeticError(f"the Weibull shape is still between {low} and {high}")
    return float(shape), float((weights.sum() / counts.sum()) ** (1 / shape))


def _fit_point(histogram: pa.Table) -> pa.Table:
    (point_stats,) = histogram.slice(0, 1).to_pylist()
    shape, scale = fit_weibull(
        histogram["deficit"].to_numpy(), histogram["count"].to_numpy()
    )
    fit = {"weibull_shape": shape, "weibull_scale": scale * point_stats["top_speed"]}
    return pa.Table.from_pylist([point_stats | fit], _FIT_SCHEMA)


def fit_weibull_by_point(observations: DataFrame) -> DataFrame:
    """Fit each point that has at least ``MIN_HOURS`` positive speeds, not all equal."""
    speeds = observations.where(F.col("wind_speed") > 0).select(
        "point_id", "wind_speed"
    )
    point_stats = speeds.groupBy("point_id").agg(
        F.count("*").alias("hour_count"),
        F.avg("wind_speed").alias("mean_wind_speed"),
        F.when(has_multiple_values("wind_speed"), F.max("wind_speed")).alias(
            "top_speed"
        ),
    )
    eligible_points = point_stats.where(F.col("hour_count") >= MIN_HOURS).dropna(
        subset="top_speed"
    )
    return (
        join_summary(speeds, eligible_points, ["point_id"])
        .withColumn("deficit", F.ln(F.col("top_speed") / F.col("wind_speed")))
        .groupBy(
            *point_stats.columns,
            F.floor(F.ln("deficit") * _BIN_RESOLUTION).alias("bin"),
        )
        .agg(F.avg("deficit").alias("deficit"), F.count("*").alias("count"))
        .groupBy("point_id")
        .applyInArrow(_fit_point, from_arrow_schema(_FIT_SCHEMA))
    )
