"""Test weather jobs against hand-computed cases and verify the Weibull maximum likelihood fit."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridmix.weather import jobs
from gridmix.weather.observations import read_observations
from gridmix.weather.weibull import fit_weibull, fit_weibull_by_point
from tests.builders import utc_datetime, create_dataframe, hour
from tests.compare import rows


def assert_likelihood_gradient_is_zero(
    speeds: np.ndarray, shape: float, scale: float
) -> None:
    scaled_log_speeds = shape * np.log(speeds / scale)
    assert np.exp(scaled_log_speeds).mean() == pytest.approx(1, abs=1e-9)
    assert (
        scaled_log_speeds * (np.exp(scaled_log_speeds) - 1)
    ).mean() == pytest.approx(1, abs=1e-9)


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.integers(1, 9000), st.integers(1, 5000), min_size=2, max_size=30)
)
def test_weibull_fit_maximises_likelihood(histogram):
    speeds = np.array(list(histogram)) / 100
    counts = np.array(list(histogram.values()))
    shape, scale = fit_weibull(np.log(speeds.max() / speeds), counts)
    assert_likelihood_gradient_is_zero(
        np.repeat(speeds, counts), shape, scale * speeds.max()
    )


def test_weibull_fit_is_accurate_for_high_cardinality_speeds(spark):
    speeds = 8 * np.random.default_rng(0).weibull(2.2, 300_000)
    records = [(factor, factor * speed) for factor in (1, 2) for speed in speeds]
    base_fit, doubled_fit = rows(
        fit_weibull_by_point(
            create_dataframe(spark, "point_id long, wind_speed double", records)
        )
    )
    assert_likelihood_gradient_is_zero(speeds, *base_fit[3:])
    assert doubled_fit[3:] == pytest.approx((base_fit[3], 2 * base_fit[4]), rel=1e-12)


def test_weibull_job_fits_every_point_with_enough_positive_speeds(spark, medium_data):
    speeds_by_point = {}
    positive_speeds_df = read_observations(spark, medium_data).filter("wind_speed > 0")
    for point_id, speed in rows(positive_speeds_df, "point_id", "wind_speed"):
        speeds_by_point.setdefault(point_id, []).append(speed)
    fits = rows(jobs.wind_speed_weibull_fit(spark, medium_data))
    assert [row[0] for row in fits] == [
        point_id for point_id in speeds_by_point if len(speeds_by_point[point_id]) >= 24
    ]
    for point_id, count, mean, shape, scale in fits:
        assert (count, mean) == pytest.approx(
            (len(speeds_by_point[point_id]), np.mean(speeds_by_point[point_id]))
        )
        assert_likelihood_gradient_is_zero(
            np.array(speeds_by_point[point_id]), shape, scale
        )
