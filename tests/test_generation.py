"""Tests for generation jobs using hand-written cases."""

from datetime import date

import numpy as np
import pytest

from gridmix import catalog
from gridmix.generation import jobs, shares
from gridmix.operators import joins
from gridmix.plans.jobs import monthly_load_factor, wind_vs_capacity
from tests.builders import utc_datetime, make_snapshot
from tests.compare import (
    physical_plan,
    rows,
    run_sql,
)

SHARE_COLUMN = "percentage_of_total_generation"


def make_per_minute_readings(day: str, count: int) -> list[dict]:
    starts = [f"{day}T{minute // 60:02d}:{minute % 60:02d}" for minute in range(count)]
    return [
        row
        for n, start in enumerate(starts)
        for row in make_snapshot(start, WIND=n, CCGT=7)
    ]


@pytest.fixture
def long_feed(monkeypatch):
    """Set the broadcast row threshold to zero so feed totals count as too large to broadcast."""
    for module in (joins, shares):
        monkeypatch.setattr(module, "BROADCAST_ROWS", 0)


@pytest.mark.parametrize("name", ["monthly_load_factor", "fleet_power_curve"])
def test_wind_jobs_push_down_fuel_type_filter(spark, small_data, name):
    plan = physical_plan(catalog.get_study_jobs()[name](spark, small_data))
    assert "EqualTo(fuel_type,WIND)" in plan


VALID_READINGS_SQL = r"""
    SELECT *, settlement_date[:7] AS month FROM fuel_readings
    WHERE regexp_full_match(settlement_date, '\d{4}-\d\d-\d\d')
        AND try_cast(settlement_date AS DATE) IS NOT NULL
"""


def test_approx_quantiles_have_rank_error_within_one_percent(spark, large_data):
    grouped_values = run_sql(
        f"""SELECT month, fuel_name, list(generation) FROM ({VALID_READINGS_SQL})
        JOIN fuel_types USING (fuel_type) WHERE generation IS NOT NULL GROUP BY ALL""",
        large_data,
    )
    estimates = rows(jobs.approx_fuel_quantiles(spark, large_data))
    for (month, fuel, count, *quantiles), (*group_key, values) in zip(
        estimates, rows(grouped_values), strict=True
    ):
        assert [f"{month:%Y-%m}", fuel, count] == [*group_key, len(values)]
        for fraction, quantile in zip((0.05, 0.5, 0.95), quantiles):
            assert quantile in values
            assert np.less(values, quantile).mean() <= fraction + 0.01
            assert np.less_equal(values, quantile).mean() >= fraction - 0.01


def test_approx_coverage_is_within_five_percent(spark, large_data):
    exact_counts = run_sql(
        f"""SELECT coalesce(month, 'all'), count(*), count(DISTINCT start_time),
            count(DISTINCT (start_time, publish_time))
        FROM ({VALID_READINGS_SQL})
        WHERE try_strptime(COLUMNS('_time'), '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
        GROUP BY ROLLUP (month)""",
        large_data,
    )
    estimates = rows(jobs.approx_feed_coverage(spark, large_data))
    for actual, expected in zip(estimates, rows(exact_counts), strict=True):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.05
        )
