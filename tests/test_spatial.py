"""Tests comparing nearest-neighbour joins and proximity groups with brute-force results."""

import random

import pytest

from gridmix.operators import joins
from gridmix.operators.nearest import join_nearest_point
from gridmix.operators.proximity import with_proximity_groups
from gridmix.plans.jobs import capacity_weighted_wind_speed
from gridmix.sites import jobs
from gridmix.sources.tables import read_table
from gridmix.weather.observations import read_observations
from tests import brute_force
from tests.builders import create_dataframe
from tests.compare import assert_rows_equal, max_partition_rows, physical_plan, rows

PLACES_SCHEMA = "place_id bigint, latitude double, longitude double"


def make_random_points(
    seed: int, count: int, first_bounds: tuple, second_bounds: tuple
) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (rng.uniform(*first_bounds), rng.uniform(*second_bounds)) for _ in range(count)
    ]


def assign_ids(positions: list[tuple]) -> list[tuple]:
    keys = random.Random(0).sample(range(-(2**62), 2**62 - 1), len(positions))
    return [(key, *position) for key, position in zip(keys, positions)]


GLOBE = ((-90, 90), (-180, 180))
BRITAIN = ((50, 60), (-7, 2))
SMALL_AREA_BOUNDS = ((55, 55.001), (-3, -2.999))
POINT_SETS = {
    "one point": [(0.0, 179.9)],
    "whole globe": make_random_points(1, 3000, *GLOBE),
    "far from most places": make_random_points(2, 3000, *BRITAIN),
    "a third in one yard, some twice": make_random_points(3, 600, *BRITAIN)
    + make_random_points(4, 150, *SMALL_AREA_BOUNDS) * 2,
}


@pytest.mark.parametrize("name", POINT_SETS)
def test_nearest_point_join_matches_brute_force(spark, name):
    extremes = [(90.0, 0.0), (-90.0, 0.0), (0.0, -180.0), (0.0, 180.0)]
    places = assign_ids(
        make_random_points(5, 200, *GLOBE)
        + make_random_points(6, 200, *BRITAIN)
        + make_random_points(7, 50, *SMALL_AREA_BOUNDS)
        + extremes
    )
    points = assign_ids(POINT_SETS[name])
    joined_df = join_nearest_point(
        create_dataframe(spark, PLACES_SCHEMA, places),
        create_dataframe(spark, "weather_points", points),
    )
    assert_rows_equal(rows(joined_df), brute_force.find_nearest_points(places, points))
    assert "NestedLoop" not in physical_plan(
        joined_df
    ) and "Cartesian" not in physical_plan(joined_df)


def test_nearest_point_join_works_without_broadcast(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    places = assign_ids(make_random_points(8, 300, *BRITAIN))
    points = assign_ids(make_random_points(9, 3000, *BRITAIN))
    joined_df = join_nearest_point(
        create_dataframe(spark, PLACES_SCHEMA, places),
        create_dataframe(spark, "weather_points", points),
    )
    assert_rows_equal(rows(joined_df), brute_force.find_nearest_points(places, points))
    assert "Broadcast" not in physical_plan(joined_df)


def test_nearest_point_join_avoids_skew_on_duplicate_coordinates(
    spark, settings, monkeypatch
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "HOT_GROUP_ROWS", 10)
    places = assign_ids(
        [(55.0, -3.0)] * 300 + make_random_points(1, 600, (50, 59), (-6, 2))
    )
    points = assign_ids(make_random_points(2, 50, (50, 59), (-6, 2)))
    places_df = create_dataframe(spark, PLACES_SCHEMA, places).repartition(8)
    joined_df = join_nearest_point(
        places_df, create_dataframe(spark, "weather_points", points)
    )
    assert_rows_equal(rows(joined_df), brute_force.find_nearest_points(places, points))
    assert max_partition_rows(joined_df) < 150


def test_nearest_point_join_keeps_unmatched_rows_when_points_are_empty(spark):
    places_df = create_dataframe(spark, PLACES_SCHEMA, [(1, 50.0, 0.0)])
    points_df = create_dataframe(spark, "weather_points", [])
    assert rows(join_nearest_point(places_df, points_df)) == [(1, None, None)]


def make_diagonal_lines(gap: float) -> list[tuple]:
    """Return two dense parallel lines whose bounding boxes understate the gap between them."""
    line = [(0.8 * step, -0.6 * step) for step in range(400)]
    return line + [(x + 0.6 * gap, y + 0.8 * gap) for x, y in line]


LAYOUTS = {
    "nothing": [],
    "exactly at the distance": [
        (0.0, 0.0),
        (300.0, 400.0),
        (800.001, 400.0),
        (0.0, 0.0),
    ],
    "across two cell corners": [
        (349.0, 349.0),
        (700.0, 700.0),
        (5249.0, 700.0),
        (5600.0, 349.0),
    ],
    "about to percolate": make_random_points(
        1, 3000, (-11_000, 11_000), (80_000, 102_000)
    ),
    "a chain through many tiles": [(499.0 * step, -5.0) for step in range(-500, 3500)],
    "crowds just out of reach": make_diagonal_lines(500.01),
    "crowds joined by one point": make_diagonal_lines(500.5) + [(160.6, -119.2)],
    "a crowd of copies": [(7.0, 7.0)] * 1000
    + make_random_points(2, 2000, (0, 900), (0, 900)),
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_proximity_groups_match_brute_force(spark, name):
    points = assign_ids(LAYOUTS[name])
    df = create_dataframe(spark, "id bigint, x double, y double", points)
    grouped_df = with_proximity_groups(
        df, key="id", x="x", y="y", distance=500, group="group"
    )
    assert rows(grouped_df, "id", "group") == brute_force.connected_components(
        points, 500
    )


@pytest.fixture(scope="module")
def sites(spark, medium_data):
    return jobs.wind_sites(spark, medium_data).toArrow()


@pytest.fixture(scope="module")
def nearest_points(spark, medium_data, sites):
    points = rows(read_table(spark, medium_data, "weather_points"))
    return brute_force.find_nearest_points(
        rows(sites, "ref_id", "latitude", "longitude"), points
    )


def test_site_nearest_weather_point_matches_brute_force(
    spark, medium_data, nearest_points
):
    assert_rows_equal(
        rows(jobs.site_nearest_weather_point(spark, medium_data)), nearest_points
    )


def test_wind_farm_complexes_match_brute_force(spark, medium_data, sites):
    components = brute_force.connected_components(
        rows(sites, "ref_id", "x_coordinate", "y_coordinate"), 500
    )
    sites_pdf = (
        sites.to_pandas()
        .sort_values("ref_id")
        .assign(complex_id=[label for _, label in components])
    )
    by_complex = sites_pdf.groupby("complex_id")
    expected = zip(
        sites_pdf.ref_id,
        sites_pdf.complex_id,
        by_complex.ref_id.transform("size"),
        by_complex.installed_capacity_mw.transform("sum"),
        by_complex.date_operational.transform("min"),
    )
    assert_rows_equal(
        rows(jobs.wind_farm_complexes(spark, medium_data)), list(expected)
    )


def test_wind_speed_is_weighted_by_operational_capacity_as_of_each_hour(
    spark, medium_data, sites, nearest_points
):
    capacities_by_point, terms_by_hour = {}, {}
    site_rows = rows(sites, "ref_id", "date_operational", "installed_capacity_mw")
    for (_, point_id, _), (_, day, capacity) in zip(nearest_points, site_rows):
        capacities_by_point.setdefault(point_id, []).append((day, capacity))
    observations_df = read_observations(spark, medium_data).dropna(subset="wind_speed")
    for time, point_id, speed in rows(
        observations_df, "hour_time", "point_id", "wind_speed"
    ):
        weight = sum(
            capacity
            for day, capacity in capacities_by_point.get(point_id, [])
            if day <= time.date()
        )
        terms_by_hour.setdefault(time, []).append((1, speed, weight, speed * weight))

    expected = []
    for time, terms in terms_by_hour.items():
        count, speed_sum, total_weight, weighted_sum = map(sum, zip(*terms))
        expected.append(
            (
                time,
                count,
                speed_sum / count,
                total_weight,
                weighted_sum / total_weight if total_weight else None,
            )
        )
    assert_rows_equal(rows(capacity_weighted_wind_speed(spark, medium_data)), expected)
