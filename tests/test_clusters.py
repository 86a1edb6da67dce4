import random
from datetime import date

import numpy as np
import pytest

from gridmix.plans.jobs import cluster_weather_request_plan
from gridmix.sites import jobs
from gridmix.sites.clusters import NotConverged, with_clusters
from gridmix.sites.features import FEATURES
from tests import brute_force
from tests.builders import utc_datetime, make_site
from tests.compare import assert_rows_equal, rows

# Fail any test whose fit unexpectedly reaches the iteration limit without converging.
pytestmark = pytest.mark.filterwarnings("error::gridmix.sites.clusters.NotConverged")


def standardise(positions: np.ndarray) -> np.ndarray:
    return (positions - positions.mean(axis=0)) / positions.std(axis=0)


def assert_good_clustering(points: np.ndarray, labels: np.ndarray, k: int) -> None:
    cluster_ids, centroids = brute_force.cluster_means(points, labels)
    assert set(cluster_ids) <= set(range(k)) and len(cluster_ids) >= 0.9 * k
    nearest_labels = cluster_ids[
        brute_force.squared_distances(points, centroids).argmin(axis=1)
    ]
    assert (nearest_labels == labels).mean() >= 0.99
    baseline_wcss = brute_force.within_squares(
        points, brute_force.fit_kmeans(points, k, seed=0)
    )
    assert brute_force.within_squares(points, labels) <= 1.25 * baseline_wcss


@pytest.fixture(scope="module")
def sites(spark, large_data):
    return jobs.wind_sites(spark, large_data).toPandas().sort_values("ref_id")


@pytest.fixture(scope="module")
def features(sites) -> np.ndarray:
    codes = np.unique(sites.technology_type.to_numpy(), return_inverse=True)[1]
    return np.column_stack(
        [standardise(sites[["latitude", "longitude"]].to_numpy()), codes]
    )


@pytest.fixture(scope="module")
def labels(spark, large_data) -> np.ndarray:
    return np.array(rows(jobs.site_clusters(spark, large_data), "ref_id", "cluster"))[
        :, 1
    ]


def test_features_are_population_z_scores_and_ordinal_codes(
    spark, large_data, features
):
    actual = jobs.site_features(spark, large_data).toPandas().sort_values("ref_id")
    assert np.abs(actual[list(FEATURES)].to_numpy() - features).max() < 1e-9


def test_warns_when_iteration_limit_is_reached(spark, small_data):
    with pytest.warns(NotConverged, match="all 1 iterations"):
        jobs.site_clusters(spark, small_data, cluster_count=20, max_iterations=1)


def test_clusters_are_converged_and_compact(features, labels):
    assert_good_clustering(features, labels, 80)


def test_labels_do_not_depend_on_row_order_or_partitioning(
    spark, large_data, labels, settings
):
    settings({"spark.sql.shuffle.partitions": "3"})
    shuffled_df = jobs.wind_sites(spark, large_data).repartition(13, "site_name")
    assert np.array_equal(
        np.array(rows(with_clusters(shuffled_df), "ref_id", "cluster"))[:, 1], labels
    )


def test_centres_are_unweighted_means_in_degrees(spark, large_data, sites, labels):
    cluster_ids, means = brute_force.cluster_means(
        sites[["latitude", "longitude"]].to_numpy(), labels
    )
    expected = [
        (label, *mean, (labels == label).sum())
        for label, mean in zip(cluster_ids, means)
    ]
    assert_rows_equal(rows(jobs.cluster_centres(spark, large_data)), expected)


def test_sweep_reports_within_cluster_sum_of_squares_for_each_k(
    spark, large_data, features
):
    sweep = jobs.cluster_count_sweep(spark, large_data).toPandas().sort_values("ref_id")
    assert set(sweep.cluster_count) == {10, 20, 40, 80}
    for k, result in sweep.groupby("cluster_count"):
        labels = result.cluster.to_numpy()
        assert_good_clustering(features, labels, k)
        assert np.allclose(
            result.within_squares, brute_force.within_squares(features, labels)
        )


def test_sites_from_workbooks_are_clustered(spark, large_data):
    result = jobs.wind_sites_from_workbooks(spark, large_data).toPandas()
    z_scores = standardise(result[["latitude", "longitude"]].to_numpy())
    points = np.column_stack([z_scores, result.technology_type_int])
    assert_good_clustering(points, result.cluster.to_numpy(), 80)


@pytest.fixture
def three_groups(spark) -> list[dict]:
    rng = random.Random(0)
    return [
        make_site(
            n, x_coordinate=2e5 * (n % 3) + rng.random(), y_coordinate=3e5 * (n % 3)
        )
        for n in range(12)
    ]
