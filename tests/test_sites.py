"""Tests for site register jobs using hand-written cases."""

from datetime import date

import numpy as np
import pytest

from gridmix.sites import jobs
from gridmix.sources.tables import REGISTER_HEADERS, rename_published_headers
from tests import brute_force
from tests.builders import create_dataframe, make_site
from tests.compare import rows


def test_missing_column_error_includes_column_name(spark, tmp_path):
    register_df = create_dataframe(spark, "site_register", [make_site(1)]).drop(
        "post_code"
    )
    register_df.write.parquet(f"{tmp_path}/site_register.parquet")
    with pytest.raises(ValueError, match="post_code"):
        jobs.wind_sites(spark, str(tmp_path))


def test_register_with_published_headers_is_accepted(spark, tmp_path):
    raw_df = create_dataframe(spark, "site_register", [make_site(1)]).toDF(
        *REGISTER_HEADERS, "Notes"
    )
    raw_df.write.parquet(f"{tmp_path}/site_register.parquet")
    assert rows(jobs.wind_sites(spark, str(tmp_path)), "ref_id", "site_name") == [
        (1, "Site 1")
    ]
    with pytest.raises(ValueError, match="No. of Turbines"):
        rename_published_headers(raw_df.drop("No. of Turbines"))


def test_map_points_can_be_categorised_by_cluster(spark, small_data):
    points = rows(
        jobs.site_map_points(spark, small_data, category="cluster"),
        "ref_id",
        "category",
    )
    labels = rows(jobs.site_clusters(spark, small_data), "ref_id", "cluster")
    assert points == [(ref_id, str(cluster)) for ref_id, cluster in labels]


def test_grid_to_lat_lon_converts_every_record(spark, medium_data):
    result = jobs.grid_to_lat_lon(spark, medium_data).toPandas()
    expected = brute_force.grid_to_degrees(
        result.x_coordinate.to_numpy(), result.y_coordinate.to_numpy()
    )
    actual = result[["latitude", "longitude"]].to_numpy().T
    assert np.allclose(actual, expected, rtol=0, atol=1e-6, equal_nan=True)
    assert (
        len(result)
        == spark.read.parquet(f"{medium_data}/site_register.parquet").count()
    )
