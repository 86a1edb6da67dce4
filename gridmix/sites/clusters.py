"""K-means clustering of wind sites, so that a few weather points can represent the whole fleet."""

import json
import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.operators.joins import broadcast_if_small
from gridmix.operators.parallel import run_in_parallel
from gridmix.sites.features import FEATURES, FeatureSpace
from gridmix.storage.folder import Folder
from gridmix.storage.workspace import checkpoint

CLUSTER_COUNT = 80
SEED = 0
MAX_ITERATIONS = 1000

_POINTS_PER_TASK = 100_000
_MIN_TASKS = 8


class NotConverged(UserWarning):
    """K-means reached its iteration limit and may not have converged."""


def _feature_vector() -> Column:
    return array_to_vector(F.array(*FEATURES))


def _build_training_points(site_features: DataFrame, site_count: int) -> DataFrame:
    """Deduplicate feature vectors, weighting each by its number of sites.

    MLlib samples its initial centres per partition. Partitioning and sorting the points by value
    makes the clusters independent of the input order and of the number of executors.
    """
    point_keys = ["latitude", "longitude", "technology_type_int"]
    return (
        site_features.groupBy(*point_keys, "latitude_z", "longitude_z")
        .agg(F.count("*").alias("weight"))
        .repartition(max(site_count // _POINTS_PER_TASK, _MIN_TASKS), *point_keys)
        .sortWithinPartitions(*point_keys)
        .select(_feature_vector().alias("features"), "weight")
    )


def _fit_kmeans(
    points: DataFrame, cluster_count: int, seed: int, max_iterations: int
) -> KMeansModel:
    kmeans = KMeans(
        k=cluster_count,
        seed=seed,
        maxIter=max_iterations,
        initSteps=4,
        # The default solver fails when there are fewer distinct points than clusters.
        solver="row",
        weightCol="weight",
        predictionCol="cluster",
    )
    model = kmeans.fit(points)
    if model.summary.numIter >= max_iterations:
        message = f"{cluster_count} clusters used up all {max_iterations} iterations"
        warnings.warn(f"{message}; raise max_iterations", NotConverged, stacklevel=2)
    return model


@dataclass(frozen=True)
class SiteClusters:
    """A fitted clustering model that can be saved and applied to new sites."""

    space: FeatureSpace
    kmeans: KMeansModel

    @classmethod
    def fit(
        cls,
        sites: DataFrame,
        cluster_count: int = CLUSTER_COUNT,
        seed: int = SEED,
        max_iterations: int = MAX_ITERATIONS,
    ) -> "SiteClusters":
        """Cluster sites that have a latitude, a longitude and a technology.

        Training runs until convergence, and warns if it reaches ``max_iterations``.
        """
        site_count = sites.count()
        if site_count < cluster_count:
            raise ValueError(
                f"cannot form {cluster_count} clusters from {site_count} wind sites"
            )
        feature_space = FeatureSpace.learn(sites)
        points = checkpoint(
            _build_training_points(feature_space.apply(sites), site_count)
        )
        return cls(
            feature_space, _fit_kmeans(points, cluster_count, seed, max_iterations)
        )

    def assign(self, sites: DataFrame) -> DataFrame:
        """Add ``technology_type_int`` and the ``cluster`` whose centre is nearest."""
        site_features = self.space.apply(sites).withColumn(
            "features", _feature_vector()
        )
        labelled_sites = self.kmeans.transform(site_features)
        return labelled_sites.select(*sites.columns, "technology_type_int", "cluster")

    def save(self, folder: str) -> None:
        """Write the scaling parameters, technology codes and cluster centres to a new folder."""
        codes = self.space.technology_codes
        scaling_json = json.dumps(self.space.scaling)
        codes.write.parquet(f"{folder}/technology_codes")
        self.kmeans.save(f"{folder}/centres")
        Folder(codes.sparkSession, folder).publish_text("scaling.json", scaling_json)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SiteClusters":
        """Load a model written by ``save``."""
        scaling = json.loads(Folder(spark, folder).read_text("scaling.json"))
        feature_space = FeatureSpace(
            scaling, spark.read.parquet(f"{folder}/technology_codes")
        )
        return cls(feature_space, KMeansModel.load(f"{folder}/centres"))


def with_clusters(
    sites: DataFrame,
    cluster_count: int = CLUSTER_COUNT,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster the sites and label each with its technology code and cluster."""
    sites = checkpoint(sites)
    return SiteClusters.fit(sites, cluster_count, max_iterations=max_iterations).assign(
        sites
    )


def compute_cluster_centres(labelled_sites: DataFrame) -> DataFrame:
    """Compute each cluster's unweighted mean position in degrees, and its site count."""
    return labelled_sites.groupBy("cluster").agg(
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.count("*").alias("site_count"),
    )


def sweep_cluster_counts(
    sites: DataFrame,
    cluster_counts: Sequence[int],
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return site labels and the within-cluster sum of squares (WCSS) for each cluster count.

    Cluster counts greater than the number of sites are skipped.
    """
    sites = checkpoint(sites)
    site_count = sites.count()
    site_features = FeatureSpace.learn(sites).apply(sites)
    k_values = sorted({k for k in cluster_counts if k <= site_count})

    labelled_sites = site_features.withColumn("features", _feature_vector())
    map_args = []
    for k, model in zip(
        k_values,
        _fit_kmeans_models(site_features, site_count, k_values, max_iterations),
    ):
        labelled_sites = model.transform(labelled_sites).withColumnRenamed(
            "cluster", f"of_{k}"
        )
        map_args += [F.lit(k), F.col(f"of_{k}")]
    exploded_labels = F.explode(F.create_map(*map_args).cast("map<int, int>"))
    assignments = labelled_sites.select(
        "ref_id", *FEATURES, exploded_labels.alias("cluster_count", "cluster")
    )

    wcss = (
        assignments.groupBy("cluster_count", "cluster")
        .agg((F.count("*") * sum(map(F.var_pop, FEATURES))).alias("squares"))
        .groupBy("cluster_count")
        .agg(F.sum("squares").alias("within_squares"))
    )
    joined = assignments.join(broadcast_if_small(wcss, len(k_values)), "cluster_count")
    return joined.select("cluster_count", "ref_id", "cluster", "within_squares")


def _fit_kmeans_models(
    site_features: DataFrame, site_count: int, k_values: list[int], max_iterations: int
) -> list[KMeansModel]:
    if not k_values:
        return []
    points = checkpoint(_build_training_points(site_features, site_count))
    fit_funcs = [
        partial(_fit_kmeans, points, k, SEED, max_iterations) for k in k_values
    ]
    return run_in_parallel(site_features.sparkSession, *fit_funcs)
