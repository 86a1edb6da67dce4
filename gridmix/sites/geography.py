"""Geospatial transforms for wind sites: map points, density grids and wind farm complexes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmix.operators.columns import require_columns
from gridmix.operators.joins import join_totals
from gridmix.operators.proximity import with_proximity_groups
from gridmix.storage.workspace import checkpoint


def compute_centroid(sites: DataFrame) -> DataFrame:
    """Return a single row with the unweighted mean latitude and longitude of the sites."""
    return sites.agg(
        F.avg("latitude").alias("centre_latitude"),
        F.avg("longitude").alias("centre_longitude"),
    )


def build_map_points(sites: DataFrame, category: str = "technology_type") -> DataFrame:
    """Return one map point per site, with the map centre and a ``category`` column to colour by."""
    require_columns(sites, [category], "the site table")
    centroid = compute_centroid(sites).first().asDict()
    return sites.select(
        "ref_id",
        "site_name",
        F.col(category).cast("string").alias("category"),
        "installed_capacity_mw",
        "latitude",
        "longitude",
        *[
            F.lit(degrees).cast("double").alias(name)
            for name, degrees in centroid.items()
        ],
    )


def build_density_grid(sites: DataFrame, cell_size_metres: float = 10_000) -> DataFrame:
    """Aggregate site count and capacity per occupied grid cell, plus 3x3 neighbourhood capacity."""
    largest_ref_id = F.min(F.struct(-F.col("installed_capacity_mw"), "ref_id"))[
        "ref_id"
    ]
    cells = sites.groupBy(
        F.floor(F.col("x_coordinate") / cell_size_metres).alias("cell_x"),
        F.floor(F.col("y_coordinate") / cell_size_metres).alias("cell_y"),
    ).agg(
        F.count("*").alias("site_count"),
        F.sum("installed_capacity_mw").alias("capacity_mw"),
        largest_ref_id.alias("largest_ref_id"),
    )
    offsets = F.explode(F.lit([-1, 0, 1]))
    is_centre_cell = (F.col("east") == 0) & (F.col("north") == 0)
    return (
        cells.withColumn("east", offsets)
        .withColumn("north", offsets)
        .groupBy(
            (F.col("cell_x") + F.col("east")).alias("cell_x"),
            (F.col("cell_y") + F.col("north")).alias("cell_y"),
        )
        .agg(
            *[
                F.max(F.when(is_centre_cell, F.col(name))).alias(name)
                for name in cells.columns[2:]
            ],
            F.sum("capacity_mw").alias("neighbourhood_mw"),
        )
        .dropna(subset="site_count")
    )


def group_into_complexes(sites: DataFrame, link_metres: float = 500) -> DataFrame:
    """Group sites into connected components by proximity and join the group totals to each site."""
    grouped = with_proximity_groups(
        sites,
        key="ref_id",
        x="x_coordinate",
        y="y_coordinate",
        distance=link_metres,
        group="complex_id",
    )
    totals = grouped.groupBy("complex_id").agg(
        F.count("*").alias("complex_sites"),
        F.sum("installed_capacity_mw").alias("complex_capacity_mw"),
        F.min("date_operational").alias("first_operational"),
    )
    members = grouped.select("ref_id", "complex_id")
    return join_totals(members, checkpoint(totals), ["complex_id"], "complex_sites")
