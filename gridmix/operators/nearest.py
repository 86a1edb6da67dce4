"""Exact nearest-neighbour search on the globe without a cross join.

Points are indexed in a hierarchical grid with 16 cells per parent. Each query descends the levels
through equi-joins, pruning cells that cannot contain a point closer than its best match so far.
This costs a few dozen comparisons per level, regardless of point density or distance.
Distances are compared as chords between unit vectors, which preserves great-circle ordering.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.operators.joins import join_totals, broadcast_if_small
from gridmix.storage.workspace import checkpoint

EARTH_RADIUS_KM = 6371.0

_AXES = ("x", "y", "z")
_COORDINATE_COLUMNS = ("latitude", "longitude")

# Level 0 is a single 512-degree cell covering the globe; level 15 has 5 cm cells.
_ROOT_CELL_DEGREES = 512
_MAX_LEVEL = 15

# Maximum number of cells or points to compare with a query by brute force.
_FAN_OUT = 32


def _unit_vector(prefix: str) -> dict[str, Column]:
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return {
        f"{prefix}x": F.cos(latitude) * F.cos(longitude),
        f"{prefix}y": F.cos(latitude) * F.sin(longitude),
        f"{prefix}z": F.sin(latitude),
    }


def _cell_id(level: Column | int) -> Column:
    cells_per_degree = F.pow(F.lit(4), level) / _ROOT_CELL_DEGREES
    row, column = (
        F.floor(F.pmod(F.col(name) + 180, 360) * cells_per_degree)
        for name in ("latitude", "longitude")
    )
    return F.shiftleft(row, 32) + column


def _squared_length(offset_sql: str) -> Column:
    return F.expr(
        " + ".join(f"pow({offset_sql.format(axis=axis)}, 2)" for axis in _AXES)
    )


def _plan_search_levels(points: DataFrame) -> tuple[dict[int, int], int]:
    """Return the cell count of each level to search, and the total number of points."""
    level_stats = (
        points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(_MAX_LEVEL))))
        .groupBy("level", _cell_id(F.col("level")))
        .count()
        .groupBy("level")
        .agg(F.count("*"), F.max("count"))
        .collect()
    )
    # Start at the deepest level with at most _FAN_OUT cells, skip levels that split no cells, and
    # stop once every cell has at most _FAN_OUT points.
    search_levels: dict[int, int] = {}
    for level, cell_count, max_points in sorted(level_stats):
        if cell_count <= _FAN_OUT:
            search_levels.clear()
        if cell_count > max(search_levels.values(), default=1):
            search_levels[level] = cell_count
        if max_points <= _FAN_OUT:
            break
    return search_levels, max(
        (max_points for _, _, max_points in level_stats), default=0
    )


def _build_level_cells(points: DataFrame, level: int, parent_level: int) -> DataFrame:
    """Build the cells of one level, each with its bounding box and a representative point."""
    agg_exprs = []
    for axis in _AXES:
        agg_exprs += [
            F.min(f"point_{axis}").alias(f"low_{axis}"),
            F.max(f"point_{axis}").alias(f"high_{axis}"),
            F.min_by(f"point_{axis}", "point_id").alias(f"point_{axis}"),
        ]
    cells = points.groupBy(
        _cell_id(parent_level).alias("cell"), _cell_id(level).alias("child")
    )
    return cells.agg(*agg_exprs)


def _search_nearest(queries: DataFrame, points: DataFrame) -> DataFrame:
    """Add ``point_id`` and ``distance_km`` to ``queries``, which must have unique coordinates."""
    query_cols = queries.columns
    positions = points.groupBy("latitude", "longitude").agg(
        F.min("point_id").alias("point_id")
    )
    unique_points = checkpoint(positions.withColumns(_unit_vector("point_")))
    levels, point_count = _plan_search_levels(unique_points)

    point_dist_sq = _squared_length("point_{axis} - {axis}")
    box_dist_sq = _squared_length(
        "greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0)"
    )
    initial_state = _unit_vector("") | {
        "cell": _cell_id(0),
        "best": F.lit(float("inf")),
    }
    # This is the only shuffle as long as the cells can be broadcast. Pin the partition count, since
    # the data is small relative to the work that follows and AQE would coalesce the partitions.
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = queries.repartition(num_partitions, *_COORDINATE_COLUMNS).withColumns(
        initial_state
    )
    parent_level = 0
    for level, cell_count in levels.items():
        cells = broadcast_if_small(
            _build_level_cells(unique_points, level, parent_level), cell_count
        )
        candidates = (
            candidates.join(cells, "cell")
            .withColumns({"box": box_dist_sq, "best": F.least("best", point_dist_sq)})
            .select(*query_cols, *_AXES, "child", "box", "best")
            .filter(F.col("box") <= F.col("best"))
            .withColumn(
                "best", F.min("best").over(Window.partitionBy(*_COORDINATE_COLUMNS))
            )
            .filter(F.col("box") <= F.col("best"))
            .withColumnRenamed("child", "cell")
        )
        parent_level = level

    leaves = unique_points.withColumn("cell", _cell_id(parent_level)).drop(
        "latitude", "longitude"
    )
    nearest = F.min(F.struct(point_dist_sq.alias("chord_squared"), "point_id"))
    half_chord = F.sqrt(nearest["chord_squared"]) / 2
    angle = 2 * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    return (
        candidates.join(broadcast_if_small(leaves, point_count), "cell", "left")
        .groupBy(*query_cols)
        .agg(
            nearest["point_id"].alias("point_id"),
            (EARTH_RADIUS_KM * angle).alias("distance_km"),
        )
    )


def join_nearest_point(queries: DataFrame, points: DataFrame) -> DataFrame:
    """Add the nearest point's ``point_id`` and ``distance_km`` to each row of ``queries``.

    Both inputs need ``latitude`` and ``longitude``, which are dropped from the result. Each
    distinct query position is searched only once. Among co-located points, the lowest id is chosen.
    If ``points`` is empty, both new columns are null.
    """
    positions = queries.groupBy(*_COORDINATE_COLUMNS).agg(F.count("*").alias("_places"))
    matches = checkpoint(_search_nearest(positions, points))
    return join_totals(queries, matches, _COORDINATE_COLUMNS, "_places").drop(
        "_places", *_COORDINATE_COLUMNS
    )
