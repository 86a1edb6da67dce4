"""Exact single-linkage clustering of 2D points without enumerating all pairs of nearby points.

Points are binned into cells small enough that all points in a cell are linked. The problem then
reduces to checking whether each pair of neighbouring cells is linked by any two points. Bounding
boxes resolve most pairs, and sparse cells are compared point by point. Unresolved pairs of dense
cells are repeatedly subdivided into smaller boxes until they are resolved.
"""

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmix.operators.components import find_connected_components, replace_with_roots
from gridmix.operators.joins import join_totals
from gridmix.storage.workspace import checkpoint

# Cell side length as a fraction of the linkage distance: just under 1 / sqrt(2).
_CELL_SIDE = 0.7

# Offsets to cells within range. Mirrored offsets are excluded so each pair is generated once.
_NEIGHBOUR_OFFSETS = [
    offset for offset in itertools.product(range(-2, 3), repeat=2) if offset > (0, 0)
]

# A box is split in four along each axis, so subdividing a pair of boxes yields up to 256 pairs.
_SPLITS_PER_AXIS = 4
_MAX_DIRECT_PAIRS = _SPLITS_PER_AXIS**4

_EDGE_COLUMNS = ("from_node", "from_i", "from_j", "to_node", "to_i", "to_j")


def _box_key(box_size: float) -> Column:
    return F.struct(
        F.floor(F.col("_x") / box_size).alias("i"),
        F.floor(F.col("_y") / box_size).alias("j"),
    )


def _bounding_box() -> Column:
    """Aggregate a box's distinct points into their count and minimum bounding rectangle."""
    return F.expr(
        "struct(count(*) n, min(_x) min_x, max(_x) max_x, min(_y) min_y, max(_y) max_y)"
    )


def _is_within_distance(offset_sql: str, distance: float) -> Column:
    """Check whether an offset, given as a SQL template over ``{axis}``, is within ``distance``."""
    squared_length = " + ".join(
        f"pow({offset_sql.format(axis=axis)}, 2)" for axis in "xy"
    )
    return F.expr(squared_length) <= distance**2


def _may_link(distance: float) -> Column:
    """Check whether the closest sides of bounding boxes ``a`` and ``b`` are within ``distance``."""
    gap = "greatest(a.min_{axis} - b.max_{axis}, b.min_{axis} - a.max_{axis}, 0)"
    return _is_within_distance(gap, distance)


def _must_link(distance: float) -> Column:
    """Check whether the farthest corners of boxes ``a`` and ``b`` are within ``distance``."""
    span = "greatest(a.max_{axis} - b.min_{axis}, b.max_{axis} - a.min_{axis})"
    return _is_within_distance(span, distance)


def _pair_neighbouring_cells(cells: DataFrame) -> DataFrame:
    """Build candidate edges between neighbouring non-empty cells, with a box for each endpoint."""

    def select_endpoint(prefix: str, side: str) -> DataFrame:
        names = [f"{prefix}_node", f"{prefix}_i", f"{prefix}_j", f"{side}_box", side]
        return cells.select("node", "cell.i", "cell.j", "cell", "bounds").toDF(*names)

    neighbours_sql = ", ".join(
        f"struct(from_i + {i} AS i, from_j + {j} AS j)" for i, j in _NEIGHBOUR_OFFSETS
    )
    candidates = select_endpoint("from", "a").withColumn(
        "b_box", F.explode(F.expr(f"array({neighbours_sql})"))
    )
    return candidates.join(select_endpoint("to", "b"), "b_box")


def _filter_by_point_distance(
    pairs: DataFrame, points: DataFrame, box_size: float, distance: float
) -> DataFrame:
    """Filter to box pairs with at least one pair of points within ``distance``."""
    binned = points.select(_box_key(box_size), "_x", "_y")
    for side in "ab":
        pairs = pairs.join(
            binned.toDF(f"{side}_box", f"{side}_x", f"{side}_y"), f"{side}_box"
        )
    return pairs.filter(_is_within_distance("a_{axis} - b_{axis}", distance))


def _subdivide_boxes(pairs: DataFrame, points: DataFrame, box_size: float) -> DataFrame:
    """Replace both boxes of each pair with their non-empty sub-boxes."""
    sub_boxes = points.groupBy(
        _box_key(box_size), _box_key(box_size / _SPLITS_PER_AXIS)
    ).agg(_bounding_box())
    for side in "ab":
        parent_pairs = pairs.drop(side).withColumnRenamed(f"{side}_box", "whole")
        pairs = parent_pairs.join(
            sub_boxes.toDF("whole", f"{side}_box", side), "whole"
        ).drop("whole")
    return pairs


def _build_cell_edges(
    cells: DataFrame, points: DataFrame, distance: float
) -> DataFrame:
    """Build one edge for each pair of cells with points within ``distance`` of each other."""
    must_link = _must_link(distance)
    is_sparse = F.col("a.n") <= _MAX_DIRECT_PAIRS / F.col("b.n")
    pairs = _pair_neighbouring_cells(cells)
    box_size = distance * _CELL_SIDE
    edge_dfs = []
    while True:
        pairs = checkpoint(pairs.filter(_may_link(distance)))
        verified = _filter_by_point_distance(
            pairs.filter(~must_link & is_sparse), points, box_size, distance
        )
        new_edges = (
            pairs.filter(must_link)
            .select(*_EDGE_COLUMNS)
            .union(verified.select(*_EDGE_COLUMNS))
        )
        edge_dfs.append(checkpoint(new_edges.distinct()))
        unresolved = pairs.filter(~must_link & ~is_sparse).join(
            edge_dfs[-1], ["from_node", "to_node"], "anti"
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        pairs = _subdivide_boxes(unresolved, points, box_size)
        box_size = box_size / _SPLITS_PER_AXIS


def with_proximity_groups(
    points: DataFrame, *, key: str, x: str, y: str, distance: float, group: str
) -> DataFrame:
    """Add ``group``: the lowest ``key`` among all points reachable in hops of up to ``distance``.

    ``key`` must be a unique ``bigint``, and the coordinates must not be null.
    """
    binned = points.withColumns({"_x": F.col(x), "_y": F.col(y)})
    binned = binned.withColumn("cell", _box_key(distance * _CELL_SIDE))
    # Deduplicate points by position, then aggregate by cell, using the lowest key as the node id.
    node_aggs = [F.min("node").alias("node"), F.sum("size").alias("size")]
    nodes = binned.select(
        "cell", "_x", "_y", F.col(key).alias("node"), F.lit(1).alias("size")
    )
    unique_points = checkpoint(nodes.groupBy("cell", "_x", "_y").agg(*node_aggs))
    cells = unique_points.groupBy("cell").agg(
        *node_aggs, _bounding_box().alias("bounds")
    )
    roots = find_connected_components(_build_cell_edges(cells, unique_points, distance))
    cell_groups = replace_with_roots(cells.drop("bounds"), "node", roots).toDF(
        "cell", group, "_size"
    )
    clustered = join_totals(binned, checkpoint(cell_groups), ["cell"], "_size")
    return clustered.select(*points.columns, group)
