"""Connected components of a graph whose nodes are grid cells and whose edges link nearby cells.

The grid is partitioned into tiles, each with a bounded number of cells and processed in one task.
Only edges that cross a tile boundary carry over to the next pass, whose tiles are 16 times as
wide. The number of passes therefore depends on the grid's extent, not on the graph's diameter.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmix.operators.shipping import register_pickle_by_value
from gridmix.storage.workspace import checkpoint

register_pickle_by_value(__name__)

_CELLS_PER_TILE = 256
_TILE_GROWTH_FACTOR = 16
_CELL_COLUMNS = ("from_i", "from_j", "to_i", "to_j")


def lowest_connected(edges: pa.Table) -> pa.Table:
    """Map each non-root node to its root, the lowest node in its connected component."""
    endpoints = np.concatenate(
        [edges["from_node"].to_numpy(), edges["to_node"].to_numpy()]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    src, dst = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        endpoint_roots = np.stack([root[src], root[dst]])
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_non_root = nodes != nodes[root]
    return pa.table({"node": nodes[is_non_root], "root": nodes[root][is_non_root]})


def replace_with_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its root, leaving unmapped nodes unchanged."""
    joined = df.join(roots.toDF(node_col, "_root"), node_col, "left")
    return joined.withColumn(node_col, F.coalesce("_root", node_col)).select(
        *df.columns
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map ``node`` to ``root``, the lowest node in its component. Root nodes are omitted.

    ``edges`` must have ``from_node`` and ``to_node``, plus their cell coordinates ``from_i``,
    ``from_j``, ``to_i`` and ``to_j``.
    """
    same_tile = (F.col("from_i") == F.col("to_i")) & (F.col("from_j") == F.col("to_j"))
    roots, tile_width = None, _CELLS_PER_TILE
    while roots is None or not edges.isEmpty():
        # Division truncates towards zero, so tiles on opposite sides of an axis eventually merge.
        edges = edges.withColumns(
            {name: F.expr(f"{name} div {tile_width}") for name in _CELL_COLUMNS}
        )
        tiles = edges.filter(same_tile).groupBy("from_i", "from_j")
        tile_roots = checkpoint(
            tiles.applyInArrow(lowest_connected, "node bigint, root bigint")
        )
        roots = (
            tile_roots
            if roots is None
            else replace_with_roots(roots, "root", tile_roots).unionByName(tile_roots)
        )
        boundary_edges = edges.filter(~same_tile)
        for node_col in ("from_node", "to_node"):
            boundary_edges = replace_with_roots(boundary_edges, node_col, tile_roots)
        edges, tile_width = checkpoint(boundary_edges.distinct()), _TILE_GROWTH_FACTOR
    return roots
