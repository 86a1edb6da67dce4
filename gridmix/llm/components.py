"""Distributed connected components for any graph, without collecting a component on one machine.

Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014) rewire the graph until every component is a star around its minimum node. Before each pass the
edges are repartitioned into blocks of bounded size, and each task contracts its block locally.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmix.operators.components import lowest_connected
from gridmix.operators.joins import join_totals
from gridmix.operators.shipping import register_pickle_by_value
from gridmix.storage.workspace import stored

register_pickle_by_value(__name__)

EDGES_PER_BLOCK = 250_000


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if block := list(batches):
        yield from lowest_connected(pa.Table.from_batches(block)).to_batches()


def _contract_edges(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Contract to ``(node, root)`` edges, preserving connectivity without raising the edge count."""
    partitioned = edges.toDF("from_node", "to_node").repartition(num_partitions)
    return stored(
        partitioned.mapInArrow(_contract_partition, "node bigint, root bigint"),
        "components",
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _build_neighbourhoods(edges: DataFrame) -> DataFrame:
    neighbourhoods = edges.groupBy("node").agg(
        F.min("root").alias("lowest"),
        F.max("root").alias("highest"),
        F.count("*").alias("degree"),
    )
    return stored(neighbourhoods, "neighbourhoods")


def find_connected_components(
    edges: DataFrame, block_edges: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node of its component.

    Returns one row per node that has an edge to another node, including the roots.
    """
    node = F.col("node")
    root = F.col("root")
    min_neighbour = F.col("lowest")
    edges = stored(edges, "links")
    num_partitions = edges.count() // block_edges + 1
    while True:
        edges = _contract_edges(edges, num_partitions)
        neighbourhoods = _build_neighbourhoods(_symmetrize_edges(edges))
        # In a star, each node is either smaller than all its neighbours or has only one neighbour.
        if neighbourhoods.filter(
            (min_neighbour < node) & (min_neighbour != F.col("highest"))
        ).isEmpty():
            return neighbourhoods.select(
                "node", F.least(node, min_neighbour).alias("root")
            )
        reversed_edges = join_totals(
            edges.toDF("root", "node"), neighbourhoods, ["node"], "degree"
        )
        large_star = reversed_edges.select(
            root.alias("node"), F.least(node, min_neighbour).alias("root")
        )
        lower_neighbourhoods = _build_neighbourhoods(large_star)
        small_star = join_totals(
            large_star, lower_neighbourhoods, ["node"], "degree"
        ).select("root", "lowest")
        edges = small_star.union(lower_neighbourhoods.select("node", "lowest"))
