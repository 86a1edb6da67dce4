"""Exact quantiles of groups that are too large for one task.

Spark's ``percentile`` collects all of a group's distinct values in a single task. However, a
quantile depends only on the values near its rank and on the counts to either side. A first pass
therefore brackets each target rank using a sketch with bounded error, and values outside the
brackets are snapped to a bracket edge. This preserves order, so the quantiles are unchanged, but
reduces a group of n rows to about sqrt(n) distinct values (Munro and Paterson, *Selection
and sorting with limited storage*, 1980).
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmix.operators.joins import join_summary, broadcast_if_small
from gridmix.storage.workspace import checkpoint

# Groups of up to this many rows go to ``percentile`` unchanged, which takes under a second each.
PLAIN_GROUP_ROWS = 100_000


def _bracket_edges(probabilities: Sequence[float], margin: float) -> list[float]:
    """Return the lower and upper edges of a bracket around each probability, merging overlaps."""
    edges: list[float] = []
    for probability in sorted(probabilities):
        low = max(0.0, probability - margin)
        high = min(1.0, probability + margin)
        if edges and low <= edges[-1]:
            edges[-1] = high
        else:
            edges += [low, high]
    return edges


def _snap_to_brackets(
    df: DataFrame, output_col: str, input_col: str, edge_count: int
) -> DataFrame:
    """Copy ``input_col`` to ``output_col``, snapping values outside the brackets to an edge."""
    value = F.col(input_col)
    edges = F.col(f"_edges_{input_col}")
    position = F.col("_passed")
    # Binary search for the number of edges at or below the value. It is odd inside a bracket.
    df = df.withColumn("_passed", F.lit(0))
    for power in reversed(range(edge_count.bit_length())):
        next_position = position + 2**power
        can_advance = F.get(edges, next_position - 1) <= value
        df = df.withColumn(
            "_passed", F.when(can_advance, next_position).otherwise(position)
        )
    is_outside = value.isNotNull() & edges.isNotNull() & (position % 2 == 0)
    snapped = F.when(
        is_outside, F.get(edges, F.greatest(position - 1, F.lit(0)))
    ).otherwise(value)
    return df.withColumn(output_col, snapped).drop("_passed")


def with_quantile_inputs(
    df: DataFrame,
    keys: Sequence[str],
    columns: dict[str, str],
    probabilities: Sequence[float],
    skew_candidates: DataFrame | None = None,
) -> DataFrame:
    """Add low-cardinality columns that preserve the requested quantiles exactly for each key.

    ``columns`` maps each output column to its input column; only these and the keys are kept.
    Values in small groups are copied unchanged. Detecting and bracketing large groups takes two
    passes. To scan less, pass ``skew_candidates``, a subset holding all rows of every large group.
    """
    df = df.select(*keys, *columns.values())
    skew_candidates = df if skew_candidates is None else skew_candidates
    large_groups = checkpoint(
        skew_candidates.groupBy(*keys).count().filter(F.col("count") > PLAIN_GROUP_ROWS)
    )
    num_large_groups, max_group_size = large_groups.agg(
        F.count("*"), F.max("count")
    ).first()
    if not num_large_groups:
        return df.withColumns(
            {output_col: F.col(input_col) for output_col, input_col in columns.items()}
        )

    accuracy = min(math.isqrt(max_group_size * len(probabilities)), PLAIN_GROUP_ROWS)
    # Allow 1 / accuracy for sketch error and 2 / accuracy for the interpolated neighbouring ranks.
    edges = _bracket_edges(probabilities, margin=3 / accuracy)
    sketches = {
        f"_edges_{input_col}": F.when(
            F.count(input_col) > PLAIN_GROUP_ROWS,
            F.percentile_approx(input_col, edges, accuracy),
        )
        for input_col in columns.values()
    }
    brackets = (
        join_summary(
            skew_candidates,
            broadcast_if_small(large_groups, num_large_groups),
            keys,
            "semi",
        )
        .groupBy(*keys)
        .agg(*[sketch.alias(name) for name, sketch in sketches.items()])
    )
    df = join_summary(df, broadcast_if_small(brackets, num_large_groups), keys, "left")
    for output_col, input_col in columns.items():
        df = _snap_to_brackets(df, output_col, input_col, len(edges))
    return df.drop(*sketches)
