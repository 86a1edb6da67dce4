"""Skew-aware many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmix.storage.workspace import checkpoint

BROADCAST_ROWS = 100_000

# Row count above which a group is hot. Raised as needed so at most BROADCAST_ROWS groups qualify.
HOT_GROUP_ROWS = 100_000


def broadcast_if_small(lookup: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table if it has few rows; otherwise let Spark plan the join.

    If ``row_count`` is not given, only enough rows are read to check the threshold.
    """
    if row_count is None:
        is_small = lookup.offset(BROADCAST_ROWS).isEmpty()
    else:
        is_small = row_count <= BROADCAST_ROWS
    return F.broadcast(lookup) if is_small else lookup


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a summary with one row per key, using null-safe equality.

    This replaces a window over a group of unknown size, which would be sorted in a single task.
    The summary is aggregated map-side, and adaptive query execution (AQE) splits a hot key's rows
    across tasks. AQE does so only when both sides come directly from a shuffle: a null-safe
    condition ensures that, whereas plain equality would reuse the summary's partitioning.
    """
    key_aliases = {key: f"_their_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(summary.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_totals(
    df: DataFrame, totals: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Apply ``join_summary`` to checkpointed totals with group row counts in column ``size``.

    Hot groups use a broadcast join, so their rows are never shuffled. The hot threshold guarantees
    that their totals fit within the broadcast limit.
    """
    num_groups, total_rows, max_group_size = totals.agg(
        F.count("*"), F.sum(size), F.max(size)
    ).first()
    if num_groups <= BROADCAST_ROWS:
        return join_summary(df, F.broadcast(totals), keys)
    hot_threshold = max(HOT_GROUP_ROWS, total_rows // (BROADCAST_ROWS + 1))
    if max_group_size <= hot_threshold:
        return join_summary(df, totals, keys)
    hot_totals = F.broadcast(totals.filter(F.col(size) > hot_threshold))
    non_skewed_df = join_summary(df, hot_totals, keys, "anti")
    return join_summary(df, hot_totals, keys).union(
        join_summary(non_skewed_df, totals, keys)
    )


class HotKeys:
    """Skewed keys with more than ``rows_per_task`` rows, for use in salted joins.

    The threshold is raised for large tables so that the set of hot keys can always be broadcast.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], rows_per_task: int = HOT_GROUP_ROWS
    ):
        self._keys = list(keys)
        key_counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
        hot_keys = checkpoint(key_counts.filter(F.col("_rows") > rows_per_task))
        hot_row_count = hot_keys.agg(F.sum("_rows")).first()[0]
        rows_per_salt = max(rows_per_task, (hot_row_count or 0) // BROADCAST_ROWS)
        salt_counts = hot_keys.select(
            *keys, F.ceil(F.col("_rows") / rows_per_salt).alias("_ways")
        )
        self._ways = (
            F.broadcast(salt_counts.filter(F.col("_ways") > 1))
            if hot_row_count
            else None
        )

    def join(
        self, left: DataFrame, right: DataFrame, on: Sequence[str], salt_by: Column
    ) -> DataFrame:
        """Run an inner join, salting hot keys in ``left`` with a hash of ``salt_by``.

        A hot key's rows in ``right`` are replicated for each salt value, which suits a right side
        that is too large to broadcast. ``on`` must include the key columns.
        """
        if self._ways is None:
            return left.join(right, list(on))
        salted = self._salted(left, F.pmod(F.xxhash64(salt_by), F.col("_ways")))
        replicated = self._salted(
            right, F.explode(F.sequence(F.lit(0), F.col("_ways") - 1))
        )
        return salted.join(replicated, [*on, "_salt"]).drop("_salt")

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        df = df.join(self._ways, self._keys, "left").fillna({"_ways": 1})
        return df.withColumn("_salt", salt).drop("_ways")


def filter_new_rows(df: DataFrame, held: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is not already in ``held``, for rows that are expensive to shuffle.

    Only the keys are compared. If few are new, they are applied with a broadcast semi join.
    """
    new_keys = checkpoint(df.select(key).subtract(held.select(key).distinct()))
    num_new_keys = new_keys.count()
    if num_new_keys == 0:
        return df.limit(0)
    return join_summary(df, broadcast_if_small(new_keys, num_new_keys), [key], "semi")
