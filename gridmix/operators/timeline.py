"""Time series operators: as-of joins, lag and lead values, and rolling sums.

These operators partition rows into time blocks and replicate the rows that adjacent blocks need.
Each block then takes one linear scan, regardless of the density or frequency of the series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions.times import DAY, epoch_period_index, add_seconds


def as_of_join(
    df: DataFrame,
    series: DataFrame,
    *,
    at: Column,
    series_time: str,
    tolerance: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join each row to the latest ``series`` row with the same key at or before timestamp ``at``.

    The match may be at most ``tolerance`` seconds old; unmatched rows get nulls in the added
    columns. ``series`` must have one row per key and time, and share only the keys with ``df``.
    """
    block_seconds = max(DAY, tolerance)
    value_columns = [name for name in series.columns if name not in keys]
    target_blocks = F.sequence(
        epoch_period_index(series_time, block_seconds),
        epoch_period_index(add_seconds(series_time, tolerance), block_seconds),
    )
    right = series.select(
        *keys,
        F.explode(target_blocks).alias("_block"),
        F.col(series_time).alias("_time"),
        F.lit(False).alias("_asks"),
        F.struct(*value_columns).alias("_match"),
    )
    left = df.withColumns(
        {
            "_block": epoch_period_index(at, block_seconds),
            "_time": at,
            "_asks": F.lit(True),
        }
    )
    fill_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_time", "_asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_tolerance = (
        F.unix_seconds("_time") - F.unix_seconds(f"_match.{series_time}") <= tolerance
    )
    return (
        left.unionByName(right, allowMissingColumns=True)
        .withColumn("_match", F.last("_match", ignorenulls=True).over(fill_window))
        .filter("_asks")
        .withColumn("_match", F.when(within_tolerance, F.col("_match")))
        .select(*df.columns, "_match.*")
    )


def with_neighbours(
    df: DataFrame,
    time_col: str,
    value_col: str,
    *,
    tolerance: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the previous and next row's ``value_col`` as ``before`` and ``after``.

    Each is null if that row is missing or more than ``tolerance`` seconds away.
    """
    block_seconds = max(DAY, tolerance)
    block_bounds = [
        epoch_period_index(add_seconds(time_col, shift), block_seconds)
        for shift in (-tolerance, tolerance)
    ]
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col)

    def get_neighbour_value(offset: int) -> Column:
        gap_seconds = F.abs(
            F.unix_seconds(F.lead(time_col, offset).over(block_window))
            - F.unix_seconds(time_col)
        )
        return F.when(
            gap_seconds <= tolerance, F.lead(value_col, offset).over(block_window)
        )

    return (
        df.withColumn("_block", F.explode(F.sequence(*block_bounds)))
        .withColumns(
            {"before": get_neighbour_value(-1), "after": get_neighbour_value(1)}
        )
        .filter(F.col("_block") == epoch_period_index(time_col, block_seconds))
        .drop("_block")
    )


def rolling_sums(
    df: DataFrame, time_col: str, columns: Sequence[str], window_seconds: int
) -> DataFrame:
    """Sum integer columns over the ``window_seconds`` up to and including each row's time.

    A sliding frame would recompute the whole sum for every row. Instead, each row is added at its
    own time and subtracted one block later. A block's initial sum is then the total of the rows
    that expire during it, and only a running sum is needed from there.
    """
    deltas = df.select(time_col, *columns, F.explode(F.lit([1, -1])).alias("_sign"))
    is_expiry = F.col("_sign") < 0
    deltas = deltas.withColumn(
        "_time", add_seconds(time_col, F.when(is_expiry, window_seconds).otherwise(0))
    )
    deltas = deltas.withColumn("_block", epoch_period_index("_time", window_seconds))
    block_window = Window.partitionBy("_block").orderBy("_time", "_sign")
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)

    def compute_rolling_sum(name: str) -> Column:
        initial_sum = F.sum(F.when(is_expiry, F.col(name)).otherwise(0)).over(
            full_window
        )
        return initial_sum + F.sum(F.col("_sign") * F.col(name)).over(running_window)

    summed = deltas.withColumns({name: compute_rolling_sum(name) for name in columns})
    return summed.filter(~is_expiry).select(time_col, *columns)
