"""Gaps-and-islands detection for time series, without sorting a whole series in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridmix.functions.times import DAY, epoch_period_index


def find_runs(
    df: DataFrame,
    time_col: str,
    *,
    keys: Sequence[str] = (),
    same: Sequence[str] = (),
    max_step: int | None = None,
    measures: Mapping[str, Callable[[str], Column]] | None = None,
    block_seconds: int = DAY,
) -> DataFrame:
    """Group each key's time series into maximal runs of consecutive rows.

    The input must have one row per key and ``time_col``. Consecutive rows belong to one run if
    their ``same`` columns are equal and they are at most ``max_step`` seconds apart. The result
    has the keys, the ``same`` columns, ``first_time``, ``last_time``, ``time_count`` and each
    column of ``measures`` aggregated by its function. That function is reapplied to partial
    aggregates, so it must be one such as ``min``, ``max`` or ``sum``.

    Runs are first found within time blocks. Only the first and last run of each block can cross
    a block boundary, so only those two are merged across blocks.
    """
    agg_exprs = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("time_count").alias("time_count"),
        *[agg_func(name).alias(name) for name, agg_func in (measures or {}).items()],
    ]

    def compute_run_id(window: WindowSpec, continues_run: Column) -> Column:
        for name in same:
            continues_run &= F.col(name).eqNullSafe(F.lag(name).over(window))
        if max_step is not None:
            gap_seconds = F.unix_seconds("first_time") - F.unix_seconds(
                F.lag("last_time").over(window)
            )
            continues_run &= gap_seconds <= max_step
        is_run_start = ~F.coalesce(continues_run, F.lit(False))
        return F.count_if(is_run_start).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    single_row_runs = df.select(
        *keys,
        *same,
        *(measures or {}),
        F.col(time_col).alias("first_time"),
        F.col(time_col).alias("last_time"),
        F.lit(1).alias("time_count"),
        epoch_period_index(time_col, block_seconds).alias("_block"),
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("first_time")
    has_previous = F.lag("last_time").over(block_window).isNotNull()
    has_next = F.lead("last_time").over(block_window).isNotNull()
    partial_runs = (
        single_row_runs.withColumns(
            {
                "_run": compute_run_id(block_window, has_previous),
                "_inner": has_previous & has_next,
            }
        )
        .groupBy(*keys, "_block", "_run", *same)
        .agg(*agg_exprs, F.every("_inner").alias("_inner"))
        .withColumn("_lane", F.when(F.col("_inner"), F.col("_block")))
    )
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("first_time")
    is_new_block = F.lag("_block").over(merge_window) != F.col("_block")
    return (
        partial_runs.withColumn("_run", compute_run_id(merge_window, is_new_block))
        .groupBy(*keys, "_lane", "_run", *same)
        .agg(*agg_exprs)
        .drop("_lane", "_run")
    )
