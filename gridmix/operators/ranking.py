"""Select the latest or top N rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order`` values (nulls sort lowest).

    This uses an aggregate, so each task shuffles one row per key however many versions exist.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *order)]
    latest_df = rows.groupBy(*keys).agg(
        F.max(F.struct(*order, *value_cols)).alias("_winner")
    )
    return latest_df.select(
        *[name if name in keys else f"_winner.{name}" for name in rows.columns]
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies a limit on ``row_number`` both before and after the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
