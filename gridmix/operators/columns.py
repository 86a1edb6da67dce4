"""Helpers for adding and validating columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that downstream filters do not re-evaluate them.

    After ``withColumns``, predicate pushdown inlines the column's expression into the filter, so
    text would be parsed again for every condition. A single-row generator blocks the pushdown.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    computed_struct = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return rows.select(*passthrough_cols, F.inline(F.array(computed_struct)))


def with_non_null_columns(rows: DataFrame, **parsed: Column) -> DataFrame:
    """Add or replace parsed columns and drop rows where any of them is null."""
    return computed_once(rows, **parsed).dropna(subset=list(parsed))


def require_columns(
    rows: DataFrame, required_cols: Iterable[str], dataset_name: str
) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``rows``."""
    actual_cols = set(rows.columns)
    missing = [name for name in required_cols if name not in actual_cols]
    if missing:
        raise ValueError(f"{dataset_name} lacks the column(s) {', '.join(missing)}")
