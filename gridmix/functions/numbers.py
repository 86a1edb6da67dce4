"""Numeric column expressions shared across analyses."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def positive_part(value: Column) -> Column:
    """Return the value if it is positive, otherwise 0."""
    return F.when(value > 0, value).otherwise(0.0)


def has_multiple_values(value: Column | str) -> Column:
    """Check for multiple distinct values in a group, avoiding the rounding error of a variance."""
    return F.min(value) < F.max(value)


def angle_between(bearing_a: Column, bearing_b: Column) -> Column:
    """Return the smaller angle between two compass bearings, from 0 to 180 degrees."""
    diff = F.abs(bearing_a - bearing_b) % 360
    return F.least(diff, 360 - diff)
