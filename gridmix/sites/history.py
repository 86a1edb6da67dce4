"""Change history of register records across extracts.

After deduplication a record has one version per extract, so each window partition is small.
"""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridmix.functions.numbers import total

_TRACKED_COLUMNS = ("development_status", "installed_capacity_mw")


def _version_window() -> WindowSpec:
    return Window.partitionBy("ref_id").orderBy("extract_date")


def build_record_versions(
    changes: DataFrame, register: DataFrame | None, base_date: date
) -> DataFrame:
    """Return distinct changes after ``base_date``, plus that date's register snapshot if given."""
    columns = ["ref_id", "extract_date", *_TRACKED_COLUMNS]
    versions = (
        changes.filter(F.col("extract_date") > base_date).select(*columns).distinct()
    )
    if register is None:
        return versions
    return versions.union(
        register.withColumn("extract_date", F.lit(base_date)).select(*columns)
    )


def build_status_periods(versions: DataFrame) -> DataFrame:
    """Collapse each record's versions into SCD Type 2 periods of unchanged status and capacity."""
    state = F.struct(*_TRACKED_COLUMNS)
    return (
        versions.withColumn(
            "opens", ~state.eqNullSafe(F.lag(state).over(_version_window()))
        )
        .filter("opens")
        .select(
            "ref_id",
            F.col("extract_date").alias("valid_from"),
            F.lead("extract_date").over(_version_window()).alias("valid_to"),
            *_TRACKED_COLUMNS,
        )
    )


def count_status_transitions(versions: DataFrame) -> DataFrame:
    """Aggregate record count and capacity by extract date and status transition."""
    transitions = versions.select(
        "extract_date",
        "installed_capacity_mw",
        F.lag("extract_date").over(_version_window()).isNotNull().alias("known_before"),
        F.lag("development_status").over(_version_window()).alias("from_status"),
        F.col("development_status").alias("to_status"),
    )
    return (
        transitions.filter(
            F.col("known_before") & ~F.col("from_status").eqNullSafe(F.col("to_status"))
        )
        .groupBy("extract_date", "from_status", "to_status")
        .agg(
            F.count("*").alias("record_count"),
            total("installed_capacity_mw").alias("moved_mw"),
        )
    )
