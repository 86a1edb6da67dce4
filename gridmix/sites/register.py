"""Cleaning rules that filter the planning register to operational wind sites."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.functions.numbers import total
from gridmix.functions.text import name_key
from gridmix.operators.columns import require_columns
from gridmix.operators.joins import join_totals
from gridmix.sources.tables import REGISTER_COLUMNS, read_register
from gridmix.storage.workspace import checkpoint


def select_register_columns(register: DataFrame) -> DataFrame:
    """Select the required register columns, raising an error that lists any missing ones."""
    require_columns(register, REGISTER_COLUMNS, "the register")
    return register.select(*REGISTER_COLUMNS)


def is_operational() -> Column:
    """Return whether the status is exactly ``Operational``."""
    return F.col("development_status") == "Operational"


def is_wind_technology() -> Column:
    """Return whether the technology starts with ``Wind`` (case-sensitive)."""
    return F.col("technology_type").startswith("Wind")


def is_offshore() -> Column:
    """Whether the technology begins with exactly ``Wind Offshore``."""
    return F.col("technology_type").startswith("Wind Offshore")


def is_located() -> Column:
    """Return whether both grid coordinates are non-null."""
    return F.col("x_coordinate").isNotNull() & F.col("y_coordinate").isNotNull()


def is_dated() -> Column:
    """Return whether the operational date is non-null."""
    return F.col("date_operational").isNotNull()


def _cleaning_rules() -> dict[str, Column]:
    """Return the wind site predicates in evaluation order, keyed by rejection reason."""
    return {
        "not_operational": is_operational(),
        "not_wind": is_wind_technology(),
        "no_coordinates": is_located(),
        "no_date": is_dated(),
    }


def is_wind_site() -> Column:
    """Return whether a record passes every cleaning rule."""
    return reduce(operator.and_, _cleaning_rules().values())


def fill_missing_capacity(records: DataFrame) -> DataFrame:
    """Fill null capacity with 0 instead of dropping the site."""
    return records.withColumn(
        "installed_capacity_mw", F.zeroifnull("installed_capacity_mw")
    )


def filter_wind_sites(register: DataFrame) -> DataFrame:
    """Keep operational wind sites with coordinates and a date, filling null capacity with 0."""
    return fill_missing_capacity(register.filter(is_wind_site()))


def read_wind_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored register and filter it to wind sites."""
    return filter_wind_sites(select_register_columns(read_register(spark, data_dir)))


def compute_cleaning_funnel(register: DataFrame) -> DataFrame:
    """Return the record count and capacity dropped at each cleaning rule, and the totals kept."""
    rules = _cleaning_rules() | {
        "kept_zero_filled": F.col("installed_capacity_mw").isNotNull()
    }
    failures = [
        F.when(~rule.eqNullSafe(True), outcome) for outcome, rule in rules.items()
    ]

    def summarise_stage(stage: int, outcome: str) -> Column:
        matches_outcome = F.col("outcome") == outcome
        return F.struct(
            F.lit(stage).alias("stage"),
            F.lit(outcome).alias("outcome"),
            F.count_if(matches_outcome).alias("record_count"),
            total(F.when(matches_outcome, F.col("installed_capacity_mw"))).alias(
                "capacity_mw"
            ),
        )

    summaries = [
        summarise_stage(stage, outcome)
        for stage, outcome in enumerate([*rules, "kept"], start=1)
    ]
    return (
        register.withColumn("outcome", F.coalesce(*failures, F.lit("kept")))
        .agg(F.array(*summaries).alias("lines"))
        .select(F.inline("lines"))
    )


def find_duplicate_sites(sites: DataFrame) -> DataFrame:
    """Find sites with the same coordinates and normalised name, and their double-counted capacity."""
    dedup_keys = ["x_coordinate", "y_coordinate", "name_key"]
    keyed_sites = sites.withColumn("name_key", name_key("site_name")).dropna(
        subset="name_key"
    )
    duplicate_groups = (
        keyed_sites.groupBy(*dedup_keys)
        .agg(F.min("ref_id").alias("kept_ref_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    is_canonical = F.col("ref_id") == F.col("kept_ref_id")
    excess_mw = F.when(is_canonical, 0.0).otherwise(F.col("installed_capacity_mw"))
    return join_totals(
        keyed_sites, checkpoint(duplicate_groups), dedup_keys, "group_size"
    ).select(
        "ref_id",
        "name_key",
        "kept_ref_id",
        "group_size",
        excess_mw.alias("double_counted_mw"),
    )
