"""Installed wind capacity over time, by location and by operator."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions.numbers import total
from gridmix.functions.text import name_key
from gridmix.functions.times import date_or_today
from gridmix.operators.joins import join_summary
from gridmix.operators.ranking import top_n_per_key
from gridmix.sites.register import is_offshore

CUMULATIVE_CAPACITY = "cumulative_installed_capacity_mw"


def compute_daily_additions(sites: DataFrame) -> DataFrame:
    """Sum newly operational capacity per ``calendar_date``, omitting dates with no new sites."""
    return sites.groupBy(F.col("date_operational").alias("calendar_date")).agg(
        total("installed_capacity_mw").alias("added_mw")
    )


def compute_installed_capacity(
    sites: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute cumulative installed capacity per day.

    The result runs from the earliest operational date to ``as_of``, by default today.
    """
    end_date = F.lit(date_or_today(as_of))
    # The unpartitioned window holds one row per day, regardless of the number of sites.
    date_window = Window.orderBy("calendar_date")
    running_total = F.sum("added_mw").over(
        date_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    valid_to = F.coalesce(
        F.date_sub(F.lead("calendar_date").over(date_window), 1), end_date
    )
    date_range = F.sequence("calendar_date", valid_to)
    return (
        compute_daily_additions(sites.filter(F.col("date_operational") <= end_date))
        .select(running_total.alias(CUMULATIVE_CAPACITY), date_range.alias("days"))
        .select(F.explode("days").alias("calendar_date"), CUMULATIVE_CAPACITY)
    )


def compute_regional_curves(sites: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute month-end capacity per region and technology.

    Each group's series runs from its earliest operational month to the month of ``as_of``.
    """
    end_date = F.lit(date_or_today(as_of))
    group_keys = ["region", "technology_type"]
    month_window = Window.partitionBy(*group_keys).orderBy("month")
    running_window = month_window.rowsBetween(Window.unboundedPreceding, 0)
    next_change = F.coalesce(
        F.lead("month").over(month_window), F.last_day(end_date) + 1
    )
    return (
        sites.filter(F.col("date_operational") <= end_date)
        .groupBy(*group_keys, F.trunc("date_operational", "month").alias("month"))
        .agg(
            F.count("*").alias("sites"),
            total("installed_capacity_mw").alias("added_mw"),
        )
        .withColumns(
            {
                "site_count": F.sum("sites").over(running_window),
                CUMULATIVE_CAPACITY: F.sum("added_mw").over(running_window),
                "months_held": F.months_between(next_change, "month").cast("int"),
            }
        )
        .withColumn("later", F.explode(F.sequence(F.lit(0), F.col("months_held") - 1)))
        .select(
            *group_keys,
            F.last_day(F.add_months("month", "later")).alias("month_end"),
            F.when(F.col("later") == 0, F.col("added_mw"))
            .otherwise(0.0)
            .alias("added_mw"),
            "site_count",
            CUMULATIVE_CAPACITY,
        )
    )


def rollup_by_location(sites: DataFrame) -> DataFrame:
    """Roll up sites, turbines and capacity by county, region and country, plus an ``all`` total."""
    location_keys = ["country", "region", "county"]
    capacity = F.col("installed_capacity_mw")
    measures = {
        "site_count": F.lit(1),
        "turbine_count": F.col("number_of_turbines"),
        "capacity_mw": capacity,
        "offshore_mw": F.when(is_offshore(), capacity),
    }
    agg_exprs = [total(name).alias(name) for name in measures]
    county_totals = sites.withColumns(measures).groupBy(*location_keys).agg(*agg_exprs)
    rollup_level = (
        F.when(F.grouping("county") == 0, "county")
        .when(F.grouping("region") == 0, "region")
        .otherwise("country")
    )
    grouped = county_totals.groupingSets(
        [location_keys, location_keys[:2], location_keys[:1]], *location_keys
    )
    # Compute the grand total separately, because a rollup of empty input would not produce one.
    grand_total = county_totals.agg(F.lit("all").alias("detail"), *agg_exprs)
    rollup = grouped.agg(rollup_level.alias("detail"), *agg_exprs).unionByName(
        grand_total, allowMissingColumns=True
    )
    return rollup.select("detail", *location_keys, *measures)


def rank_operators_by_capacity(sites: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each country's ``top_n`` operators by capacity, with their share of its total.

    Operator names are matched ignoring case and surrounding whitespace.
    """
    operator_totals = sites.groupBy(
        "country", name_key("operator").alias("operator_key")
    ).agg(
        F.count("*").alias("site_count"),
        total("installed_capacity_mw").alias("capacity_mw"),
    )
    country_totals = sites.groupBy("country").agg(
        total("installed_capacity_mw").alias("country_mw")
    )
    # Round so that floating-point summation order cannot break a tie.
    sort_order = [F.round("capacity_mw", 3).desc(), F.asc("operator_key")]
    named_operators = operator_totals.dropna(subset="operator_key")
    ranked = top_n_per_key(
        named_operators, ["country"], sort_order, top_n, "operator_rank"
    )
    return join_summary(ranked, country_totals, ["country"]).select(
        "country",
        "operator_rank",
        "operator_key",
        "site_count",
        "capacity_mw",
        F.try_divide("capacity_mw", "country_mw").alias("country_share"),
    )
