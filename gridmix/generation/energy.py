"""Energy and output by fuel, per half hour, hour, day and month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions.numbers import positive_part, has_multiple_values
from gridmix.functions.times import utc_date, utc_month
from gridmix.generation.fuels import domestic_only, is_interconnector, is_wind
from gridmix.operators.ranking import top_n_per_key

# Maps fuel names to their columns in the hourly pivot.
MATRIX_COLUMNS = {
    "Wind": "wind_mw",
    "CCGT": "ccgt_mw",
    "Nuclear": "nuclear_mw",
    "Biomass": "biomass_mw",
    "Hydro": "hydro_mw",
    "Pumped Storage": "pumped_storage_mw",
    "Coal": "coal_mw",
    "OCGT": "ocgt_mw",
    "Oil": "oil_mw",
    "Other": "other_mw",
}


def compute_period_energy(period_df: DataFrame) -> DataFrame:
    """Return mean output and energy per fuel and half-hour settlement period."""
    return period_df.select(
        "settlement_date",
        "settlement_period",
        "fuel_name",
        "reading_count",
        F.col("level").alias("mean_mw"),
        (F.col("level") / 2).alias("energy_mwh"),
    )


def pivot_hourly_output(hourly_df: DataFrame) -> DataFrame:
    """Pivot hourly output to one column per fuel, plus net imports and total supply."""
    mean_mw = F.col("level")
    return hourly_df.groupBy("hour_start").agg(
        *[
            F.sum(F.when(F.col("fuel_name") == fuel_name, mean_mw)).alias(column)
            for fuel_name, column in MATRIX_COLUMNS.items()
        ],
        F.sum(F.when(is_interconnector(), mean_mw)).alias("interconnector_mw"),
        F.sum(mean_mw).alias("supply_mw"),
    )


def compute_monthly_mix(hourly_df: DataFrame) -> DataFrame:
    """Roll up monthly domestic energy by fuel, fuel group and overall, with each row's share."""
    keys = ["month_start", "fuel_group", "fuel_name"]
    rollup_level = (
        F.when(F.grouping("fuel_group") == 1, "month")
        .when(F.grouping("fuel_name") == 1, "group")
        .otherwise("fuel")
    )
    month_total = F.max(F.when(F.col("detail") == "month", F.col("energy_mwh")))
    share = F.try_divide(
        "energy_mwh", month_total.over(Window.partitionBy("month_start"))
    )
    return (
        domestic_only(hourly_df)
        .withColumn("month_start", utc_month("hour_start"))
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(rollup_level.alias("detail"), F.sum("level").alias("energy_mwh"))
        .select(
            "month_start",
            "detail",
            *keys[1:],
            "energy_mwh",
            share.alias("share_of_month"),
        )
    )


def compute_interconnector_flows(hourly_df: DataFrame) -> DataFrame:
    """Compute daily imports and exports per interconnector, with the day's mean wind output."""
    mean_mw = F.col("level")
    daily_df = hourly_df.groupBy(
        utc_date("hour_start").alias("flow_date"), "fuel_group", "fuel_name"
    ).agg(
        F.count("*").alias("hour_count"),
        F.sum(positive_part(mean_mw)).alias("import_mwh"),
        F.sum(positive_part(-mean_mw)).alias("export_mwh"),
        F.avg(F.when(is_wind(), mean_mw)).alias("mean_wind_mw"),
    )
    daily_wind_mw = F.max("mean_wind_mw").over(Window.partitionBy("flow_date"))
    return (
        daily_df.withColumn("mean_wind_mw", daily_wind_mw)
        .filter(is_interconnector())
        .drop("fuel_group")
    )


def rank_daily_peaks(current_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` daily peaks per fuel, breaking ties by earliest start time."""
    tiebreaker = -F.unix_seconds("start_time")
    peaks_df = (
        current_df.groupBy("fuel_name", utc_date("start_time"))
        .agg(F.max(F.struct("generation", tiebreaker, "start_time")).alias("peak"))
        .select("fuel_name", "peak.start_time", "peak.generation")
    )
    order_by = [F.desc("generation"), F.asc("start_time")]
    ranked_df = top_n_per_key(peaks_df, ["fuel_name"], order_by, top_n, "record_rank")
    return ranked_df.select("fuel_name", "record_rank", "start_time", "generation")


def compute_wind_displacement(hourly_df: DataFrame) -> DataFrame:
    """Regress each other fuel's hourly output on wind, returning monthly slope and correlation."""
    wind_mw = F.max(F.when(is_wind(), F.col("level"))).over(
        Window.partitionBy("hour_start")
    )
    pairs_df = hourly_df.withColumn("wind", wind_mw).filter(
        ~is_wind() & F.col("wind").isNotNull()
    )
    covariance = F.covar_pop("level", "wind")
    slope = F.when(
        has_multiple_values("level"), F.try_divide(covariance, F.var_pop("wind"))
    ).otherwise(0.0)
    correlation = F.try_divide(covariance, F.stddev_pop("level") * F.stddev_pop("wind"))
    return pairs_df.groupBy(
        utc_month("hour_start").alias("month_start"), "fuel_name"
    ).agg(
        F.count("*").alias("hour_count"),
        F.when(has_multiple_values("wind"), slope).alias("mw_per_wind_mw"),
        F.when(
            has_multiple_values("wind") & has_multiple_values("level"), correlation
        ).alias("correlation"),
    )
