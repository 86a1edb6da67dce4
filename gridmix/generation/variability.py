"""Wind variability metrics: ramps, rolling shares, lulls and duration curves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmix.functions.times import DAY, HOUR, MINUTE, add_seconds, utc_date
from gridmix.generation.current import aggregate_supply_by_time
from gridmix.generation.daily import LOW_WIND_SHARE
from gridmix.generation.fuels import is_wind
from gridmix.operators.quantiles import with_quantile_inputs
from gridmix.operators.runs import find_runs
from gridmix.operators.timeline import as_of_join, rolling_sums
from gridmix.storage.workspace import checkpoint


def compute_wind_shares(readings: DataFrame) -> DataFrame:
    """Compute wind output and domestic share per start time with wind data and a positive total."""
    share = F.try_divide("wind_mw", "domestic_mw").alias("wind_share")
    is_valid = F.col("wind_mw").isNotNull() & (F.col("domestic_mw") > 0)
    return (
        aggregate_supply_by_time(readings)
        .filter(is_valid)
        .select("start_time", "wind_mw", share)
    )


def compute_wind_ramps(
    readings: DataFrame, lag: int = HOUR, tolerance: int = 30 * MINUTE
) -> DataFrame:
    """Compute the change from the latest wind reading ``lag`` to ``lag + tolerance`` earlier."""
    wind = checkpoint(readings.filter(is_wind()).select("start_time", "generation"))
    joined = as_of_join(
        wind,
        wind.toDF("earlier_time", "earlier_generation"),
        at=add_seconds("start_time", -lag),
        series_time="earlier_time",
        tolerance=tolerance,
    )
    ramp = F.col("generation") - F.col("earlier_generation")
    return joined.select(
        "start_time", "generation", "earlier_time", ramp.alias("ramp_mw")
    )


def compute_rolling_wind_share(
    readings: DataFrame, window_seconds: int = DAY
) -> DataFrame:
    """Compute wind's share of domestic generation over a trailing window at each wind reading."""
    supply = aggregate_supply_by_time(readings).dropna(subset="wind_mw")
    metrics = {
        "time_count": F.lit(1),
        "wind_sum": supply.wind_mw,
        "domestic_sum": supply.domestic_mw,
    }
    sums = rolling_sums(
        supply.withColumns(metrics), "start_time", list(metrics), window_seconds
    )
    return sums.withColumn("wind_share", F.try_divide("wind_sum", "domestic_sum"))


def find_wind_lulls(
    readings: DataFrame, threshold: float = LOW_WIND_SHARE, max_gap: int = 3 * HOUR
) -> DataFrame:
    """Find runs of wind share below ``threshold``. A gap over ``max_gap`` seconds ends a run."""
    flagged = compute_wind_shares(readings).withColumn(
        "low", F.col("wind_share") < threshold
    )
    runs = find_runs(
        flagged,
        "start_time",
        same=["low"],
        max_step=max_gap,
        measures={"wind_share": F.min},
    )
    return runs.filter("low").select(
        "first_time",
        "last_time",
        (F.unix_seconds("last_time") - F.unix_seconds("first_time")).alias(
            "duration_seconds"
        ),
        "time_count",
        F.col("wind_share").alias("min_share"),
    )


def compute_duration_curves(readings: DataFrame) -> DataFrame:
    """Compute the exact wind output and share met or exceeded 0-100% of the time, per UTC year."""
    year = F.year(utc_date("start_time")).alias("utc_year")
    wind_shares = checkpoint(
        compute_wind_shares(readings).select(year, "wind_mw", "wind_share")
    )
    probabilities = [(100 - percent) / 100 for percent in range(101)]
    inputs = {"for_mw": "wind_mw", "for_share": "wind_share"}
    probability_array = F.lit(probabilities)
    curves = (
        with_quantile_inputs(wind_shares, ["utc_year"], inputs, probabilities)
        .groupBy("utc_year")
        .agg(
            F.count("*").alias("time_count"),
            *[
                F.percentile(input_column, probability_array).alias(name)
                for input_column, name in inputs.items()
            ],
        )
    )
    points = F.posexplode(F.arrays_zip("wind_mw", "wind_share")).alias(
        "percent_of_time", "point"
    )
    return curves.select("utc_year", "time_count", points).select(
        "utc_year", "percent_of_time", "time_count", "point.*"
    )
