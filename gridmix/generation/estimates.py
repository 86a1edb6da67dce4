"""Approximate monthly statistics from mergeable sketches, for datasets too expensive to sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmix.functions.numbers import total
from gridmix.functions.times import parse_date, parse_feed_time
from gridmix.generation.fuels import with_fuel_names
from gridmix.operators.columns import with_non_null_columns

QUANTILES = {"p05_mw": 0.05, "p50_mw": 0.5, "p95_mw": 0.95}

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# HyperLogLog with 2 ** 14 registers gives distinct counts a standard error of 0.8%.
_DISTINCT_PRECISION = 14


def estimate_monthly_quantiles(readings: DataFrame, fuels: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of output per fuel and settlement month."""
    enriched_df = with_fuel_names(readings.dropna(subset="generation"), fuels)
    valid_df = with_non_null_columns(
        enriched_df, month_start=F.trunc(parse_date(F.col("settlement_date")), "month")
    )
    percentiles = F.percentile_approx(
        "generation", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return valid_df.groupBy("month_start", "fuel_name").agg(
        F.count("*").alias("reading_count"),
        *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def estimate_feed_coverage(readings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct start times and publications per settlement month.

    An additional row with period ``all`` covers all months.
    """
    publications_df = with_non_null_columns(
        readings.groupBy("settlement_date", "start_time", "publish_time").count(),
        day=parse_date(F.col("settlement_date")),
        started=parse_feed_time(F.col("start_time")),
        published=parse_feed_time(F.col("publish_time")),
    )
    distinct_keys = {
        "start_times": F.col("start_time"),
        "publications": F.concat("start_time", "publish_time"),
    }
    monthly_df = publications_df.groupBy(
        F.substring("settlement_date", 1, 7).alias("period")
    ).agg(
        F.sum("count").alias("row_count"),
        *[
            F.hll_sketch_agg(key, _DISTINCT_PRECISION).alias(name)
            for name, key in distinct_keys.items()
        ],
    )
    overall_df = monthly_df.agg(
        F.lit("all").alias("period"),
        total("row_count").alias("row_count"),
        *[F.hll_union_agg(name).alias(name) for name in distinct_keys],
    )
    estimates = {name: F.hll_sketch_estimate(name) for name in distinct_keys}
    return monthly_df.unionByName(overall_df).withColumns(estimates)
