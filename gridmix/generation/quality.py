"""Data quality checks for malformed, missing, misdated and revised readings in the stored feed."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions import times
from gridmix.functions.numbers import total
from gridmix.generation.current import pack_reading_versions
from gridmix.generation.shares import SNAPSHOT_KEYS
from gridmix.generation.slots import FuelSlots
from gridmix.operators.columns import with_non_null_columns
from gridmix.operators.copies import deduplicate_with_counts
from gridmix.operators.joins import join_summary
from gridmix.operators.runs import find_runs
from gridmix.operators.timeline import with_neighbours
from gridmix.sources.feed import READING_COLUMNS
from gridmix.sources.planning import format_feed_calls, split_by_utc_day

# Typical delay between a reading's start time and its publish time.
PUBLISH_DELAY_SECONDS = 5 * times.MINUTE


def profile_by_fuel_code(readings: DataFrame, fuels: DataFrame) -> DataFrame:
    """Count duplicates, nulls, negatives and invalid dates or times per fuel code, known or not."""
    generation = F.col("generation")
    has_valid_times = times.is_feed_time(F.col("start_time")) & times.is_feed_time(
        F.col("publish_time")
    )
    checks = {
        "null_generation_rows": generation.isNull(),
        "negative_rows": generation < 0,
        "bad_date_rows": times.parse_date(F.col("settlement_date")).isNull(),
        "bad_time_rows": ~has_valid_times,
    }
    counts = (
        deduplicate_with_counts(readings.select(*READING_COLUMNS), "copies")
        .groupBy("fuel_type")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            *[
                total(F.when(check, F.col("copies"))).alias(name)
                for name, check in checks.items()
            ],
        )
    )
    is_mapped = F.col("fuel_name").isNotNull().alias("mapped")
    return counts.join(fuels, "fuel_type", "left").select(
        "fuel_type", is_mapped, *counts.columns[1:]
    )


def find_invalid_snapshots(readings: DataFrame, fuels: DataFrame) -> DataFrame:
    """Find snapshots with missing or duplicate values for known fuels, and list those fuels."""
    slots = FuelSlots(fuels)
    counts = F.col("counts")

    def collect_codes(predicate: Callable[[Column], Column]) -> Column:
        codes = F.filter(slots.codes, lambda _, slot: predicate(counts[slot]))
        return F.sort_array(F.flatten(F.collect_list(codes)))

    # One output row can list every code, so the full list has to fit in a single row anyway.
    known_codes = fuels.agg(F.sort_array(F.collect_list("fuel_type"))).scalar()
    return (
        slots.pack(readings, SNAPSHOT_KEYS, all_keys=True, counts="count(generation)")
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            collect_codes(lambda count: count > 0).alias("present"),
            collect_codes(lambda count: count > 1).alias("repeated"),
        )
        .filter((F.size("present") < F.size(known_codes)) | (F.size("repeated") > 0))
        .select(
            *SNAPSHOT_KEYS,
            F.array_join(F.array_except(known_codes, "present"), ",").alias(
                "missing_fuels"
            ),
            F.array_join("repeated", ",").alias("repeated_fuels"),
        )
    )


def find_outages(
    readings: DataFrame, fuels: DataFrame, max_gap: int = times.HOUR
) -> DataFrame:
    """Find gaps longer than ``max_gap`` seconds between each fuel's consecutive start times."""
    slots = FuelSlots(fuels)
    counts = slots.pack(readings, ["start_time"], counts="count(generation)")
    counts = with_non_null_columns(
        counts, start_time=times.parse_feed_time(F.col("start_time"))
    )

    # An outage cannot fit inside a bucket of max_gap seconds, so keep only its min and max times.
    has_value = " FILTER (WHERE counts[{slot}] > 0)"
    buckets = slots.group(
        counts, times.epoch_period_index("start_time", max_gap).alias("block")
    ).agg(
        slots.each("min(start_time)" + has_value).alias("first_after"),
        slots.each("max(start_time)" + has_value).alias("last_seen"),
    )
    fuel_window = Window.partitionBy("fuel_type").orderBy("block")
    gap = F.unix_seconds("first_after") - F.unix_seconds("last_before")
    return (
        slots.unpack(buckets, "first_after", "last_seen")
        .withColumn("last_before", F.lag("last_seen").over(fuel_window))
        .select("fuel_type", "last_before", "first_after", gap.alias("gap_seconds"))
        .filter(F.col("gap_seconds") > max_gap)
    )


def is_outage_in_range(start: datetime, end: datetime) -> Column:
    """Check whether both ends of a gap from ``find_outages`` are within an inclusive range."""
    return (F.col("last_before") >= start) & (F.col("first_after") <= end)


def plan_backfill_requests(gaps: DataFrame) -> DataFrame:
    """Plan one feed request per UTC day, spanning all of that day's gaps from ``find_outages``."""
    ranges = gaps.select(
        "fuel_type",
        times.add_seconds("last_before", PUBLISH_DELAY_SECONDS + 1).alias("start"),
        times.add_seconds("first_after", PUBLISH_DELAY_SECONDS - 1).alias("end"),
    )
    by_day = split_by_utc_day(ranges).groupBy(
        times.utc_date("start").alias("publish_date")
    )
    merged = by_day.agg(
        F.count_distinct("fuel_type").alias("fuel_count"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    return format_feed_calls(merged)


def find_spikes(readings: DataFrame, threshold_mw: int) -> DataFrame:
    """Find readings more than ``threshold_mw`` above or below both neighbours within an hour."""
    series = readings.select("fuel_name", "start_time", "generation")
    neighbours = with_neighbours(
        series, "start_time", "generation", tolerance=times.HOUR, keys=["fuel_name"]
    )
    low = F.least("before", "after")
    high = F.greatest("before", "after")
    excess = F.col("generation") - F.greatest(low, F.least(high, "generation"))
    return (
        neighbours.dropna(subset=["before", "after"])
        .withColumn("excess_mw", excess)
        .filter(F.abs("excess_mw") > threshold_mw)
        .withColumnsRenamed(
            {"before": "generation_before", "after": "generation_after"}
        )
    )


def find_settlement_mismatches(readings: DataFrame) -> DataFrame:
    """Find start times recorded with the wrong settlement date or period."""
    group_keys = ["start_time", "settlement_date", "settlement_period"]
    counts = readings.groupBy(*group_keys).agg(F.count("*").alias("row_count"))
    date_matches = times.parse_date(F.col("settlement_date")).eqNullSafe(
        F.col("expected_date")
    )
    period_matches = F.col("settlement_period").eqNullSafe(F.col("expected_period"))
    return (
        with_non_null_columns(
            counts, start_time=times.parse_feed_time(F.col("start_time"))
        )
        .select(
            *group_keys,
            times.settlement_day("start_time").alias("expected_date"),
            times.settlement_period("start_time").alias("expected_period"),
            "row_count",
        )
        .filter(~(date_matches & period_matches))
    )


def find_revisions(readings: DataFrame, fuels: DataFrame) -> DataFrame:
    """Find revised readings, with their change count, first and last values, and revision delay."""
    slots = FuelSlots(fuels)
    versions = pack_reading_versions(readings, slots)
    revised = (
        slots.group(versions, "start_time")
        .agg(
            slots.each("min(generation[{slot}]) < max(generation[{slot}])").alias(
                "restated"
            )
        )
        .filter(F.array_contains("restated", True))
    )
    flagged = join_summary(versions, revised, revised.drop("restated").columns)
    history = slots.unpack(flagged, "generation", "restated")
    keys = ["start_time", "fuel_type"]
    runs = find_runs(
        history.filter("restated"), "publish_time", keys=keys, same=["generation"]
    )
    delay = F.unix_seconds(F.max("last_time")) - F.unix_seconds(F.min("first_time"))
    return runs.groupBy(*keys).agg(
        F.sum("time_count").alias("version_count"),
        (F.count("*") - 1).alias("change_count"),
        F.min_by("generation", "first_time").alias("first_generation"),
        F.max_by("generation", "first_time").alias("last_generation"),
        delay.alias("delay_seconds"),
    )
