"""Streaming views of the generation feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.functions.times import parse_feed_time, utc_date
from gridmix.generation.daily import LOW_WIND_SHARE, is_low, aggregate_daily_peaks
from gridmix.generation.fuels import domestic_only, with_fuel_names
from gridmix.generation.shares import (
    SNAPSHOT_KEYS,
    combine_snapshot_totals,
    compute_snapshot_totals,
)
from gridmix.operators.columns import with_non_null_columns
from gridmix.operators.ranking import latest
from gridmix.sources import feed
from gridmix.storage.table import slice_by_date_string, slice_by_day
from gridmix.storage.workspace import cached
from gridmix.streaming.base import StreamingView


class DistinctReadings(StreamingView):
    """Extracts deduplicated readings from feed responses and records the rejected responses."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.readings = self._table("readings", slice_by_date_string("settlement_date"))
        self.refused = self._table("refused_responses")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        with cached(feed.decode_feed(batch_df)) as decoded:
            self.refused.append(feed.refused_responses(decoded), label)
            readings = feed.select_feed_readings(decoded).select(*feed.READING_COLUMNS)
            self.readings.append_new(readings.distinct(), label=label)

    def read(self) -> DataFrame:
        return self.readings.read()


class SnapshotShares(StreamingView):
    """Aggregates readings into generation totals and wind share per snapshot."""

    def __init__(self, spark: SparkSession, folder: str, fuels: DataFrame):
        super().__init__(spark, folder)
        self.fuels = fuels
        self.snapshots = self._table(
            "snapshots", slice_by_date_string("settlement_date")
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        totals = compute_snapshot_totals(with_fuel_names(batch_df, self.fuels))
        self.snapshots.merge(totals, combine_snapshot_totals, label)

    def read(self) -> DataFrame:
        return self.snapshots.read().select(
            *SNAPSHOT_KEYS,
            "reading_count",
            "total_generation",
            "domestic_generation",
            "wind_generation",
            F.try_divide("wind_generation", "domestic_generation").alias("wind_share"),
        )


class LowWindFlags(StreamingView):
    """Computes each day's peak wind share from readings and flags low-wind days.

    Each affected day is recomputed from its snapshot totals, which corrects any share that was
    overstated while its snapshot was incomplete.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fuels: DataFrame,
        threshold: float = LOW_WIND_SHARE,
    ):
        super().__init__(spark, folder)
        self.threshold = threshold
        self.shares = SnapshotShares(spark, folder, domestic_only(fuels))
        self.days = self._table("days", slice_by_day("settlement_date"))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.shares.apply(batch_df, label)
        affected_days = self.shares.snapshots.slices_from(label)
        peaks = aggregate_daily_peaks(self.shares.snapshots.read(affected_days)).drop(
            "max_generation"
        )
        self.days.replace(
            affected_days, peaks.withColumn("is_low", is_low(self.threshold)), label
        )

    def read(self) -> DataFrame:
        return self.days.read()


class RollingGeneration(StreamingView):
    """Aggregates readings per fuel over one-hour windows that slide every 30 minutes.

    There are only two windows per hour and fuel, so Spark's state store can hold them all.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, fuels: DataFrame):
        super().__init__(spark, folder)
        self.fuels = fuels
        self.windows = self._table("windows", slice_by_day(utc_date("window_start")))

    def prepare(self, stream: DataFrame) -> DataFrame:
        enriched_df = with_fuel_names(stream.dropna(subset="generation"), self.fuels)
        parsed_df = with_non_null_columns(
            enriched_df, start_time=parse_feed_time(F.col("start_time"))
        )
        window = F.window("start_time", "60 minutes", "30 minutes")
        stats_df = parsed_df.groupBy(window, "fuel_name").agg(
            F.count("*").alias("reading_count"),
            F.min("generation").alias("min_generation"),
            F.avg("generation").alias("mean_generation"),
            F.max("generation").alias("max_generation"),
        )
        bounds = [
            F.col(f"window.{bound}").alias(f"window_{bound}")
            for bound in ("start", "end")
        ]
        return stats_df.select(*bounds, *stats_df.columns[1:])

    def apply(self, batch_df: DataFrame, label: str) -> None:
        deduplicate = partial(
            latest, keys=["window_start", "fuel_name"], order=["reading_count"]
        )
        self.windows.merge(batch_df, deduplicate, label)

    def read(self) -> DataFrame:
        return self.windows.read()
