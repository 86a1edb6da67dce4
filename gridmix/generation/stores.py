"""Day-partitioned tables that are updated incrementally from the generation feed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.functions.times import (
    format_feed_time,
    is_feed_time,
    parse_date,
    require_aware_datetime,
    utc_date,
    utc_hour,
)
from gridmix.generation.current import current_readings
from gridmix.generation.daily import daily_stats
from gridmix.generation.fuels import domestic_only, with_fuel_names
from gridmix.generation.shares import Snapshots, settlement_date_in
from gridmix.operators.columns import with_non_null_columns
from gridmix.sources.tables import SCHEMAS
from gridmix.storage.files import file_fingerprint, fingerprint, list_files
from gridmix.storage.table import Table, slice_by_day, day_slice

_READING_KEYS = ("start_time", "fuel_type")
_VALUE_COLUMNS = ("publish_time", "generation")


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    """Return the latest version of each reading, reusing the shuffle to cluster rows for writing.

    Partitioning by hour cannot create hot keys: an hour has at most 3,600 start times, each with at
    most one stored and one new version per fuel. Partitioning by day would cause more skew.
    """
    hour = utc_hour("start_time")
    # Shuffle data compresses better when the columns shared by a snapshot's rows are adjacent.
    shared_columns = ("start_time", "publish_time", "changed_in", "inserted_in")
    versions = rows.select(*shared_columns, "generation", "fuel_type").repartition(hour)
    # Break ties in favour of the version stored first, so merging a duplicate is a no-op.
    latest = F.max(F.struct(*_VALUE_COLUMNS, -F.col("changed_in"), "changed_in"))
    deduplicated = versions.groupBy(hour.alias("hour"), *_READING_KEYS).agg(
        *[latest[name].alias(name) for name in (*_VALUE_COLUMNS, "changed_in")],
        F.min("inserted_in").alias("inserted_in"),
    )
    return deduplicated.sortWithinPartitions("hour").drop("hour")


class CurrentReadingStore:
    """Stores each reading's latest value and the table versions of its insert and last update."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(
            spark, folder, slice_by=slice_by_day(utc_date("start_time")), arranged=True
        )

    def merge(self, readings: DataFrame, fuels: DataFrame, label: str = "") -> None:
        """Upsert new and revised readings. They may arrive in any order without data loss."""
        version = F.lit(self.table.version + 1)
        # The initial load is written as is. Later batches are clustered during the merge.
        updates = current_readings(
            readings, fuels, arranged=not self.table.exists()
        ).select(
            *_READING_KEYS,
            *_VALUE_COLUMNS,
            version.alias("changed_in"),
            version.alias("inserted_in"),
        )
        self.table.merge(updates, _get_latest_versions, label)

    def read(self) -> DataFrame:
        """Return the readings, with the last merge's effect on each row in ``merge_action``."""
        version = self.table.version
        action = (
            F.when(F.col("inserted_in") == version, "inserted")
            .when(F.col("changed_in") == version, "updated")
            .otherwise("kept")
        )
        return self.table.read().select(
            *_READING_KEYS, *_VALUE_COLUMNS, action.alias("merge_action")
        )


def _published_before(cutover: datetime) -> Column:
    publish_time = F.col("publish_time")
    cutover_time = F.lit(require_aware_datetime(cutover, "cutover"))
    return (publish_time < format_feed_time(cutover_time)) & is_feed_time(publish_time)


def _get_distinct_days(readings: DataFrame, fuels: DataFrame, *keys: str) -> DataFrame:
    """Return each distinct ``keys`` and valid settlement ``day`` among the domestic readings."""
    dates = with_fuel_names(readings, domestic_only(fuels)).select(
        *keys, "settlement_date"
    )
    days = with_non_null_columns(
        dates.distinct(), day=parse_date(F.col("settlement_date"))
    )
    return days.select(*keys, "day")


class DailyStatsStore:
    """Stores daily fuel statistics, tagging each row with the batch that produced it.

    Exact medians cannot be merged, so a day that receives a new reading is recomputed in full.
    ``sources`` is a manifest of the ingested files and the days that each one contains.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.table = Table(spark, folder, slice_by=slice_by_day("settlement_date"))
        self.sources = Table(spark, f"{folder}/sources")

    def refresh(
        self, batch_id: str, batch: DataFrame, readings: DataFrame, fuels: DataFrame
    ) -> None:
        """Recompute the days affected by a batch. Reapplying a batch is a no-op.

        ``batch`` holds the new readings, and ``readings`` is the full history, including the batch.
        """
        self._redo(batch_id, _get_distinct_days(batch, fuels), readings, fuels)

    def follow(
        self, path: str, fuels: DataFrame, cutover: datetime | None = None
    ) -> None:
        """Recompute the days affected by added, modified or deleted input files under ``path``.

        With a ``cutover``, an empty store first loads only the readings published before it.
        """
        source = self._spark.read.schema(SCHEMAS["fuel_readings"]).parquet(path)
        readings = source.select("*", file_fingerprint())
        files = list_files(self._spark, path)
        source_fingerprint = fingerprint(files)
        if self.sources.is_at(source_fingerprint) and self.table.is_at(
            f"files-{self.sources.version}"
        ):
            return
        self._record(files, source_fingerprint, readings, fuels)

        initial_batch_id = f"before-cutover-of-{source_fingerprint}"
        pre_cutover = F.lit(False) if cutover is None else _published_before(cutover)
        if cutover is not None and not self.table.exists():
            self.refresh(
                initial_batch_id,
                source.filter(pre_cutover),
                source.filter(pre_cutover),
                fuels,
            )
        if self.table.is_at(initial_batch_id):
            affected_days = _get_distinct_days(source.filter(~pre_cutover), fuels)
        else:
            affected_days = self.sources.read().filter("pending")
        self._redo(f"files-{self.sources.version}", affected_days, source, fuels)

    def _record(
        self, files: DataFrame, label: str, readings: DataFrame, fuels: DataFrame
    ) -> None:
        """Update the file manifest, marking affected days ``pending`` until they are recomputed."""
        manifest = files.limit(0).selectExpr(
            "file", "date(NULL) AS day", "true AS pending"
        )
        if self.sources.exists():
            is_applied = self.table.is_at(f"files-{self.sources.version}")
            manifest = self.sources.read().filter(
                F.col("file").isNotNull() | F.lit(not is_applied)
            )
            manifest = manifest.withColumn(
                "pending", F.col("pending") & F.lit(not is_applied)
            )
        removed = manifest.join(files, "file", "anti").select(
            "day", F.lit(True).alias("pending")
        )
        new_files = files.join(manifest, "file", "anti")
        # Safe to collect: Spark already holds the full file listing. These paths prune the scan.
        paths = [row.file.file_path for row in new_files.collect()]
        days = _get_distinct_days(
            readings.filter(F.col("file.file_path").isin(paths)), fuels, "file"
        )
        added = new_files.join(days, "file", "left").withColumn("pending", F.lit(True))
        active = manifest.join(files, "file", "semi").unionByName(added)
        self.sources.overwrite(
            active.unionByName(removed, allowMissingColumns=True), label
        )

    def _redo(
        self, batch_id: str, days: DataFrame, readings: DataFrame, fuels: DataFrame
    ) -> None:
        if batch_id in self.table.labels:
            return
        affected_days = days.agg(F.collect_set("day")).first()[0]
        stats = daily_stats(
            Snapshots(readings.filter(settlement_date_in(affected_days)), fuels)
        )
        partitions = [day_slice(day) for day in affected_days]
        self.table.replace(
            partitions, stats.withColumn("delivery", F.lit(batch_id)), batch_id
        )

    def read(self) -> DataFrame:
        """Return the statistics, with ``refreshed`` set for days recomputed by the last batch."""
        is_refreshed = F.col("delivery") == self.table.labels[-1]
        return self.table.read().withColumn("refreshed", is_refreshed).drop("delivery")
