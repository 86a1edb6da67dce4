"""The full pipeline as a three-layer (medallion) data lake in which every stage is resumable.

* ``bronze`` holds the raw downloads, in the batches in which they were ingested.
* ``silver`` holds their typed readings and records, and ``quarantine`` the rejected downloads
  with the rejection reason. Each batch is decoded once.
* ``gold`` holds the daily statistics, the capacity curve and the wind view. Statistics are
  recomputed only for the days of new and superseded responses. The other two have one row per
  day, and are rebuilt when one of their inputs has changed.
"""

from collections.abc import Callable, Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.functions.times import date_or_today, parse_date, parse_feed_time
from gridmix.generation.daily import daily_stats
from gridmix.generation.shares import Snapshots
from gridmix.operators.joins import broadcast_if_small, filter_new_rows
from gridmix.operators.parallel import run_in_parallel
from gridmix.operators.ranking import latest
from gridmix.plans.wind_capacity import wind_view
from gridmix.sites.capacity import compute_installed_capacity
from gridmix.sites.register import filter_wind_sites
from gridmix.sources import feed, workbooks
from gridmix.sources.tables import ensure_min_partitions
from gridmix.sources.verdicts import filter_accepted
from gridmix.storage.files import fingerprint
from gridmix.storage.table import Table, slice_by_date_string, slice_by_day
from gridmix.storage.workspace import cached, checkpoint

_PUBLISH_RANGE_COLUMNS = ("publish_from", "publish_to")


class Lake:
    """The bronze, silver, gold and quarantine tables under one root folder."""

    def __init__(self, spark: SparkSession, folder: str):
        def open_table(name: str, slice_by: Column | None = None) -> Table:
            return Table(spark, f"{folder}/{name}", slice_by)

        self.responses = open_table("bronze/feed_responses")
        self.workbooks = open_table("bronze/register_workbooks")
        self.readings = open_table(
            "silver/readings", slice_by_date_string("settlement_date")
        )
        self.response_days = open_table("silver/response_days")
        self.records = open_table("silver/register_records")
        self.refused_responses = open_table("quarantine/feed_responses")
        self.refused_workbooks = open_table("quarantine/register_workbooks")
        self.daily_stats = open_table(
            "gold/daily_fuel_stats", slice_by_day("settlement_date")
        )
        self.capacity_curve = open_table("gold/capacity_curve")
        self.wind_view = open_table("gold/wind_vs_capacity")

    def refresh(
        self,
        responses: DataFrame,
        workbook_files: DataFrame,
        fuels: DataFrame,
        as_of: date | None = None,
    ) -> None:
        """Ingest new downloads and run every stage that is out of date."""
        run_in_parallel(
            responses.sparkSession,
            lambda: self._refresh_generation(responses, fuels),
            lambda: self._refresh_capacity(workbook_files, date_or_today(as_of)),
        )
        _rebuild_if_stale(
            self.wind_view,
            f"{self.daily_stats.labels[-1]}+{self.capacity_curve.labels[-1]}",
            lambda: wind_view(self.daily_stats.read(), self.capacity_curve.read()),
        )

    def _refresh_generation(self, responses: DataFrame, fuels: DataFrame) -> None:
        for batch in _iter_pending_batches(self.responses, responses, "response_id"):
            if not self.readings.is_at(batch):
                raw_responses = ensure_min_partitions(self.responses.read(label=batch))
                with cached(feed.decode_feed(raw_responses)) as decoded:
                    self.refused_responses.append(
                        feed.refused_responses(decoded), batch
                    )
                    self.response_days.append(_get_response_days(decoded), batch)
                    self.readings.append(
                        _with_typed_columns(feed.select_feed_readings(decoded)), batch
                    )
            self._refresh_statistics(batch, fuels)

    def _refresh_statistics(self, batch: str, fuels: DataFrame) -> None:
        fuels_suffix = f"-fuels-{fingerprint(fuels)}"
        if self.daily_stats.is_at(batch + fuels_suffix):
            return
        accepted_responses = self.response_days.read()
        if self.daily_stats.exists() and self.daily_stats.labels[-1].endswith(
            fuels_suffix
        ):
            publish_ranges = (
                self.response_days.read(label=batch)
                .select(*_PUBLISH_RANGE_COLUMNS)
                .distinct()
            )
            affected_days = accepted_responses.join(
                publish_ranges, list(_PUBLISH_RANGE_COLUMNS), "semi"
            ).select(F.explode("days").alias("day"))
            affected_partitions = affected_days.agg(
                F.collect_set(slice_by_day("day"))
            ).first()[0]
            readings = _drop_superseded_readings(
                self.readings.read(affected_partitions), accepted_responses
            )
            stats = daily_stats(Snapshots(readings, fuels))
            self.daily_stats.replace(affected_partitions, stats, batch + fuels_suffix)
        else:
            readings = _drop_superseded_readings(
                self.readings.read(), accepted_responses
            )
            self.daily_stats.overwrite(
                daily_stats(Snapshots(readings, fuels)), batch + fuels_suffix
            )

    def _refresh_capacity(self, workbook_files: DataFrame, as_of: date) -> None:
        for batch in _iter_pending_batches(
            self.workbooks, workbook_files, "workbook_id"
        ):
            if not self.records.is_at(batch):
                raw_workbooks = ensure_min_partitions(self.workbooks.read(label=batch))
                with cached(workbooks.decode_workbooks(raw_workbooks)) as decoded:
                    rejected = broadcast_if_small(workbooks.refused_workbooks(decoded))
                    bodies = self.workbooks.read(label=batch).select(
                        "workbook_id", "body"
                    )
                    self.refused_workbooks.append(
                        rejected.join(bodies, "workbook_id"), batch
                    )
                    self.records.append(workbooks.register_records(decoded), batch)

        def build_capacity_curve() -> DataFrame:
            register = workbooks.filter_latest_extract(
                self.records.read(), self.workbooks.read()
            )
            return compute_installed_capacity(filter_wind_sites(register), as_of)

        _rebuild_if_stale(
            self.capacity_curve,
            f"{self.records.labels[-1]}-as-of-{as_of}",
            build_capacity_curve,
        )


def _iter_pending_batches(
    bronze_table: Table, downloads: DataFrame, key: str
) -> Iterator[str]:
    """Yield the last batch's label, then append any new downloads as a batch and yield its label.

    The last batch is included because an interrupted run may have left it partly processed.
    """
    if bronze_table.exists():
        yield bronze_table.labels[-1]
        downloads = filter_new_rows(downloads, bronze_table.read(), key)
        if downloads.isEmpty():
            return
    bronze_table.append(downloads, f"batch-{bronze_table.version + 1}")
    yield bronze_table.labels[-1]


def _get_response_days(decoded: DataFrame) -> DataFrame:
    """Return each accepted response with the settlement ``days`` that its readings cover."""
    days = F.array_compact(F.transform(F.collect_set("settlement_date"), parse_date))
    return (
        filter_accepted(decoded)
        .groupBy("response_id", *_PUBLISH_RANGE_COLUMNS, "fetched_at")
        .agg(days.alias("days"))
    )


def _drop_superseded_readings(
    readings: DataFrame, accepted_responses: DataFrame
) -> DataFrame:
    """Keep only the readings from the latest accepted response for each publish range."""
    latest_responses = latest(
        accepted_responses.drop("days"),
        _PUBLISH_RANGE_COLUMNS,
        ["fetched_at", "response_id"],
    )
    superseded_ids = checkpoint(
        accepted_responses.select("response_id").join(
            latest_responses, "response_id", "anti"
        )
    )
    return readings.join(broadcast_if_small(superseded_ids), "response_id", "anti")


def _rebuild_if_stale(
    gold_table: Table, inputs_label: str, build: Callable[[], DataFrame]
) -> None:
    if not gold_table.is_at(inputs_label):
        gold_table.overwrite(build(), inputs_label)


def _with_typed_columns(readings: DataFrame) -> DataFrame:
    # Keep the string columns too, because snapshots are keyed by their raw time strings.
    return readings.withColumns(
        {
            "published_at": parse_feed_time(F.col("publish_time")),
            "started_at": parse_feed_time(F.col("start_time")),
            "settlement_day": parse_date(F.col("settlement_date")),
        }
    )
