"""Register tables updated incrementally from extracts, which may arrive out of order.

Each extract changes a few records scattered across the register, so writes are append-only.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmix.operators.ranking import latest
from gridmix.sites.history import build_record_versions, build_status_periods
from gridmix.sites.register import select_register_columns
from gridmix.sources.tables import REGISTER_COLUMNS
from gridmix.storage.table import KeyedTable

# Base register records have a null extract date and are treated as older than any change.
get_latest_records = partial(latest, keys=["ref_id"], order=["extract_date"])


class RegisterStore:
    """A store that exposes the latest version of each register record."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, "ref_id", get_latest_records)

    def start_from(self, register: DataFrame) -> None:
        """Initialise the table from the base register if it does not exist yet."""
        if not self.table.exists():
            null_date = F.lit(None).cast("date")
            self.table.append(
                select_register_columns(register).withColumn("extract_date", null_date)
            )

    def merge(self, changes: DataFrame) -> None:
        """Upsert the changes, replacing each whole record unless a newer version is stored."""
        self.table.append(
            get_latest_records(changes.select(*REGISTER_COLUMNS, "extract_date"))
        )

    def read(self) -> DataFrame:
        """Return the current records, each with the date of its source extract."""
        return self.table.current()


def _get_latest_revision(periods: DataFrame) -> DataFrame:
    rank = F.rank().over(Window.partitionBy("ref_id").orderBy(F.desc("revision")))
    return periods.withColumn("rank", rank).filter(F.col("rank") == 1).drop("rank")


class StatusHistoryStore:
    """A store for the SCD Type 2 history of each record's status and capacity.

    Unchanged versions are also kept, since a late-arriving extract can make one start a period.
    All periods of a record that appears in an extract are rebuilt as a new revision.
    """

    def __init__(self, spark: SparkSession, folder: str, base_date: date):
        self.versions = KeyedTable(
            spark, f"{folder}/versions", "ref_id", lambda df: df.distinct()
        )
        self.periods = KeyedTable(
            spark, f"{folder}/periods", "ref_id", _get_latest_revision
        )
        self._base_date = base_date

    def apply(self, changes: DataFrame, register: DataFrame | None = None) -> None:
        """Update the history with changes after the base date, plus the base register if given."""
        incoming_versions = build_record_versions(changes, register, self._base_date)
        self.versions.append(incoming_versions)
        periods = build_status_periods(self.versions.lookup(incoming_versions))
        self.periods.append(periods.withColumn("revision", F.lit(self.periods.version)))

    def read(self) -> DataFrame:
        """Return the validity periods. ``valid_to`` is exclusive, and null for the current period."""
        return self.periods.current().drop("revision")
