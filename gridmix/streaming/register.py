"""A streaming view of the planning register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.sites.register import is_wind_site, fill_missing_capacity
from gridmix.sites.stores import get_latest_records
from gridmix.storage.table import KeyedTable
from gridmix.storage.workspace import cached
from gridmix.streaming.base import StreamingView

# Add and retract capacity as decimals so rounding errors do not accumulate across micro-batches.
_DECIMAL_TYPE = "decimal(38, 12)"


def _compute_contributions(records: DataFrame) -> DataFrame:
    """Compute the site count and capacity each record adds to its region (zero if not wind)."""
    capacity = F.when(is_wind_site(), F.col("installed_capacity_mw")).otherwise(0)
    return fill_missing_capacity(records).select(
        "ref_id",
        "extract_date",
        "region",
        F.when(is_wind_site(), 1).otherwise(0).cast("long").alias("site_count"),
        capacity.cast(_DECIMAL_TYPE).alias("capacity_mw"),
    )


def _apply_sign(df: DataFrame, taken_back: bool = False) -> DataFrame:
    negated_cols = {name: -F.col(name) for name in ("site_count", "capacity_mw")}
    return (df.withColumns(negated_cols) if taken_back else df).select(
        "region", *negated_cols
    )


def _sum_by_region(df: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("site_count", "capacity_mw")]
    return df.groupBy("region").agg(*sums).filter(F.col("site_count") > 0)


class RegionalCapacity(StreamingView):
    """Maintains the wind site count and capacity per region from register changes.

    A narrow table sorted by record ID is used to look up a changed record's previous contribution.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.versions = KeyedTable(
            spark, f"{folder}/versions", "ref_id", get_latest_records
        )
        self.totals = self._table("totals")

    def start_from(self, register: DataFrame) -> None:
        """Initialize the tables from the base register, skipping any that already exist."""
        base = _compute_contributions(
            register.withColumn("extract_date", F.lit(None).cast("date"))
        )
        for table, df in ((self.versions, base), (self.totals, _sum_by_region(base))):
            if not table.exists():
                table.append(df)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        with cached(get_latest_records(_compute_contributions(batch_df))) as changes:
            before = self.versions.lookup(changes)
            after = get_latest_records(before.unionByName(changes))
            deltas = _apply_sign(after).union(_apply_sign(before, taken_back=True))
            # Write the totals first, because they depend on the previous record versions.
            self.totals.overwrite(
                _sum_by_region(self.totals.read().union(deltas)), label
            )
            self.versions.append(changes, label)

    def read(self) -> DataFrame:
        return self.totals.read().withColumn(
            "capacity_mw", F.col("capacity_mw").cast("double")
        )
