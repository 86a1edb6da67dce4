"""Compute each reading's share of its snapshot total.

A snapshot is a set of readings published together. Rows are not deduplicated here: duplicates
count towards the snapshot total, and a republication is a separate snapshot. Shares are fractions,
are never clamped, and are null when the total is 0.
"""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions.numbers import total
from gridmix.functions.times import (
    format_feed_time,
    parse_date,
    parse_feed_time,
    require_aware_datetime,
)
from gridmix.generation.fuels import (
    domestic_only,
    is_domestic,
    is_wind,
    with_fuel_names,
)
from gridmix.operators.columns import computed_once
from gridmix.operators.joins import BROADCAST_ROWS, HOT_GROUP_ROWS, join_totals
from gridmix.storage.workspace import checkpoint

SNAPSHOT_KEYS = ("publish_time", "start_time", "settlement_date", "settlement_period")
SHARE_BASES = ("all", "domestic")
MAX_INLINE_FUELS = 256

# A day counts as small if this many days of its size fit in an average partition. This limits skew.
_DAYS_PER_TASK = 4


def has_invalid_date() -> Column:
    """Check whether the settlement date fails to parse. Null counts as unknown, not invalid."""
    raw_date = F.col("settlement_date")
    return raw_date.isNotNull() & parse_date(raw_date).isNull()


def settlement_date_in(days: Iterable[date]) -> Column:
    """Build an IN predicate on the settlement date string that can be pushed down to Parquet."""
    literals = ", ".join(f"'{day.isoformat()}'" for day in days)
    return F.expr(f"settlement_date IN ({literals or 'NULL'})")


def day_partition_key() -> Column:
    """Return the integer key used to partition by day. Grouping by it avoids another shuffle."""
    return F.unix_date("settlement_date")


def _totals() -> list[Column]:
    return [
        total("generation").alias("total_generation"),
        total(F.when(is_domestic(), F.col("generation"))).alias("domestic_generation"),
    ]


def compute_snapshot_totals(readings: DataFrame) -> DataFrame:
    """Aggregate to one row per snapshot with counts, totals, and min and max wind readings."""
    wind = F.when(is_wind(), F.col("generation"))
    return readings.groupBy(*SNAPSHOT_KEYS).agg(
        F.count("*").alias("reading_count"),
        *_totals(),
        F.sum(wind).alias("wind_generation"),
        F.count_if(is_wind()).alias("wind_readings"),
        F.min(wind).alias("lowest_wind"),
        F.max(wind).alias("highest_wind"),
    )


def combine_snapshot_totals(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates from ``compute_snapshot_totals`` into one row per snapshot."""
    agg_overrides = {"lowest_wind": F.min, "highest_wind": F.max}
    metric_columns = [name for name in parts.columns if name not in SNAPSHOT_KEYS]
    return parts.groupBy(*SNAPSHOT_KEYS).agg(
        *[agg_overrides.get(name, F.sum)(name).alias(name) for name in metric_columns]
    )


def _share_columns(basis: str) -> tuple[str, Column]:
    share = F.try_divide("generation", f"{basis}_generation")
    return f"{basis}_generation", share.alias(f"percentage_of_{basis}_generation")


def explode_known_fuel_readings(snapshots: DataFrame, fuels: DataFrame) -> DataFrame:
    """Explode each snapshot's ``readings`` array, keeping only known fuels."""
    return with_fuel_names(
        snapshots.select("*", F.inline("readings")).drop("readings"), fuels
    )


def compute_response_shares(snapshots: DataFrame, fuels: DataFrame) -> DataFrame:
    """Compute each domestic reading's share of total supply in its decoded snapshot.

    ``settlement_date`` is parsed to a date, and rows with an invalid date string are dropped.
    Totals are computed before exploding, so there is no shuffle unless the fuel table is too large
    to inline in the query plan.
    """
    valid = snapshots.filter(~has_invalid_date())
    valid = valid.withColumn("settlement_date", parse_date(F.col("settlement_date")))
    codes = [row.fuel_type for row in fuels.take(MAX_INLINE_FUELS + 1)]
    if len(codes) <= MAX_INLINE_FUELS:
        values = F.filter("readings", lambda reading: reading["fuel_type"].isin(codes))[
            "generation"
        ]
        supply = F.aggregate(
            F.array_compact(values), F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        readings = explode_known_fuel_readings(
            valid.withColumn("total_generation", supply), fuels
        )
    else:
        # A window is safe here because each partition is bounded by the size of one response body.
        supply = F.sum("generation").over(
            Window.partitionBy("response_id", *SNAPSHOT_KEYS)
        )
        readings = explode_known_fuel_readings(valid, fuels).withColumn(
            "total_generation", F.zeroifnull(supply)
        )
    return domestic_only(readings).select(
        *("response_id", "item_index", *SNAPSHOT_KEYS, "fuel_type", "generation"),
        *("fuel_group", "fuel_name", *_share_columns("total")),
    )


class Snapshots:
    """Readings and their snapshot totals, which are computed once at construction.

    ``basis`` selects what counts towards ``total_generation``: ``all`` supply, or ``domestic``
    generation, which excludes interconnectors and pumped storage. ``published`` filters to an
    inclusive range of publish times; both bounds must be timezone-aware.
    """

    def __init__(
        self,
        readings: DataFrame,
        fuels: DataFrame,
        basis: str = "domestic",
        published: tuple[datetime, datetime] | None = None,
    ):
        if basis not in SHARE_BASES:
            raise ValueError(f"basis must be one of {SHARE_BASES}, not {basis!r}")
        in_range = F.lit(True)
        if published is not None:
            start, end = (
                F.lit(require_aware_datetime(bound, "a publish bound"))
                for bound in published
            )
            raw_time = F.col("publish_time")
            # Valid timestamps sort lexicographically, so the range filter can be pushed down to
            # Parquet. Timestamps are then validated only once per snapshot.
            readings = readings.filter(
                raw_time.between(format_feed_time(start), format_feed_time(end))
            )
            in_range = parse_feed_time(raw_time).between(start, end)

        self._all_counted = basis == "domestic" and published is None
        self._partitions = int(
            readings.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._named = with_fuel_names(
            readings, fuels if basis == "all" else domestic_only(fuels)
        )
        totals = self._named.groupBy(*SNAPSHOT_KEYS).agg(
            F.count_if(is_domestic()).alias("row_count"), *_totals()
        )
        totals = computed_once(
            totals, day=parse_date(F.col("settlement_date")), in_range=in_range
        )
        self._totals = checkpoint(
            totals.filter(F.col("in_range") & (F.col("row_count") > 0))
        )

    @cached_property
    def day_sizes(self) -> dict[date, int]:
        """Domestic reading count per valid date. Dates are low-cardinality, so safe to collect."""
        return dict(
            self._totals.dropna(subset="day").groupBy("day").sum("row_count").collect()
        )

    def small_days(self) -> set[date]:
        """Return the days that are each small enough to process in a single task.

        The result is empty with the ``all`` basis or a publish range, where ``day_sizes`` does not
        count every reading. It is also empty if the totals can be broadcast, since the readings
        then need no shuffle.
        """
        if not self._all_counted or self._totals.count() <= BROADCAST_ROWS:
            return set()
        rows_per_task = sum(self.day_sizes.values()) // self._partitions
        limit = max(HOT_GROUP_ROWS, rows_per_task // _DAYS_PER_TASK)
        return {day for day, size in self.day_sizes.items() if size <= limit}

    def shares(
        self, days: Sequence[date] | None = None, whole_days: bool = False
    ) -> DataFrame:
        """Return domestic readings with their shares of total and domestic generation.

        ``settlement_date`` is parsed to a date, and rows with an invalid date string are dropped.
        ``days`` restricts the scan to the given settlement dates. If all are in ``small_days``,
        set ``whole_days`` to process each day within a single partition.
        """
        day_filter = F.lit(True) if days is None else settlement_date_in(days)
        readings = domestic_only(self._named).filter(day_filter)
        totals = self._totals.filter(day_filter)
        if whole_days:
            with_totals = self._totals_within_days(readings)
        else:
            with_totals = (
                join_totals(readings, totals, SNAPSHOT_KEYS, "row_count")
                .filter(F.col("day").isNotNull() | F.col("settlement_date").isNull())
                .withColumn("settlement_date", F.col("day"))
            )
        share_columns = (*_share_columns("total"), *_share_columns("domestic"))
        return with_totals.select(*self._named.columns, *share_columns)

    def _totals_within_days(self, readings: DataFrame) -> DataFrame:
        """Repartition by day and add snapshot totals locally, as no snapshot spans two days."""
        parsed = readings.withColumn(
            "settlement_date", F.col("settlement_date").try_cast("date")
        )
        num_partitions = min(
            self._partitions, 1 + sum(self.day_sizes.values()) // HOT_GROUP_ROWS
        )
        # Assign days round-robin, because hash partitioning on so few keys would cause skew.
        partitioned = parsed.repartitionById(num_partitions, day_partition_key())
        supply = F.zeroifnull(
            F.sum("generation").over(
                Window.partitionBy(day_partition_key(), *SNAPSHOT_KEYS)
            )
        )
        return partitioned.withColumns(
            {"total_generation": supply, "domestic_generation": supply}
        )

    def crowded_days(self, fuel_filter: Column, limit: int) -> list[date]:
        """Return the days on which any matching domestic fuel has more than ``limit`` readings.

        The precomputed totals prune most days, so only the remaining days' readings are counted.
        """
        days = [day for day, size in self.day_sizes.items() if size > limit]
        if not days:
            return []
        readings = domestic_only(self._named).filter(
            settlement_date_in(days) & fuel_filter
        )
        counts = readings.groupBy("settlement_date", "fuel_name").count()
        hot_groups = counts.filter(F.col("count") > limit)
        return hot_groups.agg(
            F.collect_set(F.col("settlement_date").cast("date"))
        ).first()[0]

    def undated(self) -> DataFrame:
        """Return snapshots without a valid settlement date, with their domestic reading counts."""
        return self._totals.filter(F.isnull("day")).select(*SNAPSHOT_KEYS, "row_count")
