"""Forward-fill short gaps in weather data and find missing ranges to backfill."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions.numbers import total
from gridmix.functions.times import DAY, HOUR, epoch_period_index, add_seconds
from gridmix.operators.timeline import as_of_join


def forward_fill_days(observations: DataFrame, max_age_hours: int = 6) -> DataFrame:
    """Expand each point's observed days to 24 hourly rows and forward-fill wind speed."""
    hours = F.sequence(F.col("day") * DAY, (F.col("day") + 1) * DAY - HOUR, F.lit(HOUR))
    hourly_grid = (
        observations.select(
            "point_id", epoch_period_index("hour_time", DAY).alias("day")
        )
        .distinct()
        .select("point_id", F.explode(hours).alias("second"))
        .select("point_id", F.timestamp_seconds("second").alias("hour_time"))
    )
    speeds = observations.select(
        "point_id", "wind_speed", F.col("hour_time").alias("source_time")
    )
    filled = as_of_join(
        hourly_grid,
        speeds.dropna(subset="wind_speed"),
        at=F.col("hour_time"),
        series_time="source_time",
        tolerance=max_age_hours * HOUR,
        keys=["point_id"],
    )
    is_forward_filled = F.coalesce(
        F.col("source_time") < F.col("hour_time"), F.lit(False)
    )
    return filled.withColumn("carried", is_forward_filled)


def _spans_to_deltas(
    spans: DataFrame, start: Column, end: Column, delta_col: str
) -> DataFrame:
    """Emit +1 in ``delta_col`` at the start of each span and -1 one hour after its end."""
    deltas = F.stack(F.lit(2), start, F.lit(1), add_seconds(end, HOUR), F.lit(-1))
    return spans.select("point_id", deltas.alias("hour", delta_col))


def find_missing_ranges(requested_ranges: DataFrame, hours: DataFrame) -> DataFrame:
    """Find contiguous runs of missing hours within the requested ``start`` to ``end`` ranges.

    Uses a sweep line over range endpoints instead of exploding ranges into hours. Deltas at the
    same hour are summed first, so a point has at most one row per hour regardless of request count.
    """
    start = F.col("start")
    end = F.col("end")
    hour = F.col("hour_time")
    aligned_hours = hours.filter(F.unix_seconds(hour) % HOUR == 0)
    valid_ranges = requested_ranges.filter(start <= end).dropna(subset="point_id")
    deltas = _spans_to_deltas(valid_ranges, start, end, "wanted").unionByName(
        _spans_to_deltas(aligned_hours, hour, hour, "held"), allowMissingColumns=True
    )
    point_window = Window.partitionBy("point_id").orderBy("hour")
    cumulative = point_window.rowsBetween(Window.unboundedPreceding, 0)
    is_missing = (F.sum("wanted").over(cumulative) > 0) & (
        F.sum("held").over(cumulative) == 0
    )
    gap_seconds = F.unix_seconds("next_change") - F.unix_seconds("hour")
    return (
        deltas.groupBy("point_id", "hour")
        .agg(total("wanted").alias("wanted"), total("held").alias("held"))
        .withColumn("missing", is_missing)
        .withColumn(
            "changes", F.col("missing") != F.lag("missing", 1, False).over(point_window)
        )
        .filter("changes")
        .withColumn("next_change", F.lead("hour").over(point_window))
        .filter("missing")
        .select(
            "point_id",
            F.col("hour").alias("first_hour"),
            add_seconds("next_change", -HOUR).alias("last_hour"),
            F.floor(gap_seconds / HOUR).alias("missing_hours"),
        )
    )
