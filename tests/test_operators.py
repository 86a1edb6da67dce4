"""Tests comparing generic operators with brute-force results, including large-data code paths."""

from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridmix.functions.times import DAY, HOUR
from gridmix.operators import copies, joins, quantiles
from gridmix.operators.ranking import latest, top_n_per_key
from gridmix.operators.runs import find_runs
from gridmix.operators.timeline import as_of_join, rolling_sums, with_neighbours
from gridmix.storage.workspace import checkpoint
from tests.builders import create_dataframe
from tests.compare import (
    max_partition_rows,
    physical_plan,
    rows,
    shuffle_read_rows_for_dataframe,
)

few_examples = hypothesis_settings(
    max_examples=10, deadline=None, derandomize=True, database=None
)

# Unix timestamps on and adjacent to time bucket boundaries, before and after the epoch.
seconds = st.builds(
    lambda step, offset: step * 6 * HOUR + offset,
    st.integers(-6, 10),
    st.integers(-1, 1),
)
time_series_strategy = st.dictionaries(
    seconds, st.integers(-1, 1), min_size=5, max_size=40
)


def make_time_series(spark, values: dict[int, int], time_col="time", value_col="value"):
    records = [(datetime.fromtimestamp(ts, UTC), value) for ts, value in values.items()]
    return create_dataframe(spark, f"{time_col} timestamp, {value_col} bigint", records)


def timestamps_to_unix_seconds(df):
    return df.withColumns(
        {
            name: F.unix_seconds(name)
            for name, dtype in df.dtypes
            if dtype == "timestamp"
        }
    )


@few_examples
@given(values=time_series_strategy, max_step=st.sampled_from([None, 6 * HOUR, 2 * DAY]))
def test_find_runs_matches_sequential_scan(spark, values, max_step):
    expected = []
    for ts, value in sorted(values.items()):
        run_value, run_start, run_end, count = (
            expected[-1] if expected else (None, 0, 0, 0)
        )
        if run_value == value and (max_step is None or ts - run_end <= max_step):
            expected[-1] = (value, run_start, ts, count + 1)
        else:
            expected.append((value, ts, ts, 1))
    runs_df = find_runs(
        make_time_series(spark, values), "time", same=["value"], max_step=max_step
    )
    assert rows(timestamps_to_unix_seconds(runs_df)) == sorted(expected)


@few_examples
@given(
    asks=time_series_strategy,
    offers=time_series_strategy,
    tolerance=st.sampled_from([0, 6 * HOUR, 30 * HOUR]),
)
def test_as_of_join_finds_latest_match(spark, asks, offers, tolerance):
    expected = []
    for ts, value in sorted(asks.items()):
        match_ts = max((t for t in offers if 0 <= ts - t <= tolerance), default=None)
        expected.append((ts, value, match_ts, offers.get(match_ts)))
    offers_df = make_time_series(spark, offers, "offered_at", "offer")
    joined_df = as_of_join(
        make_time_series(spark, asks),
        offers_df,
        at=F.col("time"),
        series_time="offered_at",
        tolerance=tolerance,
    )
    assert rows(timestamps_to_unix_seconds(joined_df)) == expected


@few_examples
@given(values=time_series_strategy, span=st.sampled_from([1, 6 * HOUR, DAY]))
def test_rolling_sums_use_half_open_window(spark, values, span):
    expected = [
        (
            ts,
            sum(
                value for other_ts, value in values.items() if 0 <= ts - other_ts < span
            ),
        )
        for ts in sorted(values)
    ]
    sums_df = rolling_sums(make_time_series(spark, values), "time", ["value"], span)
    assert rows(timestamps_to_unix_seconds(sums_df)) == expected


@few_examples
@given(values=time_series_strategy, tolerance=st.sampled_from([1, 6 * HOUR, 30 * HOUR]))
def test_neighbours_are_found_across_time_buckets(spark, values, tolerance):
    expected = []
    for ts, value in sorted(values.items()):
        prev_ts = max((t for t in values if 0 < ts - t <= tolerance), default=None)
        next_ts = min((t for t in values if 0 < t - ts <= tolerance), default=None)
        expected.append((ts, value, values.get(prev_ts), values.get(next_ts)))
    neighbours_df = with_neighbours(
        make_time_series(spark, values), "time", "value", tolerance=tolerance
    )
    assert rows(timestamps_to_unix_seconds(neighbours_df)) == expected


@pytest.mark.parametrize(
    "fractions", [[0.5], [percent / 100 for percent in range(101)]]
)
def test_quantile_inputs_reduce_cardinality_and_preserve_quantiles(
    spark, monkeypatch, fractions
):
    monkeypatch.setattr(quantiles, "PLAIN_GROUP_ROWS", 5000)
    rng = np.random.default_rng(0)
    groups = {
        "skewed": rng.lognormal(0, 3, 200_000),
        "two values": np.repeat([1.0, 9.0], 10_000),
        None: rng.normal(size=20_001),
        "small": np.array([1.0, 2.0, 3.0, 10.0]),
    }
    records = [
        (key, value) for key, group in groups.items() for value in [*group, None]
    ]
    df = create_dataframe(spark, "key string, value double", records).repartition(7)
    reduced_df = quantiles.with_quantile_inputs(
        df, ["key"], {"stand_in": "value"}, fractions
    )
    summary_df = reduced_df.groupBy("key").agg(
        F.percentile("stand_in", fractions), F.count_distinct("stand_in")
    )

    results = {key: stats for key, *stats in summary_df.collect()}
    for key, group in groups.items():
        assert results[key][0] == pytest.approx(
            np.quantile(group, fractions), rel=1e-12
        )
    assert results["skewed"][1] < 8 * np.sqrt(200_000 * len(fractions))


def make_skewed_dataframe(spark):
    """Return a DataFrame in which a third of the rows have a null key."""
    key = F.when(F.col("id") % 3 > 0, F.col("id") % 1000)
    return spark.range(90_000, numPartitions=8).withColumn("key", key)


def test_join_summary_supports_aqe_skew_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    df = make_skewed_dataframe(spark)
    joined_df = joins.join_summary(df, df.groupBy("key").count(), ["key"])
    assert len(rows(joined_df)) == 90_000
    assert "skew=true" in physical_plan(joined_df)


def test_join_totals_distributes_hot_keys_across_partitions(
    spark, settings, monkeypatch
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    monkeypatch.setattr(joins, "HOT_GROUP_ROWS", 100)
    df = make_skewed_dataframe(spark)
    totals_df = checkpoint(df.groupBy("key").count())
    joined_df = joins.join_totals(df, totals_df, ["key"], "count")

    assert rows(joined_df) == rows(joins.join_summary(df, totals_df, ["key"]))
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("count")
    )
    assert max(count for _, count in rows(partition_counts_df)) < 15_000


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    left_df = make_skewed_dataframe(spark).fillna(-1)
    right_df = create_dataframe(
        spark, "key bigint, name string", [(-1, "a"), (-1, "b"), (5, "c"), (-9, "d")]
    )
    joined_df = joins.HotKeys(left_df, ["key"], 300).join(
        left_df, right_df, ["key"], F.col("id")
    )
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    assert max_partition_rows(joined_df) < 15_000


def test_deduplicate_counts_duplicates_without_shuffle_skew(spark, monkeypatch):
    monkeypatch.setattr(copies, "ROWS_PER_TASK", 500)
    # Spark's hash functions skip nulls, so (n, null) and (null, n) hash to the same bucket.
    records = (
        [(1, None)] * 6000
        + [(None, None)] * 3000
        + [(None, n % 2000) for n in range(3000)]
    )
    deduplicated_df = copies.deduplicate_with_counts(
        create_dataframe(spark, "first int, second int", records), "copies"
    )
    assert max(shuffle_read_rows_for_dataframe(deduplicated_df)) <= 500
    assert set(rows(deduplicated_df)) == {
        (*row, count) for row, count in Counter(records).items()
    }
    assert deduplicated_df.count() == 2002


def test_deduplicate_handles_empty_dataframe(spark):
    assert rows(copies.deduplicate_with_counts(spark.range(0), "copies")) == []


def test_only_small_lookups_are_broadcast(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)

    def is_broadcast(row_count: int) -> bool:
        joined_df = spark.range(100).join(
            joins.broadcast_if_small(spark.range(row_count)), "id"
        )
        return "BroadcastHashJoin" in physical_plan(joined_df)

    assert is_broadcast(10) and not is_broadcast(11)


@pytest.mark.parametrize("held", [0, 25, 30])
def test_filter_new_rows_excludes_existing_keys(spark, monkeypatch, held):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    new_df = joins.filter_new_rows(spark.range(30), spark.range(held), "id")
    assert rows(new_df) == [(key,) for key in range(held, 30)]


def test_latest_returns_entire_row_including_nulls(spark):
    versions = [(1, None, "base"), (1, 2, None), (1, 1, "old"), (None, None, "alone")]
    df = create_dataframe(spark, "key int, version int, value string", versions)
    assert rows(latest(df, ["key"], ["version"])) == [
        (1, 2, None),
        (None, None, "alone"),
    ]


def test_top_n_per_key_limits_rows_before_shuffle(spark):
    top_df = top_n_per_key(
        make_skewed_dataframe(spark), ["key"], [F.desc("id")], 2, "place"
    )
    assert rows(top_df.filter("key IS NULL"), "place", "id") == [
        (1, 89_997),
        (2, 89_994),
    ]
    assert "row_number(), 2, Partial" in physical_plan(top_df)
