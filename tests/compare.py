"""Helpers for comparing results with each other and with their SQL reference definitions."""

import math
import uuid
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def _to_python_values(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.timestamp("us"))
    return column.to_pylist()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows in deterministic order, nulls last, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    values = [_to_python_values(column) for column in table.columns]
    sort_indices = sorted(
        range(len(values)), key=lambda i: pa.types.is_floating(table[i].type)
    )

    def sort_key(row: tuple) -> list:
        return [(row[i] is None, row[i]) for i in sort_indices]

    return sorted(zip(*values), key=sort_key)


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    assert (
        actual.columns == expected.schema.names
    ), f"{actual.columns} != {expected.schema.names}"
    assert_rows_equal(rows(actual), rows(expected))


def physical_plan(result: DataFrame) -> str:
    """Return the physical plan as text. After an action, this includes the final adaptive plan."""
    return result._jdf.queryExecution().executedPlan().toString()


def max_partition_rows(result: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return max(
        Counter(
            rows(result.withColumn("task", F.spark_partition_id()), "task")
        ).values()
    )


def collect_task_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run an action and return the Spark metrics for each of its tasks."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    scala_sc = context._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo,
        scala_sc.statusTracker().getJobIdsForTag(tag),
    )
    metrics = []
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = scala_sc.statusStore().taskList(stage_id, 0, 10_000)
        metrics += [
            tasks.apply(index).taskMetrics().get() for index in range(tasks.size())
        ]
    return metrics


def shuffle_read_rows_for_action(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run an action and return the number of shuffle records read by each task."""
    return [
        task.shuffleReadMetrics().recordsRead()
        for task in collect_task_metrics(spark, action)
    ]


def shuffle_read_rows_for_dataframe(result: DataFrame) -> list[int]:
    """Collect a not-yet-executed DataFrame and return each task's shuffle read record count."""
    return shuffle_read_rows_for_action(result.sparkSession, result.collect)
