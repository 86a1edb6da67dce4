"""Deduplicate and count rows, with a bounded number of distinct rows per task.

A plain ``groupBy`` holds all of a task's distinct rows in memory, both before and after the
shuffle. Spark sizes those tasks by compressed bytes, but a row that takes two bytes in Parquet can
take over a hundred in memory. The input is therefore counted first and repartitioned by row count.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000

# Hash buckets used to detect skew: a heavily duplicated row shows up as an oversized bucket.
_NUM_BUCKETS = 16_384


def deduplicate_with_counts(df: DataFrame, count_col: str) -> DataFrame:
    """Return distinct rows with their occurrence counts in ``count_col``, treating nulls as equal.

    A row with too many duplicates for one task skips the repartition and is aggregated map-side,
    along with the few other rows in its bucket. Hashes affect only partitioning, not the counts.
    """
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    row_count = sum(bucket_sizes.values())
    hot_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > row_count / _NUM_BUCKETS + ROWS_PER_TASK
    ]
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(row_count / ROWS_PER_TASK), parallelism)

    def count_occurrences(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*df.columns).agg(F.count("*").alias(count_col))

    if not hot_buckets:
        return count_occurrences(df.repartition(num_partitions, *df.columns))
    non_skewed_df = df.filter(~bucket.isin(hot_buckets)).repartition(
        num_partitions, *df.columns
    )
    return count_occurrences(non_skewed_df).union(
        count_occurrences(df.filter(bucket.isin(hot_buckets)))
    )
