"""Train/test splitting for evaluating models on unseen data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmix.storage.workspace import checkpoint

TRAIN, TEST = "train", "test"


def hold_out_latest_days(df: DataFrame, day: Column) -> DataFrame:
    """Add ``data_split``: ``test`` for the latest 20% of days (rounded up), otherwise ``train``.

    The input is checkpointed because training and scoring read it several times.
    """
    df = checkpoint(df)
    days_desc = F.sort_array(F.collect_set(day), asc=False)
    cutoff_index = (F.ceil(F.size(days_desc) / 5) - 1).cast("int")
    first_test_day = df.agg(F.get(days_desc, cutoff_index)).first()[0]
    return df.withColumn(
        "data_split", F.when(day >= first_test_day, TEST).otherwise(TRAIN)
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(F.col("data_split") == split)
