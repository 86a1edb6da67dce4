"""Fold assignment and size-limited training samples for labelled documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmix.llm.documents import text_or_empty


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` as a string hashes to ``fold`` by CRC-32. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_training_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents as ``draw`` (seeded hash), ``label``, ``text``.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1). Rows with a null id or label are ignored. An
    id with multiple labels gets the majority label, or 1 on a tie. An id with multiple texts gets
    the first in sort order.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    majority_labels = valid_labels.groupBy("doc_id").agg(
        (F.avg("label") >= 0.5).cast("int").alias("label")
    )
    matched_labels = majority_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    with_sample_key = matched_labels.withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id")
    )
    sampled_labels = F.broadcast(with_sample_key.orderBy("draw").limit(max_rows))
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    return texts.groupBy("draw", "label").agg(F.min("text").alias("text"))
