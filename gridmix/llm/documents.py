"""Utilities for keying document rows and filtering them by keep/drop decisions.

A ``doc_id`` may be null or duplicated, so rows are identified by a composite key of ID and text hash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmix.operators.joins import broadcast_if_small
from gridmix.storage.workspace import stored

DOCUMENT_KEYS = ("doc_id", "text_hash")


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text``, treating null text as empty."""
    return docs.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )


def _join_on_document_keys(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    left = docs.alias("mine")
    right = broadcast_if_small(doc_keys.select(*DOCUMENT_KEYS)).alias("theirs")
    same_id = F.col("mine.doc_id").eqNullSafe(F.col("theirs.doc_id"))
    same_text = F.xxhash64(text_or_empty("mine.text")) == F.col("theirs.text_hash")
    return left.join(right, same_id & same_text, how)


def exclude_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``doc_keys``, preserving all columns."""
    return _join_on_document_keys(docs, doc_keys, "anti")


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` in ``decisions``, deduplicated by ID and text."""
    summary = decisions.groupBy(*DOCUMENT_KEYS).agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    flagged_keys = stored(
        summary.filter(~F.col("kept") | (F.col("rows") > 1)), "dropped-documents"
    )
    unique_docs = exclude_documents(docs, flagged_keys)
    duplicate_keys = flagged_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    groups = _join_on_document_keys(docs, duplicate_keys, "semi").groupBy(
        "doc_id", F.xxhash64(text_or_empty())
    )
    row = F.struct("mine.*")
    return unique_docs.union(
        groups.agg(F.min_by(row, F.to_json(row)).alias("row")).select("row.*")
    )
