"""Exact deduplication with an extendible hash index on shared files, using only DataFrame operations.

Each text is keyed by a hash of its bytes. A directory maps the leading bits of a key to a bucket,
so each bucket covers one key range. An overfull bucket is split on one more bit, which doubles the
directory (Fagin et al., "Extendible Hashing", 1979). The task that processes a bucket sorts the
texts under each key into a collision chain, with one link per distinct byte sequence, so hash
collisions never merge different texts.

Splitting cannot separate rows with the same key. Hot keys are instead salted into overflow pages,
which are processed independently, and only each page's top-ranked rows are compared across pages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.llm.documents import (
    DOCUMENT_KEYS,
    select_keyed_text,
    filter_kept_documents,
)
from gridmix.operators.joins import BROADCAST_ROWS, broadcast_if_small
from gridmix.storage.workspace import stored

KEYS_PER_BUCKET = 128
ROWS_PER_PAGE = 256
KEY_BITS = 62

_WHITESPACE = " \t\n\x0b\x0c\r"
_TARGET_BUCKET_COUNT = 1 << 14


def _remove_whitespace(text: Column) -> Column:
    """Remove ASCII whitespace from the text and cast it to binary."""
    for character in _WHITESPACE:
        text = F.replace(text, F.lit(character))
    return text.cast("binary")


def _dedup_sort_key() -> Column:
    """Return a sort key that puts the row to keep first: longest text, then smallest ID, nulls last."""
    return F.struct(-F.col("length"), F.col("doc_id").isNull(), "doc_id", "text_hash")


class HashDirectory:
    """Maps the first ``depth`` bits of a key, its ``slot``, to a ``bucket``.

    A bucket ID is the common bit prefix of its keys, preceded by a sentinel 1 bit that encodes the
    prefix length. Splitting bucket b therefore gives 2b and 2b + 1.
    """

    def __init__(self, keys: DataFrame, count: int, bucket_keys: int, key_bits: int):
        """Split buckets until each has at most ``bucket_keys`` of the ``count`` distinct ``keys``."""
        self._key_bits = key_bits
        # At any smaller depth, the average bucket would already be overfull.
        self.depth = max((count // bucket_keys).bit_length() - 1, 0)
        self.slots = keys.sparkSession.range(1 << self.depth).select(
            F.col("id").alias("slot"), (F.col("id") + (1 << self.depth)).alias("bucket")
        )
        while True:
            loads = self.locate(keys).groupBy("bucket").agg(F.count("*").alias("load"))
            overfull = stored(
                loads.filter(F.col("load") > bucket_keys), "overfull-buckets"
            )
            if overfull.isEmpty():
                break
            self._double(overfull)

    def locate(self, df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column by looking up each row's ``key`` in the directory."""
        slot = F.shiftright("key", self._key_bits - self.depth)
        slots = broadcast_if_small(self.slots, 1 << self.depth)
        return df.withColumn("slot", slot).join(slots, "slot", "left").drop("slot")

    def _double(self, overfull: DataFrame) -> None:
        """Double the directory's slots, splitting only the overfull buckets."""
        slots = self.slots.join(
            broadcast_if_small(overfull, 1 << self.depth), "bucket", "left"
        )
        bit = F.col("bit")
        split_bucket = F.when(F.col("load").isNotNull(), 2 * F.col("bucket") + bit)
        doubled = slots.withColumn("bit", F.explode(F.lit([0, 1]))).select(
            (2 * F.col("slot") + bit).alias("slot"),
            F.coalesce(split_bucket, "bucket").alias("bucket"),
        )
        self.slots, self.depth = stored(doubled, "hash-directory"), self.depth + 1


def _assign_overflow_pages(
    entries: DataFrame, keys: DataFrame, page_rows: int
) -> DataFrame:
    """Add each entry's overflow ``page``, which is null unless its key has over ``page_rows`` rows."""
    hot_keys = keys.filter(F.col("rows") > page_rows)
    page_counts = hot_keys.select(
        "key", F.ceil(F.col("rows") / page_rows).alias("pages")
    )
    page = F.pmod(F.xxhash64(*DOCUMENT_KEYS), F.col("pages"))
    return entries.join(F.broadcast(page_counts), "key", "left").withColumn(
        "page", page
    )


def _build_hash_index(entries: DataFrame) -> DataFrame:
    """Build the index by grouping and ranking identical texts within each bucket and page."""
    chain_window = Window.partitionBy("key", "bucket", "page").orderBy("content")
    group_window = Window.partitionBy("key", "bucket", "page", "content").orderBy(
        _dedup_sort_key()
    )
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = entries.repartition("bucket", "page").withColumns(
        {
            "leads": F.row_number().over(group_window) == 1,
            "best": F.first(_dedup_sort_key()).over(full_group_window),
            "size": F.count("*").over(full_group_window),
        }
    )
    return ranked.select(
        *("bucket", "key", "page", F.dense_rank().over(chain_window).alias("link")),
        *(
            *DOCUMENT_KEYS,
            "leads",
            "best",
            "size",
            F.sha2("content", 256).alias("text_sha256"),
        ),
        F.when(F.col("leads") & F.col("page").isNotNull(), F.col("content")).alias(
            "content"
        ),
    )


def _resolve_duplicates(index: DataFrame) -> DataFrame:
    """Merge duplicate groups across overflow pages and return each entry's keep/drop decision."""
    content_window = Window.partitionBy("key", "content")
    merged_groups = index.filter(F.col("content").isNotNull()).select(
        *("key", "page", "link"),
        F.min("best").over(content_window).alias("best_of_all"),
        F.sum("size").over(content_window).alias("size_of_all"),
    )
    merged_groups = broadcast_if_small(stored(merged_groups, "overflow-pages"))
    canonical = F.coalesce("best_of_all", "best")
    return index.join(merged_groups, ["key", "page", "link"], "left").select(
        "doc_id",
        canonical["doc_id"].alias("keep_id"),
        F.coalesce("size_of_all", "size").alias("group_size"),
        (F.col("leads") & (F.col("best") == canonical)).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def find_exact_duplicates(
    docs: DataFrame,
    bucket_keys: int = KEYS_PER_BUCKET,
    page_rows: int = ROWS_PER_PAGE,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Group texts that are identical after removing spaces, tabs and line breaks.

    Returns for each row: ``doc_id``, ``keep_id`` (the retained row's ID), ``group_size``, ``kept``,
    the ``text_sha256`` of the text without whitespace, and the row's ``text_hash``. The row with
    the most code points is kept, breaking ties by smallest ID with nulls last.

    Null text is treated as empty, so it matches any whitespace-only text. Duplicate rows all count,
    and exactly one row per group is kept. Other columns are ignored, and empty input produces
    empty output.

    ``bucket_keys`` and ``page_rows`` are raised for a large corpus so that the directory and the
    hot key list stay small enough to broadcast. The sizing parameters do not affect the result.
    """
    entries = select_keyed_text(docs).select(
        *DOCUMENT_KEYS,
        F.length("text").alias("length"),
        _remove_whitespace(F.col("text")).alias("content"),
    )
    entries = entries.withColumn(
        "key", F.shiftrightunsigned(F.xxhash64("content"), 64 - key_bits)
    )
    keys = stored(entries.groupBy("key").agg(F.count("*").alias("rows")), "text-keys")
    key_count, row_count = keys.agg(
        F.count("*"), F.coalesce(F.sum("rows"), F.lit(0))
    ).first()
    bucket_keys = max(bucket_keys, key_count // _TARGET_BUCKET_COUNT)
    page_rows = max(page_rows, row_count // BROADCAST_ROWS)

    bucketed = HashDirectory(keys, key_count, bucket_keys, key_bits).locate(entries)
    return _resolve_duplicates(
        stored(
            _build_hash_index(_assign_overflow_pages(bucketed, keys, page_rows)),
            "hash-index",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per ``find_exact_duplicates`` group, preserving all columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))
