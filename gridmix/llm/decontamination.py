"""Detect benchmark items in documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is low between a short item and a long document that
contains it. Items are therefore partitioned by size in powers of two (following Zhu et al., "LSH
Ensemble", 2016), and for each partition a document is split into half-overlapping windows of twice
that size. A quoted item falls entirely within one window, where containment t implies a Jaccard
similarity of at least t / (5 - t). This bound sets the number of minhashes needed for a given
false negative probability.

Items and windows that share a minhash become candidates, and each candidate's exact containment is
then computed over the whole document. Tasks emit only the minhashes and shingles that pass a Bloom
filter of the benchmark, so the corpus is scanned once and its texts are never shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmix.llm.batches import (
    to_list_array,
    iter_batch_slices,
    segment_ids,
    segment_positions,
    segment_offsets,
    append_columns,
)
from gridmix.llm.bloom import build_bloom_filter, probe_bloom_filter
from gridmix.llm.documents import DOCUMENT_KEYS, select_keyed_text, exclude_documents
from gridmix.llm.words import (
    SHINGLE_WORDS,
    Shingles,
    distinct,
    generate_hash_multipliers,
    shingles,
    split_words,
    replace_punctuation,
)
from gridmix.operators.joins import HotKeys, join_summary, broadcast_if_small
from gridmix.operators.shipping import register_pickle_by_value
from gridmix.storage.workspace import stored

register_pickle_by_value(__name__)

CONTAINMENT_THRESHOLD = 0.75
MISS_PROBABILITY = 1e-4

_PAIRS_PER_TASK = 1024


def required_minhash_count(containment: float, miss_probability: float) -> int:
    """Return the number of minhashes needed for the worst-case item in a size partition."""
    min_jaccard = containment / (5 - containment)
    return math.ceil(math.log(miss_probability) / math.log1p(-min_jaccard))


def _shingle_texts(texts: pa.Array, width: int) -> Shingles:
    return shingles(split_words(replace_punctuation(pc.utf8_lower(texts))), width)


def _to_shingle_sets(text_shingles: Shingles) -> pa.ListArray:
    hashes, counts = distinct(text_shingles)
    return to_list_array(hashes.view(np.int64), counts)


def _compute_item_signatures(
    batches: Iterator[pa.RecordBatch], orders: np.ndarray, width: int
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_batch_slices(batches):
        hashes, counts = _shingle_texts(texts, width)
        rows, counts = rows.filter(counts > 0), counts[counts > 0]
        sizes = 1 << np.ceil(np.log2(counts)).astype(np.int64)
        minhashes = [
            np.minimum.reduceat(hashes * multiplier, segment_offsets(counts))
            for multiplier in orders
        ]
        keys = (np.stack(minhashes).view(np.int64) + sizes).T
        yield append_columns(
            rows,
            partition=sizes,
            keys=to_list_array(keys.ravel(), np.full(len(counts), len(orders))),
            wanted=_to_shingle_sets(Shingles(hashes, counts)),
        )


def _compute_window_minhashes(
    doc_shingles: Shingles, sizes: Sequence[int], orders: np.ndarray, known: np.ndarray
) -> Shingles:
    """Return each document's window minhashes that pass the benchmark Bloom filter ``known``."""
    layouts = []
    for size in sizes:
        block_counts = -(-doc_shingles.counts // size)
        starts = np.repeat(
            segment_offsets(doc_shingles.counts), block_counts
        ) + size * segment_positions(block_counts)
        block_to_doc = segment_ids(block_counts)
        # A window spans a block and the next one, but never crosses a document boundary.
        next_block = np.arange(len(block_to_doc)) + (
            np.diff(block_to_doc, append=-1) == 0
        )
        layouts.append((np.uint64(size), starts, next_block, block_to_doc))
    key_chunks = [np.zeros(0, np.uint64)]
    doc_index_chunks = [np.zeros(0, int)]
    for multiplier in orders:
        permuted = doc_shingles.hashes * multiplier
        for size, starts, next_block, block_to_doc in layouts:
            block_minhashes = np.minimum.reduceat(permuted, starts)
            window_keys = (
                np.minimum(block_minhashes, block_minhashes[next_block]) + size
            )
            hits = probe_bloom_filter(known, window_keys)
            key_chunks.append(window_keys[hits])
            doc_index_chunks.append(block_to_doc[hits])
    doc_indices = np.concatenate(doc_index_chunks)
    counts = np.bincount(doc_indices, minlength=len(doc_shingles.counts))
    return Shingles(np.concatenate(key_chunks)[np.argsort(doc_indices)], counts)


def _probe_documents(
    batches: Iterator[pa.RecordBatch],
    sizes: Sequence[int],
    orders: np.ndarray,
    width: int,
    known: Broadcast,
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_batch_slices(batches):
        doc_shingles = _shingle_texts(texts, width)
        keys = _compute_window_minhashes(doc_shingles, sizes, orders, known.value)
        hits = probe_bloom_filter(known.value, doc_shingles.hashes)
        counts = np.bincount(
            segment_ids(doc_shingles.counts)[hits], minlength=len(texts)
        )
        candidate_shingles = _to_shingle_sets(
            Shingles(doc_shingles.hashes[hits], counts)
        )
        yield append_columns(
            rows, keys=_to_shingle_sets(keys), held=candidate_shingles
        ).filter(keys.counts > 0)


def _find_candidate_pairs(
    probes: DataFrame, items: DataFrame, containment: float
) -> DataFrame:
    """Return ``(probe, item)`` pairs that share a minhash and whose sizes allow ``containment``.

    Documents are first pruned against the smallest item for each minhash. This avoids a join
    explosion when a boilerplate phrase appears in many items and many documents.
    """
    index = items.select(
        "item", F.size("wanted").alias("size"), F.explode("keys").alias("key")
    )
    lookups = probes.select(
        "probe", F.size("held").alias("holds"), F.explode("keys").alias("key")
    )
    size_filter = F.col("holds") / F.col("size") >= containment
    hot_keys = HotKeys(lookups, ["key"])
    min_sizes = index.groupBy("key").agg(F.min("size").alias("size"))
    pruned_lookups = (
        hot_keys.join(lookups, min_sizes, ["key"], F.col("probe"))
        .filter(size_filter)
        .drop("size")
    )
    pairs = hot_keys.join(pruned_lookups, index, ["key"], F.col("probe")).filter(
        size_filter
    )
    return stored(pairs.select("probe", "item").distinct(), "leak-candidates")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: float = CONTAINMENT_THRESHOLD,
    width: int = SHINGLE_WORDS,
    miss_probability: float = MISS_PROBABILITY,
    seed: int = 0,
) -> DataFrame:
    """Find pairs where a document contains at least ``containment`` of an item's word shingles.

    ``benchmark`` has ``item_id`` and ``text``. Returns ``doc_id``, ``text_hash``, ``item_id`` and
    the exact ``containment``. Case, punctuation and spacing are ignored. A pair at the threshold is
    missed with probability at most ``miss_probability``, provided the shared shingles lie within
    one item's length of each other. Full quotations are missed far less often, and widely scattered
    matches more often.

    Null texts and texts without words never match. An item with fewer than ``width`` words is too
    short to indicate contamination in a longer text, so it matches only a document of exactly those
    words. IDs may be null, duplicate rows produce one pair, other columns are ignored, and empty
    input produces no pairs.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    multipliers = generate_hash_multipliers(
        required_minhash_count(containment, miss_probability), seed
    )
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").mapInArrow(
        partial(_compute_item_signatures, orders=multipliers, width=width),
        "item_id bigint, partition bigint, keys array<bigint>, wanted array<bigint>",
    )
    items = stored(
        items.distinct().withColumn("item", F.monotonically_increasing_id()), "items"
    )
    sizes = sorted(items.agg(F.collect_set("partition")).first()[0])
    bloom_filter = build_bloom_filter(
        items.select(F.explode(F.concat("keys", "wanted")))
    )

    probes = select_keyed_text(docs).mapInArrow(
        partial(
            _probe_documents,
            sizes=sizes,
            orders=multipliers,
            width=width,
            known=bloom_filter,
        ),
        "doc_id bigint, text_hash bigint, keys array<bigint>, held array<bigint>",
    )
    probes = stored(
        probes.withColumn("probe", F.monotonically_increasing_id()), "probes"
    )
    pairs = _find_candidate_pairs(probes, items, containment)
    doc_shingles = pairs.join(probes.select("probe", *DOCUMENT_KEYS, "held"), "probe")
    item_shingles = items.select("item", "item_id", "wanted")
    hot_keys = HotKeys(pairs, ["item"], _PAIRS_PER_TASK)
    joined = hot_keys.join(doc_shingles, item_shingles, ["item"], F.col("probe"))
    exact_containment = F.size(F.array_intersect("wanted", "held")) / F.size("wanted")
    leaks = joined.groupBy(*DOCUMENT_KEYS, "item_id").agg(
        F.max(exact_containment).alias("containment")
    )
    return stored(leaks.filter(F.col("containment") >= containment), "leaks")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and a ``find_leaks`` summary for each input row.

    The summary has the match count ``n_items``, plus the ``item_id`` and ``containment`` of the item
    with the highest containment, breaking ties by smallest ID. Clean rows have 0, null and 0.
    """
    best_match = F.min(F.struct(-F.col("containment"), "item_id"))
    leaks_by_doc = find_leaks(docs, benchmark, containment).groupBy(*DOCUMENT_KEYS)
    leaks_by_doc = leaks_by_doc.agg(
        F.count("*").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        F.max("containment").alias("containment"),
    )
    joined = join_summary(
        select_keyed_text(docs),
        broadcast_if_small(stored(leaks_by_doc, "leaks")),
        DOCUMENT_KEYS,
        "left",
    )
    return joined.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT_THRESHOLD
) -> DataFrame:
    """Drop the documents matched by ``find_leaks``, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, containment))
