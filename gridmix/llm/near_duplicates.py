"""Near-duplicate detection using MinHash LSH with tensored banding and exact verification.

Standard banding needs independent minhashes for every hash table. Here each document has two small
collections of half keys, and each table's key combines one half from each collection (Christiani,
"Fast Locality-Sensitive Hashing Frameworks for Approximate Near Neighbor Search", 2019). With the
defaults, 256 tables need only 64 minhashes instead of 1,024.

Buckets are neither expanded into all pairs nor capped in size:

1. Documents with identical shingle sets are collapsed into one node.
2. Each bucket's members are verified against two pivots, in linear time. A random pivot connects
   groups of near duplicates, and the smallest set connects texts that add little to a shared passage.
3. If a pivot's members still span multiple components, as when texts share only a passage, an
   exact prefix filter finds the pairs among them that could still link two components.

Before its full shingle sets are joined, a pair must pass an exact bound from their parity bitmaps
(Sandes et al., "Bitmap Filter", 2020), which has no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.llm.batches import (
    to_list_array,
    iter_batch_slices,
    segment_ids,
    segment_offsets,
    append_columns,
)
from gridmix.llm.components import find_connected_components
from gridmix.llm.documents import (
    DOCUMENT_KEYS,
    select_keyed_text,
    filter_kept_documents,
)
from gridmix.llm.words import (
    SHINGLE_WORDS,
    Shingles,
    distinct,
    mix64,
    generate_hash_multipliers,
    shingles,
    split_words,
)
from gridmix.operators.joins import (
    BROADCAST_ROWS,
    HotKeys,
    join_summary,
    join_totals,
    broadcast_if_small,
)
from gridmix.operators.shipping import register_pickle_by_value
from gridmix.storage.workspace import stored

register_pickle_by_value(__name__)

SIMILARITY_PERCENT = 75

_PAIRS_PER_TASK = 512
_WINDOW_ROWS = 1024
_SAMPLING_DIVISOR = 64
_BITMAP_WORDS = 16


@dataclass(frozen=True)
class LshParams:
    """LSH parameters: two collections of ``halves`` half keys of ``half_length`` minhashes each."""

    halves: int = 16
    half_length: int = 2
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets share no bucket (4e-6 at 0.75 with the defaults)."""
        return 1 - (1 - (1 - similarity**self.half_length) ** self.halves) ** 2

    def half_keys(self, shingle_sets: Shingles) -> np.ndarray:
        """Return one row of half keys per set. A key's lowest bit identifies its collection."""
        multipliers = generate_hash_multipliers(
            2 * self.halves * self.half_length, self.seed
        )
        non_empty = shingle_sets.counts > 0
        offsets = segment_offsets(shingle_sets.counts)[non_empty]
        keys = np.zeros((len(non_empty), 2 * self.halves), np.uint64)
        for key_index, key_multipliers in enumerate(
            multipliers.reshape(-1, self.half_length)
        ):
            key = np.zeros(len(offsets), np.uint64)
            for multiplier in key_multipliers:
                key = mix64(
                    key ^ np.minimum.reduceat(shingle_sets.hashes * multiplier, offsets)
                )
            keys[non_empty, key_index] = key << np.uint64(1) | np.uint64(key_index % 2)
        return keys.view(np.int64)


def _build_shingle_sets(texts: pa.Array, width: int) -> Shingles:
    return distinct(shingles(split_words(pc.ascii_lower(texts)), width))


def _sign(
    batches: Iterator[pa.RecordBatch], width: int, banding: LshParams
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_batch_slices(batches):
        shingle_sets = _build_shingle_sets(texts, width)
        hashes_per_doc = np.split(
            shingle_sets.hashes, segment_offsets(shingle_sets.counts)[1:]
        )
        keys = banding.half_keys(shingle_sets)
        yield append_columns(
            batch,
            size=shingle_sets.counts,
            digest=pa.array(map(xxhash.xxh3_128_digest, hashes_per_doc), pa.binary()),
            halves=to_list_array(keys.ravel(), np.full(len(keys), keys.shape[1])),
        )


def _build_bitmaps(shingle_sets: Shingles) -> pa.ListArray:
    """Build a parity bitmap for each set by toggling one bit per shingle."""
    bitmaps = np.zeros(len(shingle_sets.counts) * _BITMAP_WORDS, np.uint64)
    word_index, bit_index = np.divmod(
        shingle_sets.hashes % np.uint64(64 * _BITMAP_WORDS), np.uint64(64)
    )
    indices = segment_ids(shingle_sets.counts) * _BITMAP_WORDS + word_index.view(
        np.int64
    )
    np.bitwise_xor.at(bitmaps, indices, np.uint64(1) << bit_index)
    return to_list_array(
        bitmaps.view(np.int64), np.full(len(shingle_sets.counts), _BITMAP_WORDS)
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_batch_slices(batches):
        shingle_sets = _build_shingle_sets(texts, width)
        hash_lists = to_list_array(
            shingle_sets.hashes.view(np.int64), shingle_sets.counts
        )
        yield append_columns(
            batch,
            size=shingle_sets.counts,
            bitmap=_build_bitmaps(shingle_sets),
            shingles=hash_lists,
        )


def _filter_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep exactly the rows whose key is shared by multiple nodes, and add its ``commonness``.

    ``commonness`` is the key's node count, computed in one shuffle. Hot keys detected in a sample
    of the nodes are certain to be shared, so their rows are salted and use the sample's estimate.
    """
    sample = df.filter(F.pmod(F.xxhash64("node"), _SAMPLING_DIVISOR) == 0)
    estimates = sample.groupBy(key).agg(
        (F.count("*") * _SAMPLING_DIVISOR).alias("estimate")
    )
    hot_keys = estimates.filter(F.col("estimate") > _WINDOW_ROWS).orderBy(
        F.desc("estimate"), key
    )
    salted = df.join(F.broadcast(hot_keys.limit(BROADCAST_ROWS)), key, "left")
    salted = salted.withColumn(
        "salt", F.when(F.col("estimate").isNotNull(), F.col("node"))
    )
    frequency = F.coalesce(
        "estimate", F.count("*").over(Window.partitionBy(key, "salt"))
    )
    return salted.withColumn("commonness", frequency).filter(F.col("commonness") > 1)


def _build_star_edges(nodes: DataFrame, banding: LshParams) -> DataFrame:
    """Build candidate edges from each ``node`` to every pivot (``partner``) of its LSH buckets."""
    # A table key can be shared only if both halves are, so most are pruned before being generated.
    shared_halves = _filter_shared_keys(
        nodes.select("node", "size", F.explode("halves").alias("half")), "half"
    )
    is_first = F.col("half").bitwiseAND(1) == 0
    half_keys = shared_halves.groupBy("node", "size").agg(
        F.collect_list(F.when(is_first, F.col("half"))).alias("firsts"),
        F.collect_list(F.when(~is_first, F.col("half"))).alias("seconds"),
    )
    # One pivot per bucket preserves recall, so only likely duplicates are compared with the second.
    is_likely_duplicate = F.size("firsts") + F.size("seconds") >= banding.halves
    node_cols = ["node", "size", "is_alike"]
    members = (
        stored(half_keys.withColumn("is_alike", is_likely_duplicate), "half-keys")
        .select(*node_cols, "seconds", F.explode("firsts").alias("first"))
        .select(*node_cols, "first", F.explode("seconds").alias("second"))
        .select(*node_cols, F.xxhash64("first", "second").alias("bucket"))
    )
    # All buckets select pivots by the same orderings, so each node has few distinct pivots.
    node_hash = F.xxhash64("node")
    size_sort_key = F.shiftleft("size", 32) + F.shiftrightunsigned(node_hash, 32)
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("members"),
        F.min_by("node", size_sort_key).alias("smallest"),
        F.when(F.count("*") > 2, F.min_by("node", node_hash)).alias("drawn"),
    )
    buckets = stored(buckets.filter(F.col("members") > 1), "buckets")
    pivots = F.array("smallest", F.when(F.col("is_alike"), F.col("drawn")))
    star_edges = join_totals(members, buckets, ["bucket"], "members")
    star_edges = star_edges.select("node", F.explode(pivots).alias("partner"))
    return stored(
        star_edges.filter(F.col("node") != F.col("partner")).distinct(), "stars"
    )


def _build_candidate_shingle_sets(
    docs: DataFrame, nodes: DataFrame, star_edges: DataFrame, width: int
) -> DataFrame:
    """Recompute ``shingles`` from the text of each node that appears in a candidate pair."""
    endpoints = star_edges.select(
        F.explode(F.array("node", "partner")).alias("node")
    ).distinct()
    candidates = stored(
        nodes.join(endpoints, "node").select(*DOCUMENT_KEYS, "node"), "candidates"
    )
    texts = join_summary(
        select_keyed_text(docs), broadcast_if_small(candidates), DOCUMENT_KEYS
    )
    texts = texts.select("node", "text").distinct()
    schema = "node bigint, size bigint, bitmap array<bigint>, shingles array<bigint>"
    return stored(
        texts.mapInArrow(partial(_shingle_batches, width=width), schema), "shingle-sets"
    )


def _meets_jaccard_threshold(overlap: Column, threshold_pct: int) -> Column:
    """Return whether ``overlap`` is at least ``threshold_pct`` percent of the union with ``other``."""
    return 100 * overlap >= threshold_pct * (
        F.col("size") + F.col("other.size") - overlap
    )


def _passes_bitmap_filter(threshold_pct: int) -> Column:
    """Return whether two sets could match, given that each differing bit is an unshared shingle."""
    bitmap = F.col("bitmap")
    other_bitmap = F.col("other.bitmap")
    hamming_distance = sum(
        F.bit_count(bitmap[i].bitwiseXOR(other_bitmap[i])) for i in range(_BITMAP_WORDS)
    )
    max_overlap = F.shiftright(
        F.col("size") + F.col("other.size") - hamming_distance, 1
    )
    return _meets_jaccard_threshold(
        F.least("size", "other.size", max_overlap), threshold_pct
    )


def _filter_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, column: str, condition: Column
) -> DataFrame:
    """Filter pairs by a condition on both sets' ``column``. The partner's value is in ``other``."""
    node_side = pairs.join(shingle_sets.select("node", "size", column), "node")
    partner_side = shingle_sets.select(
        F.col("node").alias("partner"), F.struct("size", column).alias("other")
    )
    hot_keys = HotKeys(pairs, ["partner"], _PAIRS_PER_TASK)
    joined = hot_keys.join(node_side, partner_side, ["partner"], F.col("node"))
    return joined.filter(condition).select("node", "partner")


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Keep the (``node``, ``partner``) pairs whose exact Jaccard similarity meets the threshold."""
    overlap = F.size(F.array_intersect("shingles", "other.shingles")).cast("bigint")
    return _filter_pairs(
        pairs,
        shingle_sets,
        "shingles",
        _meets_jaccard_threshold(overlap, threshold_pct),
    )


def _find_unresolved_members(star_edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for all members of stars that span multiple components."""
    members = star_edges.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    pivot_stats = members.groupBy("partner").agg(
        F.count("*").alias("members"), (F.min("root") != F.max("root")).alias("divided")
    )
    unresolved_pivots = stored(pivot_stats.filter("divided"), "divided-stars")
    unresolved = join_totals(members, unresolved_pivots, ["partner"], "members").select(
        "node", "root"
    )
    return stored(unresolved.distinct(), "unsettled")


def _build_prefix_index(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Index each set's rarest shingles, with ``left`` counting the shingles from each one onward.

    If two sets match, all their shared shingles sort at or after the rarest shared one in both
    sets (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
    Shingles from a common passage sort last, so they generate no candidates on their own.
    """
    node_shingles = shingle_sets.select("node", F.explode("shingles").alias("shingle"))
    by_frequency_desc = F.sort_array(
        F.collect_list(F.struct(-F.col("commonness"), "shingle"))
    )
    shared = (
        _filter_shared_keys(node_shingles, "shingle")
        .groupBy("node")
        .agg(by_frequency_desc["shingle"].alias("shared"))
    )
    min_overlap = F.expr(f"({threshold_pct} * size + 99) div 100")
    prefix = F.slice("shared", min_overlap.cast("int"), F.size("shared")).alias(
        "prefix"
    )
    prefixes = shingle_sets.join(shared, "node").filter(F.size("shared") >= min_overlap)
    prefixes = stored(
        prefixes.select("node", "root", "size", "bitmap", prefix), "prefixes"
    )
    postings = prefixes.select("*", F.posexplode("prefix").alias("place", "shingle"))
    return postings.withColumn("left", min_overlap + F.col("place")).drop(
        "prefix", "place"
    )


def _find_cross_component_candidates(
    prefixes: DataFrame, threshold_pct: int
) -> DataFrame:
    """Find candidate pairs that share a prefix shingle but belong to different components.

    The component with the most postings for a shingle is never self-joined, even in intermediate
    results. Sets that cannot meet the threshold against the shingle's smallest set are pruned.
    """
    component_stats = prefixes.groupBy("shingle", "root").agg(
        F.count("*").alias("rows"), F.min("size").alias("size")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.count("*").alias("roots"),
        F.sum("rows").alias("rows"),
        F.max_by("root", "rows").alias("main_root"),
        F.struct(F.min("size").alias("size")).alias("other"),
    )
    shared_shingles = stored(
        shingle_stats.filter(F.col("roots") > 1), "contested-shingles"
    )
    postings = join_totals(prefixes, shared_shingles, ["shingle"], "rows")
    postings = stored(
        postings.filter(_meets_jaccard_threshold(F.col("left"), threshold_pct)).drop(
            "other"
        ),
        "postings",
    )
    minority_postings = postings.filter(F.col("root") != F.col("main_root"))
    other = F.struct("node", "root", "size", "bitmap", "left").alias("other")
    hot_keys = HotKeys(postings, ["shingle"], _PAIRS_PER_TASK)
    joined = hot_keys.join(
        postings, minority_postings.select("shingle", other), ["shingle"], F.col("node")
    )
    is_canonical = (F.col("root") == F.col("main_root")) | (
        F.col("root") < F.col("other.root")
    )
    can_match = _meets_jaccard_threshold(
        F.least("left", "other.left"), threshold_pct
    ) & _passes_bitmap_filter(threshold_pct)
    pairs = joined.filter(is_canonical & can_match).select(
        "node", F.col("other.node").alias("partner")
    )
    return stored(pairs.distinct(), "bridges")


def _cluster_similar_nodes(
    star_edges: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the connected component ``root`` of every node that has a verified match."""
    candidates = stored(
        _filter_pairs(
            star_edges, shingle_sets, "bitmap", _passes_bitmap_filter(threshold_pct)
        ),
        "likely-links",
    )
    components = find_connected_components(
        _verify_pairs(candidates, shingle_sets, threshold_pct)
    )
    unresolved = _find_unresolved_members(star_edges, components)
    if unresolved.isEmpty():
        return components
    prefixes = _build_prefix_index(
        shingle_sets.join(broadcast_if_small(unresolved), "node"), threshold_pct
    )
    cross_component_pairs = _find_cross_component_candidates(prefixes, threshold_pct)
    if cross_component_pairs.isEmpty():
        return components
    return find_connected_components(
        components.union(
            _verify_pairs(cross_component_pairs, shingle_sets, threshold_pct)
        )
    )


def find_near_duplicates(
    docs: DataFrame,
    threshold_pct: int = SIMILARITY_PERCENT,
    width: int = SHINGLE_WORDS,
    banding: LshParams = LshParams(),
) -> DataFrame:
    """Cluster documents with a word-shingle Jaccard similarity of at least ``threshold_pct`` percent.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    forms one shingle. Returns for each row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id in its component), a ``kept`` flag and ``text_hash``. Every match is verified on the
    full shingle sets. ``banding`` determines the false negative rate and needs more half keys for a
    lower ``threshold_pct``.

    Null, empty or blank texts have no shingles, match nothing and are kept. Each component keeps
    the row with the smallest id, with nulls last and ties broken by the smaller ``text_hash``.
    Identical rows get the same ``kept`` value. Other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    signatures = select_keyed_text(docs).mapInArrow(
        partial(_sign, width=width, banding=banding),
        "doc_id bigint, text_hash bigint, size bigint, digest binary, halves array<bigint>",
    )
    signatures = stored(signatures, "signatures")
    sort_key = F.struct(F.col("doc_id").isNull(), *DOCUMENT_KEYS)
    non_empty_docs = signatures.filter(F.col("size") > 0)
    nodes = non_empty_docs.groupBy("digest", "size").agg(
        F.min(sort_key).alias("best"),
        F.count("*").alias("rows"),
        F.first("halves").alias("halves"),
    )
    nodes = stored(
        nodes.withColumn("node", F.monotonically_increasing_id()), "distinct-sets"
    )
    keyed_nodes = nodes.select(
        "node", "size", "halves", *[f"best.{name}" for name in DOCUMENT_KEYS]
    )
    star_edges = _build_star_edges(keyed_nodes, banding)
    components = _cluster_similar_nodes(
        star_edges,
        _build_candidate_shingle_sets(docs, keyed_nodes, star_edges, width),
        threshold_pct,
    )

    linked_nodes = nodes.join(components, "node")
    leaders = linked_nodes.groupBy("root").agg(
        F.min("best").alias("leader"), F.count("*").alias("nodes")
    )
    node_leaders = join_totals(
        linked_nodes, stored(leaders, "leaders"), ["root"], "nodes"
    )
    groups = nodes.join(node_leaders.select("node", "leader"), "node", "left")
    groups = groups.select(
        "digest", "rows", F.coalesce("leader", "best").alias("leader")
    )
    clustered_docs = join_totals(
        non_empty_docs, stored(groups, "groups"), ["digest"], "rows"
    ).drop("rows")
    empty_docs = signatures.filter(F.col("size") == 0).withColumn("leader", sort_key)
    return clustered_docs.unionByName(empty_docs).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("leader.doc_id").alias("component_id"),
        (F.col("leader") == sort_key).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold_pct: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Deduplicate to one row per ``find_near_duplicates`` component, preserving all columns."""
    return filter_kept_documents(docs, find_near_duplicates(docs, threshold_pct))
