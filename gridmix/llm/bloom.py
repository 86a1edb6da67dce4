"""A Bloom filter of 64-bit hashes, built with Spark and probed with NumPy."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmix.llm.words import generate_hash_multipliers
from gridmix.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_BYTES = 1 << 27

_BYTES_PER_MEMBER = 8
_HASH_MULTIPLIERS = generate_hash_multipliers(5, seed=1)


def _locate_bits(
    hashes: np.ndarray, multiplier: np.uint64, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index and bit mask for one of the filter's hash functions."""
    bit_index = (hashes * multiplier) >> np.uint64(59 - words.bit_length())
    return (bit_index >> np.uint64(6)).view(np.int64), np.uint64(1) << (
        bit_index & np.uint64(63)
    )


def _set_bits(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for multiplier in _HASH_MULTIPLIERS:
            word_index, mask = _locate_bits(
                batch[0].to_numpy().view(np.uint64), multiplier, words
            )
            yield pa.record_batch({"word": word_index, "bits": mask.view(np.int64)})


def build_bloom_filter(hashes: DataFrame, max_bytes: int = MAX_BYTES) -> Broadcast:
    """Build and broadcast a Bloom filter of at most ``max_bytes`` from a single column of hashes.

    Exceeding the capacity for that size raises the false positive rate but causes no false negatives.
    """
    num_bytes = min(max(2 * _BYTES_PER_MEMBER * hashes.count(), 8), max_bytes)
    words = 1 << (num_bytes // 8).bit_length() - 1
    masks = hashes.mapInArrow(
        partial(_set_bits, words=words), "word bigint, bits bigint"
    )
    nonzero_words = masks.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(words, np.uint64)
    bits[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    return hashes.sparkSession.sparkContext.broadcast(bits)


def probe_bloom_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that the filter might contain."""
    indices = np.arange(len(hashes))
    for multiplier in _HASH_MULTIPLIERS:
        word_index, mask = _locate_bits(hashes, multiplier, len(bits))
        hits = np.flatnonzero(bits[word_index] & mask)
        hashes, indices = hashes[hits], indices[hits]
    return indices
