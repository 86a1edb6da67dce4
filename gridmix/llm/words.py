"""Vectorized tokenization and word shingle hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gridmix.llm.batches import (
    to_string_array,
    byte_view,
    segment_ids,
    segment_positions,
    segment_offsets,
    segment_sums,
)
from gridmix.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SHINGLE_WORDS = 5

_SPACE = ord(" ")
_ASCII_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)],
    np.uint8,
)


class Words(NamedTuple):
    """Dictionary-encoded words: ordered ``codes`` into ``vocabulary``, with ``counts`` per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray


class Shingles(NamedTuple):
    """Concatenated 64-bit shingle ``hashes`` for a batch of texts, with ``counts`` per text."""

    hashes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace (space, and tab through carriage return)."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = (
        tokens if non_empty.all() else tokens.filter(non_empty)
    ).dictionary_encode()
    counts = segment_sums(non_empty, token_lists.value_lengths().to_numpy())
    return Words(encoded.dictionary, encoded.indices.to_numpy(), counts)


def replace_punctuation(texts: pa.Array) -> pa.Array:
    """Replace ASCII, Latin-1 and General Punctuation symbols and whitespace with ASCII spaces."""
    data, offsets = byte_view(texts)
    cleaned = _ASCII_PUNCTUATION_TO_SPACE[data]
    latin1_starts = np.flatnonzero(data == 0xC2)  # U+0080 to U+00BF
    general_starts = np.flatnonzero(data == 0xE2)
    general_starts = general_starts[
        data[general_starts + 1] == 0x80
    ]  # U+2000 to U+203F
    cleaned[latin1_starts[:, None] + np.arange(2)] = _SPACE
    cleaned[general_starts[:, None] + np.arange(3)] = _SPACE
    return to_string_array(cleaned, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def generate_hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate random odd multipliers, each defining one MinHash permutation of 64-bit hashes."""
    return np.random.default_rng(seed).integers(
        1 << 64, size=count, dtype=np.uint64
    ) | np.uint64(1)


def shingles(words: Words, width: int = SHINGLE_WORDS) -> Shingles:
    """Hash each ``width``-word shingle in order. Shorter texts yield one, and empty texts none."""
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    # Zero-pad each text so that a short text's shingle does not overlap the next text.
    padded = np.zeros(len(words.codes) + width * (len(words.counts) + 1), np.uint64)
    padded[np.arange(len(words.codes)) + width * segment_ids(words.counts)] = (
        vocab_hashes[words.codes]
    )
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset, multiplier in enumerate(generate_hash_multipliers(width, seed=0)):
        window_hashes += padded[offset : offset + len(window_hashes)] * multiplier
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = np.repeat(
        segment_offsets(words.counts + width), counts
    ) + segment_positions(counts)
    return Shingles(mix64(window_hashes[starts]), counts)


def distinct(batch: Shingles) -> Shingles:
    """Sort and deduplicate the shingles of each text."""
    hashes = batch.hashes.copy()
    starts = segment_offsets(batch.counts)
    for start, count in zip(starts.tolist(), batch.counts.tolist()):
        hashes[start : start + count].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[starts[batch.counts > 0]] = True
    return Shingles(hashes[is_first], segment_sums(is_first, batch.counts))
