"""Fast batch tokenization that produces the same token ids as the ``tokenizers`` library."""

import json
import os
import string
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gridmix.llm.batches import to_list_array, to_string_array, byte_view, segment_sums
from gridmix.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_REMEMBERED_BYTES = 40 << 20
_WORDS_PER_CALL = 256

# Tokenizer steps that process each word independently of its neighbours.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_SPLIT = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def _get_component_steps(component: dict | None, sequence_key: str) -> list[dict]:
    return [] if component is None else component.get(sequence_key, [component])


def _splits_at_word_boundaries(config: dict) -> bool:
    """Return whether the tokenizer is known to split at every ``_find_word_boundaries`` offset."""
    pre_tokenizers = _get_component_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        bool(pre_tokenizers)
        and (
            pre_tokenizers[0] == _WORD_SPLIT
            or pre_tokenizers[0] | _BYTE_SPLIT == pre_tokenizers[0]
        )
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            step in _LOCAL_NORMALIZERS
            for step in _get_component_steps(config["normalizer"], "normalizers")
        )
        and not any(
            " " in token["content"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def _build_byte_mask(characters: Iterable[str]) -> np.ndarray:
    return np.isin(np.arange(256), list(map(ord, characters)))


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, punctuation_mask: np.ndarray
) -> np.ndarray:
    """Return the byte offsets at which texts can be split without changing their tokens.

    Besides the text boundaries in ``offsets``, these fall before a space that follows visible ASCII
    or a character in U+00C0 to U+07FF, and between an ASCII letter and a ``punctuation_mask`` byte.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (data[1:] == 0x20)
    punct_offsets = np.flatnonzero(punctuation_mask[data])
    is_boundary[punct_offsets] = _build_byte_mask(string.ascii_letters)[
        data[punct_offsets - 1]
    ]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Tokenizer wrapper that encodes without adding special tokens, truncating or padding.

    If the definition guarantees that words are tokenized independently, each distinct word is
    encoded once and cached, up to a fixed size in bytes. Otherwise texts are encoded whole.
    """

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        self._by_word = _splits_at_word_boundaries(config)
        added_token_chars = "".join(
            token["content"] for token in config["added_tokens"]
        )
        self._marks = _build_byte_mask(set(string.punctuation) - set(added_token_chars))
        self._words = [pa.array([], pa.large_string())]
        self._ids = [pa.array([], _TOKEN_IDS_TYPE)]
        self._remembered = 0

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying ``Tokenizer``, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        ids, codes, part_counts = self._encode_parts(texts)
        lengths = segment_sums(ids.value_lengths().to_numpy()[codes], part_counts)
        return to_list_array(ids.take(codes).flatten(), lengths)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        ids, codes, part_counts = self._encode_parts(texts)
        return segment_sums(ids.value_lengths().to_numpy()[codes], part_counts)

    def _encode_parts(
        self, texts: pa.Array
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return token id lists, each part's index into them, and the part count of each text."""
        if not self._by_word:
            encoded = [
                self.tokenizer.encode(t.as_py(), add_special_tokens=False).ids
                for t in texts
            ]
            return (
                pa.array(encoded, _TOKEN_IDS_TYPE),
                np.arange(len(texts)),
                np.ones(len(texts), int),
            )
        data, offsets = byte_view(texts)
        boundaries = _find_word_boundaries(data, offsets, self._marks)
        words = to_string_array(data, boundaries).dictionary_encode()
        # Build the hash table from this batch's words, the smaller side, and probe with the cache.
        matches = pc.index_in(pa.chunked_array(self._words), words.dictionary)
        cache_hits = matches.drop_null().to_numpy()
        cache_misses = np.setdiff1d(
            np.arange(len(words.dictionary)), cache_hits, assume_unique=True
        )
        new_words = words.dictionary.take(cache_misses)
        new_ids = self._encode_words(new_words)
        cached_ids = pa.chunked_array(self._ids).filter(matches.is_valid())
        ids = pa.concat_arrays([*cached_ids.chunks, new_ids])
        if len(new_words) and self._remembered < _REMEMBERED_BYTES:
            self._words.append(new_words)
            self._ids.append(new_ids)
            self._remembered += new_words.nbytes + new_ids.nbytes
        positions = np.argsort(np.r_[cache_hits, cache_misses])
        return (
            ids,
            positions[words.indices.to_numpy()],
            np.diff(np.searchsorted(boundaries, offsets)),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        id_arrays = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(word_list), _WORDS_PER_CALL):
            batch = word_list[start : start + _WORDS_PER_CALL]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            )
            id_arrays.append(to_list_array(np.array(encoding.ids, np.int32), lengths))
        return pa.concat_arrays(id_arrays)


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object, even where its class cannot be imported."""

    def __init__(self, content: object):
        self._content = content

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self._content),)


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file as an ``Encoder``, which Python workers reuse across tasks."""
    encoder = Encoder(Path(path).read_text(encoding="utf-8"))
    return spark.sparkContext.broadcast(_PickleByValue(encoder))
