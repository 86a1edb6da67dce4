"""Surface-level text statistics that separate prose from noise in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridmix.llm.batches import byte_view, segment_ids, segment_offsets, segment_sums
from gridmix.llm.words import Shingles, Words, distinct, split_words
from gridmix.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_BYTE_CLASSES = {
    "letter": [*string.ascii_letters.encode(), *range(128, 256)],
    "capital": list(string.ascii_uppercase.encode()),
    "digit": list(string.digits.encode()),
    "space": list(string.whitespace.encode()),
    "stop": list(b".,;:"),
    "exclamation": list(b"!?"),
    "symbol": list(b"#$%&*+=@^_~"),
    "markup": list(b"/<>[\\]{|}"),
}


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = byte_view(texts)
    counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    shares = _safe_ratio(counts, np.diff(offsets)[:, None])
    stats = {
        f"{name}_share": shares[:, codes].sum(axis=1)
        for name, codes in _BYTE_CLASSES.items()
    }
    return stats | {
        "byte_entropy": -(shares * np.log2(np.where(counts, shares, 1))).sum(axis=1)
    }


def _word_statistics(words: Words) -> dict[str, np.ndarray]:
    def mean_per_text(vocab_values: pa.Array) -> np.ndarray:
        values = vocab_values.to_numpy(zero_copy_only=False)[words.codes]
        return _safe_ratio(segment_sums(values, words.counts), words.counts)

    lengths = pc.utf8_length(words.vocabulary)
    return {
        "log_words": np.log1p(words.counts),
        "mean_word_length": mean_per_text(lengths),
        "short_word_share": mean_per_text(pc.less_equal(lengths, 3)),
        "long_word_share": mean_per_text(pc.greater(lengths, 20)),
        "shouted_word_share": mean_per_text(pc.utf8_is_upper(words.vocabulary)),
        "plain_word_share": mean_per_text(
            pc.utf8_is_alpha(pc.ascii_rtrim(words.vocabulary, ".,;:"))
        ),
        "letterless_word_share": mean_per_text(
            pc.match_substring_regex(words.vocabulary, r"^\PL+$")
        ),
    }


def _repetition_statistics(words: Words) -> dict[str, np.ndarray]:
    text_starts = segment_offsets(words.counts)[words.counts > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[text_starts] = 0
        return shifted

    def duplicate_ratio(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(
            words.counts - distinct(Shingles(values, words.counts)).counts, words.counts
        )

    base = np.uint64(len(words.vocabulary) + 1)
    unigrams = words.codes.astype(np.uint64) + np.uint64(1)
    bigrams = lag(unigrams) * base + unigrams
    return {
        "stutter_share": _safe_ratio(
            segment_sums(unigrams == lag(unigrams), words.counts), words.counts
        ),
        "repeated_word_share": duplicate_ratio(unigrams),
        "repeated_pair_share": duplicate_ratio(bigrams),
        "repeated_triple_share": duplicate_ratio(lag(bigrams) * base + unigrams),
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(lines_by_text.flatten())
    is_nonempty = pc.binary_length(lines).to_numpy() > 0
    text_indices = segment_ids(lines_by_text.value_lengths().to_numpy())[is_nonempty]
    lines = lines.filter(is_nonempty)
    counts = np.bincount(text_indices, minlength=len(texts))
    codes = lines.dictionary_encode().indices.to_numpy()
    data, offsets = byte_view(lines)
    ends_sentence = np.isin(data[offsets[1:] - 1], list(b'.!?"'))
    return {
        "log_line_length": np.log1p(
            _safe_ratio(segment_sums(np.diff(offsets), counts), counts)
        ),
        "finished_line_share": _safe_ratio(segment_sums(ends_sentence, counts), counts),
        "repeated_line_share": _safe_ratio(
            counts - distinct(Shingles(codes, counts)).counts, counts
        ),
    }


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return statistics keyed by name, with one value per text. All are 0 for an empty text."""
    words = split_words(texts)
    word_stats = _word_statistics(words) | _repetition_statistics(words)
    return _byte_statistics(texts) | word_stats | _line_statistics(texts)
