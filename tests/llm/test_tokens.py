"""Test token IDs and counts against the `tokenizers` library. Edge-case texts are synthetic."""

import json
import random
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridmix.llm import jobs, token_counts, tokenizing
from gridmix.llm.token_counts import count_tokens
from gridmix.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_edge_case_documents, prose

TOKENIZERS = [jobs.COUNTING_TOKENIZER, jobs.PACKING_TOKENIZER]
FRAGMENTS = [
    *(" ", "  ", "\n", "\t", "\u00a0", "\u0085", "\u2003", "\u3000", "\x1f"),
    *(
        "a",
        "The",
        " the",
        "12",
        "7",
        "'",
        "'ll",
        "'s",
        "l",
        ".",
        "!?",
        "<|",
        "<|endoftext|>",
    ),
    *("é", "e\u0301", "\u0301", "İ", "ΟΣ", "語", "\U0001f600"),
]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Path(resolve_tokenizer_path(name)).read_text())


def ids(text: str | None, name: str = jobs.COUNTING_TOKENIZER) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)
    )
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    actual = encoder(name).encode(pa.array(["skipped", *texts])[1:])
    assert actual.to_pylist() == [ids(text, name) for text in texts]


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 0)
    texts = [prose(1), prose(1) + prose(2)]
    for text in texts:
        assert encoder(jobs.COUNTING_TOKENIZER).encode(
            pa.array([text])
        ).to_pylist() == [ids(text)]


def test_encodes_whole_text_when_tokenizer_merges_across_spaces():
    vocabulary = {"a": 0, " ": 1, "a ": 2}
    model = {"type": "BPE", "vocab": vocabulary, "merges": [["a", " "]]}
    config = {
        "model": model,
        "added_tokens": [],
        "normalizer": None,
        "pre_tokenizer": None,
    }
    assert Encoder(json.dumps(config)).encode(pa.array(["a a"])).to_pylist() == [[2, 0]]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_token_counts_are_exact_across_arbitrary_chunk_boundaries(spark, name):
    texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=200)) for seed in range(400)
    ]
    actual = count_tokens(documents(spark, texts), resolve_tokenizer_path(name), 67, 45)
    expected = [(doc_id, len(ids(text, name))) for doc_id, text in enumerate(texts)]
    assert rows(actual, "doc_id", "n_tokens") == expected


def test_retries_with_larger_overlap_only_for_texts_without_splice_point(
    spark, monkeypatch
):
    attempts = []
    original_splice = token_counts._spliced

    def record_and_splice(texts, encoder, stride, overlap):
        attempts.append((texts.count(), overlap))
        return original_splice(texts, encoder, stride, overlap)

    monkeypatch.setattr(token_counts, "_spliced", record_and_splice)
    texts = [prose(1, 900), prose(2, 160) + "a" * 300 + prose(3, 900), "ab" * 1500]
    actual = count_tokens(
        documents(spark, texts),
        resolve_tokenizer_path(jobs.COUNTING_TOKENIZER),
        1000,
        80,
    )
    assert rows(actual, "doc_id", "n_tokens") == [
        (n, len(ids(t))) for n, t in enumerate(texts)
    ]
    assert attempts == [(3, 80), (2, 640), (1, 5120)]


def test_counts_tokens_for_all_edge_case_rows(spark):
    path = resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)
    extra_long_rows = [
        EDGE_CASE_ROWS[3],
        (None, *EDGE_CASE_ROWS[3][1:]),
        (7, "\U0001f600 " * 20_000, None),
    ]
    expected = [
        (n, len((t or "").encode()), len(ids(t)))
        for n, t, _ in EDGE_CASE_ROWS + extra_long_rows
    ]
    assert Counter(
        rows(count_tokens(make_edge_case_documents(spark, extra_long_rows), path))
    ) == Counter(expected)
    assert rows(count_tokens(documents(spark, []), path)) == []


def test_token_counts_job_matches_reference_tokenizer(spark, small_data):
    texts = rows(
        jobs.read_corpus_table(spark, small_data, "documents"), "doc_id", "text"
    )
    expected = [
        (n, len(text.encode()), len(ids(text)), len(ids(text)) > 1024)
        for n, text in texts
    ]
    assert rows(jobs.token_counts(spark, small_data)) == expected
