"""Test near-duplicate detection against a brute-force reference. Inline texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gridmix.llm import jobs, near_duplicates
from gridmix.llm.components import find_connected_components
from gridmix.llm.definitions import load_sql_definition
from gridmix.llm.near_duplicates import (
    LshParams,
    drop_near_duplicates,
    find_near_duplicates,
)
from gridmix.llm.words import Shingles, distinct, shingles, split_words
from tests.builders import create_dataframe
from tests.compare import assert_tables_equal, rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    prose,
    run_sql_on_documents,
    track_intermediate_row_counts,
    words,
)

REFERENCE_SQL = load_sql_definition("near_duplicate_groups")


def test_shingles_preserve_word_order_and_document_boundaries():
    texts = [
        "a b c d e a b c d e",
        "",
        "a b",
        "b a",
        " a\x0b\r\nb ",
        "a\u00a0b",
        "a b c d e",
    ]
    shingle_sets = distinct(shingles(split_words(pa.array(texts))))
    assert shingle_sets.counts.tolist() == [5, 0, 1, 1, 1, 1, 1]
    ab, ba, ab_whitespace, ab_nbsp, abcde = shingle_sets.hashes[5:]
    assert (
        ab == ab_whitespace
        and len({ab, ba, ab_nbsp, abcde}) == 4
        and abcde in shingle_sets.hashes[:5]
    )


def test_lsh_miss_rate_matches_theoretical_probability():
    hashes = np.random.default_rng(1).integers(
        1 << 64, size=(3000, 40), dtype=np.uint64
    )
    lsh_params = LshParams(halves=3)
    left, right = (
        Shingles(part.ravel(), np.full(3000, 35))
        for part in (hashes[:, :35], hashes[:, 5:])
    )
    key_matches = lsh_params.half_keys(left) == lsh_params.half_keys(right)
    is_candidate = key_matches[:, 0::2].any(axis=1) & key_matches[:, 1::2].any(axis=1)
    assert 1 - is_candidate.mean() == pytest.approx(
        lsh_params.miss_probability(0.75), abs=0.025
    )
    assert LshParams().miss_probability(0.75) < 4e-6


def test_finds_connected_components_across_edge_blocks(spark):
    chain = random.Random(0).sample(range(-500, 500), 40)
    edges = [*zip(chain, chain[1:]), *[(2000, leaf) for leaf in range(1000, 1100)]]
    actual = find_connected_components(
        create_dataframe(spark, "one bigint, other bigint", edges), block_edges=50
    )
    expected_star = [(node, 1000) for node in [*range(1000, 1100), 2000]]
    assert (
        rows(actual) == [(node, min(chain)) for node in sorted(chain)] + expected_star
    )


def test_near_duplicate_groups_job_matches_reference_sql(spark, medium_data):
    docs = jobs.read_corpus_table(spark, medium_data, "documents")
    assert_tables_equal(
        jobs.near_duplicate_groups(spark, medium_data),
        run_sql_on_documents(REFERENCE_SQL, docs),
    )


def test_finds_pairs_at_threshold_in_chains_and_with_shared_passage(spark):
    chain_words = words("line", 400)
    passage = prose("passage", 104)
    texts = [
        " ".join(chain_words[start : start + 74]) for start in [*range(0, 200, 10), 201]
    ]
    # Any two of these texts share 100 of 140 shingles. Near-duplicate pairs share 103 of 137
    # and are not connected through any pivot.
    for n in range(120):
        pair_phrase = prose(("twin", n // 2), 3 if n < 80 else 2)
        texts.append(
            f"{passage} {pair_phrase} {prose(n, 20 - len(pair_phrase.split()))}"
        )
    texts += ["Two WORDS", "two\twords", "two wörds", "two wÖrds"]
    docs = documents(spark, texts)
    actual = find_near_duplicates(docs).drop("text_hash")
    assert_tables_equal(actual, run_sql_on_documents(REFERENCE_SQL, docs))
    assert actual.filter("kept").count() == 2 + 40 + 40 + 3


def test_candidate_pairs_per_document_stay_bounded_for_large_groups(spark, monkeypatch):
    row_counts = track_intermediate_row_counts(near_duplicates, monkeypatch)
    near_copies = [f"{prose('original', 80)} {prose(n, 2)}" for n in range(2000)]
    # Near misses share a passage but fall just below the similarity threshold.
    # Each extended text matches at least the shortest one.
    near_misses = [
        f"{prose('passage', 64)} {prose(n, 12 + n % 9)}" for n in range(2000)
    ]
    extended = [f"{prose('notice', 64)} {prose(n, 1 + n % 19)}" for n in range(2000)]
    actual = find_near_duplicates(
        documents(spark, near_copies + near_misses + near_misses[:1] * 2000 + extended)
    )
    expected = [0] * 2000 + list(range(2000, 4000)) + [2000] * 2000 + [6000] * 2000
    assert [
        component for _, component in rows(actual, "doc_id", "component_id")
    ] == expected
    assert row_counts["stars"] < 30 * 6000 and row_counts["bridges"] < 2000


def test_groups_all_edge_case_rows_and_keeps_one_per_component(spark):
    docs = make_edge_case_documents(
        spark, [(7, prose("no id", 61), "web"), (8, prose("long", 29_000), "web")]
    )
    assert rows(find_near_duplicates(docs).drop("text_hash")) == [
        *[(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)],
        (4, 29_996, 4, True),
        *[(5, 56, 5, True)] * 2,
        (6, 1, 6, True),
        (6, 56, 6, True),
        (7, 57, 7, True),
        (8, 28_996, 4, False),
        (None, 56, 7, False),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in rows(deduplicated, "doc_id")] == [
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        7,
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicates(documents(spark, []))) == []
