"""Test containment search against a brute-force reference. Inline benchmark items are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa

from gridmix.llm import decontamination, jobs
from gridmix.llm.bloom import build_bloom_filter, probe_bloom_filter
from gridmix.llm.decontamination import drop_contaminated, find_leaks, flag_contaminated
from tests.builders import create_dataframe
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    prose,
    track_intermediate_row_counts,
    with_conflicting_columns,
    words,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_contaminated_pairs(
    docs: list[tuple], items: list[tuple]
) -> list[tuple]:
    def extract_shingles(text: str) -> set[tuple]:
        tokens = re.findall(r"[^\W_]+", text.lower())
        return {
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        }

    item_shingles = [(item_id, extract_shingles(text)) for item_id, text in items]
    doc_shingles = [(doc_id, extract_shingles(text)) for doc_id, text in docs]
    pairs = [
        (doc_id, item_id, len(item_set & doc_set) / len(item_set))
        for doc_id, doc_set in doc_shingles
        for item_id, item_set in item_shingles
    ]
    return [pair for pair in pairs if pair[2] >= 0.75]


def test_finds_benchmark_items_of_any_length_at_any_offset(spark):
    rng = random.Random(0)
    items = [
        (size, prose(("item", size), size))
        for size in (3, 5, 6, 12, 13, 20, 21, 37, 68, 404)
    ]
    texts = [items[0][1]]
    for seed in range(400):
        item_words = rng.choice(items)[1].split()
        prefix_length = 4 + round(
            (len(item_words) - 4) * rng.choice([1, 1, 0.8, 0.75, 0.7, 0.3])
        )
        filler = words(seed, rng.choice([0, 50, 3000]))
        offset = rng.randint(0, len(filler))
        texts.append(
            " ".join([*filler[:offset], *item_words[:prefix_length], *filler[offset:]])
        )
    texts.append("“" + ",\u00a0".join(items[5][1].upper().split()) + "” " + items[7][1])
    expected = brute_force_contaminated_pairs(list(enumerate(texts)), items)
    actual = find_leaks(
        documents(spark, texts), create_dataframe(spark, BENCHMARK_SCHEMA, items)
    )
    assert_rows_equal(rows(actual, "doc_id", "item_id", "containment"), expected)
    assert {0.75, 1.0} < {containment for *_, containment in expected}


def test_benchmark_leaks_job_matches_brute_force(spark, medium_data):
    docs = jobs.read_corpus_table(spark, medium_data, "documents")
    items = jobs.read_corpus_table(spark, medium_data, "benchmark")
    contaminated_ids = {
        doc_id
        for doc_id, *_ in brute_force_contaminated_pairs(
            rows(docs, "doc_id", "text"), rows(items)
        )
    }
    actual = rows(jobs.benchmark_leaks(spark, medium_data), "doc_id", "contaminated")
    assert contaminated_ids and actual == [
        (doc_id, doc_id in contaminated_ids) for (doc_id,) in rows(docs, "doc_id")
    ]


def test_common_phrase_does_not_inflate_candidate_pairs(spark, monkeypatch):
    row_counts = track_intermediate_row_counts(decontamination, monkeypatch)
    phrase = prose("which of the following", 12)
    items = [(item_id, f"{phrase} {prose(item_id, 20)}") for item_id in range(200)] + [
        (200, "yes")
    ]
    texts = [f"{prose(('page', n))} {phrase}" for n in range(200)] + [items[7][1]]
    actual = find_leaks(
        documents(spark, texts), create_dataframe(spark, BENCHMARK_SCHEMA, items)
    )
    assert (
        rows(actual, "doc_id", "item_id") == [(200, 7)]
        and row_counts["leak-candidates"] <= 200
    )


def test_drops_only_contaminated_edge_case_rows(spark):
    items = [
        (None, prose("no id", 20)),
        (1, None),
        (2, "?!"),
        *[(3, prose("first of an id"))] * 2,
    ]
    docs = make_edge_case_documents(spark)
    benchmark = with_conflicting_columns(
        create_dataframe(spark, BENCHMARK_SCHEMA, items)
    )
    flags = rows(flag_contaminated(docs, benchmark))
    assert len(flags) == docs.count()
    assert [row for row in flags if row[1]] == [
        (6, True, 1, 3, 1.0),
        (None, True, 1, None, 1.0),
    ]
    decontaminated = drop_contaminated(docs, benchmark)
    assert decontaminated.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in rows(decontaminated, "doc_id")] == [
        1,
        2,
        3,
        4,
        5,
        5,
        6,
    ]


def test_empty_inputs_report_no_contamination(spark):
    docs = documents(spark, [prose(1), None])
    items = create_dataframe(spark, BENCHMARK_SCHEMA, [(1, prose(1))])
    assert drop_contaminated(docs, items.limit(0)).count() == 2
    assert rows(flag_contaminated(docs.limit(0), items)) == []


def test_undersized_bloom_filter_has_no_false_negatives(spark):
    members, non_members = np.random.default_rng(0).integers(
        1 << 64, size=(2, 5000), dtype=np.uint64
    )
    hashes = spark.createDataFrame(pa.table({"hash": members.view(np.int64)}))
    default_filter = build_bloom_filter(hashes).value
    undersized_filter = build_bloom_filter(hashes, max_bytes=1000).value
    assert (
        len(probe_bloom_filter(default_filter, members))
        == len(probe_bloom_filter(undersized_filter, members))
        == 5000
    )
    assert (
        len(probe_bloom_filter(default_filter, non_members)) < 3
        and undersized_filter.nbytes <= 1000
    )
