"""Round-trip tests for sequence packing. All examples are synthetic."""

import math
import random
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from gridmix.llm import jobs, packing
from gridmix.llm.packing import (
    SequenceLimits,
    fill_sequences,
    pack_documents,
    pack_examples,
)
from gridmix.llm.tokenizing import resolve_tokenizer_path
from tests.builders import create_dataframe
from tests.compare import physical_plan, rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_edge_case_documents

EXAMPLES_SCHEMA = "doc_id bigint, ids array<int>, loss_mask array<boolean>"


def assert_valid_packing(segments: pd.DataFrame, limits: SequenceLimits) -> None:
    for _, sequence in segments.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]]
        assert (
            sequence.length.sum() <= limits.tokens and len(sequence) <= limits.segments
        )
        assert sequence.get("loss_tokens", sequence.length).sum() <= limits.loss_tokens


@pytest.fixture(scope="module")
def ended():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def test_selects_example_that_best_fits_remaining_capacity():
    # The long reply leaves token capacity but little loss-token capacity, so the prompt fits best.
    reply = (50, 1, 40)
    balanced = (40, 1, 10)
    prompt = (50, 1, 1)
    demands = np.array([balanced, prompt, reply])
    assert list(fill_sequences(demands, SequenceLimits(100, 8, 50))) == [[2, 1], [0]]


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(256, 64, 256),
        SequenceLimits(256, 3, 256),
        SequenceLimits(256, 8, 40),
    ],
)
def test_instruction_examples_round_trip_under_each_limit(spark, limits):
    rng, examples = random.Random(0), []
    for doc_id in range(600):
        prompt_length, reply_length = rng.choice(
            [5, 30, 90, 400 if doc_id % 50 == 0 else 9]
        ), rng.randint(1, 45)
        ids = [rng.randrange(2**31) for _ in range(prompt_length + reply_length)]
        examples.append((doc_id, ids, [False] * prompt_length + [True] * reply_length))
    segments = pack_examples(
        create_dataframe(spark, EXAMPLES_SCHEMA, examples), limits, pool_size=256
    ).toPandas()
    assert_valid_packing(segments, limits)

    by_example = segments.sort_values("start").groupby("doc_id")
    for (_, ids, mask), (_, example_segments) in zip(examples, by_example, strict=True):
        assert np.frombuffer(b"".join(example_segments.ids), "<u4").tolist() == ids
        assert (
            np.frombuffer(b"".join(example_segments.loss_mask), bool).tolist() == mask
        )
        assert (
            len(example_segments) == 1
            or len(ids) > limits.tokens
            or sum(mask) > limits.loss_tokens
        )
    min_sequences = max(
        segments.length.sum() / limits.tokens,
        len(segments) / limits.segments,
        segments.loss_tokens.sum() / limits.loss_tokens,
    )
    assert segments.sequence_id.nunique() <= 1.12 * min_sequences


def test_sequence_ids_stay_unique_across_tasks_after_coalesce(spark, monkeypatch):
    monkeypatch.setattr(packing, "_LEAST_TASK_BYTES", 1)
    examples = spark.range(40, numPartitions=4).selectExpr(
        "id AS doc_id", "array(1, 2, 3) AS ids", "array(true) AS loss_mask"
    )
    segments = pack_examples(examples, SequenceLimits(tokens=6)).coalesce(1).toPandas()
    assert_valid_packing(segments, SequenceLimits(tokens=6))
    assert segments.sequence_id.nunique() == 20


def test_null_and_missing_mask_entries_are_excluded_from_loss(spark):
    examples = [
        (1, [7, 8], None),
        (2, [7, None, 9], [True, True]),
        (3, None, [True]),
        (4, [], []),
    ]
    examples += [(None, [5], [None, True])] * 2
    segments = pack_examples(create_dataframe(spark, EXAMPLES_SCHEMA, examples))
    actual = rows(segments, "doc_id", "length", "loss_tokens")
    assert actual == [(1, 2, 0), (2, 2, 1), (None, 1, 0), (None, 1, 0)]


def test_packs_all_edge_case_rows(spark, ended):
    path = resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
    segments = pack_documents(
        make_edge_case_documents(spark), path, end_id=2
    ).toPandas()
    assert_valid_packing(segments, SequenceLimits())
    packed_ids = np.frombuffer(b"".join(segments.ids), "<u4").tolist()
    assert sorted(packed_ids) == sorted(
        token for _, text, _ in EDGE_CASE_ROWS for token in ended(text)
    )
    assert rows(pack_documents(documents(spark, []), path, end_id=2)) == []


def test_packed_sequences_job_packs_tightly_without_shuffle(spark, small_data, ended):
    packed = jobs.packed_sequences(spark, small_data)
    assert "Exchange" not in physical_plan(packed)
    segments = packed.toPandas()
    assert_valid_packing(segments, jobs.SEQUENCE_LIMITS)
    assert segments.sequence_id.nunique() <= math.ceil(segments.length.sum() / 4096) + 1

    docs = jobs.read_corpus_table(spark, small_data, "documents")
    expected = []
    for doc_id, text in rows(docs, "doc_id", "text"):
        ids = np.array(ended(text), "<u4")
        for start in range(0, len(ids), 4096):
            segment = ids[start : start + 4096]
            expected.append(
                (doc_id, start, len(segment), zlib.crc32(segment), len(ids))
            )
    assert sorted(row[:5] for row in segments.itertuples(index=False)) == expected
