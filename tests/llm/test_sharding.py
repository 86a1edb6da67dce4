"""Test shard assignment and per-shard source mixture. Inline texts are synthetic."""

import zlib
from collections import Counter

from pyspark.sql import functions as F

from gridmix.llm import jobs
from gridmix.llm.sharding import assign_shards, write_shards
from tests.builders import create_dataframe
from tests.compare import physical_plan, rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
)


def assert_shards_balanced_and_contiguous(
    assignments: list[tuple], num_shards: int
) -> None:
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, n) for shard in range(num_shards) for n in range(shard_sizes[shard])
    ]
    assert {
        shard_sizes[shard] - len(assignments) // num_shards
        for shard in range(num_shards)
    } <= {0, 1}


def test_shards_and_their_prefixes_match_source_mixture_regardless_of_partitioning(
    spark,
):
    source_sizes = {"hot": 2001, "news": 700, None: 250, "rare": 14}
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    docs = create_dataframe(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, "same", source) for n, source in enumerate(sources)],
    )
    assignments = rows(assign_shards(docs, 7), "shard", "slot", "source", "doc_id")
    assert_shards_balanced_and_contiguous([row[:2] for row in assignments], 7)
    for shard in range(7):
        shard_sources = [
            source
            for assigned_shard, _, source, _ in assignments
            if assigned_shard == shard
        ]
        for prefix in (shard_sources, shard_sources[:50]):
            for source, size in source_sizes.items():
                assert abs(prefix.count(source) - size * len(prefix) / len(sources)) < 2

    repartitioned = assign_shards(docs.repartition(5), 7)
    assert rows(repartitioned, "shard", "slot", "source", "doc_id") == assignments
    reseeded = rows(assign_shards(docs, 7, seed=1), "shard", "slot", "source", "doc_id")
    assert len(set(reseeded) & set(assignments)) < 20


def test_shuffles_full_rows_only_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = physical_plan(assign_shards(documents(spark, ["a", "b"]), 2))
    # One exchange per join side (full rows and shard assignments), plus one to rank assignments.
    assert plan.count("Exchange hashpartitioning") == 3


def test_assigns_slots_to_all_edge_case_rows_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark)
    sharded = assign_shards(docs.withColumn("shard", F.lit("old")), 12)
    assert sharded.dtypes == [*docs.dtypes, ("shard", "int"), ("slot", "bigint")]
    assert Counter(rows(sharded, "doc_id", "text", "source")) == Counter(EDGE_CASE_ROWS)
    assert_shards_balanced_and_contiguous(rows(sharded, "shard", "slot"), 12)


def test_empty_input_produces_empty_shards(spark, tmp_path):
    assert rows(write_shards(documents(spark, []), f"{tmp_path}/shards", 3)) == []


def test_manifest_matches_shard_contents(spark, medium_data, tmp_path):
    manifest = jobs.shard_manifest(spark, medium_data, folder=f"{tmp_path}/shards")
    texts = rows(
        jobs.read_corpus_table(spark, medium_data, "documents"), "doc_id", "text"
    )
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for n, text in texts
    ]
    assert [row[:4] for row in rows(manifest)] == expected
    assert_shards_balanced_and_contiguous(rows(manifest, "shard", "slot"), 8)
    assert spark.read.parquet(f"{tmp_path}/shards/shard=3").count() == len(texts) // 8
