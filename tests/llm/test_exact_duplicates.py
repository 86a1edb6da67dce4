"""Test exact deduplication against the reference SQL. Inline texts are synthetic."""

import hashlib

import pytest

from gridmix.llm import exact_duplicates, jobs
from gridmix.llm.definitions import load_sql_definition
from gridmix.llm.exact_duplicates import (
    HashDirectory,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from gridmix.storage.workspace import stored
from tests.compare import assert_tables_equal, max_partition_rows, physical_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    prose,
    run_sql_on_documents,
)

REFERENCE_SQL = load_sql_definition("exact_duplicate_groups")


def test_exact_duplicate_groups_job_matches_reference_sql(spark, medium_data):
    docs = jobs.read_corpus_table(spark, medium_data, "documents")
    assert_tables_equal(
        jobs.exact_duplicate_groups(spark, medium_data),
        run_sql_on_documents(REFERENCE_SQL, docs),
    )


def test_directory_doubling_splits_only_overflowing_buckets(spark):
    keys = spark.createDataFrame(
        [(0b0000,), (0b0001,), (0b0010,), (0b1100,)], "key bigint"
    )
    directory = HashDirectory(keys, count=4, bucket_keys=2, key_bits=4)
    assert directory.depth == 3
    assert [bucket for _, bucket in rows(directory.slots)] == [8, 9, 5, 5, 3, 3, 3, 3]


@pytest.mark.parametrize("page_rows", [7, 1000])
def test_resolves_hash_collisions_by_comparing_bytes(spark, page_rows):
    texts = [" " * (n % 3) + prose(n % 40, 3) for n in range(200)]
    docs = documents(spark, [*texts, "a b", "a\x0b\x0c\r\nb", "a\u00a0b", "A b"])
    actual = find_exact_duplicates(docs, bucket_keys=2, page_rows=page_rows, key_bits=2)
    assert_tables_equal(
        actual.drop("text_hash"), run_sql_on_documents(REFERENCE_SQL, docs)
    )


def test_spreads_hot_key_across_partitions_without_python_udfs(
    spark, settings, monkeypatch
):
    settings({"spark.sql.adaptive.enabled": "false"})
    intermediates = {}

    def record_and_store(df, purpose):
        intermediates[purpose] = df
        return stored(df, purpose)

    monkeypatch.setattr(exact_duplicates, "stored", record_and_store)
    actual = find_exact_duplicates(documents(spark, ["copied"] * 3000), page_rows=30)
    assert set(rows(actual, "keep_id", "group_size")) == {(0, 3000)}
    assert max_partition_rows(intermediates["hash-index"].select("link")) < 1000
    plans = "".join(map(physical_plan, [actual, *intermediates.values()]))
    assert not [name for name in ("Python", "Pandas", "Arrow") if name in plans]


def test_groups_all_edge_case_rows_and_keeps_one_per_group(spark):
    docs = make_edge_case_documents(spark, [(9, *EDGE_CASE_ROWS[-1][1:])])
    actual = find_exact_duplicates(docs)
    assert_tables_equal(
        actual.drop("text_hash"), run_sql_on_documents(REFERENCE_SQL, docs)
    )
    assert rows(actual)[0][:5] == (1, 3, 3, False, hashlib.sha256().hexdigest())
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert rows(deduplicated, "doc_id") == [(3,), (4,), (5,), (6,), (6,), (9,)]


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_exact_duplicates(documents(spark, []))) == []
