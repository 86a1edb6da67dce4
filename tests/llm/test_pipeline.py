"""End-to-end tests for the corpus pipeline, on synthetic documents that exercise all five stages."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from gridmix.llm import (
    bloom,
    components,
    decontamination,
    main_text,
    near_duplicates,
    packing,
    quality,
    token_counts,
    toxicity,
)
from gridmix.llm.jobs import read_corpus_table
from gridmix.llm.tokenizing import Encoder
from gridmix.storage.workspace import stored
from tests.builders import create_dataframe
from tests.compare import rows
from tests.llm.corpus import make_edge_case_documents, prose, words
from tests.test_shipping import LOAD_WITHOUT_PACKAGE

JUNK_IDS = set(range(200, 230))
EXACT_COPY = 300
NEAR_COPY = 301
LEAK = 302


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    texts = {doc_id: prose(doc_id, doc_id - 60) for doc_id in range(100, 160)}
    texts |= {doc_id: " ### ".join(words(doc_id, 6) * 9).upper() for doc_id in JUNK_IDS}
    labels = [
        (doc_id, int(doc_id not in JUNK_IDS)) for doc_id in [*texts, *range(1, 7)]
    ]
    texts[EXACT_COPY] = texts[100].replace(" ", "\n", 1)
    texts[NEAR_COPY] = texts[150] + " and more"
    texts[LEAK] = f"{prose('before')} {prose('question', 20)} {prose('after')}"
    tables = {
        "documents": make_edge_case_documents(
            spark, [(n, text, "web") for n, text in texts.items()]
        ),
        "labels": create_dataframe(spark, "doc_id bigint, quality int", labels),
        "benchmark": create_dataframe(
            spark, "item_id bigint, text string", [(0, prose("question", 20))]
        ),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        table.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_documents_and_remainder_is_packed(
    spark, data, monkeypatch
):
    stage_outputs = {}

    def store_and_record(df, name):
        stage_outputs[name] = stored(df, name)
        return stage_outputs[name]

    monkeypatch.setattr(corpus_pipeline, "stored", store_and_record)
    segments = corpus_pipeline.run_pipeline(spark, data)

    docs = read_corpus_table(spark, data, "documents")
    dropped_by_stage = {}
    for name, output_df in list(stage_outputs.items())[:-1]:
        assert output_df.dtypes == docs.dtypes
        dropped_df = docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        docs, dropped_by_stage[name] = output_df, {
            doc_id for (doc_id,) in rows(dropped_df)
        }
    assert dropped_by_stage == {
        "quality": JUNK_IDS,
        "exact_dedup": {1, 2, 5, EXACT_COPY},
        "near_dedup": {NEAR_COPY},
        "decontamination": {LEAK},
    }
    assert rows(segments.filter("start = 0"), "doc_id") == rows(docs, "doc_id")


def test_all_stages_handle_empty_input(spark, data):
    docs = read_corpus_table(spark, data, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, data), name)
    assert rows(docs) == [] and "sequence_id" in docs.columns


def test_executor_helpers_unpickle_without_package_installed():
    helpers = [
        Encoder,
        bloom._set_bits,
        components._contract_partition,
        decontamination._probe_documents,
        main_text._extract_article_batches,
        near_duplicates._sign,
        packing._pack_batches,
        quality._featurize_batches,
        token_counts._encode_chunks,
        toxicity._score,
    ]
    command = [sys.executable, "-c", LOAD_WITHOUT_PACKAGE]
    subprocess.run(command, input=cloudpickle.dumps(helpers), check=True)
