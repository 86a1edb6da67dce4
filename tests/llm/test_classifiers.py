"""Test the quality and toxicity classifiers on held-out data. Junk and insults are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridmix.llm import jobs, toxicity
from gridmix.llm.boosting import BoostingParams, fit_boosted_trees, sigmoid
from gridmix.llm.labels import in_fold, sample_training_documents
from gridmix.llm.quality import drop_low_quality, fit_quality_model, quality_score
from gridmix.llm.statistics import compute_text_statistics
from gridmix.llm.toxicity import fit_toxicity_model, toxicity_score
from tests.builders import create_dataframe
from tests.compare import assert_tables_equal, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    prose,
    words,
)

LABELS_SCHEMA = "doc_id bigint, label int"
CLASSIFIERS = {
    "quality": (jobs.quality_scores, jobs.QUALITY_HOLDOUT, 0.5, 0.995),
    "toxic": (jobs.toxicity_scores, jobs.TOXICITY_HOLDOUT, 0.3, 0.98),
}


def test_computes_statistics_independently_per_text():
    stats = compute_text_statistics(
        pa.array(["GO go go.\n\nGO go go.\n7 |", "", "| |"])
    )
    assert {values[1] for values in stats.values()} == {0}
    assert (
        stats["shouted_word_share"][0] == 2 / 8
        and stats["letterless_word_share"][0] == 2 / 8
    )
    assert (
        stats["repeated_line_share"][0] == 1 / 3
        and stats["finished_line_share"][0] == 2 / 3
    )
    assert stats["stutter_share"].tolist() == [0, 0, 0.5]


def test_boosted_trees_learn_xor_and_predictions_match_recursive_traversal():
    points = np.random.default_rng(0).normal(size=(4000, 3))
    labels = ((points[:, 0] > 0.3) ^ (points[:, 1] > -0.2)).astype(int)
    model = fit_boosted_trees(
        points[:3000], labels[:3000], BoostingParams(trees=30, feature_share=1)
    )
    probabilities = model.probabilities(points[3000:])
    assert ((probabilities >= 0.5) == labels[3000:]).mean() > 0.97

    def traverse(point: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 15:
            return model.leaves[tree, node - 15]
        go_right = point[model.features[tree, node]] > model.thresholds[tree, node]
        return traverse(point, tree, 2 * node + 1 + go_right)

    margins = [
        model.base + sum(traverse(point, n) for n in range(30))
        for point in points[3000:3050]
    ]
    assert probabilities[:50] == pytest.approx(sigmoid(np.array(margins)))


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_meets_minimum_holdout_accuracy(spark, large_data, label):
    job, (num_folds, holdout_fold), threshold, min_accuracy = CLASSIFIERS[label]
    scores = job(spark, large_data).toPandas()
    assert len(scores) == jobs.read_corpus_table(spark, large_data, "documents").count()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % num_folds == holdout_fold for n in scores.doc_id
    ]
    assert scores.score.between(0, 1).all() and all(
        scores.predicted == (scores.score >= threshold)
    )
    labels = jobs.read_corpus_table(spark, large_data, "labels").toPandas()
    holdout = scores[scores.held_out].merge(labels)
    assert (holdout.predicted == holdout[label]).mean() >= min_accuracy


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_scores_ignore_holdout_labels_and_metadata_columns(
    spark, small_data, tmp_path, label
):
    job, holdout, *_ = CLASSIFIERS[label]
    docs, labels = (
        jobs.read_corpus_table(spark, small_data, n) for n in ("documents", "labels")
    )
    flipped = F.when(in_fold(*holdout), 1 - F.col(label)).otherwise(F.col(label))
    labels.withColumn(label, flipped).write.parquet(f"{tmp_path}/labels.parquet")
    masked_docs = docs.withColumns(
        {"lang": F.lit("xx"), "source": F.lit("xx")}
    ).repartition(3)
    masked_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_tables_equal(job(spark, str(tmp_path)), job(spark, small_data))


def test_training_sample_respects_max_rows_and_deduplicates_ids(spark):
    labels = [
        (1, 0),
        (2, None),
        (5, 1),
        (5, 0),
        (6, 0),
        (6, 0),
        (6, 1),
        (None, 1),
        (99, 1),
    ]
    docs = make_edge_case_documents(spark)
    labels = create_dataframe(spark, LABELS_SCHEMA, labels)
    sample = sample_training_documents(docs, labels, max_rows=3, seed=0)
    assert rows(sample, "label", "text") == [
        (0, ""),
        (0, EDGE_CASE_ROWS[6][1]),
        (1, EDGE_CASE_ROWS[4][1]),
    ]
    assert sample_training_documents(docs, labels, max_rows=2, seed=0).count() == 2


def test_scores_edge_case_rows_and_drops_low_quality_documents(spark):
    def make_junk_text(seed: int) -> str:
        return " ".join(f"{word.upper()}!!" for word in words(seed, 10) * 6)

    texts = [prose(n, 20 + n) if n % 2 else make_junk_text(n) for n in range(100)]
    labels = create_dataframe(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(100)])
    model = fit_quality_model(documents(spark, texts), labels)
    docs = make_edge_case_documents(spark, [(7, make_junk_text(1000), "web")])
    scores = dict(rows(docs.select("doc_id", quality_score(model))))
    assert scores[1] == scores[2] and all(0 <= score <= 1 for score in scores.values())
    filtered = drop_low_quality(docs, model)
    assert filtered.dtypes == docs.dtypes
    assert set(rows(filtered, "doc_id")) & {(4,), (5,), (7,), (None,)} == {
        (4,),
        (5,),
        (None,),
    }


def test_detects_toxicity_with_unseen_misspellings_or_late_in_long_text(spark):
    def make_toxic_text(seed: int, insults: list[str]) -> str:
        return " ".join(words(seed, 100) + random.Random(seed).choices(insults, k=4))

    texts = [
        prose(n) if n % 4 else make_toxic_text(n, ["nincompoop", "blockhead"])
        for n in range(200)
    ]
    labels = create_dataframe(
        spark, LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(200)]
    )
    score = toxicity_score(spark, fit_toxicity_model(documents(spark, texts), labels))
    misspelled = [
        make_toxic_text(1000, ["NINCOMPOOOP!"]),
        make_toxic_text(1001, ["blockheadd", "bblockhead"]),
    ]
    toxic_at_end = prose("calm", 20_000) + " blockhead" * 800
    docs = make_edge_case_documents(
        spark,
        [(10 + n, text, "web") for n, text in enumerate([*misspelled, toxic_at_end])],
    )
    scores = dict(rows(docs.select("doc_id", score)))
    assert {doc_id for doc_id, value in scores.items() if value >= 0.3} == {10, 11, 12}
    assert scores[1] == scores[2] >= 0


def test_toxicity_training_respects_max_bytes(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "train", lambda texts, labels, options: texts.to_pylist()
    )
    docs = documents(spark, ["x" * 10] * 20 + ["x" * 100])
    labels = create_dataframe(spark, LABELS_SCHEMA, [(n, 0) for n in range(21)])
    assert fit_toxicity_model(docs, labels, max_bytes=55) == ["x" * 10] * 5


def test_models_trained_without_labels_flag_no_documents(spark):
    empty_docs = documents(spark, [])
    empty_labels = create_dataframe(spark, LABELS_SCHEMA, [])
    quality = quality_score(fit_quality_model(empty_docs, empty_labels))
    is_toxic = (
        toxicity_score(spark, fit_toxicity_model(empty_docs, empty_labels))
        >= toxicity.THRESHOLD
    )
    assert rows(documents(spark, ["a text"]).select(quality, is_toxic)) == [
        (0.5, False)
    ]
    assert rows(empty_docs.select(quality, is_toxic)) == []
