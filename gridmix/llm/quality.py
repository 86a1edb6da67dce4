"""Quality classifier using gradient-boosted trees on document-level text statistics."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmix.llm.batches import (
    to_list_array,
    iter_batch_slices,
    iter_text_slices,
    append_columns,
)
from gridmix.llm.boosting import BoostingParams, BoostedTrees, fit_boosted_trees
from gridmix.llm.labels import sample_training_documents
from gridmix.llm.statistics import compute_text_statistics
from gridmix.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_TRAINING_ROWS = 50_000
THRESHOLD = 0.5


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values()))


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_batch_slices(batches):
        features = _extract_features(texts)
        lengths = np.full(len(texts), features.shape[1])
        yield append_columns(batch, features=to_list_array(features.ravel(), lengths))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    options: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Train a model to predict ``label`` on a sample of at most ``max_rows`` documents.

    The sample comes from ``sample_training_documents``. Features are extracted on the executors,
    so the raw text is never collected to the driver. With no labelled documents, the model scores
    every text 0.5.
    """
    sample_df = sample_training_documents(docs, labels, max_rows, options.seed)
    features_df = sample_df.mapInArrow(
        _featurize_batches, "draw bigint, label int, features array<double>"
    )
    table = features_df.toArrow().sort_by("draw")
    num_features = _extract_features(pa.array([""])).shape[1]
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    return fit_boosted_trees(features, table["label"].to_numpy(), options)


def quality_score(model: BoostedTrees, text: Column | str = "text") -> Column:
    """Return the probability that a text is high quality, based only on the text.

    A null text is scored as an empty string.
    """

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        scores = [
            model.probabilities(_extract_features(batch))
            for batch in iter_text_slices(texts)
        ]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return quality(text)


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving all columns, without a shuffle.

    Rows are scored independently, so duplicates, null ids and other columns do not affect scores.
    """
    return docs.filter(quality_score(model) >= threshold)
