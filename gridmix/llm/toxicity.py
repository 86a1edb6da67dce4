"""Toxicity classifier using averaged subword embeddings and a linear softmax layer.

Each word is a bag of character n-grams hashed into an embedding table, and each text is the mean
of its word vectors (Bojanowski et al., "Enriching Word Vectors with Subword Information", 2017;
Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017). An unseen misspelling
shares most of its n-grams with the correct spelling, so it gets a similar vector.

Averaging and the output layer are both linear, so the table is multiplied by the output layer
first and scalars are averaged instead of vectors. This gives the same scores and gradients.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmix.llm.batches import (
    byte_view,
    segment_positions,
    segment_sums,
    iter_text_slices,
)
from gridmix.llm.boosting import sigmoid
from gridmix.llm.labels import sample_training_documents
from gridmix.llm.words import (
    Shingles,
    distinct,
    mix64,
    split_words,
    replace_punctuation,
)
from gridmix.operators.shipping import register_pickle_by_value
from gridmix.storage.workspace import stored

register_pickle_by_value(__name__)

MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 1 << 24
THRESHOLD = 0.3

_BUCKET_BITS = 20
_NGRAM_LENGTHS = (4, 5, 6, 7, 8)

# Shorter texts are padded with zero vectors so that a single word cannot dominate the score.
_MIN_WORDS = 100


def _compute_ngram_buckets(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened n-gram hash buckets of each ``<word>`` and the n-gram count per word."""
    prefix, suffix, separator = (
        pa.scalar(marker, vocabulary.type) for marker in ("<", ">", "")
    )
    wrapped = pc.binary_join_element_wise(prefix, vocabulary, suffix, separator)
    lengths = pc.utf8_length(wrapped).to_numpy()
    code_points = np.frombuffer(
        byte_view(wrapped)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    hashes = np.zeros(len(code_points), np.uint64)
    buckets = []
    for length in range(1, max(_NGRAM_LENGTHS) + 1):
        hashes = mix64(hashes + np.roll(code_points, 1 - length))
        if length in _NGRAM_LENGTHS:
            buckets.append((hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32))
    in_bounds = (np.repeat(lengths, lengths) - segment_positions(lengths))[
        :, None
    ] >= _NGRAM_LENGTHS
    counts = sum(np.maximum(lengths - length + 1, 0) for length in _NGRAM_LENGTHS)
    return np.column_stack(buckets)[in_bounds], counts


class _Mean(NamedTuple):
    """Sparse mean pooling: sums inputs per segment of ``members`` and divides by ``divisors``."""

    members: np.ndarray
    counts: np.ndarray
    divisors: np.ndarray
    inputs: int

    def forward(self, values: np.ndarray) -> np.ndarray:
        return segment_sums(values[self.members], self.counts) / self.divisors

    def backward(self, gradients: np.ndarray) -> np.ndarray:
        member_gradients = np.repeat(gradients / self.divisors, self.counts)
        return np.bincount(self.members, member_gradients, self.inputs)

    def from_only(self, input_mask: np.ndarray) -> "_Mean":
        """Restrict to the inputs in ``input_mask`` and reindex them, treating the rest as zero."""
        selected = input_mask[self.members]
        members = (np.cumsum(input_mask) - 1)[self.members[selected]]
        return _Mean(
            members,
            segment_sums(selected, self.counts),
            self.divisors,
            int(input_mask.sum()),
        )


class _Bags(NamedTuple):
    """Two-level mean pooling for a batch of texts: n-gram buckets to words, then words to texts."""

    texts: _Mean
    words: _Mean

    @classmethod
    def of(cls, texts: pa.Array) -> "_Bags":
        vocabulary, codes, counts = split_words(
            replace_punctuation(pc.utf8_lower(texts))
        )
        buckets, ngram_counts = _compute_ngram_buckets(vocabulary)
        text_pooling = _Mean(
            codes, counts, np.maximum(counts, _MIN_WORDS), len(vocabulary)
        )
        return cls(
            text_pooling,
            _Mean(
                buckets, ngram_counts, np.maximum(ngram_counts, 1), 1 << _BUCKET_BITS
            ),
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        return self.texts.forward(self.words.forward(bucket_values))

    def backward(self, text_gradients: np.ndarray) -> np.ndarray:
        return self.words.backward(self.texts.backward(text_gradients))

    def uses(self, text_mask: np.ndarray) -> np.ndarray:
        """Count bucket occurrences in the selected texts, counting each word once per text."""
        codes, counts, _, vocab_size = self.texts
        codes, counts = distinct(Shingles(codes, counts))
        doc_frequencies = np.bincount(
            codes[np.repeat(text_mask, counts)], minlength=vocab_size
        )
        return self.words.backward(doc_frequencies * self.words.divisors)

    def from_only(self, bucket_mask: np.ndarray) -> "_Bags":
        """Restrict to the buckets in ``bucket_mask``, dropping words with no remaining buckets."""
        members, counts, divisors, num_inputs = self.words.from_only(bucket_mask)
        has_buckets = counts > 0
        word_pooling = _Mean(
            members, counts[has_buckets], divisors[has_buckets], num_inputs
        )
        return _Bags(self.texts.from_only(has_buckets), word_pooling)


@dataclass(frozen=True)
class TrainingParams:
    """Hyperparameters for training the embeddings and output layer with full-batch Adam."""

    dimensions: int = 8
    passes: int = 200
    learning_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """Sparse ``embeddings`` (zero for buckets not in ``buckets``) and a two-class softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def log_odds(self) -> tuple[np.ndarray, float]:
        """Return the per-bucket and bias contributions to the log-odds of the toxic class."""
        table = np.zeros(1 << _BUCKET_BITS, np.float32)
        table[self.buckets] = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        return table, float(self.bias[1] - self.bias[0])


def _compute_bucket_relevance(
    bags: list[_Bags], labels: list[np.ndarray]
) -> np.ndarray:
    """Score each bucket from 0 to 1 by how confidently it is overrepresented in toxic texts.

    The score measures how far the Wilson lower bound on the bucket's toxic rate exceeds the base
    rate. It scales the bucket's learning rate, which keeps rare n-grams from overfitting.
    """
    toxic, clean = (
        sum(bag.uses(batch_labels == label) for bag, batch_labels in zip(bags, labels))
        for label in (1, 0)
    )
    total, z = np.maximum(toxic + clean, 1), 3.0
    lower_bound = (
        toxic + z**2 / 2 - z * np.sqrt(toxic * clean / total + z**2 / 4)
    ) / (total + z**2)
    base_rate = toxic.sum() / (toxic.sum() + clean.sum() + 1)
    return np.maximum((lower_bound - base_rate) / (1 - base_rate), 0) ** 2


def train(
    texts: pa.Array, labels: np.ndarray, options: TrainingParams = TrainingParams()
) -> SubwordModel:
    """Jointly train the embeddings and output layer with cross-entropy loss on 0/1 labels."""
    # Append an empty non-toxic example so that the training set is never empty.
    texts, labels = (
        pa.concat_arrays([texts, pa.array([""], texts.type)]),
        np.r_[labels, 0],
    )
    bags = [_Bags.of(batch) for batch in iter_text_slices(texts)]
    label_batches = np.split(
        labels, np.cumsum([len(bag.texts.counts) for bag in bags])[:-1]
    )
    relevance = _compute_bucket_relevance(bags, label_batches)
    buckets, bags = np.flatnonzero(relevance), [
        bag.from_only(relevance > 0) for bag in bags
    ]
    model = SubwordModel(
        buckets,
        embeddings=np.zeros((len(buckets), options.dimensions)),
        output=np.random.default_rng(options.seed).normal(size=(options.dimensions, 2)),
        bias=np.zeros(2),
    )
    weights = model.embeddings, model.output, model.bias
    lr_scales = relevance[buckets, None] / relevance.max(initial=1e-12), 1.0, 1.0
    moments = [np.zeros((2, *weight.shape)) for weight in weights]
    class_signs = np.array([-1.0, 1.0])

    for step in range(1, options.passes + 1):
        table, bias = (
            model.embeddings @ model.output @ class_signs,
            model.bias @ class_signs,
        )
        errors = [
            sigmoid(bag.average(table) + bias) - targets
            for bag, targets in zip(bags, label_batches)
        ]
        bucket_gradients = sum(bag.backward(error) for bag, error in zip(bags, errors))
        gradients = (
            np.outer(bucket_gradients, model.output @ class_signs),
            np.outer(bucket_gradients @ model.embeddings, class_signs),
            np.concatenate(errors).sum() * class_signs,
        )
        for weight, gradient, (exp_avg, exp_avg_sq), lr_scale in zip(
            weights, gradients, moments, lr_scales
        ):
            exp_avg += 0.2 * (gradient - exp_avg)
            exp_avg_sq += 0.1 * (gradient**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.8**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.9**step)) + 1e-12)
            )
            weight -= options.learning_rate * lr_scale * update
    return model


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    options: TrainingParams = TrainingParams(),
) -> SubwordModel:
    """Train a model to predict ``label`` on at most ``max_rows`` rows and ``max_bytes`` of text.

    Texts from ``sample_training_documents`` are taken untruncated, in ``draw`` order, until the
    byte budget is exhausted. With no toxic examples, the model classifies nothing as toxic.
    """
    sample_df = sample_training_documents(docs, labels, max_rows, options.seed)
    sample_df = stored(
        sample_df.withColumn("size", F.octet_length("text")), "toxicity-sample"
    )
    eligible_df = sample_df.filter(F.col("size") <= max_bytes)
    cumulative_df = eligible_df.select(
        "draw", F.sum("size").over(Window.orderBy("draw")).alias("used")
    )
    selected_df = F.broadcast(cumulative_df.filter(F.col("used") <= max_bytes))
    table = sample_df.join(selected_df, "draw", "semi").toArrow().sort_by("draw")
    return train(table["text"].combine_chunks(), table["label"].to_numpy(), options)


def _score(texts: pa.Array, table: np.ndarray, bias: float) -> np.ndarray:
    means = [_Bags.of(batch).average(table) for batch in iter_text_slices(texts)]
    return sigmoid(np.concatenate([np.zeros(0), *means]) + bias)


def toxicity_score(
    spark: SparkSession, model: SubwordModel, text: Column | str = "text"
) -> Column:
    """Return the probability that a document is toxic, based only on its full text.

    A null text is scored as an empty string. Rows are scored independently, so duplicates, null ids
    and other columns do not affect scores. The broadcast lookup table has a fixed size of 4 MB.
    """
    broadcast_log_odds = spark.sparkContext.broadcast(model.log_odds())

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(_score(texts, *broadcast_log_odds.value))

    return toxicity(text)
