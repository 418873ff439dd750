"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

Training uses FTRL-Proximal (follow-the-regularised-leader; McMahan et al., KDD 2013), whose L1
penalty keeps the weights sparse. Shards are trained in parallel and their optimiser states are
averaged after each epoch. Scoring takes one sparse dot product per text and needs no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from marketlens.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    offsets_to_row_ids,
    row_sums,
    sigmoid,
)
from marketlens.llm.frames import (
    Batches,
    kernel_udf,
    sample_labelled_examples,
    split_batches,
    sum_partition_vectors,
    text_or_empty,
)
from marketlens.llm.words import SYMBOL, UPPER, split_tokens

_BIAS = 0
_REPEATED_SHAPE = 0
_BATCH_BYTES = 2**18


@dataclass(frozen=True)
class SparseRows:
    """A CSR sparse matrix: row ``i`` holds the buckets and values ``offsets[i]:offsets[i+1]``."""

    buckets: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class HashedNgrams:
    """Feature extractor that hashes n-grams of up to ``order`` words into ``2 ** bits`` buckets.

    Punctuation counts as a word. Each n-gram is hashed both by its ASCII-lowercased text and by
    its word shapes (capitalised, upper case, digits, repeated), which generalise to unseen words.
    A bucket's value is ``sqrt(bucket count / number of words in the text)``.
    """

    order: int = 2
    bits: int = 18

    def __call__(self, texts: pa.Array) -> SparseRows:
        tokens, char_classes = split_tokens(texts)
        row_ids = offsets_to_row_ids(tokens.offsets)
        hashes = tokens.hashes()
        first = char_classes[tokens.starts]
        last = char_classes[tokens.starts + tokens.lengths - 1]
        shapes = np.where(first == SYMBOL, hashes, first * np.uint64(UPPER + 1) + last)
        shapes[1:][
            (hashes[1:] == hashes[:-1]) & (row_ids[1:] == row_ids[:-1])
        ] = _REPEATED_SHAPE

        keys = [np.arange(len(texts)) << self.bits | _BIAS]
        for unigrams in (hashes, mix64(shapes)):
            ngrams = unigrams
            for lag in range(self.order):
                bucket = (ngrams >> np.uint64(64 - self.bits)).view(np.int64)
                keys.append(
                    (row_ids[lag:] << self.bits | bucket)[
                        row_ids[lag:] == row_ids[: len(ngrams)]
                    ]
                )
                ngrams = mix64(ngrams[:-1] * GOLDEN_GAMMA + unigrams[lag + 1 :])

        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        entry_rows = unique_keys >> self.bits
        buckets = unique_keys & (2**self.bits - 1)
        values = np.sqrt(counts / np.maximum(np.diff(tokens.offsets), 1)[entry_rows])
        values[buckets == _BIAS] = 1
        return SparseRows(
            buckets, values, np.searchsorted(entry_rows, np.arange(len(texts) + 1))
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser. Its state has two rows: adjusted gradient sums and squared gradient sums."""

    rate: float = 2.0
    smoothing: float = 1.0
    l1: float = 0.005
    l2: float = 0.001

    def weights(self, grad_sums: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the cumulative regularised loss."""
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / (
            (self.smoothing + np.sqrt(sq_grad_sums)) / self.rate + self.l2
        )

    def learn(self, state: np.ndarray, rows: SparseRows, labels: np.ndarray) -> None:
        """Update ``state`` in place, one example at a time."""
        grad_sums, sq_grad_sums = state
        for start, stop, label in zip(rows.offsets, rows.offsets[1:], labels):
            buckets = rows.buckets[start:stop]
            values = rows.values[start:stop]
            old_sq = sq_grad_sums[buckets]
            weights = self.weights(grad_sums[buckets], old_sq)
            gradient = (sigmoid(weights @ values) - label) * values
            sq_grad_sums[buckets] = new_sq = old_sq + gradient**2
            grad_sums[buckets] += (
                gradient - (np.sqrt(new_sq) - np.sqrt(old_sq)) / self.rate * weights
            )


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hash bucket of ``features``."""

    features: HashedNgrams
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Predict P(label = 1) from the full text. Null and empty texts use only the bias term."""
        return kernel_udf(lambda: self._probabilities, "double", _BATCH_BYTES)(
            text_or_empty(text)
        )

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        rows = self.features(texts)
        return pa.array(
            sigmoid(row_sums(self.weights[rows.buckets] * rows.values, rows.offsets))
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    features: HashedNgrams = HashedNgrams(),
    rule: Ftrl = Ftrl(),
    epochs: int = 3,
    max_examples: int = 40_000,
) -> QualityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``).

    Uses at most ``max_examples`` labelled documents; see ``sample_labelled_examples`` for how they
    are sampled and how nulls and duplicates are handled. Other columns are ignored. With no
    training examples, every text scores 0.5.
    """
    examples = sample_labelled_examples(docs, labels, max_examples)
    n_shards = max(examples.rdd.getNumPartitions(), 1)
    state = np.zeros((2, 2**features.bits))
    for _ in range(epochs):
        train_fn = partial(_train_shard, features, rule, state)
        delta_sum = sum_partition_vectors(examples, train_fn, state.size, "float32")
        state = state + delta_sum.reshape(state.shape) / n_shards
    return QualityModel(features, rule.weights(*state))


def _train_shard(
    features: HashedNgrams, rule: Ftrl, shared: np.ndarray, examples: Batches
) -> np.ndarray:
    """Train on a shard for one epoch and return the flattened delta from the shared state."""
    state = shared.copy()
    for batch in split_batches(examples, "text", _BATCH_BYTES):
        rule.learn(state, features(batch["text"]), batch["label"].to_numpy())
    return (state - shared).ravel()
