"""A single causal self-attention layer in NumPy, with backpropagation, over batches of windows.

A window holds ``window`` tokens and predicts the next token at its last ``stride`` positions. The
next window starts ``stride`` tokens later, so windows overlap, each token is predicted once, and
each prediction has more than ``window - stride`` tokens of context. The layer has one head as wide
as the model, so the key and value projections are folded into the query and output matrices.
Positions are encoded with a learned relative position bias.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from marketlens.llm.arrays import lengths_to_offsets, concat_ranges, offsets_to_row_ids

# Scores are clipped to this magnitude so softmax needs no extra pass to find each row's maximum.
_MAX_SCORE = 30.0


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions: embedding count and width, output classes, window size and stride."""

    embeddings: int = 2048
    width: int = 16
    classes: int = 64
    window: int = 24
    stride: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError("stride must be at least 1 and at most the window")
        if not 5 <= self.classes <= self.embeddings:
            raise ValueError("classes must be at least 5 and at most the embeddings")


class Windows:
    """Sliding windows over sequences. ``boundary_id`` is the padding and end-of-sequence token."""

    def __init__(
        self, ids: np.ndarray, offsets: np.ndarray, boundary_id: int, shape: ModelShape
    ) -> None:
        lengths = np.diff(offsets)
        window_counts = lengths // shape.stride + 1
        left_padding = shape.window - shape.stride + 1
        padded_offsets = lengths_to_offsets(left_padding + window_counts * shape.stride)
        padded = np.full(padded_offsets[-1], boundary_id, ids.dtype)
        padded[concat_ranges(padded_offsets[:-1] + left_padding, lengths)] = ids

        self.offsets = lengths_to_offsets(window_counts)
        sequence_ids = offsets_to_row_ids(self.offsets)
        window_starts = concat_ranges(0, window_counts) * shape.stride
        tokens = sliding_window_view(padded, shape.window + 1)[
            padded_offsets[sequence_ids] + window_starts
        ]
        self.inputs = tokens[:, :-1]
        self.targets = tokens[:, left_padding:]
        self.is_scored = (
            np.arange(shape.stride) <= (lengths[sequence_ids] - window_starts)[:, None]
        )

    def __len__(self) -> int:
        return len(self.inputs)


class Weights(NamedTuple):
    """Views into a flat parameter or gradient vector. The last column of ``output`` is the bias."""

    embedding: np.ndarray
    query: np.ndarray
    distance_bias: np.ndarray
    output: np.ndarray


class Prediction(NamedTuple):
    """Softmax numerators (``odds``, a row per class) and their ``totals`` by window and position."""

    odds: np.ndarray
    totals: np.ndarray

    def log_of(self, classes: np.ndarray) -> np.ndarray:
        """Return the log probability of the given class at each position."""
        return self._log_share(self.odds.take(_flat_class_indices(classes)))

    def log_of_any(self, class_mask: np.ndarray) -> np.ndarray:
        """Return the log of the total probability of the selected classes at each position."""
        return self._log_share(class_mask.astype(self.odds.dtype) @ self.odds)

    def _log_share(self, odds: np.ndarray) -> np.ndarray:
        probabilities = odds.reshape(self.totals.shape) / self.totals
        return np.log(probabilities.clip(np.finfo(np.float32).tiny))


class _Activations(NamedTuple):
    embedded: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


class AttentionLayer:
    """Predicts the next token's class from the current token and its attention context."""

    def __init__(self, shape: ModelShape, parameters: np.ndarray) -> None:
        self.shape = shape
        self.parameters = parameters
        self.weights = _unflatten_weights(parameters, shape)
        query_positions = np.arange(shape.window - shape.stride, shape.window)
        distance = query_positions[:, None] - np.arange(shape.window)
        self._is_visible = distance >= 0
        self._distance = distance.clip(0)
        self._embedding_cells = np.arange(self.weights.embedding.size).reshape(
            -1, shape.width
        )

    @classmethod
    def untrained(
        cls, shape: ModelShape, class_priors: np.ndarray, seed: int
    ) -> "AttentionLayer":
        """Create a layer with random weights and the log class priors as its output bias."""
        parameter_count = sum(map(math.prod, _parameter_shapes(shape)))
        parameters = (
            np.random.default_rng(seed)
            .normal(0, 0.05, parameter_count)
            .astype(np.float32)
        )
        weights = _unflatten_weights(parameters, shape)
        weights.distance_bias[:] = -np.log1p(np.arange(shape.window))
        weights.output[:, -1] = np.log(class_priors.clip(1e-12))
        return cls(shape, parameters)

    def predict(self, inputs: np.ndarray) -> Prediction:
        """Predict the class distribution at each target position from windows of embedding IDs."""
        odds = self._forward(inputs).odds
        return Prediction(odds, _column_sums(odds).reshape(len(inputs), -1))

    def gradient(
        self, inputs: np.ndarray, classes: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return the negative log-likelihood gradient, summed where ``loss_mask`` is true."""
        weights, width = self.weights, self.shape.width
        embedded, keys, queries, attention, hidden, d_logits = self._forward(inputs)
        gradient = np.zeros_like(self.parameters)
        d_weights = _unflatten_weights(gradient, self.shape)

        flat_mask = loss_mask.ravel().astype(d_logits.dtype)
        d_logits *= flat_mask / _column_sums(d_logits)
        d_logits.ravel()[_flat_class_indices(classes)] -= flat_mask
        d_weights.output[:] = d_logits @ hidden
        d_hidden = d_logits.T @ weights.output[:, :-1]
        d_current = d_hidden[:, :width]
        d_context = d_hidden[:, width:]

        current = hidden[:, :width]
        context = hidden[:, width:-1]
        d_scores = d_context.reshape(queries.shape) @ keys
        d_scores -= np.einsum("nd,nd->n", d_context, context).reshape(*classes.shape, 1)
        d_scores *= attention
        d_scores_by_position = _column_sums(d_scores.reshape(len(inputs), -1))
        d_weights.distance_bias[:] = np.bincount(
            self._distance.ravel(), d_scores_by_position, self.shape.window
        )
        d_queries = (d_scores @ embedded).reshape(-1, width)
        d_weights.query[:] = current.T @ d_queries / width
        d_current += d_queries @ (weights.query.T / width)

        d_embedded = attention.swapaxes(1, 2) @ d_context.reshape(queries.shape)
        d_embedded += d_scores.swapaxes(1, 2) @ queries
        d_embedded[:, -self.shape.stride :] += d_current.reshape(queries.shape)
        flat_indices = self._embedding_cells.take(inputs, axis=0)
        np.add.at(d_weights.embedding.ravel(), flat_indices.ravel(), d_embedded.ravel())
        return gradient

    def _forward(self, inputs: np.ndarray) -> _Activations:
        weights, width = self.weights, self.shape.width
        embedded = weights.embedding.take(inputs, axis=0)
        keys = np.ascontiguousarray(embedded.swapaxes(1, 2))
        current = embedded[:, -self.shape.stride :]
        # Scale the queries so the scores do not saturate the softmax early in training.
        queries = current @ (weights.query / width)

        attention = _clipped_exp(queries @ keys)
        attention *= np.exp(weights.distance_bias)[self._distance] * self._is_visible
        attention_rows = attention.reshape(-1, self.shape.window)
        attention_rows *= 1 / _column_sums(attention_rows.T)[:, None]

        hidden = np.empty((*current.shape[:2], 2 * width + 1), embedded.dtype)
        hidden[..., :width], hidden[..., -1] = current, 1
        np.matmul(attention, embedded, out=hidden[..., width:-1])
        hidden = hidden.reshape(-1, 2 * width + 1)
        odds = _clipped_exp(weights.output @ hidden.T)
        return _Activations(embedded, keys, queries, attention, hidden, odds)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) for a flat parameter vector."""

    MEAN_DECAY, SQUARE_DECAY, DAMPING = 0.9, 0.99, 1e-3

    def __init__(self, parameters: np.ndarray, rate: float) -> None:
        self._parameters = parameters
        self._rate = rate
        self._mean, self._square = np.zeros((2, len(parameters)), parameters.dtype)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        """Apply one Adam update to the parameters in place."""
        self._steps += 1
        # The offset keeps the moments of unused embeddings out of the slow subnormal range.
        gradient = gradient + 1e-12
        self._mean += (1 - self.MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - self.SQUARE_DECAY) * (gradient * gradient - self._square)
        bias_correction = math.sqrt(1 - self.SQUARE_DECAY**self._steps) / (
            1 - self.MEAN_DECAY**self._steps
        )
        denominator = np.sqrt(self._square) + self.DAMPING
        self._parameters -= self._rate * bias_correction * self._mean / denominator


def _clipped_exp(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE, out=scores), out=scores)


def _column_sums(matrix: np.ndarray) -> np.ndarray:
    # Multiplying by a vector of ones is much faster than reducing over a short axis.
    return np.ones(len(matrix), matrix.dtype) @ matrix


def _flat_class_indices(classes: np.ndarray) -> np.ndarray:
    """Return the flat indices of ``classes`` in a matrix of shape (class count, token count)."""
    return classes.ravel() * classes.size + np.arange(classes.size)


def _parameter_shapes(shape: ModelShape) -> list[tuple[int, ...]]:
    return [
        (shape.embeddings, shape.width),
        (shape.width, shape.width),
        (shape.window,),
        (shape.classes, 2 * shape.width + 1),
    ]


def _unflatten_weights(vector: np.ndarray, shape: ModelShape) -> Weights:
    shapes = _parameter_shapes(shape)
    parts = np.split(vector, np.cumsum(list(map(math.prod, shapes)))[:-1])
    return Weights(*(part.reshape(dims) for part, dims in zip(parts, shapes)))
