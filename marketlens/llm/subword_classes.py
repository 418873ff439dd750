"""Cluster subwords with similar contexts into classes for a factored softmax.

A model that predicts classes loses any information the context gives about a subword within its
class. Each subword is therefore represented by its distribution of preceding subwords, and similar
distributions share a class (Pereira, Tishby and Lee, 1993). The co-occurrence table has a fixed
size.
"""

from typing import NamedTuple

import numpy as np

from marketlens.llm.arrays import concat_ranges

# The previous subword predicts how a word continues. Earlier ones indicate language and topic.
_CONTEXT_DISTANCES = ((1,), (3, 5))
_MAX_TARGET_SUBWORDS = 2**13
_MAX_CONTEXT_SUBWORDS = 2**7
_POWER_ITERATIONS = 20
_REFINEMENT_ITERATIONS = 5
_PSEUDO_COUNT = 0.1


class ContextTable:
    """Counts which subwords precede the frequent ones, and derives classes from those counts.

    ``counts`` and ``is_word_start`` have one entry per subword, plus a final one for the end token.
    """

    shape = (_MAX_TARGET_SUBWORDS + 1, len(_CONTEXT_DISTANCES) * _MAX_CONTEXT_SUBWORDS)

    def __init__(self, counts: np.ndarray, is_word_start: np.ndarray) -> None:
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        # The table is summed in slices, so spread the dense rows of common subwords to avoid skew.
        permutation = np.random.default_rng(0).permutation(self.shape[0])
        self._row_of = permutation[np.minimum(ranks, _MAX_TARGET_SUBWORDS)]
        self._column_of = np.minimum(ranks, _MAX_CONTEXT_SUBWORDS - 1).astype(np.uint8)
        self._described = np.flatnonzero(
            ((counts > 0) & (ranks < _MAX_TARGET_SUBWORDS))[:-1]
        )
        self._opens_word = is_word_start

    def add(
        self, flat_counts: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Add co-occurrences to ``flat_counts`` in place. Texts are left-padded with end tokens."""
        row_offsets = (self._row_of * self.shape[1]).take(ids)
        columns = self._column_of.take(ids)
        lengths = np.diff(offsets)
        for group_idx, distances in enumerate(_CONTEXT_DISTANCES):
            for distance in distances:
                lagged = np.roll(columns, distance)
                lagged[concat_ranges(offsets[:-1], np.minimum(lengths, distance))] = (
                    self._column_of[-1]
                )
                np.add.at(
                    flat_counts[group_idx * _MAX_CONTEXT_SUBWORDS :],
                    row_offsets + lagged,
                    1,
                )

    def classes(self, flat_counts: np.ndarray, n_classes: int) -> np.ndarray:
        """Return each subword's class. Word-initial and continuation subwords never share a class.

        The last three classes are reserved for rare word-initial subwords, other rare subwords,
        and the end token.
        """
        labels = np.where(self._opens_word, n_classes - 3, n_classes - 2)
        labels[-1] = n_classes - 1
        if len(self._described):
            contexts = flat_counts.reshape(self.shape)[
                self._row_of[self._described]
            ].astype(np.float64)
            is_word_start = self._opens_word[self._described]
            initial_labels = _bisect_clusters(contexts, is_word_start, n_classes - 3)
            labels[self._described] = _refine_clusters(
                contexts, is_word_start, initial_labels
            )
        return labels


class _Cluster(NamedTuple):
    """A cluster's row indices, principal-axis variance, and each row's side of the split."""

    rows: np.ndarray
    variance: float
    side: np.ndarray


def _bisect_clusters(
    contexts: np.ndarray, is_word_start: np.ndarray, n_classes: int
) -> np.ndarray:
    """Group rows by ``is_word_start``, then repeatedly bisect the highest-variance cluster."""
    weights = contexts.sum(axis=1)
    points = np.sqrt(contexts / weights[:, None])

    def build_cluster(rows: np.ndarray) -> _Cluster:
        centred = points[rows] - np.average(points[rows], axis=0, weights=weights[rows])
        projections = _project_onto_principal_axis(centred, weights[rows])
        split_mask = projections > 0
        variance = (weights[rows] * projections**2).sum()
        return _Cluster(
            rows, variance if 0 < split_mask.sum() < len(rows) else 0.0, split_mask
        )

    clusters = [
        build_cluster(np.flatnonzero(is_word_start == flag))
        for flag in np.unique(is_word_start)
    ]
    while len(clusters) < n_classes:
        clusters.sort(key=lambda cluster: cluster.variance)
        if clusters[-1].variance <= 0:
            break
        rows, _, split_mask = clusters.pop()
        clusters += [build_cluster(rows[split_mask]), build_cluster(rows[~split_mask])]

    labels = np.empty(len(contexts), np.int64)
    for label, cluster in enumerate(clusters):
        labels[cluster.rows] = label
    return labels


def _project_onto_principal_axis(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Project centred points onto their first principal component using power iteration.

    This avoids multithreaded linear algebra, where many small calls stall under CPU contention.
    """
    axis = points[(weights * (points**2).sum(axis=1)).argmax()]
    for _ in range(_POWER_ITERATIONS):
        projections = np.einsum("nd,d->n", points, axis / (np.linalg.norm(axis) or 1))
        axis = np.einsum("n,nd->d", weights * projections, points)
    return projections


def _refine_clusters(
    contexts: np.ndarray, is_word_start: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Iteratively reassign rows to the maximum-likelihood class with the same word-start flag."""
    class_is_word_start = np.zeros(labels.max() + 1, bool)
    class_is_word_start[labels] = is_word_start
    for _ in range(_REFINEMENT_ITERATIONS):
        class_counts = (
            np.eye(len(class_is_word_start))[:, labels] @ contexts + _PSEUDO_COUNT
        )
        log_likelihoods = (
            contexts @ np.log(class_counts / class_counts.sum(axis=1, keepdims=True)).T
        )
        labels = np.where(
            is_word_start[:, None] == class_is_word_start, log_likelihoods, -np.inf
        ).argmax(axis=1)
    return labels
