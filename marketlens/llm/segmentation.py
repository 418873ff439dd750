"""SentencePiece encoding by sampling distinct segmentations of whole texts, and decoding.

Adding Gumbel noise to the log probability of every segmentation and taking the top ``k`` samples
``k`` of them without replacement (Kool, van Hoof and Welling, 2019). A* search finds those without
enumerating the rest (Maddison, Tarlow and Minka, 2014): a hypothesis is a path prefix, and its
priority is the maximum perturbed score of its completions, which is itself Gumbel-distributed.
The best child inherits that priority, so a popped hypothesis is extended directly to the end of
the text, and the alternative edges along its path are pushed onto the agenda (a priority queue).

The search is vectorized over all texts in a batch and requires no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from marketlens.llm.arrays import (
    mix64,
    lengths_to_offsets,
    pack_lists,
    positions_in_groups,
    concat_ranges,
    uniform,
)
from marketlens.llm.frames import Batches, split_batches, text_or_empty
from marketlens.llm.lattice import Lattice, PieceVocabulary

# Prune alternative edges once a path is this many nats less likely than its hypothesis: the
# probability that one of them is ever popped is below double precision.
_HORIZON = 50.0

_HYPOTHESIS_DTYPE = np.dtype(
    [
        ("text", np.int64),
        ("priority", np.float64),
        ("log_probability", np.float64),
        ("parent", np.int64),
        ("position", np.int64),
        ("edge", np.int64),
    ]
)
_RESULT_SCHEMA = "rank int, ids array<int>, log_probability double, log_inclusion double, decodes boolean"


def sample_segmentations(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    n_samples: int = 3,
    *,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``n_samples`` distinct segmentations of each row's full ``text``.

    Returns one row per sample, with the key column and:

    - ``rank``: the 1-based sampling order;
    - ``ids``: the piece ids;
    - ``log_probability``: normalized over all segmentations of the text;
    - ``log_inclusion``: the log inclusion probability, given the highest unsampled perturbed
      score. Weighting samples by probability over inclusion probability gives unbiased estimates;
    - ``decodes``: whether the ids round-trip to the original text.

    Sampling depends only on the seed, key and text, so duplicate rows get the same samples. A null
    key is treated like any other key. A null or empty text has one segmentation, with no ids.
    Other columns are ignored, and an empty input gives an empty result.
    """
    if n_samples < 1:
        raise ValueError("samples must be at least 1")

    def encode(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            texts = batch["text"].cast(pa.binary())
            search = _SegmentationSearch(
                Lattice(vocabulary, texts), batch["seed"].to_numpy(), n_samples
            )
            samples = [search.next_sample() for _ in range(n_samples)]
            thresholds = search.best_remaining()
            for rank, (row_idx, ids, log_probability) in enumerate(samples, 1):
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(row_idx),
                        "rank": np.full(len(row_idx), rank, np.int32),
                        "ids": ids,
                        "log_probability": log_probability,
                        "log_inclusion": _log_inclusion_probability(
                            log_probability - thresholds[row_idx]
                        ),
                        "decodes": pc.equal(
                            vocabulary.decode(ids), texts.take(row_idx)
                        ),
                    }
                )

    seeded_docs = docs.select(
        col(key).alias("key"),
        xxhash64(lit(seed), key).alias("seed"),
        text_or_empty("text").alias("text"),
    )
    schema = (
        f"key {seeded_docs.schema['key'].dataType.simpleString()}, {_RESULT_SCHEMA}"
    )
    return seeded_docs.mapInArrow(encode, schema).withColumnRenamed("key", key)


def decode_pieces(ids: Column | str, vocabulary: PieceVocabulary) -> Column:
    """Decode an array of piece ids to text, returning null for null input.

    Control pieces are dropped, unknown and null ids decode to U+2047 with a space on each side,
    and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(vocabulary.decode, batches)

    text = make_valid_utf8(arrow_udf(decode, "binary")(ids).cast("string"))
    return when(isnotnull(ids), text)


class _Sample(NamedTuple):
    """The next sampled segmentation of each text that has any remaining."""

    texts: np.ndarray
    ids: pa.ListArray
    log_probability: np.ndarray


class _PathSteps(NamedTuple):
    """The steps of each popped hypothesis's path, as a ragged array."""

    offsets: np.ndarray
    position: np.ndarray
    edge: np.ndarray
    log_probability_before: np.ndarray


class _SegmentationSearch:
    """Batched A* search, with all agendas in one array sorted by text and descending priority.

    A hypothesis follows the ``parent`` sample up to a byte ``position`` and then takes ``edge``.
    A path is stored as the edge that starts at each byte, or -1 if there is none.
    """

    def __init__(self, lattice: Lattice, seeds: np.ndarray, n_samples: int) -> None:
        self._lattice = lattice
        self._seeds = seeds
        self._paths = np.full((n_samples, lattice.text_offsets[-1]), -1, np.int32)
        self._found = 0
        self._agenda = np.zeros(len(seeds), _HYPOTHESIS_DTYPE)
        self._agenda["text"] = np.arange(len(seeds))
        self._agenda["priority"] = _gumbel_noise(seeds)
        self._agenda["position"] = lattice.text_offsets[:-1] - 1

    def next_sample(self) -> _Sample:
        """Pop each text's best hypothesis, complete it, and push its alternative edges."""
        is_best = positions_in_groups(self._agenda["text"]) == 0
        popped = self._agenda[is_best]
        remaining = self._agenda[~is_best]
        path = self._paths[self._found]
        self._complete(popped, path)

        positions = np.flatnonzero(path >= 0)
        edges = path[positions].astype(np.int64)
        text_starts = self._lattice.text_offsets[popped["text"]]
        offsets = np.append(np.searchsorted(positions, text_starts), len(positions))
        cum_cost = np.append(0, -np.cumsum(self._lattice.log_probability[edges]))

        step_starts = np.searchsorted(positions, popped["position"], "right")
        step_stops = np.minimum(
            np.searchsorted(cum_cost, cum_cost[step_starts] + _HORIZON), offsets[1:]
        )
        n_steps = step_stops - step_starts
        step_idx = concat_ranges(step_starts, n_steps)
        new_steps = _PathSteps(
            lengths_to_offsets(n_steps),
            positions[step_idx],
            edges[step_idx],
            np.repeat(cum_cost[offsets[:-1]], n_steps) - cum_cost[step_idx],
        )
        self._keep_best(
            np.concatenate([remaining, self._best_alternatives(popped, new_steps)])
        )

        self._found += 1
        ids = pack_lists(self._lattice.piece[edges], offsets)
        return _Sample(
            popped["text"].copy(), ids, cum_cost[offsets[:-1]] - cum_cost[offsets[1:]]
        )

    def best_remaining(self) -> np.ndarray:
        """Return each text's highest perturbed score among its unsampled segmentations."""
        best_scores = np.full(len(self._seeds), -np.inf)
        np.maximum.at(best_scores, self._agenda["text"], self._agenda["priority"])
        return best_scores

    def _complete(self, popped: np.ndarray, path: np.ndarray) -> None:
        """Sample each hypothesis's best completion into ``path``, vectorized over all words."""
        lattice = self._lattice
        words = self._lattice.words
        text_idx = popped["text"]
        next_word = np.searchsorted(words.starts, popped["position"], "right")
        n_remaining = words.offsets[text_idx + 1] - next_word
        word_idx = concat_ranges(next_word, n_remaining)
        streams = self._new_streams()[text_idx]
        self._walk(
            path,
            lattice.entry[word_idx],
            words.starts[word_idx],
            np.repeat(streams, n_remaining),
        )
        if self._found:
            branch_pos = popped["position"]
            edge = popped["edge"]
            prefix_lengths = branch_pos - lattice.text_offsets[text_idx]
            prefix_idx = concat_ranges(lattice.text_offsets[text_idx], prefix_lengths)
            path[prefix_idx] = self._paths[
                np.repeat(popped["parent"], prefix_lengths), prefix_idx
            ]
            path[branch_pos] = edge
            self._walk(
                path, lattice.target[edge], branch_pos + lattice.length[edge], streams
            )

    def _walk(
        self,
        path: np.ndarray,
        nodes: np.ndarray,
        positions: np.ndarray,
        streams: np.ndarray,
    ) -> None:
        lattice = self._lattice
        while len(active := np.flatnonzero(nodes != lattice.word_end)):
            nodes = nodes[active]
            positions = positions[active]
            streams = streams[active]
            path[positions] = edges = lattice.draw(nodes, uniform(streams + positions))
            nodes = lattice.target[edges]
            positions = positions + lattice.length[edges]

    def _best_alternatives(self, popped: np.ndarray, steps: _PathSteps) -> np.ndarray:
        """Return each path's top alternative edges, with priorities truncated at the path's own."""
        lattice = self._lattice
        nodes = lattice.source[steps.edge]
        first_edge = lattice.first_edge[nodes]
        fan_out = lattice.first_edge[nodes + 1] - first_edge
        edges = concat_ranges(first_edge, fan_out)
        edge_offsets = lengths_to_offsets(fan_out)
        streams = np.repeat(self._new_streams()[popped["text"]], np.diff(steps.offsets))
        counters = np.repeat(mix64(streams + steps.position).view(np.int64), fan_out)
        scores = (
            np.repeat(steps.log_probability_before, fan_out)
            + lattice.log_probability[edges]
        )
        perturbed = scores + _gumbel_noise(counters + lattice.length[edges])
        perturbed[edge_offsets[:-1] + steps.edge - first_edge] = -np.inf

        top_idx = _top_k_indices_per_row(
            perturbed, edge_offsets[steps.offsets], self._agenda_size
        )
        step_idx = np.searchsorted(edge_offsets, top_idx, "right") - 1
        alternatives = popped[np.searchsorted(steps.offsets, step_idx, "right") - 1]
        alternatives["priority"] = -np.logaddexp(
            -alternatives["priority"], -perturbed[top_idx]
        )
        alternatives["log_probability"], alternatives["parent"] = (
            scores[top_idx],
            self._found,
        )
        alternatives["position"], alternatives["edge"] = (
            steps.position[step_idx],
            edges[top_idx],
        )
        return alternatives

    def _keep_best(self, hypotheses: np.ndarray) -> None:
        order = np.lexsort((-hypotheses["priority"], hypotheses["text"]))
        keep_mask = positions_in_groups(hypotheses["text"][order]) < self._agenda_size
        self._agenda = hypotheses[order[keep_mask]]

    @property
    def _agenda_size(self) -> int:
        """Hypotheses to keep per text: one per remaining sample, plus one for the threshold."""
        return len(self._paths) - self._found

    def _new_streams(self) -> np.ndarray:
        """Advance the seeds and return an RNG counter per text, to be offset by byte position."""
        self._seeds = mix64(~self._seeds).view(np.int64)
        return self._seeds - self._lattice.text_offsets[:-1]


def _top_k_indices_per_row(
    values: np.ndarray, offsets: np.ndarray, k: int
) -> np.ndarray:
    """Return the flat indices of the ``k`` largest finite values in each row of a ragged array."""
    remaining = values.copy()
    lengths = np.diff(offsets)
    for _ in range(k):
        row_max = np.maximum.reduceat(remaining, offsets[:-1][lengths > 0])
        remaining[remaining == np.repeat(row_max, lengths[lengths > 0])] = -np.inf
    return np.flatnonzero(remaining != values)


def _gumbel_noise(counters: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(uniform(counters)))


def _log_inclusion_probability(margin: np.ndarray) -> np.ndarray:
    """Return log P(score + Gumbel noise > threshold), where ``margin`` is score - threshold."""
    clipped = margin.clip(-40, 40)
    return np.log(-np.expm1(-np.exp(clipped))) + np.minimum(margin - clipped, 0)
