"""Vectorized tokenization of text batches, without a Python loop over the words."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlens.llm.arrays import (
    mix64,
    lengths_to_offsets,
    pack_bytes,
    concat_ranges,
    row_sums,
    unpack_bytes,
)

SPACE, SYMBOL, DIGIT, LOWER, UPPER = range(5)

CACHE_BYTES = 24 * 2**20
# Each cache call scans all cached words, so batches must be large to amortize the cost.
CACHE_BATCH_BYTES = 4 * 2**20

_BLOCK_BYTES = 8
_BLOCK_MASKS = np.array(
    [2 ** (8 * size) - 1 for size in range(_BLOCK_BYTES + 1)], np.uint64
)


@dataclass(frozen=True)
class Spans:
    """Byte ranges within a batch of texts; text ``i`` has spans ``offsets[i]:offsets[i+1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def values(self) -> pa.Array:
        """Return the bytes of each span."""
        return pack_bytes(
            self.data[concat_ranges(self.starts, self.lengths)],
            lengths_to_offsets(self.lengths),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span, computed in eight-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(_BLOCK_BYTES, np.uint8)])
        block_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            blocks = (
                block_view[starts] & _BLOCK_MASKS[np.minimum(remaining, _BLOCK_BYTES)]
            )
            return mix64(blocks ^ mix64(remaining))

        hashes = hash_blocks(self.starts, self.lengths)
        multi_block_idx = np.flatnonzero(self.lengths > _BLOCK_BYTES)
        n_tail_blocks = (self.lengths[multi_block_idx] - 1) // _BLOCK_BYTES
        span_idx = np.repeat(multi_block_idx, n_tail_blocks)
        byte_offsets = _BLOCK_BYTES * concat_ranges(1, n_tail_blocks)
        tail_hashes = hash_blocks(
            self.starts[span_idx] + byte_offsets, self.lengths[span_idx] - byte_offsets
        )
        hashes[multi_block_idx] += row_sums(
            tail_hashes, lengths_to_offsets(n_tail_blocks)
        )
        return hashes


def split_words(texts: pa.Array) -> Spans:
    """Split texts on ASCII whitespace and lowercase ASCII letters."""
    data, offsets = unpack_bytes(texts)
    return _find_runs(
        _lower_ascii(data), offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def split_tokens(texts: pa.Array) -> tuple[Spans, np.ndarray]:
    """Split texts into alphanumeric and symbol runs; also return each byte's character class."""
    data, offsets = unpack_bytes(texts)
    char_classes = _classify(np.arange(256, dtype=np.uint32))[data]
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    char_idx = np.cumsum(data[non_ascii_idx] >= 0xC0) - 1
    char_classes[non_ascii_idx] = _classify(decode_code_points(data[non_ascii_idx]))[
        char_idx
    ]
    return (
        _find_runs(_lower_ascii(data), offsets, np.minimum(char_classes, DIGIT)),
        char_classes,
    )


def split_texts_at(
    data: np.ndarray, offsets: np.ndarray, split_after: np.ndarray
) -> Spans:
    """Split texts into spans covering all bytes; ``split_after[i]`` ends one after byte ``i``."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = split_after
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Spans(
        data, boundaries[:-1], np.diff(boundaries), np.searchsorted(boundaries, offsets)
    )


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def _lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(32)


def _find_runs(
    data: np.ndarray, offsets: np.ndarray, byte_classes: np.ndarray
) -> Spans:
    """Return runs of consecutive bytes of the same class, excluding class 0."""
    runs = split_texts_at(data, offsets, byte_classes[1:] != byte_classes[:-1])
    nonzero_idx = np.flatnonzero(byte_classes[runs.starts])
    starts = runs.starts[nonzero_idx]
    return Spans(
        data, starts, runs.lengths[nonzero_idx], np.searchsorted(starts, offsets)
    )


def _classify(code_points: np.ndarray) -> np.ndarray:
    characters = code_points.view("<U1")
    predicates = (
        np.strings.isspace,
        np.strings.isupper,
        np.strings.isalpha,
        np.strings.isalnum,
    )
    char_classes = np.select(
        [predicate(characters) for predicate in predicates],
        [SPACE, UPPER, LOWER, DIGIT],
        SYMBOL,
    )
    return char_classes.astype(np.uint8)


class BoundedWordCache:
    """Memoizes an expensive function per distinct word, within a fixed memory limit.

    Entries are never evicted. A full cache keeps its existing entries, which include the frequent
    words, and recomputes cache misses on each call.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        dictionary_idx = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        hit_idx = np.flatnonzero(dictionary_idx >= 0)
        result_idx = np.full(len(encoded.dictionary), -1)
        result_idx[dictionary_idx[hit_idx]] = hit_idx
        miss_idx = np.flatnonzero(result_idx < 0)
        result_idx[miss_idx] = len(self._words) + np.arange(len(miss_idx))

        new_words = encoded.dictionary.take(miss_idx)
        results = pa.concat_arrays([self._results, self._compute(new_words)])
        if self._words.nbytes + new_words.nbytes + results.nbytes <= self._max_bytes:
            self._words, self._results = (
                pa.concat_arrays([self._words, new_words]),
                results,
            )
        return results.take(result_idx[encoded.indices.to_numpy()])
