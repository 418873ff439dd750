"""Word shingles as sorted sets of 64-bit hashes, with prefixes and signatures for a prefix join."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from marketlens.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    pack_lists,
    pack_struct,
    concat_ranges,
    offsets_to_row_ids,
    row_sums,
)
from marketlens.llm.frames import Batches, split_batches
from marketlens.llm.words import split_words

SIGNATURE_WORDS = 8

# Shingle bit layout, most significant first: frequency level, brevity (inverted length), hash.
_LEVEL_BITS, _BREVITY_BITS = 4, 6
_HASH_BITS = 64 - _LEVEL_BITS - _BREVITY_BITS
_NOISE_DEVIATIONS = 3


@dataclass(frozen=True)
class Shingler:
    """Builds ``width``-word shingles. A shorter text yields one, or none if it has no words."""

    width: int

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingles, including duplicates, as a ragged array.

        Longer shingles tend to contain rare words, so they get lower values.
        """
        words = split_words(texts)
        n_words = np.diff(words.offsets)
        # Pad each text with empty words so a short text's shingle cannot span into the next text.
        padded_offsets = lengths_to_offsets(n_words + self.width)
        word_idx = concat_ranges(padded_offsets[:-1], n_words)
        word_hashes, word_lengths = np.zeros((2, padded_offsets[-1]), np.uint64)
        word_hashes[word_idx], word_lengths[word_idx] = words.hashes(), words.lengths

        hashes, lengths = word_hashes, word_lengths
        for distance in range(1, self.width):
            hashes = hashes[:-1] * GOLDEN_GAMMA + word_hashes[distance:]
            lengths = lengths[:-1] + word_lengths[distance:]
        counts = np.maximum(n_words - self.width + 1, np.minimum(n_words, 1))
        starts = concat_ranges(padded_offsets[:-1], counts)
        max_length = np.uint64(2**_BREVITY_BITS - 1)
        brevity = max_length - np.minimum(lengths[starts], max_length)
        return brevity << _HASH_BITS | mix64(
            hashes[starts]
        ) >> 64 - _HASH_BITS, lengths_to_offsets(counts)

    def count(self, batches: Batches, counters: int) -> np.ndarray:
        """Build a count sketch of shingle document frequencies with ``counters`` buckets."""
        counts = np.zeros(counters, np.int64)
        for batch in split_batches(batches, "text"):
            values, _ = _sort_and_deduplicate_rows(*self.shingles(batch["text"]))
            np.add.at(counts, _counter_indices(values, counters), 1)
        return counts

    def profiles(
        self, texts: pa.Array, levels: np.ndarray, threshold: Fraction
    ) -> pa.Array:
        """Return each set's ``size``, ``prefix`` of rarest shingles and parity ``signature``.

        Two sets that meet the similarity threshold share at least one prefix shingle. The Hamming
        distance between signatures is a lower bound on the size of the sets' symmetric difference.
        """
        values, offsets = self.shingles(texts)
        values |= (
            levels[_counter_indices(values, len(levels))].astype(np.uint64)
            << 64 - _LEVEL_BITS
        )
        values, offsets = _sort_and_deduplicate_rows(values, offsets)
        values = values.view(np.int64)
        sizes = np.diff(offsets)
        max_unmatched = (
            sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        prefix_lengths = np.minimum(max_unmatched + 1, sizes)

        n_bits = 64 * SIGNATURE_WORDS
        bit_counts = np.bincount(
            offsets_to_row_ids(offsets) * n_bits + values % n_bits,
            None,
            len(texts) * n_bits,
        )
        signatures = np.packbits(bit_counts.astype(np.uint8) & 1).view(np.int64)
        return pack_struct(
            size=sizes,
            prefix=pack_lists(
                values[concat_ranges(offsets[:-1], prefix_lengths)],
                lengths_to_offsets(prefix_lengths),
            ),
            signature=pack_lists(
                signatures, np.arange(len(texts) + 1) * SIGNATURE_WORDS
            ),
        )

    def overlaps(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Count the distinct shingles shared by each pair of texts."""
        shingle_sets = (
            _sort_and_deduplicate_rows(*self.shingles(texts)) for texts in (left, right)
        )
        pairs = zip(
            *(np.split(values, offsets[1:-1]) for values, offsets in shingle_sets)
        )
        return np.array(
            [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs]
        )


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Bucket each sketch counter on a log2 scale by how far it exceeds the median count."""
    median = np.median(counts)
    noise = _NOISE_DEVIATIONS * np.sqrt(median) + 1
    bin_edges = median + noise * 2.0 ** np.arange(2**_LEVEL_BITS - 1)
    return np.searchsorted(bin_edges, counts).astype(np.uint8)


def _counter_indices(shingles: np.ndarray, counters: int) -> np.ndarray:
    return (
        (shingles & np.uint64(2**32 - 1)) * np.uint64(counters) >> np.uint64(32)
    ).view(np.int64)


def _sort_and_deduplicate_rows(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    bounds = offsets.tolist()
    for start, stop in zip(bounds, bounds[1:]):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(row_sums(is_first[:-1], offsets))
