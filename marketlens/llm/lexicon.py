"""Fuzzy term matching by intersecting each word's Levenshtein automaton with a trie of terms.

Each automaton is stored as one bitmask per edit distance (Wu and Manber, 1992): bit ``i`` is set if
the characters consumed so far are within that distance of the word's first ``i`` characters. All
words in a batch traverse the trie together, and a branch is pruned once it has no active states.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlens.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_ids,
    row_sums,
    unpack_bytes,
)
from marketlens.llm.words import decode_code_points

MAX_EDITS = 2
LETTERS_PER_EDIT = 4
MAX_TERM_LETTERS = 60
# A term with this suffix is a stem, which matches any word with that exact prefix.
STEM_WILDCARD = "*"

# Character substitutions used to evade filters. They do not count towards the edit distance.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "!": "i",
    "$": "s",
    "@": "a",
}

_STATES_PER_BATCH = 2**19
_ONE = np.uint64(1)


class Matches(NamedTuple):
    """Parallel arrays holding the word index, term index and edit distance of each match."""

    words: np.ndarray
    terms: np.ndarray
    edits: np.ndarray


def allowed_edits(term: str) -> int:
    """Return how many insertions, deletions, substitutions or transpositions a term allows."""
    return (
        0
        if term.endswith(STEM_WILDCARD)
        else min(len(term) // LETTERS_PER_EDIT, MAX_EDITS)
    )


class TermTrie:
    """A trie of distinct terms, with nodes numbered in breadth-first order."""

    def __init__(self, terms: Sequence[str]) -> None:
        term_texts = [term.removesuffix(STEM_WILDCARD) for term in terms]
        if not all(0 < len(text) <= MAX_TERM_LETTERS for text in term_texts):
            raise ValueError(f"a term must have 1 to {MAX_TERM_LETTERS} letters")
        prefixes = {""} | {
            text[:end] for text in term_texts for end in range(1, len(text) + 1)
        }
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node_id for node_id, prefix in enumerate(sorted_prefixes)}
        parents = np.array(
            [node_ids[prefix[:-1]] for prefix in sorted_prefixes[1:]], np.int64
        )
        letters = [ord(prefix[-1]) if prefix else 0 for prefix in sorted_prefixes]

        self._alphabet, self._letter = np.unique(letters, return_inverse=True)
        self._n_children = np.bincount(parents, minlength=len(node_ids))
        self._first_child = 1 + lengths_to_offsets(self._n_children)[:-1]
        self._term, self._stem = np.full((2, len(node_ids)), -1)
        self._term_edits = np.array([allowed_edits(term) for term in terms], np.int64)
        self._edits_below = np.zeros(len(node_ids), np.int64)
        for term_id, (term, text) in enumerate(zip(terms, term_texts)):
            (self._term if term == text else self._stem)[node_ids[text]] = term_id
            path = [node_ids[text[:end]] for end in range(len(text) + 1)]
            self._edits_below[path] = np.maximum(
                self._edits_below[path], allowed_edits(term)
            )
        self._longest = len(sorted_prefixes[-1])
        self._widest = max(
            np.bincount(list(map(len, sorted_prefixes))).max(), len(self._alphabet)
        )

    def search(self, words: pa.Array) -> Matches:
        """Return all word-term matches within each term's allowed edit distance."""
        # Truncation is safe: one character past the longest possible match rules out every full
        # term, and stems only check a shorter prefix.
        words = pc.utf8_slice_codeunits(
            words.cast(pa.string()), 0, self._longest + MAX_EDITS + 1
        )
        matches = [np.empty((3, 0), np.int64)]
        batch_size = 1 + _STATES_PER_BATCH // self._widest
        for start in range(0, len(words), batch_size):
            matches += self._descend(words[start : start + batch_size], start)
        return Matches(*np.concatenate(matches, axis=1))

    def _descend(self, words: pa.Array, batch_offset: int) -> list[np.ndarray]:
        lengths = pc.utf8_length(words).to_numpy()
        masks = self._letter_masks(words, lengths)
        accept_masks = _ONE << lengths.astype(np.uint64)
        word_ids = np.arange(len(words))
        nodes = np.zeros(len(words), np.int64)
        initial_states = (
            np.uint64(2) << np.arange(MAX_EDITS + 1, dtype=np.uint64)
        ) - _ONE
        states = np.repeat(initial_states[:, None], len(words), axis=1)
        swaps = np.zeros_like(states[1:])
        matches = []
        while len(word_ids):
            fan_out = self._n_children[nodes]
            word_ids = np.repeat(word_ids, fan_out)
            nodes = concat_ranges(self._first_child[nodes], fan_out)
            states, swaps = _advance_automata(
                np.repeat(states, fan_out, axis=1),
                np.repeat(swaps, fan_out, axis=1),
                masks[word_ids, self._letter[nodes]],
            )
            active = np.flatnonzero(
                states[self._edits_below[nodes], np.arange(len(nodes))]
            )
            word_ids = word_ids[active]
            nodes = nodes[active]
            states = states[:, active]
            swaps = swaps[:, active]

            terminals = np.flatnonzero(self._term[nodes] >= 0)
            term_ids = self._term[nodes[terminals]]
            edits = (states[:, terminals] & accept_masks[word_ids[terminals]] == 0).sum(
                axis=0
            )
            is_match = edits <= self._term_edits[term_ids]
            matches.append(
                np.stack([batch_offset + word_ids[terminals], term_ids, edits])[
                    :, is_match
                ]
            )
            stem_hits = np.flatnonzero((self._stem[nodes] >= 0) & (states[0] != 0))
            stem_ids = self._stem[nodes[stem_hits]]
            matches.append(
                np.stack(
                    [
                        batch_offset + word_ids[stem_hits],
                        stem_ids,
                        np.zeros_like(stem_ids),
                    ]
                )
            )
        return matches

    def _letter_masks(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Build a bitmask of the positions at which each alphabet letter occurs in each word."""
        code_points = decode_code_points(unpack_bytes(words)[0])
        offsets = lengths_to_offsets(lengths)
        word_ids = offsets_to_row_ids(offsets)
        bits = _ONE << concat_ranges(1, lengths).astype(np.uint64)
        masks = np.zeros((len(words), len(self._alphabet)), np.uint64)

        def set_bits(positions: np.ndarray, letters: np.ndarray) -> None:
            columns = np.searchsorted(self._alphabet, letters).clip(
                max=len(self._alphabet) - 1
            )
            is_known = self._alphabet[columns] == letters
            np.add.at(
                masks,
                (word_ids[positions[is_known]], columns[is_known]),
                bits[positions[is_known]],
            )

        set_bits(np.arange(len(code_points)), code_points)
        has_letter = (row_sums(code_points >= ord("a"), offsets) > 0)[word_ids]
        for symbol, letters in LEETSPEAK_MAP.items():
            positions = np.flatnonzero((code_points == ord(symbol)) & has_letter)
            for letter in letters:
                set_bits(positions, np.full(len(positions), ord(letter)))
        return masks


def _advance_automata(
    states: np.ndarray, swaps: np.ndarray, letter_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Advance the automata by one character. ``swaps`` holds the pending transposition states."""
    next_states = (states << _ONE) & letter_masks
    next_states[1:] |= (
        states[:-1] | states[:-1] << _ONE | swaps & (letter_masks << _ONE)
    )
    for edits in range(1, len(next_states)):
        next_states[edits] |= next_states[edits - 1] << _ONE
    return next_states, (states[:-1] << np.uint64(2)) & letter_masks
