"""SentencePiece vocabulary and the lattice of all possible segmentations of a batch of texts."""

from collections import defaultdict
from collections.abc import Mapping
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from marketlens.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    offsets_to_row_ids,
    unpack_bytes,
    unpack_lists,
)
from marketlens.llm.frames import resolve_tokenizer_path
from marketlens.llm.words import split_texts_at

_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "
# Multiples of this step sum exactly, so a text's result is independent of the rest of its batch.
_RESOLUTION = 2.0**-28


class PieceVocabulary:
    """The pieces of a SentencePiece model with byte fallback, and their log probabilities.

    Unigram models provide probabilities directly. BPE models only provide ranks, which are
    converted to probabilities using Zipf's law. All probabilities are raised to the power
    ``sharpness``; 0 makes every segmentation equally likely. Texts are not normalised, so decoding
    is lossless.
    """

    def __init__(
        self, model_file: str = "piece_bpe_32k.model", sharpness: float = 1.0
    ) -> None:
        model = SentencePieceProcessor(
            model_file=str(resolve_tokenizer_path(model_file))
        )
        ids = range(model.get_piece_size())
        self.byte_piece = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if model.unk_id() in self.byte_piece:
            raise ValueError(
                f"{model_file} has no byte pieces, so it cannot spell every text"
            )
        surfaces = [_piece_to_bytes(model, piece_id) for piece_id in ids]
        normal_pieces = {
            surfaces[piece_id]: piece_id
            for piece_id in ids
            if surfaces[piece_id]
            and not (model.is_byte(piece_id) or model.is_unknown(piece_id))
        }
        self.log_probability = sharpness * _compute_log_probabilities(
            model, list(normal_pieces.values())
        )
        self.length = np.array(list(map(len, surfaces)))
        self.is_character = np.array(
            [len(model.id_to_piece(piece_id)) == 1 for piece_id in ids]
        )
        self.trie = _ByteTrie(normal_pieces)
        self.prefix = (
            b" " if model.encode("x", out_type=str)[0][0] == _SPACE_MARK else b""
        )
        # joins[a, b] is True if any normal piece contains byte a immediately followed by byte b.
        self.joins = np.zeros((256, 256), bool)
        for first, second in {
            pair for text in normal_pieces for pair in zip(text, text[1:])
        }:
            self.joins[first, second] = True
        self._surfaces = pa.array(surfaces, pa.binary())
        self._unknown = model.unk_id()

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each id sequence to bytes. Null and out-of-range ids map to the unknown piece."""
        ids, offsets = unpack_lists(sequences)
        ids = np.where(
            (ids >= 0) & (ids < len(self.length)), ids, self._unknown
        ).astype(np.int32)
        data, piece_offsets = unpack_bytes(self._surfaces.take(ids))
        texts = pack_bytes(data, piece_offsets[offsets])
        stripped = pc.binary_replace_slice(texts, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(texts, self.prefix), stripped, texts)


class Lattice:
    """All segmentations of a batch of texts, represented as a Markov chain over pieces.

    Texts are split into words wherever no piece can span two adjacent bytes. Words are
    deduplicated, with one node per byte and one outgoing edge per piece starting at that byte.
    Edge probabilities marginalise over all continuations, so a path's probability is the product
    of its edge probabilities.
    """

    def __init__(self, vocabulary: PieceVocabulary, texts: pa.Array) -> None:
        texts = texts.cast(pa.binary())
        prefixed = pc.binary_replace_slice(texts, 0, 0, vocabulary.prefix)
        data, self.text_offsets = unpack_bytes(
            pc.if_else(pc.equal(texts, b""), texts, prefixed)
        )
        self.words = split_texts_at(
            data, self.text_offsets, ~vocabulary.joins[data[:-1], data[1:]]
        )
        encoded = pack_bytes(
            data, np.append(self.words.starts, len(data))
        ).dictionary_encode()

        # Number nodes by distance from the end of the word, so edges point to lower node ids.
        word_bytes, word_offsets = unpack_bytes(encoded.dictionary)
        remaining = np.repeat(word_offsets[1:], np.diff(word_offsets)) - np.arange(
            len(word_bytes)
        )
        sort_keys = remaining.astype(np.min_scalar_type(remaining.max(initial=0)))
        node_to_pos = np.argsort(sort_keys, kind="stable")
        remaining = remaining[node_to_pos]
        self.word_end = len(word_bytes)
        pos_to_node = np.empty(len(word_bytes) + 1, np.int64)
        pos_to_node[node_to_pos] = np.arange(len(word_bytes))
        self.entry = pos_to_node[word_offsets[encoded.indices.to_numpy()]]
        pos_to_node[word_offsets] = self.word_end

        self.first_edge, self.piece = _match_pieces(
            vocabulary, word_bytes, node_to_pos, remaining
        )
        self.source = offsets_to_row_ids(self.first_edge)
        self.length = vocabulary.length[self.piece]
        self.target = pos_to_node[node_to_pos[self.source] + self.length]
        self.log_probability = self._normalise(
            vocabulary.log_probability[self.piece], remaining
        )
        running_sum = np.cumsum(_quantize(np.exp(self.log_probability)))
        self._cumulative = (
            running_sum - np.append(0, running_sum)[self.first_edge[self.source]]
        )
        self._cumulative[self.first_edge[1:] - 1] = 1

    def draw(self, nodes: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        """Sample one outgoing edge per node using inverse transform sampling."""
        edges = self.first_edge[nodes]
        pending = np.flatnonzero(uniforms > self._cumulative[edges])
        while len(pending):
            edges[pending] += 1
            pending = pending[uniforms[pending] > self._cumulative[edges[pending]]]
        return edges

    def _normalise(self, scores: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Convert edge scores to log transition probabilities with the backward algorithm.

        Nodes at the same distance from the end of their word are processed in one vectorised step.
        """
        log_beta = np.zeros(len(remaining) + 1)
        layers = np.searchsorted(
            remaining, np.arange(1, remaining.max(initial=0) + 2)
        ).tolist()
        for start, stop in zip(layers, layers[1:]):
            edges = slice(self.first_edge[start], self.first_edge[stop])
            totals = scores[edges] + log_beta[self.target[edges]]
            source = self.source[edges] - start
            maxima = np.maximum.reduceat(
                totals, self.first_edge[start:stop] - edges.start
            )
            log_beta[start:stop] = maxima + np.log(
                np.bincount(source, np.exp(totals - maxima[source]))
            )
        return _quantize(scores + log_beta[self.target] - log_beta[self.source])


class _ByteTrie:
    """A double-array trie where ``state`` transitions to ``base[state] + b`` on byte ``b``."""

    def __init__(self, pieces: Mapping[bytes, int]) -> None:
        transitions = defaultdict(set)
        for surface in pieces:
            for end, byte in enumerate(surface):
                transitions[surface[:end]].add(byte)
        size = 512 + sum(
            max(next_bytes) - min(next_bytes) + 1 for next_bytes in transitions.values()
        )
        self.base = np.zeros(size, np.int64)
        self.parent, self.piece = np.full((2, size), -1, np.int32)
        state_ids, next_free = {b"": 0}, 256
        for prefix, next_bytes in sorted(transitions.items()):
            self.base[state_ids[prefix]] = base = next_free - min(next_bytes)
            for byte in next_bytes:
                state_ids[prefix + bytes([byte])] = base + byte
                self.parent[base + byte] = state_ids[prefix]
            next_free = base + max(next_bytes) + 1
        self.piece[[state_ids[surface] for surface in pieces]] = list(pieces.values())


def _match_pieces(
    vocabulary: PieceVocabulary,
    word_bytes: np.ndarray,
    node_to_pos: np.ndarray,
    remaining: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and ids of the pieces that start at each node, longest first.

    A node gets a byte fallback piece only if no single-character piece matches at its position.
    """
    trie, matches = vocabulary.trie, []
    nodes = np.arange(len(node_to_pos))
    states = np.zeros(len(node_to_pos), np.int64)
    needs_fallback = np.ones(len(node_to_pos), bool)
    for depth in count():
        n_exhausted = np.searchsorted(nodes, np.searchsorted(remaining, depth + 1))
        nodes = nodes[n_exhausted:]
        states = states[n_exhausted:]
        if not len(nodes):
            break
        children = trie.base[states] + word_bytes[node_to_pos[nodes] + depth]
        active = np.flatnonzero(trie.parent[children] == states)
        nodes, states = nodes[active], children[active]
        terminals = np.flatnonzero(trie.piece[states] >= 0)
        matched, pieces = nodes[terminals], trie.piece[states[terminals]]
        needs_fallback[matched[vocabulary.is_character[pieces]]] = False
        matches.append((matched, pieces))
    fallback_nodes = np.flatnonzero(needs_fallback)
    matches.insert(
        0,
        (
            fallback_nodes,
            vocabulary.byte_piece[word_bytes[node_to_pos[fallback_nodes]]],
        ),
    )

    offsets = lengths_to_offsets(
        np.bincount(np.concatenate([matched for matched, _ in matches]))
    )
    ids = np.empty(offsets[-1], np.int32)
    write_pos = offsets[1:] - 1
    for matched, pieces in matches:
        ids[write_pos[matched]] = pieces
        write_pos[matched] -= 1
    return offsets, ids


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    if model.is_control(piece_id) or model.is_unused(piece_id):
        return b""
    if model.is_unknown(piece_id):
        return _UNKNOWN_SURFACE.encode()
    text = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(text[1:-1], 16)])
    return text.replace(_SPACE_MARK, " ").encode()


def _compute_log_probabilities(
    model: SentencePieceProcessor, normal_ids: list[int]
) -> np.ndarray:
    """Return each id's log probability. Special and byte pieces get the rarest normal piece's."""
    scores = np.array([model.get_score(piece_id) for piece_id in normal_ids])
    scores_are_ranks = np.array_equal(scores, np.round(scores))
    if scores_are_ranks:
        frequencies = 1 / np.arange(1, len(normal_ids) + 1)
        scores = np.log(frequencies / frequencies.sum())
    log_probabilities = np.full(model.get_piece_size(), scores.min())
    log_probabilities[normal_ids] = scores
    return log_probabilities


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _RESOLUTION) * _RESOLUTION
