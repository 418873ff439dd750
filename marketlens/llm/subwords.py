"""Encode texts as subword ids with pretrained tokenizers, caching the ids of each distinct word.

An encoder embeds its vocabulary, so executors do not need the tokenizer file. ``start`` creates
the function that a task applies to its batches, which returns the ids as a ragged array.
"""

import base64
import json
import os
import re
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from marketlens.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    unpack_bytes,
    unpack_lists,
)
from marketlens.llm.frames import slice_by_bytes, resolve_tokenizer_path
from marketlens.llm.words import BoundedWordCache, split_texts_at, split_words

EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# BPE merging is quadratic in the input length, so long words are split into chunks.
_WORD_CHUNK_PATTERN = " ?[^ ]{1,64}"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_BYTES_PER_CALL = 2**15


class WordEncoder:
    """Encodes each word from ``split_words``, with a leading space, using a BPE ranks file."""

    def __init__(self, ranks_file: str = "byte_bpe_multi_50k.tiktoken") -> None:
        lines = resolve_tokenizer_path(ranks_file).read_bytes().splitlines()
        fields = (line.partition(b" ") for line in lines)
        self._ranks = {base64.b64decode(token): int(rank) for token, _, rank in fields}
        self.spellings = [b""] * (max(self._ranks.values()) + 1)
        for token_bytes, rank in self._ranks.items():
            self.spellings[rank] = token_bytes
        self.id_type = np.min_scalar_type(len(self.spellings))

    def start(self) -> EncodeFn:
        """Create the encoding function for one task."""
        encoding = tiktoken.Encoding(
            "words",
            pat_str=_WORD_CHUNK_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
        token_lengths = np.array(list(map(len, self.spellings)))

        def encode_words(words: pa.Array) -> pa.Array:
            data, byte_offsets = unpack_bytes(
                pc.binary_replace_slice(words, 0, 0, b" ")
            )
            ids = encoding.encode_to_numpy(data.tobytes().decode()).astype(self.id_type)
            return pack_lists(
                ids,
                np.searchsorted(lengths_to_offsets(token_lengths[ids]), byte_offsets),
            )

        cache = BoundedWordCache(encode_words)

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            words = split_words(texts)
            ids, offsets = unpack_lists(cache(words.values()))
            return ids, offsets[words.offsets]

        return encode


class TextEncoder:
    """Produces the same ids as ``tokenizers`` does for a whole text, without adding special tokens.

    A plain byte-level tokenizer never merges across the start of a word, or between a letter and a
    full stop or comma. Texts are split at those boundaries so that repeated chunks are encoded only
    once. Any other tokenizer receives whole texts.
    """

    def __init__(self, definition_file: str = "byte_bpe_50k.json") -> None:
        self._definition = resolve_tokenizer_path(definition_file).read_text(
            encoding="utf-8"
        )
        self._starts_word = _word_starting_bytes(json.loads(self._definition))
        self.largest_id = max(Tokenizer.from_str(self._definition).get_vocab().values())

    def start(self) -> EncodeFn:
        """Create the encoding function for one task."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        is_splittable = self._starts_word.any()
        if is_splittable and hasattr(tokenizer.model, "_resize_cache"):
            # Disable the library's cache: it duplicates our word cache and would outlive the task.
            tokenizer.model._resize_cache(0)

        def encode_chunks(chunks: pa.Array) -> pa.Array:
            id_arrays = [_to_list_array([])]
            for rows in slice_by_bytes(chunks, _BYTES_PER_CALL):
                texts = chunks[rows].cast(pa.string()).to_pylist()
                encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
                id_arrays.append(
                    _to_list_array([encoding.ids for encoding in encodings])
                )
            return pa.concat_arrays(id_arrays)

        cache = BoundedWordCache(encode_chunks)

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            data, byte_offsets = unpack_bytes(texts)
            precedes_word = (data == ord(" ")) | (data == ord("\n"))
            precedes_word[:-1] &= self._starts_word[data[1:]]
            precedes_word[byte_offsets[byte_offsets > 0] - 1] = False
            is_boundary = precedes_word[1:]
            if is_splittable:
                punctuation_idx = np.flatnonzero(
                    (data[1:] == ord(".")) | (data[1:] == ord(","))
                )
                is_boundary[punctuation_idx] = np.strings.isalpha(
                    data[punctuation_idx].view("S1")
                )
            chunks = split_texts_at(data, byte_offsets, is_boundary)
            ids, offsets = unpack_lists(
                cache(pack_bytes(data, np.append(chunks.starts, len(data))))
            )
            return ids, offsets[chunks.offsets]

        return encode


def _word_starting_bytes(definition: dict) -> np.ndarray:
    """Return a mask of the byte values that always start a new word after a space or newline."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    is_plain_byte_level = (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in added_tokens
        )
    )
    starts_word = (np.arange(256) > ord(" ")) & is_plain_byte_level
    starts_word[
        _WIDE_SPACE_BYTES + [token["content"].encode()[0] for token in added_tokens]
    ] = False
    return starts_word


def _to_list_array(sequences: Sequence[Sequence[int]]) -> pa.ListArray:
    lengths = np.fromiter(map(len, sequences), np.int64)
    return pack_lists(
        np.fromiter(chain.from_iterable(sequences), np.int32),
        lengths_to_offsets(lengths),
    )
