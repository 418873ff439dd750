"""Toxicity scoring based on fuzzy lexicon matching and the context of each hit.

A word gets the highest weight among its exact and fuzzy lexicon matches. That weight is reduced
if the word is in a quotation or reported speech, and increased if it targets the reader. The score
combines the highest passage weight, the total hit weight and hit density. Scoring needs no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from marketlens.llm.arrays import pack_lists, pack_struct, row_sums, sigmoid
from marketlens.llm.frames import Kernel, kernel_udf, text_or_empty
from marketlens.llm.lexicon import MAX_EDITS, TermTrie
from marketlens.llm.words import SYMBOL, Spans, BoundedWordCache, split_tokens

# Default weight multiplier per edit for fuzzy matches. Training refines the resulting weights.
CONFIDENCE_DECAY_PER_EDIT = 0.85
# The intercept (log odds of a text without hits), then the coefficients of the three hit features.
DEFAULT_COEFFICIENTS = (-4.0, 2.0, 1.0, 3.0)

# Cue words that signal reported speech, and cue words that signal a term targets the reader.
REPORTING_WORDS = (
    "called",
    "quote",
    "quoted",
    "said",
    "says",
    "term",
    "word",
    "words",
    "wrote",
)
SECOND_PERSON_WORDS = ("you", "your", "yourself", "yourselves")

_QUOTATION_MARKS = "[\"'`«»‘’‚“”„‹›「」]"
_MASKING_SYMBOLS = np.frombuffer(b"!#$*-.@_", np.uint8)
_TOXIC_TEXT_WORDS_PER_HIT = 100
_BATCH_BYTES = 2 * 2**20


@dataclass(frozen=True)
class Lexicon:
    """Lowercase terms, a weight from 0 to 1 per term and edit distance, and an allowlist.

    A term like ``idiot*`` is a stem. ``innocent`` allowlists non-toxic words that resemble a term.
    """

    terms: Sequence[str]
    weights: np.ndarray
    innocent: Sequence[str] = ()

    @classmethod
    def of(
        cls, weights: Mapping[str, float], innocent: Sequence[str] = ()
    ) -> "Lexicon":
        """Build a lexicon from term weights, discounting fuzzy matches by edit distance."""
        confidence = CONFIDENCE_DECAY_PER_EDIT ** np.arange(MAX_EDITS + 1)
        return cls(
            list(weights), np.outer(list(weights.values()), confidence), innocent
        )


@dataclass(frozen=True)
class ContextConfig:
    """Context window sizes in tokens, cue words, and multipliers for quoted or reported hits."""

    cue_window: int = 4
    quote_window: int = 30
    passage_window: int = 100
    quoted: float = 0.15
    reported: float = 0.6
    reporting_words: Sequence[str] = REPORTING_WORDS
    addressing_words: Sequence[str] = SECOND_PERSON_WORDS


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression over features derived from lexicon hits and their context."""

    lexicon: Lexicon
    context: ContextConfig = ContextConfig()
    coefficients: Sequence[float] = DEFAULT_COEFFICIENTS

    def score(self, text: Column | str) -> Column:
        """Score each text from 0 to 1. Null, empty and other texts without hits score the same."""

        def make_kernel() -> Kernel:
            scorer = _HitScorer(self.lexicon, self.context)
            return lambda texts: pa.array(
                sigmoid(scorer.measures(texts) @ self.coefficients)
            )

        return kernel_udf(make_kernel, "double", _BATCH_BYTES)(text_or_empty(text))

    def measures(self, text: Column | str) -> Column:
        """Return the feature vector: constant 1, max passage weight, total weight and density."""

        def make_kernel() -> Kernel:
            scorer = _HitScorer(self.lexicon, self.context)
            n_features = len(self.coefficients)
            return lambda texts: pack_lists(
                scorer.measures(texts).ravel(), np.arange(len(texts) + 1) * n_features
            )

        return kernel_udf(make_kernel, "array<double>", _BATCH_BYTES)(
            text_or_empty(text)
        )


@dataclass(frozen=True)
class _HitDistances:
    """Distances, in tokens, from each hit to the nearest flagged token in the same text."""

    hits: np.ndarray
    text_start: np.ndarray
    text_end: np.ndarray

    def since(self, flags: np.ndarray) -> np.ndarray:
        flagged = np.concatenate([[-1], np.flatnonzero(flags)])
        nearest = flagged[np.searchsorted(flagged, self.hits) - 1]
        return np.where(nearest >= self.text_start, self.hits - nearest, np.inf)

    def until(self, flags: np.ndarray) -> np.ndarray:
        flagged = np.append(np.flatnonzero(flags), len(flags))
        nearest = flagged[np.searchsorted(flagged, self.hits, "right")]
        return np.where(nearest < self.text_end, nearest - self.hits, np.inf)


class _HitScorer:
    """Finds and scores lexicon hits in batches of texts, caching lookups by distinct token."""

    def __init__(self, lexicon: Lexicon, context: ContextConfig) -> None:
        self._lexicon = lexicon
        self._context = context
        self._trie = TermTrie(lexicon.terms)
        self._innocent = pa.array(lexicon.innocent, pa.string())
        self._describe = BoundedWordCache(self._describe_tokens)

    def measures(self, texts: pa.Array) -> np.ndarray:
        tokens, char_classes = split_tokens(pc.utf8_lower(texts))
        is_word = char_classes[tokens.starts] != SYMBOL
        # adjacent[i] is true if no whitespace separates token i from the previous token.
        adjacent = np.zeros(len(is_word) + 1, bool)
        adjacent[1:-1] = tokens.starts[1:] == (tokens.starts + tokens.lengths)[:-1]
        adjacent[tokens.offsets] = False
        token_attrs = self._describe(_merge_masked_words(tokens, adjacent).values())
        weights, is_quote, is_reporting, is_addressing = (
            np.asarray(field) for field in token_attrs.flatten()
        )

        hits = np.flatnonzero(weights)
        text_idx = np.searchsorted(tokens.offsets, hits, "right") - 1
        distances = _HitDistances(
            hits, tokens.offsets[text_idx], tokens.offsets[text_idx + 1]
        )
        is_open_quote = is_quote & ~adjacent[:-1]
        is_close_quote = is_quote & adjacent[:-1] & ~adjacent[1:]
        hit_weights = self._in_context(
            weights[hits],
            distances,
            is_open_quote,
            is_close_quote,
            is_reporting,
            is_addressing,
        )

        prefix_sums = np.concatenate([[0], np.cumsum(hit_weights)])
        passage_end = np.minimum(
            hits + self._context.passage_window, distances.text_end
        )
        max_passage_weight = np.zeros(len(texts))
        np.maximum.at(
            max_passage_weight,
            text_idx,
            prefix_sums[np.searchsorted(hits, passage_end)] - prefix_sums[:-1],
        )
        total_weight = np.bincount(text_idx, hit_weights, len(texts))
        expected_hits = np.maximum(
            row_sums(is_word, tokens.offsets) / _TOXIC_TEXT_WORDS_PER_HIT, 1
        )
        return np.column_stack(
            [
                np.ones(len(texts)),
                np.log1p(max_passage_weight),
                np.log1p(total_weight),
                np.tanh(total_weight / expected_hits),
            ]
        )

    def _in_context(
        self,
        weights: np.ndarray,
        distances: _HitDistances,
        is_open_quote: np.ndarray,
        is_close_quote: np.ndarray,
        is_reporting: np.ndarray,
        is_addressing: np.ndarray,
    ) -> np.ndarray:
        """Adjust hit weights for context. A "you" just before a quotation cancels its discount."""
        config = self._context
        open_dist = distances.since(is_open_quote)
        close_dist = distances.until(is_close_quote)
        is_quoted = (open_dist < distances.since(is_close_quote)) & (
            close_dist < distances.until(is_open_quote)
        )
        is_quoted &= np.maximum(open_dist, close_dist) <= config.quote_window
        addressing_dist = distances.since(is_addressing)
        is_targeted = np.where(
            is_quoted,
            (open_dist < addressing_dist) & (addressing_dist <= config.cue_window),
            np.minimum(addressing_dist, distances.until(is_addressing))
            <= config.cue_window,
        )
        is_reported = distances.since(is_reporting) <= config.cue_window + np.where(
            is_quoted, open_dist, 0
        )
        discounted_weights = (
            weights * config.quoted**is_quoted * config.reported**is_reported
        )
        return np.where(
            is_targeted & ~is_reported, 1 - (1 - weights) ** 2, discounted_weights
        )

    def _describe_tokens(self, tokens: pa.Array) -> pa.Array:
        tokens = tokens.cast(pa.string())
        matches = self._trie.search(tokens)
        is_allowlisted = np.asarray(pc.is_in(tokens, self._innocent))[matches.words]
        token_weights = np.zeros(len(tokens))
        match_weights = self._lexicon.weights[matches.terms, matches.edits]
        np.maximum.at(token_weights, matches.words, match_weights * ~is_allowlisted)
        return pack_struct(
            weight=token_weights,
            is_mark=pc.match_substring_regex(tokens, _QUOTATION_MARKS),
            reports=pc.is_in(
                tokens, pa.array(self._context.reporting_words, pa.string())
            ),
            addresses=pc.is_in(
                tokens, pa.array(self._context.addressing_words, pa.string())
            ),
        )


def _merge_masked_words(tokens: Spans, adjacent: np.ndarray) -> Spans:
    """Expand the span of a mid-word masking symbol, as in "st*pid", to cover the whole word."""
    inner_idx = np.flatnonzero(adjacent[:-1] & adjacent[1:])
    symbol_idx = inner_idx[
        np.isin(tokens.data[tokens.starts[inner_idx]], _MASKING_SYMBOLS)
    ]
    starts = tokens.starts.copy()
    lengths = tokens.lengths.copy()
    starts[symbol_idx] = tokens.starts[symbol_idx - 1]
    lengths[symbol_idx] += (
        tokens.lengths[symbol_idx - 1] + tokens.lengths[symbol_idx + 1]
    )
    return replace(tokens, starts=starts, lengths=lengths)
