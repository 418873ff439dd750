"""Corpus-wide word counts, used by a language model and as its unigram baseline.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only a bounded number of the most
frequent words are sent to the tasks. The remaining words are looked up in a join, which is
therefore small and has no hot key. Words are keyed by a 64-bit hash.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    inline,
    lit,
    log,
    log10,
    log1p,
    log2,
    monotonically_increasing_id,
)

from marketlens.llm.arrays import lengths_to_offsets, pack_lists, pack_struct, row_sums
from marketlens.llm.frames import Batches, Kernel, kernel_udf, split_batches, store
from marketlens.llm.words import Spans

PSEUDO_COUNT = 0.5
MAX_COMMON_WORDS = 2**20

_WORDS_PER_FLUSH = 2**22
_PARTIAL_SCORES_SCHEMA = """n_words long, n_known long, base_gain double, log_probability double,
    rare_words array<struct<word long, log_worth float>>"""


class BaseScoredTexts(NamedTuple):
    """A batch's ``words`` and each text's natural ``log_probability`` with all words unseen.

    Each training occurrence of a word adds ``exp(log_worth)`` times its unseen-word probability.
    """

    words: Spans
    log_probability: np.ndarray
    log_worth: np.ndarray


BaseScoreFn = Callable[[pa.Array], BaseScoredTexts]


@dataclass(frozen=True)
class WordCounts:
    """The ``count`` of each ``word``, and the numbers of texts, words and distinct words."""

    counts: DataFrame
    n_texts: int
    n_words: int
    n_distinct: int

    def scores(
        self, df: DataFrame, score_fn: BaseScoreFn, max_common_words: int
    ) -> DataFrame:
        """Score each row, replacing ``ids`` (the input to ``score_fn``) with the result columns.

        A text's tokens are its words plus an end-of-text token. ``n_tokens`` counts them,
        ``n_known`` counts those seen in training, and ``train_tokens`` counts all training tokens.
        ``base_score`` is the text's log10 probability under a smoothed unigram model, and ``score``
        is its log10 probability under ``score_fn`` combined with the word counts.
        """
        partial_scores = store(
            df.withColumn(
                "common", self._score_common_words(score_fn, max_common_words)
            )
            .drop("ids")
            .withColumn("number", monotonically_increasing_id())
        )
        log_odds = log("count") + col("log_worth")
        rare_scores = (
            partial_scores.select("number", inline("common.rare_words"))
            .join(self.counts, "word")
            .groupBy("number")
            .agg(
                count("*").alias("n_known"),
                F.sum(log10(col("count") / PSEUDO_COUNT + 1)).alias("base_gain"),
                F.sum(_log1p_exp(log_odds)).alias("log_probability"),
            )
        )

        def sum_partials(name: str) -> Column:
            return col("common")[name] + coalesce(name, lit(0))

        has_end_token = int(self.n_texts > 0)
        train_tokens = self.n_words + self.n_texts
        n_tokens = col("common.n_words") + 1
        # A token's log probability is that of an unseen token plus a gain based on its count.
        unseen_prob = PSEUDO_COUNT / (
            train_tokens + PSEUDO_COUNT * (self.n_distinct + has_end_token + 1)
        )
        end_gain = math.log10(self.n_texts / PSEUDO_COUNT + 1)
        return partial_scores.join(rare_scores, "number", "left").select(
            *df.drop("ids").columns,
            n_tokens.alias("n_tokens"),
            (sum_partials("n_known") + has_end_token).alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            (
                n_tokens * math.log10(unseen_prob)
                + sum_partials("base_gain")
                + end_gain
            ).alias("base_score"),
            (sum_partials("log_probability") / math.log(10)).alias("score"),
        )

    def _score_common_words(self, score_fn: BaseScoreFn, max_words: int) -> Column:
        count_bucket = floor(log2("count"))
        histogram = sorted(
            self.counts.groupBy(count_bucket).count().collect(), reverse=True
        )
        cumulative_sizes = np.cumsum([size for _, size in histogram])
        top_buckets = [
            bucket
            for (bucket, _), total in zip(histogram, cumulative_sizes)
            if total <= max_words
        ]
        common_words = self.counts.where(count_bucket.isin(top_buckets)).toArrow()
        hashes = common_words["word"].to_numpy()
        counts = common_words["count"].to_numpy()

        def make_kernel() -> Kernel:
            index = pd.Index(hashes)
            base_gains = np.append(np.log10(counts / PSEUDO_COUNT + 1), 0)
            log_counts = np.append(np.log(counts), -np.inf)

            def score_batch(encoded: pa.Array) -> pa.Array:
                words, log_probability, log_count_weights = score_fn(encoded)
                batch_hashes = words.hashes().view(np.int64)
                vocab_idx = index.get_indexer(batch_hashes)
                is_rare = vocab_idx < 0
                n_words = np.diff(words.offsets)
                n_rare = row_sums(is_rare, words.offsets)
                gains = np.logaddexp(0, log_counts[vocab_idx] + log_count_weights)
                rare_words = pack_struct(
                    word=batch_hashes[is_rare], log_worth=log_count_weights[is_rare]
                )
                return pack_struct(
                    n_words=n_words,
                    n_known=n_words - n_rare,
                    base_gain=row_sums(base_gains[vocab_idx], words.offsets),
                    log_probability=log_probability + row_sums(gains, words.offsets),
                    rare_words=pack_lists(rare_words, lengths_to_offsets(n_rare)),
                )

            return score_batch

        return kernel_udf(make_kernel, _PARTIAL_SCORES_SCHEMA)("ids")


def count_words(df: DataFrame, split: Callable[[pa.Array], Spans]) -> WordCounts:
    """Count the words ``split`` extracts from ``ids``. Empty input gives an empty vocabulary."""
    partial_counts = df.select("ids").mapInArrow(
        partial(_count_partition_words, split), "word long, count long"
    )
    counts = store(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    n_words, n_distinct = counts.agg(F.sum("count"), count("*")).first()
    return WordCounts(counts, df.count(), n_words or 0, n_distinct)


def _count_partition_words(
    split: Callable[[pa.Array], Spans], batches: Batches
) -> Batches:
    def count_hashes(hashes: list[np.ndarray]) -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate(hashes), return_counts=True)
        return pa.record_batch({"word": words.view(np.int64), "count": counts})

    buffer = []
    for batch in split_batches(batches, "ids"):
        buffer.append(split(batch["ids"]).hashes())
        if sum(map(len, buffer)) >= _WORDS_PER_FLUSH:
            yield count_hashes(buffer)
            buffer = []
    if buffer:
        yield count_hashes(buffer)


def _log1p_exp(value: Column) -> Column:
    """Compute ``log(1 + exp(value))`` without overflow."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))
