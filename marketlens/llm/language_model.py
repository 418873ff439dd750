"""Train a causal self-attention model on a corpus's subwords and use it to score texts.

Each text is split into words, with A-Z lowercased, encoded as subwords and terminated by an
end-of-sequence (EOS) token. The softmax is class-factored (Goodman, 2001): attention predicts the
next subword's class, and corpus counts give its probability within that class. A small layer cannot
memorize a vocabulary, so its probability for a word's suffix is interpolated with the corpus
frequency of that suffix given the first subword. All components are normalized and unknown words
fall back to their subwords, so scores are true log probabilities.

Training runs for one epoch, split into a few phases. In each phase, tasks start from the same
weights and run Adam on their own documents, and the results are averaged, weighted by token count
(McMahan et al., 2017). Texts are tokenized once and never shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, when

from marketlens.llm.arrays import pack_bytes, row_sums, unpack_bytes
from marketlens.llm.attention import Adam, AttentionLayer, ModelShape, Windows
from marketlens.llm.frames import (
    Batches,
    Kernel,
    kernel_udf,
    pack_passthrough_columns,
    split_batches,
    store,
    sum_partition_vectors,
    text_or_empty,
    unpack_with_results,
)
from marketlens.llm.subword_classes import ContextTable
from marketlens.llm.subwords import WordEncoder
from marketlens.llm.unigram import (
    MAX_COMMON_WORDS,
    BaseScoredTexts,
    WordCounts,
    count_words,
)
from marketlens.llm.words import CACHE_BATCH_BYTES, Spans

# Interpolation weight of corpus word counts, versus attention, after a word's first subword.
RECALL_SHARE = 0.6

_PSEUDO_COUNT = 0.01
_WINDOWS_PER_BATCH = 192
# Model averaging only outperforms a single task once each task has this many training tokens.
_TOKENS_PER_LEARNER = 2**19
_NOT_TRAINED_ON = -1


@dataclass(frozen=True)
class Training:
    """Per-phase learning rates and the seed for weight initialization and all shuffling."""

    rates: Sequence[float] = (0.03, 0.015, 0.008, 0.003)
    seed: int = 0


@dataclass(frozen=True)
class SubwordVocabulary:
    """Unpacks the output of ``encode_subwords``. The last entry of ``opens_word`` is for EOS."""

    id_type: np.dtype
    opens_word: np.ndarray

    def ids(self, encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the subword ids of the texts as a ragged array of values and offsets."""
        data, offsets = unpack_bytes(encoded)
        return data.view(self.id_type), offsets // self.id_type.itemsize

    def words(self, encoded: pa.Array) -> Spans:
        """Return the byte span of each word's subword ids."""
        data, offsets = unpack_bytes(encoded)
        is_word_start = self.opens_word.take(data.view(self.id_type))
        starts = np.flatnonzero(is_word_start) * self.id_type.itemsize
        lengths = np.diff(starts, append=len(data))
        return Spans(data, starts, lengths, np.searchsorted(starts, offsets))


@dataclass(frozen=True)
class SubwordModel:
    """An attention layer plus each subword's count, embedding, class and in-class log probability."""

    layer: AttentionLayer
    alphabet: SubwordVocabulary
    counts: np.ndarray
    embedding_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray

    def predict(self, encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return log probabilities for each token, including EOS, and a word boundary before it."""
        windows = self._windows(encoded)
        word_start_mask = np.zeros(self.layer.shape.classes, bool)
        word_start_mask[self.class_of] = self.alphabet.opens_word
        class_logp, word_end_logp = np.empty((2, *windows.targets.shape), np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            prediction = self.layer.predict(
                self.embedding_of.take(windows.inputs[batch])
            )
            class_logp[batch] = prediction.log_of(
                self.class_of.take(windows.targets[batch])
            )
            word_end_logp[batch] = prediction.log_of_any(word_start_mask)
        mask = windows.is_scored
        return (
            class_logp[mask] + self.log_share.take(windows.targets[mask]),
            word_end_logp[mask],
        )

    def spell(self, encoded: pa.Array) -> BaseScoredTexts:
        """Compute a batch's base scores, excluding the contribution of word counts."""
        (ids, offsets), words = self.alphabet.ids(encoded), self.alphabet.words(encoded)
        token_logp, word_end_logp = self.predict(encoded)
        tokens = np.insert(ids, offsets[1:], len(self.class_of) - 1)
        bounds = np.append(
            np.flatnonzero(self.alphabet.opens_word.take(tokens)), len(tokens)
        )
        is_word = tokens[bounds[:-1]] != len(self.class_of) - 1
        starts = bounds[:-1][is_word]
        stops = bounds[1:][is_word]
        suffix_logp = (
            row_sums(token_logp, bounds)[is_word]
            - token_logp[starts]
            + word_end_logp[stops]
        )

        # Add a pseudocount for attention so it gets all the weight after an unseen first subword.
        attention_counts = (1 - RECALL_SHARE) * self.counts + 1
        log_attention_weight = np.log(attention_counts / (self.counts + 1)).take(
            tokens[starts]
        )
        log_count_weight = (
            np.log(RECALL_SHARE / attention_counts).take(tokens[starts]) - suffix_logp
        )
        # A text never starts mid-word, so condition its first token on a word boundary.
        text_bounds = offsets + np.arange(len(offsets))
        text_logp = row_sums(token_logp, text_bounds) - word_end_logp[text_bounds[:-1]]
        return BaseScoredTexts(
            words,
            text_logp + row_sums(log_attention_weight, words.offsets),
            log_count_weight.astype(np.float32),
        )

    def learn(self, batches: Batches, rate: float, seed: int) -> np.ndarray:
        """Train for one pass over ``ids``.

        Return the parameters multiplied by the token count, followed by the token count itself.
        """
        layer = AttentionLayer(self.layer.shape, self.layer.parameters.copy())
        optimizer = Adam(layer.parameters, rate)
        rng = np.random.default_rng(seed)
        n_tokens = 0
        for batch in split_batches(batches, "ids", CACHE_BATCH_BYTES):
            windows = self._windows(batch["ids"])
            n_steps = math.ceil(len(windows) / _WINDOWS_PER_BATCH)
            for minibatch in np.array_split(rng.permutation(len(windows)), n_steps):
                inputs = self.embedding_of.take(windows.inputs[minibatch])
                classes = self.class_of.take(windows.targets[minibatch])
                optimizer.step(
                    layer.gradient(inputs, classes, windows.is_scored[minibatch])
                )
            n_tokens += windows.is_scored.sum()
        return np.append(layer.parameters.astype(np.float64), 1) * n_tokens

    def _windows(self, encoded: pa.Array) -> Windows:
        return Windows(
            *self.alphabet.ids(encoded), len(self.class_of) - 1, self.layer.shape
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fixed-size subword model sent to tasks and a word count table that grows with the corpus."""

    subwords: SubwordModel
    words: WordCounts


def encode_subwords(text: Column | str, encoder: WordEncoder) -> Column:
    """Encode the full text as subword ids packed into one binary value. Null yields no ids."""

    def make_kernel() -> Kernel:
        encode = encoder.start()
        return lambda texts: pack_bytes(*encode(texts))

    return kernel_udf(make_kernel, "binary", CACHE_BATCH_BYTES)(text_or_empty(text))


class SubwordCorpus:
    """Stores each row's ``text`` as subword ids. Models train on rows where ``is_training`` is true.

    Null or empty text is treated as a single EOS token. Long texts are not truncated, and rows are
    not deduplicated. All other columns are passed through, regardless of their names.
    """

    def __init__(
        self,
        docs: DataFrame,
        is_training: Column,
        encoder: WordEncoder,
        training: Training = Training(),
    ) -> None:
        is_word_start = [subword.startswith(b" ") for subword in encoder.spellings]
        self._alphabet = SubwordVocabulary(
            encoder.id_type, np.array([*is_word_start, True])
        )
        self._training = training
        phase = pmod(F.hash(lit(training.seed), "text"), lit(len(training.rates)))
        self._rows = store(
            docs.select(
                pack_passthrough_columns(),
                encode_subwords("text", encoder).alias("ids"),
                when(is_training, phase).otherwise(_NOT_TRAINED_ON).alias("phase"),
            ),
            "phase",
        )

    def train(self, shape: ModelShape = ModelShape()) -> LanguageModel:
        """Train a model on all training rows. With none, it is roughly uniform over subwords.

        The weights depend slightly on how the rows are partitioned.
        """
        train_df = self._rows.filter(col("phase") != _NOT_TRAINED_ON).select("ids")
        model = _init_model(train_df, self._alphabet, shape, self._training.seed)
        n_tasks = (
            1
            + int(model.counts.sum())
            // len(self._training.rates)
            // _TOKENS_PER_LEARNER
        )
        for phase, rate in enumerate(self._training.rates):
            phase_df = (
                self._rows.filter(col("phase") == phase).select("ids").coalesce(n_tasks)
            )
            train_fn = partial(model.learn, rate=rate, seed=self._training.seed + phase)
            sums = sum_partition_vectors(
                phase_df, train_fn, len(model.layer.parameters) + 1, "float64"
            )
            if n_tokens := sums[-1]:
                mean_parameters = (sums[:-1] / n_tokens).astype(np.float32)
                model = replace(model, layer=AttentionLayer(shape, mean_parameters))
        return LanguageModel(model, count_words(train_df, self._alphabet.words))

    def scores(
        self, model: LanguageModel, max_common_words: int = MAX_COMMON_WORDS
    ) -> DataFrame:
        """Return each row without its text, plus ``WordCounts.scores`` results and ``n_subwords``.

        All results include the EOS token and replace existing columns with the same name. Tasks
        receive the counts of at most ``max_common_words`` words; this limit only affects speed.
        """
        n_subwords = length("ids") / self._alphabet.id_type.itemsize + 1
        df = self._rows.select(
            "row", "ids", n_subwords.cast("long").alias("n_subwords")
        )
        scored_df = model.words.scores(df, model.subwords.spell, max_common_words)
        result_columns = [*scored_df.drop(*df.columns).columns, "n_subwords"]
        return unpack_with_results(
            scored_df, **{name: col(name) for name in result_columns}
        )


def _init_model(
    df: DataFrame, vocab: SubwordVocabulary, shape: ModelShape, seed: int
) -> SubwordModel:
    """Initialize a model with dedicated embeddings for frequent subwords.

    All other subwords share the embedding of their class.
    """
    counts = _count_subwords(df, vocab)
    class_ids = _cluster_subwords(df, vocab, counts, shape.classes)
    subword_probs = (counts + _PSEUDO_COUNT) / (counts + _PSEUDO_COUNT).sum()
    class_probs = np.bincount(class_ids, subword_probs, shape.classes)

    embedding_ids = class_ids.copy()
    frequent_ids = np.argsort(-counts, kind="stable")[
        : shape.embeddings - shape.classes
    ]
    embedding_ids[frequent_ids] = shape.classes + np.arange(len(frequent_ids))
    layer = AttentionLayer.untrained(shape, class_probs, seed)
    in_class_logp = np.log(subword_probs / class_probs[class_ids])
    return SubwordModel(layer, vocab, counts, embedding_ids, class_ids, in_class_logp)


def _count_subwords(df: DataFrame, vocab: SubwordVocabulary) -> np.ndarray:
    vocab_size = len(vocab.opens_word)

    def count_tokens(batches: Batches) -> np.ndarray:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "ids"):
            counts += np.bincount(vocab.ids(batch["ids"])[0], minlength=vocab_size)
            counts[-1] += len(batch)
        return counts

    return sum_partition_vectors(df, count_tokens, vocab_size, "int64")


def _cluster_subwords(
    df: DataFrame, vocab: SubwordVocabulary, counts: np.ndarray, n_classes: int
) -> np.ndarray:
    table = ContextTable(counts, vocab.opens_word)
    size = math.prod(table.shape)

    def count_contexts(batches: Batches) -> np.ndarray:
        context_counts = np.zeros(size, np.int64)
        for batch in split_batches(batches, "ids"):
            table.add(context_counts, *vocab.ids(batch["ids"]))
        return context_counts

    return table.classes(
        sum_partition_vectors(df, count_contexts, size, "float32"), n_classes
    )
