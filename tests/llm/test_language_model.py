import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from marketlens.llm.arrays import pack_bytes, row_sums
from marketlens.llm.attention import AttentionLayer, ModelShape, Windows
from marketlens.llm.language_model import (
    RECALL_SHARE,
    SubwordVocabulary,
    SubwordCorpus,
    SubwordModel,
)
from marketlens.llm.subword_classes import ContextTable
from marketlens.llm.subwords import WordEncoder
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_words,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_records, collect_records, rows

TINY_SHAPE = ModelShape(embeddings=9, width=4, classes=5, window=6, stride=4)


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder()


@pytest.fixture
def layer():
    n_parameters = len(
        AttentionLayer.untrained(TINY_SHAPE, np.full(5, 0.2), seed=1).parameters
    )
    return AttentionLayer(
        TINY_SHAPE, np.random.default_rng(2).normal(0, 0.7, n_parameters)
    )


@pytest.fixture(scope="module")
def echoes(spark, encoder):
    """Return a corpus in which each sampled word repeats three words later, and its trained model.

    Only attention can capture this dependency. Document 0 is a control without the repetition.
    """
    rng = random.Random(1)

    def make_text(repeat):
        words = rng.choices(["cat", "dog", "man", "sun", "war"], k=400)
        return " ".join(
            f"{a} of the {a if repeat else b}" for a, b in zip(words[::2], words[1::2])
        )

    docs_df = documents(spark, [(n, make_text(repeat=n > 0)) for n in range(900)])
    corpus = SubwordCorpus(docs_df, col("doc_id") > 1, encoder)
    return corpus, corpus.train()


@pytest.fixture(scope="module")
def halves(spark, encoder):
    """Return the input rows, their full corpus, and a model trained on every second row."""
    rng = random.Random(4)
    input_rows = edge_case_rows() + [
        (n, " ".join(random_words(rng, 60))) for n in range(20, 40)
    ]
    full_corpus, train_corpus = (
        SubwordCorpus(
            with_clashing_columns(documents(spark, corpus_rows)), lit(True), encoder
        )
        for corpus_rows in (input_rows, input_rows[::2])
    )
    return input_rows, full_corpus, train_corpus.train()


def test_gradient_matches_finite_differences(layer):
    rng = np.random.default_rng(3)
    inputs = rng.integers(9, size=(3, 6))
    classes = rng.integers(5, size=(3, 4))
    loss_mask = rng.random((3, 4)) < 0.8

    def loss(delta):
        perturbed_layer = AttentionLayer(TINY_SHAPE, layer.parameters + delta)
        return -perturbed_layer.predict(inputs).log_of(classes)[loss_mask].sum()

    expected = [
        (loss(step) - loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(layer.parameters))
    ]
    assert layer.gradient(inputs, classes, loss_mask) == pytest.approx(
        expected, abs=1e-5
    )


def test_attention_is_causal(layer):
    inputs = np.array([[1, 2, 3, 4, 5, 6], [1, 2, 3, 4, 7, 6], [8, 2, 3, 4, 5, 6]])
    baseline, later_changed, first_changed = layer.predict(inputs).log_of(
        np.zeros((3, 4), int)
    )
    assert np.isclose(baseline, later_changed).tolist() == [True, True, False, False]
    assert not np.isclose(baseline, first_changed).any()


def test_overlapping_windows_score_each_token_and_eos_once():
    sequences = [list(range(1, length + 1)) for length in (0, 1, 3, 4, 5, 8, 23)]
    offsets = np.cumsum([0, *map(len, sequences)])
    windows = Windows(np.concatenate(sequences).astype(int), offsets, 99, TINY_SHAPE)
    for sequence, start, stop in zip(sequences, windows.offsets, windows.offsets[1:]):
        is_scored = windows.is_scored[start:stop]
        assert windows.targets[start:stop][is_scored].tolist() == [*sequence, 99]
        assert windows.inputs[start:stop, -TINY_SHAPE.stride :][is_scored].tolist() == [
            99,
            *sequence,
        ]


def test_next_subword_probabilities_sum_to_one(echoes):
    model = echoes[1].subwords
    shape = model.layer.shape
    classes = np.arange(shape.classes).repeat(shape.stride).reshape(shape.classes, -1)
    class_log_probs = model.layer.predict(
        np.full((shape.classes, shape.window), 70)
    ).log_of(classes)
    assert np.exp(
        class_log_probs[model.class_of, 3] + model.log_share
    ).sum() == pytest.approx(1, 1e-4)


def test_text_probabilities_sum_to_one():
    # Subword 0 starts a word, 1 continues it, and 2 is the EOS token, given a high probability.
    word_counts = Counter({b"\0": 1, b"\0\1": 3})
    model = SubwordModel(
        AttentionLayer.untrained(TINY_SHAPE, np.array([0.1, 0.1, 0.8, 0, 0]), seed=1),
        SubwordVocabulary(np.dtype(np.uint8), np.array([True, False, True])),
        counts=np.array([4, 3, 1]),
        embedding_of=np.arange(3),
        class_of=np.arange(3),
        log_share=np.zeros(3),
    )
    texts = [
        b"",
        *(
            bytes([0, *suffix])
            for n in range(13)
            for suffix in product([0, 1], repeat=n)
        ),
    ]
    words, log_probs, log_count_weights = model.spell(pa.array(texts))
    counts = np.array([word_counts[word] for word in words.values().to_pylist()])
    log_adjustments = row_sums(
        np.log1p(counts * np.exp(log_count_weights)), words.offsets
    )
    assert np.exp(log_probs + log_adjustments).sum() == pytest.approx(1, abs=1e-5)


def test_attention_learns_non_adjacent_dependencies(echoes):
    corpus, model = echoes
    scores = dict(rows(corpus.scores(model), "doc_id", "score"))
    best_without_attention = -400 * math.log10(5)
    assert scores[1] > 0.7 * best_without_attention
    assert scores[0] < best_without_attention


def test_subwords_decode_to_lowercase_words(encoder):
    texts = [text for _, text in edge_case_rows()]
    ids, offsets = encoder.start()(pa.array(texts))
    for text, subword_ids in zip(texts, np.split(ids, offsets[1:-1])):
        decoded = b"".join(encoder.spellings[subword_id] for subword_id in subword_ids)
        assert decoded == b"".join(b" " + word for word in words_of(text))


@pytest.mark.parametrize("is_training", [True, False])
def test_scores_all_edge_case_rows(spark, encoder, is_training):
    docs_df = with_clashing_columns(documents(spark, edge_case_rows()))
    corpus = SubwordCorpus(docs_df, lit(is_training), encoder)
    actual = collect_records(corpus.scores(corpus.train()))
    assert len(actual) == len(edge_case_rows())
    assert all(-math.inf < row["score"] < 0 and row["ids"] == "ids" for row in actual)
    blank_text_scores = [row["score"] for row in actual if row["n_subwords"] == 1]
    assert blank_text_scores == pytest.approx([blank_text_scores[0]] * 3)


@pytest.mark.parametrize("max_common_words", [0, 40, 10**6])
def test_unigram_scores_match_reference_implementation(halves, max_common_words):
    input_rows, corpus, model = halves
    counts = Counter(
        token for _, text in input_rows[::2] for token in [*words_of(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": counts.total(),
            "base_score": math.fsum(
                math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
            ),
        }
        for doc_id, tokens in (
            (doc_id, [*words_of(text), None]) for doc_id, text in input_rows
        )
    ]
    scores_df = corpus.scores(model, max_common_words)
    assert_same_records(collect_records(scores_df.select(*expected[0])), expected)


@pytest.mark.parametrize("max_common_words", [0, 10**6])
def test_scores_interpolate_attention_and_counts_per_word(
    halves, encoder, max_common_words
):
    input_rows, corpus, model = halves
    encode = encoder.start()
    words = sorted({word for _, text in input_rows for word in words_of(text)})
    ids, offsets = encode(pa.array(words))
    ids_by_word = dict(zip(words, np.split(ids, offsets[1:-1])))
    train_words = [word for _, text in input_rows[::2] for word in words_of(text)]
    word_counts = Counter(train_words)
    prefix_counts = Counter(ids_by_word[word][0] for word in train_words)

    def compute_reference_score(text):
        encoded = pack_bytes(*encode(pa.array([text or ""])))
        (token_log_probs, word_end_log_probs), total, start = (
            model.subwords.predict(encoded),
            0.0,
            0,
        )
        for word in words_of(text):
            stop = start + len(ids_by_word[word])
            prefix_count = prefix_counts[ids_by_word[word][0]]
            weight = RECALL_SHARE * prefix_count / (prefix_count + 1)
            suffix_log_prob = (
                token_log_probs[start + 1 : stop].sum()
                + word_end_log_probs[stop]
                + math.log(1 - weight)
            )
            if word_counts[word]:
                suffix_log_prob = np.logaddexp(
                    suffix_log_prob, math.log(weight * word_counts[word] / prefix_count)
                )
            total = (
                total
                + token_log_probs[start]
                - word_end_log_probs[start]
                + suffix_log_prob
            )
            start = stop
        return (total + token_log_probs[start] - word_end_log_probs[start]) / math.log(
            10
        )

    actual = sorted(
        row["score"] for row in collect_records(corpus.scores(model, max_common_words))
    )
    assert actual == pytest.approx(
        sorted(compute_reference_score(text) for _, text in input_rows), rel=1e-4
    )


def test_subwords_are_clustered_by_context_and_word_position():
    # Subwords 0 and 1 start words. 2 and 3 only follow 0, 4 and 5 only follow 1, and 6 never occurs.
    ids = np.tile([0, 2, 0, 3, 1, 4, 1, 5], 50)
    is_word_start = np.array([True, True, False, False, False, False, False, True])
    table = ContextTable(
        np.append(np.bincount(ids, minlength=7), len(ids) // 2), is_word_start
    )
    context_counts = np.zeros(math.prod(table.shape), np.int64)
    table.add(context_counts, ids, np.arange(0, len(ids) + 1, 2))
    class_ids = table.classes(context_counts, n_classes=6)
    clusters = sorted(
        np.flatnonzero(class_ids == class_id).tolist() for class_id in set(class_ids)
    )
    assert clusters == [[0, 1], [2, 3], [4, 5], [6], [7]]


def test_training_and_scoring_handle_empty_corpus(spark, encoder):
    empty_corpus = SubwordCorpus(documents(spark, []), lit(True), encoder)
    model = empty_corpus.train()
    assert empty_corpus.scores(model).isEmpty()
    scores_df = SubwordCorpus(documents(spark, [(1, "a")]), lit(False), encoder).scores(
        model
    )
    assert rows(scores_df.drop("score", "n_subwords")) == [(1, 2, 0, 0, 0.0)]
