import math
import random

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm.quality import Ftrl, HashedNgrams, train_quality_model
from marketlens.session import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_rows,
    random_words,
    with_clashing_columns,
)
from tests.support import rows


def create_labels_df(spark, pairs):
    return create_literal_df(spark, pairs, "doc_id long, label int")


def test_ftrl_updates_match_reference_implementation():
    optimizer = Ftrl(rate=0.5, smoothing=1, l1=0.1, l2=0.2)
    rng = random.Random(8)
    examples = HashedNgrams(bits=8)(
        pa.array([" ".join(random_words(rng, 6)) for _ in range(40)])
    )
    labels = np.array([rng.randint(0, 1) for _ in range(40)])
    z, n = [0.0] * 256, [0.0] * 256

    def compute_weight(i):
        thresholded_z = z[i] - math.copysign(0.1, z[i]) if abs(z[i]) > 0.1 else 0
        return -thresholded_z / ((1 + math.sqrt(n[i])) / 0.5 + 0.2)

    for start, stop, label in zip(examples.offsets, examples.offsets[1:], labels):
        x = dict(zip(examples.buckets[start:stop], examples.values[start:stop]))
        error = 1 / (1 + math.exp(-sum(compute_weight(i) * x[i] for i in x))) - label
        for i, value in x.items():
            g = error * value
            z[i] += g - (
                math.sqrt(n[i] + g * g) - math.sqrt(n[i])
            ) / 0.5 * compute_weight(i)
            n[i] += g * g

    state = np.zeros((2, 256))
    optimizer.learn(state, examples, labels)
    assert state == pytest.approx(np.array([z, n]))
    assert 0 < np.count_nonzero(optimizer.weights(*state)) < np.count_nonzero(n)


def test_ngrams_do_not_cross_document_boundaries():
    vectorizer = HashedNgrams(order=3)
    batch_features = vectorizer(pa.array(EDGE_CASE_TEXTS))
    per_text_features = [
        vectorizer(pa.array([text], pa.string())) for text in EDGE_CASE_TEXTS
    ]
    assert batch_features.buckets.tolist() == [
        bucket for row in per_text_features for bucket in row.buckets
    ]
    assert batch_features.values.tolist() == [
        value for row in per_text_features for value in row.values
    ]


def test_detects_low_quality_held_out_documents(spark):
    rng = random.Random(9)
    corruptions = [
        " | ".join,
        lambda words: "!! ".join(words).upper(),
        lambda words: " ".join(sorted(words[:5] * 9)),
    ]
    labels = [n % 4 > 0 for n in range(6000)]
    texts = [
        (" ".join if is_clean else rng.choice(corruptions))(random_words(rng, 40))
        for is_clean in labels
    ]
    docs_df = documents(spark, enumerate(texts))
    model = train_quality_model(
        docs_df, create_labels_df(spark, enumerate(map(int, labels[:5500])))
    )
    scores = rows(
        docs_df.filter("doc_id >= 5500").select("doc_id", model.score("text"))
    )
    assert [score >= 0.5 for _, score in scores] == labels[5500:]


def test_training_and_scoring_handle_edge_case_rows(spark):
    docs_df = with_clashing_columns(documents(spark, edge_case_rows()))
    labels_df = create_labels_df(
        spark, [(0, 0), (1, 0), (3, 1), (3, 1), (4, None), (None, 1), (9, 1)]
    )
    scores = rows(
        docs_df.select("text", train_quality_model(docs_df, labels_df).score("text"))
    )
    assert len(scores) == len(edge_case_rows()) and all(
        0 < score < 1 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""] < 0.5 < dict(scores)["one"]


def test_empty_training_set_gives_neutral_score(spark):
    model = train_quality_model(documents(spark, []), create_labels_df(spark, []))
    assert rows(documents(spark, [(1, "a b")]).select(model.score("text"))) == [(0.5,)]
