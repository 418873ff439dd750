"""Tests for toxicity scoring. All insults and misspellings are synthetic test data."""

import random
from functools import cache

import pyarrow as pa
import pytest

from marketlens.llm.lexicon import TermTrie, allowed_edits
from marketlens.llm.toxicity import Lexicon, ToxicityModel
from marketlens.llm.toxicity_training import train_toxicity_model
from marketlens.session import create_literal_df
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_words,
    with_clashing_columns,
)
from tests.support import rows

TERMS = ("idiot", "stupid", "worthless", "loser")
MODEL = ToxicityModel(
    Lexicon.of(dict.fromkeys(TERMS, 0.9), innocent=["closer", "idiom"])
)


@cache
def distance(a, b):
    if not a or not b:
        return len(a + b)
    costs = [distance(a[1:], b) + 1, distance(a, b[1:]) + 1]
    costs.append(distance(a[1:], b[1:]) + (a[0] != b[0]))
    if len(a) > 1 and a[:2] == b[1::-1]:
        costs.append(distance(a[2:], b[2:]) + 1)
    return min(costs)


def scores(spark, texts, model=MODEL):
    docs_df = (
        documents(spark, enumerate(texts)).coalesce(1).sortWithinPartitions("doc_id")
    )
    return [score for _, score in rows(docs_df.select("doc_id", model.score("text")))]


def create_labels_df(spark, label_rows):
    return create_literal_df(spark, label_rows, "doc_id long, label int")


def test_trie_search_matches_brute_force_edit_distance():
    rng = random.Random(10)

    def random_strings(count):
        return sorted(
            {"".join(rng.choices("abé", k=rng.randint(1, 11))) for _ in range(count)}
        )

    terms = [*random_strings(60), "ab" * 30]
    words = [*random_strings(500), "", "ab" * 31, "ab" * 40]
    expected = {
        (word_idx, term_idx, distance(word, term))
        for word_idx, word in enumerate(words)
        for term_idx, term in enumerate(terms)
        if distance(word, term) <= allowed_edits(term)
    }
    assert {edits for _, _, edits in expected} == {0, 1, 2}
    assert sorted(zip(*TermTrie(terms).search(pa.array(words)))) == sorted(expected)


def test_detects_misspelled_and_obfuscated_terms(spark):
    spellings = [
        "IDIOT",
        "idiiot",
        "idoit",
        "1d10t",
        "st*pid",
        "id!ot",
        "wortles",
        "tupid",
    ]
    assert min(scores(spark, [f"What an {word}." for word in spellings])) > 0.3


def test_wildcard_term_matches_by_prefix():
    words = ["idio", "idiot", "idiotic" * 20, "1diotie", "idoitic", "anidiot"]
    matches = TermTrie(["idiot*"]).search(pa.array(words))
    assert sorted(matches.words) == [1, 2, 3]


def test_benign_text_gets_baseline_score(spark):
    benign_texts = [
        "Come closer.",
        "A fine idiom",
        "the studio is worthwhile",
        "10537",
        None,
        "",
    ]
    assert scores(spark, benign_texts) == pytest.approx(
        [0.018] * len(benign_texts), abs=1e-3
    )


def test_context_distinguishes_abuse_from_quotation(spark):
    targeted, plain, reported, quoted, cited, scare_quoted, between_quotes = scores(
        spark,
        [
            "You are an idiot",
            "Such an idiot",
            "The clerk said idiot",
            "The sign read «what an idiot» in red",
            'The word "idiot" is rude',
            'You are an "idiot"',
            '"Fine," he\'s an idiot, it\'s "over"',
        ],
    )
    assert targeted > plain > reported > quoted > cited
    assert plain > 0.3 > quoted
    assert (scare_quoted, between_quotes) == pytest.approx((targeted, plain))


def test_context_does_not_leak_across_documents(spark):
    _, middle_score, _ = scores(spark, ['You said "', "idiot", '" you'])
    assert [middle_score] == pytest.approx(scores(spark, ["idiot"]))


def test_detects_abuse_at_end_of_long_text(spark):
    [score] = scores(spark, ["fine prose " * 200_000 + "stupid worthless idiot"])
    assert score > 0.3


def test_trained_lexicon_generalizes_to_unseen_misspellings(spark):
    rng = random.Random(11)

    def make_text(extra_words):
        words = random_words(rng, 60) + extra_words
        return " ".join(rng.sample(words, len(words)))

    labels = [int(n % 5 == 0) for n in range(500)]
    texts = [
        make_text(rng.sample(TERMS, 2) if label else ["closer"]) for label in labels
    ]
    docs_df = with_clashing_columns(documents(spark, enumerate(texts)))
    model = train_toxicity_model(docs_df, create_labels_df(spark, enumerate(labels)))
    assert sorted(model.lexicon.terms) == sorted(TERMS)
    assert model.lexicon.innocent == ["closer"]
    misspelled, benign = scores(
        spark, [make_text(["stuppid", "w0rthles"]), make_text(["closer"] * 9)], model
    )
    assert misspelled > 0.5 > 0.05 > benign


def test_training_and_scoring_handle_edge_case_rows(spark):
    docs_df = with_clashing_columns(documents(spark, edge_case_rows()))
    labels_df = create_labels_df(
        spark, [(0, 1), (1, 0), (3, 1), (3, 1), (4, None), (None, 1), (8, 1)]
    )
    actual = rows(
        docs_df.select(train_toxicity_model(docs_df, labels_df).score("text"))
    )
    assert len(actual) == len(edge_case_rows()) and all(
        0 < score < 1 for (score,) in actual
    )


def test_empty_training_set_yields_non_toxic_scores(spark):
    model = train_toxicity_model(documents(spark, []), create_labels_df(spark, []))
    assert max(scores(spark, ["idiot", None], model)) < 0.05
    assert scores(spark, [], model) == []
