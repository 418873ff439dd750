import random
import re

import pandas as pd
import pytest
from pyspark.sql.functions import col

from marketlens.llm.mixing import Marginal, Mixture, classify_topic, word_count
from marketlens.session import create_literal_df
from tests.llm.corpora import documents, edge_case_rows, with_clashing_columns, words_of
from tests.support import collect_records, rows

TARGET_PROPORTIONS = {
    "source": {"web": 0.5, "books": 0.3, "": 0.2},
    "lang": {"en": 0.6, "pt": 0.4},
    "topic": {"law": 0.45, "art": 0.55},
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a corpus with correlated source, language and topic columns, skewed to one source."""
    rng = random.Random(5)

    def make_row(doc_id):
        source = rng.choice(["web"] * 6 + ["books", "books", None, "spam"])
        lang = rng.choice(["en", "pt"] + ["en"] * 3 * (source == "web"))
        topic = rng.choice(["law", "art"] + ["law"] * (lang == "pt"))
        return doc_id, source, lang, topic, rng.randint(50, 150)

    schema = "doc_id long, source string, lang string, topic string, n int"
    return create_literal_df(spark, map(make_row, range(30_000)), schema).repartition(4)


def test_expected_and_sampled_marginals_match_all_targets(skewed, capsys):
    marginals = {
        name: Marginal(col(name), weights)
        for name, weights in TARGET_PROPORTIONS.items()
    }
    sampled_df = Mixture(marginals, col("n"), budget=0.25).draw(skewed)
    sampled_pdf = pd.DataFrame(
        collect_records(sampled_df.selectExpr("cell.*", "tokens", "rate", "copies"))
    )
    for weight_col, tolerance in (("rate", 1e-3), ("copies", 0.02)):
        token_fractions = (
            sampled_pdf.tokens
            * sampled_pdf[weight_col]
            / (0.25 * sampled_pdf.tokens.sum())
        )
        for name, weights in TARGET_PROPORTIONS.items():
            proportions = (
                token_fractions.groupby(sampled_pdf[name])
                .sum()
                .drop("spam", errors="ignore")
            )
            assert proportions.to_dict() == pytest.approx(weights, abs=tolerance)
    assert not sampled_pdf[sampled_pdf.source == "spam"].rate.any()
    sampled_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_rare_category_is_fully_sampled_or_upsampled_to_max_rate(skewed):
    marginals = {"source": Marginal(col("source"), exponent=0)}
    for max_rate, expected in ((1, {1}), (2.5, {2, 3})):
        sampled_df = Mixture(marginals, col("n"), budget=2, max_rate=max_rate).draw(
            skewed
        )
        assert {
            n for (n,) in rows(sampled_df.where("cell.source = 'spam'"), "copies")
        } == expected


def test_sample_depends_on_seed_but_not_partitioning(skewed):
    def sample_doc_ids(docs_df, seed):
        mixture = Mixture({"lang": Marginal(col("lang"))}, col("n"), seed=seed)
        return rows(mixture.sample(docs_df), "doc_id")

    assert (
        sample_doc_ids(skewed.repartition(7), 1)
        == sample_doc_ids(skewed, 1)
        != sample_doc_ids(skewed, 2)
    )


def test_warns_when_sampling_rates_do_not_converge(skewed):
    marginals = {
        name: Marginal(col(name), weights)
        for name, weights in TARGET_PROPORTIONS.items()
    }
    with pytest.warns(UserWarning, match="still moved"):
        Mixture(marginals, col("n"), max_sweeps=1).draw(skewed)


def test_full_budget_returns_edge_case_rows_unchanged(spark):
    docs_df = with_clashing_columns(documents(spark, edge_case_rows()))
    mixture = Mixture(
        {"topic": Marginal(classify_topic("text"))}, word_count("text"), budget=1
    )
    assert rows(mixture.sample(docs_df)) == rows(docs_df)
    assert mixture.sample(docs_df.where("false")).isEmpty()


def test_word_count_and_topic_classification_use_full_text(spark):
    input_rows = [
        *edge_case_rows(),
        (20, "word " * 50_000 + "All Rights Reserved"),
        (21, "mail a@b"),
    ]
    actual_df = documents(spark, input_rows).select(
        "text", word_count("text"), classify_topic("text")
    )
    expected_topics = {input_rows[-2][1]: "legal", input_rows[-1][1]: "contact"}
    for text, n_words, topic in rows(actual_df):
        assert (n_words, topic) == (
            len(words_of(text)),
            expected_topics.get(text, "general"),
        )
