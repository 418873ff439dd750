import math
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from marketlens.llm.frames import resolve_tokenizer_path
from marketlens.llm.lattice import PieceVocabulary
from marketlens.llm.segmentation import decode_pieces, sample_segmentations
from marketlens.session import create_literal_df
from tests.llm.corpora import documents, edge_case_rows, with_clashing_columns
from tests.support import collect_records, rows

TEXT, DRAWS = "to a in", 30_000


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path("piece_bpe_32k.model"))
    )


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary(sharpness=0.1)


@pytest.fixture(scope="module")
def probabilities(library, vocabulary):
    """Return the probability of every segmentation of ``TEXT``, enumerated by brute force."""

    def enumerate_segmentations(text):
        if not text:
            yield ()
        for end in range(1, len(text) + 1):
            if piece_id := library.piece_to_id(text[:end]):
                yield from (
                    (piece_id, *suffix)
                    for suffix in enumerate_segmentations(text[end:])
                )

    weights = {
        ids: math.exp(vocabulary.log_probability[list(ids)].sum())
        for ids in enumerate_segmentations("▁" + TEXT.replace(" ", "▁"))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


@pytest.fixture(scope="module")
def draws(spark, vocabulary):
    docs_df = spark.range(DRAWS).selectExpr("id AS doc_id", f"'{TEXT}' AS text")
    return (
        sample_segmentations(docs_df, vocabulary, 3)
        .orderBy("doc_id", "rank")
        .toArrow()
        .to_pylist()
    )


def test_large_sample_returns_every_segmentation_once(spark, vocabulary, probabilities):
    samples = collect_records(
        sample_segmentations(documents(spark, [(1, TEXT)]), vocabulary, 100)
    )
    assert len(samples) == len(probabilities) == 32
    actual = {tuple(row["ids"]): math.exp(row["log_probability"]) for row in samples}
    assert actual == pytest.approx(probabilities)
    assert {row["log_inclusion"] for row in samples} == {0}


def test_frequencies_match_sampling_without_replacement(draws, probabilities):
    sequence_probs = {(): 1.0}
    for rank in (1, 2, 3):
        sequence_probs = {
            (*sequence, ids): prob * p / (1 - sum(map(probabilities.get, sequence)))
            for sequence, prob in sequence_probs.items()
            for ids, p in probabilities.items()
            if ids not in sequence
        }
        observed_counts = Counter(
            tuple(row["ids"]) for row in draws if row["rank"] == rank
        )
        for ids in probabilities:
            expected = DRAWS * sum(
                prob for sequence, prob in sequence_probs.items() if sequence[-1] == ids
            )
            assert abs(observed_counts[ids] - expected) < 4.5 * math.sqrt(expected) + 1


def test_inclusion_probabilities_give_unbiased_estimates(draws, probabilities):
    weights = (math.exp(row["log_probability"] - row["log_inclusion"]) for row in draws)
    estimate = (
        sum(weight * len(row["ids"]) for weight, row in zip(weights, draws)) / DRAWS
    )
    assert estimate == pytest.approx(
        sum(p * len(ids) for ids, p in probabilities.items()), 0.015
    )


def test_edge_case_texts_produce_distinct_samples_that_round_trip(
    spark, vocabulary, library
):
    input_rows = list(enumerate(text for _, text in edge_case_rows()))
    docs_df = with_clashing_columns(documents(spark, input_rows))
    samples_df = sample_segmentations(docs_df, vocabulary, 4)
    samples_by_doc = defaultdict(list)
    for row in collect_records(
        samples_df.withColumn("text", decode_pieces("ids", vocabulary))
    ):
        assert (
            row["decodes"] and row["log_probability"] <= 0 and row["log_inclusion"] <= 0
        )
        assert (
            row["text"]
            == library.decode(row["ids"])
            == (input_rows[row["doc_id"]][1] or "")
        )
        samples_by_doc[row["doc_id"]].append(tuple(row["ids"]))
    # In the whitespace-only text, only the two leading spaces can be segmented in more than one way.
    expected_counts = {None: 1, "": 1, " \t\n\r\x0b\x0c": 2}
    for doc_id, text in input_rows:
        assert (
            len(samples_by_doc[doc_id])
            == len(set(samples_by_doc[doc_id]))
            == expected_counts.get(text, 4)
        )


def test_samples_depend_on_seed_but_not_partitioning(spark, vocabulary):
    def collect_samples(df, seed=0):
        return rows(sample_segmentations(df, vocabulary, seed=seed))

    df = documents(spark, edge_case_rows())
    assert (
        collect_samples(df.coalesce(1))
        == collect_samples(df.repartition(8))
        != collect_samples(df, seed=1)
    )
    assert collect_samples(df.filter("false")) == []


def test_decode_pieces_handles_null_special_and_invalid_ids(spark, vocabulary, library):
    hello_ids = library.encode("hello")
    partial_utf8_id = library.piece_to_id("<0xC3>")
    sequences = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None, -1, 10**6],
        [*hello_ids, partial_utf8_id],
    ]
    sequences_df = create_literal_df(
        spark, enumerate(sequences), "n int, ids array<int>"
    )
    actual = [
        text
        for _, text in rows(sequences_df.select("n", decode_pieces("ids", vocabulary)))
    ]
    assert actual == [None, "", "hello", "hello" + " ⁇ " * 3, "hello\ufffd"]
