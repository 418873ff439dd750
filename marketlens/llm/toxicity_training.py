"""Language-agnostic training of a toxicity model from labelled documents."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    length,
    lit,
    lower,
    regexp_extract_all,
)

from marketlens.llm.arrays import sigmoid, unpack_lists
from marketlens.llm.frames import Batches, sample_labelled_examples, store
from marketlens.llm.lexicon import MAX_TERM_LETTERS, STEM_WILDCARD, TermTrie
from marketlens.llm.toxicity import ContextConfig, Lexicon, ToxicityModel
from marketlens.operators.ranking import top_k
from marketlens.session import materialize

MIN_TOXIC_DOCUMENTS = 2
MIN_PRECISION = 0.7
CANDIDATES_PER_DOCUMENT = 3
MIN_RELATIVE_WEIGHT = 0.75
STEM_LETTERS = range(4, 10)
CANDIDATES_PER_TERM = 50
MAX_ALLOWLIST_WORDS = 200_000

# Prior strengths, in pseudo-examples, of the default fuzzy match weights and default coefficients.
_CONFIDENCE_PRIOR = 3.0
_COEFFICIENT_PRIOR = 0.5
_NEWTON_STEPS = 50
_SINGLETON_PREDICATE = "toxic + clean = 1"
# Words are selected for appearing in a toxic document, so subtract one to offset selection bias.
_WEIGHT_EXPR = "(toxic - 1) / (toxic + clean + 1) AS weight"


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    context: ContextConfig = ContextConfig(),
    max_terms: int = 1000,
    max_examples: int = 40_000,
) -> ToxicityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``).

    Selects terms and stems, then fits the fuzzy match weights and logistic regression coefficients.
    At most ``max_examples`` labelled documents are used; see ``sample_labelled_examples`` for
    sampling and the handling of nulls and duplicates. Other columns are ignored. Without toxic
    examples the lexicon is empty, and every text gets the same low score.
    """
    examples = sample_labelled_examples(docs, labels, max_examples)
    tokens = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    doc_words = examples.select(
        "doc_id", "label", explode(array_distinct(tokens)).alias("word")
    ).filter(length("word") <= MAX_TERM_LETTERS)
    doc_freqs = store(
        doc_words.groupBy("word").agg(
            F.sum("label").alias("toxic"), count_if(col("label") == 0).alias("clean")
        )
    )
    # Use words seen exactly once to estimate the toxic rate of unseen words (Good, 1953).
    singletons = doc_freqs.filter(_SINGLETON_PREDICATE)
    n_singletons, n_toxic = singletons.selectExpr(
        "count(*)", "count_if(toxic = 1)"
    ).first()
    base_rate = (n_toxic + 1) / (n_singletons + 2)
    terms = _select_terms(doc_words, doc_freqs, max_terms)
    terms |= _select_stems(singletons, base_rate, n_singletons, max_terms - len(terms))
    lexicon = _fit_fuzzy_match_weights(Lexicon.of(terms), doc_freqs, base_rate)
    return _calibrate(ToxicityModel(lexicon, context), examples)


def _select_terms(
    doc_words: DataFrame, doc_freqs: DataFrame, max_terms: int
) -> dict[str, float]:
    """Select each toxic document's top-weighted words, to exclude incidental co-occurrences."""
    candidates = (
        doc_freqs.filter(col("toxic") >= MIN_TOXIC_DOCUMENTS)
        .filter(f"toxic >= {MIN_PRECISION} * (toxic + clean)")
        .selectExpr("word", _WEIGHT_EXPR)
        .orderBy(desc("weight"), "word")
        .limit(CANDIDATES_PER_TERM * max_terms)
    )
    doc_candidates = doc_words.filter("label = 1").join(broadcast(candidates), "word")
    terms = (
        top_k(doc_candidates, CANDIDATES_PER_DOCUMENT, "weight DESC, word", ["doc_id"])
        .withColumn("strongest", expr("max(weight) OVER (PARTITION BY doc_id)"))
        .filter(f"weight >= {MIN_RELATIVE_WEIGHT} * strongest")
        .select("word", "weight")
        .distinct()
        .orderBy(desc("weight"), "word")
        .limit(max_terms)
    )
    return dict(terms.collect())


def _select_stems(
    singletons: DataFrame, base_rate: float, n_singletons: int, max_stems: int
) -> dict[str, float]:
    """Select prefixes whose singleton words have a toxic rate significantly above the base rate.

    This captures inflected insults. The likelihood ratio threshold keeps the expected number of
    false positive prefixes below one across all singletons.
    """

    def log_likelihood_ratio(count_col: str, expected_rate: float) -> Column:
        return expr(
            f"{count_col} * ln(greatest({count_col}, 1) / (toxic + clean) / {expected_rate})"
        )

    stems = (
        singletons.withColumn("letters", explode(lit(list(STEM_LETTERS))))
        .filter("letters < length(word)")
        .groupBy(expr(f"concat(left(word, letters), '{STEM_WILDCARD}') AS word"))
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(f"toxic > {max(base_rate, 0.5)} * (toxic + clean)")
        .filter(
            log_likelihood_ratio("toxic", base_rate)
            + log_likelihood_ratio("clean", 1 - base_rate)
            > math.log1p(n_singletons)
        )
        .selectExpr("word", _WEIGHT_EXPR)
    )
    return dict(stems.orderBy(desc("weight"), "word").limit(max_stems).collect())


def _fit_fuzzy_match_weights(
    lexicon: Lexicon, doc_freqs: DataFrame, base_rate: float
) -> Lexicon:
    """Fit fuzzy match weights and allowlist matching words that mostly occur in clean documents.

    Fuzzy match weights decrease for terms that resemble many non-toxic words, but not for
    distinctive terms.
    """
    trie = TermTrie(lexicon.terms)

    def match_terms(batches: Batches) -> Batches:
        for batch in batches:
            matches = trie.search(batch["word"])
            matched_batch = batch.take(matches.words).append_column(
                "term", pa.array(matches.terms)
            )
            yield matched_batch.append_column("edits", pa.array(matches.edits))

    matched_words = materialize(
        doc_freqs.mapInArrow(
            match_terms, f"{doc_freqs.schema.toDDL()}, term long, edits long"
        )
    )
    weights = lexicon.weights.copy()
    fuzzy_singletons = matched_words.filter(f"edits > 0 AND {_SINGLETON_PREDICATE}")
    match_counts = fuzzy_singletons.groupBy("term", "edits").agg(
        F.sum("toxic"), count("*")
    )
    for term, edits, n_toxic, n_matches in match_counts.collect():
        excess_toxic = max(0.0, (n_toxic - base_rate * n_matches) / (1 - base_rate))
        weighted_sum = (
            weights[term, 0] * excess_toxic + _CONFIDENCE_PRIOR * weights[term, edits]
        )
        weights[term, edits] = weighted_sum / (n_matches + _CONFIDENCE_PRIOR)

    clean_words = (
        matched_words.filter("clean > toxic").select("word", "clean").distinct()
    )
    allowlist = clean_words.orderBy(desc("clean"), "word").limit(MAX_ALLOWLIST_WORDS)
    return Lexicon(lexicon.terms, weights, allowlist.toArrow()["word"].to_pylist())


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the coefficients by damped Newton steps, L2-regularized towards their current values."""
    training_data = examples.select(
        "label", model.measures("text").alias("measures")
    ).toArrow()
    prior = np.array(model.coefficients)
    features = unpack_lists(training_data["measures"].combine_chunks())[0].reshape(
        -1, len(prior)
    )
    labels = training_data["label"].to_numpy()
    coefficients = prior.copy()
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features @ coefficients)
        gradient = features.T @ (predicted - labels) + _COEFFICIENT_PRIOR * (
            coefficients - prior
        )
        hessian = (features.T * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(
            hessian + _COEFFICIENT_PRIOR * np.eye(len(prior)), gradient
        )
        coefficients -= step / max(1.0, np.linalg.norm(step))
    return replace(model, coefficients=tuple(coefficients))
