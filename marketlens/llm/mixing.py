"""Resample a corpus to target token proportions using iterative proportional fitting (raking).

Documents are aggregated into cells, one per combination of marginal values such as source,
language and topic. Cell sampling rates are scaled to each marginal in turn until all targets are
met (Deming and Stephan, 1940), and each document is sampled at its cell's rate.

Only DataFrame functions are used. Token counts are partially aggregated before any shuffle and the
rates are joined back to the documents, so skew towards one source adds no extra cost.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    create_map,
    element_at,
    explode,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    regexp_count,
    struct,
    to_json,
    try_divide,
    when,
)

from marketlens.llm.frames import (
    broadcast_if_small,
    hash_fraction,
    store,
    text_or_empty,
)

# Key phrases used to classify documents by topic.
TOPIC_PHRASES = {
    "legal": ("copyright", "licence", "license", "rights reserved"),
    "technical": ("http://", "https://", "password", "token"),
    "contact": ("@", "phone"),
}
GENERAL_TOPIC = "general"

# Cap the scaling factor, which grows on every iteration when a value cannot reach its target.
_MAX_FACTOR = 1e100


@dataclass(frozen=True)
class Marginal:
    """A grouping column and the target share of sampled tokens for each of its values.

    Shares are proportional to ``weights``, and unlisted values get zero. Without weights, shares
    are proportional to each value's token count raised to ``exponent``: 1 preserves the original
    distribution and 0 makes it uniform. Values are compared as strings, with null treated as empty.
    """

    value: Column
    weights: Mapping[str, float] | None = None
    exponent: float = 1.0

    def weight(self, value: Column, token_count: Column) -> Column:
        """Return the unnormalised weight of a value with the given token count."""
        if self.weights is None:
            return when(token_count > 0, F.pow(token_count, self.exponent)).otherwise(
                0.0
            )
        if min(self.weights.values(), default=-1) < 0:
            raise ValueError("weights must list at least one value, and none below 0")
        map_args = [
            lit(item) for name, x in self.weights.items() for item in (name, float(x))
        ]
        return coalesce(when(token_count > 0, create_map(*map_args)[value]), lit(0.0))


@dataclass(frozen=True)
class Mixture:
    """A data mixture that samples ``budget`` times the corpus's ``tokens`` to match ``margins``.

    Sampling rates are capped at ``max_rate``. A value with too few tokens to meet its target is
    therefore included in full, and the other shares may deviate to compensate.

    The random draw depends only on ``seed`` and ``key``, so it is deterministic across retries and
    identical for rows with the same key. Null and negative token counts are treated as 0; those
    documents are still sampled at their cell's rate. Empty input produces empty output, and input
    columns may have any names.
    """

    margins: Mapping[str, Marginal]
    tokens: Column
    budget: float = 0.5
    max_rate: float = 1.0
    key: str = "doc_id"
    seed: int = 0
    tolerance: float = 1e-3
    max_sweeps: int = 50

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs`` unchanged, with one row per sampled copy."""
        exploded = explode(array_repeat("document", "copies"))
        return self.draw(docs).select(exploded.alias("document")).select("document.*")

    def draw(self, docs: DataFrame) -> DataFrame:
        """Return each row as ``document`` with ``cell``, ``tokens``, ``rate`` and ``copies``."""
        cell_cols = (
            text_or_empty(marginal.value).alias(name)
            for name, marginal in self.margins.items()
        )
        keyed_docs = docs.select(
            struct("*").alias("document"),
            struct(*cell_cols).alias("cell"),
            greatest(self.tokens.cast("long"), lit(0)).alias("tokens"),
            hash_fraction(lit(self.seed), self.key).alias("luck"),
        )
        cells = self.rake(
            keyed_docs.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
        )
        row_bytes = octet_length(to_json(struct("cell", "rate")))
        rates = broadcast_if_small(cells.select("cell", "rate"), row_bytes)
        return keyed_docs.join(rates, "cell", "left").selectExpr(
            "document", "cell", "tokens", "rate", "int(floor(rate + luck)) AS copies"
        )

    def rake(self, cells: DataFrame) -> DataFrame:
        """Fit a sampling ``rate`` per ``cell`` so the sampled ``tokens`` meet the marginal targets.

        Stops once an iteration changes the allocation by at most ``tolerance`` times the token
        budget. Warns if the rates have not converged after ``max_sweeps`` iterations.
        """
        cells = store(cells)
        token_budget = self.budget * _collect_sum(cells, col("tokens"))
        fitted = cells.select(
            "cell",
            "tokens",
            lit(float(self.budget)).alias("factor"),
            array().alias("targets"),
        )
        for name, marginal in self.margins.items():
            fitted = _join_on_marginal(
                fitted,
                name,
                _compute_token_targets(cells, name, marginal, token_budget),
            ).select(
                "cell",
                "tokens",
                "factor",
                concat("targets", array("target")).alias("targets"),
            )

        fitted = store(fitted)
        rate = least("factor", lit(float(self.max_rate)))
        for _ in range(self.max_sweeps):
            fitted = fitted.withColumn("earlier_rate", rate)
            for index, name in enumerate(self.margins):
                fitted = _scale_to_targets(fitted, name, col("targets")[index], rate)
            fitted = store(fitted)
            token_delta = _collect_sum(
                fitted, col("tokens") * F.abs(rate - col("earlier_rate"))
            )
            if token_delta <= self.tolerance * token_budget:
                break
        else:
            warnings.warn(
                f"the rates still moved after {self.max_sweeps} sweeps", stacklevel=2
            )
        return fitted.select("cell", "tokens", rate.alias("rate"))


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null text."""
    return regexp_count(text_or_empty(text), lit(r"\S+"))


def classify_topic(
    text: Column | str, phrases: Mapping[str, Sequence[str]] = TOPIC_PHRASES
) -> Column:
    """Return the first topic with a phrase in the lowercased text, or ``GENERAL_TOPIC``."""
    lower_text = lower(text_or_empty(text))
    matches = [
        lower_text.contains(phrase)
        for keywords in phrases.values()
        for phrase in keywords
    ]
    topics = [topic for topic, keywords in phrases.items() for _ in keywords]
    first_match = array_position(array(*matches, lit(True)), True)
    return element_at(lit([*topics, GENERAL_TOPIC]), first_match.cast("int"))


def _compute_token_targets(
    cells: DataFrame, name: str, marginal: Marginal, token_budget: float
) -> DataFrame:
    """Compute the ``target`` token count for each ``value`` of a marginal."""
    totals = _sum_by_marginal(cells, name, col("tokens"))
    weight = marginal.weight(col("value"), col("total"))
    scale = token_budget / (_collect_sum(totals, weight) or 1.0)
    return totals.select("value", (weight * scale).alias("target"))


def _scale_to_targets(
    cells: DataFrame, name: str, target: Column, rate: Column
) -> DataFrame:
    current_totals = _sum_by_marginal(cells, name, col("tokens") * rate)
    scale = coalesce(try_divide(target, "total"), lit(0.0))
    factor = least(col("factor") * scale, lit(_MAX_FACTOR))
    return (
        _join_on_marginal(cells, name, current_totals)
        .withColumn("factor", factor)
        .drop("total")
    )


def _sum_by_marginal(cells: DataFrame, name: str, column: Column) -> DataFrame:
    return cells.groupBy(col("cell")[name].alias("value")).agg(
        F.sum(column).alias("total")
    )


def _join_on_marginal(cells: DataFrame, name: str, lookup: DataFrame) -> DataFrame:
    return (
        cells.withColumn("value", col("cell")[name]).join(lookup, "value").drop("value")
    )


def _collect_sum(df: DataFrame, column: Column) -> float:
    return df.agg(F.sum(column)).first()[0] or 0.0
