"""Logistic regression on observations grouped by feature values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from marketlens.functions.expressions import sql_literal, aliased_columns
from marketlens.session import materialize

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model. ``coefficients`` is empty unless the training data contained both classes."""

    coefficients: dict[str, float]
    observations: int
    events: int

    def probability(self) -> Column:
        """Return each row's predicted event probability, or the smoothed base rate if unfitted."""
        if not self.coefficients:
            return lit((self.events + 1) / (self.observations + 2))
        log_odds = " + ".join(
            (
                sql_literal(value)
                if name == INTERCEPT
                else f"{sql_literal(value)} * double({name})"
            )
            for name, value in self.coefficients.items()
        )
        return expr(f"1 / (1 + exp(-({log_odds})))")


def fit_logistic(
    counts: DataFrame,
    feature_cols: Sequence[str],
    trials_col: str,
    events_col: str,
    reg_param: float = 0.0,
) -> LogisticModel:
    """Fit a logistic regression on total (``trials_col``) and positive (``events_col``) counts.

    Pre-aggregation preserves the likelihood, so the observations are read once and the solver
    iterates over the aggregated rows only. ``reg_param`` is the L2 regularization strength.
    """
    feature_array = expr(
        f"array({', '.join(f'double({name})' for name in feature_cols)})"
    )
    training_data = materialize(
        counts.select(
            array_to_vector(feature_array).alias("features"),
            *aliased_columns(
                trials=trials_col,
                events=events_col,
                label=f"{events_col} / {trials_col}",
            ),
        )
    )
    n_trials, n_events = (
        n or 0 for n in training_data.selectExpr("sum(trials)", "sum(events)").first()
    )
    if not 0 < n_events < n_trials:
        return LogisticModel({}, n_trials, n_events)
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="trials", regParam=reg_param, maxIter=50
    ).fit(training_data)
    coefficients = dict(zip(feature_cols, map(float, model.coefficients), strict=True))
    return LogisticModel(
        {INTERCEPT: model.intercept} | coefficients, n_trials, n_events
    )
