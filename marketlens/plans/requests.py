"""Execute a single request and write its full result."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.calendar import ALL
from marketlens.metrics.cut import Cut
from marketlens.metrics.facts import ITEM_DIMENSIONS, ORDER_DIMENSIONS
from marketlens.metrics.glossary import compute_metrics
from marketlens.models.catalog import MARTS
from marketlens.models.marts import Marts, Source, open_marts
from marketlens.period import Period
from marketlens.plans.serve import sql_over_marts
from marketlens.questions.standard import QUESTIONS
from marketlens.rules import REPORTING_WINDOW
from marketlens.session import resolve_output_dir
from marketlens.sources.storage import replace_table

DIMENSIONS = sorted({*ITEM_DIMENSIONS, *ORDER_DIMENSIONS, *MARTS["fct_orders"].columns})


@dataclass(frozen=True)
class MetricRequest:
    """A request for glossary metrics by dimension. ``grain`` adds a column like ``month_start``."""

    metrics: Sequence[str]
    grain: str = ALL
    by: Sequence[str] = ()
    period: Period | None = None

    def answer(self, spark: SparkSession, marts: Marts) -> DataFrame:
        """Return one row per period and dimension combination with data for at least one metric."""
        if not self.metrics:
            raise ValueError("name at least one metric")
        if unknown := [name for name in self.by if name not in DIMENSIONS]:
            raise ValueError(f"unknown dimensions {unknown}; choose from {DIMENSIONS}")
        metric_slice = Cut(
            self.by, [] if self.grain == ALL else [self.grain], self.period
        )
        metrics_df = compute_metrics(marts, self.metrics, metric_slice)
        return metrics_df.drop("grain").withColumnRenamed(
            "period_start", f"{self.grain}_start"
        )


@dataclass(frozen=True)
class NamedRequest:
    """A request for a mart by name, or for a standard question by name or number."""

    name: str

    def answer(self, spark: SparkSession, marts: Marts) -> DataFrame:
        """Return the full mart or the question's result."""
        if self.name in MARTS:
            return marts.table(self.name)
        answerable = [question for question in QUESTIONS if question.answer]
        for question in answerable:
            if self.name in (str(question.number), question.answer.__name__):
                return question.answer(spark, marts)
        valid_names = [*MARTS, *(question.answer.__name__ for question in answerable)]
        raise ValueError(
            f"no mart or answerable question is called {self.name!r}; see {valid_names}"
        )


@dataclass(frozen=True)
class SqlRequest:
    """A request to run a SQL statement against the marts and their catalog."""

    statement: str

    def answer(self, spark: SparkSession, marts: Marts) -> DataFrame:
        """Run the statement and return its result."""
        return sql_over_marts(spark, marts, self.statement, with_catalog=True)


Request = MetricRequest | NamedRequest | SqlRequest

QUARTERLY_REVIEW = MetricRequest(
    ["gmv", "aov", "on_time_rate", "csat"],
    "quarter",
    ["region", "category"],
    REPORTING_WINDOW,
)


def execute_request(
    spark: SparkSession,
    source: Source,
    request: Request = QUARTERLY_REVIEW,
    target: str | None = None,
) -> DataFrame:
    """Write the full result to ``<target>/answer``, replacing the previous one, and return it.

    A request that references an unknown name is rejected before anything is written.
    """
    answer = request.answer(spark, open_marts(spark, source))
    return replace_table(answer, f"{resolve_output_dir(spark, target)}/answer")
