"""Compute metrics from a few small tables of daily subtotals instead of scanning the facts.

Every total is a count or a sum, so it is additive across days and order-level dimensions. Only
item totals are additive across item dimensions, since an order is counted under each value.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.calendar import date_in_period
from marketlens.functions.expressions import aliased_columns
from marketlens.metrics.cut import OVERALL_SLICE, Cut, Measures, compute_measures
from marketlens.metrics.facts import ITEM_DIMENSIONS, ITEM_TOTALS
from marketlens.models.marts import Marts, StoredMarts
from marketlens.session import materialize

Metric = Callable[..., DataFrame]


@dataclass(frozen=True)
class Subtotals:
    """Totals pre-aggregated by ``purchase_date`` and the dimensions in ``by``."""

    by: frozenset[str]
    rows: DataFrame

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        groupings: Sequence[Sequence[str]],
        *definitions: Measures,
    ) -> list["Subtotals"]:
        """Materialize the definitions' totals for each grouping of ``order_lines_by_grouping``."""
        totals = {name: total for d in definitions for name, total in d.totals.items()}
        dimension_columns = {name: f"by_{name}" for by in groupings for name in by}
        group_keys = ("grouping", "purchase_date", *dimension_columns.values())
        partial_totals = lines.groupBy(*group_keys, "is_first").agg(
            *aliased_columns(**totals)
        )
        # Sum item totals over all lines, but count each order only on its first line.
        agg_exprs = {
            name: (
                f"sum({name})"
                if name in ITEM_TOTALS
                else f"sum({name}) FILTER (WHERE is_first)"
            )
            for name in totals
        }
        daily_totals = materialize(
            partial_totals.groupBy(*group_keys).agg(*aliased_columns(**agg_exprs))
        )
        subtotals = []
        for index, by in enumerate(groupings):
            columns = (
                "purchase_date",
                *aliased_columns(**{name: dimension_columns[name] for name in by}),
                *totals,
            )
            rows = daily_totals.filter(daily_totals["grouping"] == index).select(
                *columns
            )
            subtotals.append(cls(frozenset(by), rows))
        return subtotals

    def can_give(self, cut: Cut, totals: set[str]) -> bool:
        """Check whether these subtotals can be rolled up to the named ``totals`` for the slice."""
        preserves_item_dimensions = self.by.difference(cut.by).isdisjoint(
            ITEM_DIMENSIONS
        )
        return (
            self.by.issuperset(cut.by)
            and totals.issubset(self.rows.columns)
            and (preserves_item_dimensions or totals.issubset(ITEM_TOTALS))
        )


class SummarisedMarts(StoredMarts):
    """Stored marts whose metrics use the first compatible subtotals, falling back to the facts."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.subtotals: list[Subtotals] = []


def supports_subtotals(
    *definitions: Measures, counted: str
) -> Callable[[Metric], Metric]:
    """Decorate a metric to use subtotals when possible. With its default options, the metric must
    compute ``definitions`` and return a row for each group where the ``counted`` total exceeds 0.
    """
    required_totals = {
        counted,
        *(name for definition in definitions for name in definition.totals),
    }
    rollup_measures = [
        Measures(
            {name: f"coalesce(sum({name}), 0)" for name in d.totals},
            d.ratios,
            d.amounts,
        )
        for d in definitions
    ]

    def decorator(metric: Metric) -> Metric:
        @wraps(metric)
        def wrapper(
            marts: Marts, cut: Cut = OVERALL_SLICE, *args, **kwargs
        ) -> DataFrame:
            if isinstance(marts, SummarisedMarts) and not (args or kwargs):
                for subtotals in marts.subtotals:
                    if subtotals.can_give(cut, required_totals):
                        daily_totals = subtotals.rows.filter(
                            date_in_period("purchase_date", cut.period)
                        )
                        return compute_measures(
                            daily_totals.filter(f"{counted} > 0"), cut, *rollup_measures
                        )
            return metric(marts, cut, *args, **kwargs)

        return wrapper

    return decorator
