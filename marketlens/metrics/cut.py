"""Metric slicing and aggregation by dimension, time grain and date range."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from marketlens.functions.calendar import ALL, GRAINS, period_start
from marketlens.functions.expressions import money_total, aliased_columns, safe_divide
from marketlens.operators.ranking import over
from marketlens.period import Period


@dataclass(frozen=True)
class Cut:
    """Groups a metric by the dimensions in ``by`` and by period for each of ``grains``.

    With grains, results have the columns ``grain`` and ``period_start``, and only the grain
    ``all`` counts undated orders. ``period`` filters orders by local purchase date.
    """

    by: Sequence[str] = ()
    grains: Sequence[str] = ()
    period: Period | None = None

    def __post_init__(self) -> None:
        if isinstance(self.by, str) or isinstance(self.grains, str):
            raise TypeError("by and grains are lists of names, not single names")
        if len(set(self.grains) & set(GRAINS)) != len(self.grains):
            raise ValueError(
                f"grains must be different ones among {GRAINS}, not {self.grains}"
            )

    @property
    def keys(self) -> list[str]:
        """The columns that identify a row of the result."""
        return [*(("grain", "period_start") if self.grains else ()), *self.by]

    @property
    def is_dated(self) -> bool:
        """Whether orders without a purchase date are excluded."""
        return self.period is not None or (bool(self.grains) and ALL not in self.grains)

    def and_by(self, *dimensions: str) -> Cut:
        """Return a copy of this slice with additional grouping dimensions."""
        return replace(self, by=tuple(dict.fromkeys([*self.by, *dimensions])))


OVERALL_SLICE = Cut()


@dataclass(frozen=True)
class Measures:
    """A metric's additive totals and the ratios derived from them. Ratios are never averaged.

    ``amounts`` lists the monetary totals. Totals prefixed with an underscore are intermediate
    values for ratios and are dropped from the output.
    """

    totals: Mapping[str, str]
    ratios: Mapping[str, tuple[str, str]]
    amounts: Sequence[str] = ()


def compute_measures(rows: DataFrame, cut: Cut, *definitions: Measures) -> DataFrame:
    """Compute all measure definitions over the same rows, grouped by the slice's keys."""
    totals = {name: total for d in definitions for name, total in d.totals.items()}
    amounts = {name: money_total(name) for d in definitions for name in d.amounts}
    ratios = {
        name: safe_divide(*operands)
        for d in definitions
        for name, operands in d.ratios.items()
    }
    internal_cols = [name for name in totals if name.startswith("_")]
    return (
        roll_up_totals(rows, cut, **totals)
        .withColumns(amounts | ratios)
        .drop(*internal_cols)
    )


def aggregate_by_slice(rows: DataFrame, cut: Cut, **aggregates: str) -> DataFrame:
    """Aggregate rows with a ``purchase_date`` column at all of the slice's grains in one pass.

    Without dimensions, the ``all`` grain returns a row even for empty input. It comes from a
    placeholder row of nulls, so the aggregates must ignore nulls.
    """
    if cut.grains:
        rows = _explode_grains(rows, cut.grains)
    if ALL in cut.grains and not cut.by:
        placeholder_row = rows.sparkSession.sql(f"SELECT '{ALL}' AS grain")
        rows = rows.unionByName(placeholder_row, allowMissingColumns=True)
    return rows.groupBy(*cut.keys).agg(*aliased_columns(**aggregates))


def roll_up_totals(rows: DataFrame, cut: Cut, **totals: str) -> DataFrame:
    """Compute counts and sums per group, rolling up fine-grained subtotals to coarser grains."""
    if len(cut.grains) <= 1 and ALL not in cut.grains:
        return aggregate_by_slice(rows, cut, **totals)
    subtotals = (
        _truncate_purchase_dates(rows, cut)
        .groupBy(*cut.by, "purchase_date")
        .agg(*aliased_columns(**totals))
    )
    return aggregate_by_slice(
        subtotals, cut, **{name: f"coalesce(sum({name}), 0)" for name in totals}
    )


def count_distinct(rows: DataFrame, cut: Cut, entity_key: str) -> DataFrame:
    """Count the exact distinct ``entities`` per group, and their rows as ``appearances``.

    An entity is counted on its first date in a period, i.e. when its previous date is null or
    before the period. One sort per entity, over at most one row per calendar day, thus serves
    every grain, whereas ``COUNT(DISTINCT)`` would shuffle the entities once per grain.
    """
    entity_dates = (
        _truncate_purchase_dates(rows.filter(f"{entity_key} IS NOT NULL"), cut)
        .groupBy(*cut.by, entity_key, "purchase_date")
        .count()
    )
    prev_date_expr = (
        f"lag(purchase_date) {over([*cut.by, entity_key], 'purchase_date NULLS LAST')}"
    )
    return aggregate_by_slice(
        entity_dates.withColumn("day_before", expr(prev_date_expr)),
        cut,
        entities=(
            "count_if(count > 0 AND (day_before IS NULL OR day_before < period_start))"
            if cut.grains
            else "count_if(day_before IS NULL)"
        ),
        appearances="coalesce(sum(count), 0)",
    )


def _truncate_purchase_dates(rows: DataFrame, cut: Cut) -> DataFrame:
    """Truncate purchase dates to the coarsest grain that rolls up to all of the slice's grains."""
    date_grains = [grain for grain in GRAINS if grain in cut.grains and grain != ALL]
    if "week" in date_grains and len(date_grains) > 1:
        return rows
    finest_grain = date_grains[0] if date_grains else ALL
    return rows.withColumn("purchase_date", period_start("purchase_date", finest_grain))


def _explode_grains(rows: DataFrame, grains: Sequence[str]) -> DataFrame:
    starts = {grain: period_start("purchase_date", grain) for grain in grains}
    if len(grains) == 1:
        rows = rows.withColumns(
            {"grain": lit(grains[0]), "period_start": starts[grains[0]]}
        )
    else:
        stack_args = ", ".join(f"'{grain}', _{grain}" for grain in grains)
        rows = rows.withColumns({f"_{grain}": start for grain, start in starts.items()})
        rows = rows.selectExpr(
            "*", f"stack({len(grains)}, {stack_args}) AS (grain, period_start)"
        )
    return rows.filter(f"grain = '{ALL}' OR purchase_date IS NOT NULL")
