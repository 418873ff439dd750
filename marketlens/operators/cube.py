"""Cube aggregation with an exact distinct count."""

from collections.abc import Iterator, Sequence
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketlens.functions.expressions import aliased_columns
from marketlens.operators.ranking import over


def cube_with_distinct(
    df: DataFrame, dimensions: Sequence[str], entity_key: str, **measures: str
) -> DataFrame:
    """Sum ``measures`` and count distinct non-null ``entity_key`` values for every grouping set.

    ``entities`` holds the distinct count. ``totalled`` is the grouping ID: a bitmask of the
    rolled-up dimensions, with the last dimension as the least significant bit.

    ``DataFrame.cube`` would expand and shuffle every row once per grouping set. Instead, this sorts
    each entity's finest-grain cells (bounded by the dimensions' cardinality) and flags the first
    within each coarser cell. The flags are additive, so only the aggregated cells are expanded.
    """
    bits = {name: 1 << position for position, name in enumerate(reversed(dimensions))}
    cells = df.groupBy(entity_key, *dimensions).agg(
        *aliased_columns(
            **{name: f"sum({measure})" for name, measure in measures.items()}
        )
    )
    distinct_counts = {}
    for index, (sort_order, grouping_sets) in enumerate(_sort_orders(dimensions)):
        previous = f"_before_{index}"
        lag_expr = f"lag(struct({', '.join(sort_order)})) {over([entity_key], ', '.join(sort_order))}"
        cells = cells.withColumn(previous, expr(lag_expr))
        for grouping_set in grouping_sets:
            same_group = " AND ".join(
                [
                    f"{previous} IS NOT NULL",
                    *(f"{previous}.{d} <=> {d}" for d in grouping_set),
                ]
            )
            grouping_id = sum(
                bit for name, bit in bits.items() if name not in grouping_set
            )
            distinct_counts[f"_first_{grouping_id}"] = (
                f"count_if({entity_key} IS NOT NULL AND NOT ({same_group}))"
            )

    sums = {name: f"sum({name})" for name in measures}
    stack_args = ", ".join(
        f"{grouping_id}L, _first_{grouping_id}"
        for grouping_id in range(len(distinct_counts))
    )
    return (
        cells.groupBy(*dimensions)
        .agg(*aliased_columns(**sums, **distinct_counts))
        .selectExpr(
            "*", f"stack({len(distinct_counts)}, {stack_args}) AS (totalled, entities)"
        )
        .withColumns(
            {d: expr(f"if(totalled & {bit} = 0, {d}, NULL)") for d, bit in bits.items()}
        )
        .groupBy("totalled", *dimensions)
        .agg(*aliased_columns(**sums, entities="sum(entities)"))
    )


def _sort_orders(
    dimensions: Sequence[str],
) -> Iterator[tuple[Sequence[str], list[Sequence[str]]]]:
    """Yield sort orders and their new prefixes, chosen greedily to cover every grouping set."""
    covered: set[frozenset[str]] = set()

    def get_uncovered_prefixes(order: Sequence[str]) -> list[Sequence[str]]:
        prefixes = (order[:length] for length in range(len(order) + 1))
        return [prefix for prefix in prefixes if frozenset(prefix) not in covered]

    while len(covered) < 2 ** len(dimensions):
        order = max(
            permutations(dimensions),
            key=lambda order: len(get_uncovered_prefixes(order)),
        )
        grouping_sets = get_uncovered_prefixes(order)
        covered.update(map(frozenset, grouping_sets))
        yield order, grouping_sets
