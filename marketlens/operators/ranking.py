"""Ranks, shares and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, avg, expr

from marketlens.functions.expressions import aliased_columns, safe_divide
from marketlens.session import materialize


def over(partition_by: Sequence[str], order_by: str | None = None) -> str:
    """Build a SQL ``OVER`` clause. ``partition_by`` may be empty."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause})"


def share_of_total(value: str, partition_by: Sequence[str] = ()) -> Column:
    """Return each row's share of its group's total.

    Use on aggregated data, since each group is processed by a single task.
    """
    return safe_divide(value, f"sum({value}) {over(partition_by)}")


def rank(order_by: str, partition_by: Sequence[str] = ()) -> Column:
    """Return the 1-based row number within each group.

    Use on aggregated data, since each group is processed by a single task.
    """
    return expr(f"bigint(row_number() {over(partition_by, order_by)})")


def top_k(
    df: DataFrame,
    k: int,
    order_by: str,
    partition_by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank in the column ``name``.

    Spark applies the limit before and after the shuffle, so each task shuffles at most ``k`` rows
    per group, regardless of group size.
    """
    ranked = df.withColumn(name, expr(f"row_number() {over(partition_by, order_by)}"))
    return ranked.filter(f"{name} <= {k}").withColumn(name, expr(f"bigint({name})"))


def keep_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_k(df, 1, order_by, keys, name="_place").drop("_place")


def running_totals(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    **measures: str,
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each measure, in groups of any size.

    Rows are range-partitioned into roughly equal parts. Each range is summed independently and
    then offset by the subtotals of the preceding ranges, so a task processes only its own ranges
    or one subtotal per range. A running total of ``1`` gives the row number.
    """
    range_key = ", ".join(["spark_partition_id() AS _number", *partition_by])
    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    ranges = materialize(
        df.repartitionByRange(*partition_by, *order_by).selectExpr(
            "*", f"struct({range_key}) _range"
        )
    )
    subtotals = ranges.groupBy("_range").agg(
        *aliased_columns(
            **{
                name: f"coalesce(sum({measure}), 0)"
                for name, measure in measures.items()
            }
        )
    )
    group_keys = [f"_range.{column}" for column in partition_by]
    offsets = subtotals.selectExpr(
        "_range",
        *(
            f"sum({n}) {over(group_keys, '_range._number')} - {n} AS _before_{n}"
            for n in measures
        ),
        *(f"sum({n}) {over(group_keys)} AS total_{n}" for n in measures),
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_running_totals = {
        f"running_{name}": expr(f"sum(coalesce({measure}, 0))").over(running_window)
        for name, measure in measures.items()
    }
    return (
        ranges.withColumns(local_running_totals)
        .join(offsets, "_range", "left")
        .withColumns(
            {f"running_{n}": expr(f"running_{n} + _before_{n}") for n in measures}
        )
        .drop("_range", *(f"_before_{name}" for name in measures))
    )


def exact_median(
    df: DataFrame, group_by: Sequence[str], value: str, name: str
) -> DataFrame:
    """Compute each group's exact median of non-null values, at any cardinality."""
    counts = df.filter(f"{value} IS NOT NULL").groupBy(*group_by, value).count()
    cumulative_counts = running_totals(counts, group_by, [asc(value)], count="count")
    median_rows = cumulative_counts.filter(
        "total_count BETWEEN 2 * (running_count - count) AND 2 * running_count"
    )
    return median_rows.groupBy(*group_by).agg(avg(value).alias(name))
