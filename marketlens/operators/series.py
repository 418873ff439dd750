"""Gap filling and period-over-period growth for aggregated time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, sequence

from marketlens.functions.calendar import period_start
from marketlens.functions.expressions import (
    sql_literal,
    aliased_columns,
    relative_change,
)
from marketlens.operators.ranking import over
from marketlens.period import Period

_STEPS = {
    "day": "1 DAY",
    "week": "7 DAYS",
    "month": "1 MONTH",
    "quarter": "3 MONTHS",
    "year": "1 YEAR",
}


def period_starts(period: Period, grain: str) -> Column:
    """Return an array of start dates for each day, week, month, quarter or year in ``period``."""
    return sequence(
        period_start(sql_literal(period.start), grain),
        expr(f"{sql_literal(period.end)} - 1"),
        expr(f"INTERVAL {_STEPS[grain]}"),
    )


def calendar(spark: SparkSession, period: Period, grain: str) -> DataFrame:
    """Build a date spine with one row for each ``period_start`` in ``period``."""
    start_dates = explode(period_starts(period, grain)).alias("period_start")
    return spark.range(1, numPartitions=1).select(start_dates)


def fill_periods(
    series: DataFrame, period: Period, grain: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Fill gaps with nulls so every group has a row for each ``period_start`` in ``period``.

    ``series`` must have at most one row per group and period, which bounds the size of each group.
    """
    value_columns = ", ".join(
        c for c in series.columns if c not in (*group_by, "period_start")
    )
    period_maps = series.groupBy(*group_by).agg(
        *aliased_columns(
            known=f"map_from_entries(collect_list(struct(period_start, struct({value_columns}))))"
        )
    )
    return (
        period_maps.withColumn("period_start", explode(period_starts(period, grain)))
        .withColumn("found", expr("known[period_start]"))
        .select(*group_by, "period_start", "found.*")
    )


def period_growth(
    series: DataFrame,
    value: str,
    group_by: Sequence[str] = (),
    lag: int = 1,
    base: str = "previous",
    growth: str = "growth",
) -> DataFrame:
    """Add the value from ``lag`` periods earlier and the growth rate to a gap-filled series.

    Growth is null if the earlier period is outside the series or its value is 0.
    """
    lagged_value = expr(f"lag({value}, {lag}) {over(group_by, 'period_start')}")
    return series.withColumn(base, lagged_value).withColumn(
        growth, relative_change(value, base)
    )


def align_series(period: Period, grain: str, *series: DataFrame) -> DataFrame:
    """Left join multiple series onto the date spine of ``period``.

    Each series has ``period_start`` and its own value columns. They are aggregated separately
    beforehand, so join fan-out cannot distort their values.
    """
    aligned = calendar(series[0].sparkSession, period, grain)
    for df in series:
        aligned = aligned.join(df, "period_start", "left")
    return aligned
