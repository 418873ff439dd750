"""Approximate aggregations using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.calendar import elapsed_days
from marketlens.functions.expressions import aliased_columns
from marketlens.metrics import facts
from marketlens.metrics.customers import PERSON_KEY
from marketlens.metrics.cut import Cut, aggregate_by_slice
from marketlens.models.marts import Marts, Source, open_marts
from marketlens.session import resolve_output_dir
from marketlens.sources.storage import replace_table

# 2^14 registers: at most 16 KB per daily sketch, with a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def build_daily_customer_sketches(marts: Marts) -> DataFrame:
    """Return the completed order count and a HyperLogLog customer sketch for each local ``day``.

    Orders with a null person key are excluded.
    """
    metric_slice = Cut(grains=["day"])
    orders = facts.completed_orders(marts, metric_slice, PERSON_KEY).filter(
        f"{PERSON_KEY} IS NOT NULL"
    )
    sketch_expr = f"hll_sketch_agg(xxhash64({PERSON_KEY}), {HLL_PRECISION})"
    daily_sketches = aggregate_by_slice(
        orders, metric_slice, orders="count(*)", buyers=sketch_expr
    )
    return daily_sketches.selectExpr("period_start AS day", "orders", "buyers")


def estimate_rolling_customers(
    daily_sketches: DataFrame, windows: Sequence[int]
) -> DataFrame:
    """Compute exact order counts and approximate distinct customers over trailing windows.

    ``windows`` gives the window lengths in days; a window of each length ends on every input day.

    Dates are bucketed into blocks of the window length, so every window is a suffix (``tail``) of
    one block plus a prefix (``head``) of the next. Forward and backward cumulative unions within
    each block then need only a few sketch merges per window, instead of one per day it covers.
    """
    window_lengths = ", ".join(f"{days:d}L" for days in windows)
    # Emit three rows per day: a prefix input, a suffix input, and a lookup for its window's suffix.
    stack_expr = """
        stack(3,
            'head', number, day, orders, buyers,
            'tail', number, NULL, orders, buyers,
            'tail', number - window_days, day, NULL, NULL
        ) AS (part, position, end_date, orders, buyers)"""
    cumulative_window = """
        OVER (
            PARTITION BY window_days, part, floor(position / window_days)
            ORDER BY if(part = 'head', position, -position), end_date NULLS LAST
            ROWS UNBOUNDED PRECEDING)"""
    return (
        daily_sketches.selectExpr(
            "*",
            "bigint(unix_date(day)) AS number",
            f"explode(array({window_lengths})) AS window_days",
        )
        .selectExpr("window_days", stack_expr)
        .selectExpr(
            "end_date",
            "window_days",
            f"sum(orders) {cumulative_window} AS orders",
            f"hll_union_agg(buyers, true) {cumulative_window} AS buyers",
        )
        .filter("end_date IS NOT NULL AND orders IS NOT NULL")
        .groupBy("end_date", "window_days")
        .agg(
            *aliased_columns(
                orders="sum(orders)",
                approx_customers="hll_sketch_estimate(hll_union_agg(buyers))",
            )
        )
    )


def approx_rolling_customers(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    windows: Sequence[int] = (1, 7, 30, 365),
) -> DataFrame:
    """Estimate distinct customers over the trailing ``windows`` days, for each day with orders.

    Daily sketches are written to ``<target>/daily_buyer_summaries`` so that
    ``estimate_rolling_customers`` can compute other windows without rescanning orders.
    """
    daily_sketches = build_daily_customer_sketches(open_marts(spark, source))
    table_path = f"{resolve_output_dir(spark, target)}/daily_buyer_summaries"
    return estimate_rolling_customers(
        replace_table(daily_sketches, table_path), windows
    )


def approx_delivery_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate median and p95 delivery time in fractional days, by month and customer state."""
    metric_slice = Cut(["customer_state"], ["month"])
    deliveries = (
        facts.orders(
            open_marts(spark, source),
            metric_slice,
            "is_delivered",
            "delivered_to_customer_at",
        )
        .withColumn("days", elapsed_days("purchased_at", "delivered_to_customer_at"))
        .filter("is_delivered AND delivered_to_customer_at IS NOT NULL")
    )
    percentiles_expr = (
        f"percentile_approx(days, array(0.5, 0.95), {PERCENTILE_ACCURACY})"
    )
    return aggregate_by_slice(
        deliveries, metric_slice, orders="count(*)", days=percentiles_expr
    ).selectExpr(
        "period_start AS month_start",
        "customer_state",
        "orders",
        "days[0] AS median_days",
        "days[1] AS p95_days",
    )


def approx_dominant_sellers(
    spark: SparkSession, source: Source, share: float = 0.01
) -> DataFrame:
    """Find all sellers with at least ``share`` of a quarter's items, and none below ``share / 2``.

    A frequent-items sketch with m counters has an error below 3.5 / m of the total item count. It is
    sized for an error below ``share / 4``, so a threshold of ``0.75 * share`` meets both guarantees.
    """
    metric_slice = Cut(grains=["quarter"])
    items = facts.sold_items(open_marts(spark, source), metric_slice).filter(
        "seller_id IS NOT NULL"
    )
    top_k_expr = f"approx_top_k(seller_id, {round(2 / share) + 1}, {round(15 / share)})"
    return (
        aggregate_by_slice(
            items, metric_slice, quarter_items="count(*)", leaders=top_k_expr
        )
        .selectExpr(
            "period_start",
            "quarter_items",
            "inline(leaders) AS (seller_id, approx_items)",
        )
        .filter(f"approx_items >= {0.75 * share} * quarter_items")
        .selectExpr(
            "period_start AS quarter_start",
            "seller_id",
            "quarter_items",
            "approx_items",
        )
    )
