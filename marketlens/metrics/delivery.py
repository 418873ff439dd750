"""Delivery metrics: delivery times, on-time rates and shipment routes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketlens.functions.expressions import aliased_columns, safe_divide
from marketlens.metrics import facts
from marketlens.metrics.cut import (
    OVERALL_SLICE,
    Cut,
    Measures,
    roll_up_totals,
    compute_measures,
)
from marketlens.metrics.revenue import sales
from marketlens.metrics.subtotals import supports_subtotals
from marketlens.models.marts import Marts
from marketlens.operators.ranking import over, share_of_total
from marketlens.rules import OUTLIER_DELIVERY_DAYS

DELIVERY_COLUMNS = (
    "is_delivered",
    "is_on_time",
    "days_late",
    "delivery_time_days",
    "carrier_handoff_days",
)


def delivery_measures(outlier_days: int = OUTLIER_DELIVERY_DAYS) -> Measures:
    """Return the measures for ``delivery_performance``, applicable to orders of any status."""
    handoff_days = "if(is_delivered, carrier_handoff_days, NULL)"
    return Measures(
        totals={
            "delivered_orders": "count_if(is_delivered)",
            "evaluated_orders": "count(is_on_time)",
            "on_time_orders": "count_if(is_on_time)",
            "late_orders": "count(days_late)",
            "timed_orders": "count(delivery_time_days)",
            "outliers": f"count_if(delivery_time_days > {outlier_days})",
            "handed_off_orders": f"count({handoff_days})",
            "_late_days": "sum(days_late)",
            "_delivery_days": "sum(delivery_time_days)",
            "_usual_days": f"sum(if(delivery_time_days <= {outlier_days}, delivery_time_days, 0))",
            "_handoff_days": f"sum({handoff_days})",
        },
        ratios={
            "on_time_rate": ("on_time_orders", "evaluated_orders"),
            "mean_days_late": ("_late_days", "late_orders"),
            "mean_delivery_days": ("_delivery_days", "timed_orders"),
            "mean_days_without_outliers": ("_usual_days", "timed_orders - outliers"),
            "mean_handoff_days": ("_handoff_days", "handed_off_orders"),
        },
    )


@supports_subtotals(delivery_measures(), counted="delivered_orders")
def delivery_performance(
    marts: Marts, cut: Cut = OVERALL_SLICE, outlier_days: int = OUTLIER_DELIVERY_DAYS
) -> DataFrame:
    """Compute on-time and speed metrics for ``delivered_orders``. Each has its own denominator:

    - ``on_time_rate``: the ``on_time_orders`` among the ``evaluated_orders``, which have both a
      delivery time and an estimate;
    - ``mean_days_late``: over the ``late_orders``, where a late delivery on the estimated date
      counts as 0 days;
    - ``mean_delivery_days``: over the ``timed_orders``; ``mean_days_without_outliers``
      excludes the ``outliers`` that took more than ``outlier_days``;
    - ``mean_handoff_days``: from approval to carrier handoff, over the ``handed_off_orders``.
    """
    delivered_orders = facts.orders(marts, cut, *DELIVERY_COLUMNS).filter(
        "is_delivered"
    )
    return compute_measures(delivered_orders, cut, delivery_measures(outlier_days))


def day_distribution(
    marts: Marts,
    cut: Cut = OVERALL_SLICE,
    days: str = "delivery_time_days",
    total_over: str | None = None,
) -> DataFrame:
    """Compute ``orders``, ``mean_days``, exact ``median_days`` and ``p95_days``, and ``max_days``.

    ``days`` names a duration column of delivered orders. Percentiles are computed from a histogram
    of whole days, whose size does not grow with the order count. ``total_over`` names a string
    dimension of the slice that gets an additional rollup value, ``all``.
    """
    histogram_slice = cut.and_by(days)
    orders_with_duration = facts.orders(marts, histogram_slice, "is_delivered").filter(
        f"is_delivered AND {days} IS NOT NULL"
    )
    histogram = roll_up_totals(
        orders_with_duration, histogram_slice, frequency="count(*)"
    )
    if total_over:
        histogram = histogram.withColumn(
            total_over, expr(f"explode(array({total_over}, 'all'))")
        )
    return histogram.groupBy(*cut.keys).agg(
        *aliased_columns(
            orders="coalesce(sum(frequency), 0)",
            mean_days=f"sum({days} * frequency) / sum(frequency)",
            median_days=f"percentile({days}, 0.5, frequency)",
            p95_days=f"percentile({days}, 0.95, frequency)",
            max_days=f"max({days})",
        )
    )


def shipment_corridors(marts: Marts, cut: Cut = OVERALL_SLICE) -> DataFrame:
    """Compute the ``items`` shipped per seller state and customer state, and their ``share``.

    ``inter_state_share`` is the fraction of items with a known route that ship between states.
    """
    corridor_slice = cut.and_by("seller_state", "customer_state", "is_intra_state")
    slice_window = over(cut.keys)
    return (
        sales(marts, corridor_slice)
        .select(*corridor_slice.keys, "items")
        .withColumns(
            {
                "share": share_of_total("items", cut.keys),
                "inter_state_share": safe_divide(
                    f"sum(if(NOT is_intra_state, items, 0)) {slice_window}",
                    f"sum(if(is_intra_state IS NOT NULL, items, 0)) {slice_window}",
                ),
            }
        )
    )
