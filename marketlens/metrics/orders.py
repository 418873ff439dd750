"""Order volume and cancellation metrics."""

from pyspark.sql import DataFrame

from marketlens.metrics import facts
from marketlens.metrics.cut import (
    OVERALL_SLICE,
    Cut,
    Measures,
    roll_up_totals,
    compute_measures,
)
from marketlens.metrics.subtotals import supports_subtotals
from marketlens.models.marts import Marts
from marketlens.operators.ranking import share_of_total

STATUS_COLUMNS = ("is_completed", "is_canceled")
ORDER_COUNT_MEASURES = Measures(
    totals={
        "placed_orders": "count(*)",
        "completed_orders": "count_if(is_completed)",
        "canceled_orders": "count_if(is_canceled)",
    },
    ratios={
        "cancellation_rate": ("canceled_orders", "completed_orders + canceled_orders")
    },
)


@supports_subtotals(ORDER_COUNT_MEASURES, counted="placed_orders")
def order_counts(marts: Marts, cut: Cut = OVERALL_SLICE) -> DataFrame:
    """Count placed, completed and canceled orders and compute the ``cancellation_rate``.

    The rate is canceled orders divided by completed plus canceled orders. Abandoned checkouts and
    unavailable products are not customer cancellations, so they are excluded from both the
    numerator and the denominator.
    """
    return compute_measures(
        facts.orders(marts, cut, *STATUS_COLUMNS), cut, ORDER_COUNT_MEASURES
    )


def status_distribution(marts: Marts, cut: Cut = OVERALL_SLICE) -> DataFrame:
    """Count ``orders`` by ``order_status``, with each status's ``share`` and ``is_completed``."""
    status_slice = cut.and_by("order_status", "is_completed")
    counts = roll_up_totals(
        facts.orders(marts, status_slice), status_slice, orders="count(*)"
    )
    return counts.withColumn("share", share_of_total("orders", cut.keys))
