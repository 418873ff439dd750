"""Multiple metrics computed in a single pass over the orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketlens.functions.expressions import aliased_columns
from marketlens.metrics import delivery, facts, orders, revenue, reviews
from marketlens.metrics.cut import OVERALL_SLICE, Cut, compute_measures
from marketlens.metrics.subtotals import Subtotals, supports_subtotals
from marketlens.models.marts import Marts

_ORDER_COLUMNS = (*orders.STATUS_COLUMNS, *delivery.DELIVERY_COLUMNS)
_ORDER_MEASURES = (
    revenue.SALES_MEASURES,
    revenue.ORDER_VALUE_MEASURES,
    orders.ORDER_COUNT_MEASURES,
    delivery.delivery_measures(),
    reviews.SATISFACTION_MEASURES,
    reviews.COVERAGE_MEASURES,
)


@supports_subtotals(*_ORDER_MEASURES, counted="placed_orders")
def order_metrics(marts: Marts, cut: Cut = OVERALL_SLICE) -> DataFrame:
    """Compute order value, order counts, delivery performance, satisfaction and review coverage.

    Items and reviews are pre-aggregated to one row per order to avoid join fan-out. Each table is
    read once, regardless of how many metrics are used.
    """
    return compute_measures(
        _orders_with_items_and_reviews(marts, cut), cut, *_ORDER_MEASURES
    )


def order_subtotals(marts: Marts, *groupings: Sequence[str]) -> list[Subtotals]:
    """Compute daily subtotals for ``order_metrics`` and its component metrics, per grouping.

    The fact tables are read and joined once, regardless of the number of groupings.
    """
    order_lines = facts.order_lines_by_grouping(
        marts, groupings, reviews.reviews_by_order(marts), *_ORDER_COLUMNS
    )
    return Subtotals.of(
        _mask_unsold_item_totals(order_lines), groupings, *_ORDER_MEASURES
    )


def _orders_with_items_and_reviews(marts: Marts, cut: Cut) -> DataFrame:
    orders_df = facts.orders(marts, cut, *_ORDER_COLUMNS)
    if not facts.required_item_columns(cut):
        items_by_order = marts.items(period=cut.period).groupBy("order_id")
        orders_df = orders_df.join(
            items_by_order.agg(*aliased_columns(**facts.ITEM_TOTALS)),
            "order_id",
            "left",
        )
    return _mask_unsold_item_totals(orders_df).join(
        reviews.reviews_by_order(marts, cut), "order_id", "left"
    )


def _mask_unsold_item_totals(df: DataFrame) -> DataFrame:
    masked_totals = {
        name: expr(f"if(is_completed, {name}, NULL)") for name in facts.ITEM_TOTALS
    }
    return df.withColumns(masked_totals)
