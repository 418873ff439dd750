"""Revenue metrics for completed orders."""

from dataclasses import replace

from pyspark.sql import DataFrame

from marketlens.functions.calendar import ALL
from marketlens.functions.expressions import money_total
from marketlens.metrics import facts
from marketlens.metrics.cut import OVERALL_SLICE, Cut, Measures, compute_measures
from marketlens.metrics.subtotals import supports_subtotals
from marketlens.models.marts import Marts
from marketlens.operators.series import fill_periods, period_growth

SALES_MEASURES = Measures(
    totals=facts.LINE_TOTALS,
    ratios={"avg_item_value": ("gmv", "items"), "freight_ratio": ("freight", "gmv")},
    amounts=("gmv", "freight", "tov"),
)
ORDER_VALUE_MEASURES = Measures(
    totals={"orders": "count(items)"}, ratios={"aov": ("gmv", "orders")}
)
BASKET_MEASURES = Measures(
    totals={
        "orders": "count(*)",
        "multi_item_orders": "count_if(many_items)",
        "multi_seller_orders": "count_if(many_sellers)",
    },
    ratios={
        "multi_item_rate": ("multi_item_orders", "orders"),
        "multi_seller_rate": ("multi_seller_orders", "orders"),
    },
)


@supports_subtotals(SALES_MEASURES, counted="items")
def sales(marts: Marts, cut: Cut = OVERALL_SLICE) -> DataFrame:
    """Compute ``items``, ``gmv``, ``freight``, ``tov``, ``avg_item_value`` and ``freight_ratio``.

    GMV, the default revenue measure, is the sum of item prices. Total order value (TOV) adds
    freight and only includes items that have both amounts.
    """
    if not facts.required_item_columns(cut) and not facts.has_order_columns(
        marts.items(), cut, "is_completed"
    ):
        # The join shuffles by order anyway, so pre-aggregate the items to reduce the shuffle size.
        return compute_measures(facts.sold_lines(marts, cut), cut, SALES_MEASURES)
    return compute_measures(
        facts.sold_items(marts, cut),
        cut,
        replace(SALES_MEASURES, totals=facts.ITEM_TOTALS),
    )


@supports_subtotals(ORDER_VALUE_MEASURES, SALES_MEASURES, counted="items")
def order_value(marts: Marts, cut: Cut = OVERALL_SLICE) -> DataFrame:
    """Compute the ``sales`` metrics, the count of ``orders`` with items and ``aov`` (GMV/order)."""
    return compute_measures(
        facts.sold_lines(marts, cut), cut, ORDER_VALUE_MEASURES, SALES_MEASURES
    )


def gmv_growth(marts: Marts, cut: Cut) -> DataFrame:
    """Compute ``gmv``, ``previous_gmv`` and ``growth`` per period, including empty periods."""
    if cut.period is None or len(cut.grains) != 1 or ALL in cut.grains:
        raise ValueError("growth needs a period and exactly one calendar grain")
    gmv_by_period = sales(marts, cut).select(*cut.by, "period_start", "gmv")
    series = fill_periods(gmv_by_period, cut.period, cut.grains[0], cut.by).withColumn(
        "gmv", money_total("gmv")
    )
    return period_growth(series, "gmv", cut.by, base="previous_gmv")


def basket_composition(marts: Marts, cut: Cut = OVERALL_SLICE) -> DataFrame:
    """Compute multi-item and multi-seller counts and rates for completed ``orders`` with items."""
    baskets = facts.filter_to_completed_orders(
        marts,
        cut,
        marts.items(period=cut.period),
        many_items="count(*) > 1",
        many_sellers="min(seller_id) < max(seller_id)",
    )
    return compute_measures(baskets, cut, BASKET_MEASURES)
