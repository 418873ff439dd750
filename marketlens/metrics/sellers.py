"""Seller activity, revenue concentration, attrition and service metrics."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, expr

from marketlens.functions.calendar import date_in_period
from marketlens.functions.expressions import money_total, aliased_columns, safe_divide
from marketlens.metrics import facts
from marketlens.metrics.cut import (
    OVERALL_SLICE,
    Cut,
    Measures,
    count_distinct,
    compute_measures,
)
from marketlens.metrics.delivery import DELIVERY_COLUMNS, delivery_measures
from marketlens.metrics.revenue import (
    ORDER_VALUE_MEASURES,
    SALES_MEASURES,
    order_value,
    sales,
)
from marketlens.metrics.reviews import SATISFACTION_MEASURES, reviews_by_order
from marketlens.models.marts import Marts
from marketlens.operators.ranking import over, running_totals
from marketlens.operators.series import calendar
from marketlens.period import Period

_IS_DEADLINE_MISSED = (
    "if(is_delivered, delivered_to_carrier_at > shipping_limit_at, NULL)"
)
DEADLINE_MEASURES = Measures(
    totals={
        "_due_items": f"count({_IS_DEADLINE_MISSED})",
        "_missed_items": f"count_if({_IS_DEADLINE_MISSED})",
    },
    ratios={"missed_deadline_rate": ("_missed_items", "_due_items")},
)


def active_sellers(marts: Marts, cut: Cut = OVERALL_SLICE) -> DataFrame:
    """Compute ``active_sellers``, the exact count of sellers with an item in a completed order."""
    counts = count_distinct(facts.sold_items(marts, cut), cut, "seller_id")
    return counts.selectExpr(*cut.keys, "entities AS active_sellers")


def seller_revenue(marts: Marts, cut: Cut = OVERALL_SLICE) -> DataFrame:
    """Compute ``items``, ``orders``, ``gmv``, ``gmv_rank`` and ``cumulative_share`` per seller.

    Revenue is attributed at item level, so an order with two sellers counts for both.
    """
    sellers = order_value(marts, cut.and_by("seller_id"))
    columns = (*cut.keys, "seller_id", "items", "orders", "gmv")
    return (
        _cumulative_seller_totals(sellers.select(*columns), cut)
        .withColumn("cumulative_share", safe_divide("running_gmv", "total_gmv"))
        .selectExpr(*columns, "running_sellers AS gmv_rank", "cumulative_share")
    )


def seller_concentration(
    marts: Marts, cut: Cut = OVERALL_SLICE, top_pcts: Sequence[int] = (10, 20)
) -> DataFrame:
    """Compute the GMV ``share`` of the top ``top_pct`` percent of ``active_sellers``.

    The number of ``top_sellers`` is rounded down and is not increased to include ties.
    """
    sellers = sales(marts, cut.and_by("seller_id")).select(
        *cut.keys, "seller_id", "gmv"
    )
    percentages = ", ".join(f"{pct:d}L" for pct in top_pcts)
    return (
        _cumulative_seller_totals(sellers, cut)
        .withColumn("top_pct", expr(f"explode(array({percentages}))"))
        .withColumn("places", expr("total_sellers * top_pct DIV 100"))
        .groupBy(*cut.keys, "top_pct")
        .agg(
            *aliased_columns(
                active_sellers="count(*)",
                top_sellers="count_if(running_sellers <= places)",
                top_gmv="sum(if(running_sellers <= places, gmv, 0))",
                total_gmv="sum(gmv)",
            )
        )
        .withColumns(
            {"top_gmv": money_total("top_gmv"), "total_gmv": money_total("total_gmv")}
        )
        .withColumn("share", safe_divide("top_gmv", "total_gmv"))
    )


def seller_attrition(marts: Marts, period: Period, top_pct: int = 10) -> DataFrame:
    """Count ``sellers`` and sum their ``gmv`` by ``movement`` for each quarter of ``period``.

    A seller is ``retained`` if active in both the current and previous quarter, ``lost`` if active
    only in the previous one, ``new`` if never active before, and ``returned`` otherwise.
    ``previous_gmv`` is their GMV in the previous quarter. ``top_sellers`` and ``top_previous_gmv``
    cover the sellers who were in that quarter's top ``top_pct`` percent.
    """
    quarter_slice = Cut(grains=["quarter"])
    quarterly_sales = sales(marts, quarter_slice.and_by("seller_id")).select(
        *quarter_slice.keys, "seller_id", "gmv"
    )
    is_top_seller = f"running_sellers <= total_sellers * {top_pct:d} DIV 100"
    # Emit two rows per seller and active quarter: one for that quarter and one for the next.
    stack_expr = f"""stack(2,
        period_start, gmv, NULL, NULL,
        add_months(period_start, 3), NULL, gmv, if({is_top_seller}, gmv, NULL)
    ) AS (period_start, gmv, previous_gmv, top_previous_gmv)"""
    amount_columns = ("gmv", "previous_gmv", "top_previous_gmv")
    movement_expr = f"""
        CASE
            WHEN gmv IS NULL THEN 'lost'
            WHEN previous_gmv IS NOT NULL THEN 'retained'
            WHEN period_start = min(period_start) {over(["seller_id"])} THEN 'new'
            ELSE 'returned'
        END"""
    seller_movements = (
        _cumulative_seller_totals(quarterly_sales, quarter_slice)
        .selectExpr("seller_id", stack_expr)
        .repartition("seller_id")
        .groupBy("seller_id", "period_start")
        .agg(*aliased_columns(**{name: f"max({name})" for name in amount_columns}))
        .withColumn("movement", expr(movement_expr))
    )
    quarter_movement_spine = calendar(
        quarterly_sales.sparkSession, period, "quarter"
    ).selectExpr(
        "period_start",
        "explode(array('retained', 'lost', 'new', 'returned')) AS movement",
    )
    gmv, previous_gmv, top_previous_gmv = (
        money_total(f"sum({name})").alias(name) for name in amount_columns
    )
    sellers, top_sellers = aliased_columns(
        sellers="count(seller_id)", top_sellers="count(top_previous_gmv)"
    )
    return (
        seller_movements.unionByName(quarter_movement_spine, allowMissingColumns=True)
        .filter(date_in_period("period_start", period))
        .groupBy(col("period_start").alias("quarter_start"), "movement")
        .agg(sellers, gmv, previous_gmv, top_sellers, top_previous_gmv)
    )


def seller_service(marts: Marts, cut: Cut = OVERALL_SLICE) -> DataFrame:
    """Compute order value, missed deadline, delivery and satisfaction metrics per seller.

    For delivery and satisfaction, a completed order counts once per seller, regardless of how many
    of its items that seller supplied.
    """
    seller_slice = cut.and_by("seller_id")
    lines = facts.sold_lines_with_order_data(
        marts,
        seller_slice,
        reviews_by_order(marts, cut),
        *DELIVERY_COLUMNS,
        "delivered_to_carrier_at",
        **DEADLINE_MEASURES.totals,
    )
    deadline_measures = replace(
        DEADLINE_MEASURES,
        totals={name: f"sum({name})" for name in DEADLINE_MEASURES.totals},
    )
    definitions = (
        ORDER_VALUE_MEASURES,
        SALES_MEASURES,
        delivery_measures(),
        SATISFACTION_MEASURES,
        deadline_measures,
    )
    return compute_measures(lines, seller_slice, *definitions)


def missed_deadlines(marts: Marts, cut: Cut = OVERALL_SLICE) -> DataFrame:
    """Compute the share of delivered items handed to the carrier after their shipping deadline."""
    items = facts.sold_items(marts, cut, "is_delivered", "delivered_to_carrier_at")
    return compute_measures(items.filter("is_delivered"), cut, DEADLINE_MEASURES)


def _cumulative_seller_totals(sellers: DataFrame, cut: Cut) -> DataFrame:
    """Compute the running seller count and GMV in descending GMV order.

    Uses ``running_totals`` because there are too many sellers for a single window partition.
    """
    sort_order = [desc("gmv"), asc("seller_id")]
    valid_sellers = sellers.filter("seller_id IS NOT NULL")
    return running_totals(valid_sellers, cut.keys, sort_order, sellers="1", gmv="gmv")
