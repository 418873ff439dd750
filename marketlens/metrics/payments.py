"""Payment metrics for completed orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketlens.functions.expressions import money_total, aliased_columns, safe_divide
from marketlens.metrics import facts
from marketlens.metrics.cut import (
    OVERALL_SLICE,
    Cut,
    Measures,
    roll_up_totals,
    compute_measures,
)
from marketlens.models.marts import Marts
from marketlens.operators.ranking import over, share_of_total
from marketlens.rules import LARGE_ORDER_AMOUNT

# Only credit cards support installments; including other payment types would bias the mean down.
_CARD_WITH_INSTALLMENTS = (
    "payment_type = 'credit_card' AND payment_installments IS NOT NULL"
)

SPLIT_PAYMENT_MEASURES = Measures(
    totals={
        "paid_orders": "count(*)",
        "multi_payment_orders": "count_if(many_records)",
        "multi_type_orders": "count_if(many_types)",
    },
    ratios={
        "multi_payment_rate": ("multi_payment_orders", "paid_orders"),
        "multi_type_rate": ("multi_type_orders", "paid_orders"),
    },
)
INSTALLMENT_MEASURES = Measures(
    totals={
        "orders": "count(*)",
        "payments": "coalesce(sum(payments), 0)",
        "_installments": "sum(installments)",
    },
    ratios={"mean_installments": ("_installments", "payments")},
)


def payment_mix(marts: Marts, cut: Cut = OVERALL_SLICE) -> DataFrame:
    """Compute ``payments``, ``orders``, their shares and ``paid_amount`` by ``payment_type``.

    An order counts under each payment type it uses, so ``order_share`` can sum to more than 1.
    """
    order_payments_by_type = facts.filter_to_completed_orders(
        marts,
        cut,
        marts.payments(cut.period),
        "payment_type",
        payments="count(*)",
        paid_amount="sum(payment_value)",
    )
    row_number = expr(f"row_number() {over(['order_id', *cut.by], 'payment_type')}")
    totals = roll_up_totals(
        order_payments_by_type.withColumn("place", row_number),
        cut.and_by("payment_type"),
        payments="sum(payments)",
        orders="count(*)",
        paid_amount="sum(paid_amount)",
        orders_counted_once="count_if(place = 1)",
    )
    return totals.withColumns(
        {
            "paid_amount": money_total("paid_amount"),
            "payment_share": share_of_total("payments", cut.keys),
            "order_share": safe_divide(
                "orders", f"sum(orders_counted_once) {over(cut.keys)}"
            ),
        }
    ).drop("orders_counted_once")


def installments(marts: Marts, cut: Cut = OVERALL_SLICE) -> DataFrame:
    """Count card ``payments`` by ``installments``, with their ``share`` and the overall mean."""
    card_payments = (
        marts.payments(cut.period)
        .filter(_CARD_WITH_INSTALLMENTS)
        .withColumnRenamed("payment_installments", "installments")
    )
    counts = roll_up_totals(
        facts.filter_to_completed_orders(marts, cut, card_payments),
        cut.and_by("installments"),
        payments="count(*)",
    )
    return counts.withColumns(
        {
            "share": share_of_total("payments", cut.keys),
            "mean_installments": safe_divide(
                f"sum(installments * payments) {over(cut.keys)}",
                f"sum(payments) {over(cut.keys)}",
            ),
        }
    )


def multi_payment_rate(marts: Marts, cut: Cut = OVERALL_SLICE) -> DataFrame:
    """Compute the counts and rates of ``paid_orders`` with multiple payment records or types."""
    paid_orders = facts.filter_to_completed_orders(
        marts,
        cut,
        marts.payments(cut.period),
        many_records="count(*) > 1",
        many_types="min(payment_type) < max(payment_type)",
    )
    return compute_measures(paid_orders, cut, SPLIT_PAYMENT_MEASURES)


def large_order_installments(
    marts: Marts, cut: Cut = OVERALL_SLICE, above: int = LARGE_ORDER_AMOUNT
) -> DataFrame:
    """Compute ``mean_installments`` for card payments on orders whose GMV exceeds ``above``."""
    card_totals = (
        marts.payments(cut.period)
        .filter(_CARD_WITH_INSTALLMENTS)
        .groupBy("order_id")
        .agg(
            *aliased_columns(
                payments="count(*)", installments="sum(payment_installments)"
            )
        )
    )
    large_orders = facts.sold_lines(marts, cut).filter(f"gmv > {above}")
    return compute_measures(
        card_totals.join(large_orders, "order_id"), cut, INSTALLMENT_MEASURES
    )
