"""Payment reports for completed orders."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.calendar import ALL, period_label
from marketlens.metrics import payments
from marketlens.metrics.cut import Cut
from marketlens.models.marts import Source, open_marts
from marketlens.rules import LARGE_ORDER_AMOUNT


def payment_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payment type's share of payment records and orders, per year and overall."""
    return payments.payment_mix(
        open_marts(spark, source), Cut(grains=["year", ALL])
    ).select(
        period_label("period_start", "year").alias("period"),
        "payment_type",
        "payments",
        "payment_share",
        "orders",
        "order_share",
        "paid_amount",
    )


def installment_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution and mean of installment counts for credit card payments."""
    return payments.installments(open_marts(spark, source))


def multi_payment_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return the shares of orders with multiple payment records and with multiple payment types."""
    return payments.multi_payment_rate(open_marts(spark, source)).select(
        "paid_orders",
        "multi_payment_orders",
        "multi_payment_rate",
        "multi_type_orders",
        "multi_type_rate",
    )


def large_order_installments(
    spark: SparkSession, source: Source, above: int = LARGE_ORDER_AMOUNT
) -> DataFrame:
    """Return the mean credit card installment count for orders whose GMV exceeds ``above``."""
    return payments.large_order_installments(open_marts(spark, source), above=above)
