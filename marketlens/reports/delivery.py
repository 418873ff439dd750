"""Delivery time and on-time delivery reports. Durations cover delivered orders only."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.calendar import ALL, GRAINS, period_label
from marketlens.metrics import delivery
from marketlens.metrics.cut import Cut
from marketlens.models.marts import Source, open_marts
from marketlens.operators.ranking import top_k
from marketlens.period import Period
from marketlens.rules import OUTLIER_DELIVERY_DAYS
from marketlens.session import resolve_output_dir
from marketlens.sources.storage import replace_table


def on_time_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of orders delivered by their estimated date, per purchase period."""
    metric_slice = Cut(grains=GRAINS)
    return (
        delivery.delivery_performance(open_marts(spark, source), metric_slice)
        .filter(f"evaluated_orders > 0 OR grain = '{ALL}'")
        .select(
            *metric_slice.keys, "evaluated_orders", "on_time_orders", "on_time_rate"
        )
    )


def delivery_time_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean, median, p95 and maximum delivery days, per region and overall."""
    marts = open_marts(spark, source)
    return delivery.day_distribution(marts, Cut(["region"]), total_over="region")


def days_late_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and mean delay in days of late orders, per region and overall."""
    marts = open_marts(spark, source)
    region_df = delivery.day_distribution(
        marts, Cut(["region"]), "days_late", total_over="region"
    )
    return region_df.selectExpr(
        "region", "orders AS late_orders", "mean_days AS mean_days_late"
    )


def delivery_time_by_route(
    spark: SparkSession, source: Source, period: Period | None = None
) -> DataFrame:
    """Compare quarterly intrastate and interstate delivery days. An order may count in both."""
    metric_slice = Cut(["is_intra_state"], ["quarter"], period)
    return (
        delivery.delivery_performance(open_marts(spark, source), metric_slice)
        .filter("is_intra_state IS NOT NULL AND timed_orders > 0")
        .selectExpr(
            "period_start AS quarter_start",
            "is_intra_state",
            "timed_orders AS orders",
            "mean_delivery_days AS mean_days",
        )
    )


def handoff_by_seller_state(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return mean approval-to-carrier days for the ``top`` seller states by delivered orders."""
    state_df = delivery.delivery_performance(
        open_marts(spark, source), Cut(["seller_state"])
    )
    valid_df = state_df.filter("seller_state IS NOT NULL")
    return top_k(
        valid_df, top, "delivered_orders DESC, seller_state", name="volume_rank"
    ).selectExpr(
        "volume_rank",
        "seller_state",
        "delivered_orders",
        "handed_off_orders AS measured_orders",
        "mean_handoff_days",
    )


def delivery_outliers(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    days: int = OUTLIER_DELIVERY_DAYS,
) -> DataFrame:
    """Return mean delivery days with and without outliers, per month and overall.

    Orders that took more than ``days`` are written to ``<target>/delivery_outliers`` for follow-up.
    """
    marts = open_marts(spark, source)
    outliers_df = (
        marts.orders()
        .filter(f"delivery_time_days > {days}")
        .select(
            "order_id", "purchased_at", "delivered_to_customer_at", "delivery_time_days"
        )
    )
    replace_table(outliers_df, f"{resolve_output_dir(spark, target)}/delivery_outliers")
    return (
        delivery.delivery_performance(marts, Cut(grains=["month", ALL]), days)
        .filter("timed_orders > 0")
        .withColumn("period", period_label("period_start", "month"))
        .selectExpr(
            "period",
            "timed_orders AS orders",
            "outliers",
            "mean_delivery_days AS mean_days",
            "mean_days_without_outliers",
        )
    )


def shipment_corridors(spark: SparkSession, source: Source) -> DataFrame:
    """Return item volume for each pair of seller state and customer state."""
    return delivery.shipment_corridors(open_marts(spark, source))
