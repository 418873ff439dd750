"""Seller activity, revenue, concentration and service quality reports."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.calendar import ALL, GRAINS, period_label
from marketlens.functions.expressions import money_total
from marketlens.metrics import sellers
from marketlens.metrics.cut import Cut
from marketlens.models.marts import Source, open_marts
from marketlens.period import Period

# Full quarters in the reporting window whose previous quarter is also fully within it.
COMPARABLE_QUARTERS = Period.months(2017, 4, count=15)


def active_sellers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact count of sellers with a completed order, per period at every grain."""
    return sellers.active_sellers(open_marts(spark, source), Cut(grains=GRAINS))


def seller_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all sellers by GMV, with the cumulative GMV share at each rank."""
    return sellers.seller_revenue(open_marts(spark, source))


def seller_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Return the GMV share of the top 10% and 20% of sellers, per quarter and overall."""
    metric_slice = Cut(grains=["quarter", ALL])
    quarterly_df = sellers.seller_concentration(open_marts(spark, source), metric_slice)
    period = period_label("period_start", "quarter").alias("period")
    return quarterly_df.select(period, "*").drop(*metric_slice.keys)


def seller_attrition(
    spark: SparkSession, source: Source, period: Period = COMPARABLE_QUARTERS
) -> DataFrame:
    """Return quarterly counts and GMV of new, retained, reactivated and churned sellers."""
    return sellers.seller_attrition(open_marts(spark, source), period)


def seller_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, fulfilment, on-time and CSAT metrics for each seller in ``dim_sellers``."""
    marts = open_marts(spark, source)
    return (
        marts.table("dim_sellers")
        .join(sellers.seller_service(marts), "seller_id", "left")
        .fillna({"orders": 0, "reviews": 0})
        .select(
            "seller_id",
            "orders",
            money_total("gmv").alias("gmv"),
            "mean_handoff_days",
            "on_time_rate",
            "missed_deadline_rate",
            "reviews",
            "csat",
        )
    )
