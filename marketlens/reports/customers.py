"""Customer reports. Counts use ``customer_unique_id``, not the per-order ``customer_id``."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.calendar import ALL, GRAINS, period_label
from marketlens.metrics import customers
from marketlens.metrics.cut import Cut
from marketlens.models.marts import Source, open_marts


def unique_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact distinct customer count per period at every time grain."""
    return customers.unique_customers(open_marts(spark, source), Cut(grains=GRAINS))


def new_and_returning_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly counts of new, active and returning customers.

    A returning customer is one who also made a purchase in an earlier month.
    """
    monthly_df = customers.new_and_returning(
        open_marts(spark, source), Cut(grains=["month"])
    )
    return monthly_df.drop("grain").withColumnRenamed("period_start", "month_start")


def repeat_purchase_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of customers who are repeat buyers, overall and by first-purchase month."""
    cohorts_df = customers.acquired_customers(
        open_marts(spark, source), Cut(grains=["month", ALL])
    )
    cohort_label = period_label("period_start", "month").alias("cohort")
    return cohorts_df.select(cohort_label, "customers", "repeat_buyers", "repeat_rate")


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return active customer counts per monthly cohort for each month after the first order."""
    return customers.cohort_retention(open_marts(spark, source))


def geographic_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer and seller counts and shares, by state and by region."""
    return customers.geographic_distribution(open_marts(spark, source)).select(
        "level", "name", "customers", "customer_share", "sellers", "seller_share"
    )
