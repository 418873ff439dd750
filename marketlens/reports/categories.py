"""Category and department reports. Uncategorized products are reported, never dropped.

Amounts are attributed to each item's category. An order or review is counted once per distinct
category among the order's items.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketlens.functions.expressions import (
    money_total,
    aliased_columns,
    safe_divide,
    relative_change,
)
from marketlens.metrics import combined, orders, revenue, reviews
from marketlens.metrics.cut import Cut
from marketlens.models.marts import Source, open_marts
from marketlens.operators.ranking import rank, share_of_total, top_k
from marketlens.period import Period


def category_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return item count, GMV, shares, freight ratio and GMV rank per category and department."""
    sales_df = revenue.sales(open_marts(spark, source), Cut(["category", "department"]))
    unpivot_expr = (
        "stack(2, 'category', category, 'department', department) AS (level, name)"
    )
    return (
        sales_df.selectExpr(unpivot_expr, "items", "gmv", "freight")
        .groupBy("level", "name")
        .agg(
            *aliased_columns(items="sum(items)", gmv="sum(gmv)", freight="sum(freight)")
        )
        .withColumns(
            {
                "gmv": money_total("gmv"),
                "item_share": share_of_total("items", ["level"]),
                "gmv_share": share_of_total("gmv", ["level"]),
                "freight_ratio": safe_divide("freight", "gmv"),
                "gmv_rank": rank("gmv DESC, name", ["level"]),
            }
        )
        .drop("freight")
    )


def top_categories_by_gmv(
    spark: SparkSession, source: Source, top: int = 10, period: Period | None = None
) -> DataFrame:
    """Return the ``top`` categories by GMV for each year."""
    yearly_df = revenue.sales(
        open_marts(spark, source), Cut(["category"], ["year"], period)
    )
    return top_k(
        yearly_df, top, "gmv DESC, category", ["period_start"], "gmv_rank"
    ).selectExpr(
        "bigint(year(period_start)) AS purchase_year", "gmv_rank", "category", "gmv"
    )


def department_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return GMV, total order value and order count per department, by month and by quarter."""
    metric_slice = Cut(["department"], ["month", "quarter"])
    departments_df = revenue.order_value(open_marts(spark, source), metric_slice)
    return departments_df.select(*metric_slice.keys, "gmv", "tov", "orders")


def category_cancellation_rates(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return cancellation rates for the ``top`` categories by completed plus canceled orders."""
    measures = ("canceled_orders", "cancellation_rate")
    counts_df = (
        orders.order_counts(open_marts(spark, source), Cut(["category"]))
        .selectExpr(
            "category", "completed_orders + canceled_orders AS orders", *measures
        )
        .filter("orders > 0")
    )
    ranked_df = top_k(counts_df, top, "orders DESC, category", name="volume_rank")
    return ranked_df.select("volume_rank", "category", "orders", *measures)


def dissatisfied_categories(
    spark: SparkSession, source: Source, above: float = 0.15, min_reviews: int = 50
) -> DataFrame:
    """Return categories with at least ``min_reviews`` reviews and a negative share over ``above``."""
    return (
        reviews.satisfaction(open_marts(spark, source), Cut(["category"]))
        .filter((col("reviews") >= min_reviews) & (col("dissatisfaction_rate") > above))
        .select("category", "reviews", "negative_reviews", "dissatisfaction_rate")
    )


def top_bottom_category_scores(
    spark: SparkSession, source: Source, each: int = 5
) -> DataFrame:
    """Return mean review scores for the top ``each`` and bottom ``each`` categories by GMV."""
    return (
        combined.order_metrics(open_marts(spark, source), Cut(["category"]))
        .filter("items > 0")
        .withColumns(
            {"top": rank("gmv DESC, category"), "bottom": rank("gmv, category")}
        )
        .selectExpr("stack(2, 'top', top, 'bottom', bottom) AS (side, side_rank)", "*")
        .filter(f"side_rank <= {each}")
        .select("side", "side_rank", "category", "gmv", "reviews", "mean_score")
    )


def category_half_year_growth(
    spark: SparkSession, source: Source, year: int = 2017
) -> DataFrame:
    """Rank categories by GMV growth from the first half of ``year`` to the second."""
    metric_slice = Cut(["category"], ["quarter"], Period.year(year))
    return (
        revenue.sales(open_marts(spark, source), metric_slice)
        .groupBy("category")
        .agg(
            money_total("sum(if(quarter(period_start) <= 2, gmv, 0))").alias(
                "first_half_gmv"
            ),
            money_total("sum(if(quarter(period_start) > 2, gmv, 0))").alias(
                "second_half_gmv"
            ),
        )
        .withColumn("growth", relative_change("second_half_gmv", "first_half_gmv"))
        .withColumn("growth_rank", rank("growth DESC NULLS LAST, category"))
    )
