"""Revenue and order volume over time and by region."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.calendar import ALL, GRAINS, period_label
from marketlens.functions.expressions import sql_literal, relative_change
from marketlens.metrics import combined, orders, revenue
from marketlens.metrics.cut import Cut
from marketlens.models.marts import Source, open_marts
from marketlens.operators.ranking import keep_first, rank, share_of_total
from marketlens.operators.series import fill_periods, period_growth
from marketlens.period import Period
from marketlens.rules import REPORTING_WINDOW


def revenue_by_period(spark: SparkSession, source: Source) -> DataFrame:
    """Return GMV, freight, total order value and their averages per period at every grain."""
    return revenue.order_value(open_marts(spark, source), Cut(grains=GRAINS)).select(
        "grain",
        "period_start",
        "items",
        "orders",
        "gmv",
        "freight",
        "tov",
        "aov",
        "avg_item_value",
        "freight_ratio",
    )


def orders_and_cancellations(spark: SparkSession, source: Source) -> DataFrame:
    """Return placed, completed and canceled order counts and the cancellation rate per period."""
    return orders.order_counts(open_marts(spark, source), Cut(grains=GRAINS))


def order_status_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count all orders by status and flag the statuses that count towards revenue."""
    return orders.status_distribution(open_marts(spark, source))


def basket_composition(spark: SparkSession, source: Source) -> DataFrame:
    """Return the shares of multi-item and multi-seller orders."""
    return revenue.basket_composition(open_marts(spark, source)).select(
        "orders",
        "multi_item_orders",
        "multi_item_rate",
        "multi_seller_orders",
        "multi_seller_rate",
    )


def gmv_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return GMV, GMV share and freight ratio by customer region, per year and overall."""
    region_df = revenue.sales(open_marts(spark, source), Cut(["region"], ["year", ALL]))
    return (
        region_df.withColumn("period", period_label("period_start", "year"))
        .withColumn("gmv_share", share_of_total("gmv", ["period"]))
        .select("period", "region", "gmv", "gmv_share", "freight", "freight_ratio")
    )


def best_month_by_gmv(
    spark: SparkSession, source: Source, period: Period | None = None
) -> DataFrame:
    """Return each year's highest-GMV month (earliest on ties) and its share of annual GMV."""
    monthly_df = (
        revenue.sales(open_marts(spark, source), Cut(grains=["month"], period=period))
        .selectExpr(
            "bigint(year(period_start)) purchase_year",
            "period_start month_start",
            "gmv",
        )
        .withColumn("share_of_year", share_of_total("gmv", ["purchase_year"]))
    )
    return keep_first(monthly_df, ["purchase_year"], "gmv DESC, month_start")


def aov_by_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Return average order value by day of week in local time (0 = Sunday)."""
    weekday_df = revenue.order_value(open_marts(spark, source), Cut(["day_of_week"]))
    return weekday_df.filter("day_of_week IS NOT NULL").select(
        "day_of_week", "orders", "gmv", "aov"
    )


def weekly_gmv_growth(
    spark: SparkSession, source: Source, period: Period = REPORTING_WINDOW
) -> DataFrame:
    """Return GMV growth for each full Monday-to-Sunday week in ``period``, including empty weeks."""
    full_weeks = Period(
        period.start + timedelta(days=-period.start.weekday() % 7),
        period.end - timedelta(days=period.end.weekday()),
    )
    weekly_df = revenue.gmv_growth(
        open_marts(spark, source), Cut(grains=["week"], period=full_weeks)
    )
    return weekly_df.withColumnRenamed("period_start", "week_start")


def monthly_gmv_growth(
    spark: SparkSession, source: Source, period: Period = REPORTING_WINDOW
) -> DataFrame:
    """Return month-over-month GMV growth, plus year-over-year growth to control for seasonality."""
    monthly_df = revenue.gmv_growth(
        open_marts(spark, source), Cut(grains=["month"], period=period)
    )
    return period_growth(
        monthly_df, "gmv", lag=12, base="prior_year_gmv", growth="yoy_growth"
    ).withColumnsRenamed({"period_start": "month_start", "growth": "mom_growth"})


def regional_quarter_growth(
    spark: SparkSession, source: Source, year: int = 2017
) -> DataFrame:
    """Rank customer regions by quarter-over-quarter GMV growth for each quarter of ``year``."""
    metric_slice = Cut(["region"], ["quarter"], Period.year(year))
    return (
        revenue.gmv_growth(open_marts(spark, source), metric_slice)
        .selectExpr("period_start AS quarter_start", "region", "gmv", "growth")
        .withColumn(
            "growth_rank", rank("growth DESC NULLS LAST, region", ["quarter_start"])
        )
    )


def black_friday_comparison(
    spark: SparkSession, source: Source, year: int = 2017
) -> DataFrame:
    """Return monthly Q4 GMV, orders and CSAT, with November's lift over October and December."""
    metric_slice = Cut(grains=["month"], period=Period.quarter(year, 4))
    metrics_df = combined.order_metrics(
        open_marts(spark, source), metric_slice
    ).selectExpr("period_start", "gmv", "completed_orders AS orders", "csat")
    monthly_df = fill_periods(metrics_df, metric_slice.period, "month").fillna(
        0, ["gmv", "orders"]
    )
    is_november = f"period_start = {sql_literal(Period.months(year, 11).start)}"
    lift_columns = {
        f"{measure}_lift": relative_change(
            f"max(if({is_november}, {measure}, NULL)) OVER ()",
            f"if({is_november}, NULL, {measure})",
        )
        for measure in ("gmv", "orders", "csat")
    }
    return monthly_df.withColumns(lift_columns).withColumnRenamed(
        "period_start", "month_start"
    )
