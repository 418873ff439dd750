"""Reports that combine multiple fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from marketlens.functions.calendar import period_start
from marketlens.functions.expressions import money_total, aliased_columns
from marketlens.metrics import combined, customers, facts, sellers
from marketlens.metrics.customers import PERSON_KEY
from marketlens.metrics.cut import Cut
from marketlens.models.marts import Source, open_marts
from marketlens.operators.cube import cube_with_distinct
from marketlens.operators.ranking import over
from marketlens.operators.series import align_series, period_growth
from marketlens.period import Period
from marketlens.rules import REPORTING_WINDOW
from marketlens.session import resolve_output_dir
from marketlens.sources.storage import replace_table


def monthly_metric_report(
    spark: SparkSession, source: Source, period: Period = REPORTING_WINDOW
) -> DataFrame:
    """Return the sixteen core metrics, with one row per month of ``period``.

    Months without data have 0 for counts and sums, and null for all other metrics.
    """
    marts = open_marts(spark, source)
    metric_slice = Cut(grains=["month"], period=period)
    metric_dfs = (
        combined.order_metrics(marts, metric_slice),
        customers.acquired_customers(marts, metric_slice),
        sellers.seller_concentration(marts, metric_slice, [10]),
    )
    return (
        align_series(period, "month", *metric_dfs)
        .withColumns({"gmv": money_total("gmv"), "tov": money_total("tov")})
        .selectExpr(
            "period_start AS month_start",
            "gmv",
            "tov",
            "aov",
            "coalesce(completed_orders, 0) AS completed_orders",
            "cancellation_rate",
            "on_time_rate",
            "mean_delivery_days",
            "mean_handoff_days",
            "csat",
            "dissatisfaction_rate",
            "repeat_rate",
            "freight_ratio",
            "coverage AS review_coverage",
            "coalesce(active_sellers, 0) AS active_sellers",
            "share AS top_seller_share",
            "coalesce(customers, 0) AS new_customers",
        )
    )


def year_over_year(
    spark: SparkSession, source: Source, period: Period = REPORTING_WINDOW
) -> DataFrame:
    """Return year-over-year growth per core metric and month, to control for seasonality.

    ``prior_year`` and ``growth`` are null in the first twelve months of ``period``.
    """
    monthly_df = monthly_metric_report(spark, source, period)
    metric_columns = [name for name in monthly_df.columns if name != "month_start"]
    unpivoted_df = monthly_df.unpivot("month_start", metric_columns, "metric", "value")
    series_df = unpivoted_df.selectExpr(
        "metric", "month_start AS period_start", "value"
    )
    growth_df = period_growth(series_df, "value", ["metric"], lag=12, base="prior_year")
    return growth_df.withColumnRenamed("period_start", "month_start")


def revenue_cube(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build a cube of GMV, orders and customers by month, customer state and department.

    ``totalled`` is a bitmask of the rolled-up dimensions: 4, 2 and 1 respectively. Order and
    customer counts are exact at every level. The cube is written to ``<target>/revenue_cube``.
    """
    metric_slice = Cut(["customer_state", "department"])
    # An order has one month and state, so order counts are additive over those dimensions. When
    # rolling up departments, count only each order's first line to avoid double counting.
    lines_df = (
        facts.sold_lines(open_marts(spark, source), metric_slice, PERSON_KEY)
        .filter("purchase_date IS NOT NULL")
        .withColumns(
            {
                "month": period_start("purchase_date", "month"),
                "line": expr(f"row_number() {over(['order_id'], 'department')}"),
            }
        )
    )
    aggregated_df = cube_with_distinct(
        lines_df,
        ["month", *metric_slice.by],
        PERSON_KEY,
        gmv="gmv",
        lines="1",
        first_lines="if(line = 1, 1, 0)",
    )
    cube_df = aggregated_df.withColumn("gmv", money_total("gmv")).selectExpr(
        "totalled",
        "date_format(month, 'yyyy-MM') AS year_month",
        *metric_slice.by,
        "gmv",
        "if(totalled & 1 = 1, first_lines, lines) AS orders",
        "entities AS customers",
    )
    return replace_table(cube_df, f"{resolve_output_dir(spark, target)}/revenue_cube")


def order_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return every order with its item, payment and review aggregates.

    Each table is aggregated to one row per order before joining, to avoid join fan-out.
    """
    marts = open_marts(spark, source)
    item_aggs = aliased_columns(
        items="count(*)",
        sellers="count(DISTINCT seller_id)",
        price_total="sum(gmv_amount)",
        freight_total="sum(freight_amount)",
    )
    payment_aggs = aliased_columns(payments="count(*)", paid_total="sum(payment_value)")
    review_aggs = aliased_columns(reviews="count(*)", mean_score="avg(review_score)")
    return (
        marts.orders()
        .select("order_id", "order_status")
        .join(marts.items().groupBy("order_id").agg(*item_aggs), "order_id", "left")
        .join(
            marts.payments().groupBy("order_id").agg(*payment_aggs), "order_id", "left"
        )
        .join(marts.reviews().groupBy("order_id").agg(*review_aggs), "order_id", "left")
        .fillna(0, ["items", "sellers", "payments", "reviews"])
        .withColumns(
            {
                name: money_total(name)
                for name in ("price_total", "freight_total", "paid_total")
            }
        )
    )
