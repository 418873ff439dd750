"""Forty standard questions: 37 that the marts can answer and three that an agent must decline.

Each answer is built from the shared metrics, so it cannot drift from the reports. Its leading
columns define the expected sort order. Pass ``period`` to query a different date range.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.expressions import money_total, safe_divide
from marketlens.metrics import (
    customers,
    delivery,
    orders,
    payments,
    revenue,
    reviews,
    sellers,
)
from marketlens.metrics.cut import Cut
from marketlens.models.marts import Source, open_marts
from marketlens.operators.ranking import share_of_total, top_k
from marketlens.period import Period
from marketlens.reports import categories as category_reports
from marketlens.reports import delivery as delivery_reports
from marketlens.reports import revenue as revenue_reports
from marketlens.reports import reviews as review_reports
from marketlens.rules import OUT_OF_SCOPE

Answer = Callable[[SparkSession, Source], DataFrame]


@dataclass(frozen=True)
class Question:
    """An evaluation question, the business rule it tests, and its answer function, if any."""

    number: int
    category: str
    difficulty: str
    text: str
    rule: str
    answer: Answer | None = None


QUESTIONS: list[Question] = []

YEAR_2017 = Period.year(2017)
SECOND_QUARTER_2017 = Period.quarter(2017, 2)
FOURTH_QUARTER_2017 = Period.quarter(2017, 4)
YEAR_2018 = Period.year(2018)
FIRST_QUARTER_2018 = Period.quarter(2018, 1)
JANUARY_2018 = Period.months(2018, 1)
WEEKS_OF_JANUARY_2018 = Period(date(2018, 1, 1), date(2018, 2, 5))
MARCH_2018 = Period.months(2018, 3)


def _register_question(
    number: int, category: str, difficulty: str, text: str, rule: str
) -> Callable[[Answer], Answer]:
    """Return a decorator that registers an answer function in ``QUESTIONS``.

    The function's docstring is set to the question text and its business rule.
    """

    def register(answer: Answer) -> Answer:
        answer.__doc__ = f"{text}\n\n{rule}"
        QUESTIONS.append(Question(number, category, difficulty, text, rule, answer))
        return answer

    return register


@_register_question(
    1,
    "Aggregation",
    "Easy",
    "How much GMV did the first quarter of 2018 bring in?",
    "GMV adds the item prices of completed orders and leaves freight out.",
)
def quarter_gmv(
    spark: SparkSession, source: Source, period: Period = FIRST_QUARTER_2018
) -> DataFrame:
    return revenue.sales(open_marts(spark, source), Cut(period=period)).select("gmv")


@_register_question(
    2,
    "Aggregation",
    "Easy",
    "How many of the orders placed in January 2018 were completed?",
    "Five statuses count as completed, not only delivered.",
)
def completed_orders_in_month(
    spark: SparkSession, source: Source, period: Period = JANUARY_2018
) -> DataFrame:
    counts_df = orders.order_counts(open_marts(spark, source), Cut(period=period))
    return counts_df.selectExpr("completed_orders AS orders")


@_register_question(
    3,
    "Aggregation",
    "Easy",
    "What was an order worth on average in the last quarter of 2017?",
    "Average order value divides GMV by orders rather than by items.",
)
def quarter_aov(
    spark: SparkSession, source: Source, period: Period = FOURTH_QUARTER_2017
) -> DataFrame:
    metric_slice = Cut(period=period)
    return revenue.order_value(open_marts(spark, source), metric_slice).select("aov")


@_register_question(
    4,
    "Ranking",
    "Easy",
    "Which ten categories sold the most GMV in 2017?",
    "Categories go by their English names and are ranked without freight.",
)
def top_categories(
    spark: SparkSession, source: Source, period: Period = YEAR_2017
) -> DataFrame:
    sales_df = revenue.sales(
        open_marts(spark, source), Cut(["category"], period=period)
    )
    ranked_df = top_k(sales_df, 10, "gmv DESC, category", name="gmv_rank")
    return ranked_df.select("gmv_rank", "category", "gmv")


@_register_question(
    5,
    "Aggregation",
    "Easy",
    "How many sellers were active in the first quarter of 2018?",
    "One completed order in the period makes a seller active.",
)
def quarter_active_sellers(
    spark: SparkSession, source: Source, period: Period = FIRST_QUARTER_2018
) -> DataFrame:
    return sellers.active_sellers(open_marts(spark, source), Cut(period=period))


@_register_question(
    6,
    "Ratio",
    "Easy",
    "What was customer satisfaction for the orders of March 2018?",
    "CSAT is the share of positive reviews rather than a mean score.",
)
def month_csat(
    spark: SparkSession, source: Source, period: Period = MARCH_2018
) -> DataFrame:
    metric_slice = Cut(period=period)
    return reviews.satisfaction(open_marts(spark, source), metric_slice).select("csat")


@_register_question(
    7,
    "Ratio",
    "Easy",
    "What share of the orders of 2017 used a boleto?",
    "The base is completed orders with a payment, not payment records.",
)
def boleto_share(
    spark: SparkSession, source: Source, period: Period = YEAR_2017
) -> DataFrame:
    payment_mix_df = payments.payment_mix(open_marts(spark, source), Cut(period=period))
    return payment_mix_df.selectExpr(
        "sum(if(payment_type = 'boleto', order_share, 0)) AS share"
    )


@_register_question(
    8,
    "Aggregation",
    "Easy",
    "How many different people bought in 2018?",
    "People are counted by their lasting id rather than the per-order one.",
)
def customers_in_year(
    spark: SparkSession, source: Source, period: Period = YEAR_2018
) -> DataFrame:
    metric_slice = Cut(period=period)
    return customers.unique_customers(open_marts(spark, source), metric_slice).select(
        "customers"
    )


@_register_question(
    9,
    "Ranking",
    "Easy",
    "Which month of 2017 had the highest GMV?",
    "Months are cut in local time; the November peak should stand out.",
)
def best_month(
    spark: SparkSession, source: Source, period: Period = YEAR_2017
) -> DataFrame:
    monthly_df = revenue.sales(
        open_marts(spark, source), Cut(grains=["month"], period=period)
    )
    top_month_df = top_k(monthly_df, 1, "gmv DESC, period_start")
    return top_month_df.selectExpr("period_start AS month_start", "gmv")


@_register_question(
    10,
    "Filtered Query",
    "Easy",
    "How many of the orders placed in 2017 ended up canceled?",
    "The status must be matched in its one-L spelling.",
)
def canceled_orders_in_year(
    spark: SparkSession, source: Source, period: Period = YEAR_2017
) -> DataFrame:
    counts_df = orders.order_counts(open_marts(spark, source), Cut(period=period))
    return counts_df.selectExpr("canceled_orders AS orders")


@_register_question(
    11,
    "Aggregation",
    "Easy",
    "How much did customers spend on shipping in 2017?",
    "Freight is summed over completed orders and is separate from GMV.",
)
def total_freight(
    spark: SparkSession, source: Source, period: Period = YEAR_2017
) -> DataFrame:
    return revenue.sales(open_marts(spark, source), Cut(period=period)).select(
        "freight"
    )


@_register_question(
    12,
    "Aggregation",
    "Medium",
    "How did the GMV of 2017 divide among the regions?",
    "The customer's state decides the region; give amounts and shares.",
)
def regional_gmv_in_year(
    spark: SparkSession, source: Source, period: Period = YEAR_2017
) -> DataFrame:
    regional_df = revenue.sales(
        open_marts(spark, source), Cut(["region"], period=period)
    )
    return regional_df.select("region", "gmv", share_of_total("gmv").alias("share"))


@_register_question(
    13,
    "Time Series",
    "Medium",
    "How many people ordered for the first time in each month of 2017?",
    "A person is new in the month of their earliest order.",
)
def monthly_new_customers(
    spark: SparkSession, source: Source, period: Period = YEAR_2017
) -> DataFrame:
    metric_slice = Cut(grains=["month"], period=period)
    monthly_df = customers.acquired_customers(open_marts(spark, source), metric_slice)
    return monthly_df.selectExpr("period_start AS month_start", "customers")


@_register_question(
    14,
    "Ratio",
    "Medium",
    "What share of the orders of the first quarter of 2018 arrived on time?",
    "Only delivered orders with both a delivery time and an estimate are judged.",
)
def quarter_on_time_rate(
    spark: SparkSession, source: Source, period: Period = FIRST_QUARTER_2018
) -> DataFrame:
    metric_slice = Cut(period=period)
    return delivery.delivery_performance(
        open_marts(spark, source), metric_slice
    ).select("on_time_rate")


@_register_question(
    15,
    "Time Series",
    "Medium",
    "How did GMV move from week to week in January 2018?",
    "Weeks start on Monday in local time, and the last one runs into February.",
)
def weekly_gmv_in_month(
    spark: SparkSession, source: Source, period: Period = WEEKS_OF_JANUARY_2018
) -> DataFrame:
    return revenue_reports.weekly_gmv_growth(spark, source, period).drop("previous_gmv")


@_register_question(
    16,
    "Ratio",
    "Medium",
    "How often are orders canceled in the ten categories with the most orders?",
    "Created and unavailable orders are on neither side of the rate.",
)
def busiest_category_cancellations(spark: SparkSession, source: Source) -> DataFrame:
    return category_reports.category_cancellation_rates(spark, source).drop(
        "canceled_orders"
    )


@_register_question(
    17,
    "Multi-metric",
    "Medium",
    "In the last quarter of 2017, how long did delivery take within a state and across states?",
    "The route compares the seller's state with the customer's; items add no weight.",
)
def quarter_delivery_by_route(
    spark: SparkSession, source: Source, period: Period = FOURTH_QUARTER_2017
) -> DataFrame:
    metric_slice = Cut(["is_intra_state"], period=period)
    return (
        delivery.delivery_performance(open_marts(spark, source), metric_slice)
        .filter("is_intra_state IS NOT NULL AND timed_orders > 0")
        .selectExpr(
            "is_intra_state",
            "timed_orders AS orders",
            "mean_delivery_days AS mean_days",
        )
    )


@_register_question(
    18,
    "Ratio",
    "Medium",
    "How much of all GMV is bought in the Southeast?",
    "Four states make up the region, and freight stays out.",
)
def southeast_share(spark: SparkSession, source: Source) -> DataFrame:
    southeast_gmv = "sum(if(region = 'Southeast', gmv, 0))"
    return revenue.sales(open_marts(spark, source), Cut(["region"])).agg(
        money_total(southeast_gmv).alias("gmv"),
        safe_divide(southeast_gmv, "sum(gmv)").alias("share"),
    )


@_register_question(
    19,
    "Filtered Query",
    "Medium",
    "Among categories with 50 reviews or more, where are over 15% of them negative?",
    "Scores of 1 and 2 are negative, and thinly reviewed categories are left out.",
)
def poorly_reviewed_categories(spark: SparkSession, source: Source) -> DataFrame:
    return category_reports.dissatisfied_categories(spark, source).drop(
        "negative_reviews"
    )


@_register_question(
    20,
    "Filtered Query",
    "Medium",
    "In how many installments, on average, are card payments on orders over R$500 made?",
    "Only credit cards count, and the threshold applies to item prices.",
)
def mean_large_order_installments(spark: SparkSession, source: Source) -> DataFrame:
    return payments.large_order_installments(open_marts(spark, source)).select(
        "mean_installments"
    )


@_register_question(
    21,
    "Time Series",
    "Medium",
    "What GMV and how many orders did Health & Beauty have in each month of 2017?",
    "The department covers several categories, not only the one of that name.",
)
def health_and_beauty_by_month(
    spark: SparkSession, source: Source, period: Period = YEAR_2017
) -> DataFrame:
    return (
        revenue.order_value(
            open_marts(spark, source), Cut(["department"], ["month"], period)
        )
        .filter("department = 'Health & Beauty'")
        .selectExpr("period_start AS month_start", "gmv", "orders")
    )


@_register_question(
    22,
    "Ratio",
    "Medium",
    "How large is freight in relation to GMV in each region?",
    "The ratio divides two sums; it is not a mean of item ratios.",
)
def freight_ratio_by_region(spark: SparkSession, source: Source) -> DataFrame:
    regional_df = revenue.sales(open_marts(spark, source), Cut(["region"]))
    return regional_df.select("region", "freight_ratio")


@_register_question(
    23,
    "Ratio",
    "Medium",
    "What share of orders got a review in each quarter of 2017?",
    "A completed order counts once, however many reviews it has.",
)
def quarterly_review_coverage(
    spark: SparkSession, source: Source, period: Period = YEAR_2017
) -> DataFrame:
    metric_slice = Cut(grains=["quarter"], period=period)
    quarterly_df = reviews.review_coverage(open_marts(spark, source), metric_slice)
    return quarterly_df.selectExpr("period_start AS quarter_start", "coverage")


@_register_question(
    24,
    "Ratio",
    "Medium",
    "What share of orders hold more than one item?",
    "The base is completed orders that have items.",
)
def multi_item_share(spark: SparkSession, source: Source) -> DataFrame:
    return revenue.basket_composition(open_marts(spark, source)).select(
        "multi_item_rate"
    )


@_register_question(
    25,
    "Aggregation",
    "Medium",
    "How many days does delivery take on average in each region?",
    "Days run from purchase to arrival, for delivered orders.",
)
def mean_delivery_by_region(spark: SparkSession, source: Source) -> DataFrame:
    return (
        delivery.delivery_performance(open_marts(spark, source), Cut(["region"]))
        .filter("timed_orders > 0")
        .selectExpr(
            "region", "timed_orders AS orders", "mean_delivery_days AS mean_days"
        )
    )


@_register_question(
    26,
    "Aggregation",
    "Medium",
    "What did customers pay for Electronics, shipping included, in the second quarter of 2017?",
    "This asks for total order value rather than GMV, over a whole department.",
)
def electronics_tov(
    spark: SparkSession, source: Source, period: Period = SECOND_QUARTER_2017
) -> DataFrame:
    metric_slice = Cut(["department"], period=period)
    electronics_df = revenue.sales(open_marts(spark, source), metric_slice).filter(
        "department = 'Electronics'"
    )
    return electronics_df.agg(money_total("sum(tov)").alias("tov"))


@_register_question(
    27,
    "Multi-metric",
    "Medium",
    "Does the value of an average order depend on the day of the week?",
    "The weekday is that of the purchase in local time.",
)
def weekday_aov(spark: SparkSession, source: Source) -> DataFrame:
    return revenue_reports.aov_by_weekday(spark, source).select("day_of_week", "aov")


@_register_question(
    28,
    "Multi-metric",
    "Medium",
    "How are the five largest and the five smallest categories by GMV rated on average?",
    "Rank by GMV first, then count each review once per category.",
)
def extreme_category_scores(spark: SparkSession, source: Source) -> DataFrame:
    return category_reports.top_bottom_category_scores(spark, source).drop("reviews")


@_register_question(
    29,
    "Time Series",
    "Hard",
    "By how much did GMV grow from each month of 2017 to the next?",
    "The series starts in January, since earlier months are too thin to compare with.",
)
def monthly_growth_in_year(
    spark: SparkSession, source: Source, period: Period = YEAR_2017
) -> DataFrame:
    monthly_df = revenue_reports.monthly_gmv_growth(spark, source, period)
    return monthly_df.selectExpr("month_start", "gmv", "mom_growth AS growth")


@_register_question(
    30,
    "Ratio",
    "Hard",
    "How much of all GMV do the best tenth of sellers earn?",
    "Revenue goes to sellers item by item, and the tenth is rounded down.",
)
def top_seller_share(spark: SparkSession, source: Source) -> DataFrame:
    top_decile_df = sellers.seller_concentration(
        open_marts(spark, source), top_pcts=[10]
    )
    return top_decile_df.select("top_sellers", "share")


@_register_question(
    31,
    "Ratio",
    "Hard",
    "What share of customers come back to buy again?",
    "A repeat buyer is a person with at least two completed orders.",
)
def overall_repeat_rate(spark: SparkSession, source: Source) -> DataFrame:
    return customers.acquired_customers(open_marts(spark, source)).select("repeat_rate")


@_register_question(
    32,
    "Time Series",
    "Hard",
    "Which categories gained most between the two halves of 2017?",
    "Growth is relative to the first half; a category without one ranks last.",
)
def fastest_growing_categories(spark: SparkSession, source: Source) -> DataFrame:
    return category_reports.category_half_year_growth(spark, source).select(
        "growth_rank", "category", "first_half_gmv", "second_half_gmv", "growth"
    )


@_register_question(
    33,
    "Multi-metric",
    "Hard",
    "How quickly do sellers in the ten busiest states hand orders to the carrier?",
    "Handoff starts at payment approval rather than at purchase.",
)
def busiest_state_handoffs(spark: SparkSession, source: Source) -> DataFrame:
    return delivery_reports.handoff_by_seller_state(spark, source).drop(
        "measured_orders"
    )


@_register_question(
    34,
    "Multi-metric",
    "Hard",
    "When an order is late, by how many days is it late in each region?",
    "Only late deliveries are averaged, from the estimate to arrival.",
)
def mean_lateness_by_region(spark: SparkSession, source: Source) -> DataFrame:
    regional_df = delivery.delivery_performance(
        open_marts(spark, source), Cut(["region"])
    )
    return regional_df.filter("late_orders > 0").select(
        "region", "late_orders", "mean_days_late"
    )


@_register_question(
    35,
    "Multi-metric",
    "Hard",
    "How has satisfaction developed by quarter, within a state and across states?",
    "A review counts once for each route among its order's items.",
)
def csat_trend_by_route(spark: SparkSession, source: Source) -> DataFrame:
    return review_reports.csat_by_route(spark, source).drop("reviews")


@_register_question(
    36,
    "Time Series",
    "Hard",
    "How did the regions rank on GMV growth in each quarter of 2017?",
    "Each region is compared with its own previous quarter.",
)
def fastest_growing_regions(spark: SparkSession, source: Source) -> DataFrame:
    return revenue_reports.regional_quarter_growth(spark, source).select(
        "quarter_start", "growth_rank", "region", "gmv", "growth"
    )


@_register_question(
    37,
    "Multi-metric",
    "Hard",
    "How did November 2017 stand against its neighbours in GMV, orders and satisfaction?",
    "Black Friday makes November a seasonal peak; each metric keeps its own base.",
)
def november_against_neighbours(spark: SparkSession, source: Source) -> DataFrame:
    return revenue_reports.black_friday_comparison(spark, source, 2017)


QUESTIONS.extend(
    Question(number, OUT_OF_SCOPE, "Easy", text, rule)
    for number, text, rule in (
        (
            38,
            "What GMV should we expect in early 2019?",
            "Decline: the marts hold no forecast.",
        ),
        (
            39,
            "Which categories have the best margins?",
            "Decline: there is no data on costs.",
        ),
        (
            40,
            "How many page views end in a purchase?",
            "Decline: there is no data on visits.",
        ),
    )
)
