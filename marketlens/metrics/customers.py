"""Customers. A customer is a person, ``customer_unique_id``; ``customer_id`` changes per order."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketlens.functions.calendar import date_in_period, to_local_date, period_start
from marketlens.functions.expressions import sql_literal, aliased_columns, safe_divide
from marketlens.metrics import facts
from marketlens.metrics.cut import (
    OVERALL_SLICE,
    Cut,
    Measures,
    count_distinct,
    compute_measures,
    aggregate_by_slice,
)
from marketlens.models.marts import Marts
from marketlens.operators.ranking import over, share_of_total

PERSON_KEY = "customer_unique_id"
REPEAT_BUYER_MEASURES = Measures(
    totals={"customers": "count(*)", "repeat_buyers": "count_if(is_repeat_buyer)"},
    ratios={"repeat_rate": ("repeat_buyers", "customers")},
)


def unique_customers(marts: Marts, cut: Cut = OVERALL_SLICE) -> DataFrame:
    """Count completed ``orders`` with a known customer, and their exact distinct ``customers``."""
    counts = count_distinct(
        facts.completed_orders(marts, cut, PERSON_KEY), cut, PERSON_KEY
    )
    return counts.selectExpr(
        *cut.keys, "appearances AS orders", "entities AS customers"
    )


def acquired_customers(marts: Marts, cut: Cut = OVERALL_SLICE) -> DataFrame:
    """Compute new ``customers``, how many became ``repeat_buyers``, and the ``repeat_rate``.

    The acquisition date is that of the customer's first order of any status. Results can be
    grouped by ``region`` or by any column of the customer dimension.
    """
    customers = (
        marts.table("dim_customers")
        .filter(f"{PERSON_KEY} IS NOT NULL")
        .withColumns(
            {
                "purchase_date": to_local_date("first_purchased_at"),
                "region": col("customer_region"),
            }
        )
        .filter(date_in_period("purchase_date", cut.period))
    )
    return compute_measures(customers, cut, REPEAT_BUYER_MEASURES)


def new_and_returning(marts: Marts, cut: Cut = OVERALL_SLICE) -> DataFrame:
    """Count ``new_customers``, ``buyers`` and ``returning_customers`` per period.

    New customers placed their first order, of any status, in the period. Buyers completed an order
    in the period, and returning customers are buyers who also completed one before it. When
    grouping by a dimension, order history is evaluated separately for each dimension value.
    """
    return _count_customers(_purchase_days(marts, cut), cut)


def cohort_retention(marts: Marts) -> DataFrame:
    """Compute monthly retention, based on completed orders, for cohorts by first order month."""
    customer_days = _purchase_days(marts, OVERALL_SLICE)
    cohort_days = customer_days.withColumn(
        "cohort_month", period_start("first_day", "month")
    )
    return (
        _count_customers(cohort_days, Cut(["cohort_month"], ["month"]))
        .selectExpr(
            "cohort_month",
            "bigint(months_between(period_start, cohort_month)) AS months_since",
            f"sum(new_customers) {over(['cohort_month'])} AS cohort_size",
            "buyers AS active_customers",
        )
        .filter("active_customers > 0")
        .withColumn("retention", safe_divide("active_customers", "cohort_size"))
    )


def geographic_distribution(marts: Marts) -> DataFrame:
    """Compute counts and shares of all customers and sellers per state and per region."""

    def unpivot_locations(df: DataFrame, role: str) -> DataFrame:
        return df.selectExpr(
            f"stack(2, 'state', {role}_state, 'region', {role}_region) AS (level, name)",
            f"'{role}' AS role",
        )

    customers = marts.table("dim_customers").filter(f"{PERSON_KEY} IS NOT NULL")
    return (
        unpivot_locations(customers, "customer")
        .unionByName(unpivot_locations(marts.table("dim_sellers"), "seller"))
        .groupBy("level", "name")
        .agg(
            *aliased_columns(
                customers="count_if(role = 'customer')",
                sellers="count_if(role = 'seller')",
            )
        )
        .withColumns(
            {
                "customer_share": share_of_total("customers", ["level"]),
                "seller_share": share_of_total("sellers", ["level"]),
            }
        )
    )


def _purchase_days(marts: Marts, cut: Cut) -> DataFrame:
    """Return one row per customer and order date, with first and previous completed order dates.

    ``first_day`` considers orders of any status. Orders are aggregated by day first, so each window
    partition has at most one row per calendar day.
    """
    order_history = facts.orders(
        marts, replace(cut, period=None), "is_completed", PERSON_KEY
    )
    customer_keys = [*cut.by, PERSON_KEY]
    preceding_window = over(
        customer_keys, "purchase_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return (
        order_history.filter(f"{PERSON_KEY} IS NOT NULL AND purchase_date IS NOT NULL")
        .groupBy(*customer_keys, "purchase_date")
        .agg(*aliased_columns(bought="bool_or(is_completed)"))
        .selectExpr(
            "*",
            f"min(purchase_date) {over(customer_keys, 'purchase_date')} AS first_day",
            f"max(if(bought, purchase_date, NULL)) {preceding_window} AS last_bought",
        )
        .filter(date_in_period("purchase_date", cut.period))
    )


def _count_customers(customer_days: DataFrame, cut: Cut) -> DataFrame:
    start_expr = sql_literal(cut.period.start) if cut.period else "date(NULL)"
    if cut.grains:
        start_expr = f"greatest(period_start, {start_expr})"
    return aggregate_by_slice(
        customer_days,
        cut,
        new_customers="count_if(purchase_date = first_day)",
        buyers=f"count_if(bought AND (last_bought IS NULL OR last_bought < {start_expr}))",
        returning_customers=f"count_if(bought AND last_bought < {start_expr})",
    )
