"""Predefined reports. Each takes a session and a warehouse or source directory and returns a DataFrame.

Unless documented otherwise, reports cover completed orders and use the local purchase date.
"""

from marketlens.reports import (
    categories,
    customers,
    delivery,
    overview,
    payments,
    revenue,
    reviews,
    sellers,
)

BUSINESS_REPORTS = (
    revenue.revenue_by_period,
    revenue.orders_and_cancellations,
    revenue.order_status_distribution,
    revenue.basket_composition,
    revenue.gmv_by_region,
    revenue.best_month_by_gmv,
    revenue.aov_by_weekday,
    revenue.weekly_gmv_growth,
    revenue.monthly_gmv_growth,
    revenue.regional_quarter_growth,
    revenue.black_friday_comparison,
    categories.category_mix,
    categories.top_categories_by_gmv,
    categories.department_revenue,
    categories.category_cancellation_rates,
    categories.dissatisfied_categories,
    categories.top_bottom_category_scores,
    categories.category_half_year_growth,
    sellers.active_sellers,
    sellers.seller_revenue,
    sellers.seller_concentration,
    sellers.seller_attrition,
    sellers.seller_scorecard,
    customers.unique_customers,
    customers.new_and_returning_customers,
    customers.repeat_purchase_rate,
    customers.cohort_retention,
    customers.geographic_distribution,
    payments.payment_mix,
    payments.installment_distribution,
    payments.multi_payment_rate,
    payments.large_order_installments,
    delivery.on_time_rate,
    delivery.delivery_time_by_region,
    delivery.days_late_by_region,
    delivery.delivery_time_by_route,
    delivery.handoff_by_seller_state,
    delivery.delivery_outliers,
    delivery.shipment_corridors,
    reviews.satisfaction_by_period,
    reviews.review_coverage,
    reviews.review_scores_by_lateness,
    reviews.csat_by_route,
    overview.monthly_metric_report,
    overview.year_over_year,
    overview.revenue_cube,
    overview.order_overview,
)
