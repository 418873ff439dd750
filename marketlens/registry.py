"""Registry of the metrics, reports and streaming jobs that can be run by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from marketlens.analysis import (
    late_delivery,
    linked_customers,
    negative_reviews,
    sketches,
)
from marketlens.metrics import (
    combined,
    customers,
    delivery,
    orders,
    payments,
    revenue,
    reviews,
    sellers,
)
from marketlens.plans import evaluate, serve, single_models
from marketlens.quality import audits
from marketlens.reports import BUSINESS_REPORTS
from marketlens.streaming import (
    daily_gmv,
    item_validation,
    model_scorecard,
    review_upsert,
)

Job = Callable[..., DataFrame]


def _index_by_name(*jobs: Job) -> dict[str, Job]:
    return {job.__name__: job for job in jobs}


METRICS = _index_by_name(
    revenue.sales,
    revenue.order_value,
    revenue.gmv_growth,
    revenue.basket_composition,
    orders.order_counts,
    orders.status_distribution,
    customers.unique_customers,
    customers.acquired_customers,
    customers.new_and_returning,
    sellers.active_sellers,
    sellers.seller_revenue,
    sellers.seller_concentration,
    sellers.seller_service,
    sellers.missed_deadlines,
    delivery.delivery_performance,
    delivery.day_distribution,
    delivery.shipment_corridors,
    payments.payment_mix,
    payments.installments,
    payments.multi_payment_rate,
    payments.large_order_installments,
    reviews.satisfaction,
    reviews.review_coverage,
    reviews.score_distribution,
    combined.order_metrics,
)

REPORTS = _index_by_name(
    *BUSINESS_REPORTS,
    serve.publish_catalog,
    single_models.review_comments,
    audits.staging_test_report,
    audits.mart_test_report,
    audits.null_violations,
    audits.duplicate_keys,
    audits.unaccepted_values,
    audits.orphan_keys,
    audits.reconcile_payments,
    audits.category_lookup_gaps,
    audits.order_timeline_violations,
    evaluate.run_scorecard,
    evaluate.question_scorecard,
    evaluate.model_comparison,
    evaluate.judge_queue,
    evaluate.answer_regressions,
    evaluate.explain_mismatches,
    evaluate.judge_reliability,
    evaluate.result_cells,
    evaluate.strict_match,
    evaluate.column_tolerant_match,
    evaluate.approximate_match,
    evaluate.grade_declines,
    sketches.approx_rolling_customers,
    sketches.approx_delivery_percentiles,
    sketches.approx_dominant_sellers,
    linked_customers.review_linked_customers,
    negative_reviews.negative_review_drivers,
    late_delivery.predict_late_delivery,
)

STREAMS = {
    "daily_gmv": daily_gmv.stream_daily_gmv,
    "review_upsert": review_upsert.stream_review_upsert,
    "item_validation": item_validation.stream_item_validation,
    "model_scorecard": model_scorecard.stream_model_scorecard,
}
