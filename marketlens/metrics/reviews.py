"""Customer satisfaction metrics. Reviews are attributed to their order's purchase date."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketlens.functions.business import score_label
from marketlens.functions.expressions import aliased_columns
from marketlens.metrics import facts
from marketlens.metrics.cut import (
    OVERALL_SLICE,
    Cut,
    Measures,
    roll_up_totals,
    compute_measures,
)
from marketlens.metrics.subtotals import supports_subtotals
from marketlens.models.marts import Marts
from marketlens.operators.ranking import share_of_total

_REVIEW_TOTALS = {
    "reviews": "count(review_score)",
    "positive_reviews": "count_if(is_positive_review)",
    "negative_reviews": "count_if(is_negative_review)",
    "_score_total": "sum(review_score)",
}
SATISFACTION_MEASURES = Measures(
    totals={name: f"coalesce(sum({name}), 0)" for name in _REVIEW_TOTALS},
    ratios={
        "csat": ("positive_reviews", "reviews"),
        "dissatisfaction_rate": ("negative_reviews", "reviews"),
        "mean_score": ("_score_total", "reviews"),
    },
)
COVERAGE_MEASURES = Measures(
    totals={
        "completed_orders": "count_if(is_completed)",
        "reviewed_orders": "count_if(is_completed AND is_reviewed)",
    },
    ratios={"coverage": ("reviewed_orders", "completed_orders")},
)


def reviews_by_order(marts: Marts, cut: Cut = OVERALL_SLICE) -> DataFrame:
    """Aggregate review scores to one row per reviewed order to avoid join fan-out."""
    totals = aliased_columns(**_REVIEW_TOTALS, is_reviewed="true")
    return marts.reviews(cut.period).groupBy("order_id").agg(*totals)


@supports_subtotals(SATISFACTION_MEASURES, counted="reviews")
def satisfaction(
    marts: Marts, cut: Cut = OVERALL_SLICE, completed_only: bool = False
) -> DataFrame:
    """Compute ``csat``, ``dissatisfaction_rate`` and ``mean_score`` over scored ``reviews``.

    CSAT is the share of ``positive_reviews``, not a mean. Orders of any status are included by
    default, since canceled orders also reflect the customer experience.
    """
    reviews = marts.reviews(cut.period)
    # A review with a purchase date has a matching order, so a dated slice can skip the join.
    if (
        cut.is_dated
        and facts.has_order_columns(reviews, cut)
        and not facts.required_item_columns(cut)
    ):
        eligible_reviews = reviews.filter("is_completed") if completed_only else reviews
        scored_reviews = facts.labelled(
            eligible_reviews.filter("review_score IS NOT NULL"), cut
        )
        return compute_measures(
            scored_reviews, cut, replace(SATISFACTION_MEASURES, totals=_REVIEW_TOTALS)
        )
    orders = (
        facts.completed_orders(marts, cut)
        if completed_only
        else facts.orders(marts, cut)
    )
    scored_reviews = reviews_by_order(marts, cut).filter("reviews > 0")
    return compute_measures(
        scored_reviews.join(orders, "order_id"), cut, SATISFACTION_MEASURES
    )


def review_coverage(marts: Marts, cut: Cut = OVERALL_SLICE) -> DataFrame:
    """Compute ``coverage``, the share of completed ``orders`` with a review, scored or not."""
    reviewed_orders = (
        marts.review_keys(cut.period)
        .selectExpr("order_id", "true is_reviewed")
        .distinct()
    )
    orders = facts.completed_orders(marts, cut).join(
        reviewed_orders, "order_id", "left"
    )
    return compute_measures(orders, cut, COVERAGE_MEASURES).withColumnRenamed(
        "completed_orders", "orders"
    )


def score_distribution(
    marts: Marts, cut: Cut = OVERALL_SLICE, total_over: str | None = None
) -> DataFrame:
    """Count ``reviews`` by ``review_score``, with each score's ``score_label`` and ``share``.

    ``total_over`` names a string dimension of the slice that gets an extra rollup value, ``all``.
    """
    scored_reviews = marts.reviews(cut.period).filter("review_score IS NOT NULL")
    rows = scored_reviews.select("order_id", "review_score").join(
        facts.orders(marts, cut), "order_id"
    )
    if total_over:
        rows = rows.withColumn(total_over, expr(f"explode(array({total_over}, 'all'))"))
    return roll_up_totals(
        rows, cut.and_by("review_score"), reviews="count(*)"
    ).withColumns(
        {
            "score_label": score_label("review_score"),
            "share": share_of_total("reviews", cut.keys),
        }
    )
