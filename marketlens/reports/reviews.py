"""Customer satisfaction reports. Each review-order pair counts once, regardless of order status."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.calendar import GRAINS
from marketlens.metrics import reviews
from marketlens.metrics.cut import Cut
from marketlens.models.marts import Source, open_marts


def satisfaction_by_period(spark: SparkSession, source: Source) -> DataFrame:
    """Return the shares of positive and negative reviews per purchase period."""
    metric_slice = Cut(grains=GRAINS)
    satisfaction_df = reviews.satisfaction(open_marts(spark, source), metric_slice)
    return satisfaction_df.select(
        *metric_slice.keys, "reviews", "csat", "dissatisfaction_rate"
    )


def review_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of completed orders with a review, per purchase period."""
    return reviews.review_coverage(open_marts(spark, source), Cut(grains=GRAINS))


def review_scores_by_lateness(spark: SparkSession, source: Source) -> DataFrame:
    """Return the score distribution for late, on-time and unevaluated deliveries, and overall."""
    marts = open_marts(spark, source)
    scores_df = reviews.score_distribution(
        marts, Cut(["delivery"]), total_over="delivery"
    )
    return scores_df.select(
        "delivery", "review_score", "score_label", "reviews", "share"
    )


def csat_by_route(spark: SparkSession, source: Source) -> DataFrame:
    """Compare quarterly intrastate and interstate CSAT. A review may count in both."""
    return (
        reviews.satisfaction(
            open_marts(spark, source), Cut(["is_intra_state"], ["quarter"])
        )
        .filter("is_intra_state IS NOT NULL")
        .selectExpr(
            "period_start AS quarter_start", "is_intra_state", "reviews", "csat"
        )
    )
