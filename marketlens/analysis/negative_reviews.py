"""Estimate how lateness and delivery time affect the odds of a negative review."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.analysis.logistic import INTERCEPT, fit_logistic
from marketlens.metrics.cut import Cut
from marketlens.metrics.reviews import satisfaction
from marketlens.models.marts import Source, open_marts
from marketlens.rules import OUTLIER_DELIVERY_DAYS
from marketlens.session import create_literal_df

FEATURE_COLUMNS = ("is_late", "delivery_days")


def negative_review_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Fit an unregularized logistic regression of negative reviews on lateness and delivery days.

    Each scored review of a delivered order with complete dates is one observation. Delivery time
    outliers are excluded. The coefficients are null unless both classes are present.
    """
    review_counts = (
        satisfaction(open_marts(spark, source), Cut(["is_late", "delivery_time_days"]))
        .filter(
            f"is_late IS NOT NULL AND delivery_time_days <= {OUTLIER_DELIVERY_DAYS}"
        )
        .withColumnRenamed("delivery_time_days", "delivery_days")
    )
    model = fit_logistic(review_counts, FEATURE_COLUMNS, "reviews", "negative_reviews")
    terms = [
        (term, model.coefficients.get(term)) for term in (INTERCEPT, *FEATURE_COLUMNS)
    ]
    return create_literal_df(
        spark, terms, "term string, coefficient double"
    ).selectExpr(
        "*", "exp(coefficient) AS odds_ratio", f"{model.observations}L AS observations"
    )
