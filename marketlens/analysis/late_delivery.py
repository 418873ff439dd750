"""Predict which new orders are at risk of missing their estimated delivery date."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketlens.analysis.logistic import fit_logistic
from marketlens.functions.calendar import elapsed_days
from marketlens.functions.expressions import sql_literal, aliased_columns
from marketlens.models.enrich import CUSTOMER_COLUMNS, look_up
from marketlens.models.marts import Marts, Source, open_marts
from marketlens.rules import REGION_STATES
from marketlens.session import materialize

DEFAULT_CUTOFF = datetime(2018, 5, 1)

# Each seller's mean carrier handoff time is smoothed towards the default, with a prior weight of
# this many orders. Individual handoff times are capped at the maximum.
PRIOR_ORDER_COUNT = 3
DEFAULT_HANDOFF_DAYS = 3
MAX_HANDOFF_DAYS = 30
REG_PARAM = 1e-5

# All features are non-null and known at purchase time. Numeric features are binned on a log scale,
# which bounds the number of distinct feature vectors regardless of order volume.
FEATURES = {
    "log_promised_days": "rint(12 * log1p(greatest(promised_days, 0))) / 12",
    "log_carrier_days": "rint(12 * log1p(greatest(promised_days - seller_handoff_days, 0))) / 12",
    "has_no_estimate": "promised_days IS NULL",
    "is_intra_state": "is_intra_state",
    "has_several_sellers": "sellers > 1",
    "log_items": "rint(log2(greatest(items, 1)))",
    "log_weight": "rint(2 * log1p(greatest(weight, 0))) / 2",
    "has_no_weight": "(weight > 0) IS NOT TRUE",
    "is_peak_season": "month(purchased_at) >= 11",
    **{
        f"to_{region.lower().replace('-', '_')}": f"customer_region <=> {sql_literal(region)}"
        for region in REGION_STATES
    },
}


def predict_late_delivery(
    spark: SparkSession, source: Source, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict ``late_probability`` for each order purchased at or after ``cutoff`` (UTC).

    A logistic regression is trained on orders both purchased and delivered before the cutoff.
    ``is_late`` is a scored order's actual outcome, if known; it does not affect the prediction.
    """
    order_features = build_order_features(open_marts(spark, source), cutoff)
    training_counts = (
        order_features.filter("is_training")
        .groupBy(*FEATURES)
        .agg(*aliased_columns(orders="count(*)", late_orders="count_if(is_late)"))
    )
    model = fit_logistic(
        training_counts, list(FEATURES), "orders", "late_orders", REG_PARAM
    )
    score = model.probability().alias("late_probability")
    return order_features.filter("NOT is_training").select("order_id", score, "is_late")


def build_order_features(marts: Marts, cutoff: datetime) -> DataFrame:
    """Compute ``FEATURES`` for the training orders (``is_training``) and the orders to score.

    Items are aggregated per order: item count, total weight, the slowest seller's handoff time, and
    whether every seller is in the customer's state. Seller statistics use training orders only and
    exclude the order's own handoff time (leave-one-out) to prevent target leakage.
    """
    cutoff_literal = f"TIMESTAMP_NTZ'{cutoff.isoformat()}'"
    is_training = f"""(
        is_late IS NOT NULL AND purchased_at < {cutoff_literal} AND delivered_to_customer_at < {cutoff_literal}
    ) IS TRUE"""
    clipped_handoff = f"least(greatest(days_to_carrier, 0), {MAX_HANDOFF_DAYS})"
    orders = materialize(
        marts.orders(CUSTOMER_COLUMNS)
        .withColumns(
            {
                "promised_days": elapsed_days("purchased_at", "estimated_delivery_at"),
                "days_to_carrier": elapsed_days(
                    "purchased_at", "delivered_to_carrier_at"
                ),
            }
        )
        .filter(f"{is_training} OR purchased_at >= {cutoff_literal}")
        .selectExpr(
            "order_id",
            "purchased_at",
            "promised_days",
            "customer_state",
            "customer_region",
            "is_late",
            f"{is_training} AS is_training",
            f"if({is_training} AND days_to_carrier IS NOT NULL, {clipped_handoff}, NULL) AS handoff",
        )
    )
    order_sellers = materialize(
        look_up(marts.items(), marts.products(), "product_id", "product_weight_g")
        .groupBy("order_id", "seller_id")
        .agg(
            *aliased_columns(
                items="count(*)", weight="sum(greatest(product_weight_g, 0))"
            )
        )
        .join(orders, "order_id")
    )
    seller_stats = materialize(
        order_sellers.groupBy("seller_id")
        .agg(*aliased_columns(handoffs="count(handoff)", handoff_total="sum(handoff)"))
        .transform(look_up, marts.table("dim_sellers"), "seller_id", "seller_state")
    )
    seller_handoff_days = f"""
        (coalesce(handoff_total, 0) - coalesce(handoff, 0) + {PRIOR_ORDER_COUNT * DEFAULT_HANDOFF_DAYS})
        / (handoffs - int(handoff IS NOT NULL) + {PRIOR_ORDER_COUNT})"""
    order_aggs = aliased_columns(
        items="sum(items)",
        weight="sum(weight)",
        sellers="count(seller_id)",
        seller_handoff_days=f"max({seller_handoff_days})",
        is_intra_state="bool_and((customer_state = seller_state) IS TRUE)",
    )
    order_stats = (
        order_sellers.join(seller_stats, "seller_id", "left")
        .groupBy("order_id")
        .agg(*order_aggs)
    )
    return (
        orders.join(order_stats, "order_id", "left")
        .fillna(
            {
                "seller_handoff_days": DEFAULT_HANDOFF_DAYS,
                "is_intra_state": False,
                "sellers": 0,
            }
        )
        .select("order_id", "is_training", "is_late", *aliased_columns(**FEATURES))
    )
