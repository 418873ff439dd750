"""Staging models that standardize source column names and keys without adding or dropping rows."""

from pyspark.sql import DataFrame

from marketlens.functions.business import is_completed, pad_zip, surrogate_key
from marketlens.sources.tables import Tables

ITEM_KEY = ("order_id", "order_item_id")
PAYMENT_KEY = ("order_id", "payment_sequential")
REVIEW_KEY = ("review_id", "order_id")


def customers(raw: DataFrame) -> DataFrame:
    """Stage customer address records (one per order), padding zip prefixes to five characters."""
    return raw.withColumn(
        "customer_zip_code_prefix", pad_zip("customer_zip_code_prefix")
    )


def sellers(raw: DataFrame) -> DataFrame:
    """Stage sellers, padding zip prefixes to five characters."""
    return raw.withColumn("seller_zip_code_prefix", pad_zip("seller_zip_code_prefix"))


def orders(raw: DataFrame) -> DataFrame:
    """Stage orders, renaming timestamps to ``*_at`` and flagging orders that count as revenue."""
    return raw.withColumn("is_completed", is_completed("order_status")).selectExpr(
        "order_id",
        "customer_id",
        "order_status",
        "is_completed",
        "order_purchase_timestamp AS purchased_at",
        "order_approved_at AS approved_at",
        "order_delivered_carrier_date AS delivered_to_carrier_at",
        "order_delivered_customer_date AS delivered_to_customer_at",
        "order_estimated_delivery_date AS estimated_delivery_at",
    )


def order_items(raw: DataFrame) -> DataFrame:
    """Stage order items (one per unit sold) with a surrogate key on order and item number."""
    primary_key = surrogate_key(*ITEM_KEY).alias("order_item_pk")
    return raw.select(primary_key, "*").withColumnRenamed(
        "shipping_limit_date", "shipping_limit_at"
    )


def order_payments(raw: DataFrame) -> DataFrame:
    """Stage payments with a surrogate key on order and payment number."""
    primary_key = surrogate_key(*PAYMENT_KEY).alias("order_payment_pk")
    return raw.select(primary_key, "*")


def order_reviews(raw: DataFrame) -> DataFrame:
    """Stage reviews, renaming timestamps to ``*_at`` and keeping duplicates."""
    return raw.withColumnsRenamed(
        {
            "review_creation_date": "review_created_at",
            "review_answer_timestamp": "review_answered_at",
        }
    )


def category_translation(raw: DataFrame) -> DataFrame:
    """Stage the mapping from source-language category names to English."""
    return raw.select("product_category_name", "product_category_name_english")


def products(raw: DataFrame, translation: DataFrame) -> DataFrame:
    """Stage products, adding the English category name where available."""
    return raw.join(translation, "product_category_name", "left").selectExpr(
        "product_id",
        "product_category_name",
        "product_category_name_english",
        "product_name_lenght AS product_name_length",
        "product_description_lenght AS product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


# Maps each model name to its transform and input tables.
STAGING_MODELS = {
    "stg_customers": (customers, ["raw_customers"]),
    "stg_sellers": (sellers, ["raw_sellers"]),
    "stg_orders": (orders, ["raw_orders"]),
    "stg_order_items": (order_items, ["raw_order_items"]),
    "stg_order_payments": (order_payments, ["raw_order_payments"]),
    "stg_order_reviews": (order_reviews, ["raw_order_reviews"]),
    "stg_products": (products, ["raw_products", "category_translation"]),
    "stg_category_translation": (category_translation, ["category_translation"]),
}


def build_staging_model(sources: Tables, model_name: str) -> DataFrame:
    """Build the named staging model from the given source tables."""
    transform, input_tables = STAGING_MODELS[model_name]
    return transform(*(sources[name] for name in input_tables))


def staging_models(sources: Tables) -> dict[str, DataFrame]:
    """Build all eight staging models, keyed by name."""
    return {
        model_name: build_staging_model(sources, model_name)
        for model_name in STAGING_MODELS
    }
