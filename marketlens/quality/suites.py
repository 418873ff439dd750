"""Data test suites run during a build: 33 tests on the staging models and 38 on the marts."""

from marketlens import rules
from marketlens.models.marts import DEPARTMENTS_TABLE
from marketlens.quality.runner import (
    accepted_values,
    not_null,
    primary_key,
    relationships,
)

REGIONS = (*rules.REGION_STATES, rules.UNKNOWN_REGION)
SCORES = tuple(sorted(rules.SCORE_LABELS))

STAGING_TESTS = (
    *primary_key("stg_customers", "customer_id"),
    *not_null("stg_customers", "customer_unique_id"),
    *primary_key("stg_orders", "order_id"),
    *not_null("stg_orders", "customer_id"),
    *relationships("stg_orders", customer_id="stg_customers"),
    *accepted_values("stg_orders", "order_status", rules.ORDER_STATUSES),
    *primary_key("stg_order_items", "order_item_pk"),
    *not_null(
        "stg_order_items", "order_id", "order_item_id", "product_id", "seller_id"
    ),
    *relationships(
        "stg_order_items",
        order_id="stg_orders",
        product_id="stg_products",
        seller_id="stg_sellers",
    ),
    *primary_key("stg_order_payments", "order_payment_pk"),
    *not_null("stg_order_payments", "order_id"),
    *relationships("stg_order_payments", order_id="stg_orders"),
    *accepted_values("stg_order_payments", "payment_type", rules.PAYMENT_TYPES),
    *not_null("stg_order_reviews", "review_id", "order_id"),
    *relationships("stg_order_reviews", order_id="stg_orders"),
    *accepted_values("stg_order_reviews", "review_score", SCORES),
    *primary_key("stg_products", "product_id"),
    *primary_key("stg_sellers", "seller_id"),
    *primary_key("stg_category_translation", "product_category_name"),
    *not_null("stg_category_translation", "product_category_name_english"),
)

MART_TESTS = (
    *primary_key("dim_products", "product_id"),
    *not_null("dim_products", "product_category_name", "product_department"),
    *accepted_values(
        "dim_products",
        "product_department",
        [rules.OTHER_DEPARTMENT],
        or_listed_in=DEPARTMENTS_TABLE,
    ),
    *primary_key("dim_customers", "customer_unique_id"),
    *accepted_values("dim_customers", "customer_region", REGIONS),
    *primary_key("dim_sellers", "seller_id"),
    *accepted_values("dim_sellers", "seller_region", REGIONS),
    *primary_key("dim_dates", "date_day"),
    *primary_key("fct_order_items", "order_item_pk"),
    *not_null(
        "fct_order_items",
        "order_id",
        "product_id",
        "seller_id",
        "is_completed",
        "gmv_amount",
    ),
    *relationships(
        "fct_order_items",
        product_id="dim_products",
        seller_id="dim_sellers",
        customer_unique_id="dim_customers",
    ),
    *primary_key("fct_orders", "order_id"),
    *not_null("fct_orders", "is_completed"),
    *relationships("fct_orders", customer_unique_id="dim_customers"),
    *accepted_values("fct_orders", "order_status", rules.ORDER_STATUSES),
    *primary_key("fct_order_reviews", "review_pk"),
    *not_null("fct_order_reviews", "order_id"),
    *relationships("fct_order_reviews", order_id="fct_orders"),
    *accepted_values("fct_order_reviews", "review_score", SCORES),
    *primary_key("fct_order_payments", "order_payment_pk"),
    *not_null("fct_order_payments", "order_id"),
    *relationships("fct_order_payments", order_id="fct_orders"),
    *accepted_values("fct_order_payments", "payment_type", rules.PAYMENT_TYPES),
)
