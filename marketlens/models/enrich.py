"""Intermediate models that apply business rules between staging and the marts.

Every join is a left join on a unique key, so fact rows are never dropped or duplicated. There are
no broadcast hints: Spark broadcasts a side that is small at runtime, and otherwise splits
partitions skewed by a hot order, product or seller key.

With ``rescan``, deduplication steps first find the duplicate keys and shuffle only those records.
This costs extra scans, but pays off when all columns are needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketlens import rules
from marketlens.functions.business import (
    is_repeat_buyer,
    state_to_region,
    surrogate_key,
)
from marketlens.functions.calendar import to_local_time
from marketlens.functions.expressions import aliased_columns
from marketlens.models.staging import ITEM_KEY, PAYMENT_KEY, REVIEW_KEY
from marketlens.operators.lookups import split_duplicate_candidates
from marketlens.operators.ranking import keep_first

# Columns denormalized into the fact tables from each referenced table.
CUSTOMER_COLUMNS = ("customer_unique_id", "customer_state", "customer_region")
PRODUCT_COLUMNS = ("product_category_name", "product_department")
SELLER_COLUMNS = ("seller_state", "seller_region")
PURCHASE_COLUMNS = ("purchased_at", "is_completed")
REVIEW_COMMENTS = ("review_comment_title", "review_comment_message")

IS_INTRA_STATE = "customer_state = seller_state"

# Sort key for a customer's address records: latest purchase first, nulls last, ties by customer_id.
LATEST_RECORD_FIRST = """
    struct(last_purchased_at IS NULL, TIMESTAMP_NTZ'1970-01-01' - last_purchased_at, customer_id)"""


def look_up(rows: DataFrame, parent: DataFrame, key: str, *columns: str) -> DataFrame:
    """Left join ``columns`` from ``parent`` on ``key``; unmatched rows get nulls."""
    return rows.join(parent.select(key, *columns), key, "left")


def customers_with_region(customers: DataFrame) -> DataFrame:
    """Add ``customer_region`` to staged customers based on their state."""
    return customers.withColumn("customer_region", state_to_region("customer_state"))


def sellers_with_region(sellers: DataFrame) -> DataFrame:
    """Add ``seller_region`` to staged sellers based on their state."""
    return sellers.withColumn("seller_region", state_to_region("seller_state"))


def translate_product_categories(products: DataFrame) -> DataFrame:
    """Use the English category name for staged products, defaulting to uncategorized."""
    return (
        products.withColumnRenamed("product_category_name", "product_category_name_pt")
        .withColumnRenamed("product_category_name_english", "product_category_name")
        .fillna({"product_category_name": rules.UNCATEGORIZED})
    )


def products_categorized(products: DataFrame, departments: DataFrame) -> DataFrame:
    """Assign each staged product a non-null English category and department."""
    lookup = departments.withColumnRenamed(
        "product_category_name_english", "product_category_name"
    )
    return (
        translate_product_categories(products)
        .transform(look_up, lookup, "product_category_name", "product_department")
        .fillna({"product_department": rules.OTHER_DEPARTMENT})
    )


def add_order_measures(orders: DataFrame) -> DataFrame:
    """Add status flags, local purchase time and delivery measures to staged orders.

    Day counts are differences between UTC dates, while lateness compares full timestamps. An order
    estimated for midnight and delivered later that day is therefore late by 0 days.
    """
    is_delivered = "order_status = 'delivered'"
    is_late = "delivered_to_customer_at > estimated_delivery_at"
    days_since_purchase = "bigint(datediff(delivered_to_customer_at, purchased_at))"
    days_since_estimate = (
        "bigint(datediff(delivered_to_customer_at, estimated_delivery_at))"
    )
    return orders.withColumn(
        "purchased_at_sao_paulo", to_local_time("purchased_at")
    ).selectExpr(
        "*",
        f"{is_delivered} AS is_delivered",
        "order_status = 'canceled' AS is_canceled",
        f"if({is_delivered}, {days_since_purchase}, NULL) AS delivery_time_days",
        "bigint(datediff(delivered_to_carrier_at, approved_at)) AS carrier_handoff_days",
        f"if({is_delivered}, NOT {is_late}, NULL) AS is_on_time",
        f"if({is_delivered}, {is_late}, NULL) AS is_late",
        f"if({is_delivered} AND {is_late}, {days_since_estimate}, NULL) AS days_late",
    )


def orders_enriched(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Enrich staged orders with their measures and the customer's unique ID and location."""
    customer_lookup = customers_with_region(customers)
    # Derive the measures after the join to keep them out of the shuffle.
    df = add_order_measures(
        look_up(orders, customer_lookup, "customer_id", *CUSTOMER_COLUMNS)
    )
    return df.select(*df.drop(*CUSTOMER_COLUMNS).columns, *CUSTOMER_COLUMNS)


def item_amounts(items: DataFrame) -> DataFrame:
    """Return staged items with GMV, freight and their total, which is null if either is null."""
    return items.withColumn(
        "tov_amount", expr("price + freight_value")
    ).withColumnsRenamed({"price": "gmv_amount", "freight_value": "freight_amount"})


def order_items_enriched(
    items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Join staged items to the attributes of their enriched order, product and seller."""
    order_columns = (
        "customer_id",
        "order_status",
        "purchased_at_sao_paulo",
        *PURCHASE_COLUMNS,
    )
    lookup_columns = (
        *SELLER_COLUMNS,
        *PRODUCT_COLUMNS,
        *order_columns,
        *CUSTOMER_COLUMNS,
    )
    join_keys = ("order_id", "product_id", "seller_id")
    # Keep shuffled rows narrow: join orders last, as they add the most columns, and derive the
    # local time, surrogate key and total afterwards. Rows enter the final shuffle grouped by
    # seller, which compresses better than grouping by product.
    return (
        items.transform(look_up, products, "product_id", *PRODUCT_COLUMNS)
        .transform(look_up, sellers, "seller_id", *SELLER_COLUMNS)
        .transform(look_up, orders, "order_id", *order_columns, *CUSTOMER_COLUMNS)
        .withColumn("purchased_at_sao_paulo", to_local_time("purchased_at"))
        .select(*join_keys, *items.drop(*join_keys).columns, *lookup_columns)
        .withColumn("order_item_pk", surrogate_key(*ITEM_KEY))
        .withColumn("is_intra_state", expr(IS_INTRA_STATE))
        .transform(item_amounts)
    )


def payments_enriched(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Enrich staged payments with their order's purchase time and completed flag."""
    joined = look_up(payments, orders, "order_id", *PURCHASE_COLUMNS)
    return joined.withColumn("order_payment_pk", surrogate_key(*PAYMENT_KEY))


def earliest_reviews(
    reviews: DataFrame, *text_columns: str, rescan: bool = False
) -> DataFrame:
    """Deduplicate reviews, keeping the earliest created record for each review and order.

    Ties are broken by answer time, then score, then ``text_columns``, all ascending.
    """
    if rescan:
        unique, candidates = split_duplicate_candidates(reviews, *REVIEW_KEY)
        return unique.unionByName(earliest_reviews(candidates, *text_columns))
    sort_columns = (
        "review_created_at",
        "review_answered_at",
        "review_score",
        *text_columns,
    )
    return keep_first(
        reviews, REVIEW_KEY, ", ".join(f"{c} NULLS LAST" for c in sort_columns)
    )


def review_sentiment(
    reviews: DataFrame, *text_columns: str, rescan: bool = False
) -> DataFrame:
    """Deduplicate staged reviews and add sentiment flags, which are null if the score is null.

    Text columns are wide, so only those listed in ``text_columns`` are shuffled.
    """
    return earliest_reviews(reviews, *text_columns, rescan=rescan).selectExpr(
        *REVIEW_KEY,
        "review_score",
        f"review_score >= {rules.LOWEST_POSITIVE_SCORE} AS is_positive_review",
        f"review_score <= {rules.HIGHEST_NEGATIVE_SCORE} AS is_negative_review",
        *text_columns,
        "review_created_at",
        "review_answered_at",
    )


def reviews_deduped(
    reviews: DataFrame, orders: DataFrame, *text_columns: str, rescan: bool = False
) -> DataFrame:
    """Deduplicate reviews and add a surrogate key, order purchase time and completed flag."""
    deduplicated = review_sentiment(reviews, *text_columns, rescan=rescan)
    joined = look_up(deduplicated, orders, "order_id", *PURCHASE_COLUMNS)
    return joined.withColumn("review_pk", surrogate_key(*REVIEW_KEY))


def purchases_by_customer_id(orders: DataFrame) -> DataFrame:
    """Return each ``customer_id``'s first and last purchase, and whether any order completed."""
    return orders.groupBy("customer_id").agg(
        *aliased_columns(
            first_purchased_at="min(purchased_at)",
            last_purchased_at="max(purchased_at)",
            completed_order_count="max(if(is_completed, 1L, 0L))",
        )
    )


def purchases_by_person(records: DataFrame, *address_columns: str) -> DataFrame:
    """Aggregate address records by unique customer, keeping the latest ``address_columns``.

    Using a single aggregation lets Spark pre-aggregate hot keys, such as resellers, before the
    shuffle.
    """
    customers = records.groupBy("customer_unique_id").agg(
        *aliased_columns(
            latest=f"min_by(struct({', '.join(address_columns)}), {LATEST_RECORD_FIRST})",
            first_purchased_at="min(first_purchased_at)",
            last_purchased_at="max(last_purchased_at)",
            completed_order_count="coalesce(sum(completed_order_count), 0)",
        )
    )
    return customers.select("*", "latest.*").drop("latest")


def unique_customers(
    customers: DataFrame, orders: DataFrame, rescan: bool = False
) -> DataFrame:
    """Return each unique customer's latest address, first and last purchase, and repeat flag."""
    purchases = purchases_by_customer_id(orders)
    address_columns = ("customer_state", "customer_city", "customer_zip_code_prefix")
    unique, candidates = (
        split_duplicate_candidates(customers, "customer_unique_id")
        if rescan
        else (None, customers)
    )
    result = purchases_by_person(
        candidates.join(purchases, "customer_id", "left"), *address_columns
    )
    if unique is not None:
        unique_enriched = unique.join(purchases, "customer_id", "left").select(
            *result.columns
        )
        result = result.union(unique_enriched.fillna({"completed_order_count": 0}))
    return customers_with_region(result).withColumn(
        "is_repeat_buyer", is_repeat_buyer("completed_order_count")
    )
