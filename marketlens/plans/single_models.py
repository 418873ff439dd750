"""Build individual models directly from a source folder to inspect a step or refresh a mart."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.models import enrich
from marketlens.models.marts import DerivedMarts, StoredMarts
from marketlens.models.staging import REVIEW_KEY, build_staging_model
from marketlens.session import resolve_output_dir
from marketlens.sources.tables import SourceFolder


def build_mart(
    spark: SparkSession, source: str, name: str, target: str | None = None
) -> DataFrame:
    """Build one mart, replace its previous version in ``target``, and return the stored table."""
    df = DerivedMarts(spark, SourceFolder(spark, source)).for_storage(name)
    return StoredMarts(spark, resolve_output_dir(spark, target)).store(name, df)


def fct_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the order fact table: unique customer, region, status flags and delivery measures."""
    return build_mart(spark, source, "fct_orders", target)


def fct_order_items(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the item fact table: amounts with order, customer, product and seller attributes."""
    return build_mart(spark, source, "fct_order_items", target)


def fct_order_payments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the payment fact table: every payment with its order's date and completed flag."""
    return build_mart(spark, source, "fct_order_payments", target)


def fct_order_reviews(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the review fact table: the earliest record per review and order, with its sentiment."""
    return build_mart(spark, source, "fct_order_reviews", target)


def dim_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the customer dimension: each unique customer with latest address and repeat flag."""
    return build_mart(spark, source, "dim_customers", target)


def dim_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the product dimension, with English category and department."""
    return build_mart(spark, source, "dim_products", target)


def dim_sellers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the seller dimension, with region and padded postal prefix."""
    return build_mart(spark, source, "dim_sellers", target)


def stg_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return customer address records with padded postal prefixes."""
    return build_staging_model(SourceFolder(spark, source), "stg_customers")


def stg_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Return sellers with padded postal prefixes."""
    return build_staging_model(SourceFolder(spark, source), "stg_sellers")


def stg_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return orders with renamed lifecycle timestamps and the completed flag."""
    return build_staging_model(SourceFolder(spark, source), "stg_orders")


def stg_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Return order items with their surrogate key."""
    return build_staging_model(SourceFolder(spark, source), "stg_order_items")


def stg_order_payments(spark: SparkSession, source: str) -> DataFrame:
    """Return payments with their surrogate key."""
    return build_staging_model(SourceFolder(spark, source), "stg_order_payments")


def stg_order_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Return reviews with renamed timestamps, without deduplicating."""
    return build_staging_model(SourceFolder(spark, source), "stg_order_reviews")


def stg_category_translation(spark: SparkSession, source: str) -> DataFrame:
    """Return each source-language category with its English name, if available."""
    return build_staging_model(SourceFolder(spark, source), "stg_category_translation")


def stg_products(spark: SparkSession, source: str) -> DataFrame:
    """Return products with their English category name."""
    return build_staging_model(SourceFolder(spark, source), "stg_products")


def customers_with_region(spark: SparkSession, source: str) -> DataFrame:
    """Return customer address records with the region derived from their state."""
    return enrich.customers_with_region(stg_customers(spark, source))


def sellers_with_region(spark: SparkSession, source: str) -> DataFrame:
    """Return sellers with the region derived from their state."""
    return DerivedMarts(spark, SourceFolder(spark, source)).enriched("dim_sellers")


def products_categorized(spark: SparkSession, source: str) -> DataFrame:
    """Return products with English category, department and all listing attributes."""
    return DerivedMarts(spark, SourceFolder(spark, source)).enriched("dim_products")


def orders_enriched(spark: SparkSession, source: str) -> DataFrame:
    """Return orders with customer, location, status flags, local time and delivery measures."""
    return DerivedMarts(spark, SourceFolder(spark, source)).enriched("fct_orders")


def order_items_enriched(spark: SparkSession, source: str) -> DataFrame:
    """Return order items with their shipping deadline and order, product and seller attributes."""
    return DerivedMarts(spark, SourceFolder(spark, source)).enriched("fct_order_items")


def reviews_deduped(spark: SparkSession, source: str) -> DataFrame:
    """Return the earliest record per review and order, with text, sentiment and order fields."""
    reviews = stg_order_reviews(spark, source)
    orders = stg_orders(spark, source)
    return enrich.reviews_deduped(reviews, orders, *enrich.REVIEW_COMMENTS)


def review_comments(spark: SparkSession, source: str) -> DataFrame:
    """Return deduplicated reviews that have a title or message, with the late delivery flag."""
    orders = enrich.add_order_measures(stg_orders(spark, source))
    return (
        enrich.earliest_reviews(
            stg_order_reviews(spark, source), *enrich.REVIEW_COMMENTS
        )
        .filter(" OR ".join(f"{column} <> ''" for column in enrich.REVIEW_COMMENTS))
        .transform(enrich.look_up, orders, "order_id", "is_late")
        .select(*REVIEW_KEY, "review_score", *enrich.REVIEW_COMMENTS, "is_late")
    )
