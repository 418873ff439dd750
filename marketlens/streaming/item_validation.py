"""Validate streaming order items, publishing valid rows and quarantining invalid ones."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.expressions import money_total, aliased_columns
from marketlens.operators.lookups import prefilter_by_batch_keys
from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.tables import SourceFolder, Tables
from marketlens.streaming.feeds import Feed, consume_feed
from marketlens.streaming.tables import AppendTable

# Maps each rejection reason to its SQL predicate. Reasons are reported in this order.
REJECTION_RULES = {
    "unknown_order": "known_order_id IS NULL",
    "null_product": "product_id IS NULL",
    "unknown_product": "product_id IS NOT NULL AND known_product_id IS NULL",
    "null_seller": "seller_id IS NULL",
    "unknown_seller": "seller_id IS NOT NULL AND known_seller_id IS NULL",
    "null_price": "price IS NULL",
}
_PARENT_TABLES = {
    "seller_id": "raw_sellers",
    "product_id": "raw_products",
    "order_id": "raw_orders",
}


def accepted_items_table(spark: SparkSession, target: str) -> AppendTable:
    """Return the table of items that passed validation."""
    return AppendTable(spark, f"{target}/accepted_items", SCHEMAS["raw_order_items"])


def quarantined_items_table(spark: SparkSession, target: str) -> AppendTable:
    """Return the table of items that failed validation, with their rejection ``reasons``."""
    schema = f"{SCHEMAS['raw_order_items']}, reasons string"
    return AppendTable(spark, f"{target}/quarantined_items", schema)


def with_rejection_reasons(items: DataFrame, sources: Tables) -> DataFrame:
    """Add a column of comma-separated rejection ``reasons``, empty for valid items."""
    joined_df = items
    for key, parent_table in _PARENT_TABLES.items():
        parent_keys = prefilter_by_batch_keys(
            sources[parent_table], key, items
        ).selectExpr(key, f"true AS known_{key}")
        joined_df = joined_df.join(parent_keys, key, "left")
    reason_exprs = ", ".join(
        f"if({rule}, '{reason}', NULL)" for reason, rule in REJECTION_RULES.items()
    )
    return joined_df.selectExpr(
        *items.columns, f"concat_ws(',', {reason_exprs}) AS reasons"
    )


def stream_item_validation(
    spark: SparkSession, items: Feed, source: str, target: str
) -> DataFrame:
    """Route each incoming item exactly once to the accepted or quarantine table.

    Orders, products and sellers are reloaded from ``source`` for every batch. Returns the row count
    and total price by ``destination`` and ``reasons`` over the full contents of both tables.
    """
    accepted_table = accepted_items_table(spark, target)
    quarantine_table = quarantined_items_table(spark, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = with_rejection_reasons(
            batch_df, SourceFolder(spark, source)
        ).persist()
        try:
            accepted_table.commit(
                batch_id, validated_df.filter("reasons = ''").drop("reasons")
            )
            quarantine_table.commit(batch_id, validated_df.filter("reasons <> ''"))
        finally:
            validated_df.unpersist()

    consume_feed(
        spark,
        items,
        "raw_order_items",
        f"{accepted_table.path}/_checkpoint",
        process_batch,
    )
    return (
        accepted_table.read()
        .selectExpr("'accepted' AS destination", "'none' AS reasons", "price")
        .union(quarantine_table.read().selectExpr("'quarantine'", "reasons", "price"))
        .groupBy("destination", "reasons")
        .agg(
            *aliased_columns(row_count="count(*)"),
            money_total("sum(price)").alias("price_total"),
        )
    )
