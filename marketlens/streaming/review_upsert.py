"""Upsert streaming reviews, keeping the earliest record for each review and order."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.models import staging
from marketlens.models.enrich import REVIEW_COMMENTS, earliest_reviews
from marketlens.streaming.feeds import Feed, consume_feed
from marketlens.streaming.tables import MergeTable, hash_partition_expr

_SCHEMA = """
    review_id string, order_id string, review_score int, review_created_at timestamp_ntz,
    review_answered_at timestamp_ntz"""


def earliest_reviews_table(spark: SparkSession, target: str) -> MergeTable:
    """Return the deduplicated reviews table, with one row per review and order."""

    def merge(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return earliest_reviews(existing_df.unionByName(batch_df))

    partition_expr = hash_partition_expr(spark, *staging.REVIEW_KEY)
    return MergeTable(
        spark, f"{target}/earliest_reviews", _SCHEMA, merge, partition_expr
    )


def stream_review_upsert(spark: SparkSession, reviews: Feed, target: str) -> DataFrame:
    """Upsert each batch, keeping the earliest record per key regardless of arrival order.

    Returns the updated table.
    """
    table = earliest_reviews_table(spark, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores = staging.order_reviews(batch_df).drop(*REVIEW_COMMENTS)
        table.commit(batch_id, scores)

    consume_feed(
        spark, reviews, "raw_order_reviews", f"{table.path}/_checkpoint", process_batch
    )
    return table.read()
