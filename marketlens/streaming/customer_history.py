"""Incrementally maintain each customer's purchase history without rereading earlier orders."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.business import is_repeat_buyer
from marketlens.functions.expressions import aliased_columns
from marketlens.models import staging
from marketlens.models.enrich import purchases_by_person, purchases_by_customer_id
from marketlens.operators.lookups import prefilter_by_batch_keys
from marketlens.session import materialize
from marketlens.streaming.tables import MergeTable, hash_partition_expr

_PERSON_KEY = "customer_unique_id"
_RECORD_COLUMNS = (_PERSON_KEY, "customer_id", "customer_state")
_PURCHASES_SCHEMA = """
    customer_state string, first_purchased_at timestamp_ntz, last_purchased_at timestamp_ntz,
    completed_order_count bigint"""


def merge_customer_history(
    batches: Iterable[DataFrame], customers: DataFrame, target: str
) -> DataFrame:
    """Merge batches of raw orders sequentially and return the updated customer history."""
    for orders in batches:
        merge_order_batch(orders, customers, target)
    return customer_history_table(customers.sparkSession, target).read()


def merge_order_batch(orders: DataFrame, customers: DataFrame, target: str) -> None:
    """Merge raw orders from any date range into ``<target>/customer_history``.

    First updates ``<target>/customer_records``, which has one row per address record, then
    recomputes the affected customers from their records. Records hold only min/max aggregates, so
    the merge is idempotent and a batch can safely be replayed after a restart.
    """
    spark = orders.sparkSession
    customer_lookup = prefilter_by_batch_keys(customers, "customer_id", orders).dropna(
        subset=_PERSON_KEY
    )
    record_updates = materialize(
        purchases_by_customer_id(staging.orders(orders)).join(
            customer_lookup.select(*_RECORD_COLUMNS), "customer_id"
        )
    )
    records_table = _records_table(spark, target)
    records_table.commit(records_table.last_batch() + 1, record_updates)

    affected_records = records_table.read_near(record_updates).join(
        record_updates, _PERSON_KEY, "left_semi"
    )
    history_updates = purchases_by_person(
        affected_records, "customer_state"
    ).withColumn("is_repeat_buyer", is_repeat_buyer("completed_order_count"))
    history_table = customer_history_table(spark, target)
    history_table.commit(history_table.last_batch() + 1, history_updates)


def customer_history_table(spark: SparkSession, target: str) -> MergeTable:
    """Return the history table, with one row per unique customer who has placed an order."""

    def upsert(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return existing_df.join(batch_df, _PERSON_KEY, "left_anti").unionByName(
            batch_df
        )

    schema = f"{_PERSON_KEY} string, {_PURCHASES_SCHEMA}, is_repeat_buyer boolean"
    path = f"{target}/customer_history"
    return MergeTable(
        spark, path, schema, upsert, hash_partition_expr(spark, _PERSON_KEY)
    )


def _records_table(spark: SparkSession, target: str) -> MergeTable:
    def merge_aggregates(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        aggregates = aliased_columns(
            first_purchased_at="min(first_purchased_at)",
            last_purchased_at="max(last_purchased_at)",
            completed_order_count="max(completed_order_count)",
        )
        return (
            existing_df.unionByName(batch_df).groupBy(*_RECORD_COLUMNS).agg(*aggregates)
        )

    schema = f"{_PERSON_KEY} string, customer_id string, {_PURCHASES_SCHEMA}"
    path = f"{target}/customer_records"
    return MergeTable(
        spark, path, schema, merge_aggregates, hash_partition_expr(spark, _PERSON_KEY)
    )
