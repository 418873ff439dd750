"""Incrementally aggregate daily GMV from a stream of order items."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.expressions import money_total, aliased_columns
from marketlens.metrics.cut import Cut
from marketlens.metrics.revenue import sales
from marketlens.models.marts import DerivedMarts
from marketlens.operators.lookups import prefilter_by_batch_keys
from marketlens.sources.tables import read_source
from marketlens.streaming.feeds import Feed, consume_feed
from marketlens.streaming.tables import MergeTable

_SCHEMA = "purchase_date date, items bigint, gmv decimal(22,2), freight decimal(22,2)"


def daily_gmv_table(spark: SparkSession, target: str) -> MergeTable:
    """Return the daily totals table, which is small enough to rewrite in full on each batch."""
    return MergeTable(spark, f"{target}/daily_gmv", _SCHEMA, _merge_daily_totals)


def stream_daily_gmv(
    spark: SparkSession, items: Feed, source: str, target: str
) -> DataFrame:
    """Add items to the totals for their order's local purchase date, however late they arrive.

    Orders are reloaded from ``source`` for every batch. Returns the updated table.
    """
    table = daily_gmv_table(spark, target)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        orders = prefilter_by_batch_keys(
            read_source(spark, source, "raw_orders"), "order_id", batch
        )
        marts = DerivedMarts(spark, {"raw_order_items": batch, "raw_orders": orders})
        daily_sales = sales(marts, Cut(grains=["day"]))
        totals = daily_sales.selectExpr(
            "period_start AS purchase_date", "items", "gmv", "freight"
        )
        table.commit(batch_id, totals)

    consume_feed(
        spark, items, "raw_order_items", f"{table.path}/_checkpoint", process_batch
    )
    return table.read()


def _merge_daily_totals(stored: DataFrame, batch: DataFrame) -> DataFrame:
    combined_df = stored.unionByName(batch)
    return combined_df.groupBy("purchase_date").agg(
        *aliased_columns(items="sum(items)"),
        money_total("sum(gmv)").alias("gmv"),
        money_total("sum(freight)").alias("freight"),
    )
