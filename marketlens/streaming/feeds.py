"""Read a landing folder as a stream."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Feed:
    """A landing folder that receives Parquet files for one table.

    By default, a job processes the available files and returns. With a trigger interval such as
    ``every="5 minutes"``, it keeps running.
    """

    folder: str
    files_per_batch: int = 1000
    every: str | None = None


def consume_feed(
    spark: SparkSession,
    feed: Feed,
    table_name: str,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each new micro-batch of the input table and its batch ID.

    After a restart, the unfinished batch is replayed with the same ID. ``process_batch`` receives
    a static DataFrame, so batch metrics work unchanged and adaptive query execution can optimize
    their joins for size and skew.
    """
    trigger = {"processingTime": feed.every} if feed.every else {"availableNow": True}
    query = (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", feed.files_per_batch)
        # By default, Spark ignores files more than a week older than the newest one.
        .option("maxFileAge", "36500d")
        .parquet(feed.folder)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
