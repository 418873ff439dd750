"""Read input tables by name."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.storage import exists, read_table

Tables = Mapping[str, DataFrame]


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, falling back to the versioned table written by a loader."""
    parquet_path = f"{folder}/{name}.parquet"
    if exists(spark, parquet_path):
        return spark.read.schema(SCHEMAS[name]).parquet(parquet_path)
    return read_table(spark, f"{folder}/{name}", SCHEMAS[name])


class SourceFolder(dict[str, DataFrame]):
    """Lazily loaded mapping of a folder's input tables. Only accessed tables need to exist."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__()
        self._spark = spark
        self._folder = folder

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, read_source(self._spark, self._folder, name))
