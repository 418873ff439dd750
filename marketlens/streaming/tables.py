"""Idempotent table sinks that commit batches sequentially, at most once per batch ID.

After every commit, ``read_table`` returns the table's exact contents with no merge-on-read.
"""

import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import create_literal_df, materialize
from marketlens.sources.storage import (
    PARTITION_PREFIX,
    current_data_folders,
    current_version,
    new_version_folder,
    write_version,
)

MIN_HASH_PARTITIONS = 64


def hash_partition_expr(spark: SparkSession, *key: str) -> str:
    """Build a ``part`` expression hashing ``key`` into at least as many partitions as a shuffle."""
    num_partitions = max(
        MIN_HASH_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return f"pmod(xxhash64({', '.join(key)}), {num_partitions})"


@dataclass(frozen=True)
class AppendTable:
    """A table that appends the rows of each batch."""

    spark: SparkSession
    path: str
    schema: str

    def last_batch(self) -> int:
        """Return the last committed batch ID, or -1 if there is none."""
        version = current_version(self.spark, self.path)
        return version.number if version else -1

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._rows(current_data_folders(self.spark, self.path))

    def commit(self, number: int, rows: DataFrame) -> None:
        """Commit ``rows`` as batch ``number``. Replaying the last committed batch is a no-op."""
        last_committed = self.last_batch()
        if number < last_committed:
            raise ValueError(
                f"{self.path} is past batch {number}; was its checkpoint lost?"
            )
        if number > last_committed:
            self._write(new_version_folder(self.path, number), rows)

    def _write(self, folder: str, rows: DataFrame) -> None:
        write_version(rows, folder, carried=current_data_folders(self.spark, self.path))

    def _rows(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


@dataclass(frozen=True)
class MergeTable(AppendTable):
    """A table with one row per key that uses ``merge`` to combine existing rows with each batch.

    ``part`` is an integer partition expression over the key. A batch reads and rewrites only the
    affected partitions and carries the others over. If the expression changes, the next batch
    rewrites all partitions, so a table can be repartitioned as it grows.
    """

    merge: Callable[[DataFrame, DataFrame], DataFrame]
    part: str = "0"

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` map to."""
        affected_paths, _ = self._divide_parts(self._part_names(rows))
        return self._rows(affected_paths)

    @property
    def _part_column(self) -> str:
        return f"{PARTITION_PREFIX}{zlib.crc32(self.part.encode()):08x}"

    def _write(self, folder: str, rows: DataFrame) -> None:
        rows = materialize(rows)
        if not (names := self._part_names(rows)):
            super()._write(folder, self._rows([]))
            return
        affected_paths, unaffected_paths = self._divide_parts(names)
        merged_df = self.merge(self._rows(affected_paths), rows).select(
            self._rows([]).columns
        )
        output_df = merged_df.selectExpr("*", f"{self.part} AS {self._part_column}")
        write_version(output_df, folder, self._part_column, carried=unaffected_paths)

    def _part_names(self, rows: DataFrame) -> set[str]:
        partition_values = rows.selectExpr(self.part).distinct().collect()
        return {f"{self._part_column}={value}" for (value,) in partition_values}

    def _divide_parts(self, names: set[str]) -> tuple[list[str], list[str]]:
        """Split the data folders into those that may overlap the named partitions and the rest."""
        affected_paths, unaffected_paths = [], []
        for path in current_data_folders(self.spark, self.path):
            name = path.rpartition("/")[2]
            is_unaffected = name.startswith(self._part_column) and name not in names
            (unaffected_paths if is_unaffected else affected_paths).append(path)
        return affected_paths, unaffected_paths
