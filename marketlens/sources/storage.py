"""Versioned tables stored as numbered Parquet folders. The latest committed version is current.

Every write goes to a new folder under the table path and becomes visible when Spark commits it
with a ``_SUCCESS`` marker. On any file system, readers see the previous version until the new one
is complete and never read an interrupted write. A version can carry over data from earlier ones
by listing their folders in a manifest. Nothing is deleted here; ``superseded_folders`` lists what
a retention job can remove. Concurrent writes to the same table are not supported.
"""

import re
import uuid
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_VERSION_NAME = re.compile(r"(\d+)-[0-9a-f]+")
_CARRIED = "_CARRIED"
_WRITE_SUCCESS_FILE = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Keys dominate table size, and the default Snappy codec compresses random strings poorly.
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
_KEY_SUFFIXES = ("_id", "_pk")

# Partition columns with this prefix only control file layout and are hidden from readers.
PARTITION_PREFIX = "_part_"


@dataclass(frozen=True, order=True)
class Version:
    """A table version created by a single write. Versions sort from oldest to newest."""

    number: int
    path: str


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the file and subfolder names in ``folder``, or an empty list if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, folder)
    if not file_system.exists(jvm_path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(jvm_path)]


def current_version(spark: SparkSession, table: str) -> Version | None:
    """Return the latest committed version, or None if there is none."""
    versions = reversed(_list_all_versions(spark, table))
    return next((v for v in versions if exists(spark, f"{v.path}/_SUCCESS")), None)


def current_data_folders(spark: SparkSession, table: str) -> list[str]:
    """List the current version's data folders, including those referenced by its manifest."""
    if (version := current_version(spark, table)) is None:
        return []
    names = list_directory(spark, version.path)
    partitions = [
        f"{version.path}/{name}" for name in names if name.startswith(PARTITION_PREFIX)
    ]
    carried = (
        _read_text(spark, f"{version.path}/{_CARRIED}").split()
        if _CARRIED in names
        else []
    )
    return [*(f"{table}/{path}" for path in carried), *(partitions or [version.path])]


def superseded_folders(spark: SparkSession, table: str) -> list[str]:
    """List the folders from older versions that the current version no longer references."""
    current = current_version(spark, table)
    referenced = set(current_data_folders(spark, table))
    referenced_parents = {path.rpartition("/")[0] for path in referenced}
    folders = []
    for version in (
        v for v in _list_all_versions(spark, table) if current and v < current
    ):
        if version.path in referenced_parents:
            names = list_directory(spark, version.path)
            folders += [
                f"{version.path}/{name}"
                for name in names
                if name.startswith(PARTITION_PREFIX)
            ]
        else:
            folders.append(version.path)
    return sorted(set(folders) - referenced)


def new_version_folder(table: str, version_number: int) -> str:
    """Generate a version folder path that is unique to each write attempt, including retries."""
    return f"{table}/{version_number:08d}-{uuid.uuid4().hex[:12]}"


def next_version_folder(spark: SparkSession, table: str) -> str:
    """Generate the folder path for the table's next version."""
    versions = _list_all_versions(spark, table)
    return new_version_folder(table, versions[-1].number + 1 if versions else 0)


def write_version(
    rows: DataFrame,
    folder: str,
    partition_by: str | None = None,
    carried: Sequence[str] = (),
    rebalance: bool = True,
) -> None:
    """Write a version containing ``rows`` and referencing the ``carried`` folders of earlier ones.

    Partitions are rebalanced to split large ones and avoid small files. Disabling ``rebalance``
    skips the shuffle, so each task writes a file to every partition it has rows for.
    """
    if partition_by and rebalance:
        rows = rows.hint("rebalance", partition_by)
    writer = rows.write.options(**_COMPRESSION, **_dictionary_options(rows))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if carried:
        table = folder.rpartition("/")[0]
        manifest = "\n".join(path.removeprefix(f"{table}/") for path in carried)
        _write_text(rows.sparkSession, f"{folder}/{_CARRIED}", manifest)
        writer = writer.mode("append")
    writer.option(_WRITE_SUCCESS_FILE, "true").parquet(folder)


def replace_table(
    rows: DataFrame, table: str, partition_by: str | None = None, rebalance: bool = True
) -> DataFrame:
    """Overwrite a table with ``rows`` and return a DataFrame over the written data."""
    folder = next_version_folder(rows.sparkSession, table)
    write_version(rows, folder, partition_by, rebalance=rebalance)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    if partition_by and not any(
        "=" in name for name in list_directory(rows.sparkSession, folder)
    ):
        # An empty partitioned write has no data files, so rewrite unpartitioned to keep the schema.
        return replace_table(written_df, table)
    return written_df


def read_table(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """Read the current version of a table."""
    folders = current_data_folders(spark, table)
    if not folders:
        raise FileNotFoundError(f"no finished version of a table in {table}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*folders)


def _dictionary_options(rows: DataFrame) -> dict[str, str]:
    """Disable dictionary encoding for high-cardinality columns: keys, timestamps and decimals."""
    return {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in rows.dtypes
        if name.endswith(_KEY_SUFFIXES) or dtype.startswith(("timestamp", "decimal"))
    }


def _list_all_versions(spark: SparkSession, table: str) -> list[Version]:
    matches = filter(None, map(_VERSION_NAME.fullmatch, list_directory(spark, table)))
    return sorted(Version(int(match[1]), f"{table}/{match[0]}") for match in matches)


def _read_text(spark: SparkSession, path: str) -> str:
    file_system, jvm_path = hadoop_path(spark, path)
    with closing(file_system.open(jvm_path)) as stream:
        return stream.readAllBytes().decode()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, jvm_path = hadoop_path(spark, path)
    with closing(file_system.create(jvm_path, False)) as stream:
        stream.write(text.encode())
