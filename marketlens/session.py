"""Helpers for Spark session setup, checkpointing and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

# Performance tuning only: jobs return the same results without these settings.
RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every build-side partition fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A build or a question run generates far more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of each column expression takes several round trips to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "marketlens") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the configuration of ``spark`` but without its temporary views."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def copy_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Return ``df`` bound to ``spark``, which must belong to the same Spark application."""
    view_name = f"marketlens_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors reach and that outlives them: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and is then given a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-"))
    return spark.sparkContext.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, target: str | None = None) -> str:
    """Return ``target`` if given, otherwise a unique path under the checkpoint directory."""
    return target or f"{get_checkpoint_dir(spark)}/marketlens-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that executor loss cannot change its rows."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame. Arrow embeds the rows in the plan, so no Python worker starts."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent jobs concurrently so that straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}
