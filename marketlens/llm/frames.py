"""Spark utilities shared by the operators."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_distinct,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from marketlens.llm.arrays import unpack_bytes
from marketlens.operators.lookups import prefilter_by_batch_keys
from marketlens.session import materialize, resolve_output_dir

Batches = Iterator[pa.RecordBatch]
Kernel = Callable[[pa.Array], pa.Array]

BATCH_BYTES = 2**20
MAX_BROADCAST_BYTES = 120 * 2**20
EXAMPLES_PER_SHARD = 2500

_SLICE_LENGTH = 2**15
_HASH_ENTRY_BYTES = 72
_BLOOM_FILTER_WORDS = 2**20


def resolve_tokenizer_path(name: str) -> Path:
    """Resolve ``name`` relative to ``TOKENIZER_DIR`` unless it is already an absolute path."""
    return (
        Path(name) if os.path.isabs(name) else Path(os.environ["TOKENIZER_DIR"], name)
    )


def text_or_empty(text: Column | str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def pack_passthrough_columns() -> Column:
    """Pack all columns except ``text`` into the struct ``row`` to avoid name collisions."""
    # Blank the text instead of dropping it, because a struct must keep at least one field.
    return struct("*").withField("text", lit("")).alias("row")


def unpack_with_results(rows: DataFrame, **results: Column) -> DataFrame:
    """Unpack the struct built by ``pack_passthrough_columns`` and append ``results``.

    Results replace passthrough columns with the same name.
    """
    packed_columns = rows.schema["row"].dataType.names
    passthrough_columns = [
        name for name in packed_columns if name.lower() not in ("text", *results)
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in passthrough_columns),
        *(value.alias(name) for name, value in results.items()),
    )


def hash_fraction(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudorandom value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def slice_by_bytes(values: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized value gets its own slice."""
    _, offsets = unpack_bytes(values)
    start = 0
    while start < len(values):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        yield slice(start, stop := max(max_stop, start + 1))
        start = stop


def split_batches(
    batches: Batches, column: str, max_bytes: int = BATCH_BYTES
) -> Batches:
    """Split record batches by the byte size of ``column``, using ``slice_by_bytes``."""
    for batch in batches:
        yield from (batch[rows] for rows in slice_by_bytes(batch[column], max_bytes))


def kernel_udf(
    make_kernel: Callable[[], Kernel], result_type: str, max_bytes: int = BATCH_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that builds its kernel once per task and runs it on bounded batches."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for values in batches:
            yield from (
                kernel(values[rows]) for rows in slice_by_bytes(values, max_bytes)
            )

    return arrow_udf(apply_kernel, result_type)


def store(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Like ``materialize``, but write Parquet for smaller output and downstream column pruning."""
    output_dir = resolve_output_dir(rows.sparkSession)
    rows.write.partitionBy(*partition_by).parquet(output_dir, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)


def broadcast_if_small(rows: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits the broadcast limit; otherwise joins will shuffle.

    ``rows`` should already be materialized.
    """
    return broadcast(rows) if _fits_broadcast(rows, row_bytes) else rows


def prefiltered_join(
    large_df: DataFrame,
    small_df: DataFrame,
    key: str,
    row_bytes: int,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or semi join, dropping most unmatched ``large_df`` rows before any shuffle.

    ``small_df`` should already be materialized. It is broadcast if it fits the broadcast limit;
    otherwise a fixed-size Bloom filter of its join keys is broadcast instead.
    """
    if _fits_broadcast(small_df, row_bytes):
        return large_df.join(broadcast(small_df), key, how)
    return prefilter_by_batch_keys(large_df, key, small_df, _BLOOM_FILTER_WORDS).join(
        small_df, key, how
    )


def sum_partition_vectors(
    rows: DataFrame,
    aggregate_partition: Callable[[Batches], np.ndarray],
    size: int,
    dtype: str,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``aggregate_partition`` returns for each partition.

    The vectors are summed slice by slice in a shuffle, so the driver collects only one vector.
    """
    schema = "start long, values binary"

    def emit_slices(batches: Batches) -> Batches:
        vector = aggregate_partition(batches).astype(dtype, copy=False)
        for start in range(0, size, _SLICE_LENGTH):
            if (values := vector[start : start + _SLICE_LENGTH]).any():
                yield pa.record_batch({"start": [start], "values": [values.tobytes()]})

    def sum_slices(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = (part.as_buffer() for batch in batches for part in batch["values"])
        values = sum(np.frombuffer(part, dtype) for part in parts)
        yield pa.record_batch({"start": [key[0].as_py()], "values": [values.tobytes()]})

    total = np.zeros(size, dtype)
    sums = (
        rows.mapInArrow(emit_slices, schema)
        .groupBy("start")
        .applyInArrow(sum_slices, schema)
        .toArrow()
    )
    for start, values in zip(sums["start"].to_pylist(), sums["values"]):
        total[start : start + _SLICE_LENGTH] = np.frombuffer(values.as_buffer(), dtype)
    return total


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``doc_id``, ``label`` and ``text`` in shuffled shards.

    Sampling is based on a hash of the id. Null ids and labels other than 0 or 1 are dropped.
    Duplicate ids are resolved by taking the highest label and the lexicographically greatest text.
    """
    valid_labels = labels.select("doc_id", "label").filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    # Downsample first to keep the sort small regardless of the number of labels.
    [n_labelled] = valid_labels.agg(count_distinct("doc_id")).first()
    sampled_labels = (
        valid_labels.filter(
            hash_fraction("doc_id") * n_labelled < 2 * max_examples + 100
        )
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(hash_fraction("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(text_or_empty("text")).alias("text"))
        .repartition(1 + min(n_labelled, max_examples) // EXAMPLES_PER_SHARD, "doc_id")
        .sortWithinPartitions(hash_fraction("doc_id"))
    )


def _fits_broadcast(rows: DataFrame, row_bytes: Column | int) -> bool:
    [estimated_bytes] = rows.agg(F.sum(lit(row_bytes) + _HASH_ENTRY_BYTES)).first()
    return (estimated_bytes or 0) <= MAX_BROADCAST_BYTES
