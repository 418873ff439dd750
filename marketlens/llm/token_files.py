"""Store a tokenized corpus as binary record files, with an offset index for random access.

A corpus directory contains ``shards``, files in the format defined by the ``records`` module, and
``index``, a Parquet table with one row per record. Each task attempt writes its shard under a
unique name, and only the attempt that Spark commits is indexed. An executor failure can therefore
leave an orphaned file, but never a partial or duplicate record.

Executors access shards through Arrow, so the directory can be on any file system Arrow supports.
"""

import math
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from marketlens.llm.arrays import lengths_to_offsets, pack_bytes, pack_lists
from marketlens.llm.frames import Batches, split_batches, text_or_empty
from marketlens.llm.records import CorruptRecordError, frame_record, parse_records
from marketlens.llm.subwords import TextEncoder
from marketlens.llm.words import CACHE_BATCH_BYTES
from marketlens.sources.storage import hadoop_path

SHARD_BYTES = 128 * 2**20

_INDEX_SCHEMA = "doc_id long, shard long, file string, offset long, size long, start long, n_tokens long"
_BYTES_PER_READ = 4 * 2**20


def write_token_files(
    docs: DataFrame,
    corpus_dir: str,
    encoder: TextEncoder,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Write one record per (``doc_id``, ``text``) row: all its token ids, followed by ``end_id``.

    Records are sorted by ascending ``doc_id`` within and across shards, each covering about
    ``shard_bytes`` of text. Null ids sort first, ties are broken by a hash of the text, and
    duplicate rows are kept. A null or empty text produces only ``end_id``. Other columns are
    ignored, and an empty input gives an empty index. Fails if the directory already has a corpus.
    """
    spark = docs.sparkSession
    df = docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    [text_bytes] = df.agg(F.sum(octet_length("text"))).first()
    shards_uri = _resolve_shard_uri(spark, corpus_dir)
    id_type = np.dtype("<u2" if max(encoder.largest_id, end_id) < 2**16 else "<u4")

    def write_shard(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name = f"{shard_id:06d}-{uuid.uuid4().hex}.records"
        file_system, path = FileSystem.from_uri(shards_uri)
        file_system.create_dir(path)
        encode, tokens_written = encoder.start(), 0
        with file_system.open_output_stream(f"{path}/{file_name}") as file:
            for batch in split_batches(
                chain([first_batch], batches), "text", CACHE_BATCH_BYTES
            ):
                ids, token_offsets = encode(batch["text"])
                ids = np.insert(ids.astype(id_type), token_offsets[1:], end_id)
                token_offsets = token_offsets + np.arange(len(token_offsets))
                sequences = np.split(ids, token_offsets[1:-1])
                records = list(
                    map(frame_record, batch["doc_id"].to_pylist(), sequences)
                )
                sizes = np.array(list(map(len, records)))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": pa.repeat(shard_id, len(batch)),
                        "file": pa.repeat(file_name, len(batch)),
                        "offset": file.tell() + lengths_to_offsets(sizes)[:-1],
                        "size": sizes,
                        "start": tokens_written + token_offsets[:-1],
                        "n_tokens": np.diff(token_offsets),
                    }
                )
                file.write(b"".join(records))
                tokens_written += len(ids)

    # Salt with the input partition id so a heavily duplicated row can span several shards.
    sort_keys = ["doc_id", xxhash64("text"), "origin"]
    (
        df.withColumn("origin", spark_partition_id())
        .repartitionByRange(_task_count(spark, text_bytes, shard_bytes), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_shard, _INDEX_SCHEMA)
        .write.parquet(f"{corpus_dir}/index")
    )


def read_index(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each record's ``doc_id``, ``shard``, ``file``, byte ``offset`` and ``size``,
    ``n_tokens`` and ``start`` (its global token offset in the corpus).
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{corpus_dir}/index")
    shard_totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_offsets = shard_totals.selectExpr(
        "shard", "sum(total) OVER (ORDER BY shard) - total AS shift"
    )
    return (
        index.join(shard_offsets, "shard")
        .withColumn("start", expr("start + shift"))
        .drop("shift")
    )


def read_token_files(
    spark: SparkSession,
    corpus_dir: str,
    entries: DataFrame | None = None,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``ids`` for all records, or the given ``read_index`` rows.

    Records are returned in file order, or shuffled deterministically by ``shuffle_seed``. Reads of
    contiguous records are coalesced. A corrupt record fails the job with an error naming its file.
    ``ids`` is an array, or if ``packed``, a binary value of little-endian unsigned 32-bit integers.
    """
    entries = read_index(spark, corpus_dir) if entries is None else entries
    [total_bytes] = entries.agg(F.sum("size")).first()
    shards_uri = _resolve_shard_uri(spark, corpus_dir)
    sort_key = (
        col("start") if shuffle_seed is None else xxhash64(lit(shuffle_seed), "start")
    )
    pack, ids_type = (pack_bytes, "binary") if packed else (pack_lists, "array<int>")

    def read_partition(batches: Batches) -> Batches:
        file_system, path = FileSystem.from_uri(shards_uri)
        for batch in batches:
            chunk_ids = (
                lengths_to_offsets(batch["size"].to_numpy())[:-1] // _BYTES_PER_READ
            )
            for chunk in _split_batch_at(batch, np.diff(chunk_ids) > 0):
                doc_ids, sequences = zip(*_read_records(file_system, path, chunk))
                ids = np.concatenate(sequences).astype("<i4")
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids, pa.int64()),
                        "start": chunk["start"],
                        "ids": pack(
                            ids, lengths_to_offsets(np.array(list(map(len, sequences))))
                        ),
                    }
                )

    return (
        entries.select("file", "offset", "size", "start")
        .repartitionByRange(_task_count(spark, total_bytes, SHARD_BYTES), sort_key)
        .sortWithinPartitions(sort_key)
        .mapInArrow(read_partition, f"doc_id long, start long, ids {ids_type}")
    )


def _read_records(
    file_system: FileSystem, path: str, entries: pa.RecordBatch
) -> Iterator[tuple[int | None, np.ndarray]]:
    files, offsets, sizes = (
        np.asarray(entries[column]) for column in ("file", "offset", "size")
    )
    for run in _split_batch_at(
        entries, (files[1:] != files[:-1]) | (np.diff(offsets) != sizes[:-1])
    ):
        file_name = run["file"][0].as_py()
        offset = run["offset"][0].as_py()
        size = int(run["size"].to_numpy().sum())
        with file_system.open_input_file(f"{path}/{file_name}") as file:
            data = file.read_at(size, offset)
        try:
            if len(data) < size:
                raise CorruptRecordError("the file is cut short")
            yield from parse_records(data)
        except CorruptRecordError as error:
            raise CorruptRecordError(
                f"{file_name}, from byte {offset}: {error}"
            ) from None


def _split_batch_at(batch: pa.RecordBatch, is_boundary: np.ndarray) -> Batches:
    bounds = [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(batch)]
    return (batch[start:stop] for start, stop in zip(bounds, bounds[1:]))


def _task_count(
    spark: SparkSession, total_bytes: int | None, bytes_per_task: int
) -> int:
    """Return the task count for ``bytes_per_task``, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil((total_bytes or 1) / bytes_per_task / cores)


def _resolve_shard_uri(spark: SparkSession, corpus_dir: str) -> str:
    """Return the shard directory URI as resolved by Spark, with an Arrow-compatible scheme."""
    file_system, path = hadoop_path(spark, f"{corpus_dir}/shards")
    return re.sub(
        "^s3a:", "s3:", file_system.makeQualified(path).toUri().toASCIIString()
    )
