"""Selective key lookups that use Bloom filters to avoid shuffling very large tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    shiftrightunsigned,
    when,
    xxhash64,
)

# 2**21 64-bit words give a false positive rate of about 1% at ten million keys.
BLOOM_FILTER_WORDS = 2**21
# At this hash length, about 0.1% of a billion distinct keys collide with another key.
_HASH_BITS = 40


def prefilter_by_batch_keys(
    df: DataFrame, key: str, batch: DataFrame, filter_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Filter ``df`` during the scan to the keys in ``batch``, plus a few false positives.

    A join would otherwise shuffle the whole table for every batch. This broadcasts a Bloom filter
    of the batch's keys, which has at most ``filter_words`` rows regardless of batch size.
    If ``df`` can be read in a single wave of tasks, it is returned unfiltered.
    """
    if df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.join(*_bloom_filter(batch, key, filter_words), "left_semi")


def flag_candidates(
    df: DataFrame,
    key: str,
    batch: DataFrame,
    flag_column: str,
    filter_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Add ``flag_column``, true for rows whose key is in ``batch`` and for a few false positives.

    Uses the same Bloom filter as ``prefilter_by_batch_keys``, so ``df`` is not shuffled.
    """
    joined = df.join(*_bloom_filter(batch, key, filter_words), "left")
    return joined.select(*df.columns, col("_word").isNotNull().alias(flag_column))


def split_duplicate_candidates(
    rows: DataFrame, *key: str, where: str = "true", keys: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with a guaranteed unique key and duplicate candidates.

    Candidates include all duplicates and a few false positives. Null keys compare equal. Only key
    hashes are shuffled, but ``rows`` is scanned once for the hashes and again for each output used.

    Rows that do not satisfy ``where`` skip the check and are returned as candidates. ``keys`` can
    supply the key of every checked row from a cheaper scan, to compute the hashes from instead.
    """
    in_scope = expr(where).eqNullSafe(True)
    keys = rows.filter(in_scope) if keys is None else keys
    duplicate_hashes = find_duplicate_values(
        keys.withColumn("_hash", short_hash(*key)), "_hash"
    )
    hashed = rows.withColumn("_hash", when(in_scope, short_hash(*key)))
    flagged = flag_candidates(hashed, "_hash", duplicate_hashes, "_may_repeat")
    is_unique = in_scope & ~col("_may_repeat")
    unique = flagged.filter(is_unique)
    candidates = flagged.filter(~is_unique)
    return unique.select(*rows.columns), candidates.select(*rows.columns)


def short_hash(*key: str | Column) -> Column:
    """Return a truncated hash that is cheap to shuffle. Equal hashes do not imply equal keys."""
    return shiftrightunsigned(xxhash64(*key), 64 - _HASH_BITS)


def find_duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    """Return the values that occur more than once in ``column``."""
    return rows.groupBy(column).count().filter("count > 1").select(column)


def _bloom_filter(
    batch: DataFrame, key: str, num_words: int
) -> tuple[DataFrame, Column]:
    """Build a broadcast Bloom filter of the batch's keys and the join condition that probes it."""
    word_index = expr(f"pmod(xxhash64({key}), {num_words})")
    mask = expr(" | ".join(f"shiftleft(1L, hash({key}, {seed}))" for seed in range(3)))
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return broadcast(bloom_filter), might_contain
