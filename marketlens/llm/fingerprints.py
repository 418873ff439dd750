"""Quartile bucket digests: compact fuzzy hashes that give similar texts similar fingerprints.

The design follows the locality-sensitive hash of Oliver, Cheng and Chen (2013). A five-byte window
slides over the text, and six triplets from each window are hashed into buckets. The digest encodes
the quartile of each bucket's count. Its hexadecimal layout is

    checksum (2 digits), length code (2), two quartile ratios (1 each), two bits per bucket.

The functions operate row by row, so they need no shuffle and depend on no other rows or columns.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    conv,
    isnotnull,
    least,
    lit,
    lower,
    sequence,
    shiftright,
    substring,
    transform,
    when,
    zip_with,
)

from marketlens.llm.arrays import (
    mix64,
    pack_bytes,
    concat_ranges,
    offsets_to_row_ids,
    unpack_bytes,
)
from marketlens.llm.frames import kernel_udf, text_or_empty

BUCKETS = 512
WINDOW = 5
# Expected distance between digests of independent texts of equal length: 13/8 per bucket.
MAX_DIFFERENCE = BUCKETS * 13 // 8

_LENGTH_STEP = 1.25
_HEADER_DIGITS = 6
_HEADER_PENALTY = BUCKETS // 16
_CHUNK_DIGITS = 8
_LOW_BITS = 0x55555555
_BATCH_BYTES = 2**17


def fingerprint(text: Column | str) -> Column:
    """Compute the digest of the full text, regardless of length. Null is treated as empty."""
    digest_udf = kernel_udf(lambda: _compute_digests, "binary", _BATCH_BYTES)
    return lower(F.hex(digest_udf(text_or_empty(text))))


def difference(left: Column | str, right: Column | str) -> Column:
    """Return the distance between two digests, from 0 (equal) to ``MAX_DIFFERENCE``.

    Each bucket adds the distance between its quartiles, doubled for lowest versus highest. The
    length code and ratios each add 1 for a one-step difference and a much larger penalty for each
    additional step. The result is null if either digest is null.
    """

    def field_distance(position: int, digits: int) -> Column:
        return F.abs(
            _parse_hex_field(left, position, digits)
            - _parse_hex_field(right, position, digits)
        )

    def penalty(steps: Column) -> Column:
        return when(steps <= 1, steps).otherwise(_HEADER_PENALTY * (steps - 1))

    checksum_cost = (field_distance(1, 2) > 0).cast("int")
    header_cost = sum(
        penalty(field_distance(*field)) for field in ((3, 2), (5, 1), (6, 1))
    )
    chunk_costs = zip_with(_split_digest(left), _split_digest(right), _chunk_distance)
    total = aggregate(
        chunk_costs, checksum_cost + header_cost, lambda acc, cost: acc + cost
    )
    return when(isnotnull(left) & isnotnull(right), least(total, lit(MAX_DIFFERENCE)))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two digests, from 0 (unrelated) to 1 (equal)."""
    return 1 - difference(left, right) / MAX_DIFFERENCE


def count_triplets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count each text's triplets per bucket. Windows at the start of a text are zero-padded."""
    lengths = np.diff(offsets)
    current = data.astype(np.uint32)
    lagged = [np.roll(current, lag) for lag in range(1, WINDOW)]
    for lag, values in enumerate(lagged, 1):
        values[concat_ranges(offsets[:-1], np.minimum(lengths, lag))] = 0

    bucket_offsets = offsets_to_row_ids(offsets) * BUCKETS
    counts = np.zeros(len(lengths) * BUCKETS, np.int64)
    for salt, (second, third) in enumerate(combinations(lagged, 2), 1):
        buckets = hash_to_buckets(current | second << 8 | third << 16 | salt << 24)
        counts += np.bincount(bucket_offsets + buckets, minlength=len(counts))
    return counts.reshape(-1, BUCKETS)


def hash_to_buckets(triplets: np.ndarray) -> np.ndarray:
    """Hash salted triplets into buckets using the two multipliers of the MurmurHash3 finalizer."""
    hashes = triplets * np.uint32(0x85EBCA6B)
    hashes ^= hashes >> 15
    hashes *= np.uint32(0xC2B2AE35)
    return hashes // np.uint32(2**32 // BUCKETS)


def _compute_digests(texts: pa.Array) -> pa.Array:
    data, offsets = unpack_bytes(texts)
    counts = count_triplets(data, offsets)
    quartiles = np.sort(counts)[:, np.arange(1, 4) * BUCKETS // 4 - 1]
    codes = sum(counts > quartile[:, None] for quartile in quartiles.T)
    ratios = 15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    digests = np.column_stack(
        [
            counts @ mix64(np.arange(BUCKETS)).view(np.int64) >> 56 & 0xFF,
            np.log1p(np.diff(offsets)) // np.log(_LENGTH_STEP),
            ratios @ [16, 1],
            codes.reshape(len(texts), -1, 4) @ [64, 16, 4, 1],
        ]
    ).astype(np.uint8)
    return pack_bytes(digests.ravel(), np.arange(len(texts) + 1) * digests.shape[1])


def _parse_hex_field(
    digest: Column | str, position: Column | int, digits: int
) -> Column:
    return conv(substring(digest, position, digits), 16, 10).cast("long")


def _split_digest(digest: Column | str) -> Column:
    first = _HEADER_DIGITS + 1
    last = _HEADER_DIGITS + BUCKETS // 2
    positions = sequence(lit(first), lit(last), lit(_CHUNK_DIGITS))
    return transform(
        positions, lambda position: _parse_hex_field(digest, position, _CHUNK_DIGITS)
    )


def _chunk_distance(left: Column, right: Column) -> Column:
    """Compute the distance for 16 buckets at once by counting quartile boundaries between codes."""

    def boundary_masks(codes: Column) -> list[Column]:
        high = shiftright(codes, 1).bitwiseAND(_LOW_BITS)
        low = codes.bitwiseAND(_LOW_BITS)
        return [high.bitwiseOR(low), high, high.bitwiseAND(low)]

    crossed = [
        a.bitwiseXOR(b) for a, b in zip(boundary_masks(left), boundary_masks(right))
    ]
    return sum(map(bit_count, crossed)) + 3 * bit_count(
        crossed[0].bitwiseAND(crossed[2])
    )
