"""NumPy steps that the tasks share: ragged arrays and counter-based random numbers.

A ragged array is a flat array of values plus the offsets at which its rows start, as in Arrow.
"""

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths start, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """For each value of a ragged array, the number of its row."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each start and length, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row of a ragged array; 0 for an empty row."""
    filled = offsets[1:] > offsets[:-1]
    found = np.add.reduceat(values, offsets[:-1][filled])
    sums = np.zeros(len(filled), found.dtype)
    sums[filled] = found
    return sums


def positions_in_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """For each of the ascending keys, how many equal keys come before it."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Log odds as probabilities, without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that neighbours look independent."""
    mixed = (values.view(np.uint64) + np.uint64(1)) * GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def uniform(counters: np.ndarray) -> np.ndarray:
    """A number strictly between 0 and 1 that depends on each 64-bit counter alone."""
    return ((mix64(counters) >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52


def unpack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Strings or binary values as a ragged array of bytes. A null is an empty row."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each row of a ragged array, as one binary value."""
    bounds = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, bounds, data])


def unpack_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Lists of numbers as a ragged array. A null is an empty row."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """A ragged array as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Arrays of equal length as one array of records."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
