"""Binary file format for token sequences: length-delimited records with masked checksums.

All numbers are little-endian:

    payload length           8 bytes
    length checksum          4 bytes
    payload                  document id (8), has-id flag (1), bytes per token id (1), token ids
    payload checksum         4 bytes

Checksums are CRC-32 values, masked (rotated and offset) so that they remain reliable for data that
contains embedded checksums.
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np

_LENGTH, _CHECKSUM, _DOCUMENT = "<Q", "<I", "<q?B"
_MASK_OFFSET = 0xA282EAD8


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def masked_checksum(data: bytes | memoryview) -> bytes:
    """Return the masked CRC-32 of ``data`` as four little-endian bytes."""
    crc = zlib.crc32(data)
    return struct.pack(_CHECKSUM, ((crc >> 15 | crc << 17) + _MASK_OFFSET) % 2**32)


def frame_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialise a document as a record. ``ids`` must be little-endian unsigned integers."""
    payload = (
        struct.pack(_DOCUMENT, doc_id or 0, doc_id is not None, ids.itemsize)
        + ids.tobytes()
    )
    length = struct.pack(_LENGTH, len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def parse_records(data: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield the document id and token ids of each consecutive record in ``data``."""
    remaining = memoryview(data)
    while remaining:
        length, remaining = _read_and_verify(remaining, struct.calcsize(_LENGTH))
        payload, remaining = _read_and_verify(
            remaining, *struct.unpack(_LENGTH, length)
        )
        doc_id, has_id, itemsize = struct.unpack_from(_DOCUMENT, payload)
        ids = np.frombuffer(payload[struct.calcsize(_DOCUMENT) :], f"<u{itemsize}")
        yield doc_id if has_id else None, ids


def _read_and_verify(data: memoryview, size: int) -> tuple[memoryview, memoryview]:
    end = size + struct.calcsize(_CHECKSUM)
    if len(data) < end:
        raise CorruptRecordError("a record is cut short")
    if masked_checksum(data[:size]) != data[size:end]:
        raise CorruptRecordError("a record fails its checksum")
    return data[:size], data[end:]
