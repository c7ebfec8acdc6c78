"""Varint encoding (seven bits per byte) for lists of unsigned integers, to reduce shuffle size for small values."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from hitwatch.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
)

_BYTE_LENGTH_THRESHOLDS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode each list `values[offsets[i]:offsets[i + 1]]` as one binary value."""
    values = values.astype(np.uint64)
    starts = lengths_to_offsets(
        np.searchsorted(_BYTE_LENGTH_THRESHOLDS, values, "right") + 1
    )
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) & 0x7F | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return build_binary_array(data, starts[offsets]).cast(pa.binary())


def unpack(binaries: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack` into `values` and `offsets`."""
    data, byte_offsets = flatten_binary_array(binaries.combine_chunks())
    starts = np.concatenate([[0], np.flatnonzero(data < 0x80) + 1])
    values = (data[starts[:-1]] & 0x7F).astype(np.uint64)
    byte_lengths = np.diff(starts)
    for byte_index in range(1, byte_lengths.max(initial=0)):
        pending = np.flatnonzero(byte_lengths > byte_index)
        values[pending] |= (data[starts[pending] + byte_index] & 0x7F).astype(
            np.uint64
        ) << 7 * byte_index
    return values, np.searchsorted(starts, byte_offsets)


def pack_rising(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode sorted, non-empty lists, then varint-encode them with `pack`."""
    deltas = np.diff(values, prepend=values[:1])
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return pack(deltas, offsets)


def unpack_rising(binaries: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_rising` into `values` and `offsets`."""
    deltas, offsets = unpack(binaries)
    prefix_sums = np.cumsum(deltas)
    starts = offsets[:-1]
    return (
        prefix_sums - np.repeat(prefix_sums[starts] - deltas[starts], np.diff(offsets)),
        offsets,
    )
