"""Patched frame-of-reference (PFOR) compression for unsigned 32-bit integers (Zukowski et al. 2006).

A block of 128 values is stored as

1. a header: the minimum, the bit width, the number of exceptions and the byte width of their high bits;
2. the low ``width`` bits of each value's delta from the minimum, bit-packed least significant bit first;
3. the exceptions: for each value that needs more bits, its position and its remaining high bits.

The bit width is chosen to fit a given percentile of the block, so outliers do not increase it.
"""

import math

import numpy as np

from tabflow.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

BLOCK = 128
HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("n_exceptions", "u1"), ("high_bytes", "u1")]
)


def encode_blocks(
    values: np.ndarray, percentile: float = 0.9
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a multiple of ``BLOCK`` values. Returns the encoded bytes and the byte size of each block."""
    blocks = values.astype("<u4", copy=False).reshape(-1, BLOCK)
    headers = np.zeros(len(blocks), HEADER)
    headers["minimum"] = blocks.min(axis=1)
    deltas = blocks - headers["minimum"][:, None]
    sorted_deltas = np.sort(deltas, axis=1)
    width = _bit_length(sorted_deltas[:, math.ceil(percentile * BLOCK) - 1])
    high_bits = (deltas >> width[:, None].astype(np.uint32)).ravel()
    exceptions = np.flatnonzero(high_bits > 0)
    headers["width"] = width
    headers["n_exceptions"] = np.bincount(exceptions // BLOCK, minlength=len(blocks))
    headers["high_bytes"] = (_bit_length(sorted_deltas[:, -1]) - width + 7) // 8

    sizes = _packed_end(headers) + headers["n_exceptions"] * (
        1 + headers["high_bytes"].astype(int)
    )
    starts = lengths_to_offsets(sizes)[:-1]
    out = np.zeros(sizes.sum(), np.uint8)
    out[starts[:, None] + np.arange(HEADER.itemsize)] = headers.view(np.uint8).reshape(
        -1, HEADER.itemsize
    )
    for n_bits in np.unique(width[width > 0]):
        block_idx = np.flatnonzero(width == n_bits)
        low_bits = np.unpackbits(
            deltas[block_idx].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)[:, :n_bits]
        packed = np.packbits(low_bits, bitorder="little").reshape(len(block_idx), -1)
        out[
            (starts[block_idx, None] + HEADER.itemsize) + np.arange(packed.shape[1])
        ] = packed
    _, entry_offsets, high_bytes = _exception_entries(headers, starts)
    out[entry_offsets] = exceptions % BLOCK
    for byte in range(4):
        has_byte = high_bytes > byte
        out[entry_offsets[has_byte] + 1 + byte] = (
            high_bits[exceptions[has_byte]] >> 8 * byte
        ) & 0xFF
    return out, sizes


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks that start at the given byte offsets in ``data``."""
    headers = data[starts[:, None] + np.arange(HEADER.itemsize)].view(HEADER).ravel()
    words = sliding_uint64(data)
    width = headers["width"].astype(int)[:, None]
    bit_offsets = width * np.arange(BLOCK)
    deltas = words[(starts[:, None] + HEADER.itemsize) + (bit_offsets >> 3)].view(
        np.int64
    ) >> (bit_offsets & 7)
    deltas &= (1 << width) - 1
    block_idx, entry_offsets, high_bytes = _exception_entries(headers, starts)
    high_bits = words[entry_offsets + 1].view(np.int64) & ((1 << 8 * high_bytes) - 1)
    deltas[block_idx, data[entry_offsets]] |= high_bits << width[block_idx, 0]
    return (deltas.astype("<u4") + headers["minimum"][:, None]).ravel()


def _exception_entries(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each exception's block index, the byte offset of its entry, and the byte width of its high bits."""
    counts = headers["n_exceptions"]
    block_idx = lengths_to_segment_ids(counts)
    high_bytes = headers["high_bytes"].astype(int)[block_idx]
    return (
        block_idx,
        (starts + _packed_end(headers))[block_idx]
        + concat_ranges(0, counts) * (1 + high_bytes),
        high_bytes,
    )


def _packed_end(headers: np.ndarray) -> np.ndarray:
    return HEADER.itemsize + headers["width"].astype(int) * (BLOCK // 8)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(float))[1]
