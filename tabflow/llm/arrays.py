"""NumPy and Arrow helpers for work inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Per-character arrays over this much text stay in the processor's cache.
SLICE_BYTES = 1 << 18


def weighted_ranges(
    weights: np.ndarray, max_weight: int, max_rows: int = 1 << 16
) -> Iterator[slice]:
    """Cut rows into consecutive ranges of bounded weight. A heavier row is a range by itself."""
    before, first = lengths_to_offsets(weights), 0
    while first < len(weights):
        fitting = np.searchsorted(before, before[first] + max_weight, "right") - 1
        last = int(min(max(fitting, first + 1), first + max_rows))
        yield slice(first, last)
        first = last


def text_ranges(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 1 << 16
) -> Iterator[slice]:
    """Consecutive ranges of whole texts with at most ``max_bytes``, or one longer text."""
    return weighted_ranges(pc.binary_length(texts).to_numpy(), max_bytes, max_rows)


def text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Batches:
    """Recut batches by the size of their ``text`` column."""
    for batch in batches:
        for rows in text_ranges(batch["text"], max_bytes):
            yield batch[rows]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive pieces starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive pieces, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` over all pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True for the first value and for each that differs from the one before."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def find_runs(is_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs that begin where ``is_first`` is true."""
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(is_first))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order of appearance, and each value's index among them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The little-endian 64-bit integer that starts at each byte and at the end, padded with zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings end to end, and the offsets of the strings in them."""
    wide = strings.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The raw bytes of ``values`` between neighbouring offsets, as one binary value each."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
