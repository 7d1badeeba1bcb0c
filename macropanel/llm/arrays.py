"""Utilities for converting between Arrow batches and flat NumPy arrays inside a task.

Ragged data, such as the bytes or token IDs of many texts, is stored as one flat array with
`offsets`: row `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Added to each row's text size so that empty texts also count towards the batch size limit.
ROW_OVERHEAD_BYTES = 64

_CODED_AT_ONCE, _MOST_SLOT_BITS = 1 << 14, 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Byte masks and end markers for 16-byte keys, indexed by row length. All zero for lengths >= 16.
_PREFIX_BYTE_MASKS = (
    (np.tri(17, 16, -1) * (np.arange(17) < 16)[:, None] * 255).astype("u1").view("u8")
)
_END_MARKERS = np.eye(17, 16, dtype="u1").view("u8")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    if len(nonempty_rows):
        sums[nonempty_rows] = np.add.reduceat(
            values, offsets[nonempty_rows], dtype=dtype
        )
    return sums


def runs(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        ([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)])
    )


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each integer key, using the SplitMix64 finalizer."""
    hashes = keys.astype(np.uint64)
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def hash_rows(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of a ragged byte array."""
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    return row_sums(splitmix64((positions + 1) << 8 | data), offsets, np.uint64)


def quick_hashes(values: pa.Array) -> np.ndarray:
    """Return a 31-bit hash of each binary value, reading eight bytes at a time."""
    data, offsets = to_utf8_buffers(values)
    windows = _sliding_byte_view(data, "<u8")
    lengths = np.diff(offsets)
    block_offsets = lengths_to_offsets(lengths >> 3)
    positions = concat_ranges(np.zeros_like(lengths), lengths >> 3) << 3
    blocks = windows[
        np.repeat(offsets[:-1], lengths >> 3) + positions
    ] + positions.view(np.uint64)
    tail_lengths = lengths & 7
    tails = windows[offsets[1:] - tail_lengths] & ((1 << 8 * tail_lengths) - 1).view(
        np.uint64
    )
    return (
        splitmix64(row_sums(splitmix64(blocks), block_offsets, np.uint64) + tails) >> 33
    ).astype(np.int32)


def pack_pairs(high: np.ndarray, low: np.ndarray | int) -> np.ndarray:
    """Pack two 32-bit integers into an int64 that sorts like the pair. Requires `low >= 0`."""
    return high.astype(np.int64) << 32 | low


def unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def coded(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode a ragged byte array, returning the distinct rows and each row's code.

    Rows under 16 bytes, which covers most words, are packed into two integers and compared with
    the key in their hash slot. Longer rows and hash collisions fall back to Arrow's encoder.
    """
    rows = to_binary_array(data, offsets)
    windows = _sliding_byte_view(data, "V16")
    slot_bits = min(len(rows).bit_length() + 1, _MOST_SLOT_BITS)
    hash_table = np.full(1 << slot_bits, -1, np.int32)
    codes = np.empty(len(rows), np.int32)
    # Code -1 indexes the last key, which stays zero like the key of a long row.
    known_keys = np.zeros((len(rows) + 1, 2), np.uint64)
    num_keys = 0
    unique_rows = [np.zeros(0, np.int64)]
    for start in range(0, len(rows), _CODED_AT_ONCE):
        bounds = offsets[start : start + _CODED_AT_ONCE + 1]
        keys = windows[bounds[:-1]].view(np.uint64).reshape(-1, 2)
        lengths = np.diff(bounds)
        keys &= _PREFIX_BYTE_MASKS.take(lengths, 0, mode="clip")
        keys |= _END_MARKERS.take(lengths, 0, mode="clip")
        slots = (
            (keys[:, 1] * _HASH_MULTIPLIER + keys[:, 0]) * _HASH_MULTIPLIER
            >> 64 - slot_bits
        ).view(np.int64)
        # When several rows hash to the same empty slot, the last write wins.
        candidates = np.flatnonzero((hash_table.take(slots) < 0) & (lengths < 16))
        hash_table[slots[candidates]] = candidates
        inserted = candidates[hash_table[slots[candidates]] == candidates]
        hash_table[slots[inserted]] = np.arange(num_keys, num_keys + len(inserted))
        known_keys[num_keys : num_keys + len(inserted)] = keys.take(inserted, 0)
        num_keys += len(inserted)
        unique_rows.append(start + inserted)
        batch_codes = hash_table.take(slots)
        batch_codes[
            (known_keys.take(batch_codes, 0) != keys).view(np.uint16)[:, 0] != 0
        ] = -1
        codes[start : start + len(batch_codes)] = batch_codes
    fallback_rows = np.flatnonzero(codes < 0)
    fallback_encoded = rows.take(fallback_rows).dictionary_encode()
    codes[fallback_rows] = num_keys + fallback_encoded.indices.to_numpy()
    return (
        pa.concat_arrays(
            [rows.take(np.concatenate(unique_rows)), fallback_encoded.dictionary]
        ),
        codes,
    )


def find_indices(dictionary: pa.Array, unique_values: pa.Array) -> np.ndarray:
    """Return the index of each of a few `unique_values` in a large `dictionary`, or -1."""
    # Build the hash table on the smaller array, which is cheaper.
    value_indices = (
        pc.index_in(dictionary, value_set=unique_values).fill_null(-1).to_numpy()
    )
    matches = np.flatnonzero(value_indices >= 0)
    indices = np.full(len(unique_values), -1)
    indices[value_indices[matches]] = matches
    return indices


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte array and offsets of `texts`, treating nulls as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a ragged array as an Arrow binary array without copying its values."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive ranges of weight at most `limit`, excluding their last row."""
    return pairwise(runs(lengths_to_offsets(weights)[:-1] // limit).tolist())


def slice_texts(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield slices of about `max_bytes` without splitting any individual text."""
    for start, end in split_by_weight(_estimate_row_bytes(texts), max_bytes):
        yield texts[start:end]


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that each batch holds about `max_bytes` in its `text` column.

    Batch boundaries depend only on the rows and their order, not on how the input was batched.
    """
    pending, remaining_bytes = [], max_bytes
    for batch in batches:
        offsets = lengths_to_offsets(_estimate_row_bytes(batch["text"]))
        start = 0
        while (
            end := int(np.searchsorted(offsets, offsets[start] + remaining_bytes))
        ) <= batch.num_rows:
            yield pa.concat_batches([*pending, batch[start:end]])
            # Arrow's pool would otherwise retain memory freed by the last batch, so NumPy couldn't use it.
            pa.default_memory_pool().release_unused()
            pending = []
            remaining_bytes = max_bytes
            start = end
        if start < batch.num_rows:
            pending.append(batch[start:])
            remaining_bytes -= offsets[-1] - offsets[start]
    if pending:
        yield pa.concat_batches(pending)


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )


def _sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the `dtype` value at each byte offset, including the end, of zero-padded `data`."""
    return np.ndarray(
        len(data) + 1, dtype, np.pad(data, (0, np.dtype(dtype).itemsize)), strides=1
    )
