"""Patched frame-of-reference (PFOR) encoding of uint32 values (based on Zukowski et al., 2006).

Values are split into blocks of 256. Each block subtracts its minimum and bit-packs the residuals
at the width required by a chosen percentile. Larger values keep their low bits in place, and their
positions and high bits are stored in an exception list. A *segment* has this little-endian layout:

    header      magic "PFOR", bytes per exception (u8), number of values (u64)
    index       per block, plus an end sentinel: minimum (u32), width (u8),
                first packed word (u32), first exception (u32)
    packed      per block, 8 * width words (u32); value i is in lane i % 8 at bit (i // 8) * width,
                and word j belongs to lane j % 8
    positions   per exception, its position in the block (u8)
    high bits   per exception, the value's bits above the width

The block index lets a reader decode any range without reading the other blocks.
"""

from __future__ import annotations

import math

import numpy as np

from macropanel.llm.arrays import lengths_to_offsets

BLOCK_SIZE = 256

_MAGIC = b"PFOR"
_WORD_BITS = 32
_LANES = BLOCK_SIZE // _WORD_BITS
_HEADER_DTYPE = np.dtype(
    [("magic", "S4"), ("exception_bytes", "u1"), ("n_values", "<u8")]
)
_INDEX_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("word", "<u4"), ("exception", "<u4")]
)


def encode(values: np.ndarray, percentile: float = 90) -> bytes:
    """Encode one segment. At least `percentile` percent of each block's values need no exception."""
    values = np.asarray(values, np.uint32)
    blocks = np.pad(values, (0, -len(values) % BLOCK_SIZE), "edge").reshape(
        -1, BLOCK_SIZE
    )
    minimums = blocks.min(axis=1)
    blocks -= minimums[:, None]
    rank = max(math.ceil(BLOCK_SIZE * percentile / 100), 1) - 1
    widths = np.frexp(np.partition(blocks, rank, axis=1)[:, rank])[1].astype(np.int64)
    masks = ((1 << widths) - 1).astype(np.uint32)[:, None]

    exception_indices = np.flatnonzero(blocks > masks)
    high_bits = (
        blocks.ravel()[exception_indices] >> widths[exception_indices // BLOCK_SIZE]
    )
    high_dtype = np.min_scalar_type(high_bits.max(initial=0)).newbyteorder("<")
    blocks &= masks

    index = np.zeros(len(blocks) + 1, _INDEX_DTYPE)
    index["minimum"][:-1], index["width"][:-1] = minimums, widths
    index["word"] = lengths_to_offsets(_LANES * widths)
    index["exception"] = exception_indices.searchsorted(
        BLOCK_SIZE * np.arange(len(index))
    )
    packed = np.zeros((widths.sum(), _LANES), "<u4")
    for width, block_indices, packed_rows in _group_blocks_by_width(index[:-1]):
        packed[packed_rows] = _pack(blocks[block_indices], width)

    header = np.array([(_MAGIC, high_dtype.itemsize, len(values))], _HEADER_DTYPE)
    sections = (
        header,
        index,
        packed,
        (exception_indices % BLOCK_SIZE).astype(np.uint8),
        high_bits.astype(high_dtype),
    )
    return b"".join(section.tobytes() for section in sections)


def decode(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values in `[start, stop)`, reading only the blocks that contain them."""
    n_values, index, packed, positions, high_bits = _parse_segment(segment)
    stop = n_values if stop is None else stop
    if not 0 <= start <= stop <= n_values:
        raise IndexError(f"the segment holds {n_values} values, not {start} to {stop}")
    index = index[start // BLOCK_SIZE : math.ceil(stop / BLOCK_SIZE) + 1]

    blocks = np.zeros((len(index) - 1, BLOCK_SIZE), "<u4")
    for width, block_indices, packed_rows in _group_blocks_by_width(index[:-1]):
        blocks[block_indices] = _unpack(packed[packed_rows], width)
    exception_slice = slice(index["exception"][0], index["exception"][-1])
    exception_blocks = np.repeat(np.arange(len(blocks)), np.diff(index["exception"]))
    patch_bits = (
        high_bits[exception_slice].astype(np.uint32) << index["width"][exception_blocks]
    )
    blocks.ravel()[
        exception_blocks * BLOCK_SIZE + positions[exception_slice]
    ] |= patch_bits
    blocks += index["minimum"][:-1, None]
    return blocks.ravel()[start % BLOCK_SIZE :][: stop - start]


def read_block_index(segment: bytes) -> np.ndarray:
    """Return each block's `minimum`, `width`, and `word`/`exception` offsets, plus an end sentinel."""
    return _parse_segment(segment)[1]


def _parse_segment(segment: bytes) -> tuple:
    offset = 0

    def read_section(dtype: np.dtype | str, count: int) -> np.ndarray:
        nonlocal offset
        section = np.frombuffer(segment, dtype, count, offset)
        offset += section.nbytes
        return section

    magic, exception_bytes, n_values = read_section(_HEADER_DTYPE, 1).item()
    if magic != _MAGIC:
        raise ValueError("not a segment of patched blocks")
    index = read_section(_INDEX_DTYPE, math.ceil(n_values / BLOCK_SIZE) + 1)
    _, _, n_words, n_exceptions = index[-1].item()
    packed = read_section("<u4", n_words).reshape(-1, _LANES)
    return (
        n_values,
        index,
        packed,
        read_section("u1", n_exceptions),
        read_section(f"<u{exception_bytes}", n_exceptions),
    )


def _group_blocks_by_width(index: np.ndarray):
    """Yield each nonzero width, its block indices, and packed row indices shaped (word, block)."""
    for width in np.unique(index["width"][index["width"] > 0]).tolist():
        block_indices = np.flatnonzero(index["width"] == width)
        yield width, block_indices, np.arange(width)[:, None] + index["word"][
            block_indices
        ] // _LANES


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    slots = np.ascontiguousarray(blocks.reshape(-1, _WORD_BITS, _LANES).swapaxes(0, 1))
    words = np.zeros((width, len(blocks), _LANES), np.uint32)
    for slot, values in enumerate(slots):
        word_index, shift = divmod(slot * width, _WORD_BITS)
        words[word_index] |= values << shift
        if shift + width > _WORD_BITS:
            words[word_index + 1] = values >> (_WORD_BITS - shift)
    return words


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    slots = np.empty((_WORD_BITS, *words.shape[1:]), np.uint32)
    for slot, values in enumerate(slots):
        word_index, shift = divmod(slot * width, _WORD_BITS)
        np.right_shift(words[word_index], shift, out=values)
        if shift + width > _WORD_BITS:
            values |= words[word_index + 1] << (_WORD_BITS - shift)
        values &= (1 << width) - 1
    return slots.swapaxes(0, 1).reshape(-1, BLOCK_SIZE)
