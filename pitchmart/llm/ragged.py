"""Ragged arrays: variable-length sequences in one flat buffer, for vectorized NumPy processing of text batches."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the increment and the two finalizer multipliers.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

NUM_CODE_POINTS = 0x110000
# The first code points that take two, three and four bytes in UTF-8.
UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Ragged:
    """Ragged array in which row `i` is `values[offsets[i]:offsets[i + 1]]`. Every value belongs to a row."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_bytes(cls, array: pa.Array, dtype: type | str = np.uint8) -> "Ragged":
        """View an Arrow string or binary array as rows of `dtype` values. The array must not contain nulls."""
        if not len(array):
            return cls(np.zeros(0, dtype), np.zeros(1, np.int64))
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_bytes(self, arrow_type: pa.DataType = pa.large_binary()) -> pa.Array:
        """Return the bytes of each row as an Arrow large binary or large string array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(arrow_type, len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sum of `weights`, an integer array aligned with `values`."""
        return np.diff(lengths_to_offsets(weights)[self.offsets])

    def take(self, rows: np.ndarray) -> "Ragged":
        lengths = self.lengths[rows]
        return Ragged.from_lengths(
            self.values[concat_ranges(self.starts[rows], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def cut(self, is_boundary: np.ndarray) -> tuple["Ragged", "Ragged"]:
        """Split byte rows before each boundary. Return the distinct segments and each row as indices into them."""
        is_boundary = np.append(is_boundary, True)
        is_boundary[self.offsets] = True
        segments = Ragged(self.values, np.flatnonzero(is_boundary))
        distinct_segments, segment_ids = segments.distinct()
        return distinct_segments, Ragged(
            segment_ids, np.searchsorted(segments.offsets, self.offsets)
        )

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Dictionary-encode the rows, returning the distinct rows and each original row's index into them."""
        encoded = self.to_bytes().dictionary_encode()
        return (
            Ragged.from_bytes(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `lengths`: the start offset of each row, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def order_by_length_desc(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices by descending length and the active row count at each step, for lockstep iteration."""
    return (
        np.argsort(-lengths, kind="stable"),
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1],
    )


def to_code_points(texts: Ragged) -> Ragged:
    """Decode rows of UTF-8 bytes into rows of code points."""
    continuations = np.flatnonzero((texts.values & 0xC0) == 0x80)
    return Ragged(
        _decode_utf8(texts.values),
        texts.offsets - np.searchsorted(continuations, texts.offsets),
    )


def classify_bytes(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to the one-byte class that `class_table` assigns to its code point."""
    classes = np.frombuffer(
        bytearray(data).translate(class_table[:256].tobytes()), np.uint8
    )
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_indices]
    classes[non_ascii_indices] = class_table[_decode_utf8(non_ascii_bytes)][
        np.cumsum(non_ascii_bytes >= 0xC0) - 1
    ]
    return classes


def byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each position as a little-endian integer, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers in place."""
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans must be non-empty."""
    block_counts = (lengths + 7) >> 3
    block_offsets = lengths_to_offsets(block_counts)
    byte_offsets = 8 * concat_ranges(0, block_counts)
    blocks = byte_windows(data)[np.repeat(starts, block_counts) + byte_offsets]
    blocks[block_offsets[1:] - 1] &= _LOW_BYTE_MASKS[((lengths - 1) & 7) + 1]
    blocks += byte_offsets.view(np.uint64) * GOLDEN_RATIO
    sums = np.diff(
        np.cumsum(mix64(blocks))[block_offsets[1:] - 1], prepend=np.uint64(0)
    )
    return mix64(sums + lengths.astype(np.uint64))


def _decode_utf8(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
