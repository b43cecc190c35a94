"""Small helpers on numpy and Arrow arrays, for use inside tasks.

Ragged data is one flat array and its ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of rows that have these lengths."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return, one after the other, the runs of consecutive integers that have these starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Mark the first element, and each that differs from the one before it."""
    marks = np.ones(len(values), bool)
    marks[1:] = values[1:] != values[:-1]
    return marks


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one. The constants are those of the SplitMix64 generator."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of strings without nulls, and their offsets."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View bytes as the binary strings between offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return ascending ranges of bytes, which must not overlap, as binary strings."""
    offsets = np.concatenate(([0], np.column_stack((starts, ends)).ravel()))
    return buffers_to_strings(data, offsets).take(np.arange(1, 2 * len(starts), 2))


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of lists into their flattened elements. A null list is empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
