"""Vectorized Avro binary decoder that reads one field at a time across all records in a batch.

Each record has a cursor, and reading a field advances all cursors. A cursor that hits malformed data is set to a
sentinel position past the last record and stays there, so a record is valid if and only if its cursor ends in bounds.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A varint takes up to ten bytes, each with seven payload bits.
_VARINT_SHIFTS = np.arange(0, 70, 7, dtype=np.uint64)
_FIXED_TYPES = {
    pa.float64(): np.dtype("<f8"),
    pa.float32(): np.dtype("<f4"),
    pa.bool_(): np.dtype("u1"),
}


def read_values(
    values: pa.Array, header_bytes: int, data_type: pa.DataType, nullable: bool
) -> pa.Array:
    """Decode each Avro value after skipping its first ``header_bytes`` bytes. Malformed values become null.

    Trailing bytes are ignored. If ``nullable`` is set, every field and array element is read as a union with null.
    """
    values = pa.concat_arrays(
        [
            values.cast(pa.large_binary()),
            pa.array([b"\xff" * len(_VARINT_SHIFTS) * 2], pa.large_binary()),
        ]
    )
    offsets = np.frombuffer(values.buffers()[1], np.int64, len(values))
    data = np.frombuffer(values.buffers()[2], np.uint8)
    reader = _Reader(
        data, sliding_window_view(data, len(_VARINT_SHIFTS)), offsets[-1] + 1, nullable
    )
    records, pos = reader.read(
        data_type,
        np.minimum(offsets[:-1] + header_bytes, reader.lost),
        offsets[1:],
        True,
    )
    return records.take(pa.array(np.arange(len(pos)), mask=pos > offsets[1:]))


@dataclass(frozen=True)
class _Reader:
    """Avro decoder over the concatenated bytes of a batch.

    ``ahead`` is a ten-byte lookahead at every position of ``data``, and ``lost`` is the sentinel position for failed
    cursors. Reads take cursor positions and record end offsets, and return the decoded values and the new positions.
    If ``materialize`` is false, values are skipped without building an array.
    """

    data: np.ndarray
    ahead: np.ndarray
    lost: int
    nullable: bool

    def read(
        self,
        data_type: pa.DataType,
        pos: np.ndarray,
        ends: np.ndarray,
        materialize: bool,
    ) -> tuple[pa.Array | None, np.ndarray]:
        """Read one value of ``data_type`` at each cursor position."""
        if pa.types.is_struct(data_type):
            fields = []
            for field in data_type:
                values, pos = self._member(field.type, pos, ends, materialize)
                fields.append(values)
            return (
                pa.StructArray.from_arrays(fields, type=data_type)
                if materialize
                else None
            ), pos
        if pa.types.is_list(data_type):
            return self._list(data_type, pos, ends, materialize)
        if data_type in _FIXED_TYPES:
            numbers = (
                np.ascontiguousarray(
                    self.ahead[pos, : _FIXED_TYPES[data_type].itemsize]
                )
                .view(_FIXED_TYPES[data_type])
                .ravel()
            )
            pos = self._moved(
                pos + numbers.itemsize,
                numbers <= 1 if data_type == pa.bool_() else True,
            )
            return pa.array(numbers).cast(data_type) if materialize else None, pos
        numbers, pos = self._longs(pos)
        if pa.types.is_integer(data_type):
            return (
                pa.array(numbers).cast(data_type, safe=False) if materialize else None
            ), pos
        in_bounds = (numbers >= 0) & (numbers <= ends - pos)
        return (
            self._strings(data_type, pos * in_bounds, numbers * in_bounds)
            if materialize
            else None
        ), self._moved(pos + numbers, in_bounds)

    def _moved(self, pos: np.ndarray, is_valid: np.ndarray | bool) -> np.ndarray:
        return np.where(is_valid, np.minimum(pos, self.lost), self.lost)

    def _longs(self, pos: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode zigzag varints. Each ends at the first byte without a continuation bit and must fit in 64 bits."""
        lookahead = self.ahead[pos]
        last_idx = (lookahead < 0x80).argmax(axis=1)
        zigzag = (
            ((lookahead & 0x7F) * (_VARINT_SHIFTS <= _VARINT_SHIFTS[last_idx, None]))
            << _VARINT_SHIFTS
        ).sum(axis=1)
        is_valid = self.data[pos + last_idx] < np.where(
            last_idx == len(_VARINT_SHIFTS) - 1, 2, 0x80
        )
        return (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64), self._moved(
            pos + last_idx + 1, is_valid
        )

    def _strings(
        self, data_type: pa.DataType, starts: np.ndarray, lengths: np.ndarray
    ) -> pa.Array:
        offsets = np.maximum.accumulate(
            np.append(0, np.column_stack((starts, starts + lengths)))
        )
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (offsets, self.data))],
        )
        raw_values = segments.take(np.arange(1, len(segments), 2)).cast(pa.binary())
        try:
            return raw_values.cast(data_type)
        except pa.ArrowInvalid:
            is_non_ascii = pc.invert(pc.string_is_ascii(raw_values.view(data_type)))
            sanitized = [
                value.decode(errors="replace")
                for value in raw_values.filter(is_non_ascii).to_pylist()
            ]
            return pc.replace_with_mask(
                raw_values.view(data_type), is_non_ascii, pa.array(sanitized, data_type)
            )

    def _member(
        self,
        data_type: pa.DataType,
        pos: np.ndarray,
        ends: np.ndarray,
        materialize: bool,
    ) -> tuple[pa.Array | None, np.ndarray]:
        if not self.nullable:
            return self.read(data_type, pos, ends, materialize)
        union_indices, pos = self._longs(pos)
        not_null = union_indices == 1
        pos = self._moved(pos, not_null | (union_indices == 0))
        values, pos[not_null] = self.read(
            data_type, pos[not_null], ends[not_null], materialize
        )
        return (
            values.take(pa.array(np.cumsum(not_null) - 1, mask=~not_null))
            if materialize
            else None
        ), pos

    def _list(
        self,
        data_type: pa.DataType,
        pos: np.ndarray,
        ends: np.ndarray,
        materialize: bool,
    ) -> tuple[pa.Array | None, np.ndarray]:
        """Decode arrays in two passes: scan all arrays in lockstep for item offsets, then decode all items at once."""
        pos, remaining, rows = (
            pos.copy(),
            np.zeros(len(pos), np.int64),
            np.flatnonzero(pos <= ends),
        )
        item_positions = [np.zeros((2, 0), np.int64)]
        while len(rows):
            if len(new_block_rows := rows[remaining[rows] == 0]):
                counts, pos[new_block_rows] = self._longs(pos[new_block_rows])
                # A negative block count is followed by the block size in bytes.
                _, pos[new_block_rows[counts < 0]] = self._longs(
                    pos[new_block_rows[counts < 0]]
                )
                remaining[new_block_rows] = np.abs(counts)
                rows = rows[remaining[rows] != 0]
            item_positions.append(np.stack((rows, pos[rows])))
            _, pos[rows] = self._member(
                data_type.value_type, pos[rows], ends[rows], False
            )
            remaining[rows] -= 1
            rows = rows[pos[rows] <= ends[rows]]
        if not materialize:
            return None, pos
        item_positions = np.hstack(item_positions)
        rows, starts = item_positions[:, np.argsort(item_positions[0], kind="stable")]
        values, _ = self._member(data_type.value_type, starts, ends[rows], True)
        return (
            pa.ListArray.from_arrays(
                np.searchsorted(rows, np.arange(len(pos) + 1)).astype(np.int32),
                values,
                data_type,
            ),
            pos,
        )
