"""Avro codec for the schema registry wire format: magic byte 0, a four-byte schema id, then the Avro binary record.

Spark's own Avro functions require a connector that is not bundled with PySpark, so the types that the
records use are implemented here over Arrow batches: long, double, boolean, string, array and record.
"""

import math
import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from coinwake.functions.avro_layouts import decode_by_schema_id, encode_header

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_Writer = Callable[[pa.Array], pa.Array]


@dataclass(frozen=True)
class AvroCodec:
    """Codec for a record schema and its schema id. If ``nullable``, each field and element is a union with null."""

    name: str
    layout: StructType
    schema_id: int
    nullable: bool = False

    def encode(self, record: Column) -> Column:
        """Encode a struct matching ``layout``. Nested nulls require a nullable codec; a null struct returns null."""
        header = encode_header(self.schema_id)
        write_child = _write_optional if self.nullable else _write_required

        @F.arrow_udf("binary")
        def to_avro(records: pa.Array) -> pa.Array:
            encoded = _concat(header, _write(records.drop_null(), write_child))
            return pc.replace_with_mask(
                pa.nulls(len(records), pa.binary()), records.is_valid(), encoded
            )

        return to_avro(record)

    def decode(self, data: Column) -> Column:
        """Decode to a struct matching ``layout``; return null for a different schema id or a malformed record."""
        return decode_by_schema_id(
            data, {self.schema_id: self.layout}, self.layout, self.nullable
        )

    def schema(self) -> dict:
        """Return ``layout`` as an Avro schema for use with a schema registry."""
        return self._describe(self.layout, self.name)

    def _describe(self, dtype: DataType, name: str) -> dict | str:
        def describe_child(dtype: DataType, name: str) -> dict | list | str:
            return (
                ["null", self._describe(dtype, name)]
                if self.nullable
                else self._describe(dtype, name)
            )

        if isinstance(dtype, StructType):
            fields = [
                {
                    "name": field.name,
                    "type": describe_child(field.dataType, f"{name}_{field.name}"),
                }
                for field in dtype
            ]
            return {"type": "record", "name": name, "fields": fields}
        if isinstance(dtype, ArrayType):
            return {"type": "array", "items": describe_child(dtype.elementType, name)}
        return dtype.typeName()


def has_no_nulls(value: str, layout: DataType) -> str:
    """Build a SQL predicate that checks that a value has no nulls at any nesting level."""
    if isinstance(layout, StructType):
        return " AND ".join(
            has_no_nulls(f"{value}.{field.name}", field.dataType) for field in layout
        )
    if isinstance(layout, ArrayType):
        return f"{value} IS NOT NULL AND forall({value}, item -> {has_no_nulls('item', layout.elementType)})"
    return f"{value} IS NOT NULL"


def _write_required(values: pa.Array) -> pa.Array:
    return _write(values, _write_required)


def _write_optional(values: pa.Array) -> pa.Array:
    """Write the union branch index (0 for null, 1 otherwise), followed by the value."""
    encoded = _concat(b"\2", _write(values.drop_null(), _write_optional))
    return pc.replace_with_mask(
        pa.repeat(b"\0", len(values)), values.is_valid(), encoded
    )


def _write(values: pa.Array, write_child: _Writer) -> pa.Array:
    """Encode a column with vectorized operations. A record is the concatenation of its encoded fields."""
    if pa.types.is_struct(values.type):
        return _concat(*map(write_child, values.flatten()))
    if pa.types.is_list(values.type):
        counts = pc.list_value_length(values)
        items = pa.ListArray.from_arrays(
            pc.subtract(values.offsets, values.offsets[0]),
            write_child(values.flatten()),
        )
        return _concat(
            _write_longs(counts),
            pc.binary_join(items, b""),
            pc.if_else(pc.greater(counts, 0), b"\0", b""),
        )
    if pa.types.is_boolean(values.type):
        return pc.if_else(values, b"\1", b"\0")
    if pa.types.is_floating(values.type):
        numbers = values.to_numpy()
        return _split(
            np.where(np.isnan(numbers), math.nan, numbers).astype("<f8"),
            np.full(len(values), 8),
        )
    if pa.types.is_integer(values.type):
        return _write_longs(values)
    return _concat(_write_longs(pc.binary_length(values)), values.cast(pa.binary()))


def _write_longs(values: pa.Array) -> pa.Array:
    """Write zigzag varints: 7-bit groups, least significant first, with a continuation bit on all but the last."""
    numbers = values.to_numpy().astype(np.int64)
    zigzag = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    bit_width = max(int(zigzag.max(initial=0)).bit_length(), 1)
    shifted = zigzag[:, None] >> np.arange(0, bit_width, 7, dtype=np.uint64)
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    varint_bytes = shifted.astype(np.uint8) | ((shifted > 0x7F).astype(np.uint8) << 7)
    return _split(varint_bytes[byte_mask], byte_mask.sum(axis=1))


def _concat(*parts: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _split(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
