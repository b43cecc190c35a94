"""Decode Avro values by their embedded schema id and resolve them to a single reader schema.

Fields match by name, as in Avro schema resolution. A reader field's metadata may define ``aliases``, and a ``default``
for writer schemas that lack the field. Writer fields that are not in the reader schema are dropped. Python only
deserializes the bytes; schema selection and field resolution are Spark expressions.
"""

import json
import sys
from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, FloatType, StructField, StructType

from coinwake.functions.avro_reader import read_values
from coinwake.schemas import BINARY, BOOLEAN, DOUBLE, INT, LONG, STRING, without_fields

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Avro primitive types by name, and the numeric type promotion order.
_PRIMITIVE_TYPES = {
    "boolean": BOOLEAN,
    "int": INT,
    "long": LONG,
    "float": FloatType(),
    "double": DOUBLE,
}
_PRIMITIVE_TYPES |= {"bytes": BINARY, "string": STRING}
_TYPE_PROMOTION_ORDER = [INT, LONG, FloatType(), DOUBLE]


def encode_header(schema_id: int) -> bytes:
    """Return the five-byte wire format header: magic byte 0, then the schema id."""
    return b"\0" + schema_id.to_bytes(4, "big", signed=True)


def extract_schema_id(value: Column) -> Column:
    """Return the schema id of a value, or null if it has no header."""
    unsigned_id = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")
    has_header = (F.length(value) >= 5) & (F.substring(value, 1, 1) == F.lit(b"\0"))
    return F.when(
        has_header, F.shiftright(F.shiftleft(unsigned_id, 32), 32).cast("int")
    )


def avro_to_spark_type(schema: dict | str) -> DataType:
    """Convert a parsed Avro schema to a Spark type. Supports records, arrays and primitive types."""
    avro_type = schema["type"] if isinstance(schema, dict) else schema
    if avro_type == "array":
        return ArrayType(avro_to_spark_type(schema["items"]))
    if avro_type == "record":
        metadata = (
            {key: field[key] for key in ("aliases", "default") if key in field}
            for field in schema["fields"]
        )
        fields = zip(schema["fields"], metadata, strict=True)
        return StructType(
            [
                StructField(
                    field["name"], avro_to_spark_type(field["type"]), metadata=meta
                )
                for field, meta in fields
            ]
        )
    if not isinstance(avro_type, str) or avro_type not in _PRIMITIVE_TYPES:
        raise ValueError(f"cannot read the Avro type {json.dumps(schema)}")
    return _PRIMITIVE_TYPES[avro_type]


def update_schema_field(
    schema: StructType, path: str, name: str | None = None, **metadata: object
) -> StructType:
    """Return a copy of the schema with the field at a dotted path renamed, or given ``aliases`` or a ``default``."""
    schema_copy = StructType.fromJson(schema.jsonValue())
    *parents, leaf_name = path.split(".")
    field = reduce(
        lambda struct_type, parent: struct_type[parent].dataType, parents, schema_copy
    )[leaf_name]
    field.name, field.metadata = name or leaf_name, field.metadata | metadata
    return StructType.fromJson(schema_copy.jsonValue())


def decode_by_schema_id(
    value: Column,
    writer_schemas: Mapping[int, StructType],
    reader_schema: StructType,
    nullable: bool = False,
) -> Column:
    """Decode each value with the writer schema for its id. Unknown ids and malformed records return null.

    Raises ``ValueError`` eagerly if a writer schema is incompatible with the reader schema.
    """
    result_type = without_fields(reader_schema)
    records = []
    for schema_id, writer_schema in writer_schemas.items():
        # Spark evaluates a UDF on every row even inside a conditional, so apply the condition to its input.
        records.append(
            _decoded(
                F.when(extract_schema_id(value) == schema_id, value),
                writer_schema,
                reader_schema,
                nullable,
            )
        )
    return F.coalesce(*records, F.lit(None).cast(result_type))


def _decoded(
    value: Column, writer_schema: StructType, reader_schema: StructType, nullable: bool
) -> Column:
    if without_fields(writer_schema) == without_fields(reader_schema):
        return _decode_record(value, without_fields(writer_schema), nullable)
    # Bind the record to a lambda variable so it is not decoded again for each field.
    record_array = F.array(
        _decode_record(value, _to_positional_schema(writer_schema), nullable)
    )
    return F.transform(
        record_array,
        lambda record: _resolve_value(record, writer_schema, reader_schema),
    )[0]


def _decode_record(value: Column, schema: StructType, nullable: bool) -> Column:
    """Decode the record that follows the header. Null values and malformed records return null."""
    arrow_type = to_arrow_type(schema)
    header_size = len(encode_header(0))

    @F.arrow_udf(schema)
    def from_avro(values: pa.Array) -> pa.Array:
        non_null_mask = values.is_valid().to_numpy(zero_copy_only=False)
        records = read_values(values.drop_null(), header_size, arrow_type, nullable)
        return records.take(pa.array(np.cumsum(non_null_mask) - 1, mask=~non_null_mask))

    # Mark the UDF nondeterministic so a filter on the result does not decode every value a second time.
    return from_avro.asNondeterministic()(value)


def _to_positional_schema(dtype: DataType) -> DataType:
    """Rename all fields by position, because Avro field names are case-sensitive and Spark's are not."""
    if isinstance(dtype, StructType):
        return StructType(
            [
                StructField(f"_{index}", _to_positional_schema(field.dataType))
                for index, field in enumerate(dtype)
            ]
        )
    return (
        ArrayType(_to_positional_schema(dtype.elementType))
        if isinstance(dtype, ArrayType)
        else dtype
    )


def _resolve_value(
    value: Column, writer_type: DataType, reader_type: DataType
) -> Column:
    result_type = without_fields(reader_type)
    if (
        without_fields(writer_type) == result_type
        or writer_type in _TYPE_PROMOTION_ORDER
        and result_type
        in _TYPE_PROMOTION_ORDER[_TYPE_PROMOTION_ORDER.index(writer_type) :]
    ):
        return value.cast(result_type)
    if isinstance(reader_type, StructType) and isinstance(writer_type, StructType):
        fields = {
            field.name: _resolve_field(value, writer_type, field)
            for field in reader_type
        }
        return F.when(value.isNotNull(), _build_struct(fields))
    if isinstance(reader_type, ArrayType) and isinstance(writer_type, ArrayType):
        return F.transform(
            value,
            lambda item: _resolve_value(
                item, writer_type.elementType, reader_type.elementType
            ),
        )
    raise ValueError(
        f"cannot deliver {writer_type.simpleString()} as {reader_type.simpleString()}"
    )


def _resolve_field(
    record: Column, writer_schema: StructType, field: StructField
) -> Column:
    for name in (field.name, *field.metadata.get("aliases", ())):
        if name in writer_schema.names:
            return _resolve_value(
                record[f"_{writer_schema.names.index(name)}"],
                writer_schema[name].dataType,
                field.dataType,
            )
    if "default" not in field.metadata:
        raise ValueError(f"a layout lacks {field.name}, which has no default")
    return _typed_literal(field.metadata["default"], without_fields(field.dataType))


def _build_struct(fields: Mapping[str, Column]) -> Column:
    return F.named_struct(
        *(arg for name, value in fields.items() for arg in (F.lit(name), value))
    )


def _typed_literal(value: object, dtype: DataType) -> Column:
    if value is not None and isinstance(dtype, StructType):
        return _build_struct(
            {
                field.name: _typed_literal(value.get(field.name), field.dataType)
                for field in dtype
            }
        )
    if value is not None and isinstance(dtype, ArrayType):
        return F.array(
            *(_typed_literal(item, dtype.elementType) for item in value)
        ).cast(dtype)
    # Arrow fails fast on a default of the wrong type, whereas a cast would coerce it or fail on the first row.
    return F.lit(pa.scalar(value, to_arrow_type(dtype)).as_py()).cast(dtype)
