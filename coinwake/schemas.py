"""Schemas of the logs and tables that the jobs read.

Amounts are in coins. ``event_time`` is the row's log timestamp and is never null. Every log schema except
``BLOCK_LINK`` starts with an offset column that increases in arrival order. Almost all other fields may be null.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a struct of nullable fields, appended to the fields of ``base`` if provided."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


def without_fields[Kind: DataType](data_type: Kind, *field_names: str) -> Kind:
    """Copy a schema, recursively dropping the named fields and all field metadata."""
    if isinstance(data_type, StructType):
        retained_fields = (
            field for field in data_type if field.name not in field_names
        )
        return struct(
            **{
                field.name: without_fields(field.dataType, *field_names)
                for field in retained_fields
            }
        )
    return (
        ArrayType(without_fields(data_type.elementType, *field_names))
        if isinstance(data_type, ArrayType)
        else data_type
    )


RAW_MESSAGE = struct(msg_id=LONG, event_time=TIMESTAMP, payload=STRING)

QUARANTINED_MESSAGE = struct(RAW_MESSAGE, reason=STRING)

# A replacement payload submitted for the rejected message ``msg_id``.
MESSAGE_REPAIR = struct(
    repair_id=LONG, event_time=TIMESTAMP, msg_id=LONG, payload=STRING
)

TX_OUTPUT = struct(
    spent=BOOLEAN,
    tx_index=LONG,
    type=LONG,
    addr=STRING,
    value=DOUBLE,
    n=LONG,
    script=STRING,
)

# ``prev_out`` is a copy of the output that the input spends, identified by its ``tx_index`` and ``n``.
TX_INPUT = struct(sequence=LONG, prev_out=TX_OUTPUT, script=STRING)

# ``vin_sz`` and ``vout_sz`` are the declared input and output counts; ``tx_time`` is the sender's timestamp.
TX_RECORD = struct(
    rec_id=LONG,
    event_time=TIMESTAMP,
    tx_hash=STRING,
    op=STRING,
    lock_time=LONG,
    ver=LONG,
    tx_size=LONG,
    inputs=ArrayType(TX_INPUT),
    tx_time=LONG,
    tx_index=LONG,
    vin_sz=LONG,
    vout_sz=LONG,
    relayed_by=STRING,
    total_input=DOUBLE,
    total_output=DOUBLE,
    fees=DOUBLE,
    outs=ArrayType(TX_OUTPUT),
)

BLOCK_RECORD = struct(
    block_rec_id=LONG,
    event_time=TIMESTAMP,
    block_hash=STRING,
    prev_hash=STRING,
    height=LONG,
    block_time=LONG,
    tx_indexes=ArrayType(LONG),
)

# A link maps a block to a transaction it contains.
BLOCK_LINK = struct(block_hash=STRING, tx_index=LONG, event_time=TIMESTAMP)
LOGGED_LINK = struct(
    link_id=LONG, event_time=TIMESTAMP, block_hash=STRING, tx_index=LONG
)

# A frame is a serialized record from a topic.
WIRE_FRAME = struct(
    frame_id=LONG,
    event_time=TIMESTAMP,
    topic=STRING,
    key_bytes=BINARY,
    value_bytes=BINARY,
)

CHART_UPDATE = struct(
    update_id=LONG,
    event_time=TIMESTAMP,
    chart=STRING,
    window_key=BINARY,
    value_text=STRING,
)

ROUTE_RULE = struct(
    rule_id=LONG,
    rule_set=STRING,
    priority=INT,
    lower_bound=DOUBLE,
    upper_bound=DOUBLE,
    branch_name=STRING,
)
