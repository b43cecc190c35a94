"""Convert typed rows to and from frames, a topic's binary key/value pairs. All functions support streaming."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from coinwake.functions.avro import AvroCodec, has_no_nulls
from coinwake.functions.avro_layouts import (
    decode_by_schema_id,
    update_schema_field,
    extract_schema_id,
)
from coinwake.functions.wire import decode_long, decode_text, encode_long
from coinwake.schemas import DOUBLE, LONG, STRING, TX_INPUT, TX_OUTPUT, struct

# Wire schemas of the transaction and block bodies, with fields in serialization order.
_TX_BODY = struct(
    lock_time=LONG,
    ver=LONG,
    size=LONG,
    inputs=ArrayType(TX_INPUT),
    time=LONG,
    tx_index=LONG,
    vin_sz=LONG,
    hash=STRING,
    vout_sz=LONG,
    relayed_by=STRING,
    total_input=DOUBLE,
    total_output=DOUBLE,
    fees=DOUBLE,
    out=ArrayType(TX_OUTPUT),
)
_BLOCK_BODY = struct(
    hash=STRING, prev_hash=STRING, height=LONG, time=LONG, tx_indexes=ArrayType(LONG)
)

# Mappings from wire field names to DataFrame column names.
_TX_COLUMNS = {name: name for name in _TX_BODY.names} | {
    "size": "tx_size",
    "time": "tx_time",
    "hash": "tx_hash",
    "out": "outs",
}
_BLOCK_COLUMNS = {name: name for name in _BLOCK_BODY.names} | {
    "hash": "block_hash",
    "time": "block_time",
}

TX_CODEC = AvroCodec(
    "transaction", struct(key=STRING, op=STRING, x=_TX_BODY), schema_id=1
)
BLOCK_CODEC = AvroCodec("block", _BLOCK_BODY, schema_id=3, nullable=True)
_CORRELATION = struct(key=STRING, op=STRING, tx=_TX_BODY, block=_BLOCK_BODY)
CORRELATION_CODEC = AvroCodec("correlation", _CORRELATION, schema_id=4, nullable=True)
STRICT_CORRELATION_CODEC = AvroCodec("correlation", _CORRELATION, schema_id=2)

# Transaction writer schemas by schema ID. Schema 7 renames ``relayed_by`` to ``peer`` and replaces ``size`` with
# an unrelated ``weight`` field. All of them are resolved to ``TX_READER_SCHEMA`` on read.
TX_WRITER_SCHEMAS = {
    1: TX_CODEC.layout,
    7: update_schema_field(
        update_schema_field(TX_CODEC.layout, "x.relayed_by", "peer"), "x.size", "weight"
    ),
}
TX_READER_SCHEMA = update_schema_field(
    update_schema_field(TX_CODEC.layout, "x.relayed_by", aliases=["peer"]),
    "x.size",
    default=-1,
)


def encode_messages(messages: DataFrame) -> DataFrame:
    """Encode raw messages as frames with a null key."""
    return _to_frames(messages, "msg_id", F.lit(None), F.col("payload"))


def decode_messages(frames: DataFrame) -> DataFrame:
    """Decode frames whose value is a raw message."""
    payload = decode_text(F.col("value_bytes"))
    return frames.select(
        F.col("frame_id").alias("msg_id"), "event_time", payload.alias("payload")
    )


def encode_links(links: DataFrame) -> DataFrame:
    """Encode links as frames with no log offset. A null hash or index becomes a null key or value."""
    return _to_frames(
        links, "bigint(NULL)", F.col("block_hash"), encode_long(F.col("tx_index"))
    )


def decode_links(frames: DataFrame) -> DataFrame:
    """Decode link frames, which have a block hash as the key and a transaction index as the value."""
    return frames.select(
        "frame_id",
        "event_time",
        decode_text(F.col("key_bytes")).alias("block_hash"),
        decode_long(F.col("value_bytes")).alias("tx_index"),
    )


def encode_transactions(records: DataFrame, codec: AvroCodec = TX_CODEC) -> DataFrame:
    """Encode each transaction record as a frame keyed by hash.

    The wire schema is non-nullable. A record containing a null gets a null value and is preserved in ``incomplete``.
    """
    column_types = {"op": STRING} | {
        _TX_COLUMNS[field.name]: field.dataType for field in _TX_BODY
    }
    validated = records.withColumn(
        "complete",
        F.expr(" AND ".join(map(has_no_nulls, column_types, column_types.values()))),
    )
    value = codec.encode(
        F.expr(
            f"CASE WHEN complete THEN struct(tx_hash AS key, op, {_body_struct_sql(_TX_COLUMNS)} AS x) END"
        )
    )
    incomplete = F.when(~F.col("complete"), F.struct(*records.columns)).alias(
        "incomplete"
    )
    return _to_frames(validated, "rec_id", F.col("tx_hash"), value, incomplete)


def decode_transactions(frames: DataFrame, codec: AvroCodec = TX_CODEC) -> DataFrame:
    """Add a ``decoded`` flag and the typed record columns to each frame. The columns are null if decoding fails."""
    return frames.withColumn("wire", codec.decode(F.col("value_bytes"))).selectExpr(
        *frames.columns,
        "wire IS NOT NULL AS decoded",
        "frame_id AS rec_id",
        *record_columns("wire"),
    )


def record_columns(wire_column: str) -> list[str]:
    """Return SQL expressions that flatten a wire-format transaction struct into typed record columns."""
    return [
        f"{wire_column}.op AS op",
        *(
            f"{wire_column}.x.{field} AS {column}"
            for field, column in _TX_COLUMNS.items()
        ),
    ]


def decode_any_layout(
    frames: DataFrame,
    writer_schemas: Mapping[int, StructType],
    reader_schema: StructType,
) -> DataFrame:
    """Add each frame's ``schema_id``, its ``record`` resolved to the reader schema, and the decoding ``outcome``.

    The outcome is ``decoded`` on success. Otherwise it is ``bad_header``, ``unknown_schema`` or ``bad_body``,
    and the record is null.
    """
    value = F.col("value_bytes")
    outcome = (
        F.when(F.col("record").isNotNull(), "decoded")
        .when(F.col("schema_id").isNull(), "bad_header")
        .when(F.col("schema_id").isin(*writer_schemas), "bad_body")
        .otherwise("unknown_schema")
    )
    decoded = frames.withColumns(
        {
            "schema_id": extract_schema_id(value),
            "record": decode_by_schema_id(value, writer_schemas, reader_schema),
        }
    )
    return decoded.withColumn("outcome", outcome)


def encode_blocks(blocks: DataFrame, codec: AvroCodec = BLOCK_CODEC) -> DataFrame:
    """Encode each block record as a frame keyed by hash."""
    return _to_frames(
        blocks,
        "block_rec_id",
        F.col("block_hash"),
        codec.encode(F.expr(_body_struct_sql(_BLOCK_COLUMNS))),
    )


def decode_blocks(frames: DataFrame, codec: AvroCodec = BLOCK_CODEC) -> DataFrame:
    """Decode block frames. A malformed frame yields a record with a null hash, which never matches in a join."""
    return frames.withColumn("wire", codec.decode(F.col("value_bytes"))).selectExpr(
        "frame_id AS block_rec_id",
        "event_time",
        *(f"wire.{field} AS {column}" for field, column in _BLOCK_COLUMNS.items()),
    )


def encode_correlations(
    correlated: DataFrame, codec: AvroCodec = CORRELATION_CODEC
) -> DataFrame:
    """Encode both bodies of each correlated record as one frame keyed by block hash, and add ``block_rec_id``.

    Unless the codec is nullable, a row with a null in either body gets a null value and is preserved in ``incomplete``.
    """
    bodies_sql = f"{_body_struct_sql(_TX_COLUMNS, 'tx.')} AS tx, {_body_struct_sql(_BLOCK_COLUMNS, 'block.')} AS block"
    df = correlated.selectExpr(
        "*",
        "pair_time AS event_time",
        f"struct(block_hash AS key, op, {bodies_sql}) AS wire",
    )
    df = df.withColumn(
        "complete",
        F.expr("true" if codec.nullable else has_no_nulls("wire", codec.layout)),
    )
    value = codec.encode(F.when(F.col("complete"), F.col("wire")))
    incomplete = F.when(~F.col("complete"), F.struct(*correlated.columns)).alias(
        "incomplete"
    )
    return _to_frames(
        df,
        "tx.rec_id",
        F.col("block_hash"),
        value,
        F.col("block.block_rec_id"),
        incomplete,
    )


def _to_frames(
    df: DataFrame, frame_id_sql: str, key: Column, value: Column, *extra_columns: Column
) -> DataFrame:
    return df.select(
        F.expr(frame_id_sql).alias("frame_id"),
        "event_time",
        key.cast("binary").alias("key_bytes"),
        value.cast("binary").alias("value_bytes"),
        *extra_columns,
    )


def _body_struct_sql(columns: dict[str, str], prefix: str = "") -> str:
    return (
        "struct("
        + ", ".join(f"{prefix}{column} AS {field}" for field, column in columns.items())
        + ")"
    )
