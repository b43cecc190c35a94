"""Batch jobs that quarantine invalid messages and import or export wire frames."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinwake.operators import frames as wire
from coinwake.operators.correlation import JOIN_WINDOW, correlate
from coinwake.operators.parsing import get_rejected_messages
from coinwake.schemas import QUARANTINED_MESSAGE, TX_RECORD, WIRE_FRAME
from coinwake.sources.store import AppendTable


def quarantine(messages: DataFrame, target: str) -> AppendTable:
    """Append messages rejected by the parser to a quarantine table that can itself be read as a message feed."""
    table = AppendTable(
        messages.sparkSession, f"{target}/quarantined", QUARANTINED_MESSAGE
    )
    table.add_missing(get_rejected_messages(messages), ["msg_id"])
    return table


def import_frames(frames: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Decode transaction frames into full records with the current schema, and quarantine the unreadable ones.

    Both outputs are partitions of one table, so the input is read once. Returns the records and the unreadable frames.
    """
    decoded_df = wire.decode_transactions(frames.filter("topic = 'tx'"))
    df = decoded_df.withColumn(
        "outcome", F.expr("if(decoded, 'decoded', 'unreadable')")
    ).drop("decoded")
    records_df, failed_df = _append_by_outcome(
        _null_out_decoded_bytes(df), f"{target}/imported", ["frame_id"], "decoded"
    )
    return records_df.select(*TX_RECORD.names), failed_df.select(*WIRE_FRAME.names)


def import_any_layout(
    frames: DataFrame,
    target: str,
    layouts: Mapping[int, StructType] | None = None,
    delivered: StructType | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Decode each transaction frame with its schema id's writer schema, and quarantine failures with their outcome.

    Returns the decoded frames, with a ``record`` in the reader schema (``delivered``), and the failed frames, which
    retain their raw bytes.
    """
    decoded_df = wire.decode_any_layout(
        frames.filter("topic = 'tx'"),
        layouts or wire.TX_WRITER_SCHEMAS,
        delivered or wire.TX_READER_SCHEMA,
    )
    return _append_by_outcome(
        _null_out_decoded_bytes(decoded_df),
        f"{target}/delivered",
        ["frame_id"],
        "decoded",
    )


def export_frames(records: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Encode records as frames, and quarantine records that contain nulls.

    Both outputs are partitions of one table, so the input is read once. Returns the frames and the incomplete records.
    """
    return _write_encoded_frames(
        wire.encode_transactions(records), f"{target}/frames", ["frame_id"]
    )


def export_correlations(
    records: DataFrame,
    links: DataFrame,
    blocks: DataFrame,
    target: str,
    window: float = JOIN_WINDOW,
    schema_id: int = wire.STRICT_CORRELATION_CODEC.schema_id,
) -> tuple[DataFrame, DataFrame]:
    """Correlate records with blocks and encode each match as a frame; quarantine matches that contain nulls.

    Previously exported matches and their duplicates are skipped. Returns the frames and the incomplete matches.
    """
    codec = replace(wire.STRICT_CORRELATION_CODEC, schema_id=schema_id)
    frames = wire.encode_correlations(correlate(records, links, blocks, window), codec)
    return _write_encoded_frames(
        frames,
        f"{target}/correlation_frames",
        ["frame_id", "block_rec_id", "event_time"],
    )


def _null_out_decoded_bytes(frames: DataFrame) -> DataFrame:
    return frames.withColumns(
        {
            name: F.expr(f"if(outcome = 'decoded', NULL, {name})")
            for name in ("key_bytes", "value_bytes")
        }
    )


def _write_encoded_frames(
    frames: DataFrame, path: str, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    df = frames.selectExpr(
        "*", "if(incomplete IS NULL, 'encoded', 'incomplete') AS outcome"
    )
    encoded_df, incomplete_df = _append_by_outcome(df, path, key_cols, "encoded")
    return encoded_df.drop("outcome", "incomplete"), incomplete_df.select(
        "incomplete.*"
    )


def _append_by_outcome(
    df: DataFrame, path: str, key_cols: Sequence[str], success: str
) -> tuple[DataFrame, DataFrame]:
    """Append new rows to a table partitioned by ``outcome``, and return all its rows as (successful, failed)."""
    table = AppendTable(df.sparkSession, path, df.schema, ["outcome"])
    table.add_missing(df, key_cols)
    stored_df = table.read()
    return stored_df.filter(F.col("outcome") == success), stored_df.filter(
        F.col("outcome") != success
    )
