"""Queries that serialize records to, or deserialize them from, their wire formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinwake.batch.feed import (
    export_correlations,
    export_frames,
    import_any_layout,
    import_frames,
)
from coinwake.dataframes import union_all
from coinwake.functions.wire import decode_window_key_millis, decode_window_key_series
from coinwake.operators.charts import TREND_CODEC, decode_points
from coinwake.operators.frames import decode_links, encode_links, record_columns
from coinwake.plans.running import run_to_completion
from coinwake.scratch import scratch_path
from coinwake.sources.tables import DataFolder
from coinwake.streaming.trends import ChartCompactionJob, TrendRecordJob

_RECORD_SUMMARY_COLUMNS = [
    "tx_hash",
    "tx_index",
    "tx_size",
    "relayed_by",
    "total_input",
    "fees",
    "array_size(inputs.prev_out.addr) AS input_count",
    "array_size(outs.addr) AS output_count",
    "try_element_at(inputs.prev_out.addr, 1) AS first_input_addr",
    "try_element_at(outs.addr, -1) AS last_output_addr",
]


def decode_link_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the block hash and transaction index of each archived link frame.

    A value that is not exactly eight bytes yields a null index, so malformed frames do not fail the import.
    """
    return decode_links(
        DataFolder(spark, data_dir).read("wire_frames").filter("topic = 'link'")
    )


def encode_link_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serialized key and value of each block link as hex.

    The bytes follow the wire format that consumers of the link topic expect.
    """
    frames = encode_links(DataFolder(spark, data_dir).read("block_links"))
    return frames.selectExpr(
        "event_time", "hex(key_bytes) AS key_hex", "hex(value_bytes) AS value_hex"
    )


def decode_tx_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decode status and a record summary for each archived transaction frame.

    The import stores the full records. Frames that are truncated or have a different schema ID are kept as raw bytes.
    """
    frames = DataFolder(spark, data_dir).read("wire_frames", spread=True)
    records, quarantined = import_frames(frames, scratch_path(spark, "import"))
    summaries = records.selectExpr(
        "rec_id AS frame_id", "true AS decoded", *_RECORD_SUMMARY_COLUMNS
    ).drop("tx_size")
    return union_all(
        [summaries, quarantined.selectExpr("frame_id", "false AS decoded")]
    )


def decode_frames_by_schema_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema ID, import outcome and a record summary for each archived transaction frame.

    The archive spans a schema change. Both versions are loaded into one table, with -1 for an unknown size.
    """
    frames = DataFolder(spark, data_dir).read("wire_frames", spread=True)
    decoded, quarantined = import_any_layout(frames, scratch_path(spark, "import"))
    status_columns = ["frame_id", "schema_id", "outcome"]
    summaries = decoded.selectExpr(
        *status_columns, *record_columns("record")
    ).selectExpr(*status_columns, *_RECORD_SUMMARY_COLUMNS)
    return union_all([summaries, quarantined.select(*status_columns)])


def encode_tx_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed records that contain no nulls, and return their serialized keys and values as hex.

    The wire format cannot represent nulls, so the export rejects records that contain them.
    """
    records = DataFolder(spark, data_dir).read("tx_records", spread=True)
    frames, _ = export_frames(records, scratch_path(spark, "export"))
    return frames.selectExpr(
        "frame_id AS rec_id",
        "hex(key_bytes) AS key_hex",
        "hex(value_bytes) AS value_hex",
    )


def encode_correlated_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the correlated records that contain no nulls, and return their serialized keys and values as hex.

    The key is the block hash, and the value contains the full transaction and block. Matches are not deduplicated.
    """
    data = DataFolder(spark, data_dir)
    tables = (
        data.read("tx_records", spread=True),
        data.read("block_links"),
        data.read("block_records"),
    )
    frames, _ = export_correlations(*tables, scratch_path(spark, "export"))
    id_columns = "frame_id AS rec_id", "block_rec_id", "event_time AS pair_time"
    return frames.selectExpr(
        *id_columns, "hex(key_bytes) AS key_hex", "hex(value_bytes) AS value_hex"
    )


def compact_chart_updates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archived chart changelog and return the current points with decoded keys and values.

    The update with the highest log offset is kept, regardless of arrival order. A null value is a tombstone
    that deletes the point.
    """
    points = decode_points(
        run_to_completion(
            ChartCompactionJob, spark, data_dir, "chart_updates"
        ).table.read()
    )
    return points.select(
        "update_id",
        "chart",
        "series_key",
        "window_start_ms",
        "value_text",
        "chart_value",
    )


def trend_full_state_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24 fields of the latest trend record published for each window, decoded as a consumer would.

    The fields cover the bar, its movements, the smoothed averages and the indicators: 23 doubles and the tick count.
    """
    key = F.col("window_key")
    published = run_to_completion(
        TrendRecordJob, spark, data_dir, "tx_records"
    ).frames.read()
    return published.select(
        decode_window_key_series(key).alias("series_key"),
        F.timestamp_millis(decode_window_key_millis(key)).alias("window_start"),
        TREND_CODEC.decode(F.col("value_bytes")).alias("record"),
    ).select("series_key", "window_start", "record.*")
