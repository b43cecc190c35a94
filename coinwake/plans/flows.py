"""Queries that run the raw feed through multi-stage streaming pipelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinwake.functions.amounts import severity
from coinwake.scratch import scratch_path
from coinwake.sources.tables import DataFolder
from coinwake.streaming.flow import STAGES, StreamingPipeline


def _run_flow(spark: SparkSession, data_dir: str, *stages: str) -> StreamingPipeline:
    data = DataFolder(spark, data_dir)
    scratch_dir = scratch_path(spark, "flow")
    message_stream = data.stream("raw_messages", spread="landing" not in stages)
    block_streams = (
        [data.stream("block_links"), data.stream("block_records")]
        if "correlation" in stages
        else []
    )
    return StreamingPipeline(
        message_stream, f"{scratch_dir}/output", *block_streams, stages=stages
    ).drain(f"{scratch_dir}/checkpoints")


def feed_to_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, parse and route the feed, returning each message's size category and alert severity.

    Each stage reads the previous stage's output, so invalid messages are never routed and trigger no alerts.
    """
    routed_df = _run_flow(
        spark, data_dir, "landing", "parsing", "routing"
    ).routing.routed.read()
    return routed_df.selectExpr(
        "rec_id AS msg_id", "tx_hash", "total_input", "category"
    ).withColumn("severity", severity(F.col("total_input")))


def feed_to_block_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed and join its transactions to links and block records.

    Parsed records keep the source message's event time, which is used for the join windows.
    """
    correlated_df = _run_flow(
        spark, data_dir, "parsing", "correlation"
    ).correlation.joined.read()
    return correlated_df.selectExpr(
        "block_hash",
        "tx.rec_id AS msg_id",
        "block.block_rec_id",
        "tx.tx_index",
        "tx.tx_hash",
        "tx.total_input",
        "block.height",
        "pair_time",
    )


def feed_to_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed and compute trend indicators.

    Ticks are windowed by log timestamp because sender clocks are unreliable.
    """
    trends_df = _run_flow(spark, data_dir, "parsing", "trends").trends.trends.read()
    return trends_df.select("window_start", "ticks", "close", "ad_line", "rsi", "adx")


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five jobs and return the row count for each of the sixteen outputs.

    The counts must reconcile: landed equals parsed plus quarantined, and each alert feed matches its category.
    """
    return _run_flow(spark, data_dir, *STAGES).row_counts()
