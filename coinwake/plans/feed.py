"""Ingestion and data quality queries for the raw feed."""

from pyspark.sql import DataFrame, SparkSession

from coinwake.batch.feed import quarantine
from coinwake.batch.ledger import merge_into_ledger
from coinwake.batch.repairs import replay_repairs
from coinwake.dataframes import union_all
from coinwake.operators.feed_quality import (
    build_lateness_report,
    find_outages,
    find_record_problems,
    profile_schema,
)
from coinwake.operators.parsing import (
    explode_inputs,
    explode_outputs,
    parse_transactions,
)
from coinwake.plans.running import run_to_completion
from coinwake.scratch import scratch_path
from coinwake.sources.tables import DataFolder
from coinwake.streaming.ingest import (
    BlockParsingJob,
    BlockSplitJob,
    FeedHealthJob,
    LandingJob,
    ParsingJob,
)
from coinwake.streaming.ledger import DedupeJob


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).read("raw_messages", spread=True)


def land_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landing job and return the raw messages, stored verbatim.

    No validation happens at this stage, so the full history can be reprocessed after a parser fix.
    """
    return run_to_completion(LandingJob, spark, data_dir, "raw_messages").landed.read()


def parse_transactions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid messages into typed records and return their scalar columns.

    These records feed routing, correlation and trends. Duplicate messages produce duplicate records.
    """
    records_df = run_to_completion(
        ParsingJob, spark, data_dir, "raw_messages", spread=True
    ).parsed.read()
    return records_df.drop("inputs", "outs").withColumnRenamed("rec_id", "msg_id")


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages the parser rejects, with a rejection reason, for inspection and replay.

    This includes control and block messages: every message is either parsed as a transaction or quarantined.
    """
    return quarantine(
        _read_messages(spark, data_dir), scratch_path(spark, "quarantine")
    ).read()


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay repairs and label each message as parsed, recovered or quarantined.

    A rejected message uses the first valid repair submitted. The record keeps the original message's event time.
    """
    repairs_df = DataFolder(spark, data_dir).read("message_repairs", spread=True)
    tables = replay_repairs(
        _read_messages(spark, data_dir), repairs_df, scratch_path(spark, "repairs")
    )
    outcome_expr = "if(repair_id IS NULL, 'parsed', 'recovered') AS outcome"
    tx_columns = (
        "tx_hash",
        "tx_index",
        "relayed_by",
        "total_input",
        "total_output",
        "fees",
    )
    accepted_df = tables.records.read().selectExpr(
        "rec_id AS msg_id", "event_time", outcome_expr, "repair_id", *tx_columns
    )
    return union_all(
        [
            accepted_df,
            tables.quarantine.read().selectExpr(
                "msg_id", "event_time", "'quarantined' AS outcome"
            ),
        ]
    )


def parse_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid messages into one row per transaction input, with amounts in BTC.

    ``pos`` is zero-based. Elements beyond the message's declared input count are ignored.
    """
    records_df = parse_transactions(_read_messages(spark, data_dir))
    return explode_inputs(records_df).withColumnRenamed("rec_id", "msg_id")


def parse_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid messages into one row per transaction output, with amounts in BTC.

    An address that is not a JSON string becomes the literal string ``null``, as in the typed records.
    """
    records_df = parse_transactions(_read_messages(spark, data_dir))
    return explode_outputs(records_df).withColumnRenamed("rec_id", "msg_id")


def parse_block_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each block message into a typed record with its transaction count.

    This allows new blocks to be correlated before any other producer has seen them.
    """
    blocks_df = run_to_completion(
        BlockParsingJob, spark, data_dir, "raw_messages"
    ).blocks.read()
    return blocks_df.selectExpr(
        "* EXCEPT (tx_indexes)", "array_size(tx_indexes) AS listed"
    )


def split_block_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode block messages into block-to-transaction links.

    Array elements that are not plain integers are skipped but still count toward ``pos``.
    """
    links_df = run_to_completion(
        BlockSplitJob, spark, data_dir, "raw_messages"
    ).links.read()
    return links_df.selectExpr(
        "block_rec_id AS msg_id", "pos", "block_hash", "tx_index", "event_time"
    )


def merge_feed_into_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw feed into a ledger built from the typed records, keyed by transaction hash.

    Each row holds the latest record for its hash. ``outcome`` says whether it was kept, inserted or updated.
    """
    records_df = DataFolder(spark, data_dir).read("tx_records")
    return merge_into_ledger(
        scratch_path(spark, "ledger"), records_df, _read_messages(spark, data_dir)
    )


def dedupe_transactions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records by transaction hash, removing retries and repeated announcements.

    The first record by log offset is kept, regardless of event time. Records missing a hash or body are dropped.
    """
    deduplicated_df = run_to_completion(
        DedupeJob, spark, data_dir, "tx_records"
    ).table.read()
    return deduplicated_df.select(
        "tx_hash", "rec_id", "event_time", "tx_index", "relayed_by", "total_input"
    )


def validate_tx_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data quality issues in the typed records that would distort routing, correlation or trends.

    The result has one row per record and failed check. Valid records produce no rows.
    """
    return find_record_problems(DataFolder(spark, data_dir).read("tx_records"))


def feed_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw feed's message count, payload bytes and rejection rate per minute.

    A drop in traffic or a rise in rejections is an early sign that the producer has changed or failed.
    """
    return run_to_completion(
        FeedHealthJob, spark, data_dir, "raw_messages", spread=True
    ).table.read()


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than thirty seconds in the raw feed that may need a backfill.

    Any message ends a gap, even one that cannot be parsed.
    """
    return find_outages(DataFolder(spark, data_dir).read("raw_messages"))


def feed_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed's JSON paths and value types, and when they occur, to detect schema drift.

    A path that appears late or has multiple types may cause parsing failures.
    """
    return profile_schema(_read_messages(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many typed records would be dropped at each of six allowed-lateness thresholds.

    Lateness is measured against the maximum event time of earlier arrivals. Use this to tune streaming watermarks.
    """
    return build_lateness_report(DataFolder(spark, data_dir).read("tx_records"))
