"""Queries that correlate transactions with blocks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinwake.batch.backfill import correlate_stored
from coinwake.operators import confirmations
from coinwake.operators.blocks import mark_main_chain, resolve_transaction_blocks
from coinwake.operators.link_audits import (
    classify_link_outcomes,
    reconcile_links,
    compute_window_coverage,
)
from coinwake.plans.running import run_to_completion
from coinwake.scratch import scratch_path
from coinwake.sources.tables import DataFolder
from coinwake.streaming.allowance import (
    WatermarkedCorrelationJob,
    arrival_batch,
    replay_arrivals,
)
from coinwake.streaming.correlation import (
    BlockSummaryJob,
    CorrelationJob,
    LinkJoinJob,
    StatusJob,
    UnlinkedJob,
)

_MATCH_IDS = ["tx.rec_id", "block.block_rec_id"]
_MATCH_DETAILS = [
    "tx.tx_index",
    "tx.tx_hash",
    "tx.total_input",
    "tx.fees",
    "block.height",
    "pair_time",
]


def correlate_blocks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join links, transaction records and block records using two five-minute interval joins.

    The block window is centered on ``pair_time``, the later of the link and record event times.
    Duplicates in any input multiply the output rows.
    """
    job = run_to_completion(
        CorrelationJob,
        spark,
        data_dir,
        "tx_records",
        "block_links",
        "block_records",
        spread=True,
    )
    return job.joined.read().select("block_hash", "op", *_MATCH_IDS, *_MATCH_DETAILS)


def correlate_blocks_with_allowance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming matches found with a ten-minute watermark, each with its arrival batch.

    The logs are replayed in arrival order. Rows behind the watermark are dropped, so old state can be evicted.
    """
    logs = list(
        map(
            DataFolder(spark, data_dir).log, ("tx_records", "link_log", "block_records")
        )
    )
    scratch_dir = scratch_path(spark, "allowance")
    job = replay_arrivals(
        logs,
        partial(WatermarkedCorrelationJob, target=f"{scratch_dir}/output"),
        f"{scratch_dir}/checkpoint",
    )
    batch_no = arrival_batch(F.greatest("link_id", *_MATCH_IDS)).alias("batch_no")
    return job.joined.read().select(
        "link_id", *_MATCH_IDS, batch_no, "block_hash", "op", *_MATCH_DETAILS
    )


def join_links_to_transactions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join links to transaction records whose event times are within five minutes.

    This first correlation stage keys each transaction by block hash without waiting for the block record.
    """
    joined_df = run_to_completion(
        LinkJoinJob, spark, data_dir, "tx_records", "block_links", spread=True
    ).joined.read()
    return joined_df.select(
        "block_hash",
        "rec_id",
        "tx_index",
        "tx_hash",
        "op",
        "total_input",
        "link_time",
        "pair_time",
    )


def correlate_blocks_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join linked blocks and transactions with no time bound, flagging pairs the streaming job also finds.

    This recovers slow confirmations that fall outside the streaming join windows. Each pair appears once.
    """
    data = DataFolder(spark, data_dir)
    tables = (
        data.read("tx_records"),
        data.read("block_links", spread=True),
        data.read("block_records"),
    )
    correlated_df = correlate_stored(*tables, scratch_path(spark, "backfill")).read()
    return correlated_df.select(
        "block_hash",
        "tx_index",
        "tx.rec_id",
        "tx.tx_hash",
        "tx.total_input",
        "block.block_rec_id",
        "block.height",
        "seen_live",
    )


def correlation_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many correlated rows each link produces, or the stage at which it is dropped.

    Inner joins drop rows silently. This audit distinguishes missing matches from those outside the join window.
    """
    data = DataFolder(spark, data_dir)
    return classify_link_outcomes(
        data.read("block_links", spread=True),
        data.read("tx_records"),
        data.read("block_records"),
    )


def join_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match coverage for join windows of one to sixty minutes.

    Use this to weigh the extra matches from a wider window against the extra state it requires.
    """
    data = DataFolder(spark, data_dir)
    return compute_window_coverage(
        data.read("block_links", spread=True), data.read("tx_records", spread=True)
    )


def unlinked_transactions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with no link within five minutes, which the inner join silently drops.

    Records are inserted on arrival and deleted when a matching link arrives, so recent records are included too.
    """
    return run_to_completion(
        UnlinkedJob, spark, data_dir, "tx_records", "block_links"
    ).table.read()


def transaction_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each transaction as pending, confirmed or unseen (linked to a block but with no record).

    No time bound applies. The block comes from the earliest link, and ``blocks`` > 1 suggests a fork.
    """
    return run_to_completion(
        StatusJob, spark, data_dir, "tx_records", "block_links"
    ).table.read()


def block_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction count, volume and alerts per block in the correlated stream.

    ``joined_rows`` includes duplicates; the other metrics count each transaction once per block.
    """
    return run_to_completion(
        BlockSummaryJob, spark, data_dir, "tx_records", "block_links", "block_records"
    ).table.read()


def block_link_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile links against each block's transaction list, counting missing, extra and duplicate links.

    Links come from a separate producer, so correlation depends on the completeness of that source.
    """
    return reconcile_links(
        *map(DataFolder(spark, data_dir).read, ("block_records", "block_links"))
    )


def confirmation_delay_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confirmation delay statistics for each size category.

    Delay is measured from the first record to the earliest link and may be negative. Percentiles are exact.
    """
    return confirmations.compute_delays_by_category(
        *map(DataFolder(spark, data_dir).read, ("tx_records", "block_links"))
    )


def block_fee_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total fees and the minimum, median and maximum fee per byte for each block.

    These show the fee rate needed for inclusion. Transactions with an invalid fee or size are excluded.
    """
    return confirmations.compute_block_fee_rates(
        *map(DataFolder(spark, data_dir).read, ("block_records", "tx_records"))
    )


def pending_backlog_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog of pending transactions per minute.

    A rising backlog indicates congestion. Minutes in which no transaction enters or leaves it are omitted.
    """
    return confirmations.compute_pending_backlog(
        *map(DataFolder(spark, data_dir).read, ("tx_records", "block_links"))
    )


def main_chain_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each block as main-chain or stale and count its confirmations.

    A match with a stale block is not a confirmation. Chains are traversed by parent hash, not reported height.
    """
    return mark_main_chain(DataFolder(spark, data_dir).read("block_records"))


def transaction_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main-chain block and confirmation count for each transaction listed in a block.

    Stale blocks add no confirmations. Payees can use the count to decide whether to trust a payment.
    """
    return resolve_transaction_blocks(DataFolder(spark, data_dir).read("block_records"))
