"""Transaction confirmation status, delays and fee rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinwake.functions.amounts import COIN_SUPPLY, to_satoshi
from coinwake.functions.times import MINUTE, seconds_between, window_start
from coinwake.operators.correlation import filter_valid_links
from coinwake.operators.firsts import deduplicate_blocks, transactions
from coinwake.operators.ordered import scan_rows, scan_windows, total
from coinwake.operators.routing import categorize
from coinwake.scratch import materialize

FAST_CONFIRMATION_SECONDS = 5 * MINUTE


def get_confirmation_times(links: DataFrame) -> DataFrame:
    """Return the time of each transaction's earliest link to a block, as ``confirmed_time``."""
    return (
        filter_valid_links(links)
        .groupBy("tx_index")
        .agg(F.min("event_time").alias("confirmed_time"))
    )


def union_transaction_events(records: DataFrame, links: DataFrame) -> DataFrame:
    """Union transaction records with valid block links. Rows from ``records`` have a null ``block_hash``."""
    record_events = records.filter("tx_index IS NOT NULL").select(
        "tx_index", "event_time"
    )
    return record_events.unionByName(
        filter_valid_links(links), allowMissingColumns=True
    )


def compute_transaction_status(events: DataFrame) -> DataFrame:
    """Classify each transaction as pending, confirmed or unseen (linked to a block but with no record).

    Expects the output of ``union_transaction_events``.
    """
    status_expr = "CASE WHEN blocks = 0 THEN 'pending' WHEN seen_time IS NULL THEN 'unseen' ELSE 'confirmed' END"
    return (
        events.groupBy("tx_index", "block_hash")
        .agg(F.min("event_time").alias("event_time"))
        .groupBy("tx_index")
        .agg(
            F.expr("min(event_time) FILTER (WHERE block_hash IS NULL) AS seen_time"),
            F.expr(
                "min(struct(event_time, block_hash)) FILTER (WHERE block_hash IS NOT NULL) AS link"
            ),
            F.count("block_hash").alias("blocks"),
        )
        .selectExpr(
            "tx_index",
            f"{status_expr} AS status",
            "seen_time",
            "link.event_time AS confirmed_time",
            "link.block_hash",
            "blocks",
        )
    )


def compute_delays_by_category(
    records: DataFrame, links: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute first-confirmation delay statistics for each size category.

    The percentiles are exact. They come from a cumulative count over the distinct delays, so no single task
    has to hold all of a category's delays.
    """
    delay_counts = materialize(
        categorize(transactions(records, "event_time", "total_input"))
        .join(get_confirmation_times(links), "tx_index", "left")
        .groupBy(
            "category", seconds_between("event_time", "confirmed_time").alias("delay")
        )
        .agg(F.count("*").alias("n"))
    )
    category_counts = materialize(
        delay_counts.groupBy("category").agg(
            F.expr("sum(n) AS transactions"),
            F.expr("sum(if(delay IS NOT NULL, n, 0)) AS confirmed"),
            F.expr(
                f"sum(if(delay <= {FAST_CONFIRMATION_SECONDS}, n, 0)) AS within_5_min"
            ),
        )
    )
    ranked = scan_rows(
        delay_counts,
        ["category"],
        ["delay"],
        place=total("if(delay IS NOT NULL, n, 0)"),
    )
    percentile_exprs = (
        F.expr(
            f"min(delay) FILTER (WHERE place * 100 >= confirmed * {percentile}) AS p{percentile}_seconds"
        )
        for percentile in percentiles
    )
    return (
        ranked.join(category_counts, "category")
        .groupBy(*category_counts.columns)
        .agg(*percentile_exprs)
    )


def compute_pending_backlog(records: DataFrame, links: DataFrame) -> DataFrame:
    """Count newly seen, newly confirmed and still pending transactions per minute."""
    transitions_expr = """inline(array(
        struct(seen_time AS time, true AS enters),
        struct(if(confirmed_time < seen_time, seen_time, confirmed_time) AS time, false AS enters)))"""
    minute_counts = (
        records.filter("tx_index IS NOT NULL")
        .groupBy("tx_index")
        .agg(F.min("event_time").alias("seen_time"))
        .join(get_confirmation_times(links), "tx_index", "left")
        .selectExpr(transitions_expr)
        .filter("time IS NOT NULL")
        .groupBy(window_start("time", MINUTE).alias("minute_start"))
        .agg(
            F.expr("count_if(enters) AS entered"),
            F.expr("count_if(NOT enters) AS confirmed"),
        )
    )
    return scan_windows(
        minute_counts, [], "minute_start", MINUTE, pending=total("entered - confirmed")
    )


def compute_block_fee_rates(blocks: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the total fees and the minimum, median and maximum fee per byte of each block's transactions.

    A single task ranks each block's rates. Their count is bounded by the ``tx_indexes`` array of one block record.
    """
    tx_fees = materialize(
        transactions(records, "fees", "tx_size")
        .filter(f"tx_size > 0 AND fees BETWEEN 0 AND {COIN_SUPPLY}")
        .withColumn("fee", to_satoshi(F.col("fees")))
        .selectExpr("tx_index", "fee", "fee / tx_size AS rate")
    )
    block_transactions = deduplicate_blocks(blocks, "height", "tx_indexes").selectExpr(
        "block_hash", "height", "explode_outer(array_distinct(tx_indexes)) AS tx_index"
    )
    rank_window = Window.partitionBy("block_hash").orderBy(F.asc_nulls_last("rate"))
    block_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        block_transactions.join(tx_fees, "tx_index", "left")
        .withColumn(
            "in_upper_half",
            2 * F.row_number().over(rank_window) >= F.count("rate").over(block_window),
        )
        .groupBy("block_hash", "height")
        .agg(
            F.expr("count(rate) AS priced"),
            F.expr("coalesce(sum(fee), 0) AS fee_satoshi"),
            F.expr("min(rate) AS min_rate"),
            F.expr("min(rate) FILTER (WHERE in_upper_half) AS median_rate"),
            F.expr("max(rate) AS max_rate"),
        )
    )
