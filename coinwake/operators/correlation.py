"""Joins of transaction records with block links and block records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinwake.functions.amounts import is_finite, is_alert_amount
from coinwake.functions.times import MINUTE, interval, window_number

JOIN_WINDOW = 5 * MINUTE

# The message type that consumers expect on a correlated record.
CORRELATION_OP = "txWithBlockCorrelation"


def filter_valid_links(links: DataFrame) -> DataFrame:
    """Keep links with a non-null block hash and transaction index."""
    return links.filter("block_hash IS NOT NULL AND tx_index IS NOT NULL")


def join_records_to_links(
    records: DataFrame, links: DataFrame, window: float = JOIN_WINDOW, salts: int = 1
) -> DataFrame:
    """Join records to links on ``tx_index`` where their event times are at most ``window`` seconds apart.

    The result has the record's columns, the link's ``block_hash`` and ``link_time``, and ``pair_time``,
    the later of the two times. ``link_id`` is included if present. Duplicates on either side multiply the
    output rows. Supports streaming inputs.
    """
    valid_links = filter_valid_links(links).selectExpr(
        "tx_index", "block_hash", "event_time AS link_time", *_link_id_columns(links)
    )
    pairs = _band_join(
        records,
        valid_links,
        "tx_index",
        "event_time",
        "link_time",
        window,
        "rec_id",
        salts,
    )
    return pairs.selectExpr(
        "block_hash",
        *records.columns,
        "link_time",
        "greatest(event_time, link_time) AS pair_time",
        *_link_id_columns(links),
    )


def join_blocks(
    pairs: DataFrame, blocks: DataFrame, window: float = JOIN_WINDOW, salts: int = 1
) -> DataFrame:
    """Join the output of ``join_records_to_links`` to block records within ``window`` seconds of ``pair_time``.

    The result includes both full records as the structs ``tx`` and ``block``. Supports streaming inputs.
    """
    link_columns = ["block_hash", "link_time", "pair_time", *_link_id_columns(pairs)]
    left = pairs.select(
        *link_columns,
        F.struct(*(name for name in pairs.columns if name not in link_columns)).alias(
            "tx"
        ),
    )
    right = blocks.selectExpr(
        "block_hash", "event_time AS announced", "struct(*) AS block"
    )
    # The band join implies this bound, but Spark needs it explicitly on a watermarked column to evict join state.
    watermark_bound = F.col("announced").between(
        F.col("link_time") - interval(window), F.col("link_time") + interval(2 * window)
    )
    joined = _band_join(
        left, right, "block_hash", "pair_time", "announced", window, "tx.rec_id", salts
    )
    op = F.lit(CORRELATION_OP).alias("op")
    return joined.filter(watermark_bound).select(
        "block_hash", op, "pair_time", "tx", "block", *_link_id_columns(pairs)
    )


def correlate(
    records: DataFrame, links: DataFrame, blocks: DataFrame, window: float = JOIN_WINDOW
) -> DataFrame:
    """Join transaction records to block records through the links, using two time-windowed joins."""
    return join_blocks(join_records_to_links(records, links, window), blocks, window)


def find_unlinked_records(
    records: DataFrame, links: DataFrame, window: float = JOIN_WINDOW
) -> DataFrame:
    """Return the transaction records that ``join_records_to_links`` drops because no link is within ``window``.

    A transaction's links in one time bucket cover a contiguous interval, so they are aggregated to its
    start and end. Each record is then compared with at most three intervals.
    """
    width = max(2 * window, 1e-6)
    covered_intervals = (
        filter_valid_links(links)
        .groupBy(
            F.col("tx_index").alias("linked_index"), window_number("event_time", width)
        )
        .agg(
            (F.min("event_time") - interval(window)).alias("earliest"),
            (F.max("event_time") + interval(window)).alias("latest"),
        )
        .withColumn(
            "slot", _explode_time_buckets(F.col("earliest"), F.col("latest"), width)
        )
    )
    is_covered = [
        F.expr("tx_index = linked_index AND event_time BETWEEN earliest AND latest"),
        window_number("event_time", width) == F.col("slot"),
    ]
    return records.filter("tx_index IS NOT NULL").join(
        covered_intervals, is_covered, "left_anti"
    )


def deduplicate_block_members(correlated: DataFrame) -> DataFrame:
    """Keep the first correlated record per block and transaction, with the group's row count as ``copies``.

    ``pair_time`` is the earliest value among the duplicates.
    """
    members = correlated.select(
        "block_hash", "pair_time", "tx.tx_index", "tx.rec_id", "tx.total_input"
    )
    return _merge_members(members.selectExpr("*", "1L AS copies"))


def compute_block_time_ranges(members: DataFrame) -> DataFrame:
    """Return each block's ``pair_time`` range as ``first_pair`` and ``last_pair``. Supports streaming input."""
    time_bounds = F.min("pair_time").alias("first_pair"), F.max("pair_time").alias(
        "last_pair"
    )
    return members.groupBy("block_hash").agg(*time_bounds)


def summarize_blocks(members: DataFrame) -> DataFrame:
    """Aggregate volume and alerts per block from any number of ``deduplicate_block_members`` batches."""
    amount = F.col("total_input")
    finite_amount = F.when(is_finite(amount), amount)
    return (
        _merge_members(members)
        .groupBy("block_hash")
        .agg(
            F.sum("copies").alias("joined_rows"),
            F.count("*").alias("transactions"),
            F.coalesce(F.sum(finite_amount), F.lit(0.0)).alias("volume"),
            F.max(finite_amount).alias("max_input"),
            F.count_if(is_alert_amount(amount)).alias("alerts"),
        )
    )


def _link_id_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name == "link_id"]


def _merge_members(members: DataFrame) -> DataFrame:
    return members.groupBy("block_hash", "tx_index").agg(
        F.min("pair_time").alias("pair_time"),
        F.min("rec_id").alias("rec_id"),
        F.min_by("total_input", "rec_id").alias("total_input"),
        F.sum("copies").alias("copies"),
    )


def _explode_time_buckets(start_time: Column, end_time: Column, width: float) -> Column:
    return F.explode(
        F.sequence(window_number(start_time, width), window_number(end_time, width))
    )


def _band_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    window: float,
    left_id: str,
    salts: int,
) -> DataFrame:
    """Join rows with equal keys whose times differ by at most ``window``, inclusive.

    The join key includes a time bucket, so a hot key is spread across tasks and its rows are compared
    only with rows close in time. Right-side rows are replicated to the one or two buckets their window overlaps.
    In a batch join, adaptive query execution splits a bucket that is still skewed. A streaming join cannot do that
    and needs ``salts``: the left side is hashed across that many salt values and the right side is replicated to each.
    """
    width = max(4 * window, 1)
    earliest = F.col(right_time) - interval(window)
    latest = F.col(right_time) + interval(window)
    left = left.withColumn("slot", window_number(left_time, width))
    right = right.withColumn("slot", _explode_time_buckets(earliest, latest, width))
    join_keys = [key, "slot"]
    if salts > 1:
        left = left.withColumn("salt", F.expr(f"pmod(hash({left_id}), {salts})"))
        right = right.withColumn("salt", F.expr(f"explode(sequence(0, {salts - 1}))"))
        join_keys.append("salt")
    return left.join(right, join_keys).filter(
        F.col(left_time).between(earliest, latest)
    )
