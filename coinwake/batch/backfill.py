"""Backfill jobs that apply the streaming jobs' transformations to historical data."""

import math
from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinwake.functions.amounts import SIZE_BOUNDS
from coinwake.functions.times import DAY, HOUR, MINUTE, utc_day
from coinwake.operators.bars import BAR_KEY, build_candles, roll_up_candles, to_ticks
from coinwake.operators.correlation import JOIN_WINDOW
from coinwake.operators.feed_quality import with_lateness
from coinwake.operators.link_audits import correlate_history
from coinwake.operators.routing import categorize
from coinwake.schemas import DATE, INT, TX_RECORD, struct
from coinwake.scratch import materialize
from coinwake.sources.store import AppendTable, PartitionedTable
from coinwake.streaming.trends import TrendStore

BAR_LENGTHS = (MINUTE, 5 * MINUTE, HOUR, DAY)


def open_routed_records_table(spark: SparkSession, target: str) -> PartitionedTable:
    """Open the table of full records, partitioned by UTC day and size category."""
    schema = struct(TX_RECORD, event_day=DATE, category=INT)
    return PartitionedTable(
        spark, f"{target}/routed", schema, ["event_day", "category"]
    )


def route_days(
    records: DataFrame,
    target: str,
    days: Sequence[date] = (),
    bounds: Sequence[float] = SIZE_BOUNDS,
) -> DataFrame:
    """Route the given UTC days (default: all), overwrite their partitions, and return the table's manifest."""
    routed_df = categorize(records, bounds).withColumn(
        "event_day", utc_day("event_time")
    )
    if days:
        first_day, last_day = (
            datetime.combine(day, time(), UTC) for day in (min(days), max(days))
        )
        routed_df = routed_df.filter(
            F.col("event_time").between(first_day, last_day + timedelta(days=1))
        )
        routed_df = routed_df.filter(F.col("event_day").isin(*days))
    table = open_routed_records_table(records.sparkSession, target)
    table.replace(routed_df, also_empty=days)
    return (
        table.read()
        .groupBy("event_day", "category")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("tx_index").alias("transactions"),
            F.min("total_input").alias("min_input"),
            F.max("total_input").alias("max_input"),
        )
    )


def correlate_stored(
    records: DataFrame,
    links: DataFrame,
    blocks: DataFrame,
    target: str,
    window: float = JOIN_WINDOW,
) -> AppendTable:
    """Append the linked block-transaction pairs that are not yet in the table, with both payloads."""
    pairs_df = correlate_history(records, links, blocks, window)
    table = AppendTable(records.sparkSession, f"{target}/correlated", pairs_df.schema)
    table.add_missing(pairs_df, ["block_hash", "tx_index"])
    return table


def write_rollups(
    records: DataFrame, target: str, lengths: Sequence[int] = BAR_LENGTHS
) -> PartitionedTable:
    """Write candles for each bar length in seconds, overwriting one partition per length."""
    rollups_df = roll_up_candles(
        build_candles(to_ticks(records, math.gcd(*lengths))), lengths
    )
    table = PartitionedTable(
        records.sparkSession, f"{target}/bars", rollups_df.schema, ["bar_seconds"]
    )
    table.replace(rollups_df, also_empty=lengths)
    return table


def restate_trends(
    records: DataFrame, target: str, lateness: float = MINUTE
) -> DataFrame:
    """Build a trend table from records within the allowed lateness, then restate it with the late records.

    Returns the restated table, with each window's previous row, if any, in the ``old`` column. The table retains
    its earlier versions, so a rerun returns the same result whether or not the previous run completed.
    """
    lateness_df = materialize(
        with_lateness(records.select("rec_id", "event_time", "total_input"))
    )
    late_ticks_df = to_ticks(lateness_df.filter(F.col("lateness") > lateness))
    store = TrendStore(records.sparkSession, target)
    store.add(to_ticks(lateness_df.filter(F.col("lateness") <= lateness)))
    store.add(late_ticks_df)
    last_batch = store.ticks.next_batch() - 1
    is_restated = (
        not store.ticks.batch(last_batch)
        .join(late_ticks_df, "rec_id", "left_semi")
        .isEmpty()
    )
    previous_df = store.trends.read(last_batch if is_restated else None).select(
        *BAR_KEY, F.struct("*").alias("old")
    )
    return store.trends.read().join(previous_df, BAR_KEY, "left")
