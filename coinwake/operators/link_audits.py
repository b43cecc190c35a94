"""Audit reports on the rows that the windowed joins match and drop. Matches are counted, never enumerated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinwake.functions.times import MINUTE, floor_div, to_micros
from coinwake.operators.correlation import JOIN_WINDOW, filter_valid_links
from coinwake.operators.firsts import deduplicate_blocks, transactions
from coinwake.operators.timeline import Timeline
from coinwake.scratch import materialize

COVERAGE_MINUTES = (1, 2, 5, 10, 30, 60)


def classify_link_outcomes(
    links: DataFrame, records: DataFrame, blocks: DataFrame, window: float = JOIN_WINDOW
) -> DataFrame:
    """Return each link with the number of correlated rows it produces and, if none, the reason it is dropped."""
    window_us = to_micros(window)
    tx_timeline = Timeline.of_log(records, "tx_index")
    block_timeline = Timeline.of_log(blocks, "block_hash")
    probes = links.selectExpr(
        "block_hash", "tx_index", "event_time", "unix_micros(event_time) AS t"
    )
    match_counts = _count_per_announcement(
        block_timeline.quiet(probes), tx_timeline, window_us
    )
    if block_timeline.has_busy_keys:
        hot_key_probes = materialize(block_timeline.busy(probes))
        match_counts = match_counts.unionByName(
            _count_per_record(hot_key_probes, tx_timeline, block_timeline, window_us)
        )
    outcome_sql = """CASE
        WHEN block_hash IS NULL OR tx_index IS NULL THEN 'null_key'
        WHEN near_records IS NULL THEN 'no_transaction'
        WHEN near_records = 0 THEN 'transaction_too_far'
        WHEN NOT has_block THEN 'no_block'
        WHEN matches = 0 THEN 'block_too_far'
        ELSE 'joined' END AS outcome"""
    return match_counts.selectExpr(
        "block_hash",
        "tx_index",
        "event_time",
        outcome_sql,
        "coalesce(matches, 0) AS joined_rows",
    )


def _count_per_announcement(
    probes: DataFrame, tx_timeline: Timeline, window_us: int
) -> DataFrame:
    """Count matches for blocks with few announcements.

    The first range covers all records within the window of the link time ``t``. Each subsequent range covers
    the subset whose pair time, the later of ``t`` and the record time, is also within the window of an
    announcement ``a``.
    """
    ranges_sql = f"""array(array(t - {window_us}, t + {window_us})) || transform(
        filter(coalesce(announced, array()), a -> a >= t - {window_us}),
        a -> array(if(a <= t + {window_us}, t, a) - {window_us}, least(t, a) + {window_us}))"""
    with_block_times = probes.selectExpr("* EXCEPT (listed)", "listed.at AS announced")
    return tx_timeline.count(with_block_times, ranges_sql, "found").selectExpr(
        "block_hash",
        "tx_index",
        "event_time",
        "found[0] AS near_records",
        "announced IS NOT NULL AS has_block",
        "aggregate(found, -found[0], (n, more) -> n + more) AS matches",
    )


def _count_per_record(
    probes: DataFrame, tx_timeline: Timeline, block_timeline: Timeline, window_us: int
) -> DataFrame:
    """Count matches for blocks with many announcements (hot keys).

    Records at or before the link time use it as their pair time. Each later record uses its own time, so it is
    weighted by the number of announcements within its window. A block is joined only to records in the time
    buckets that its links' windows overlap.
    """
    record_counts = materialize(
        tx_timeline.occurrences.groupBy("tx_index", "at").agg(
            F.sum("weight").alias("copies")
        )
    )
    buckets = F.explode(
        F.sequence(
            floor_div(F.col("t"), window_us + 1),
            floor_div(F.col("t") + window_us, window_us + 1),
        )
    )
    link_buckets = materialize(
        probes.select("block_hash", "tx_index", buckets.alias("slot")).distinct()
    )
    bucketed_records = record_counts.withColumn(
        "slot", floor_div(F.col("at"), window_us + 1)
    )
    candidates = link_buckets.join(bucketed_records, ["tx_index", "slot"])
    weighted = block_timeline.count(
        candidates, f"array(array(at - {window_us}, at + {window_us}))", "near"
    )
    weighted_timeline = Timeline(
        materialize(weighted.selectExpr("*", "copies * near[0] AS weight")),
        ["block_hash", "tx_index"],
    )

    record_ranges_sql = (
        f"array(array(t - {window_us}, t), array(t - {window_us}, t + {window_us}))"
    )
    probes = materialize(tx_timeline.count(probes, record_ranges_sql, "found"))
    probes = materialize(
        block_timeline.count(
            probes, f"array(array(t - {window_us}, t + {window_us}))", "near"
        )
    )
    return weighted_timeline.count(
        probes, f"array(array(t + 1, t + {window_us}))", "after"
    ).selectExpr(
        "block_hash",
        "tx_index",
        "event_time",
        "found[1] AS near_records",
        "true AS has_block",
        "found[0] * near[0] + nvl(after[0], 0) AS matches",
    )


def compute_window_coverage(
    links: DataFrame,
    records: DataFrame,
    window_minutes: Sequence[int] = COVERAGE_MINUTES,
) -> DataFrame:
    """Count the joined pairs, matched links and matched records for each candidate join window."""
    links = filter_valid_links(links)
    windows_us = (to_micros(width * MINUTE) for width in window_minutes)
    ranges_sql = (
        "array("
        + ", ".join(
            f"array(t - {window_us}, t + {window_us})" for window_us in windows_us
        )
        + ")"
    )

    def count_matches(left: DataFrame, right: DataFrame, is_link: bool) -> DataFrame:
        probes = left.filter("tx_index IS NOT NULL").selectExpr(
            "tx_index", "unix_micros(event_time) AS t"
        )
        match_counts = Timeline.of_log(right, "tx_index").count(
            probes, ranges_sql, "partners"
        )
        return match_counts.select("partners", F.lit(is_link).alias("is_link"))

    window_stats_sql = ", ".join(
        f"""struct({width} AS window_minutes,
            coalesce(sum(partners[{index}]) FILTER (WHERE is_link), 0) AS pairs,
            count_if(is_link AND partners[{index}] > 0) AS matched_links,
            count_if(NOT is_link AND partners[{index}] > 0) AS matched_records)"""
        for index, width in enumerate(window_minutes)
    )
    return (
        count_matches(links, records, True)
        .unionByName(count_matches(records, links, False))
        .selectExpr(
            "count_if(is_link) AS links", f"array({window_stats_sql}) AS windows"
        )
        .selectExpr("links", "inline(windows)")
        .selectExpr(
            "* EXCEPT (links)", "matched_links / greatest(links, 1) AS link_share"
        )
    )


def correlate_history(
    records: DataFrame, links: DataFrame, blocks: DataFrame, window: float = JOIN_WINDOW
) -> DataFrame:
    """Join the first records of each distinct linked transaction and block, with no time constraint.

    ``seen_live`` indicates whether the windowed correlation also matches the pair, through any of its duplicates.
    """
    pairs = (
        classify_link_outcomes(filter_valid_links(links), records, blocks, window)
        .groupBy("block_hash", "tx_index")
        .agg(F.expr("bool_or(joined_rows > 0) AS seen_live"))
    )
    # Adaptive query execution splits a skewed join only if both inputs are plain shuffles, so materialize the blocks.
    block_bodies = materialize(
        deduplicate_blocks(blocks, F.struct(*blocks.columns).alias("block"))
    )
    return (
        pairs.join(
            transactions(records, F.struct(*records.columns).alias("tx")), "tx_index"
        )
        .join(block_bodies, "block_hash")
        .select("block_hash", "tx_index", "seen_live", "tx", "block")
    )


def reconcile_links(blocks: DataFrame, links: DataFrame) -> DataFrame:
    """Compare each block's transaction list with its links, counting missing, extra and duplicate links."""
    from_blocks = deduplicate_blocks(blocks, "tx_indexes").selectExpr(
        "block_hash",
        "explode_outer(tx_indexes) AS tx_index",
        "true AS in_block",
        "0L AS links",
    )
    from_links = filter_valid_links(links).selectExpr(
        "block_hash", "tx_index", "false AS in_block", "1L AS links"
    )
    return (
        from_blocks.unionByName(from_links)
        .groupBy("block_hash", "tx_index")
        .agg(F.bool_or("in_block").alias("in_block"), F.sum("links").alias("links"))
        .groupBy("block_hash")
        .agg(
            F.expr("bool_or(in_block) AS has_block"),
            F.expr("count(tx_index) FILTER (WHERE in_block) AS listed"),
            F.expr("count_if(links > 0) AS linked"),
            F.expr("count(tx_index) FILTER (WHERE links = 0) AS missing"),
            F.expr("count_if(NOT in_block) AS extra"),
            F.expr("sum(greatest(links - 1, 0)) AS repeated_links"),
        )
    )
