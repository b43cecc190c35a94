"""Approximate aggregations using fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinwake.dataframes import create_empty_df
from coinwake.functions.amounts import SATOSHI_PER_COIN, is_address, is_finite
from coinwake.functions.times import DAY, HOUR, utc_day, window_start
from coinwake.schemas import LONG, STRING, struct

AMOUNT_PERCENTILES = (10, 25, 50, 75, 90, 95, 99)
HEAVY_HITTER_SHARE = 0.002

# 2**14 registers give a distinct count a standard error of 0.8%.
_HLL_BITS = 14
_SKETCH_SHARDS = 32


def estimate_active_addresses(records: DataFrame) -> DataFrame:
    """Estimate the distinct address count per UTC hour and day. Daily counts merge the hourly HLL sketches."""
    exploded_addrs = F.expr(
        "explode(nvl(outs.addr, array()) || nvl(inputs.prev_out.addr, array())) AS addr"
    )
    periods = (
        F.struct(
            F.lit(grain).alias("grain"),
            window_start("hour", seconds).alias("period_start"),
        )
        for grain, seconds in (("hour", HOUR), ("day", DAY))
    )
    return (
        records.select(window_start("event_time", HOUR).alias("hour"), exploded_addrs)
        .filter(is_address(F.col("addr")))
        .groupBy("hour")
        .agg(
            F.count("*").alias("mentions"),
            F.hll_sketch_agg(F.xxhash64("addr"), _HLL_BITS).alias("sketch"),
        )
        .select("mentions", "sketch", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("addresses"),
        )
    )


def _approx_quantiles(
    value: Column | str, percentiles: Sequence[int], rank_error: float
) -> Column:
    return F.percentile_approx(
        value, [percentile / 100 for percentile in percentiles], int(1 / rank_error)
    )


def estimate_amount_quantiles(
    records: DataFrame,
    percentiles: Sequence[int] = AMOUNT_PERCENTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate quantiles of the finite amounts per UTC day."""
    return (
        records.filter(is_finite(F.col("total_input")))
        .groupBy(utc_day("event_time").alias("event_day"))
        .agg(
            F.count("*").alias("records"),
            _approx_quantiles("total_input", percentiles, rank_error).alias("amounts"),
        )
        .selectExpr("event_day", "records", "posexplode(amounts) AS (place, amount)")
        .select(
            "event_day",
            F.lit(list(percentiles))[F.col("place")].alias("pct"),
            "records",
            "amount",
        )
    )


def estimate_fee_rate_quantiles(
    records: DataFrame, window: str = "10 minutes", rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p10, p50 and p90 fee rates of each window, in satoshi per byte. Supports streaming input."""
    fee_rate = F.col("fees") * SATOSHI_PER_COIN / F.col("tx_size")
    percentiles = (10, 50, 90)
    return (
        records.filter(is_finite(F.col("fees")) & F.expr("fees >= 0 AND tx_size > 0"))
        .groupBy(F.window("event_time", window))
        .agg(
            F.count("*").alias("records"),
            _approx_quantiles(fee_rate, percentiles, rank_error).alias("rates"),
        )
        .selectExpr(
            "window.start AS window_start",
            "records",
            *(
                f"rates[{index}] AS p{percentile}_rate"
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def build_payment_sketches(
    records: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Aggregate recipient addresses into a fixed number of frequent-item sketches. Supports streaming input.

    Each input task builds one sketch, so addresses are never shuffled. A sketch that tracks ``12 / min_share``
    items overestimates a count by less than a quarter of ``min_share`` of all payments, and never underestimates it.
    """
    return (
        records.select(F.explode("outs.addr").alias("addr"))
        .filter(is_address(F.col("addr")))
        .withColumn("shard", F.spark_partition_id() % _SKETCH_SHARDS)
        .groupBy("shard")
        .agg(
            F.count("*").alias("payments"),
            F.expr(f"approx_top_k_accumulate(addr, {int(12 / min_share)}) AS sketch"),
        )
    )


def find_heavy_hitters(
    sketches: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the addresses in ``build_payment_sketches`` output that may have at least ``min_share`` of payments."""
    if sketches.isEmpty():
        return create_empty_df(
            sketches.sparkSession,
            struct(addr=STRING, payments=LONG, total_payments=LONG),
        )
    merged_sketch = f"approx_top_k_combine(sketch, {int(12 / min_share)})"
    # Spark's sketch merge fails on an empty partition, so coalesce the few sketches into a single partition.
    return (
        sketches.coalesce(1)
        .selectExpr("sum(payments) AS total_payments", f"{merged_sketch} AS sketch")
        .selectExpr(
            "total_payments",
            f"inline(approx_top_k_estimate(sketch, {int(2 / min_share)}))",
        )
        .filter(f"count >= {min_share} * total_payments")
        .selectExpr("item AS addr", "count AS payments", "total_payments")
    )
