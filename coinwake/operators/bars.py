"""Ticks (time-ordered transaction amounts) and their aggregation into per-window OHLCV bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinwake.functions.amounts import is_finite
from coinwake.functions.ticks import fold_ticks
from coinwake.functions.times import window_start
from coinwake.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct

# The window duration in seconds and the global series key that chart consumers expect.
TREND_WINDOW = 10
SERIES_KEY = "keyForDetectingTrends"

BAR_KEY = ["window_start", "series_key"]
TICK_SCHEMA = struct(
    window_start=TIMESTAMP,
    series_key=STRING,
    event_time=TIMESTAMP,
    rec_id=LONG,
    price=DOUBLE,
)
CANDLE_SCHEMA = struct(
    window_start=TIMESTAMP,
    series_key=STRING,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=DOUBLE,
    ticks=LONG,
)
BAR_SCHEMA = struct(
    CANDLE_SCHEMA, advances=LONG, declines=LONG, gains=DOUBLE, losses=DOUBLE
)
_PARTIAL_BAR_SCHEMA = struct(
    TICK_SCHEMA,
    **{field.name: field.dataType for field in BAR_SCHEMA if field.name not in BAR_KEY},
)

# Treat each tick as a single-tick candle, so ticks, partial bars and shorter windows share the same aggregation.
_TICK_TO_CANDLE_EXPRS = [
    *(f"price AS {name}" for name in ("open", "high", "low", "close", "volume")),
    "1L AS ticks",
]
_CANDLE_AGG_EXPRS = [
    "min_by(open, place) AS open",
    "max(high) AS high",
    "min(low) AS low",
    "max_by(close, place) AS close",
    "sum(volume) AS volume",
    "sum(ticks) AS ticks",
]
_PRICE_MOVE_AGG_EXPRS = [
    "sum(advances) + count_if(change > 0) AS advances",
    "sum(declines) + count_if(change < 0) AS declines",
    "sum(gains + greatest(change, 0)) AS gains",
    "sum(losses + greatest(-change, 0)) AS losses",
]


def to_ticks(
    records: DataFrame, window: float = TREND_WINDOW, series: str | None = None
) -> DataFrame:
    """Return a tick for every record with a finite amount.

    By default all ticks form one series. If ``series`` names a column, each non-null value forms its own series.
    """
    series_key = F.lit(SERIES_KEY) if series is None else F.col(series).cast("string")
    return records.filter(
        is_finite(F.col("total_input")) & series_key.isNotNull()
    ).select(
        window_start("event_time", window).alias("window_start"),
        series_key.alias("series_key"),
        "event_time",
        "rec_id",
        F.col("total_input").alias("price"),
    )


def build_candles(ticks: DataFrame) -> DataFrame:
    """Return the open, high, low, close, volume and tick count of every window, in one aggregation."""
    tick_candles = ticks.selectExpr(
        *BAR_KEY, "struct(event_time, rec_id) AS place", *_TICK_TO_CANDLE_EXPRS
    )
    return tick_candles.groupBy(*BAR_KEY).agg(*map(F.expr, _CANDLE_AGG_EXPRS))


def roll_up_candles(candles: DataFrame, durations: Sequence[int]) -> DataFrame:
    """Roll up candles to each of ``durations``, in seconds. Each must be a multiple of the input duration."""
    windows = (
        F.struct(
            F.lit(seconds).alias("bar_seconds"),
            window_start("place", seconds).alias("window_start"),
        )
        for seconds in durations
    )
    return (
        candles.withColumnRenamed("window_start", "place")
        .select("*", F.inline(F.array(*windows)))
        .groupBy("bar_seconds", *BAR_KEY)
        .agg(*map(F.expr, _CANDLE_AGG_EXPRS))
    )


def build_bars(ticks: DataFrame) -> DataFrame:
    """Return each window's candle with the count and total size of its tick-to-tick advances and declines.

    Price moves depend on tick order, so ticks are range-partitioned and sorted, which may split a large window
    across partitions. Each partition is aggregated locally, avoiding the extra shuffle of a window function.
    The partial bars are then merged per window.
    """
    sort_columns = [*BAR_KEY, "event_time", "rec_id"]
    sorted_ticks = (
        ticks.select(*TICK_SCHEMA.names)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    over_clause = (
        f"OVER (PARTITION BY {', '.join(BAR_KEY)} ORDER BY event_time, rec_id)"
    )
    return (
        sorted_ticks.mapInArrow(fold_ticks, _PARTIAL_BAR_SCHEMA)
        .selectExpr(
            "*",
            f"open - lag(close) {over_clause} AS change",
            f"row_number() {over_clause} AS place",
        )
        .groupBy(*BAR_KEY)
        .agg(*map(F.expr, [*_CANDLE_AGG_EXPRS, *_PRICE_MOVE_AGG_EXPRS]))
    )
