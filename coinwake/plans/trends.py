"""Queries on bars and trend indicators of the transaction amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinwake.batch.backfill import restate_trends, write_rollups
from coinwake.functions.times import interval
from coinwake.operators.bars import TREND_WINDOW, build_candles, to_ticks
from coinwake.operators.charts import decode_points
from coinwake.operators.indicators import compute_advance_decline, trends
from coinwake.operators.signals import (
    enrich_alerts_with_trends,
    find_strong_trend_episodes,
)
from coinwake.plans.running import run_to_completion
from coinwake.scratch import scratch_path
from coinwake.sources.tables import DataFolder
from coinwake.streaming.trends import (
    CategoryTrendJob,
    RsiSignalJob,
    TrendJob,
    WindowFoldJob,
)

_CANDLE_COLUMNS = ["open", "high", "low", "close", "volume", "ticks"]
_INDICATOR_COLUMNS = ["window_start", "ticks", "close", "ad_line", "rsi", "adx"]


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).read("tx_records")


def _compute_trend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends(to_ticks(_records(spark, data_dir)))


def detect_trends_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend job's final advance/decline line, RSI and ADX for each ten-second window.

    These indicate the direction and strength of the trend in amounts. RSI is null before the 15th non-empty
    window, and ADX before the 28th.
    """
    trends_df = run_to_completion(TrendJob, spark, data_dir, "tx_records").trends.read()
    return trends_df.select(
        "series_key",
        "window_start",
        "ticks",
        "high",
        "low",
        "close",
        "ad_line",
        "rsi",
        "adx",
    )


def chart_feeds_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value published by the trend job for each point of its three charts.

    Charts consume text values keyed by series name and window start, and show 0.0 during indicator warm-up.
    """
    points = decode_points(
        run_to_completion(TrendJob, spark, data_dir, "tx_records").charts.read()
    )
    return points.selectExpr(
        "chart",
        "timestamp_millis(window_start_ms) AS window_start",
        "hex(window_key) AS key_hex",
        "chart_value",
        "value_text",
    )


def trend_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an OHLCV candle of the transaction amounts for each ten-second window.

    All indicators are derived from these candles. Windows with no finite amounts produce no candle.
    """
    window_end = (F.col("window_start") + interval(TREND_WINDOW)).alias("window_end")
    return build_candles(to_ticks(_records(spark, data_dir))).select(
        "window_start", window_end, *_CANDLE_COLUMNS
    )


def trend_window_fold_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advances, declines and RSI, computed independently for each ten-second window.

    No warm-up is needed, so momentum is available immediately. A late tick is inserted in order and updates its window.
    """
    stats = run_to_completion(WindowFoldJob, spark, data_dir, "tx_records").table.read()
    return stats.select(
        "window_start",
        "ticks",
        "advances",
        "declines",
        "unchanged",
        "gains",
        "losses",
        "window_rsi",
    )


def trend_advance_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the advance/decline line (cumulative rising minus falling ticks) over the stored history.

    Each tick is compared only with the previous tick in its window, but the line accumulates across gaps and days.
    """
    return compute_advance_decline(to_ticks(_records(spark, data_dir))).drop(
        "series_key"
    )


def trend_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 14-period relative strength index (RSI) over the stored history.

    RSI is the share of gains in the smoothed changes of the close. It ranges from 0 to 100 and is 50 for a flat series.
    """
    return _compute_trend_history(spark, data_dir).select(
        "window_start", "close", "avg_gain", "avg_loss", "rsi"
    )


def trend_adx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 14-period directional indicators and average directional index (ADX) over the stored history.

    ``plus_di`` and ``minus_di`` indicate trend direction, and ``adx`` measures strength regardless of direction.
    """
    return _compute_trend_history(spark, data_dir).select(
        "window_start", "atr", "plus_di", "minus_di", "dx", "adx"
    )


def trends_by_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the advance/decline line, RSI and ADX for each relay node's transactions.

    This helps identify anomalous nodes. Relay names are matched exactly, and records with a null relay are excluded.
    """
    ticks = to_ticks(_records(spark, data_dir), series="relayed_by")
    return trends(ticks).selectExpr("series_key AS relayed_by", *_INDICATOR_COLUMNS)


def trends_by_category_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the advance/decline line, RSI and ADX per size category, over one-minute windows.

    The largest amounts dominate the overall series, so each category is tracked as a separate series.
    """
    trends_df = run_to_completion(
        CategoryTrendJob, spark, data_dir, "tx_records"
    ).trends.read()
    return trends_df.selectExpr("int(series_key) AS category", *_INDICATOR_COLUMNS)


def trend_bar_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one-minute, five-minute, hourly and daily candles for zoomable charts.

    Coarser candles are rolled up from finer ones, so all resolutions are consistent.
    """
    table = write_rollups(_records(spark, data_dir), scratch_path(spark, "rollups"))
    return table.read().select("bar_seconds", "window_start", *_CANDLE_COLUMNS)


def trend_late_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend table restated to include records more than a minute late, alongside its previous values.

    Indicators depend on earlier windows, so a late record also affects subsequent windows.
    """
    restated = restate_trends(
        _records(spark, data_dir), scratch_path(spark, "restatement")
    )
    return restated.selectExpr(
        *_INDICATOR_COLUMNS,
        "old.ticks AS old_ticks",
        "old.ad_line AS old_ad_line",
        "old.rsi AS old_rsi"
    )


def rsi_threshold_signals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows in which RSI enters or leaves the high (above 70) or low (below 30) zone.

    Signals are emitted only on zone transitions, so they do not repeat while RSI stays in a zone.
    """
    return (
        run_to_completion(RsiSignalJob, spark, data_dir, "tx_records")
        .signals.read()
        .drop("series_key")
    )


def strong_trend_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes of consecutive windows with ADX above 25 and the same trend direction.

    Gaps with no ticks do not end an episode, and the last episode may still be ongoing.
    """
    episodes = find_strong_trend_episodes(_compute_trend_history(spark, data_dir))
    return episodes.select(
        "first_window", "last_window", "direction", "windows", "peak_adx"
    )


def trend_at_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with the indicators of the latest window that had closed as of its event time.

    The window containing the alert is excluded, because the alert's amount would skew the indicators.
    """
    return enrich_alerts_with_trends(
        _records(spark, data_dir), _compute_trend_history(spark, data_dir)
    )
