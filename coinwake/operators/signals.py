"""Signals derived from a trend table: RSI zone changes, strong-trend episodes and alert enrichment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinwake.functions.amounts import is_alert_amount, severity
from coinwake.functions.times import window_start
from coinwake.operators.bars import BAR_KEY, TREND_WINDOW
from coinwake.operators.ordered import previous_non_null, scan_windows, total
from coinwake.schemas import DOUBLE, STRING, TIMESTAMP, struct

# Wilder's thresholds for an overbought or oversold RSI, and for the ADX of a strong trend.
RSI_HIGH = 70.0
RSI_LOW = 30.0
STRONG_ADX = 25.0

ZONE_CHANGE = struct(
    window_start=TIMESTAMP,
    series_key=STRING,
    from_zone=STRING,
    to_zone=STRING,
    rsi=DOUBLE,
    close=DOUBLE,
)


def detect_zone_changes(
    trends: DataFrame, low: float = RSI_LOW, high: float = RSI_HIGH
) -> DataFrame:
    """Return the windows in which the RSI enters another zone. A series is neutral until it has an RSI."""

    def zone_sql(rsi_col: str) -> str:
        return f"CASE WHEN {rsi_col} > {high} THEN 'high' WHEN {rsi_col} < {low} THEN 'low' ELSE 'neutral' END"

    with_zones = trends.selectExpr(
        "*", f"{zone_sql('prior_rsi')} AS from_zone", f"{zone_sql('rsi')} AS to_zone"
    )
    return with_zones.filter("from_zone != to_zone").select(*ZONE_CHANGE.names)


def find_strong_trend_episodes(
    trends: DataFrame, window: float = TREND_WINDOW, threshold: float = STRONG_ADX
) -> DataFrame:
    """Return runs of consecutive windows with the same direction and an ADX above the threshold.

    Uses gaps-and-islands grouping: the running count of windows without a strong trend in a run's direction
    is constant within that run, so it serves as the run id.
    """
    direction = (
        f"CASE WHEN adx > {threshold} THEN if(plus_di > minus_di, 'up', 'down') END"
    )
    with_gap_counts = scan_windows(
        trends.selectExpr(*BAR_KEY, "adx", f"{direction} AS direction"),
        ["series_key"],
        "window_start",
        window,
        not_up=total("if(direction = 'up', 0, 1)"),
        not_down=total("if(direction = 'down', 0, 1)"),
    )
    return (
        with_gap_counts.filter("direction IS NOT NULL")
        .groupBy(
            "series_key",
            "direction",
            F.expr("if(direction = 'up', not_up, not_down) AS run"),
        )
        .agg(
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
            F.count("*").alias("windows"),
            F.max("adx").alias("peak_adx"),
        )
        .drop("run")
    )


def enrich_alerts_with_trends(
    records: DataFrame, trends: DataFrame, window: float = TREND_WINDOW
) -> DataFrame:
    """Enrich each alert with a single series' indicators from the last window that closed before the alert.

    The as-of lookup runs once per window with alerts, and the result is joined to the alerts on their window.
    """
    amount = F.col("total_input")
    alerts = records.filter(is_alert_amount(amount)).select(
        "rec_id",
        "event_time",
        "total_input",
        severity(amount).alias("severity"),
        window_start("event_time", window).alias("own_window"),
    )
    indicators = trends.selectExpr(
        "window_start AS own_window",
        "struct(window_start, ad_line, rsi, adx) AS reading",
    )
    windows = indicators.join(
        alerts.select("own_window").distinct(), "own_window", "full"
    )
    prior_indicators = scan_windows(
        windows, [], "own_window", window, context=previous_non_null("reading")
    )
    return alerts.join(prior_indicators, "own_window").select(
        "rec_id", "event_time", "total_input", "severity", "context.*"
    )
