"""DuckDB reference SQL for the trend queries."""

from coinwake.plans.common_sql import (
    CATEGORY,
    IS_ALERT,
    SEVERITY,
    RECORDS_WITH_LATENESS,
    bars_sql,
    trends,
)

_CANDLE_COLUMNS = "open, high, low, close, volume, ticks"
_INDICATOR_COLUMNS = "window_start, ticks, close, ad_line, rsi, adx"

TREND_TABLE = f"SELECT series_key, window_start, ticks, high, low, close, ad_line, rsi, adx FROM {trends()}"

CHART_VALUES = f"""
SELECT unnest(['ad', 'rsi', 'adx']) AS chart, window_start,
    hex(encode(series_key)) || lpad(hex(epoch_ms(window_start)), 16, '0') AS key_hex,
    coalesce(unnest([ad_line::DOUBLE, rsi, adx]), 0) AS chart_value
FROM {trends()}"""

CANDLES = f"SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, {_CANDLE_COLUMNS} FROM {bars_sql()}"

WINDOW_FOLDS = f"""
SELECT window_start, ticks, advances, declines, unchanged, gains, losses,
    if(gains + losses = 0, 50, 100 * gains / (gains + losses)) AS window_rsi
FROM {bars_sql()}"""

ADVANCE_DECLINE = f"SELECT window_start, advances, declines, advances - declines AS ad_net, ad_line FROM {trends()}"

RELATIVE_STRENGTH = (
    f"SELECT window_start, close, avg_gain, avg_loss, rsi FROM {trends()}"
)

DIRECTIONAL_INDEX = (
    f"SELECT window_start, atr, plus_di, minus_di, dx, adx FROM {trends()}"
)

RELAY_TRENDS = f"SELECT series_key AS relayed_by, {_INDICATOR_COLUMNS} FROM {trends(bars_sql(series='relayed_by'))}"

CATEGORY_TRENDS = f"SELECT series_key AS category, {_INDICATOR_COLUMNS} FROM {trends(bars_sql(seconds=60, series=CATEGORY))}"

ROLLED_UP_CANDLES = " UNION ALL ".join(
    f"SELECT {seconds} AS bar_seconds, window_start, {_CANDLE_COLUMNS} FROM {bars_sql(seconds=seconds)}"
    for seconds in (60, 300, 3600, 86400)
)

RESTATED_TRENDS = f"""
SELECT repaired.*, before.ticks AS old_ticks, before.ad_line AS old_ad_line, before.rsi AS old_rsi
FROM (SELECT {_INDICATOR_COLUMNS} FROM {trends()}) AS repaired
LEFT JOIN {trends(bars_sql(f"(SELECT * FROM {RECORDS_WITH_LATENESS} WHERE lateness <= 60)"))} AS before USING (window_start)"""

RSI_SIGNALS = f"""
SELECT window_start, lag(to_zone, 1, 'neutral') OVER (ORDER BY window_start) AS from_zone, to_zone, rsi, close
FROM (SELECT *, CASE WHEN rsi > 70 THEN 'high' WHEN rsi < 30 THEN 'low' ELSE 'neutral' END AS to_zone FROM {trends()})
WHERE rsi IS NOT NULL QUALIFY from_zone != to_zone"""

STRONG_EPISODES = f"""
WITH strong AS (
    SELECT *, if(plus_di > minus_di, 'up', 'down') AS direction,
        n - row_number() OVER (PARTITION BY direction ORDER BY n) AS run
    FROM {trends()} WHERE adx > 25
)
SELECT min(window_start) AS first_window, max(window_start) AS last_window, direction, count(*) AS windows,
    max(adx) AS peak_adx
FROM strong GROUP BY direction, run"""

ALERT_CONTEXT = f"""
SELECT rec_id, event_time, total_input, {SEVERITY} AS severity, window_start, ad_line, rsi, adx
FROM (SELECT * FROM tx_records WHERE {IS_ALERT})
ASOF LEFT JOIN {trends()} ON event_time >= window_start + INTERVAL 10 SECOND"""
