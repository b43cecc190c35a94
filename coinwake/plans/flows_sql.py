"""DuckDB reference SQL for the end-to-end queries that run the raw feed through several jobs."""

from coinwake.plans.common_sql import (
    CATEGORY,
    PARSED_MESSAGES,
    SEVERITY,
    bars_sql,
    correlation_sql,
    trends,
)

ROUTED_MESSAGES = f"""
SELECT rec_id AS msg_id, tx_hash, total_input, {CATEGORY} AS category, {SEVERITY} AS severity
FROM {PARSED_MESSAGES} WHERE NOT isnan(total_input)"""

CORRELATED_MESSAGES = f"""
SELECT block_hash, rec_id AS msg_id, block_rec_id, tx_index, tx_hash, total_input, height, pair_time
FROM {correlation_sql(PARSED_MESSAGES)}"""

MESSAGE_TRENDS = f"SELECT window_start, ticks, close, ad_line, rsi, adx FROM {trends(bars_sql(PARSED_MESSAGES))}"

OUTPUT_COUNTS = f"""
WITH parsed AS MATERIALIZED {PARSED_MESSAGES}, written AS (
    SELECT 'landed' AS name FROM raw_messages
    UNION ALL SELECT if(msg_id IN (SELECT rec_id FROM parsed), 'parsed', 'quarantined') FROM raw_messages
    UNION ALL SELECT unnest(['category_' || {CATEGORY}, 'alerts_' || {SEVERITY}]) FROM parsed
    UNION ALL SELECT 'correlated' FROM {correlation_sql("parsed")}
    UNION ALL SELECT unnest(['trends', 'chart_ad', 'chart_rsi', 'chart_adx']) FROM {bars_sql("parsed")}
), outputs AS (
    SELECT unnest(['landed', 'parsed', 'quarantined', 'alerts_high', 'alerts_very_high', 'correlated', 'trends',
        'chart_ad', 'chart_rsi', 'chart_adx'] || ['category_' || n FOR n IN range(1, 7)]) AS output_name
)
SELECT output_name, count(name) AS row_count FROM outputs LEFT JOIN written ON name = output_name GROUP BY 1"""
