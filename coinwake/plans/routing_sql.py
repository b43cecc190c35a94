"""DuckDB reference SQL for the routing queries."""

from coinwake.plans.common_sql import (
    CATEGORY,
    FIRST_RECORDS,
    IS_ALERT,
    PARSED_MESSAGES,
    SEVERITY,
    floor_to_window,
    satoshi,
)

ROUTED_RECORDS = f"""
SELECT rec_id, {CATEGORY} AS category, event_time, tx_hash, total_input FROM tx_records WHERE category IS NOT NULL"""

ALERT_HEADLINES = f"""
SELECT rec_id, {SEVERITY} AS severity, tx_hash, total_input,
    'ALERT_' || severity || ': transaction with hash: ' || coalesce(tx_hash, 'null') AS headline
FROM tx_records WHERE {IS_ALERT}"""

CATEGORY_TOTALS = f"""
SELECT {CATEGORY} AS category, count(*) AS records,
    sum({satoshi("total_input")}) / 1e8 AS input_coins, sum({satoshi("fees")}) / 1e8 AS fee_coins
FROM (SELECT total_input, fees FROM tx_records UNION ALL SELECT total_input, fees FROM {PARSED_MESSAGES})
WHERE isfinite(total_input) GROUP BY 1"""

RULE_BRANCHES = """
SELECT rec_id, rule_set, rule_id, branch_name, total_input
FROM tx_records JOIN route_rules ON NOT isnan(total_input)
    AND (lower_bound IS NULL OR (NOT isnan(lower_bound) AND lower_bound <= total_input))
    AND (upper_bound IS NULL OR (NOT isnan(upper_bound) AND total_input < upper_bound))
QUALIFY row_number() OVER (PARTITION BY rec_id, rule_set ORDER BY priority, rule_id) = 1"""

DAILY_MANIFEST = f"""
SELECT timezone('UTC', event_time)::DATE AS event_day, {CATEGORY} AS category, count(*) AS records,
    count(DISTINCT tx_index) AS transactions, min(total_input) AS min_input, max(total_input) AS max_input
FROM tx_records WHERE NOT isnan(total_input) GROUP BY 1, 2"""

CATEGORY_VOLUME = f"""
SELECT *, records / sum(records) OVER (PARTITION BY minute_start) AS record_share
FROM (
    SELECT {floor_to_window(60)} AS minute_start, {CATEGORY} AS category, count(*) AS records, sum(total_input) AS volume
    FROM tx_records WHERE isfinite(total_input) GROUP BY 1, 2
)"""

MOVING_VOLUME = f"""
SELECT {floor_to_window(60)} - to_minutes(back) AS window_start, count(*) AS ticks, sum(total_input) AS volume,
    avg(total_input) AS mean_input, max(total_input) AS max_input
FROM (SELECT *, unnest(range(5)) AS back FROM tx_records) WHERE isfinite(total_input) GROUP BY 1"""

HOURLY_TOP_ALERTS = f"""
SELECT {floor_to_window(3600)} AS hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY total_input DESC, rec_id))::INT AS place,
    rec_id, tx_index, tx_hash, total_input, {SEVERITY} AS severity
FROM {FIRST_RECORDS} WHERE isfinite(total_input) AND total_input >= 100 QUALIFY place <= 10"""

ALERT_BURSTS = f"""
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY relayed_by ORDER BY event_time) + INTERVAL 5 MINUTE
        AS after_pause
    FROM tx_records WHERE {IS_ALERT}
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY relayed_by ORDER BY event_time) AS burst FROM marked
)
SELECT relayed_by, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS alerts,
    count(*) FILTER (total_input >= 1000) AS very_high, max(total_input) AS max_input
FROM numbered GROUP BY relayed_by, burst"""

REVIEWED_RECORDS = """
SELECT rec_id, CASE
        WHEN tx_hash IS NULL THEN 'no_key'
        WHEN len(inputs) = 0 THEN 'no_inputs'
        WHEN total_input >= 100 AND NOT isnan(total_input) THEN 'large'
        WHEN fees > total_input / 100 AND NOT isnan(fees) AND NOT isnan(total_input) THEN 'high_fee'
        WHEN len([o FOR o IN outs IF o.addr = 'null']) > 0 THEN 'no_address'
        WHEN len([i FOR i IN inputs IF i.sequence < 4294967294]) > 0 THEN 'replaceable'
    END AS branch_name, event_time, tx_hash, total_input
FROM tx_records WHERE branch_name IS NOT NULL"""
