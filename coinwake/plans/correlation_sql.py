"""DuckDB SQL equivalents of the transaction and block correlation queries."""

from coinwake.plans.common_sql import (
    CATEGORY,
    FIRST_BLOCKS,
    FIRST_RECORDS,
    IS_ALERT,
    LINKS,
    correlation_sql,
    floor_to_window,
    within_minutes,
    satoshi,
)

_CONFIRMATIONS = (
    f"(SELECT tx_index, min(event_time) AS confirmed_time FROM {LINKS} GROUP BY 1)"
)
_FIRST_SEEN_TIMES = "(SELECT tx_index, min(event_time) AS seen_time FROM tx_records WHERE tx_index IS NOT NULL GROUP BY 1)"

CORRELATED_RECORDS = f"SELECT * FROM {correlation_sql()}"

CORRELATED_IN_TIME = f"""
WITH arrivals AS (
    SELECT *, (position - (position % 1000000000 + 1000000000) % 1000000000) // 1000000000 AS batch_no FROM (
        SELECT 'record' AS log, rec_id AS position, event_time FROM tx_records
        UNION ALL SELECT 'link', link_id, event_time FROM link_log
        UNION ALL SELECT 'block', block_rec_id, event_time FROM block_records)
), shown AS (
    SELECT batches.batch_no, log, max(event_time) AS newest
    FROM (SELECT DISTINCT batch_no FROM arrivals) AS batches JOIN arrivals ON arrivals.batch_no < batches.batch_no
    GROUP BY ALL
), cutoffs AS (
    SELECT batch_no, min(newest) - INTERVAL 10 MINUTES AS cutoff FROM shown GROUP BY 1 HAVING count(*) = 3
), on_time AS (
    SELECT * FROM arrivals LEFT JOIN cutoffs USING (batch_no) WHERE cutoff IS NULL OR event_time >= cutoff
)
SELECT link_id, rec_id, block_rec_id, greatest(ro.batch_no, lo.batch_no, bo.batch_no) AS batch_no, b.block_hash,
    'txWithBlockCorrelation' AS op, r.tx_index, tx_hash, total_input, fees, height,
    greatest(r.event_time, l.event_time) AS pair_time
FROM tx_records AS r
JOIN link_log AS l ON l.tx_index = r.tx_index AND {within_minutes("l.event_time", "r.event_time")}
JOIN block_records AS b
    ON b.block_hash = l.block_hash AND {within_minutes("b.event_time", "greatest(r.event_time, l.event_time)")}
JOIN on_time AS ro ON ro.log = 'record' AND ro.position = rec_id
JOIN on_time AS lo ON lo.log = 'link' AND lo.position = link_id
JOIN on_time AS bo ON bo.log = 'block' AND bo.position = block_rec_id"""

LINKED_RECORDS = f"""
SELECT block_hash, rec_id, r.tx_index, tx_hash, op, total_input, l.event_time AS link_time,
    greatest(l.event_time, r.event_time) AS pair_time
FROM tx_records AS r JOIN {LINKS} AS l ON l.tx_index = r.tx_index AND {within_minutes("l.event_time", "r.event_time")}"""

CORRELATED_HISTORY = f"""
SELECT block_hash, tx_index, rec_id, tx_hash, total_input, block_rec_id, height, live IS NOT NULL AS seen_live
FROM (SELECT DISTINCT block_hash, tx_index FROM block_links)
JOIN {FIRST_RECORDS} USING (tx_index) JOIN {FIRST_BLOCKS} USING (block_hash)
LEFT JOIN (SELECT DISTINCT block_hash, tx_index, 1 AS live FROM {correlation_sql()}) USING (block_hash, tx_index)"""

LINK_OUTCOMES = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS link FROM block_links), counted AS (
    SELECT link, count(r.rec_id) AS known, count(*) FILTER ({within_minutes("r.event_time", "l.event_time")}) AS nearby,
        count(b.block_rec_id) AS announced,
        count(*) FILTER ({within_minutes("r.event_time", "l.event_time")}
            AND {within_minutes("b.event_time", "greatest(r.event_time, l.event_time)")}) AS joined_rows
    FROM numbered AS l LEFT JOIN tx_records AS r USING (tx_index) LEFT JOIN block_records AS b USING (block_hash)
    GROUP BY link
)
SELECT block_hash, tx_index, event_time,
    CASE WHEN block_hash IS NULL OR tx_index IS NULL THEN 'null_key' WHEN known = 0 THEN 'no_transaction'
        WHEN nearby = 0 THEN 'transaction_too_far' WHEN announced = 0 THEN 'no_block'
        WHEN joined_rows = 0 THEN 'block_too_far' ELSE 'joined' END AS outcome,
    joined_rows
FROM numbered JOIN counted USING (link)"""

WINDOW_COVERAGE = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS link FROM {LINKS})
SELECT window_minutes, count(link) AS pairs, count(DISTINCT link) AS matched_links,
    count(DISTINCT rec_id) AS matched_records,
    matched_links / (SELECT greatest(count(*), 1) FROM numbered) AS link_share
FROM (VALUES (1), (2), (5), (10), (30), (60)) AS w(window_minutes)
LEFT JOIN (numbered AS l JOIN tx_records AS r USING (tx_index))
    ON {within_minutes("l.event_time", "r.event_time", "window_minutes")}
GROUP BY 1"""

UNLINKED_RECORDS = f"""
SELECT rec_id, tx_index, tx_hash, event_time, total_input FROM tx_records
WHERE tx_index IS NOT NULL AND rec_id NOT IN (SELECT rec_id FROM ({LINKED_RECORDS}))"""

TRANSACTION_STATUS = f"""
SELECT tx_index,
    CASE WHEN seen_time IS NULL THEN 'unseen' WHEN hashes IS NULL THEN 'pending' ELSE 'confirmed' END AS status,
    seen_time, confirmed_time, first_hash AS block_hash, coalesce(hashes, 0) AS blocks
FROM {_FIRST_SEEN_TIMES} FULL JOIN (
    SELECT tx_index, min(event_time) AS confirmed_time, count(DISTINCT block_hash) AS hashes,
        first(block_hash ORDER BY event_time, block_hash) AS first_hash
    FROM {LINKS} GROUP BY 1
) USING (tx_index)"""

BLOCK_SUMMARIES = f"""
SELECT block_hash, sum(copies)::BIGINT AS joined_rows, count(*) AS transactions,
    coalesce(sum(total_input) FILTER (isfinite(total_input)), 0) AS volume,
    max(total_input) FILTER (isfinite(total_input)) AS max_input, count(*) FILTER ({IS_ALERT}) AS alerts
FROM (
    SELECT *, count(*) OVER w AS copies FROM {correlation_sql()} WINDOW w AS (PARTITION BY block_hash, tx_index)
    QUALIFY row_number() OVER (w ORDER BY rec_id) = 1
) GROUP BY 1"""

LINK_RECONCILIATION = f"""
WITH sides AS (
    SELECT block_hash, block_rec_id IS NOT NULL AS has_block, coalesce(list_distinct(tx_indexes), []) AS own,
        coalesce(indexes, []) AS sent, len(list_intersect(own, sent)) AS shared
    FROM {FIRST_BLOCKS}
    FULL JOIN (SELECT block_hash, list(tx_index) AS indexes FROM {LINKS} GROUP BY 1) USING (block_hash)
)
SELECT block_hash, has_block, len(own) AS listed, len(list_distinct(sent)) AS linked, listed - shared AS missing,
    linked - shared AS extra, len(sent) - linked AS repeated_links
FROM sides"""

CONFIRMATION_DELAYS = f"""
WITH waits AS (
    SELECT {CATEGORY} AS category, (epoch_us(confirmed_time) - epoch_us(event_time)) / 1e6 AS delay
    FROM {FIRST_RECORDS} LEFT JOIN {_CONFIRMATIONS} USING (tx_index) WHERE NOT isnan(total_input)
), sorted AS (
    SELECT category, count(*) AS transactions, count(delay) AS confirmed,
        count(*) FILTER (delay <= 300) AS within_5_min, list(delay ORDER BY delay NULLS LAST) AS delays
    FROM waits GROUP BY 1
)
SELECT * EXCLUDE (delays), delays[ceil(0.5 * confirmed)::BIGINT] AS p50_seconds,
    delays[ceil(0.9 * confirmed)::BIGINT] AS p90_seconds, delays[ceil(0.99 * confirmed)::BIGINT] AS p99_seconds
FROM sorted"""

BLOCK_FEE_RATES = f"""
WITH listed AS (SELECT DISTINCT block_hash, unnest(tx_indexes) AS tx_index FROM {FIRST_BLOCKS}), prices AS (
    SELECT block_hash, {satoshi("fees")} AS fee, fee / tx_size AS rate
    FROM listed JOIN {FIRST_RECORDS} USING (tx_index) WHERE tx_size > 0 AND fees BETWEEN 0 AND 21e6
)
SELECT block_hash, height, count(fee) AS priced, coalesce(sum(fee), 0)::BIGINT AS fee_satoshi, min(rate) AS min_rate,
    list(rate ORDER BY rate)[ceil(priced / 2)::BIGINT] AS median_rate, max(rate) AS max_rate
FROM {FIRST_BLOCKS} LEFT JOIN prices USING (block_hash) GROUP BY 1, 2"""

PENDING_BACKLOG = f"""
WITH moves AS (
    SELECT seen_time AS event_time, 1 AS step FROM {_FIRST_SEEN_TIMES}
    UNION ALL
    SELECT greatest(seen_time, confirmed_time), -1 FROM {_FIRST_SEEN_TIMES} JOIN {_CONFIRMATIONS} USING (tx_index)
), minutes AS (
    SELECT {floor_to_window(60)} AS minute_start, count(*) FILTER (step = 1) AS entered,
        count(*) FILTER (step = -1) AS confirmed
    FROM moves GROUP BY 1
)
SELECT *, (sum(entered - confirmed) OVER (ORDER BY minute_start))::BIGINT AS pending FROM minutes"""

MAIN_CHAIN = f"""
WITH RECURSIVE blocks AS MATERIALIZED (SELECT block_hash, prev_hash, block_rec_id FROM {FIRST_BLOCKS}), placed AS (
    SELECT b.*, b.block_hash AS root_hash, 0::BIGINT AS depth
    FROM blocks AS b ANTI JOIN blocks AS p ON p.block_hash = b.prev_hash
    UNION ALL
    SELECT b.*, root_hash, depth + 1 FROM placed AS p JOIN blocks AS b ON b.prev_hash = p.block_hash
), main AS (
    SELECT first(block_hash ORDER BY depth DESC, block_rec_id) AS block_hash, 1::BIGINT AS buried
    FROM placed GROUP BY root_hash
    UNION ALL
    SELECT prev_hash, buried + 1 FROM main JOIN blocks USING (block_hash)
)
SELECT block_hash, root_hash, depth, buried IS NOT NULL AS on_main, coalesce(buried, 0) AS confirmations
FROM placed LEFT JOIN main USING (block_hash)"""

TRANSACTION_CONFIRMATIONS = f"""
SELECT tx_index, last(listed.block_hash ORDER BY chain.confirmations, listed.block_hash) FILTER (on_main) AS block_hash,
    max(chain.confirmations) AS confirmations, count(*) FILTER (NOT on_main) AS stale_blocks
FROM (SELECT DISTINCT block_hash, unnest(tx_indexes) AS tx_index FROM {FIRST_BLOCKS}) AS listed
JOIN ({MAIN_CHAIN}) AS chain USING (block_hash) WHERE tx_index IS NOT NULL GROUP BY 1"""
