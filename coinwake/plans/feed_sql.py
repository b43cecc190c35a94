"""DuckDB SQL equivalents of the feed queries."""

from coinwake.plans.common_sql import (
    JSON_OBJECTS,
    PARSED_MESSAGES,
    RECORDS_WITH_LATENESS,
    floor_to_window,
    json_string,
)

LANDED_MESSAGES = "SELECT msg_id, event_time, payload FROM raw_messages"

PARSED_TRANSACTIONS = (
    f"SELECT rec_id AS msg_id, * EXCLUDE (rec_id, inputs, outs) FROM {PARSED_MESSAGES}"
)

REJECTED_MESSAGES = (
    f"{LANDED_MESSAGES} WHERE msg_id NOT IN (SELECT rec_id FROM {PARSED_MESSAGES})"
)

PARSED_INPUTS = f"""
SELECT rec_id AS msg_id, (generate_subscripts(inputs, 1) - 1)::INT AS pos, tx_hash, unnest(inputs, max_depth := 2)
FROM {PARSED_MESSAGES}"""

PARSED_OUTPUTS = f"""
SELECT rec_id AS msg_id, (generate_subscripts(outs, 1) - 1)::INT AS pos, tx_hash, unnest(outs, max_depth := 2)
FROM {PARSED_MESSAGES}"""

_ANNOUNCEMENTS = f"""(
    SELECT *, {json_string("doc", "x.hash")} AS block_hash, json_extract(doc, '$.x.tx_indexes[*]') AS listed
    FROM {JSON_OBJECTS}
    WHERE (doc ->> '$.op') = 'block' AND json_type(doc, '$.x.tx_indexes') = 'ARRAY' AND block_hash IS NOT NULL)"""

_PLAIN_INTEGER = (
    "CASE WHEN json_type({0}) IN ('BIGINT', 'UBIGINT') THEN try_cast({0} AS BIGINT) END"
)

ANNOUNCED_BLOCKS = f"""
SELECT msg_id AS block_rec_id, event_time, block_hash, {json_string("doc", "x.prev_hash")} AS prev_hash,
    {_PLAIN_INTEGER.format("json_extract(doc, '$.x.height')")} AS height,
    {_PLAIN_INTEGER.format("json_extract(doc, '$.x.time')")} AS block_time, len(listed)::INT AS listed
FROM {_ANNOUNCEMENTS}"""

ANNOUNCED_LINKS = f"""
SELECT msg_id, pos, block_hash, {_PLAIN_INTEGER.format("e")} AS tx_index, event_time
FROM (SELECT *, unnest(listed) AS e, (generate_subscripts(listed, 1) - 1)::INT AS pos FROM {_ANNOUNCEMENTS})
WHERE tx_index IS NOT NULL"""

MERGED_LEDGER = f"""
WITH sightings AS (
    SELECT tx_hash, tx_index, relayed_by, total_input, event_time, rec_id, 0 AS is_message
    FROM tx_records WHERE tx_hash IS NOT NULL AND tx_index IS NOT NULL
    UNION ALL
    SELECT tx_hash, tx_index, relayed_by, total_input, event_time, rec_id, 1 FROM {PARSED_MESSAGES}
)
SELECT tx_hash, tx_index, relayed_by, total_input, min(event_time) OVER w AS first_seen, event_time AS last_seen,
    count(*) OVER w AS sightings,
    CASE avg(is_message) OVER w WHEN 0 THEN 'kept' WHEN 1 THEN 'inserted' ELSE 'updated' END AS outcome
FROM sightings WINDOW w AS (PARTITION BY tx_hash)
QUALIFY row_number() OVER (w ORDER BY event_time DESC, is_message DESC, rec_id DESC) = 1"""

FIRST_ARRIVALS = """
SELECT tx_hash, rec_id, event_time, tx_index, relayed_by, total_input
FROM tx_records WHERE tx_hash IS NOT NULL AND tx_index IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY rec_id) = 1"""

RECORD_PROBLEMS = """
WITH bodies AS (SELECT * FROM tx_records WHERE tx_index IS NOT NULL), amounts AS (
    SELECT rec_id, unnest([total_input, total_output]) AS amount FROM bodies
    UNION ALL SELECT rec_id, unnest(inputs).prev_out.value FROM bodies
    UNION ALL SELECT rec_id, unnest(outs).value FROM bodies
)
SELECT rec_id, 'no_body' AS problem, tx_hash FROM tx_records WHERE tx_index IS NULL
UNION ALL SELECT rec_id, 'no_key', tx_hash FROM bodies WHERE tx_hash IS NULL OR tx_hash = ''
UNION ALL SELECT rec_id, 'count_mismatch', tx_hash FROM bodies
    WHERE coalesce(vin_sz != len(inputs), true) OR coalesce(vout_sz != len(outs), true)
UNION ALL SELECT rec_id, 'bad_amount', tx_hash FROM bodies
    WHERE rec_id IN (SELECT rec_id FROM amounts WHERE amount IS NULL OR amount < 0 OR NOT isfinite(amount))
UNION ALL SELECT rec_id, 'negative_fee', tx_hash FROM bodies WHERE fees < 0"""

FEED_HEALTH = f"""
SELECT {floor_to_window(60, "m.event_time")} AS minute_start, count(*) AS messages, count(p.rec_id) AS parsed,
    messages - parsed AS rejected, rejected / messages AS reject_share,
    sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes, max(coalesce(strlen(payload), 0)) AS max_bytes
FROM raw_messages AS m LEFT JOIN {PARSED_MESSAGES} AS p ON p.rec_id = m.msg_id GROUP BY 1"""

FEED_GAPS = """
SELECT lag(event_time) OVER (ORDER BY event_time) AS gap_start, event_time AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM raw_messages QUALIFY gap_seconds > 30"""

SCHEMA_PROFILE = f"""
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT msg_id, event_time, node.id, node.parent, node.key, node.type FROM {JSON_OBJECTS}, json_tree(doc) AS node
), paths AS (
    SELECT msg_id, event_time, id, type, '$' AS json_path FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT c.msg_id, c.event_time, c.id, c.type, json_path || if(p.type = 'ARRAY', '[]', '.' || c.key)
    FROM paths AS p JOIN nodes AS c ON c.msg_id = p.msg_id AND c.parent = p.id
)
SELECT json_path,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_kind,
    count(*) AS occurrences, count(DISTINCT msg_id) AS messages,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM paths GROUP BY 1, 2"""

LATE_ARRIVALS = f"""
SELECT allowance_seconds, count(rec_id) AS late_records,
    late_records / (SELECT greatest(count(*), 1) FROM tx_records) AS late_share,
    count(DISTINCT {floor_to_window(10)}) AS windows_hit
FROM (VALUES (0), (10), (60), (300), (3600), (86400)) AS a(allowance_seconds)
LEFT JOIN {RECORDS_WITH_LATENESS} ON lateness > allowance_seconds GROUP BY 1"""

_PARSED_REPAIRS = PARSED_MESSAGES.replace(
    "raw_messages", "(SELECT * REPLACE (repair_id AS msg_id) FROM message_repairs)"
)

REPLAYED_MESSAGES = f"""
WITH parsed AS MATERIALIZED {PARSED_MESSAGES}, accepted AS (
    SELECT rec_id AS msg_id, 'parsed' AS outcome, NULL::BIGINT AS repair_id, * FROM parsed
    UNION ALL (
        SELECT msg_id, 'recovered', repair_id, valid.*
        FROM message_repairs JOIN {_PARSED_REPAIRS} AS valid ON valid.rec_id = repair_id
        WHERE msg_id NOT IN (SELECT rec_id FROM parsed)
        QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY repair_id) = 1)
)
SELECT msg_id, raw_messages.event_time, coalesce(outcome, 'quarantined') AS outcome, repair_id, tx_hash, tx_index,
    relayed_by, total_input, total_output, fees
FROM raw_messages LEFT JOIN accepted USING (msg_id)"""
