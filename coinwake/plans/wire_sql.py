"""DuckDB reference SQL for the wire format queries. Avro values are omitted because DuckDB cannot process them."""

_HEX_TO_SIGNED_LONG = (
    "(('0x' || {0})::UBIGINT::HUGEINT - if({0} >= '8', 1::HUGEINT << 64, 0))::BIGINT"
)

LINK_FRAME_INDEXES = f"""
SELECT frame_id, event_time,
    CASE WHEN octet_length(value_bytes) = 8 THEN {_HEX_TO_SIGNED_LONG.format("hex(value_bytes)")} END AS tx_index
FROM wire_frames WHERE topic = 'link'"""

LINK_FRAMES = """
SELECT event_time, hex(encode(block_hash)) AS key_hex, lpad(hex(tx_index), 16, '0') AS value_hex FROM block_links"""

CURRENT_CHART_POINTS = rf"""
SELECT update_id, chart, decode(window_key[1 : octet_length(window_key) - 8]) AS series_key,
    {_HEX_TO_SIGNED_LONG.format("right(hex(window_key), 16)")} AS window_start_ms, value_text,
    CASE WHEN regexp_full_match(value_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity')
        THEN try_cast(value_text AS DOUBLE) END AS chart_value
FROM (
    SELECT * FROM chart_updates WHERE octet_length(window_key) >= 8
    QUALIFY row_number() OVER (PARTITION BY chart, window_key ORDER BY update_id DESC) = 1
) WHERE value_text IS NOT NULL"""
