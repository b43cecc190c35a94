"""DuckDB SQL fragments shared across the query definitions."""

_NUMBER_PATTERN = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def floor_to_window(seconds: int | str, time_col: str = "event_time") -> str:
    """Return SQL that floors a timestamp to the start of its epoch-aligned window."""
    return f"time_bucket(to_seconds({seconds}), {time_col}, TIMESTAMPTZ '1970-01-01 00:00:00+00')"


def within_minutes(left: str, right: str, minutes: int | str = 5) -> str:
    """Return a SQL predicate that checks whether two timestamps are at most ``minutes`` apart."""
    return f"abs(epoch_us({left}) - epoch_us({right})) <= {minutes} * 60000000::BIGINT"


def satoshi(amount: str) -> str:
    """Return SQL that converts a BTC amount to whole satoshi, or 0 if it is null or out of range."""
    return (
        f"CASE WHEN abs({amount}) <= 21e6 THEN round({amount} * 1e8)::BIGINT ELSE 0 END"
    )


CATEGORY = """CASE WHEN isnan(total_input) THEN NULL WHEN total_input < 1 THEN 1 WHEN total_input < 10 THEN 2
    WHEN total_input < 50 THEN 3 WHEN total_input < 100 THEN 4 WHEN total_input < 1000 THEN 5
    WHEN total_input >= 1000 THEN 6 END"""

IS_ALERT = "(total_input >= 100 AND NOT isnan(total_input))"

SEVERITY = f"CASE WHEN {IS_ALERT} THEN if(total_input >= 1000, 'very_high', 'high') END"

FIRST_RECORDS = """(SELECT * FROM tx_records WHERE tx_index IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tx_index ORDER BY rec_id) = 1)"""

FIRST_BLOCKS = """(SELECT * FROM block_records WHERE block_hash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY block_hash ORDER BY block_rec_id) = 1)"""

LINKS = (
    "(SELECT * FROM block_links WHERE block_hash IS NOT NULL AND tx_index IS NOT NULL)"
)

RECORDS_WITH_LATENESS = """(SELECT *, (epoch_us(max(event_time) OVER (ORDER BY rec_id)) - epoch_us(event_time)) / 1e6
    AS lateness FROM tx_records)"""

JSON_OBJECTS = """(
    WITH texts AS (
        SELECT msg_id, event_time, CASE WHEN json_valid(payload) THEN payload END::JSON AS doc FROM raw_messages
    )
    SELECT * FROM texts WHERE json_type(doc) = 'OBJECT' AND msg_id NOT IN (
        SELECT msg_id FROM texts, json_tree(doc) AS node GROUP BY msg_id, node.parent, node.key HAVING count(*) > 1))"""


def _json_long(doc: str, path: str) -> str:
    text_expr = f"({doc} ->> '$.{path}')"
    number_expr = f"CASE WHEN regexp_full_match({text_expr}, '{_NUMBER_PATTERN}') THEN {text_expr} END"
    return f"try_cast(trunc(try_cast({number_expr} AS DECIMAL(38, 18))) AS BIGINT)"


def _json_double(doc: str, path: str) -> str:
    text_expr = f"({doc} ->> '$.{path}')"
    return f"try_cast(CASE WHEN regexp_full_match({text_expr}, '{_NUMBER_PATTERN}|NaN|-?Infinity') THEN {text_expr} END AS DOUBLE)"


def _json_boolean(doc: str, path: str) -> str:
    return f"CASE lower({doc} ->> '$.{path}') WHEN 'true' THEN true WHEN 'false' THEN false END"


def json_string(doc: str, path: str) -> str:
    """Return SQL that extracts a JSON field if it is a string, and NULL otherwise."""
    return f"CASE WHEN json_type({doc}, '$.{path}') = 'VARCHAR' THEN {doc} ->> '$.{path}' END"


def _all_not_null(prefix: str, fields: dict[str, str]) -> str:
    return " AND ".join(f"{prefix}{name} IS NOT NULL" for name in fields)


def _json_array_elements(
    array_field: str, count_col: str, fields: dict[str, str]
) -> str:
    struct_fields = ", ".join(f"'{name}': {expr}" for name, expr in fields.items())
    return f"[{{{struct_fields}}} FOR e IN json_extract(doc, '$.x.{array_field}[*]')[1 : greatest({count_col}, 0)]]"


_SCALAR_FIELDS = {
    "tx_hash": json_string("doc", "x.hash"),
    "op": json_string("doc", "op"),
    "lock_time": _json_long("doc", "x.lock_time"),
    "ver": _json_long("doc", "x.ver"),
    "tx_size": _json_long("doc", "x.size"),
    "tx_time": _json_long("doc", "x.time"),
    "tx_index": _json_long("doc", "x.tx_index"),
    "vin_sz": _json_long("doc", "x.vin_sz"),
    "vout_sz": _json_long("doc", "x.vout_sz"),
    "relayed_by": json_string("doc", "x.relayed_by"),
}
_INPUT_FIELDS = {
    "input_sequence": _json_long("e", "sequence"),
    "input_script": json_string("e", "script"),
    "spent": _json_boolean("e", "prev_out.spent"),
    "prev_tx_index": _json_long("e", "prev_out.tx_index"),
    "prev_type": _json_long("e", "prev_out.type"),
    "addr": json_string("e", "prev_out.addr"),
    "prev_n": _json_long("e", "prev_out.n"),
    "prev_script": json_string("e", "prev_out.script"),
    "amount": f"{_json_double('e', 'prev_out.value')} / 1e8",
}
_OUTPUT_FIELDS = {
    "spent": _json_boolean("e", "spent"),
    "out_tx_index": _json_long("e", "tx_index"),
    "out_type": _json_long("e", "type"),
    "addr": f"CASE WHEN json_exists(e, '$.addr') THEN coalesce({json_string('e', 'addr')}, 'null') END",
    "n": _json_long("e", "n"),
    "script": json_string("e", "script"),
    "amount": f"{_json_long('e', 'value')} / 1e8",
}

PARSED_MESSAGES = f"""(
    WITH scalars AS (
        SELECT msg_id AS rec_id, event_time, doc, {", ".join(f"{expr} AS {name}" for name, expr in _SCALAR_FIELDS.items())}
        FROM {JSON_OBJECTS} WHERE json_type(doc, '$.x.inputs') = 'ARRAY' AND json_type(doc, '$.x.out') = 'ARRAY'
    ), lists AS (
        SELECT * EXCLUDE (doc), {_json_array_elements("inputs", "vin_sz", _INPUT_FIELDS)} AS inputs,
            {_json_array_elements("out", "vout_sz", _OUTPUT_FIELDS)} AS outs
        FROM scalars WHERE {_all_not_null("", _SCALAR_FIELDS)}
    )
    SELECT *,
        list_reduce([0::DOUBLE] || [i.amount FOR i IN inputs], lambda a, b: a + b) AS total_input,
        list_reduce([0::DOUBLE] || [o.amount FOR o IN outs], lambda a, b: a + b) AS total_output,
        total_input - total_output AS fees
    FROM lists
    WHERE len([i FOR i IN inputs IF {_all_not_null("i.", _INPUT_FIELDS)}]) >= vin_sz
        AND len([o FOR o IN outs IF {_all_not_null("o.", _OUTPUT_FIELDS)}]) >= vout_sz)"""


def correlation_sql(records: str = "tx_records") -> str:
    """Return SQL that interval-joins transaction records, links and block records."""
    return f"""(
    SELECT b.block_hash, 'txWithBlockCorrelation' AS op, r.rec_id, b.block_rec_id, r.tx_index, r.tx_hash,
        r.total_input, r.fees, b.height, greatest(r.event_time, l.event_time) AS pair_time
    FROM {records} AS r
    JOIN block_links AS l ON l.tx_index = r.tx_index AND {within_minutes("l.event_time", "r.event_time")}
    JOIN block_records AS b
        ON b.block_hash = l.block_hash AND {within_minutes("b.event_time", "greatest(r.event_time, l.event_time)")})"""


def bars_sql(
    records: str = "tx_records",
    seconds: int = 10,
    series: str = "'keyForDetectingTrends'",
) -> str:
    """Return SQL that aggregates records into one OHLCV bar per series and window."""
    return f"""(
    WITH ticks AS (
        SELECT {series} AS series_key, {floor_to_window(seconds)} AS window_start, event_time, rec_id, total_input AS price
        FROM {records} WHERE isfinite(total_input) AND {series} IS NOT NULL
    ), moves AS (
        SELECT *, price - lag(price) OVER (PARTITION BY series_key, window_start ORDER BY event_time, rec_id) AS move
        FROM ticks
    )
    SELECT series_key, window_start, first(price ORDER BY event_time, rec_id) AS open, max(price) AS high,
        min(price) AS low, last(price ORDER BY event_time, rec_id) AS close, sum(price) AS volume, count(*) AS ticks,
        count(*) FILTER (move > 0) AS advances, count(*) FILTER (move < 0) AS declines,
        count(*) FILTER (move = 0) AS unchanged, sum(greatest(move, 0)) AS gains, sum(greatest(-move, 0)) AS losses
    FROM moves GROUP BY ALL)"""


def _wilder_average_step(avg_col: str, value_expr: str, seed_row: int) -> str:
    """Return SQL for one Wilder smoothing step. Before ``seed_row``, the column holds a running sum."""
    return f"""CASE WHEN m.n < {seed_row} THEN s.{avg_col} + {value_expr} WHEN m.n = {seed_row} THEN (s.{avg_col} + {value_expr}) / 14
        ELSE (13 * s.{avg_col} + {value_expr}) / 14 END"""


def trends(series_bars: str = bars_sql()) -> str:
    """Return SQL that computes the trend indicators for each bar using recursive CTEs."""
    smoothing_inputs = {
        "s_gain": "m.gain",
        "s_loss": "m.loss",
        "s_up": "m.up",
        "s_down": "m.down",
        "s_range": "m.true_range",
    }
    return f"""(
    WITH RECURSIVE steps AS MATERIALIZED (
        SELECT *, row_number() OVER w AS n, (sum(advances - declines) OVER w)::BIGINT AS ad_line,
            lag(close) OVER w AS prior, high - lag(high) OVER w AS rise, lag(low) OVER w - low AS fall
        FROM {series_bars} WINDOW w AS (PARTITION BY series_key ORDER BY window_start)
    ), changes AS MATERIALIZED (
        SELECT series_key, n, greatest(close - prior, 0) AS gain, greatest(prior - close, 0) AS loss,
            if(rise > 0 AND rise > fall, rise, 0) AS up, if(fall > 0 AND fall > rise, fall, 0) AS down,
            greatest(high - low, abs(high - prior), abs(low - prior)) AS true_range
        FROM steps
    ), averages AS (
        SELECT series_key, n, {", ".join(f"0::DOUBLE AS {name}" for name in smoothing_inputs)} FROM changes WHERE n = 1
        UNION ALL
        SELECT m.series_key, m.n, {", ".join(_wilder_average_step(name, expr, 15) for name, expr in smoothing_inputs.items())}
        FROM averages AS s JOIN changes AS m ON m.series_key = s.series_key AND m.n = s.n + 1
    ), readings AS MATERIALIZED (
        SELECT series_key, n, s_gain AS avg_gain, s_loss AS avg_loss, s_range AS atr,
            if(s_gain + s_loss = 0, 50, 100 * s_gain / (s_gain + s_loss)) AS rsi,
            if(s_range = 0, 0, 100 * s_up / s_range) AS plus_di, if(s_range = 0, 0, 100 * s_down / s_range) AS minus_di,
            if(plus_di + minus_di = 0, 0, 100 * abs(plus_di - minus_di) / (plus_di + minus_di)) AS dx
        FROM averages WHERE n >= 15
    ), strengths AS (
        SELECT series_key, n, dx AS s_dx FROM readings WHERE n = 15
        UNION ALL
        SELECT m.series_key, m.n, {_wilder_average_step("s_dx", "m.dx", 28)}
        FROM strengths AS s JOIN readings AS m ON m.series_key = s.series_key AND m.n = s.n + 1
    )
    SELECT *, if(n >= 28, s_dx, NULL) AS adx
    FROM steps LEFT JOIN readings USING (series_key, n) LEFT JOIN strengths USING (series_key, n))"""
