"""Parse raw JSON messages into typed transaction records and block links, without shuffles or Python UDFs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinwake.functions.amounts import NULL_ADDRESS, SATOSHI_PER_COIN
from coinwake.functions.strict_json import (
    MAX_DEPTH,
    as_plain_integer,
    as_string,
    exceeds_max_depth,
    preserve_number_precision,
    parse_json_object,
    to_boolean,
    to_double,
    to_long,
)
from coinwake.schemas import QUARANTINED_MESSAGE, RAW_MESSAGE, TX_OUTPUT, TX_RECORD

# Message schemas. Numbers and booleans are read as strings because senders may quote them; strings are read as
# variants so that their JSON type can be checked.
_OUTPUT_SCHEMA = """struct<
    spent string, tx_index string, type string, addr variant, value string, n string, script variant>"""
_TRANSACTION_SCHEMA = f"""struct<op variant, x struct<
    lock_time string, ver string, size string, time string, tx_index string, vin_sz string, vout_sz string,
    hash variant, relayed_by variant,
    inputs array<struct<sequence string, prev_out {_OUTPUT_SCHEMA}, script variant>>, out array<{_OUTPUT_SCHEMA}>>>"""
_BLOCK_SCHEMA = """struct<op string, x struct<
    hash variant, prev_hash variant, height variant, time variant, tx_indexes array<variant>>>"""

# Record columns mapped to their source fields in the message.
_STRING_FIELDS = {"op": "op", "tx_hash": "x.hash", "relayed_by": "x.relayed_by"}
_INTEGER_FIELDS = {
    "lock_time": "x.lock_time",
    "ver": "x.ver",
    "tx_size": "x.size",
    "tx_time": "x.time",
    "tx_index": "x.tx_index",
    "vin_sz": "x.vin_sz",
    "vout_sz": "x.vout_sz",
}
_ARRAY_FIELDS = {"inputs": "x.inputs", "outs": "x.out"}

_STRUCTURE_ERROR_SQL = f"""CASE
    WHEN payload IS NULL OR payload = '' THEN 'empty payload'
    WHEN message IS NULL AND {exceeds_max_depth("payload")} THEN 'nested deeper than {MAX_DEPTH} levels'
    WHEN message IS NULL THEN 'not exactly one JSON object with distinct keys'
    WHEN x.inputs IS NULL AND x.out IS NULL THEN 'no transaction body' END"""

_COUNT_ERROR_SQL = """CASE
    WHEN array_size(inputs) < vin_sz THEN 'fewer inputs than x.vin_sz'
    WHEN array_size(outs) < vout_sz THEN 'fewer outputs than x.vout_sz' END"""


def validate_messages(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Add the typed record columns and a rejection ``reason``, which is null for valid messages.

    A message is valid if it is one strict JSON object with every field of the transaction schema. Only
    the declared numbers of inputs and outputs are read. The record takes the message's log position
    and time; its amounts are converted to coins individually and then summed in array order. Only rejected
    messages keep their ``payload``, but all have its length as ``payload_bytes``. ``passthrough_cols`` names
    additional columns to keep.
    """
    base_cols = [*RAW_MESSAGE.names, *passthrough_cols]
    preprocessed = messages.selectExpr(
        *base_cols, _evaluate_once(preserve_number_precision("payload"), "exact")
    )
    parsed = preprocessed.selectExpr(
        *base_cols,
        _evaluate_once(parse_json_object("exact", _TRANSACTION_SCHEMA), "message"),
    )
    typed = parsed.selectExpr("*", "message.*").selectExpr(
        *base_cols,
        f"{_STRUCTURE_ERROR_SQL} AS shape_fault",
        _evaluate_once(_typed_record_sql(), "record"),
    )
    validated = typed.selectExpr("*", "msg_id AS rec_id", "record.*").selectExpr(
        "* EXCEPT (shape_fault, record)",
        "aggregate(inputs.prev_out.value, 0D, (total, amount) -> total + amount) AS total_input",
        "aggregate(outs.value, 0D, (total, amount) -> total + amount) AS total_output",
        f"coalesce(shape_fault, {_field_error_sql()}, {_COUNT_ERROR_SQL}) AS reason",
    )
    return validated.selectExpr(
        "* EXCEPT (payload)",
        "total_input - total_output AS fees",
        "bigint(coalesce(octet_length(payload), 0)) AS payload_bytes",
        "CASE WHEN reason IS NOT NULL THEN payload END AS payload",
    )


def parse_transactions(messages: DataFrame) -> DataFrame:
    """Return the typed record of every valid message."""
    return (
        validate_messages(messages)
        .filter(F.col("reason").isNull())
        .select(*TX_RECORD.names)
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return every message that is not a valid transaction, unmodified, with its rejection reason."""
    return (
        validate_messages(messages)
        .filter(F.col("reason").isNotNull())
        .select(*QUARANTINED_MESSAGE.names)
    )


def explode_inputs(records: DataFrame) -> DataFrame:
    """Return one row per input of each record, with its zero-based position in the record."""
    return records.select(
        "rec_id", "tx_hash", F.posexplode("inputs").alias("pos", "input")
    ).select(
        "rec_id",
        "pos",
        "tx_hash",
        F.col("input.sequence").alias("input_sequence"),
        F.col("input.script").alias("input_script"),
        "input.prev_out.spent",
        F.col("input.prev_out.tx_index").alias("prev_tx_index"),
        F.col("input.prev_out.type").alias("prev_type"),
        "input.prev_out.addr",
        F.col("input.prev_out.n").alias("prev_n"),
        F.col("input.prev_out.script").alias("prev_script"),
        F.col("input.prev_out.value").alias("amount"),
    )


def explode_outputs(records: DataFrame) -> DataFrame:
    """Return one row per output of each record, with its zero-based position in the record."""
    return records.select(
        "rec_id", "tx_hash", F.posexplode("outs").alias("pos", "output")
    ).select(
        "rec_id",
        "pos",
        "tx_hash",
        "output.spent",
        F.col("output.tx_index").alias("out_tx_index"),
        F.col("output.type").alias("out_type"),
        "output.addr",
        "output.n",
        "output.script",
        F.col("output.value").alias("amount"),
    )


def parse_blocks(messages: DataFrame) -> DataFrame:
    """Return the typed record of every block message that has a hash and a transaction list.

    Other fields and list elements become null if they do not have the expected JSON type.
    """
    # Pre-filter to avoid parsing most of the feed. A block message's op is either literal or Unicode-escaped.
    candidates = messages.filter(
        r"""contains(payload, '"block"') OR contains(payload, r'\u')"""
    )
    return (
        candidates.selectExpr(
            "msg_id",
            "event_time",
            _evaluate_once(parse_json_object("payload", _BLOCK_SCHEMA), "message"),
        )
        .filter("message.op = 'block'")
        .selectExpr(
            "msg_id AS block_rec_id",
            "event_time",
            f"{as_string('message.x.hash')} AS block_hash",
            f"{as_string('message.x.prev_hash')} AS prev_hash",
            f"{as_plain_integer('message.x.height')} AS height",
            f"{as_plain_integer('message.x.time')} AS block_time",
            f"transform(message.x.tx_indexes, element -> {as_plain_integer('element')}) AS tx_indexes",
        )
        .dropna(subset=["block_hash", "tx_indexes"])
    )


def explode_block_links(blocks: DataFrame) -> DataFrame:
    """Return one link per transaction listed in a block record, with its zero-based position in the list."""
    exploded_tx_indexes = F.posexplode("tx_indexes").alias("pos", "tx_index")
    return blocks.select(
        "block_rec_id", "block_hash", "event_time", exploded_tx_indexes
    ).filter("tx_index IS NOT NULL")


def _evaluate_once(expr: str, alias: str) -> str:
    """Wrap an expensive expression in a generator so that predicate pushdown cannot copy it into later filters."""
    return f"explode(array({expr})) AS {alias}"


def _typed_record_sql() -> str:
    """Build SQL for a message's typed record, with null for each missing or wrongly typed field."""
    scalars = [f"{as_string(path)} AS {name}" for name, path in _STRING_FIELDS.items()]
    scalars += [f"{to_long(path)} AS {name}" for name, path in _INTEGER_FIELDS.items()]
    prev_out = _typed_output_sql(
        "i.prev_out", as_string("i.prev_out.addr"), to_double("i.prev_out.value")
    )
    # A JSON null is a variant value like any other; only a missing field is an SQL null.
    addr = f"CASE WHEN o.addr IS NOT NULL THEN coalesce({as_string('o.addr')}, '{NULL_ADDRESS}') END"
    return f"""struct(
        {", ".join(scalars)},
        transform({_slice_to_declared_count("x.inputs", "x.vin_sz")}, i -> struct(
            {to_long("i.sequence")} AS sequence, {prev_out} AS prev_out, {as_string("i.script")} AS script
        )) AS inputs,
        transform({_slice_to_declared_count("x.out", "x.vout_sz")}, o -> {_typed_output_sql("o", addr, to_long("o.value"))}) AS outs
    )"""


def _slice_to_declared_count(array_expr: str, count_expr: str) -> str:
    """Build SQL that truncates an array to at most its declared number of elements."""
    return f"slice({array_expr}, 1, int(greatest(least({to_long(count_expr)}, array_size({array_expr})), 0)))"


def _typed_output_sql(output: str, addr: str, satoshi: str) -> str:
    return f"""struct(
        {to_boolean(f"{output}.spent")} AS spent,
        {to_long(f"{output}.tx_index")} AS tx_index,
        {to_long(f"{output}.type")} AS type,
        {addr} AS addr,
        {satoshi} / {SATOSHI_PER_COIN}D AS value,
        {to_long(f"{output}.n")} AS n,
        {as_string(f"{output}.script")} AS script)"""


def _field_error_sql() -> str:
    """Build SQL for an error message naming a field that is null in the typed record, if there is one."""
    field_paths = _STRING_FIELDS | _INTEGER_FIELDS | _ARRAY_FIELDS
    input_fields = [
        "sequence",
        "script",
        *(f"prev_out.{name}" for name in TX_OUTPUT.names),
    ]
    null_input_path = _first_null_path_sql(
        {f"i.{name}": f"x.inputs[].{name}" for name in input_fields}
    )
    null_output_path = _first_null_path_sql(
        {f"o.{name}": f"x.out[].{name}" for name in TX_OUTPUT.names}
    )
    return f"""'missing or wrongly typed: ' || coalesce(
        {_first_null_path_sql(field_paths)},
        array_min(transform(inputs, i -> {null_input_path})),
        array_min(transform(outs, o -> {null_output_path})))"""


def _first_null_path_sql(paths: dict[str, str]) -> str:
    return (
        "CASE "
        + " ".join(f"WHEN {expr} IS NULL THEN '{path}'" for expr, path in paths.items())
        + " END"
    )
