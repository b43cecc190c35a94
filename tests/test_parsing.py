"""Tests for the parser, using handwritten messages and a pure-Python reference parser for mutated ones.

All payloads are synthetic, and most are deliberately corrupted.
"""

import copy
import json
import math
import re
from collections import Counter
from decimal import Decimal
from functools import reduce
from operator import add, getitem

import pytest

from coinwake.batch.feed import quarantine
from coinwake.batch.repairs import replay_repairs
from coinwake.functions.strict_json import MAX_DEPTH
from coinwake.operators.feed_quality import profile_schema
from coinwake.operators.parsing import (
    validate_messages,
    parse_blocks,
    parse_transactions,
    explode_block_links,
)
from coinwake.schemas import MESSAGE_REPAIR, RAW_MESSAGE
from coinwake.sources.logs import Log
from tests.support import (
    assert_same_rows,
    timestamp_at,
    frame,
    message,
    collect_rows,
    make_transaction_json,
    collect_sorted_values,
)

VALID_PAYLOAD = json.dumps(make_transaction_json())
NUMBER_PATTERN = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")

EDGE_CASE_VALUES = (
    r"""null true false 0 -0 1 -1 3 1.9 -1.9 1e2 1E-2 25e-1 1e-30 1e19 1e400
    9223372036854775807 9223372036854775808 -9223372036854775808 -9223372036854775809 9223372036854775807.9
    9007199254740993e0 -9.223372036854775808E+18 9.223372036854775807e18 9.223372036854775808e18
    0e400 -1e-0 2.82879384806159e17
    0.9999999999999999999999999999999999999999 "0.99999999999999999999e0" "0e400" "-9007199254740993E0" "1e-99999"
    "" "1" "-1.9" "1e2" "01" "+1" "1." ".5" "0x1" "1d" "1\n" "١" "TRUE" "False" "t" "yes"
    "NaN" "nan" "Infinity" "-Infinity" "inf" "null" "é\"" [] [1] {} {"a":1}""".split()
)
EDGE_CASE_VALUES += [json.dumps(text) for text in (" 1", "true ", "é\U0001f4b0")]


def messages(spark, payloads):
    return frame(
        spark,
        (message(msg_id, payload) for msg_id, payload in enumerate(payloads)),
        RAW_MESSAGE,
    )


def get_rejection_reasons(spark, payloads):
    reasons_by_id = {
        row["msg_id"]: row["reason"]
        for row in collect_rows(validate_messages(messages(spark, payloads)))
    }
    return [reasons_by_id[msg_id] for msg_id in range(len(payloads))]


def expect(condition: bool) -> None:
    if not condition:
        raise TypeError


def parse_number(value) -> Decimal:
    expect(
        isinstance(value, Decimal)
        or (isinstance(value, str) and bool(NUMBER_PATTERN.fullmatch(value)))
    )
    return Decimal(value)


def parse_integer(value) -> int:
    expect(-(2**63) <= int(parse_number(value)) < 2**63)
    return int(parse_number(value))


def require_type(expected_type, value):
    expect(isinstance(value, expected_type))
    return value


def parse_output(element, addr, satoshi) -> dict:
    spent = {"true": True, "false": False}[
        str(require_type(bool | str, element["spent"])).lower()
    ]
    integer_fields = {
        name: parse_integer(element[name]) for name in ("tx_index", "type", "n")
    }
    return integer_fields | {
        "spent": spent,
        "addr": addr,
        "value": satoshi / 1e8,
        "script": require_type(str, element["script"]),
    }


def parse_input(element) -> dict:
    prev_out = element["prev_out"]
    value = prev_out["value"]
    satoshi = float(
        value if value in ("NaN", "Infinity", "-Infinity") else parse_number(value)
    )
    return {
        "sequence": parse_integer(element["sequence"]),
        "prev_out": parse_output(
            prev_out, require_type(str, prev_out["addr"]), satoshi
        ),
        "script": require_type(str, element["script"]),
    }


def read_by_hand(payload: str) -> dict | None:
    """Parse a well-formed JSON payload into a typed record, or return None if it fails validation."""
    try:
        document = json.loads(payload, parse_int=Decimal, parse_float=Decimal)
        tx = document["x"]
        json_keys = {"tx_size": "size", "tx_time": "time"}
        columns = (
            "lock_time",
            "ver",
            "tx_size",
            "tx_time",
            "tx_index",
            "vin_sz",
            "vout_sz",
        )
        row = {
            column: parse_integer(tx[json_keys.get(column, column)])
            for column in columns
        }
        row |= {
            "op": require_type(str, document["op"]),
            "tx_hash": require_type(str, tx["hash"]),
        }
        row["relayed_by"] = require_type(str, tx["relayed_by"])
        expect(
            row["vin_sz"] <= len(require_type(list, tx["inputs"]))
            and row["vout_sz"] <= len(require_type(list, tx["out"]))
        )
        row["inputs"] = [
            parse_input(element) for element in tx["inputs"][: max(row["vin_sz"], 0)]
        ]
        row["outs"] = [
            parse_output(
                output,
                output["addr"] if isinstance(output["addr"], str) else "null",
                parse_integer(output["value"]),
            )
            for output in tx["out"][: max(row["vout_sz"], 0)]
        ]
    except (KeyError, TypeError):
        return None
    row["total_input"] = reduce(
        add, (element["prev_out"]["value"] for element in row["inputs"]), 0.0
    )
    row["total_output"] = reduce(
        add, (element["value"] for element in row["outs"]), 0.0
    )
    return row | {"fees": row["total_input"] - row["total_output"]}


def iter_json_paths(value, path=()):
    members = (
        value.items()
        if isinstance(value, dict)
        else enumerate(value) if isinstance(value, list) else ()
    )
    for key, member in members:
        yield (*path, key)
        yield from iter_json_paths(member, (*path, key))


def generate_mutated_payloads():
    """Yield variants of a valid payload with one field at a time removed or replaced by each edge-case value."""
    original = make_transaction_json([100_000_000, 7], [50_000_000, 3])
    for *parent_path, key in iter_json_paths(original):
        document = copy.deepcopy(original)
        parent = reduce(getitem, parent_path, document)
        parent[key] = "@"
        yield from (
            json.dumps(document).replace('"@"', value) for value in EDGE_CASE_VALUES
        )
        del parent[key]
        yield json.dumps(document)


def test_parser_matches_reference_on_mutated_payloads(spark):
    payloads = list(generate_mutated_payloads())
    expected = [
        row | {"rec_id": rec_id, "event_time": timestamp_at(0)}
        for rec_id, row in enumerate(map(read_by_hand, payloads))
        if row is not None
    ]
    parsed = collect_rows(parse_transactions(messages(spark, payloads)))
    mismatched_ids = {row["rec_id"] for row in parsed} ^ {
        row["rec_id"] for row in expected
    }
    assert not [payloads[rec_id] for rec_id in mismatched_ids]
    assert 400 < len(expected) < len(payloads) / 2
    assert_same_rows(parsed, expected)


def test_payload_must_be_exactly_one_strict_json_object(spark):
    extra_field_template = VALID_PAYLOAD[:-1] + ', "extra": %s}'
    invalid_payloads = [
        *(
            VALID_PAYLOAD + suffix
            for suffix in (
                "x",
                ",",
                "]",
                "}",
                VALID_PAYLOAD,
                ", 1",
                ", 1]",
                "\0",
                " // note",
            )
        ),
        *(
            prefix + VALID_PAYLOAD
            for prefix in ("x", "\N{ZERO WIDTH NO-BREAK SPACE}", "1,", "\f")
        ),
        *(
            extra_field_template % value
            for value in (
                "NaN",
                "01",
                "'a'",
                '"\t"',
                '"\\x"',
                "[1,]",
                '{"a": 1, "a": 1}',
                "tru",
            )
        ),
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD[:-1] + ', "op": "utx"}',
        VALID_PAYLOAD[:-1] + ', "\\u006fp": "utx"}',
        f"[{VALID_PAYLOAD}]",
        json.dumps(VALID_PAYLOAD),
        "null",
    ]
    assert set(get_rejection_reasons(spark, invalid_payloads)) == {
        "not exactly one JSON object with distinct keys"
    }
    valid_payloads = [
        f" \t\r\n{VALID_PAYLOAD}\n ",
        extra_field_template % '{"OP": [[{}]], "op": null}',
        json.dumps(make_transaction_json(), indent=2),
    ]
    assert get_rejection_reasons(spark, valid_payloads) == [None] * 3

    roots_df = profile_schema(
        messages(spark, [*invalid_payloads, *valid_payloads, None])
    ).filter("json_path = '$'")
    assert collect_sorted_values(roots_df, "json_kind", "messages") == [("object", 3)]


def test_numeric_text_inside_strings_is_preserved(spark):
    relayed_by = '\\": 1e5, "a": -2E-3'
    (row,) = collect_rows(
        parse_transactions(
            messages(spark, [make_transaction_json([1e22], relayed_by=relayed_by)])
        )
    )
    assert (row["relayed_by"], row["total_input"]) == (relayed_by, 1e14)


def test_messages_exceeding_max_depth_are_rejected_but_still_profiled(spark):
    depths = [5, 9, MAX_DEPTH - 1, MAX_DEPTH, 4000, 4000]
    payloads = [
        VALID_PAYLOAD[:-1] + f', "extra": {"[" * depth}"]"{"]" * depth}}}'
        for depth in depths
    ]
    assert (
        get_rejection_reasons(spark, payloads)
        == [None] * 3 + [f"nested deeper than {MAX_DEPTH} levels"] * 3
    )

    profile_df = profile_schema(messages(spark, [*payloads, payloads[-1][:-1]]))
    assert collect_sorted_values(profile_df.filter("json_path = '$'"), "messages") == [
        6
    ]
    strings_df = profile_df.filter("json_path LIKE '$.extra%' AND json_kind = 'string'")
    assert collect_sorted_values(
        strings_df, "(length(json_path) - 7) div 2", "occurrences"
    ) == sorted(Counter(depths).items())


def test_messages_exceeding_parser_limits_produce_same_schema_profile(spark):
    bodies = [
        '[1, "a", null, {"b": [true, {}], "c.d": []}, -0.5e3]',
        r'{"\u0061": {"a": 1}, "\ud800": 2}',
        '{"a": 1, "a": 2}',
    ]
    bodies += [
        "[1,]",
        "[1 2]",
        '{"a" 1}',
        '{"a": 1,}',
        "[}",
        "01",
        "NaN",
        '"\t"',
        "{1: 2}",
        "1}{",
        "[]",
    ]

    def collect_profile(number: str):
        return collect_rows(
            profile_schema(
                messages(
                    spark, [f'{{"n": {number}, "body": {body}}} ' for body in bodies]
                )
            )
        )

    assert len(collect_profile("1")) > 12
    assert_same_rows(collect_profile("1" * 2000), collect_profile("1"))


def test_rejection_reason_identifies_validation_failure(spark):
    cases = {
        "empty payload": "",
        "no transaction body": '{"op": "pong"}',
        "missing or wrongly typed: x.hash": make_transaction_json(hash=5),
        "missing or wrongly typed: x.inputs[].prev_out.value": make_transaction_json(
            [None]
        ),
        "missing or wrongly typed: x.out[].value": make_transaction_json(
            outputs=["NaN"]
        ),
        "fewer inputs than x.vin_sz": make_transaction_json(vin_sz=2),
        "fewer outputs than x.vout_sz": make_transaction_json(vout_sz=2**40),
    }
    assert get_rejection_reasons(spark, [None, *cases.values()]) == [
        "empty payload",
        *cases,
    ]


def test_amounts_are_converted_individually_and_summed_in_order(spark):
    payloads = [
        make_transaction_json([10_000_000] * 10, []),
        make_transaction_json([1.5], [1.5]),
        make_transaction_json(["NaN"]),
    ]
    tenths_row, fractional_row, nan_row = collect_rows(
        parse_transactions(messages(spark, payloads)).orderBy("rec_id")
    )
    assert tenths_row["total_input"] == 0.9999999999999999
    assert (fractional_row["total_input"], fractional_row["total_output"]) == (
        1.5e-8,
        1e-8,
    )
    assert math.isnan(nan_row["fees"])


def test_large_message_is_parsed_without_truncation(spark):
    large_payload = make_transaction_json(
        [1] * 3000, [1] * 3000, relayed_by="é" * 200_000
    )
    (row,) = collect_rows(parse_transactions(messages(spark, [large_payload])))
    assert (len(row["inputs"]), len(row["outs"]), len(row["relayed_by"])) == (
        3000,
        3000,
        200_000,
    )


@pytest.mark.parametrize("op", ["block", "\\u0062lock"])
def test_only_int64_literals_become_block_links(spark, op):
    tx_indexes_json = '[1, null, "2", 3.0, 4e0, 9223372036854775808, -5, [6], true, 1]'
    payloads = [
        f'{{"op": "{op_name}", "x": {{"hash": "h", "tx_indexes": {tx_indexes_json}}}}}'
        for op_name in (op, "Block")
    ]
    links_df = explode_block_links(parse_blocks(messages(spark, payloads)))
    assert collect_sorted_values(links_df, "block_rec_id", "pos", "tx_index") == [
        (0, 0, 1),
        (0, 6, -5),
        (0, 9, 1),
    ]


def test_quarantine_is_idempotent_and_replayable(spark, tmp_path):
    quarantine(messages(spark, ["junk", VALID_PAYLOAD]), str(tmp_path))
    table = quarantine(messages(spark, ["junk", VALID_PAYLOAD, "junk"]), str(tmp_path))
    assert collect_sorted_values(
        Log(spark, table.path, RAW_MESSAGE).read(), "msg_id", "payload"
    ) == [(0, "junk"), (2, "junk")]


def test_incremental_repairs_recover_messages_exactly_once_after_crash(
    spark, tmp_path, crash_before
):
    feed_df = messages(spark, ["junk", VALID_PAYLOAD, "junk", None])
    repair_attempts = [
        (0, "still junk"),
        (0, make_transaction_json(hash="first")),
        (1, VALID_PAYLOAD),
        (0, VALID_PAYLOAD),
        (2, make_transaction_json(hash="late")),
    ]
    rows = (
        message(msg_id, payload, 99) | {"repair_id": repair_id}
        for repair_id, (msg_id, payload) in enumerate(repair_attempts)
    )
    repairs_df = frame(spark, rows, MESSAGE_REPAIR)

    crash_before("quarantine/batch=1")
    with pytest.raises(RuntimeError, match="crash"):
        replay_repairs(feed_df, repairs_df.filter("repair_id < 3"), str(tmp_path))
    tables = replay_repairs(feed_df, repairs_df, str(tmp_path))
    assert collect_sorted_values(
        tables.records.read(),
        "rec_id",
        "repair_id",
        "tx_hash",
        "event_time",
        "outs[0].value",
    ) == [
        (0, 1, "first", timestamp_at(0), 0.5),
        (1, None, "hash", timestamp_at(0), 0.5),
        (2, 4, "late", timestamp_at(0), 0.5),
    ]
    assert collect_sorted_values(tables.quarantine.read(), "msg_id", "reason") == [
        (3, "empty payload")
    ]
