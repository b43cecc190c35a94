"""Test the wire formats with round trips and against the Java Avro library bundled with Spark."""

import json
import math
import struct

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinwake.batch.feed import (
    export_correlations,
    export_frames,
    import_any_layout,
    import_frames,
)
from coinwake.functions.avro import AvroCodec
from coinwake.functions.avro_layouts import (
    decode_by_schema_id,
    update_schema_field,
    encode_header,
    avro_to_spark_type,
)
from coinwake.operators import frames
from coinwake.plans import correlation_sql, wire
from coinwake.schemas import BLOCK_RECORD, TX_RECORD, WIRE_FRAME
from coinwake.sources.tables import DataFolder
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_block_record,
    frame,
    make_tx_output,
    record,
    records,
    collect_rows,
    run_sql,
    make_tx_input,
    collect_sorted_values,
)

HEADER = b"\0\0\0\0\1"
EDGE_CASE_RECORD = record(
    1,
    lock_time=-(2**63),
    ver=2**63 - 1,
    tx_size=-64,
    tx_time=64,
    relayed_by="é\U0001f4b0" * 40,
    fees=-0.0,
    inputs=[],
    outs=[make_tx_output(value=n / 3, n=-n) for n in range(70)],
)


def create_tx_frames_df(spark, values, topic="tx", key=b"k"):
    rows = (
        {
            "frame_id": frame_id,
            "event_time": timestamp_at(0),
            "topic": topic,
            "key_bytes": key,
            "value_bytes": value,
        }
        for frame_id, value in enumerate(values)
    )
    return frame(spark, rows, WIRE_FRAME)


def encode_tx_record(spark, row: dict) -> bytes:
    return collect_sorted_values(
        frames.encode_transactions(records(spark, [row])), "value_bytes"
    )[0]


def round_trip_with_java(spark, schema: dict, body: bytes) -> tuple[dict, bytes]:
    """Decode a record with the Java Avro library and return it along with its re-encoded bytes."""
    avro = spark._jvm.org.apache.avro
    buffer = spark._jvm.java.io.ByteArrayOutputStream()
    parsed_schema = avro.Schema.Parser().parse(json.dumps(schema))
    decoder = avro.io.DecoderFactory.get().binaryDecoder(bytearray(body), None)
    datum = avro.generic.GenericDatumReader(parsed_schema).read(None, decoder)
    avro.generic.GenericDatumWriter(parsed_schema).write(
        datum, avro.io.EncoderFactory.get().directBinaryEncoder(buffer, None)
    )
    return json.loads(datum.toString()), bytes(buffer.toByteArray())


def holds_null(value) -> bool:
    children = (
        value.values()
        if isinstance(value, dict)
        else value if isinstance(value, list) else ()
    )
    return value is None or any(map(holds_null, children))


def test_transaction_encoding_matches_java_avro(spark):
    value = encode_tx_record(spark, EDGE_CASE_RECORD)
    java_record, java_bytes = round_trip_with_java(
        spark, frames.TX_CODEC.schema(), value.removeprefix(HEADER)
    )

    assert HEADER + java_bytes == value
    assert java_record["key"] == java_record["x"]["hash"] == "hash-1"
    assert [
        java_record["x"][name] for name in ("lock_time", "ver", "size", "time")
    ] == [-(2**63), 2**63 - 1, -64, 64]
    assert (java_record["x"]["relayed_by"], java_record["x"]["inputs"]) == (
        EDGE_CASE_RECORD["relayed_by"],
        [],
    )
    assert java_record["x"]["out"] == EDGE_CASE_RECORD["outs"]


def test_block_round_trip_preserves_nulls(spark):
    rows = [
        make_block_record(1, "b", tx_indexes=[5, None, -7]),
        make_block_record(2, None, tx_indexes=None, height=None),
        make_block_record(3, ""),
    ]
    encoded_df = frames.encode_blocks(frame(spark, rows, BLOCK_RECORD).coalesce(1))
    assert_same_rows(collect_rows(frames.decode_blocks(encoded_df)), rows)

    for row, (_, value) in zip(
        rows, collect_sorted_values(encoded_df, "frame_id", "value_bytes"), strict=True
    ):
        java_record, java_bytes = round_trip_with_java(
            spark, frames.BLOCK_CODEC.schema(), value[5:]
        )
        assert (java_record["hash"], java_record["tx_indexes"], java_bytes) == (
            row["block_hash"],
            row["tx_indexes"],
            value[5:],
        )


def test_nan_is_encoded_with_canonical_bits(spark):
    (noncanonical_nan,) = struct.unpack(">d", bytes.fromhex("FFF8000000000123"))
    value = encode_tx_record(spark, record(1, amount=noncanonical_nan))
    assert value == encode_tx_record(spark, record(1, amount=math.nan))
    assert bytes.fromhex("7FF8000000000000")[::-1] in value


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_export_import_round_trips_records_without_nulls(
    spark, request, folder, tmp_path
):
    source_df = DataFolder(spark, request.getfixturevalue(folder)).read("tx_records")
    for _ in range(2):
        exported_df, incomplete_df = export_frames(source_df, str(tmp_path))
    imported_df, corrupt_df = import_frames(
        exported_df.withColumn("topic", F.lit("tx")), str(tmp_path)
    )

    rows = collect_rows(source_df)
    assert_same_rows(
        collect_rows(imported_df), [row for row in rows if not holds_null(row)]
    )
    assert_same_rows(
        collect_rows(incomplete_df), [row for row in rows if holds_null(row)]
    )
    assert corrupt_df.isEmpty()


def test_exported_hex_matches_java_avro_for_edge_cases(spark, awkward_dir):
    tx_by_id = {
        row["rec_id"]: row
        for row in collect_rows(DataFolder(spark, awkward_dir).read("tx_records"))
    }
    exported_rows = collect_sorted_values(
        wire.encode_tx_frames(spark, awkward_dir), "rec_id", "key_hex", "value_hex"
    )

    assert [rec_id for rec_id, *_ in exported_rows] == sorted(
        rec_id for rec_id in tx_by_id if not holds_null(tx_by_id[rec_id])
    )
    for rec_id, key_hex, value_hex in exported_rows:
        java_record, java_bytes = round_trip_with_java(
            spark,
            frames.TX_CODEC.schema(),
            bytes.fromhex(value_hex).removeprefix(HEADER),
        )
        assert value_hex == (HEADER + java_bytes).hex().upper()
        assert key_hex == tx_by_id[rec_id]["tx_hash"].encode().hex().upper()
        assert (java_record["key"], java_record["x"]["tx_index"]) == (
            tx_by_id[rec_id]["tx_hash"],
            tx_by_id[rec_id]["tx_index"],
        )


def test_corrupt_frames_are_quarantined_with_original_bytes(spark, tmp_path):
    # These values are deliberately corrupted: truncated at every offset, or given invalid headers or lengths.
    value = encode_tx_record(
        spark, record(0, inputs=[make_tx_input(), make_tx_input()])
    )
    corrupt_values = [value[:length] for length in range(len(value))]
    corrupt_values += [
        None,
        b"\1" + value[1:],
        b"\0\0\0\0\2" + value[5:],
        HEADER + b"\1",
        HEADER + b"\xff" * 30,
    ]
    imported_df, corrupt_df = import_frames(
        create_tx_frames_df(spark, [value + b"trailing", *corrupt_values]),
        str(tmp_path),
    )

    assert collect_rows(imported_df) == [
        record(0, inputs=[make_tx_input(), make_tx_input()])
    ]
    assert [
        row["value_bytes"] for row in collect_rows(corrupt_df.orderBy("frame_id"))
    ] == corrupt_values


def test_decodes_multi_block_arrays_and_malformed_utf8(spark):
    no_outputs, one_output = (
        encode_tx_record(spark, record(0, outs=outs))
        for outs in ([], [make_tx_output()])
    )
    item_bytes = one_output[len(no_outputs) : -1]
    # Two single-item Avro array blocks: the second has a count of -1 followed by its size in bytes.
    value = (
        no_outputs[:-1]
        + b"\2"
        + item_bytes
        + b"\1"
        + bytes([2 * len(item_bytes)])
        + item_bytes
        + b"\0"
    )
    decoded_df = frames.decode_transactions(
        create_tx_frames_df(spark, [value.replace(b"relay", b"re\xffay")])
    )
    expected = record(
        0, outs=[make_tx_output()] * 2, relayed_by="re\N{REPLACEMENT CHARACTER}ay"
    )
    assert collect_rows(decoded_df.select(*TX_RECORD.names)) == [expected]


def test_archive_decoding_matches_java_avro(spark, sample, sample_dir):
    summaries_by_id = {
        row["frame_id"]: row
        for row in collect_rows(wire.decode_tx_frames(spark, sample_dir))
    }
    archived_rows = collect_rows(sample.read("wire_frames").filter("topic = 'tx'"))
    decodable_rows = [
        row for row in archived_rows if summaries_by_id[row["frame_id"]]["decoded"]
    ]
    assert len(summaries_by_id) == len(archived_rows) and len(
        decodable_rows
    ) > 0.8 * len(archived_rows)
    for row in decodable_rows:
        tx = round_trip_with_java(
            spark, frames.TX_CODEC.schema(), row["value_bytes"][5:]
        )[0]["x"]
        expected = {
            "tx_hash": tx["hash"],
            "tx_index": tx["tx_index"],
            "relayed_by": tx["relayed_by"],
            "input_count": len(tx["inputs"]),
            "first_input_addr": (
                tx["inputs"][0]["prev_out"]["addr"] if tx["inputs"] else None
            ),
            "last_output_addr": tx["out"][-1]["addr"] if tx["out"] else None,
        }
        assert expected.items() <= summaries_by_id[row["frame_id"]].items()


@pytest.mark.parametrize(
    "key",
    [b" a ", b"\xff\xfe", b"a\xe2\x82b", b"\xed\xa0\x80", b"\xf0\x9f\x92", b"\xc0\xaf"],
)
def test_link_keys_decode_as_utf8_with_replacement_characters(spark, key):
    links_df = frames.decode_links(
        create_tx_frames_df(spark, [b"\xff" * 8], "link", key)
    )
    assert collect_sorted_values(links_df, "block_hash", "tx_index") == [
        (key.decode(errors="replace"), -1)
    ]


def test_frames_are_decoded_by_schema_id(spark, tmp_path):
    body = encode_tx_record(spark, record(0)).removeprefix(HEADER)
    # All but the first two values are deliberately corrupted.
    values = [
        HEADER + body,
        encode_header(7) + body,
        encode_header(7) + body[:-1],
        encode_header(-2) + body,
        HEADER,
        HEADER[:4],
        b"\1" * 9,
        None,
    ]
    create_tx_frames_df(spark, values).union(
        create_tx_frames_df(spark, values, "TX")
    ).write.parquet(f"{tmp_path}/wire_frames.parquet")
    summaries_df = wire.decode_frames_by_schema_id(spark, str(tmp_path))
    assert [
        row[1:]
        for row in collect_sorted_values(
            summaries_df, "frame_id", "schema_id", "outcome", "tx_size", "relayed_by"
        )
    ] == [
        (1, "decoded", 200, "relay"),
        (7, "decoded", -1, "relay"),
        (7, "bad_body", None, None),
        (-2, "unknown_schema", None, None),
        (1, "bad_body", None, None),
        *[(None, "bad_header", None, None)] * 3,
    ]


def test_schema_evolution_supports_added_dropped_renamed_and_reordered_fields(
    spark, tmp_path
):
    def make_record_schema(*fields):
        return {
            "type": "record",
            "fields": [
                {"name": name, "type": avro_type} | attrs
                for name, avro_type, attrs in fields
            ],
        }

    writer_item_schema = make_record_schema(("gone", "string", {}), ("n", "long", {}))
    reader_item_schema = make_record_schema(("count", "double", {"aliases": ["n"]}))
    writer_schema = avro_to_spark_type(
        make_record_schema(
            ("items", {"type": "array", "items": writer_item_schema}, {}),
            ("key", "string", {}),
        )
    )
    reader_fields = [
        ("key", "string", {}),
        ("items", {"type": "array", "items": reader_item_schema}, {}),
    ]
    value = F.expr(
        "struct(array(struct('x' AS gone, 3L AS n), struct('' AS gone, -1L AS n)) AS items, 'k' AS key)"
    )
    archive_df = create_tx_frames_df(spark, [None]).withColumn(
        "value_bytes", AvroCodec("old", writer_schema, 9).encode(value)
    )

    decoded_df, _ = import_any_layout(
        archive_df,
        str(tmp_path),
        {9: writer_schema},
        avro_to_spark_type(
            make_record_schema(*reader_fields, ("new", "int", {"default": 4}))
        ),
    )
    assert collect_sorted_values(decoded_df, "record") == [
        {"key": "k", "items": [{"count": 3.0}, {"count": -1.0}], "new": 4}
    ]
    with pytest.raises(ValueError, match="no default"):
        import_any_layout(
            archive_df,
            str(tmp_path),
            {9: writer_schema},
            avro_to_spark_type(make_record_schema(*reader_fields, ("new", "int", {}))),
        )


def test_schema_resolution_runs_in_spark_with_one_decode_per_schema(spark, capsys):
    old_schema = StructType.fromDDL("n long, N long, items array<struct<old: long>>")
    new_schema = StructType.fromDDL(
        "N double, items array<struct<old: double>>, extra struct<tags: array<string>>"
    )
    new_schema = update_schema_field(
        new_schema, "extra", default={"tags": ["untagged"]}
    )
    value = F.expr("struct(1L AS a, 2L AS b, array(struct(3L AS old), NULL) AS items)")
    (encoded,) = (
        spark.range(1)
        .select(
            AvroCodec("old", old_schema, -9, nullable=True).encode(value).alias("v")
        )
        .first()
    )
    decoded_df = create_tx_frames_df(spark, [bytes(encoded), None]).select(
        decode_by_schema_id(
            F.col("value_bytes"),
            {-9: old_schema, 10: new_schema},
            new_schema,
            nullable=True,
        )
    )

    decoded_df.explain()
    plan = capsys.readouterr().out
    assert "untagged" in plan
    assert [
        line.count("from_avro(")
        for line in plan.splitlines()
        if "ArrowEvalPython" in line
    ] == [2]
    expected = {
        "N": 2.0,
        "items": [{"old": 3.0}, None],
        "extra": {"tags": ["untagged"]},
    }
    assert [row["record"] for row in collect_rows(decoded_df.toDF("record"))] == [
        expected,
        None,
    ]


def test_single_and_multi_schema_decoding_agree_on_current_schema(spark, sample_dir):
    multi_schema_df = wire.decode_frames_by_schema_id(spark, sample_dir)
    single_schema_df = wire.decode_tx_frames(spark, sample_dir)
    current_schema_df = multi_schema_df.filter(
        "schema_id = 1 AND outcome = 'decoded'"
    ).drop("schema_id", "outcome", "tx_size")
    assert multi_schema_df.count() == single_schema_df.count()
    assert_same_rows(
        collect_rows(current_schema_df),
        collect_rows(single_schema_df.filter("decoded").drop("decoded")),
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_correlations_without_nulls_are_exported_with_tx_and_block_payloads(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    data = DataFolder(spark, folder)
    tx_by_id, blocks_by_id = (
        {next(iter(row.values())): row for row in collect_rows(data.read(table))}
        for table in ("tx_records", "block_records")
    )
    matches = run_sql(
        f"SELECT rec_id, block_rec_id, pair_time FROM ({correlation_sql.CORRELATED_RECORDS})",
        folder,
    ).to_pylist()
    exported_df = wire.encode_correlated_frames(spark, folder)
    complete_matches = [
        row
        for row in matches
        if not holds_null(
            [tx_by_id[row["rec_id"]] | {"op": ""}, blocks_by_id[row["block_rec_id"]]]
        )
    ]
    assert_same_rows(
        collect_rows(exported_df.drop("key_hex", "value_hex")), complete_matches
    )

    for row in collect_rows(exported_df)[:: len(complete_matches) // 20]:
        value, (_, _, *block_values) = (
            bytes.fromhex(row["value_hex"]),
            blocks_by_id[row["block_rec_id"]].values(),
        )
        java_record, java_bytes = round_trip_with_java(
            spark, frames.STRICT_CORRELATION_CODEC.schema(), value[5:]
        )
        assert (
            encode_header(2) + java_bytes,
            bytes.fromhex(row["key_hex"]).decode(),
        ) == (value, java_record["key"])
        assert (java_record["op"], java_record["tx"]["hash"]) == (
            "txWithBlockCorrelation",
            tx_by_id[row["rec_id"]]["tx_hash"],
        )
        assert list(java_record["block"].values()) == block_values


def test_export_correlations_is_idempotent(spark, awkward_dir, tmp_path):
    tables = [
        DataFolder(spark, awkward_dir).read(table)
        for table in ("tx_records", "block_links", "block_records")
    ]
    first_counts, second_counts = (
        [df.count() for df in export_correlations(*tables, str(tmp_path))]
        for _ in range(2)
    )
    assert (
        first_counts == second_counts
        and all(first_counts)
        and sum(first_counts)
        == len(run_sql(correlation_sql.CORRELATED_RECORDS, awkward_dir))
    )
