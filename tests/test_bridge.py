"""The jobs between topics. No broker or registry is contacted: addresses and answers are made up for the tests."""

import io
import json
from dataclasses import replace
from unittest.mock import Mock
from urllib.error import HTTPError

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from coinwake.functions.avro import AvroCodec
from coinwake.operators import frames
from coinwake.operators.charts import TREND_CODEC
from coinwake.schemas import (
    BLOCK_LINK,
    BLOCK_RECORD,
    RAW_MESSAGE,
    STRING,
    WIRE_FRAME,
    struct,
)
from coinwake.sources import registry
from coinwake.sources.registry import SchemaRegistry
from coinwake.sources.store import AppendTable
from coinwake.sources.topics import KafkaBroker, to_broker_records
from coinwake.streaming.bridge import Bridge, Topics
from tests.support import (
    Folder,
    timestamp_at,
    make_block_record,
    frame,
    make_block_link,
    message,
    collect_rows,
    make_transaction_json,
    collect_sorted_values,
)

REGISTRY = SchemaRegistry("http://registry.invalid/")
FRAME = {
    "frame_id": 1,
    "event_time": timestamp_at(-1.000001),
    "topic": "typed",
    "key_bytes": None,
    "value_bytes": b"junk",
}


class FakeFileBroker:
    """Fake broker that stores published frames in Parquet tables partitioned by topic."""

    def __init__(self, spark, path):
        self.spark, self.path = spark, path

    def subscribe(self, topic):
        return self.spark.readStream.load(
            f"{self.path}/*/batch=*/topic={topic}", "parquet", WIRE_FRAME
        )

    def read(self, topic):
        return self.spark.read.load(
            f"{self.path}/*/batch=*/topic={topic}", "parquet", WIRE_FRAME
        )

    def publish(self, df, producer, batch_id):
        AppendTable(
            self.spark, f"{self.path}/{producer}", WIRE_FRAME, ["topic"]
        ).commit(df, batch_id)


@pytest.fixture
def subjects(monkeypatch) -> dict[str, dict]:
    """Mock the schema registry and return its backing dict, which maps each subject to its latest version."""
    latest_versions = {}

    def fake_urlopen(request, timeout):
        subject = request.full_url.removeprefix(
            "http://registry.invalid/subjects/"
        ).partition("/versions")[0]
        if request.get_method() == "POST":
            latest_versions[subject] = json.loads(request.data) | {
                "id": 70 + len(latest_versions)
            }
        if subject not in latest_versions:
            raise HTTPError(request.full_url, 404, "no such subject", None, None)
        return io.StringIO(json.dumps(latest_versions[subject]))

    monkeypatch.setattr(registry, "urlopen", fake_urlopen)
    return latest_versions


def test_bridge_publishes_each_output_once_and_resumes_from_checkpoint(
    spark, tmp_path, subjects
):
    broker = FakeFileBroker(spark, f"{tmp_path}/topics")
    broker.publish(
        frame(spark, [FRAME, FRAME | {"topic": "blocks"}], WIRE_FRAME),
        "another-producer",
        0,
    )
    messages = Folder(tmp_path / "messages", RAW_MESSAGE)
    links = Folder(tmp_path / "links", BLOCK_LINK).add([make_block_link("b", 2)])
    blocks = Folder(tmp_path / "blocks", BLOCK_RECORD).add([make_block_record(5, "b")])
    for tx_index, amount_btc in ((1, 3), (2, 2000)):
        payload = make_transaction_json(
            [amount_btc * 10**8], tx_index=tx_index, hash=f"h{tx_index}"
        )
        messages.add(
            [message(tx_index, payload, tx_index), message(10 + tx_index, "junk")]
        )
        streams = (folder.stream(spark) for folder in (messages, links, blocks))
        bridge = Bridge(
            broker, f"{tmp_path}/out", *streams, REGISTRY, Topics(transactions="typed")
        )
        bridge.drain(f"{tmp_path}/checkpoint")

    def decode_topic(topic: str, codec: AvroCodec, subject: str):
        registered_codec = replace(codec, schema_id=subjects[subject]["id"])
        return broker.read(topic).withColumn(
            "wire", registered_codec.decode(F.col("value_bytes"))
        )

    routed = decode_topic("size-category-6", frames.TX_CODEC, "typed-value")
    assert collect_sorted_values(routed, "key_bytes", "wire.x.total_input") == [
        (b"h2", 2000)
    ]
    joined = decode_topic(
        "correlations", frames.CORRELATION_CODEC, "correlations-value"
    )
    assert collect_sorted_values(
        joined, "key_bytes", "wire.tx.hash", "wire.block.height"
    ) == [(b"b", "h2", 5)]
    assert collect_sorted_values(
        decode_topic("trends", TREND_CODEC, "trends-value"), "frame_id", "wire.ticks"
    ) == [(0, 1), (1, 2)]
    assert collect_sorted_values(
        broker.read("chart-ad"), "frame_id", "value_bytes"
    ) == [(0, b"0.0"), (1, b"1.0")]
    for topic in ("unreadable-transactions", "unreadable-blocks"):
        assert collect_sorted_values(broker.read(topic), "value_bytes") == [b"junk"]
    assert collect_sorted_values(
        bridge.alerts.alerts.read(), "severity", "tx_hash"
    ) == [("very_high", "h2")]
    assert collect_sorted_values(
        spark.read.parquet(f"{tmp_path}/out/parsing/quarantined"), "msg_id"
    ) == [11, 12]


def test_registered_schema_may_differ_in_names_but_not_binary_layout(subjects):
    nested_schema = struct(text=STRING)
    codec = AvroCodec(
        "pair", struct(first=nested_schema, second=nested_schema), schema_id=1
    )
    text_field = {"name": "t", "type": {"type": "string", "avro.java.string": "String"}}
    named_record = {"type": "record", "name": "Part", "fields": [text_field]}
    fields = [{"name": "a", "type": named_record}, {"name": "b", "type": "n.Part"}]
    registered_schema = {
        "type": "record",
        "name": "Pair",
        "namespace": "n",
        "fields": fields,
    }
    subjects["pairs-value"] = {"id": 9, "schema": json.dumps(registered_schema)}

    assert REGISTRY.resolve("pairs", codec).schema_id == 9
    with pytest.raises(ValueError, match="does not have the layout"):
        REGISTRY.resolve("pairs", replace(codec, nullable=True))


def test_kafka_round_trip_preserves_event_time_and_assigns_frame_id(spark):
    sent = to_broker_records(frame(spark, [FRAME], WIRE_FRAME))
    headerless = sent.withColumn("headers", F.lit(None))
    metadata = {
        "offset": F.lit(7).cast("long"),
        "timestamp": F.timestamp_seconds(F.lit(50)),
    }
    mock_spark = Mock()
    mock_spark.readStream.load.return_value = (
        sent.withColumn("partition", F.lit(0))
        .union(headerless.withColumn("partition", F.lit(1)))
        .withColumns(metadata)
    )

    sent_row, headerless_row = collect_rows(
        KafkaBroker(mock_spark, "broker.invalid:9092")
        .subscribe("typed")
        .orderBy("frame_id")
    )
    assert sent_row == FRAME | {"frame_id": sent_row["frame_id"]}
    assert headerless_row == FRAME | {
        "frame_id": sent_row["frame_id"] + 1,
        "event_time": timestamp_at(50),
    }
    read_options = mock_spark.readStream.load.call_args.kwargs
    assert (read_options["subscribe"], read_options["kafka.bootstrap.servers"]) == (
        "typed",
        "broker.invalid:9092",
    )


def test_publish_passes_options_to_kafka_connector(spark, monkeypatch):
    monkeypatch.setattr(DataFrameWriter, "save", mock_save := Mock())
    broker = KafkaBroker(spark, "broker.invalid:9092", {"kafka.acks": "all"})
    broker.publish(frame(spark, [FRAME], WIRE_FRAME), "producer", 0)
    mock_save.assert_called_once_with(
        format="kafka",
        **{"kafka.bootstrap.servers": broker.servers, "kafka.acks": "all"},
    )
