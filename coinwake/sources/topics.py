"""Read and write wire frames on message broker topics."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from coinwake.functions.wire import decode_long, encode_long

# Offsets are only unique per partition, so a frame's log position reserves this many partition slots per offset.
_MAX_PARTITIONS = 1 << 16
# The broker timestamp is the send time, so the original event time is stored in a header.
_TIME_HEADER = "event_time"


class Broker(Protocol):
    """Interface for a message broker whose topics use the ``WIRE_FRAME`` schema."""

    def subscribe(self, topic: str) -> DataFrame:
        """Stream a topic from the earliest offset, or resume from the consuming job's checkpoint."""

    def read(self, topic: str) -> DataFrame:
        """Read a topic's current contents as a batch DataFrame."""

    def publish(self, frames_df: DataFrame, producer: str, batch_id: int) -> None:
        """Publish a producer's micro-batch, routing each frame by its ``topic`` column."""


@dataclass(frozen=True)
class KafkaBroker:
    """A broker accessed through Spark's ``kafka`` connector, which must be on the classpath.

    ``options`` are passed to the connector, for example for authentication. Delivery is at-least-once: an
    interrupted micro-batch is resent.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, topic: str) -> DataFrame:
        return self._load(self.spark.readStream, topic)

    def read(self, topic: str) -> DataFrame:
        return self._load(self.spark.read, topic)

    def publish(self, frames_df: DataFrame, producer: str, batch_id: int) -> None:
        to_broker_records(frames_df).write.save(format="kafka", **self._connection())

    def _load(
        self, reader: DataFrameReader | DataStreamReader, topic: str
    ) -> DataFrame:
        options = {
            "subscribe": topic,
            "startingOffsets": "earliest",
            "includeHeaders": True,
            # Use all cores even if the topic has few or skewed partitions.
            "minPartitions": self.spark.sparkContext.defaultParallelism,
        }
        return from_broker_records(
            reader.load(format="kafka", **options | self._connection())
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def to_broker_records(frames_df: DataFrame) -> DataFrame:
    """Convert frames to the Kafka sink schema."""
    header = F.struct(
        F.lit(_TIME_HEADER).alias("key"),
        encode_long(F.unix_micros("event_time")).alias("value"),
    )
    return frames_df.select(
        "topic",
        F.col("key_bytes").alias("key"),
        F.col("value_bytes").alias("value"),
        F.array(header).alias("headers"),
    )


def from_broker_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to frames, using the broker timestamp if the producer set no event-time header."""
    event_time_micros = decode_long(
        F.expr(
            f"get(filter(headers, header -> header.key = '{_TIME_HEADER}'), 0).value"
        )
    )
    return records_df.select(
        (F.col("offset") * _MAX_PARTITIONS + F.col("partition")).alias("frame_id"),
        F.coalesce(F.timestamp_micros(event_time_micros), "timestamp").alias(
            "event_time"
        ),
        "topic",
        F.col("key").alias("key_bytes"),
        F.col("value").alias("value_bytes"),
    )
