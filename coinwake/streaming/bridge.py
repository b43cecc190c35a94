"""Run the five core jobs over message broker topics, using the wire formats that downstream consumers expect."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinwake.functions.amounts import SIZE_BOUNDS, size_category
from coinwake.functions.avro import AvroCodec
from coinwake.functions.wire import decode_window_key_millis
from coinwake.operators import frames
from coinwake.operators.bars import TREND_WINDOW
from coinwake.operators.charts import TREND_CODEC, to_chart_points, encode_trends
from coinwake.operators.correlation import JOIN_WINDOW
from coinwake.operators.indicators import PERIODS
from coinwake.operators.parsing import validate_messages
from coinwake.schemas import QUARANTINED_MESSAGE, TX_RECORD, WIRE_FRAME
from coinwake.scratch import materialize
from coinwake.sources.registry import SchemaRegistry
from coinwake.sources.store import AppendTable
from coinwake.sources.topics import Broker
from coinwake.streaming.correlation import CorrelationJob
from coinwake.streaming.job import TableJob
from coinwake.streaming.routing import AlertJob
from coinwake.streaming.stages import StagedPipeline
from coinwake.streaming.trends import TrendTableJob


@dataclass(frozen=True)
class Topics:
    """Topic names. Category and chart topics append the category number or chart name to their prefix."""

    messages: str = "raw-messages"
    links: str = "block-links"
    blocks: str = "blocks"
    transactions: str = "transactions"
    unreadable: str = "unreadable-transactions"
    unreadable_blocks: str = "unreadable-blocks"
    correlations: str = "correlations"
    trends: str = "trends"
    category_prefix: str = "size-category-"
    chart_prefix: str = "chart-"


class PublishJob(TableJob):
    """Convert each micro-batch to frames with ``to_frames`` (the identity by default) and publish them."""

    def __init__(
        self,
        df: DataFrame,
        target: str,
        broker: Broker,
        to_frames: Callable[[DataFrame, int], DataFrame] = lambda batch_df, _: batch_df,
    ):
        super().__init__(df, target)
        self._broker, self._to_frames = broker, to_frames

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._broker.publish(
            self._to_frames(batch_df, batch_id),
            self.target.rpartition("/")[2],
            batch_id,
        )


@dataclass
class Bridge(StagedPipeline):
    """Run parsing, routing, correlation and trends with broker topics as sources and sinks.

    Topic offsets are tracked in the checkpoints. Quarantined messages, alert feeds and job state are stored
    under ``target``. Streams passed as ``messages``, ``links`` or ``blocks`` are first published to their
    topics; otherwise external producers are expected to populate those topics. Without a ``registry``,
    values are tagged with the codecs' own schema IDs.
    """

    broker: Broker
    target: str
    messages: DataFrame | None = None
    links: DataFrame | None = None
    blocks: DataFrame | None = None
    registry: SchemaRegistry | None = None
    topics: Topics = Topics()
    bounds: Sequence[float] = SIZE_BOUNDS
    join_window: float = JOIN_WINDOW
    trend_window: float = TREND_WINDOW
    periods: int = PERIODS
    lateness: float | None = None
    console: bool = False

    def tiers(self) -> Sequence[Sequence[str]]:
        sources = {
            "message_landing": self.messages,
            "link_landing": self.links,
            "block_landing": self.blocks,
        }
        landing_stages = [
            stage for stage, stream_df in sources.items() if stream_df is not None
        ]
        return (
            landing_stages,
            ["parsing"],
            ["routing", "block_checking", "correlation", "trends"],
            ["alerts"],
        )

    @cached_property
    def message_landing(self) -> PublishJob:
        """The stage that publishes raw messages to their topic unchanged."""
        return self._publish(
            "message_landing",
            _with_topic(self.topics.messages, frames.encode_messages(self.messages)),
        )

    @cached_property
    def link_landing(self) -> PublishJob:
        """The stage that publishes block links to their topic."""
        return self._publish(
            "link_landing",
            _with_topic(self.topics.links, frames.encode_links(self.links)),
        )

    @cached_property
    def block_landing(self) -> PublishJob:
        """The stage that publishes block records to their topic."""
        encoded_df = frames.encode_blocks(self.blocks, self._block_codec)
        return self._publish(
            "block_landing", _with_topic(self.topics.blocks, encoded_df)
        )

    @cached_property
    def parsing(self) -> PublishJob:
        """The stage that publishes a typed record for each valid message and quarantines invalid messages."""
        validated_df = validate_messages(
            frames.decode_messages(self.broker.subscribe(self.topics.messages))
        )
        target = f"{self.target}/parsing"
        codec = self._tx_codec
        quarantine_table = AppendTable(
            validated_df.sparkSession, f"{target}/quarantined", QUARANTINED_MESSAGE
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
            batch_df = materialize(batch_df)
            quarantine_table.commit(batch_df.filter("reason IS NOT NULL"), batch_id)
            return _with_topic(
                self.topics.transactions,
                frames.encode_transactions(batch_df.filter("reason IS NULL"), codec),
            )

        return PublishJob(validated_df, target, self.broker, process_batch)

    @cached_property
    def routing(self) -> PublishJob:
        """The stage that forwards frames unchanged to their size category's topic, dead-lettering undecodable ones."""
        size_topic = F.concat(
            F.lit(self.topics.category_prefix),
            size_category(F.col("total_input"), self.bounds),
        )
        topic = F.when(F.col("decoded"), size_topic).otherwise(self.topics.unreadable)
        routed_df = _with_topic(topic, self._decoded(self.topics.transactions)).filter(
            "topic IS NOT NULL"
        )
        return self._publish("routing", routed_df)

    @cached_property
    def block_checking(self) -> PublishJob:
        """The stage that sends block frames that correlation cannot decode to a dead-letter topic."""
        blocks_df = self.broker.subscribe(self.topics.blocks)
        undecodable_df = blocks_df.filter(
            self._block_codec.decode(F.col("value_bytes")).isNull()
        )
        return self._publish(
            "block_checking", _with_topic(self.topics.unreadable_blocks, undecodable_df)
        )

    @cached_property
    def alerts(self) -> AlertJob:
        """The stage that raises an alert for each record in the top two size categories."""
        high_df, very_high_df = map(self._records, self._category_topics()[-2:])
        return AlertJob(
            high_df.unionByName(very_high_df),
            f"{self.target}/alerts",
            self.bounds,
            self.console,
        )

    @cached_property
    def correlation(self) -> PublishJob:
        """The stage that joins each transaction to its block and publishes the result."""
        links_df = frames.decode_links(self.broker.subscribe(self.topics.links)).drop(
            "frame_id"
        )
        blocks_df = frames.decode_blocks(
            self.broker.subscribe(self.topics.blocks), self._block_codec
        )
        records_df = self._records(self.topics.transactions)
        job = CorrelationJob(
            records_df,
            links_df,
            blocks_df,
            f"{self.target}/correlation",
            self.join_window,
            self.lateness,
        )
        codec = self._codec(self.topics.correlations, frames.CORRELATION_CODEC)

        def process_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
            job.write(batch_df, batch_id)
            return _with_topic(
                self.topics.correlations,
                frames.encode_correlations(job.joined.batch(batch_id), codec),
            )

        return PublishJob(job.rows, job.target, self.broker, process_batch)

    @cached_property
    def trends(self) -> PublishJob:
        """The stage that publishes each update to a window's trend record and its three chart points."""
        records_df = self._records(self.topics.transactions)
        job = TrendTableJob(
            records_df,
            f"{self.target}/trends",
            self.trend_window,
            self.periods,
            self.lateness,
        )
        codec = self._codec(self.topics.trends, TREND_CODEC)

        def process_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
            job.write(batch_df, batch_id)
            updates_df = job.trends.batch(batch_id)
            trends_df = _windowed_frames(
                encode_trends(updates_df, codec), "value_bytes", batch_id
            )
            points_df = _windowed_frames(
                to_chart_points(updates_df), "value_text", batch_id
            )
            chart_topic = F.concat(F.lit(self.topics.chart_prefix), "chart")
            return _with_topic(self.topics.trends, trends_df).unionByName(
                _with_topic(chart_topic, points_df)
            )

        return PublishJob(job.rows, job.target, self.broker, process_batch)

    @cached_property
    def _tx_codec(self) -> AvroCodec:
        return self._codec(self.topics.transactions, frames.TX_CODEC)

    @cached_property
    def _block_codec(self) -> AvroCodec:
        return self._codec(self.topics.blocks, frames.BLOCK_CODEC)

    def _codec(self, topic: str, codec: AvroCodec) -> AvroCodec:
        return self.registry.resolve(topic, codec) if self.registry else codec

    def _category_topics(self) -> list[str]:
        return [
            f"{self.topics.category_prefix}{category}"
            for category in range(1, len(self.bounds) + 2)
        ]

    def _decoded(self, topic: str) -> DataFrame:
        return frames.decode_transactions(self.broker.subscribe(topic), self._tx_codec)

    def _records(self, topic: str) -> DataFrame:
        return self._decoded(topic).filter("decoded").select(*TX_RECORD.names)

    def _publish(self, stage: str, stream_df: DataFrame) -> PublishJob:
        return PublishJob(stream_df, f"{self.target}/{stage}", self.broker)


def _with_topic(topic: Column | str, df: DataFrame) -> DataFrame:
    return df.withColumn("topic", F.lit(topic)).select(*WIRE_FRAME.names)


def _windowed_frames(df: DataFrame, value_col: str, batch_id: int) -> DataFrame:
    """Build frames keyed by ``window_key``. The batch ID orders successive versions of the same key."""
    return df.withColumns(
        {
            "frame_id": F.lit(batch_id).cast("long"),
            "event_time": F.timestamp_millis(
                decode_window_key_millis(F.col("window_key"))
            ),
            "key_bytes": F.col("window_key"),
            "value_bytes": F.col(value_col).cast("binary"),
        }
    )
