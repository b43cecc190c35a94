"""Ingestion jobs for the raw message feed."""

from pyspark.sql import DataFrame

from coinwake.functions.times import utc_day
from coinwake.operators.feed_quality import compute_feed_health
from coinwake.operators.parsing import (
    validate_messages,
    parse_blocks,
    explode_block_links,
)
from coinwake.schemas import QUARANTINED_MESSAGE, RAW_MESSAGE, TX_RECORD
from coinwake.sources.logs import Log, build_file_sink_writer
from coinwake.streaming.job import AggregateJob, Steps, StreamJob, apply_watermark


class LandingJob(StreamJob):
    """Append every message unchanged to a log that downstream jobs can replay in full or by UTC day."""

    def __init__(self, messages: DataFrame, target: str):
        super().__init__(
            messages.select(
                *RAW_MESSAGE.names, utc_day("event_time").alias("event_day")
            ),
            target,
        )
        self.landed = Log(self.spark, f"{target}/landed", RAW_MESSAGE)

    def steps(self) -> Steps:
        yield "landed", build_file_sink_writer(self.rows, self.landed.path, "event_day")


class ParsingJob(StreamJob):
    """Parse valid messages into typed records and quarantine invalid ones with a rejection reason.

    The two outputs are partitions of one sink, so each message is parsed once and both commit together.
    """

    def __init__(self, messages: DataFrame, target: str):
        outcome_expr = "if(reason IS NULL, 'parsed', 'quarantined') AS outcome"
        super().__init__(
            validate_messages(messages).selectExpr("*", outcome_expr), target
        )
        self.parsed = Log(self.spark, f"{target}/messages/outcome=parsed", TX_RECORD)
        self.quarantined = Log(
            self.spark, f"{target}/messages/outcome=quarantined", QUARANTINED_MESSAGE
        )

    def steps(self) -> Steps:
        yield "messages", build_file_sink_writer(
            self.rows, f"{self.target}/messages", "outcome"
        )


class BlockSplitJob(StreamJob):
    """Explode block announcements into the block-to-transaction links consumed by correlation."""

    def __init__(self, messages: DataFrame, target: str):
        super().__init__(explode_block_links(parse_blocks(messages)), target)
        self.links = Log(self.spark, f"{target}/links", self.rows.schema)

    def steps(self) -> Steps:
        yield "links", build_file_sink_writer(self.rows, self.links.path)


class BlockParsingJob(StreamJob):
    """Parse block announcements into the typed block records consumed by correlation."""

    def __init__(self, messages: DataFrame, target: str):
        super().__init__(parse_blocks(messages), target)
        self.blocks = Log(self.spark, f"{target}/blocks", self.rows.schema)

    def steps(self) -> Steps:
        yield "blocks", build_file_sink_writer(self.rows, self.blocks.path)


class FeedHealthJob(AggregateJob):
    """Maintain per-minute message counts, byte totals and parser rejection rates."""

    def __init__(self, messages: DataFrame, target: str, lateness: float | None = None):
        super().__init__(
            compute_feed_health(apply_watermark(messages, lateness)),
            target,
            ["minute_start"],
        )
