"""A ledger table with one current row per transaction hash, maintained by upserting new observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinwake.operators.parsing import validate_messages
from coinwake.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    QUARANTINED_MESSAGE,
    STRING,
    TIMESTAMP,
    struct,
)
from coinwake.scratch import materialize
from coinwake.sources.store import AppendTable
from coinwake.streaming.job import AggregateJob

_LATEST_COLUMNS = ["tx_index", "relayed_by", "total_input", "is_message", "position"]
_ENTRY_SCHEMA = struct(
    tx_hash=STRING,
    tx_index=LONG,
    relayed_by=STRING,
    total_input=DOUBLE,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    sightings=LONG,
    outcome=STRING,
    is_message=BOOLEAN,
    position=LONG,
)


class Ledger:
    """Tracks each transaction's latest observation (typed record or raw message) and first and last seen times.

    Timestamp ties are broken by preferring messages over records, then the higher log position. Observations are
    journaled before they are merged, so merges are idempotent and an interrupted merge is completed by the next
    one. Until then, readers see the previous version of the table. The journal is merged as a stream, so earlier
    observations are looked up by hash in Spark's state store and the table is never scanned.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.journal = AppendTable(spark, f"{target}/journal", _ENTRY_SCHEMA)
        self._merging = AggregateJob(
            _merge_entries(self.journal.stream()), f"{target}/entries", ["tx_hash"]
        )
        self._checkpoint = f"{target}/checkpoint"
        self.entries = self._merging.table
        self.quarantined = AppendTable(
            spark, f"{target}/quarantined", QUARANTINED_MESSAGE
        )

    def merge_records(self, records: DataFrame) -> None:
        """Merge the typed records that have a non-null hash and index."""
        self._merge(records.dropna(subset=["tx_hash", "tx_index"]), is_message=False)

    def merge_messages(self, messages: DataFrame) -> None:
        """Merge valid messages and quarantine invalid ones."""
        validated_df = materialize(validate_messages(messages).drop("inputs", "outs"))
        self.quarantined.add_missing(
            validated_df.filter("reason IS NOT NULL"), ["msg_id"]
        )
        self._merge(validated_df.filter("reason IS NULL"), is_message=True)

    def read(self) -> DataFrame:
        """Return the ledger. ``outcome`` records the effect of messages on each row: kept, inserted or updated."""
        return self.entries.read().drop("is_message", "position")

    def _merge(self, records: DataFrame, is_message: bool) -> None:
        entries_df = records.withColumns(
            {
                "first_seen": F.col("event_time"),
                "last_seen": F.col("event_time"),
                "sightings": F.lit(1).cast("long"),
                "outcome": F.lit("inserted" if is_message else "kept"),
                "is_message": F.lit(is_message),
                "position": F.col("rec_id"),
            }
        )
        self.journal.add_missing(
            entries_df.select(*_ENTRY_SCHEMA.names), ["position", "is_message"]
        )
        self._merging.drain(self._checkpoint)


def merge_into_ledger(
    target: str, records: DataFrame | None = None, messages: DataFrame | None = None
) -> DataFrame:
    """Upsert typed records and then raw messages into the ledger by transaction hash, and return the ledger."""
    if records is None and messages is None:
        raise ValueError("give records, messages or both")
    ledger = Ledger((messages if records is None else records).sparkSession, target)
    if records is not None:
        ledger.merge_records(records)
    if messages is not None:
        ledger.merge_messages(messages)
    return ledger.read()


def _merge_entries(entries_df: DataFrame) -> DataFrame:
    return (
        entries_df.groupBy("tx_hash")
        .agg(
            F.max_by(
                F.struct(*_LATEST_COLUMNS),
                F.struct("last_seen", "is_message", "position"),
            ).alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings"),
            F.expr(
                "if(min(outcome) = max(outcome), min(outcome), 'updated') AS outcome"
            ),
        )
        .select("*", "latest.*")
        .select(*_ENTRY_SCHEMA.names)
    )
