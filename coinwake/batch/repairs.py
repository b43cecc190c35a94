"""Reprocess quarantined messages using the corrected payloads submitted for them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinwake.operators.firsts import deduplicate_by_key
from coinwake.operators.parsing import validate_messages
from coinwake.schemas import LONG, QUARANTINED_MESSAGE, TX_RECORD, struct
from coinwake.scratch import materialize
from coinwake.sources.store import AppendTable, KeyedTable, to_changelog


class RepairableRecords:
    """A table of typed ``records`` and a ``quarantine`` table of messages that have not yet parsed successfully.

    A recovered record keeps its message's log position and event time, plus the source ``repair_id``. Records are
    committed before the quarantine, and each message produces at most one record, so every step is idempotent.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.records = AppendTable(
            spark, f"{target}/records", struct(TX_RECORD, repair_id=LONG)
        )
        self.quarantine = KeyedTable(
            spark, f"{target}/quarantine", QUARANTINED_MESSAGE, ["msg_id"]
        )

    def add_messages(self, messages: DataFrame) -> None:
        """Parse the messages that are in neither table yet."""
        accepted_df = self.records.read().selectExpr("rec_id AS msg_id")
        new_df = messages.join(
            accepted_df.union(self.quarantine.read().select("msg_id")),
            "msg_id",
            "left_anti",
        )
        validated_df = materialize(validate_messages(new_df)).withColumn(
            "repair_id", F.lit(None).cast(LONG)
        )
        self.records.add_missing(validated_df.filter("reason IS NULL"), ["rec_id"])
        self.quarantine.upsert(
            validated_df.filter("reason IS NOT NULL"), self.quarantine.next_batch()
        )

    def add_repairs(self, repairs: DataFrame) -> None:
        """Move each quarantined message to ``records`` using its lowest-id valid repair. Other repairs are ignored."""
        quarantined_df = self.quarantine.read()
        matched_df = repairs.drop("event_time").join(
            quarantined_df.select("msg_id", "event_time"), "msg_id"
        )
        valid_df = (
            validate_messages(matched_df, "repair_id")
            .filter("reason IS NULL")
            .select(*self.records.schema.names)
        )
        self.records.add_missing(
            deduplicate_by_key(valid_df, "rec_id", "repair_id"), ["rec_id"]
        )
        recovered_df = (
            self.records.read()
            .filter("repair_id IS NOT NULL")
            .selectExpr("rec_id AS msg_id")
        )
        deletes_df = to_changelog(
            quarantined_df.join(recovered_df, "msg_id", "left_semi"),
            delete_where="true",
        )
        self.quarantine.commit(deletes_df, self.quarantine.next_batch())


def replay_repairs(
    messages: DataFrame, repairs: DataFrame, target: str
) -> RepairableRecords:
    """Parse new messages, then move quarantined messages that have a valid repair to the typed records table."""
    tables = RepairableRecords(messages.sparkSession, target)
    tables.add_messages(messages)
    tables.add_repairs(repairs)
    return tables
