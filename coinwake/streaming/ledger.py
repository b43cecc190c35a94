"""Jobs that track individual transactions, outputs and addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinwake.dataframes import union_all
from coinwake.operators.addresses import (
    ADDRESS_CHANGE_SCHEMA,
    aggregate_address_changes,
    compute_address_totals,
    extract_address_appearances,
    to_retractions,
    extract_transfers,
)
from coinwake.operators.firsts import deduplicate_by_key
from coinwake.operators.sketches import (
    HEAVY_HITTER_SHARE,
    find_heavy_hitters,
    build_payment_sketches,
)
from coinwake.operators.spends import (
    DOUBLE_SPEND,
    SPENT_OUTPUT_KEY,
    find_contested_outputs,
    find_double_spends,
    extract_spend_claims,
)
from coinwake.scratch import materialize
from coinwake.sources.ranges import Ranges
from coinwake.sources.store import AppendTable, HistoryTable, KeyedTable
from coinwake.streaming.job import AggregateJob, Steps, TableJob, prefix_steps


class DedupeJob(AggregateJob):
    """Deduplicate transactions by hash, keeping the first record. Spark's state store tracks the hashes seen."""

    def __init__(self, records: DataFrame, target: str):
        deduped_df = deduplicate_by_key(
            records.filter("tx_index IS NOT NULL"), "tx_hash", "rec_id"
        )
        super().__init__(deduped_df.select(*records.columns), target, ["tx_hash"])


class AddressTotalsJob(TableJob):
    """Maintain received and sent totals per address, counting only the first record of each transaction.

    One query converts new transactions to signed ``changes``, and a second aggregates them in Spark's state store. If
    an earlier record of a counted transaction arrives, the counted record is retracted. First- and last-seen times
    cannot be subtracted, so they are recomputed from history, only on retraction and for the affected addresses.
    """

    def __init__(self, records: DataFrame, target: str):
        super().__init__(extract_transfers(records), target)
        self.counted = KeyedTable(
            self.spark, f"{target}/counted", self.rows.schema, ["tx_index"]
        )
        self.withdrawn = HistoryTable(
            self.spark, f"{target}/withdrawn", ADDRESS_CHANGE_SCHEMA
        )
        self.changes = AppendTable(
            self.spark, f"{target}/changes", ADDRESS_CHANGE_SCHEMA
        )
        self._totals = AggregateJob(
            aggregate_address_changes(self.changes.stream()),
            target,
            ["addr"],
            "transactions = 0",
        )
        self.table = self._totals.table

    def steps(self) -> Steps:
        yield from super().steps()
        yield from prefix_steps("totals", self._totals)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = materialize(deduplicate_by_key(batch_df, "tx_index", "rec_id"))
        existing_df = self.counted.lookup(deduped_df.select("tx_index"), batch_id)
        self.counted.upsert(
            _join_duplicates(
                deduped_df, existing_df, "rival_id <= rec_id", "left_anti"
            ),
            batch_id,
        )
        superseded_df = _join_duplicates(
            existing_df, deduped_df, "rival_id < rec_id", "left_semi"
        )
        self.withdrawn.commit(
            compute_address_totals(superseded_df).selectExpr(
                "*", f"{batch_id}L AS revision"
            ),
            batch_id,
        )

        changes_df = compute_address_totals(self.counted.batch(batch_id))
        retracted_df = self.withdrawn.batch(batch_id)
        if not retracted_df.isEmpty():
            changes_df = union_all(
                [
                    changes_df,
                    to_retractions(retracted_df),
                    self._remaining_times(retracted_df, batch_id + 1),
                ]
            )
        revisions_df = (
            self.withdrawn.read(batch_id + 1)
            .groupBy("addr")
            .agg(F.max("revision").alias("revision"))
        )
        self.changes.commit(
            changes_df.join(revisions_df, "addr", "left").fillna(0, "revision"),
            batch_id,
        )

    def _remaining_times(
        self, addresses_df: DataFrame, before_batch_id: int
    ) -> DataFrame:
        """Recompute first- and last-seen times for the given addresses from the currently counted records."""
        history_df = extract_address_appearances(
            self.counted.written(before_batch_id)
        ).join(addresses_df, "addr", "left_semi")
        current_df = self.counted.lookup(
            materialize(history_df.select("tx_index")), before_batch_id
        )
        return (
            extract_address_appearances(current_df)
            .groupBy("addr")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
            .join(addresses_df, "addr", "left_semi")
        )


def _join_duplicates(
    left_df: DataFrame, right_df: DataFrame, condition: str, how: str
) -> DataFrame:
    """Semi- or anti-join on ``tx_index`` and ``condition``, with the right ``rec_id`` aliased as ``rival_id``."""
    right_keys_df = right_df.selectExpr("tx_index AS rival_index", "rec_id AS rival_id")
    return left_df.join(
        right_keys_df, F.expr(f"tx_index = rival_index AND {condition}"), how
    )


class DoubleSpendJob(TableJob):
    """Maintain a table of outputs spent by two or more distinct transactions, however far apart in time.

    Spark's state store holds a fixed-size summary per output, which identifies a batch's contested outputs and their
    time ranges. Stored ``claims`` are read only for those outputs and ranges, so state does not grow with the number
    of transactions that spend an output.
    """

    output_mode = "update"

    def __init__(self, records: DataFrame, target: str):
        claims_df = extract_spend_claims(records)
        super().__init__(
            union_all([claims_df, find_contested_outputs(claims_df)]), target
        )
        self.claims = HistoryTable(
            self.spark, f"{target}/claims", claims_df.schema, dated_by="event_time"
        )
        self.table = KeyedTable(
            self.spark, f"{target}/table", DOUBLE_SPEND, SPENT_OUTPUT_KEY
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        self.claims.commit(batch_df.filter("tx_index IS NOT NULL"), batch_id)
        contested_df = batch_df.filter("tx_index IS NULL")
        claims_df = self.claims.during(
            Ranges.covering(contested_df, "first_claim", "last_claim"), batch_id + 1
        )
        self.table.upsert(
            find_double_spends(
                claims_df.join(contested_df, SPENT_OUTPUT_KEY, "left_semi")
            ),
            batch_id,
        )


class HeavyAddressJob(AggregateJob):
    """Track addresses that receive at least ``share`` of all payments, using fixed-size sketches as state."""

    def __init__(
        self, records: DataFrame, target: str, share: float = HEAVY_HITTER_SHARE
    ):
        super().__init__(
            build_payment_sketches(records, share), target, ["shard"], share=share
        )
        self.share = share

    def addresses(self) -> DataFrame:
        """Return the current heavy-hitter addresses with their estimated payment counts."""
        return find_heavy_hitters(self.table.read(), self.share)
