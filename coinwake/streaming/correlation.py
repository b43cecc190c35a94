"""Jobs that bring the transaction, link and block streams together."""

from pyspark.sql import DataFrame

from coinwake.operators.confirmations import (
    union_transaction_events,
    compute_transaction_status,
)
from coinwake.operators.correlation import (
    JOIN_WINDOW,
    join_blocks,
    compute_block_time_ranges,
    deduplicate_block_members,
    summarize_blocks,
    join_records_to_links,
    find_unlinked_records,
    filter_valid_links,
)
from coinwake.schemas import BLOCK_LINK, DOUBLE, LONG, STRING, TIMESTAMP, struct
from coinwake.scratch import materialize
from coinwake.sources.ranges import Ranges
from coinwake.sources.store import AppendTable, HistoryTable, KeyedTable
from coinwake.streaming.job import (
    RefreshJob,
    Steps,
    TableJob,
    commit_stateful,
    prefix_steps,
    apply_watermark,
)
from coinwake.streaming.waiting import StreamJoinBuffer

# Salt buckets per transaction and per block, which spread each stream-stream join key across tasks.
LINK_SALTS = 2
BLOCK_SALTS = 16


class LinkJoinJob(TableJob):
    """Join full transaction records to their links within the join window, keying each match by block hash.

    With ``lateness`` set, this uses Spark's stream-stream join with watermark-bounded state, which suits small,
    frequent batches. Otherwise rows are buffered in a table and late data is never dropped, which suits replays
    and large batches. The join mode and salt count cannot change for an existing checkpoint.
    """

    def __init__(
        self,
        records: DataFrame,
        links: DataFrame,
        target: str,
        window: float = JOIN_WINDOW,
        lateness: float | None = None,
        link_salts: int = LINK_SALTS,
    ):
        joined_df = join_records_to_links(
            apply_watermark(records, lateness),
            apply_watermark(links, lateness),
            window,
            link_salts,
        )
        if lateness is None:
            self._waiting = StreamJoinBuffer(
                f"{target}/waiting", window, records=records, links=links
            )
            super().__init__(self._waiting.rows, target, window=window)
        else:
            self._waiting = None
            super().__init__(joined_df, target, window=window, link_salts=link_salts)
        self.joined = AppendTable(self.spark, f"{target}/joined", joined_df.schema)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._waiting:
            self.joined.commit(self._waiting.new_pairs(batch_df, batch_id), batch_id)
        else:
            commit_stateful(self.joined, batch_df, batch_id)


class CorrelationJob(TableJob):
    """Join each transaction record to its linked block record within the join windows.

    ``lateness`` selects between the same two join modes as in ``LinkJoinJob``.
    """

    def __init__(
        self,
        records: DataFrame,
        links: DataFrame,
        blocks: DataFrame,
        target: str,
        window: float = JOIN_WINDOW,
        lateness: float | None = None,
        link_salts: int = LINK_SALTS,
        block_salts: int = BLOCK_SALTS,
    ):
        pairs_df = join_records_to_links(
            apply_watermark(records, lateness),
            apply_watermark(links, lateness),
            window,
            link_salts,
        )
        joined_df = join_blocks(
            pairs_df, apply_watermark(blocks, lateness), window, block_salts
        )
        if lateness is None:
            self._waiting = StreamJoinBuffer(
                f"{target}/waiting", window, records=records, links=links, blocks=blocks
            )
            super().__init__(self._waiting.rows, target, window=window)
        else:
            self._waiting = None
            super().__init__(
                joined_df,
                target,
                window=window,
                link_salts=link_salts,
                block_salts=block_salts,
            )
        self.joined = AppendTable(self.spark, f"{target}/joined", joined_df.schema)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._waiting:
            self.joined.commit(
                self._waiting.new_correlations(batch_df, batch_id), batch_id
            )
        else:
            commit_stateful(self.joined, batch_df, batch_id)


class UnlinkedJob(RefreshJob):
    """Maintain a table of records with no link within the join window, deleting each when its link arrives."""

    schema = struct(
        rec_id=LONG,
        tx_index=LONG,
        tx_hash=STRING,
        event_time=TIMESTAMP,
        total_input=DOUBLE,
    )
    key = ("rec_id",)
    fact_schema = struct(schema, block_hash=STRING)
    group = ("tx_index",)

    def __init__(
        self,
        records: DataFrame,
        links: DataFrame,
        target: str,
        window: float = JOIN_WINDOW,
    ):
        candidates_df = records.filter("tx_index IS NOT NULL").select(
            *self.schema.names
        )
        super().__init__(
            candidates_df.unionByName(
                filter_valid_links(links), allowMissingColumns=True
            ),
            target,
            window=window,
        )
        self.window = window

    def summarise(self, facts_df: DataFrame) -> DataFrame:
        return find_unlinked_records(
            facts_df.filter("rec_id IS NOT NULL"),
            facts_df.select(*BLOCK_LINK.names),
            self.window,
        )


class StatusJob(RefreshJob):
    """Maintain one status row per transaction, updated from pending to confirmed as links arrive."""

    schema = struct(
        tx_index=LONG,
        status=STRING,
        seen_time=TIMESTAMP,
        confirmed_time=TIMESTAMP,
        block_hash=STRING,
        blocks=LONG,
    )
    key = group = ("tx_index",)
    fact_schema = BLOCK_LINK

    def __init__(self, records: DataFrame, links: DataFrame, target: str):
        super().__init__(union_transaction_events(records, links), target)

    def summarise(self, facts_df: DataFrame) -> DataFrame:
        return compute_transaction_status(facts_df)


class BlockSummaryJob(TableJob):
    """Maintain each block's transaction count, volume and alert count from the correlated stream.

    Payload columns are dropped before the join. One query stores new block ``members`` by time, and a second
    aggregates the affected blocks.
    """

    member_schema = struct(
        block_hash=STRING,
        pair_time=TIMESTAMP,
        tx_index=LONG,
        rec_id=LONG,
        total_input=DOUBLE,
        copies=LONG,
    )

    def __init__(
        self,
        records: DataFrame,
        links: DataFrame,
        blocks: DataFrame,
        target: str,
        window: float = JOIN_WINDOW,
    ):
        self._waiting = StreamJoinBuffer(
            f"{target}/waiting",
            window,
            records=records.select("rec_id", "event_time", "tx_index", "total_input"),
            links=links,
            blocks=blocks.select("block_hash", "event_time"),
        )
        super().__init__(self._waiting.rows, target, window=window)
        self.members = HistoryTable(
            self.spark, f"{target}/members", self.member_schema, dated_by="pair_time"
        )
        self._totals = _BlockTotalsJob(self.members, target)
        self.table = self._totals.table

    def steps(self) -> Steps:
        yield from super().steps()
        yield from prefix_steps("totals", self._totals)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.members.commit(
            deduplicate_block_members(
                self._waiting.new_correlations(batch_df, batch_id)
            ),
            batch_id,
        )


class _BlockTotalsJob(TableJob):
    """Recompute a block's totals whenever it gains a member.

    The history cannot be pruned by block hash alone, so Spark's state store tracks each block's first and last pair
    times, and only the minutes in that range are read.
    """

    output_mode = "update"
    schema = struct(
        block_hash=STRING,
        joined_rows=LONG,
        transactions=LONG,
        volume=DOUBLE,
        max_input=DOUBLE,
        alerts=LONG,
    )

    def __init__(self, members: HistoryTable, target: str):
        super().__init__(compute_block_time_ranges(members.stream()), target)
        self.members = members
        self.table = KeyedTable(
            self.spark, f"{target}/table", self.schema, ["block_hash"]
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_df = materialize(batch_df)
        members_df = self.members.during(
            Ranges.covering(affected_df, "first_pair", "last_pair"),
            self.members.next_batch(),
        )
        self.table.upsert(
            summarize_blocks(members_df.join(affected_df, "block_hash", "left_semi")),
            batch_id,
        )
