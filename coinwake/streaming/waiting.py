"""Windowed stream-stream joins that accept arbitrarily late rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinwake.dataframes import union_all
from coinwake.operators.correlation import join_blocks, correlate, join_records_to_links
from coinwake.sources.ranges import Ranges
from coinwake.sources.store import HistoryTable


class MergedStreams:
    """The union of several streams, exposed as ``rows``, with a ``side`` column identifying each row's source."""

    def __init__(self, **streams: DataFrame):
        self.rows = union_all(
            stream.withColumn("side", F.lit(side)) for side, stream in streams.items()
        )
        self.columns = {side: stream.columns for side, stream in streams.items()}

    def split(self, merged_df: DataFrame) -> list[DataFrame]:
        """Split merged rows into one DataFrame per source stream."""
        return [
            merged_df.filter(F.col("side") == side).select(*columns)
            for side, columns in self.columns.items()
        ]


@dataclass(frozen=True)
class _Side:
    """One side of a join: its rows in the current micro-batch and the buffered rows close enough in time to match."""

    new: DataFrame
    old: DataFrame

    @property
    def both(self) -> DataFrame:
        return self.new.unionByName(self.old)


class StreamJoinBuffer(MergedStreams):
    """Buffer rows from the ``records``, ``links`` and ``blocks`` streams to join them with later arrivals.

    Unbounded retention is too expensive in a state store, so rows are buffered in a Parquet table. Each micro-batch
    reads only the minutes around its own event times. Pass in micro-batches of the merged ``rows``
    stream. Each match is returned exactly once, in the batch where its last row arrives.
    """

    def __init__(self, path: str, window: float, **streams: DataFrame):
        super().__init__(**streams)
        self._window = window
        self._table = HistoryTable(
            self.rows.sparkSession,
            path,
            self.rows.schema,
            ["side"],
            dated_by="event_time",
        )

    def new_pairs(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Buffer a batch of records and links, and return the new ``join_records_to_links`` matches."""
        committed_df = self._admit(batch_df, batch_id)
        if not batch_id:
            return join_records_to_links(*self.split(committed_df), self._window)
        return self._pairs_with_a_new_row(*self._sides(committed_df, batch_id))

    def new_correlations(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Buffer a batch of records, links and blocks, and return the new ``correlate`` matches."""
        committed_df = self._admit(batch_df, batch_id)
        if not batch_id:
            return correlate(*self.split(committed_df), self._window)
        records, links, blocks = self._sides(committed_df, batch_id)
        new_pairs_df = self._pairs_with_a_new_row(records, links)
        old_pairs_df = join_records_to_links(
            records.old,
            links.old.join(blocks.new, "block_hash", "left_semi"),
            self._window,
        )
        return join_blocks(new_pairs_df, blocks.both, self._window).unionByName(
            join_blocks(old_pairs_df, blocks.new, self._window)
        )

    def _pairs_with_a_new_row(self, records: _Side, links: _Side) -> DataFrame:
        return join_records_to_links(records.new, links.both, self._window).unionByName(
            join_records_to_links(records.old, links.new, self._window)
        )

    def _admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        self._table.commit(batch_df, batch_id)
        return self._table.batch(batch_id)

    def _sides(self, committed_df: DataFrame, batch_id: int) -> list[_Side]:
        # Each join widens the time span of a match by at most one window.
        ranges = Ranges.covering(
            committed_df, "event_time", reach=(len(self.columns) - 1) * self._window
        )
        return list(
            map(
                _Side,
                self.split(committed_df),
                self.split(self._table.during(ranges, batch_id)),
            )
        )
