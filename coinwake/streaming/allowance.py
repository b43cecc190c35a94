"""Stream correlation with allowed lateness and results that are independent of micro-batch boundaries.

Which rows Spark's watermark drops depends on trigger timing. Here, lateness is determined only by the log contents.
Log positions share one arrival order, and every ``batch_positions`` consecutive positions form an arrival batch.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coinwake.functions.times import DAY, MINUTE, floor_div, interval
from coinwake.operators.correlation import JOIN_WINDOW, correlate
from coinwake.schemas import LONG, TIMESTAMP, struct
from coinwake.scratch import materialize, scratch_path
from coinwake.session import JOB_DEFAULTS, release_unused_resources, session_defaults
from coinwake.sources.files import FileSystem
from coinwake.sources.logs import Log
from coinwake.sources.store import AppendTable
from coinwake.streaming.correlation import CorrelationJob
from coinwake.streaming.job import (
    EMIT_INTERVAL,
    Steps,
    StreamJob,
    TableJob,
    prefix_steps,
)
from coinwake.streaming.waiting import MergedStreams

ALLOWED_LATENESS = 10 * MINUTE
POSITIONS_PER_BATCH = 1_000_000_000

# Spark's watermark starts at the Unix epoch, so event times are shifted forward by this much for the stateful joins.
_EPOCH_SHIFT_SECONDS = 2000 * 365 * DAY
# Extra watermark delay, because the watermark has millisecond precision and drops rows that equal it.
_MARGIN_SECONDS = 1
# Buffering bounds in join windows: (after the max event time of earlier micro-batches, before the next cutoff).
# A record's link is within one window of it, and its block is from one window before to two after. Links and blocks
# need wider bounds because they must also be available to buffered records from their own micro-batch.
_REACH = {"records": (1, 2), "links": (2, 3), "blocks": (3, 3)}

_STATE_STORE_DEFAULTS = {
    # The joins use eight small state stores per partition, each of which would preallocate megabytes of disk.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # The checkpoint retains state changes for many micro-batches, including full payloads.
    "spark.sql.streaming.stateStore.compression.codec": "zstd",
}
# Skip no-data micro-batches during a backlog: the next micro-batch starts immediately and evicts the same state.
_BACKLOG_DEFAULTS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def arrival_batch(
    position: Column, batch_positions: int = POSITIONS_PER_BATCH
) -> Column:
    """Return the arrival batch number for a log position."""
    return floor_div(position, batch_positions)


class WatermarkedCorrelationJob(StreamJob):
    """Join on-time transaction records to their blocks, evicting state that can no longer match.

    A row is late if its event time is more than ``lateness`` behind the slowest of the three logs, measured by each
    log's max event time in earlier arrival batches. The cutoff query tracks this in ``clock`` and drops late rows. It
    immediately joins records that cannot match in another micro-batch, and forwards those matches and the rows to
    buffer. A second query runs stream-stream joins on the latter. Its watermark never passes the cutoff, so it evicts
    state without dropping more rows. The logs must deliver their arrival batches together and in ascending order.
    """

    def __init__(
        self,
        records: DataFrame,
        link_log: DataFrame,
        blocks: DataFrame,
        target: str,
        window: float = JOIN_WINDOW,
        lateness: float = ALLOWED_LATENESS,
        batch_positions: int = POSITIONS_PER_BATCH,
    ):
        merged = MergedStreams(records=records, links=link_log, blocks=blocks)
        self._cutoff = _CutoffJob(merged, target, window, lateness, batch_positions)
        super().__init__(self._cutoff.rows, target, **self._cutoff.settings)
        self.clock, forwarded_df = self._cutoff.clock, self._cutoff.passed_on.stream()
        matched_df = forwarded_df.filter("side = 'matches'").select("match.*")
        self._join = _EpochSafeCorrelationJob(
            merged.split(forwarded_df),
            matched_df,
            target,
            window,
            lateness + _MARGIN_SECONDS,
        )
        self.joined = self._join.joined

    def steps(self) -> Steps:
        yield from self._cutoff.steps()
        yield from prefix_steps("join", self._join)

    def drain_each(self, arrivals: Iterable[object], checkpoint: str) -> Self:
        """Process all available input each time ``arrivals`` adds data and yields.

        Starting the join query loads all its state, so it stays running and processes one arrival while the next is
        filtered. The cutoff query stops between arrivals: it must not read one that has reached only some of the logs.
        """
        with (
            session_defaults(self.spark, JOB_DEFAULTS | _STATE_STORE_DEFAULTS),
            ExitStack() as stack,
        ):
            join_query = None
            for _ in arrivals:
                (cutoff_query,) = self._cutoff.launch(checkpoint)
                try:
                    if not join_query:
                        join_query = self._start_joins(checkpoint)
                        stack.callback(join_query.stop)
                    join_query.processAllAvailable()
                    cutoff_query.awaitTermination()
                finally:
                    cutoff_query.stop()
                release_unused_resources(self.spark)
            if join_query:
                join_query.processAllAvailable()
                stack.close()
                # Evict the state that expired with the last arrival.
                self.drain(checkpoint)
        return self

    def _start_joins(self, checkpoint: str) -> StreamingQuery:
        _, (name, writer) = self.steps()
        with session_defaults(self.spark, _BACKLOG_DEFAULTS):
            return self._start_step(name, writer, checkpoint, EMIT_INTERVAL)


class _CutoffJob(TableJob):
    """Track event time in ``clock``, drop late rows, and write immediate matches and rows to buffer to ``passed_on``."""

    def __init__(
        self,
        merged: MergedStreams,
        target: str,
        window: float,
        lateness: float,
        batch_positions: int,
    ):
        batch_no = arrival_batch(
            F.coalesce("rec_id", "link_id", "block_rec_id"), batch_positions
        )
        df = merged.rows.withColumn("batch_no", batch_no)
        super().__init__(
            df,
            target,
            window=window,
            lateness=lateness,
            batch_positions=batch_positions,
        )
        self.window, self.lateness = window, lateness
        self._sides = list(merged.columns)
        self._split = merged.split
        clock_schema = struct(
            batch_no=LONG,
            **dict.fromkeys(
                [*self._sides, "cutoff", "shown", "next_cutoff"], TIMESTAMP
            ),
        )
        self.clock = AppendTable(self.spark, f"{target}/clock", clock_schema)
        match_schema = correlate(*self._split(merged.rows), window).schema
        self.passed_on = AppendTable(
            self.spark,
            f"{target}/passed_on",
            struct(merged.rows.schema, match=match_schema),
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.clock.commit(self._advanced_clock(batch_df, batch_id), batch_id)
        cutoffs_df = self.clock.batch(batch_id).drop(*self._sides)
        on_time_df = cutoffs_df.join(batch_df, "batch_no").filter(
            "cutoff IS NULL OR event_time >= cutoff"
        )
        on_time_df = materialize(
            on_time_df.withColumn("waits", self._must_wait).drop(*cutoffs_df.columns)
        )
        matched_df = correlate(
            *self._split(on_time_df.filter("NOT waits OR side != 'records'")),
            self.window,
        )
        tagged_matches_df = matched_df.selectExpr(
            "'matches' AS side", "struct(*) AS match"
        )
        self.passed_on.commit(
            tagged_matches_df.unionByName(
                on_time_df.filter("waits"), allowMissingColumns=True
            ),
            batch_id,
        )

    def _advanced_clock(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return one row per arrival batch seen so far, with its cutoff and each log's max event time.

        Every row also has the max event time before this micro-batch (``shown``) and the ``next_cutoff`` after it.
        """
        event_times_df = batch_df.selectExpr(
            "batch_no",
            *(
                f"if(side = '{side}', event_time, NULL) AS {side}"
                for side in self._sides
            ),
        ).withColumn("shown", F.lit(None).cast(TIMESTAMP))
        if batch_id:
            previous_clock_df = self.clock.batch(batch_id - 1).withColumn(
                "shown", F.greatest(*self._sides)
            )
            event_times_df = event_times_df.unionByName(
                previous_clock_df.select(*event_times_df.columns)
            )
        max_times_df = event_times_df.groupBy("batch_no").agg(
            *(F.max(column).alias(column) for column in [*self._sides, "shown"])
        )
        return max_times_df.withColumns(
            {
                "cutoff": self._cutoff_after(
                    "ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
                ),
                "shown": F.expr("max(shown) OVER ()"),
                "next_cutoff": self._cutoff_after(""),
            }
        )

    def _cutoff_after(self, window_spec: str) -> Column:
        """Compute the lateness cutoff over the arrival batches in a SQL window."""
        # Nulls sort first, so the cutoff is null until every log has an event time.
        slowest_log_time = F.sort_array(
            F.array(
                *(F.expr(f"max({side}) OVER ({window_spec})") for side in self._sides)
            )
        )[0]
        return slowest_log_time - interval(self.lateness)

    @cached_property
    def _must_wait(self) -> Column:
        event_time = F.col("event_time")
        window = interval(self.window)
        should_buffer = F.col("next_cutoff").isNull()
        for side, (windows_after, windows_before) in _REACH.items():
            near_boundary = (event_time <= F.col("shown") + window * windows_after) | (
                event_time >= F.col("next_cutoff") - window * windows_before
            )
            should_buffer |= (F.col("side") == side) & near_boundary
        return F.coalesce(should_buffer, F.lit(False))


class _EpochSafeCorrelationJob(CorrelationJob):
    """Watermarked joins that support pre-1970 event times. Their output is unioned with ``matched_df``."""

    def __init__(
        self,
        streams: Sequence[DataFrame],
        matched_df: DataFrame,
        target: str,
        window: float,
        lateness: float,
    ):
        shifted_streams = (
            stream.withColumn("event_time", _moved("event_time", _EPOCH_SHIFT_SECONDS))
            for stream in streams
        )
        super().__init__(*shifted_streams, target, window, lateness)
        restored_structs = {
            column: F.col(column).withField(
                "event_time", _moved(f"{column}.event_time", -_EPOCH_SHIFT_SECONDS)
            )
            for column in ("tx", "block")
        }
        self.rows = self.rows.withColumns(
            restored_structs | {"pair_time": _moved("pair_time", -_EPOCH_SHIFT_SECONDS)}
        ).unionByName(matched_df)


def _moved(timestamp_column: str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp_column) + seconds * 1_000_000)


def replay_arrivals[Job: WatermarkedCorrelationJob](
    logs: Sequence[Log],
    job_factory: Callable[..., Job],
    checkpoint: str,
    batch_positions: int = POSITIONS_PER_BATCH,
) -> Job:
    """Replay stored logs one arrival batch at a time through the job that ``job_factory`` builds from their streams."""
    spark = logs[0].spark
    root = scratch_path(spark, "arrivals")
    fs = FileSystem(spark, root)
    log_indices_by_batch = {}
    for log_index, log in enumerate(logs):
        batched_df = log.read().withColumn(
            "batch_no", arrival_batch(F.col(log.schema.names[0]), batch_positions)
        )
        with session_defaults(spark, JOB_DEFAULTS):
            batched_df.write.partitionBy("batch_no").parquet(
                f"{root}/waiting/{log_index}"
            )
        for batch_no in fs.partition_values(f"{root}/waiting/{log_index}", "batch_no"):
            log_indices_by_batch.setdefault(int(batch_no), []).append(log_index)

    def publish_batches() -> Iterator[int]:
        for batch_no, log_indices in sorted(log_indices_by_batch.items()):
            for log_index in log_indices:
                fs.publish(
                    f"{root}/waiting/{log_index}/batch_no={batch_no}",
                    f"{root}/arrived/{log_index}/{batch_no}",
                )
            yield batch_no
            for log_index in log_indices:
                fs.remove(f"{root}/arrived/{log_index}/{batch_no}")

    job = job_factory(
        *(
            Log(spark, f"{root}/arrived/{log_index}/*", log.schema).stream()
            for log_index, log in enumerate(logs)
        )
    )
    return job.drain_each(publish_batches(), checkpoint)
