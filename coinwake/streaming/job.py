"""Base classes and helpers for streaming jobs, including strategies for incrementally updating keyed tables."""

import json
import logging
import time
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from coinwake.functions.times import to_micros
from coinwake.scratch import temporary_steps
from coinwake.session import JOB_DEFAULTS, runs_locally, session_defaults
from coinwake.sources.files import FileSystem
from coinwake.sources.store import (
    BATCH,
    AppendTable,
    HistoryTable,
    KeyedTable,
    to_changelog,
)

log = logging.getLogger(__name__)

# Micro-batch trigger interval in seconds.
EMIT_INTERVAL = 1.0

type Setting = float | str | list[float]
type Steps = Iterator[tuple[str, DataStreamWriter]]

# Use RocksDB to keep state on disk instead of the heap, and changelog checkpointing to upload only the changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A plain rename is atomic on a mounted file system. Spark's default manager spawns several processes per rename.
_MOUNTED_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class StreamJob(ABC):
    """A streaming DataFrame and the queries that write it to directories under ``target``.

    Constructing a job starts no queries, so its outputs can be read at any time. The target and checkpoint are
    paired: resuming requires both, and a clean start requires a new pair. ``settings`` are the parameters
    that the stored rows depend on, so they must not change when the job resumes.
    """

    def __init__(self, df: DataFrame, target: str, **settings: Setting):
        self.rows = df
        self.spark = df.sparkSession
        self.target = target
        self.settings = settings

    @abstractmethod
    def steps(self) -> Steps:
        """Yield a ``(name, writer)`` pair for each query. A query may consume the output of an earlier one."""

    def start(
        self, checkpoint: str, interval: float = EMIT_INTERVAL
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger every ``interval`` seconds and return them, upstream first."""
        return start_queries(self.launch(checkpoint, interval))

    def drain(self, checkpoint: str) -> Self:
        """Process all currently available input, blocking until it is done."""
        run_jobs_to_completion({checkpoint: self})
        return self

    def launch(
        self, checkpoint: str, interval: float | None = None
    ) -> Iterator[StreamingQuery]:
        """Lazily start and yield each query. Without an ``interval``, use the ``availableNow`` trigger."""
        checkpoint_fs = FileSystem(self.spark, checkpoint)
        is_resuming = checkpoint_fs.matches(f"{checkpoint}/*/offsets/*")
        if not is_resuming and self._has_output():
            raise ValueError(
                f"{self.target} was written under another checkpoint; give a clean start a new target"
            )
        if self.settings:
            self._keep_settings(checkpoint_fs, f"{checkpoint}/settings.json")

        for name, writer in self.steps():
            query = self._start_step(name, writer, checkpoint, interval)
            log.info("%s %s", "resumed" if is_resuming else "started", query.name)
            yield query

    def _start_step(
        self,
        name: str,
        writer: DataStreamWriter,
        checkpoint: str,
        interval: float | None,
    ) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if interval is None
            else {"processingTime": f"{interval} seconds"}
        )
        is_mounted = FileSystem(self.spark, checkpoint).is_mounted
        defaults = (
            JOB_DEFAULTS | _STATE_DEFAULTS | (_MOUNTED_DEFAULTS if is_mounted else {})
        )
        if runs_locally(self.spark):
            defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with session_defaults(self.spark, defaults):
            writer = writer.queryName(f"{self.target}/{name}").trigger(**trigger)
            return writer.start(checkpointLocation=f"{checkpoint}/{name}")

    def _has_output(self) -> bool:
        """Return whether the target already contains a table batch or file sink metadata."""
        return FileSystem(self.spark, self.target).matches(
            f"{self.target}/*/{{{BATCH}=0,_spark_metadata/*}}"
        )

    def _keep_settings(self, fs: FileSystem, path: str) -> None:
        """Save the settings on the first start, and raise ``ValueError`` if they differ on a restart."""
        if not fs.exists(path):
            fs.write_text(path, json.dumps(self.settings))
        elif (saved_settings := json.loads(fs.read_text(path))) != self.settings:
            raise ValueError(
                f"cannot resume with {self.settings}: {path} records {saved_settings}"
            )


class TableJob(StreamJob):
    """A single-query job that commits each micro-batch to tables under its batch ID."""

    output_mode = "append"

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch to the tables. After a failure, this is retried with the same batch."""

    def steps(self) -> Steps:
        yield "tables", self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self._write_and_tidy
        )

    def _write_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        with temporary_steps(self.spark):
            self.write(batch_df, batch_id)
        log.info(
            "committed batch %d to %s in %.1f s",
            batch_id,
            self.target,
            time.monotonic() - start_time,
        )


class AggregateJob(TableJob):
    """Upsert the changed rows of a streaming aggregation into ``table``. Spark manages the aggregation state."""

    output_mode = "update"

    def __init__(
        self,
        agg_df: DataFrame,
        target: str,
        key: Sequence[str],
        delete_where: str = "false",
        **settings: Setting,
    ):
        super().__init__(to_changelog(agg_df, delete_where), target, **settings)
        self.table = KeyedTable(self.spark, f"{target}/table", agg_df.schema, key)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_stateful(self.table, batch_df, batch_id)


class RefreshJob(TableJob):
    """Maintain a ``table`` that depends on ordering or distinct values and so cannot be computed from compact state.

    Each micro-batch is reduced to narrow fact rows, which are stored. The affected groups are then recomputed
    from all their facts with batch operators, so results are exact no matter how late a row arrives.
    Subclasses define the ``fact_schema``, the ``group`` columns, and the table's ``schema`` and ``key``.
    If the first grouping column is a time column, set ``dated_by`` to its name.
    """

    fact_schema: ClassVar[StructType]
    group: ClassVar[Sequence[str]]
    schema: ClassVar[StructType]
    key: ClassVar[Sequence[str]]
    dated_by: ClassVar[str | None] = None

    def __init__(self, df: DataFrame, target: str, **settings: Setting):
        super().__init__(df, target, **settings)
        self.facts = HistoryTable(
            self.spark, f"{target}/facts", self.fact_schema, dated_by=self.dated_by
        )
        self.table = KeyedTable(
            self.spark, f"{target}/table", self.schema, self.key, dated_by=self.dated_by
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Return the fact rows for a micro-batch."""
        return batch_df

    @abstractmethod
    def summarise(self, facts_df: DataFrame) -> DataFrame:
        """Compute the output rows for a set of groups, given all of their facts."""

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.facts.commit(self.reduce(batch_df), batch_id)
        facts_df = self.facts.batch(batch_id)
        group_keys_df = facts_df.select(*self.group)
        if batch_id:
            facts_df = facts_df.unionByName(self.facts.lookup(group_keys_df, batch_id))
        self.table.replace(
            self.table.lookup(group_keys_df, batch_id),
            self.summarise(facts_df),
            batch_id,
        )


def prefix_steps(prefix: str, job: StreamJob) -> Steps:
    """Yield a nested job's steps, prefixing their names to keep them unique within the parent job."""
    return ((f"{prefix}-{step}", writer) for step, writer in job.steps())


def apply_watermark(df: DataFrame, lateness: float | None) -> DataFrame:
    """Apply a watermark of ``lateness`` seconds, if set, so stateful operators can drop late rows and evict state.

    Spark's watermark starts at the epoch, so when one is set, any row from before 1970 also counts as late.
    """
    return (
        df
        if lateness is None
        else df.withWatermark("event_time", f"{to_micros(lateness)} microseconds")
    )


def commit_stateful(table: AppendTable, batch_df: DataFrame, batch_id: int) -> None:
    """Commit a stateful operator's output, which must be evaluated even if the batch is already committed."""
    if table.holds(batch_id):
        batch_df.write.format("noop").mode("append").save()
    else:
        table.commit(batch_df, batch_id)


def start_queries(queries: Iterable[StreamingQuery]) -> list[StreamingQuery]:
    """Start every query in a lazy iterable. If one fails to start, stop those already started."""
    started = []
    with ExitStack() as on_failure:
        for query in queries:
            on_failure.callback(query.stop)
            started.append(query)
        on_failure.pop_all()
    return started


def run_jobs_to_completion(jobs: Mapping[str, StreamJob]) -> None:
    """Run jobs, keyed by checkpoint path, concurrently over all available input. If one fails, stop them all."""
    running = deque()
    with ExitStack() as cleanup:

        def start_next(queries: Iterator[StreamingQuery]) -> None:
            if query := next(queries, None):
                cleanup.callback(query.stop)
                running.append((query, queries))

        for checkpoint, job in jobs.items():
            # File sinks read the session config at write time, not at query start.
            cleanup.enter_context(session_defaults(job.spark, JOB_DEFAULTS))
            start_next(job.launch(checkpoint))
        while running:
            oldest_query, remaining_queries = running.popleft()
            oldest_query.awaitTermination()
            start_next(remaining_queries)
