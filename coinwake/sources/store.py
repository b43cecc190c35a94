"""Parquet tables for writes that Spark's file sink does not support: upserts and batch appends.

A table consists of batches numbered from 0. Each batch is written to a hidden staging directory and
then renamed to ``batch=<number>``, so commits are atomic and recommitting a batch ID is a no-op.
This makes micro-batch replays and batch job reruns idempotent. Committed batches are never modified
or deleted. A table requires a single writer and a file system with atomic directory renames.
"""

import math
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinwake.dataframes import join_on_keys, create_empty_df, union_all
from coinwake.functions.times import utc_day
from coinwake.schemas import BOOLEAN, DATE, LONG, TIMESTAMP, struct
from coinwake.scratch import materialize
from coinwake.session import JOB_DEFAULTS, session_defaults
from coinwake.sources.files import FileSystem
from coinwake.sources.ranges import Ranges

BATCH = "batch"
DELETED = "deleted"
DAY = "day"


class AppendTable:
    """An append-only table containing the rows of all its batches, readable by any Parquet reader.

    Setting ``dated_by`` to a timestamp column partitions the table by UTC day, so ``during`` can prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        dated_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = [*partition_by, DAY] if dated_by else partition_by
        self.dated_by = dated_by
        self._stored_schema = struct(schema, **{DAY: DATE}) if dated_by else schema
        self._files = FileSystem(spark, path)

    def folder(self, batch_id: int) -> str:
        """Return the directory path of a batch."""
        return _batch_path(self.path, batch_id)

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return self._files.exists(self.folder(batch_id))

    def next_batch(self) -> int:
        """Return the next batch ID. IDs are contiguous from 0, so a binary search avoids a directory listing."""
        upper_bound = 0
        while self.holds(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, key=lambda batch_id: not self.holds(batch_id)
        )

    def commit(self, df: DataFrame, batch_id: int) -> None:
        """Append rows as the given batch, unless that batch is already committed."""
        if batch_id and not self.holds(batch_id - 1):
            raise ValueError(
                f"{self.path} lacks batch {batch_id - 1}: it does not belong to this checkpoint"
            )
        self._write_once(df, self.folder(batch_id))

    def add_missing(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append rows whose key is not yet in the table as the next batch. A rerun adds no batch."""
        batch_id = self.next_batch()
        if batch_id:
            df = materialize(df)
            df = join_on_keys(
                df, self._near(df.select(*key), batch_id).select(*key), "left_anti"
            )
        if not (batch_id and df.isEmpty()):
            self.commit(df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the table snapshot before the given batch, or the latest snapshot by default."""
        num_batches = self.next_batch() if before is None else before
        return self._content(self.written(num_batches), num_batches)

    def batch(self, batch_id: int) -> DataFrame:
        """Return the rows added by a single batch."""
        return self._content(self._load(self.path, [batch_id]), batches=1)

    def stream(self) -> DataFrame:
        """Stream batches as they are committed. Only ``dated_by`` partitioning is supported."""
        return self.spark.readStream.load(
            f"{self.path}/{BATCH}=*", "parquet", self.schema, recursiveFileLookup=True
        )

    def during(self, time_ranges: Ranges, before: int) -> DataFrame:
        """Return rows whose ``dated_by`` column is in ``time_ranges``, from the snapshot before the given batch."""
        return self._content(self._within(self.dated_by, time_ranges, before), before)

    def lookup(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return rows matching any row of ``keys_df``, from the snapshot before the given batch.

        If the first key column is a timestamp or long, it must be non-null and its ranges are pushed down to the scan.
        For keys that increase over time, such as windows and transaction indexes, this skips most of the history.
        """
        if not before:
            return create_empty_df(self.spark, self.schema)
        return self._content(
            join_on_keys(self._near(keys_df, before), keys_df.distinct(), "left_semi"),
            before,
        )

    def written(self, before: int) -> DataFrame:
        """Return the raw rows stored before the given batch, including their ``batch`` column."""
        return self._load(self.path, range(before))

    def _near(self, keys_df: DataFrame, before: int) -> DataFrame:
        leading_field = keys_df.schema[0]
        if leading_field.dataType not in (LONG, TIMESTAMP):
            return self.written(before)
        return self._within(
            leading_field.name, Ranges.covering(keys_df, leading_field.name), before
        )

    def _within(self, column: str, ranges: Ranges, before: int) -> DataFrame:
        stored_df = self.written(before).filter(ranges.holds(column))
        return (
            stored_df.filter(ranges.touches_day(DAY))
            if column == self.dated_by
            else stored_df
        )

    def _content(self, stored_df: DataFrame, batches: int) -> DataFrame:
        """Return the logical table contents from raw rows spanning the given number of batches."""
        return stored_df.select(*self.schema.names)

    def _write_once(self, df: DataFrame, target_path: str) -> None:
        if not self._files.exists(target_path):
            df = df.withColumn(DAY, utc_day(self.dated_by)) if self.dated_by else df
            staging_path = _write_staging(
                df.select(*self._stored_schema.names), self.path, self.partition_by
            )
            self._files.publish(staging_path, target_path)

    def _load(self, root: str, batch_ids: Iterable[int]) -> DataFrame:
        schema = struct(self._stored_schema, **{BATCH: LONG})
        batch_paths = [_batch_path(root, batch_id) for batch_id in batch_ids]
        if not batch_paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.load(batch_paths, "parquet", schema, basePath=root)


class HistoryTable(AppendTable):
    """An append table with compaction, for jobs that look up earlier rows in every batch.

    To limit small-file reads, each group of consecutive batches with a size in ``spans`` is also compacted
    into a single directory named after its last batch. Groups above ``max_compacted_bytes`` are skipped.
    """

    spans = (16, 256, 4096)
    max_compacted_bytes = 8 << 30

    def commit(self, df: DataFrame, batch_id: int) -> None:
        super().commit(df, batch_id)
        for span in self.spans:
            if (batch_id + 1) % span == 0:
                self._compact(span, batch_id)

    def written(self, before: int) -> DataFrame:
        return self._load_cover(self._cover(0, before))

    def _condense(self, stored_df: DataFrame) -> DataFrame:
        """Return the rows to retain when compacting consecutive batches."""
        return stored_df

    def _compact(self, span: int, last_batch_id: int) -> None:
        ids_by_root = self._cover(last_batch_id + 1 - span, last_batch_id + 1)
        total_bytes = sum(
            self._files.size(_batch_path(root, batch_id))
            for root in ids_by_root
            for batch_id in ids_by_root[root]
        )
        if total_bytes <= self.max_compacted_bytes:
            self._write_once(
                self._condense(self._load_cover(ids_by_root)),
                _batch_path(self._root(span), last_batch_id),
            )

    def _cover(self, start: int, stop: int) -> dict[str, list[int]]:
        """Select the fewest directories covering a batch range and return their batch IDs grouped by root path."""
        ids_by_root = {self.path: []}
        while start < stop:
            candidate_spans = (
                span
                for span in reversed(self.spans)
                if start % span == 0 and start + span <= stop
            )
            compacted_spans = (
                span
                for span in candidate_spans
                if self._files.exists(_batch_path(self._root(span), start + span - 1))
            )
            span = next(compacted_spans, 1)
            start += span
            ids_by_root.setdefault(self._root(span), []).append(start - 1)
        return ids_by_root

    def _load_cover(self, ids_by_root: dict[str, list[int]]) -> DataFrame:
        return union_all(
            self._load(root, batch_ids) for root, batch_ids in ids_by_root.items()
        )

    def _root(self, span: int) -> str:
        return self.path if span == 1 else f"{self.path}/_compacted/{span}"


class KeyedTable(HistoryTable):
    """A table with one current row per key, stored as a changelog and deduplicated by latest batch.

    With ``dated_by``, a key's timestamp must not decrease between versions. If it can change at all, only
    open-ended time ranges may be read.
    """

    # Compaction drops superseded versions, so it is worthwhile at any size.
    max_compacted_bytes = math.inf

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        dated_by: str | None = None,
    ):
        super().__init__(spark, path, schema, partition_by, dated_by)
        self.key = key
        self._stored_schema = struct(self._stored_schema, **{DELETED: BOOLEAN})

    @classmethod
    def open(cls, spark: SparkSession, path: str, key: Sequence[str]) -> Self:
        """Open an existing table, inferring the schema from its files."""
        return cls(
            spark, path, spark.read.parquet(path).drop(BATCH, DELETED).schema, key
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows as the given batch. ``df`` must have at most one row per key."""
        self.commit(to_changelog(df), batch_id)

    def replace(
        self, stored_df: DataFrame, replacement_df: DataFrame, batch_id: int
    ) -> None:
        """Replace the rows in ``stored_df`` with ``replacement_df``, writing only inserts, updates and deletes."""
        if not batch_id:
            self.upsert(replacement_df, batch_id)
            return
        row_expr = f"struct({', '.join(self.schema.names)})"
        new_df = replacement_df.selectExpr(f"{row_expr} AS new")
        old_df = stored_df.selectExpr(f"{row_expr} AS old")
        join_condition = F.expr(
            " AND ".join(f"new.{name} <=> old.{name}" for name in self.key)
        )
        diff_df = new_df.join(old_df, join_condition, "full").filter("NOT new <=> old")
        changes_df = diff_df.selectExpr(
            "coalesce(new, old) AS change", f"new IS NULL AS {DELETED}"
        )
        self.commit(changes_df.select("change.*", DELETED), batch_id)

    def _content(self, stored_df: DataFrame, batches: int) -> DataFrame:
        latest_df = self._condense(stored_df) if batches > 1 else stored_df
        return latest_df.filter(f"NOT {DELETED}").select(*self.schema.names)

    def _condense(self, stored_df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc(BATCH))
        )
        return stored_df.withColumn("age", version_rank).filter("age = 1").drop("age")


class PartitionedTable:
    """A table that supports dynamic partition overwrite on its first partition column.

    Each partition has its own directory of batches, and only the latest batch is read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self._column = partition_by[0]
        self._files = FileSystem(spark, path)

    def replace(self, df: DataFrame, also_empty: Iterable[object] = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``also_empty``."""
        staging_path = _write_staging(
            df.select(*self.schema.names), self.path, self.partition_by
        )
        for value in {
            *self._files.partition_values(staging_path, self._column),
            *map(str, also_empty),
        }:
            versions = self._versions(value)
            self._files.publish(
                f"{staging_path}/{self._column}={value}",
                versions.folder(versions.next_batch()),
            )

    def read(self) -> DataFrame:
        """Return the latest snapshot. Filters on partition columns use partition pruning."""
        partitions = map(
            self._versions, self._files.partition_values(self.path, self._column)
        )
        batch_paths = [
            versions.folder(num_batches - 1)
            for versions in partitions
            if (num_batches := versions.next_batch())
        ]
        if not batch_paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.load(
            batch_paths, "parquet", self.schema, basePath=self.path
        ).select(*self.schema.names)

    def _versions(self, value: str) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.path}/{self._column}={value}", self.schema
        )


def to_changelog(df: DataFrame, delete_where: str = "false") -> DataFrame:
    """Convert rows to a keyed table's changelog: deletes where the SQL predicate is true, otherwise upserts."""
    return df.withColumn(DELETED, F.expr(delete_where))


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH}={batch_id}"


def _write_staging(df: DataFrame, root: str, partition_by: Sequence[str]) -> str:
    """Write rows to a new hidden staging directory under ``root`` and return its path."""
    path = f"{root}/_staging/{uuid.uuid4().hex}"
    with session_defaults(df.sparkSession, JOB_DEFAULTS):
        df.write.partitionBy(*partition_by).parquet(path)
    return path
