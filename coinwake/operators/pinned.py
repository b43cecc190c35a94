"""Pre-partitioned, cached edges that iterative algorithms can join repeatedly without reshuffling them."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinwake.scratch import materialize_with_metric

ROWS_PER_PART = 1 << 20


@contextmanager
def pinned(edges: DataFrame, key: str) -> Iterator[Callable[..., DataFrame]]:
    """Partition edges once by ``key``, and yield a function of ``(df, how)`` that joins them with a DataFrame.

    Each join shuffles only ``df``. Edges with a hot key are salted, and the matching rows of ``df`` are replicated
    for every salt. The cache is backed by a materialized table, so losing an executor recomputes only its partitions.
    """
    edges, edge_count = materialize_with_metric(edges, "count(*)")
    salt_counts = edges.groupBy(key).agg(
        F.expr(f"count(*) div {ROWS_PER_PART} + 1 AS parts")
    )
    hot_keys, has_hot_keys = materialize_with_metric(
        salt_counts.filter("parts > 1"), "count(*) > 0"
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        return (
            df.join(hot_keys, key, "left")
            .withColumn("part", F.expr(salt_sql))
            .drop("parts")
            if has_hot_keys
            else df
        )

    join_keys = [key, "part"] if has_hot_keys else [key]
    num_partitions = max(
        edge_count // (4 * ROWS_PER_PART),
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = (
        add_salt(edges, "pmod(xxhash64(*), nvl(parts, 1))")
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
    )

    def join_edges(df: DataFrame, how: str = "inner") -> DataFrame:
        return partitioned.join(
            add_salt(df, "explode(sequence(0L, nvl(parts, 1) - 1))"), join_keys, how
        ).drop("part")

    try:
        partitioned.persist().count()
        yield join_edges
    finally:
        partitioned.unpersist()
